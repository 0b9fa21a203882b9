"""Analyses of the search queries related to the tracked keywords."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from searchtide.functions.text import extract_country_code, normalize_query, query_terms
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.ingest import FETCH, FETCH_ORDER, filter_tracked_lists
from searchtide.operators.joins import skew_join
from searchtide.operators.ordered import top_n_per_group, with_adjacent_value
from searchtide.operators.related import (
    PANEL_SIZE,
    list_members,
    listed_queries,
    top_related,
    filter_tracked_queries,
)
from searchtide.operators.reshape import explode_records
from searchtide.operators.summaries import RangeSummary

_OVERLAPS_SCHEMA = (
    "array<struct<keyword_a: string, keyword_b: string, queries_a: bigint, queries_b: bigint, "
    "shared_queries: bigint>>"
)


def top_keyword_related_queries(
    raw: DataFrame,
    related: DataFrame,
    keywords: Keywords = MARKETING,
    n: int = PANEL_SIZE,
) -> DataFrame:
    """Return the first ``n`` related queries of each scope's top keyword by mean interest."""
    label_by_name = map_from_arrays(
        lit(list(keywords.names)), lit(list(keywords.labels))
    )
    top_keywords = (
        RangeSummary.of(raw, keywords=keywords)
        .rank_keywords()
        .filter((col("keyword_rank") == 1) & col("avg_interest").isNotNull())
        .withColumn("source_keyword", label_by_name[col("keyword")])
    )
    top_queries = top_related(related, keywords.labels, n)
    return top_keywords.join(
        top_queries, ["scope_id", "source_keyword"], "left"
    ).select("scope_id", "source_pos", "keyword", "avg_interest", "query", "value")


def related_rank_changes(responses: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Find queries that entered, left or changed rank between a scope's consecutive top lists."""
    tracked_lists = filter_tracked_lists(responses, tracked)
    # Order the lists using only their keys, then join the query text back in.
    fetch_pairs = with_adjacent_value(
        tracked_lists.select(*FETCH, "keyword").distinct(),
        "previous_request_id",
        col("request_id"),
        by=["scope_id", "keyword"],
        order=FETCH_ORDER,
    )
    lists = tracked_lists.groupBy("request_id", "keyword").agg(
        first("top.query").alias("new")
    )
    list_pairs = fetch_pairs.join(lists, ["request_id", "keyword"]).join(
        lists.toDF("previous_request_id", "keyword", "old"),
        ["previous_request_id", "keyword"],
    )
    list_versions = explode_records(
        {"is_new": lit(side == "new"), "queries": col(side)} for side in ("old", "new")
    )
    position = col("index") + 1
    is_new = col("is_new")
    positions = (
        list_pairs.select("*", list_versions)
        .select("*", posexplode("queries").alias("index", "query"))
        .filter(col("query").isNotNull())
        .groupBy("request_id", "keyword", "query", "scope_id", "previous_request_id")
        .agg(
            F.min(when(~is_new, position)).alias("old_pos"),
            F.min(when(is_new, position)).alias("new_pos"),
        )
    )
    old_pos = col("old_pos")
    new_pos = col("new_pos")
    movement = (
        when(old_pos.isNull(), "entered")
        .when(new_pos.isNull(), "left")
        .when(new_pos < old_pos, "up")
        .otherwise("down")
    )
    return positions.filter(~old_pos.eqNullSafe(new_pos)).withColumn(
        "movement", movement
    )


def related_query_leaderboard(
    related: DataFrame, scopes: DataFrame, tracked: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the top ``n`` normalized queries by scope count for each country and keyword."""
    per_scope = (
        filter_tracked_queries(related, tracked)
        .groupBy(
            "scope_id", "source_keyword", normalize_query(col("query")).alias("query")
        )
        .agg(F.max("value").alias("value"))
        .filter(col("query") != "")
    )
    countries = scopes.select(
        "scope_id", extract_country_code(col("geo")).alias("country")
    )
    group_cols = ["country", "source_keyword"]
    query_stats = (
        skew_join(per_scope, countries, "scope_id", "left")
        .groupBy(*group_cols, "query")
        .agg(count("*").alias("scopes"), avg("value").alias("avg_value"))
    )
    ranked = top_n_per_group(
        query_stats, group_cols, [desc("scopes"), "query"], n, "query_rank"
    )
    return ranked.select(*group_cols, "query_rank", "query", "scopes", "avg_value")


def related_keyword_overlap(responses: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Count shared related queries and compute Jaccard similarity per scope and keyword pair.

    Each query gets one flag per keyword, which avoids a self-join on the query.
    """
    flag_cols = {label: f"under_{index}" for index, label in enumerate(tracked)}
    flagged = (
        listed_queries(responses, tracked, "scope_id")
        .groupBy("scope_id", "query")
        .agg(
            count("*").alias("entries"),
            *(
                F.max(col("keyword") == label).alias(flag)
                for label, flag in flag_cols.items()
            ),
        )
    )
    overlaps = [
        struct(
            lit(a),
            lit(b),
            count_if(flag_cols[a]),
            count_if(flag_cols[b]),
            count_if(col(flag_cols[a]) & col(flag_cols[b])),
        )
        for a, b in combinations(tracked, 2)
    ]
    union_size = col("queries_a") + col("queries_b") - col("shared_queries")
    return (
        flagged.groupBy("scope_id")
        .agg(array(*overlaps).cast(_OVERLAPS_SCHEMA).alias("overlaps"))
        .select("scope_id", inline("overlaps"))
        .filter(least("queries_a", "queries_b") > 0)
        .withColumn("jaccard", col("shared_queries") / union_size)
    )


def related_term_weights(related: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Compute each term's frequency in a keyword's related queries and its keyword specificity."""
    per_scope = (
        filter_tracked_queries(related, tracked)
        .select("*", explode(query_terms(col("query"))).alias("term"))
        .groupBy("source_keyword", "term", "scope_id")
        .agg(count("*").alias("mentions"), F.sum("value").alias("value"))
    )
    terms = per_scope.groupBy("source_keyword", "term").agg(
        F.sum("mentions").alias("mentions"),
        count("*").alias("scopes"),
        coalesce(F.sum("value"), lit(0)).alias("total_value"),
    )
    total_mentions = F.sum("mentions").over(Window.partitionBy("term"))
    return terms.withColumn("specificity", col("mentions") / total_mentions)


def rising_query_outcomes(
    responses: DataFrame, stored: DataFrame, tracked: Sequence[str]
) -> DataFrame:
    """Report whether and how soon each rising query reached its keyword's top list.

    A query is ``established`` if it is in the ``stored`` lists, which predate the responses, or
    appeared in a top list no later than it was first seen rising. It is ``broken_through`` if it
    reached the top list only afterwards, and ``still_outside`` otherwise.
    """
    lists = explode_records(
        {"is_rising": lit(kind == "rising"), "entries": col(kind)}
        for kind in ("rising", "top")
    )
    is_rising = col("is_rising")
    fetched_at = col("fetched_at")
    query_stats = (
        responses.filter(col("keyword").isin(*tracked))
        .select("*", lists)
        .select("*", inline("entries"))
        .filter(col("query").isNotNull())
        .groupBy("scope_id", "keyword", "query")
        .agg(
            F.min(when(is_rising, fetched_at)).alias("first_rising_at"),
            F.max(when(is_rising, col("value"))).alias("peak_growth"),
            F.min(when(~is_rising, fetched_at)).alias("first_top_at"),
        )
    )
    rising_at = col("first_rising_at")
    top_at = col("first_top_at")
    stored_queries = list_members(stored, tracked).withColumnRenamed(
        "source_keyword", "keyword"
    )
    rising = query_stats.filter(rising_at.isNotNull()).join(
        stored_queries.withColumn("was_stored", lit(True)),
        stored_queries.columns,
        "left",
    )
    outcome = (
        when(col("was_stored") | (top_at <= rising_at), "established")
        .when(top_at > rising_at, "broken_through")
        .otherwise("still_outside")
    )
    elapsed_days = datediff(top_at.cast("date"), rising_at.cast("date"))
    days_to_top = when(outcome == "broken_through", elapsed_days)
    return rising.withColumns({"outcome": outcome, "days_to_top": days_to_top}).drop(
        "was_stored"
    )
