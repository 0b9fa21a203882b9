"""Transform landed responses into raw rows.

A fetch is one request for one scope. Each fetch returns the scope's full recent history, scaled
independently, so the latest fetch overwrites the scope's raw rows instead of appending to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    rank,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.joins import (
    hint_hash_join,
    find_hot_keys,
    skew_join,
    is_broadcastable,
)
from searchtide.operators.parts import has_small_partitions

# A scope's fetches are ordered by fetch time, then request ID. Arrival time is ignored.
FETCH_ORDER = ("fetched_at", "request_id")
FETCH = ("scope_id", *FETCH_ORDER)


def count_rows_per_fetch(responses: DataFrame) -> DataFrame:
    """Return one row per fetch, with its row count in ``rows``."""
    return responses.groupBy(*FETCH).agg(F.count("*").alias("rows"))


def get_latest_fetches(responses: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the ``count_rows_per_fetch`` row for each scope's latest fetch.

    Any ``aggregations`` are computed over all of a scope's per-fetch counts and added as columns.
    """
    latest = F.max(struct(*FETCH_ORDER, "rows")).alias("newest")
    extra_aggs = (agg.alias(name) for name, agg in aggregations.items())
    scopes_df = (
        count_rows_per_fetch(responses).groupBy("scope_id").agg(latest, *extra_aggs)
    )
    return scopes_df.select("scope_id", "newest.*", *aggregations)


def get_latest_fetch_rows(
    responses: DataFrame,
    fetches: DataFrame | None = None,
    count: int | None = None,
    hot_scopes: Sequence[int] | None = None,
) -> DataFrame:
    """Return all rows from each scope's latest fetch.

    If ``fetches`` is materialized, Spark knows its size at planning time. When it is small enough
    to broadcast, the responses are filtered map-side without a shuffle. Otherwise, each task
    pre-filters to the latest fetch it has read per scope, unless its partition is too large to
    sort. The join itself holds only the fetches in memory.

    Passing the response row ``count`` avoids an extra scan. ``hot_scopes`` holds the hashes of all
    scopes with too many rows for one task; passing it reduces the rows that reach the join.
    """
    fetches = get_latest_fetches(responses) if fetches is None else fetches
    if is_broadcastable(fetches):
        return skew_join(responses, fetches, FETCH, "left_semi")
    hot_keys = find_hot_keys(fetches, FETCH)
    if has_small_partitions(responses, count):
        responses = _filter_latest_by_rank(responses, hot_scopes)
    return skew_join(responses, hint_hash_join(fetches), FETCH, "left_semi", hot_keys)


def _filter_latest_by_rank(
    responses: DataFrame, hot_scopes: Sequence[int] | None
) -> DataFrame:
    """Keep the latest fetch per scope and input partition.

    Spark applies the rank limit before the shuffle, and no window exceeds one task's input. When
    it ranks again after the shuffle, scopes known not to be hot are ranked across partitions.
    """
    partition_id = spark_partition_id()
    if hot_scopes is not None:
        partition_id = when(xxhash64("scope_id").isin(*hot_scopes), partition_id)
    window = Window.partitionBy("scope_id", "_task").orderBy(*map(desc, FETCH_ORDER))
    tagged_df = responses.withColumn("_task", partition_id)
    ranked_df = tagged_df.withColumn("_age", rank().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_task", "_age")


def drop_partial_flag(responses: DataFrame) -> DataFrame:
    """Drop the partial-day flag column if present. Rows for partial days are kept."""
    return responses.drop("is_partial", "isPartial")


def name_time_column(responses: DataFrame) -> DataFrame:
    """Rename ``date`` to ``week``, the name used in all layers. The grain remains daily."""
    return responses.withColumnRenamed("date", "week")


def to_raw_trends(responses: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Project interest responses to the raw trends schema without cleaning them."""
    renamed_df = name_time_column(drop_partial_flag(responses))
    return renamed_df.select("scope_id", col("week").cast("string"), *keywords.columns)


def skip_missing_related(responses: DataFrame) -> DataFrame:
    """Drop rows whose ``top`` list is null or empty. Other keywords' rows are unaffected."""
    return responses.filter(size("top") > 0)


def filter_tracked_lists(responses: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Return related-query responses that have a non-empty list for a tracked keyword."""
    return skip_missing_related(responses.filter(col("keyword").isin(*tracked)))


def tag_source(entries: DataFrame, keyword: Column | str) -> DataFrame:
    """Add ``source_keyword`` from either a column or a literal keyword label."""
    return entries.withColumn("source_keyword", lit(keyword))


def explode_list_entries(lists_df: DataFrame, *keep: str) -> DataFrame:
    """Explode each ``top`` list into one row per entry, with a 1-based ``source_pos``."""
    entries = lists_df.select(*keep, posexplode("top").alias("_index", "_entry"))
    return entries.select(
        *keep, (col("_index") + 1).alias("source_pos"), "_entry.query", "_entry.value"
    )


def to_raw_related(lists_df: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Flatten one fetch per scope into raw related rows, numbered by keyword then list position."""
    keyword_order = array_position(
        lit(list(tracked)).cast("array<string>"), col("keyword")
    )
    preceding_window = (
        Window.partitionBy("scope_id")
        .orderBy(keyword_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # After deduplication, each window partition has at most one row per tracked keyword.
    offsets_df = (
        lists_df.select("scope_id", "keyword", "top")
        .dropDuplicates(["scope_id", "keyword"])
        .withColumn(
            "offset", coalesce(F.sum(size("top")).over(preceding_window), lit(0))
        )
    )
    entries = tag_source(
        explode_list_entries(offsets_df, "scope_id", "keyword", "offset"),
        col("keyword"),
    )
    line_no = (col("offset") + col("source_pos")).cast("int")
    return entries.select(
        "scope_id", line_no.alias("line_no"), "query", "value", "source_keyword"
    )


def union_related(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union related-query DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def replace_scopes(
    existing_df: DataFrame, updates_df: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Union the updates with existing rows of unfetched scopes; ``replaced`` flags the updates."""
    scope_counts = existing_df.groupBy("scope_id").agg(F.count("*").alias("rows"))
    hot_keys = (
        [] if is_broadcastable(fetches) else find_hot_keys(scope_counts, "scope_id")
    )
    unchanged_df = skew_join(
        existing_df.select(updates_df.columns),
        fetches,
        "scope_id",
        "left_anti",
        hot_keys,
    )
    return updates_df.withColumn("replaced", lit(True)).unionByName(
        unchanged_df.withColumn("replaced", lit(False))
    )
