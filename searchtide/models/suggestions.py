"""Recommendations of related queries that a list does not contain yet.

A candidate's score is its base rate (the share of the keyword's lists that contain it) plus a boost
for how much more often similar scopes list it. Each query is initialized with a random vector.
Vectors are propagated back and forth between queries and scopes, so scopes that share queries get
similar embeddings. Scopes nearest to the same random axis form a cohort, and boosts are averaged
over several such views. Every list membership is used, at a cost linear in the input size, whereas
comparing lists pairwise would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from searchtide.operators.joins import skew_join
from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.parts import repartition_by_size
from searchtide.operators.related import RELATED_LIST_KEYS, list_members, listed_queries
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import materialize

register_pickle_by_value(__name__)

_WIDTH = 64
_ROUND_TRIPS = 2
# Each view is a set of _AXES random axes. A scope belongs to one cohort per view.
_VIEWS = 8
_AXES = 128
# Pseudo-count added to every cohort's size to shrink the boosts of small cohorts.
_CAUTION = 2
_MIN_BOOST = 0.02
# Fixed-point scale: boosts are summed as integers so that row order cannot affect the result.
_BOOST_PARTS = 10**7
_LISTS_PER_BLOCK = 10_000
# If any list is longer than this, each list's candidates are ranked across multiple tasks.
_LONG_LIST = 10_000

_CANDIDATE = ("source_keyword", "query")
_COHORT = ("source_keyword", "axis")


def suggest_queries(
    related: DataFrame, tracked: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each list's top ``n`` queries that appear only in other lists of the same keyword."""
    members = materialize(list_members(related, tracked), "members")
    list_sizes = members.groupBy(*RELATED_LIST_KEYS).agg(count("*").alias("size"))
    # Safe to collect: one row per tracked keyword.
    keyword_stats = (
        list_sizes.groupBy("source_keyword")
        .agg(count("*").alias("lists"), F.max("size").alias("longest"))
        .collect()
    )
    list_count_cases = (
        when(col("source_keyword") == keyword, num_lists)
        for keyword, num_lists, _ in keyword_stats
    )
    keyword_list_count = coalesce(*list_count_cases, lit(1))
    popularity = members.groupBy(*_CANDIDATE).agg(count("*").alias("lists"))
    popularity = popularity.withColumn("base_rate", col("lists") / keyword_list_count)
    popularity = materialize(popularity, "popularity")

    # Taking the top (list size + n) queries leaves at least n after excluding those in the list.
    max_rank = n + max((row.longest for row in keyword_stats), default=0)
    popularity_order = [desc("lists"), "query"]
    ranked = top_n_per_group(
        popularity, ["source_keyword"], popularity_order, max_rank, "rank"
    )
    ranked = ranked.withColumn("page", _rank_to_page(col("rank")))
    pages = list_sizes.withColumn(
        "page", explode(sequence(lit(1), _rank_to_page(col("size") + n)))
    )
    popular_candidates = skew_join(pages, ranked, ["source_keyword", "page"]).filter(
        col("rank") <= col("size") + n
    )
    cohorts = _assign_cohorts(members)
    lists = list_sizes.join(cohorts, "scope_id").select(
        *RELATED_LIST_KEYS, explode("axes").alias("axis")
    )
    cohort_members = skew_join(members, cohorts, "scope_id").drop("scope_id")
    shared_queries = skew_join(
        cohort_members, popularity.filter(col("lists") > 1), _CANDIDATE
    )
    num_blocks = ceil(keyword_list_count / _LISTS_PER_BLOCK)
    boosted_candidates = _best_favoured(
        lists, members, _find_high_lift_queries(shared_queries, lists), num_blocks, n
    )
    # A list's existing queries are unioned in with a null score, which flags them for exclusion.
    candidates = (
        popular_candidates.select(
            *RELATED_LIST_KEYS, "query", col("base_rate").alias("score")
        )
        .unionByName(boosted_candidates)
        .unionByName(members, allowMissingColumns=True)
    )
    estimated_rows = 2 * (members.count() + n * sum(row.lists for row in keyword_stats))
    scored = (
        repartition_by_size(
            candidates,
            (
                RELATED_LIST_KEYS
                if max_rank <= _LONG_LIST
                else [*RELATED_LIST_KEYS, "query"]
            ),
            estimated_rows,
        )
        .groupBy(*RELATED_LIST_KEYS, "query")
        .agg(F.max("score").alias("score"), F.max(col("score").isNull()).alias("own"))
        .filter(~col("own"))
    )
    suggestions = top_n_per_group(
        scored, RELATED_LIST_KEYS, [desc("score"), "query"], n, "suggestion_rank"
    )
    return suggestions.select(*RELATED_LIST_KEYS, "suggestion_rank", "query")


def with_seen_later(
    suggestions: DataFrame, responses: DataFrame, tracked: Sequence[str]
) -> DataFrame:
    """Add a ``seen_later`` flag for evaluation: whether a later response lists the suggestion."""
    observed_queries = (
        listed_queries(responses, tracked, "scope_id")
        .select("scope_id", col("keyword").alias("source_keyword"), "query")
        .distinct()
        .withColumn("seen_later", lit(True))
    )
    joined = suggestions.join(observed_queries, [*RELATED_LIST_KEYS, "query"], "left")
    return joined.select(*suggestions.columns, "seen_later").fillna(
        {"seen_later": False}
    )


def _assign_cohorts(members: DataFrame) -> DataFrame:
    """Return each scope with the ``axes`` most aligned with its embedding, one per view."""
    edges = members.select("scope_id", xxhash64("query").alias("query")).distinct()
    query_degrees = edges.groupBy("query").count().filter(col("count") > 1)
    edges = skew_join(edges, query_degrees, "query").withColumn(
        "weight", 1 / sqrt("count")
    )
    edges = materialize(edges, "pairs")

    def aggregate_vectors(df: DataFrame, key: str, term_template: str) -> DataFrame:
        """Return each key's summed vector and its norm. Integer sums are independent of row order."""
        sums = ", ".join(
            f"sum(bigint(1e6 * {term_template.format(axis=axis)}))"
            for axis in range(_WIDTH)
        )
        norm = expr("sqrt(aggregate(vector, 1D, (total, x) -> total + double(x) * x))")
        summed = df.groupBy(key).agg(expr(f"array({sums})").alias("vector"))
        return summed.withColumn("length", norm)

    scope_vectors = aggregate_vectors(
        edges, "scope_id", "weight * hash(query, {axis}) / 2e9"
    )
    for _ in range(_ROUND_TRIPS):
        normalized_term = "vector[{axis}] / length"
        query_vectors = aggregate_vectors(
            skew_join(edges, scope_vectors, "scope_id"), "query", normalized_term
        )
        scope_vectors = aggregate_vectors(
            skew_join(edges, query_vectors, "query"),
            "scope_id",
            f"weight * {normalized_term}",
        )

    @arrow_udf("array<bigint>")
    def nearest_axes(vectors: pa.Array) -> pa.Array:
        projections = np.random.default_rng(0).choice(
            [-1.0, 1.0], (_VIEWS, _WIDTH, _AXES)
        )
        matrix = vectors.flatten().to_numpy().reshape(-1, _WIDTH)
        axis_ids = [
            i * _AXES + (matrix @ axes).argmax(axis=1)
            for i, axes in enumerate(projections)
        ]
        return pa.array(np.column_stack(axis_ids).tolist())

    return materialize(
        scope_vectors.select("scope_id", nearest_axes("vector").alias("axes")),
        "cohorts",
    )


def _find_high_lift_queries(shared_queries: DataFrame, lists: DataFrame) -> DataFrame:
    """Find the queries that occur in each cohort significantly more often than their base rate.

    A cohort yields fewer than (mean list length / ``_MIN_BOOST``) queries, regardless of its size.
    """
    cohort_sizes = lists.groupBy(*_COHORT).agg(count("*").alias("cohort"))
    cohort_queries = shared_queries.withColumn("axis", explode("axes"))
    query_counts = cohort_queries.groupBy(*_COHORT, "query", "base_rate").count()
    expected_count = col("cohort") * col("base_rate")
    boost = (col("count") - expected_count - 2 * sqrt(expected_count)) / (
        col("cohort") + _CAUTION
    )
    fixed_point_boost = (
        (boost.cast("decimal(8, 7)") * _BOOST_PARTS).cast("bigint").alias("boost")
    )
    candidates = skew_join(query_counts.filter(col("count") > 1), cohort_sizes, _COHORT)
    return candidates.filter(boost > _MIN_BOOST).select(
        *_COHORT, "query", "base_rate", fixed_point_boost
    )


def _best_favoured(
    lists: DataFrame, members: DataFrame, favoured: DataFrame, blocks: Column, n: int
) -> DataFrame:
    """Return the ``score`` of each high-lift query in ``favoured`` that can rank in a list's top ``n``.

    Each keyword's lists are hashed into ``blocks`` buckets. Its cohorts' high-lift queries are
    replicated once per block and scored there, which avoids shuffling hundreds of rejected
    candidates for every list.
    """
    list_rows = lists.unionByName(members, allowMissingColumns=True)
    list_rows = list_rows.withColumn("block", pmod(xxhash64("scope_id"), blocks))
    block_ids = explode(sequence(lit(0), blocks - 1))
    replicated_candidates = materialize(favoured, "favoured").withColumn(
        "block", block_ids
    )
    top_candidates = (
        list_rows.groupBy("source_keyword", "block")
        .cogroup(replicated_candidates.groupBy("source_keyword", "block"))
        .applyInArrow(
            lambda block_lists, candidates: _select_top_candidates(
                block_lists, candidates, n
            ),
            "scope_id bigint, source_keyword string, query string, base_rate double, boost bigint",
        )
    )
    boost = (col("boost").cast("decimal(18, 0)") / _BOOST_PARTS).cast("decimal(18, 7)")
    return top_candidates.select(
        *RELATED_LIST_KEYS, "query", (col("base_rate") + boost / _VIEWS).alias("score")
    )


def _select_top_candidates(lists: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Return each list's top ``n`` candidates, including ties, with their summed ``boost``.

    Each row of ``lists`` has either the ``axis`` of one of a list's cohorts or a ``query`` that the
    list already contains.
    """
    lists, candidates = lists.sort_by("scope_id"), candidates.sort_by("axis")
    axis, base_rate, boost = (
        candidates[name].to_numpy() for name in ("axis", "base_rate", "boost")
    )
    candidate_query_ids, member_query_ids = (
        pc.index_in(table["query"], candidates["query"]).fill_null(-1).to_numpy()
        for table in (candidates, lists)
    )
    list_axes = lists["axis"].fill_null(-1).to_numpy()
    spans = np.searchsorted(axis, np.column_stack([list_axes, list_axes + 1]))
    run_ends = pc.run_end_encode(
        lists["scope_id"].combine_chunks()
    ).run_ends.to_pylist()
    selected = [np.zeros((3, 0), np.int64)]
    for list_slice in map(slice, [0, *run_ends], run_ends):
        if not (cohort_spans := spans[list_slice][list_axes[list_slice] >= 0].tolist()):
            continue
        candidate_idx = np.concatenate([np.arange(*span) for span in cohort_spans])
        query_ids, inverse = np.unique(
            candidate_query_ids[candidate_idx], return_inverse=True
        )
        boost_sums = np.bincount(inverse, boost[candidate_idx]).astype(np.int64)
        scores = base_rate[query_ids] + boost_sums / (_BOOST_PARTS * _VIEWS)
        new_idx = np.flatnonzero(
            ~np.isin(query_ids, member_query_ids[list_slice], kind="sort")
        )
        if len(new_idx) > n:
            # Keep near ties, which may become exact ties once the final score is rounded.
            new_idx = new_idx[
                scores[new_idx] >= np.partition(scores[new_idx], -n)[-n] - 1e-8
            ]
        selected.append(
            np.array(
                [
                    np.full(len(new_idx), list_slice.start),
                    query_ids[new_idx],
                    boost_sums[new_idx],
                ]
            )
        )
    list_idx, query_ids, boost_sums = np.hstack(selected)
    top_candidates = candidates.select([*_CANDIDATE, "base_rate"]).take(query_ids)
    top_candidates = top_candidates.add_column(
        0, "scope_id", lists["scope_id"].take(list_idx)
    )
    return top_candidates.append_column("boost", pa.array(boost_sums))


def _rank_to_page(rank: Column) -> Column:
    """Map a rank to its page. Page sizes double, so even a very long list joins to few pages."""
    return length(F.bin(rank))
