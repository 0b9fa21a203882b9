"""Suffix array and longest common prefix (LCP) construction over many sequences, on DataFrames.

Each row holds one symbol and represents the suffix starting at it. It has the document key, its
``position`` in the document and the suffix ``length``, so a document may hold several sequences.
No step collects a sequence into one row, or all suffixes with a common prefix into one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from searchtide.llm.corpus import DOC_KEY
from searchtide.operators.joins import skew_join
from searchtide.operators.ordered import with_adjacent_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

POSITION_KEY = (*DOC_KEY, "position")
SUFFIX_ORDER = ("rank", *POSITION_KEY)


def sequence_window() -> WindowSpec:
    """Return a window partitioned by sequence and ordered by position."""
    return Window.partitionBy(*DOC_KEY, "stop").orderBy("position")


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Add ``rank``, the number of smaller suffixes, by prefix doubling (Manber and Myers, 1993).

    ``symbol`` is a binary digest on input and an order-preserving bigint on output. Ordering by
    ``SUFFIX_ORDER`` gives the suffix array. Each pass refines ranks on the first h symbols into
    ranks on the first 2h, skipping sequences whose ranks are all final. ``split`` is the h of the
    pass that separated a suffix from the preceding rank, and ``stop`` is its sequence's end offset.
    """
    rows = symbols.withColumns(
        {
            "stop": col("position") + col("length"),
            "rank": lit(0).cast("bigint"),
            "following": col("symbol"),
            "split": lit(0),
            "tied": lit(True),
        }
    )
    rows = _refine_ranks(rows, 0, substring("following", 1, 2)).withColumn(
        "symbol", col("rank")
    )
    full_window = sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    passes, prefix_length, stripe_width = [], 1, None
    while True:
        next_rank = lead("rank", prefix_length, -1).over(sequence_window())
        rows = rows.withColumns(
            {"following": next_rank, "busy": F.max("tied").over(full_window)}
        )
        rows, metrics = materialize_with_metrics(
            rows, "ranks", busy=F.max("busy"), rows=count("*")
        )
        passes.append(rows)
        if not metrics["busy"]:
            break
        stripe_width = stripe_width or math.isqrt(metrics["rows"])
        rows = _refine_ranks(
            rows.filter("busy"), prefix_length, floor(col("following") / stripe_width)
        )
        prefix_length *= 2
    converged = reduce(DataFrame.unionByName, passes).filter(~col("busy"))
    suffixes = materialize(converged.drop("following", "tied", "busy"), "suffixes")
    discard(*passes)
    return suffixes


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, the longest common prefix length of each sorted suffix and its predecessor.

    If both are preceded by the same symbol, the value is reducible: it is one less than the value
    at the previous position (Karkkainen, Manzini and Puglisi, 2009). Only irreducible pairs are
    compared, at offsets between ``split`` and ``2 * split``, for O(n log n) comparisons in total.
    """
    suffix_info = struct(*POSITION_KEY, "length", "rank", "preceding")
    rows = suffixes.withColumn("preceding", lag("symbol").over(sequence_window()))
    rows = with_adjacent_value(rows, "before", suffix_info, by=[], order=SUFFIX_ORDER)
    is_equal = col("before.rank") == col("rank")
    is_reducible = coalesce(col("before.preceding") == col("preceding"), lit(False))
    upper_bound = least(2 * col("split") - 1, "length", "before.length")
    offset = col("offset")
    probes = (
        rows.filter(~is_equal & ~is_reducible & (upper_bound > col("split")))
        .withColumn("at_most", upper_bound)
        .withColumn("offset", explode(sequence("split", col("at_most") - 1)))
    )
    for side, prefix in (("mine", ""), ("theirs", "before.")):
        doc_key = [col(prefix + name) for name in DOC_KEY]
        join_key = struct(
            *doc_key, (col(f"{prefix}position") + offset).alias("position")
        )
        symbols = suffixes.select(
            struct(*POSITION_KEY).alias("at"), col("symbol").alias(side)
        )
        probes = probes.withColumn("at", join_key).join(symbols, "at")
    mismatch_offset = when(col("mine") != col("theirs"), offset).otherwise(
        col("at_most")
    )
    measured_lcp = probes.groupBy(*POSITION_KEY).agg(
        F.min(mismatch_offset).alias("measured")
    )

    lower_bound = coalesce("measured", when(is_equal, col("length")), "split")
    match_end = F.max(col("position") + lower_bound).over(sequence_window())
    rows = skew_join(rows, measured_lcp, POSITION_KEY, "left")
    return rows.select(*suffixes.columns, (match_end - col("position")).alias("lcp"))


def _refine_ranks(rows: DataFrame, prefix_length: int, stripe: Column) -> DataFrame:
    """Break ties within each rank by ``following``, the rank ``prefix_length`` symbols ahead.

    Equal pairs are counted first. The running count over a rank's pairs is then computed within
    range buckets (stripes) of ``following`` and across them, which spreads a heavily skewed prefix
    over multiple tasks.
    """
    pair_key = ["rank", "following"]
    stripe_key = ["rank", "stripe"]
    tied = rows.filter("tied")
    pairs = tied.groupBy(pair_key).agg(
        count("*").alias("n"), F.max("length").alias("longest")
    )
    pairs = pairs.withColumn("stripe", stripe)
    stripes = tied.groupBy("rank", stripe.alias("stripe")).agg(count("*").alias("n"))

    def count_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("n").over(
            Window.partitionBy(partition_cols).orderBy(order_col)
        ) - col("n")

    stripes = stripes.select(
        *stripe_key, count_preceding(["rank"], "stripe").alias("ahead")
    )
    rank_offsets = pairs.join(stripes, stripe_key).select(
        *pair_key,
        (col("ahead") + count_preceding(stripe_key, "following")).alias("step"),
        ((col("n") > 1) & (col("longest") > max(1, 2 * prefix_length))).alias("tied"),
    )
    reranked = skew_join(tied.drop("tied"), rank_offsets, pair_key).withColumns(
        {
            "rank": col("rank") + col("step"),
            "split": when(col("step") > 0, prefix_length).otherwise(col("split")),
        }
    )
    return reranked.drop("step").unionByName(rows.filter(~col("tied")))
