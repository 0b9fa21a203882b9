"""Size shuffle partitions by row count to bound per-task memory.

Spark sizes tasks by compressed bytes and available cores. Scores compress to a few bytes per row,
so a seemingly small task can hold many millions of rows in its hash table or sort buffer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

ROWS_PER_TASK = 1_000_000


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], count: float
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into enough partitions to process about ``count`` rows."""
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(count / ROWS_PER_TASK)), *keys)


def aggregate_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    among: DataFrame | None = None,
    count: int | None = None,
    copies: int = 1,
) -> DataFrame:
    """Compute ``agg_fn(rows)`` for an aggregation that only combines rows with equal ``keys``.

    Large inputs are repartitioned first, so no task has to aggregate its entire input split. Hot
    keys that would fill a task on their own skip this step and are combined map-side. The row
    count and hot keys are estimated from a single sample, which does not affect the result.

    If ``rows`` is expensive to compute, pass a superset as ``among`` to sample instead. If there
    are no hot keys, pass a known row ``count`` to skip sampling. If ``agg_fn`` holds multiple
    ``copies`` of each row, the row limit per task is divided by that factor.
    """
    key_hash = xxhash64(*keys)
    hot_keys = []
    row_limit = ROWS_PER_TASK / copies
    if count is None:
        fraction = min(1000 / ROWS_PER_TASK, 1.0)
        sample_df = (rows if among is None else among).sample(fraction, seed=0)
        key_counts = sample_df.groupBy(key_hash.alias("key")).count()
        estimated_rows = col("count") / fraction
        hot_key = when(estimated_rows > row_limit, col("key"))
        count, hot_keys = key_counts.agg(
            F.sum(estimated_rows), collect_list(hot_key)
        ).first()
    if (count or 0) <= row_limit:
        return agg_fn(rows)
    if not hot_keys:
        return agg_fn(repartition_by_size(rows, keys, count * copies))
    non_skewed_df = repartition_by_size(
        rows.filter(~key_hash.isin(hot_keys)), keys, count * copies
    )
    return agg_fn(non_skewed_df).union(agg_fn(rows.filter(key_hash.isin(hot_keys))))


def deduplicate_partitioned(
    rows: DataFrame, among: DataFrame | None = None, count: int | None = None
) -> DataFrame:
    """Deduplicate ``rows`` using ``aggregate_partitioned``."""
    return aggregate_partitioned(
        rows, rows.columns, lambda df: df.distinct(), among, count
    )


def has_small_partitions(rows: DataFrame, count: int | None = None) -> bool:
    """Return whether the average partition has few enough rows to fit in a task's memory."""
    count = rows.count() if count is None else count
    return count <= ROWS_PER_TASK * rows.rdd.getNumPartitions()
