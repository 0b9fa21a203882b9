"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from searchtide.operators.joins import skew_join
from searchtide.scratch import materialize

# Spark also applies rank limits of up to this many rows per group before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For small ``n``, each task emits only its local top ``n`` per group. For larger ``n``, rows are
    numbered within range buckets and offset by the group's row count in the preceding buckets.
    """
    if n <= _WINDOW_GROUP_LIMIT_THRESHOLD:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    bucketed_df = _assign_range_buckets(rows, [*by, *order])
    bucket_keys = [*by, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*by).orderBy("_range")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_ahead"))
    )
    row_number = col("_ahead") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(*order)
    )
    joined_df = skew_join(
        bucketed_df, offsets_df.filter(col("_ahead") < n), bucket_keys
    )
    return joined_df.select(
        *rows.columns, row_number.cast("int").alias(rank_col)
    ).filter(col(rank_col) <= n)


def with_adjacent_value(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    by: Sequence[str],
    order: Sequence[str],
    following: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the nearest preceding non-null ``value`` in each row's group.

    With ``following``, use the next non-null value instead. This acts as a lag, or as an as-of
    join when applied to a union of two tables. The input is range-partitioned into evenly sized
    buckets, so a hot group spans many buckets regardless of its distribution. Each group is then
    processed per bucket, with an extra seed row carrying the last value from earlier buckets.
    """
    sort_order = desc_nulls_first if following else asc_nulls_first
    boundary_agg = min_by if following else max_by

    def get_previous_non_null(partition_cols: Sequence[str], sort_key: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(sort_key))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(preceding_window)

    bucketed_df = _assign_range_buckets(rows, [*by, *order])
    values_df = bucketed_df.withColumns({"_value": value, "_order": struct(*order)})
    has_value = col("_value").isNotNull()
    seeds_df = (
        values_df.groupBy(*by, "_range")
        .agg(boundary_agg("_value", when(has_value, col("_order"))).alias("_value"))
        .withColumn("_value", get_previous_non_null(by, "_range"))
        .filter(has_value)
    )
    return (
        values_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(output_col, get_previous_non_null([*by, "_range"], "_order"))
        .filter(col("_order").isNotNull())
        .drop("_value", "_order", "_range")
    )


def exact_spread(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``count``, ``min``, exact ``median`` and ``max`` of a non-null column per group.

    Value frequencies are pre-aggregated before the shuffle, and the median is derived from the
    cumulative counts. Unlike the built-in median, this does not hold a whole group in memory.
    """
    window = Window.partitionBy(*by).orderBy(value)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = rows.groupBy(*by, value).agg(F.count("*").alias("_n"))
    cumulative_df = histogram_df.select(
        *by,
        "_n",
        col(value).cast("double").alias("_value"),
        lead(value).over(window).alias("_next"),
        F.sum("_n").over(cumulative_window).alias("_up_to"),
        F.sum("_n").over(full_window).alias("count"),
        F.min(value).over(full_window).alias("min"),
        F.max(value).over(full_window).alias("max"),
    )
    current_value = col("_value")
    cum_count = col("_up_to")
    count = col("count")
    # Find where the cumulative count first reaches 50%. If exactly 50%, average with the next value.
    is_median_row = (2 * (cum_count - col("_n")) < count) & (count <= 2 * cum_count)
    median = when(count == 2 * cum_count, (current_value + col("_next")) / 2).otherwise(
        current_value
    )
    return cumulative_df.filter(is_median_row).select(
        *by, "count", "min", median.alias("median"), "max"
    )


def _assign_range_buckets(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``_range``, the ID of a roughly equal-sized bucket, increasing with ``order``.

    Range boundaries are sampled, so the result is materialized to be the same for all consumers.
    """
    bucketed_df = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(bucketed_df, "ranges")
