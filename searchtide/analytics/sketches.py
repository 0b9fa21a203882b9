"""Single-pass approximate aggregations of all landed responses, shuffling fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    xxhash64,
)

from searchtide.functions.scores import total_interest
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.related import listed_queries
from searchtide.operators.reshape import explode_records, unpivot_keywords, spread

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15

# A KLL quantile sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 3000


def approx_distinct_queries(
    responses_df: DataFrame, tracked_keywords: Sequence[str]
) -> DataFrame:
    """Estimate distinct related queries per keyword and month; null keys mark the cube's totals."""
    month = trunc(col("fetched_at").cast("date"), "month").alias("fetch_month")
    # Hash the query first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("query"), _HLL_LG_CONFIG_K)
    return (
        listed_queries(responses_df, tracked_keywords, "fetched_at")
        .groupBy("keyword", month)
        .agg(count("*").alias("entries"), sketch.alias("sketch"))
        .cube("keyword", "fetch_month")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_queries"),
        )
    )


def approx_frequent_queries(
    responses_df: DataFrame, tracked_keywords: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return all queries with at least ``min_share`` of a keyword's entries, none below half that.

    The error of the frequent-items sketch is at most ``3.5 * entries / counters``, which here is
    under a tenth of ``min_share``. A threshold midway between the two bounds satisfies both.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    top_k = call_function("approx_top_k", col("query"), lit(k), lit(max_items_tracked))
    return (
        listed_queries(responses_df, tracked_keywords)
        .groupBy("keyword")
        .agg(count("*").alias("keyword_entries"), top_k.alias("frequent"))
        .select(
            "keyword",
            inline("frequent").alias("query", "estimated_entries"),
            "keyword_entries",
        )
        .filter(col("estimated_entries") >= 0.75 * min_share * col("keyword_entries"))
    )


def approx_share_quantiles(
    responses_df: DataFrame,
    scopes_df: DataFrame,
    keywords: Keywords = MARKETING,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of each keyword's share of daily interest, per search property."""
    total = total_interest(keywords)
    sketches = (
        kll_sketch_agg_double(col(column) / total, _QUANTILE_SKETCH_SIZE).alias(column)
        for column in keywords.columns
    )
    hot_keys = find_hot_keys(
        responses_df.groupBy("scope_id").agg(count("*").alias("rows")), "scope_id"
    )
    sketches_df = (
        skew_join(
            spread(responses_df.filter(total > 0)),
            scopes_df,
            "scope_id",
            "left",
            hot_keys,
        )
        .groupBy("search_property")
        .agg(count("*").alias("readings"), *sketches)
    )
    unpivoted_df = unpivot_keywords(
        sketches_df,
        ["search_property", "readings"],
        keywords,
        lambda column: {"sketch": col(column)},
    )
    percentile_records = explode_records(
        {
            "percentile": lit(percentile),
            "readings": col("readings"),
            "share": kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        }
        for percentile in percentiles
    )
    return unpivoted_df.select("search_property", "keyword", percentile_records)
