"""Normalize a scope's overlapping fetches to a common scale.

Each request reports ``factor * level`` for its dates, with an unknown scale factor per request and
an unknown level per date. The levels are chosen so that fitted and observed values have the same
totals for every request and every date, which is the Poisson maximum-likelihood estimate.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    shiftleft,
    unix_date,
)

from searchtide.analytics.fetches import get_finalized_days
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.joins import skew_join
from searchtide.operators.parts import repartition_by_size
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(__name__)

_LEVELS = "scope_id bigint, day int, level double, fetches bigint"
_SETTLED = 1e-7
_MAX_STEPS = 1000
# A scope with more rows than this is never loaded into a single task.
_LARGE_SCOPE_ROWS = 200_000


def stitch_long_history(
    responses_df: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Stitch each scope's fetches into one series of total interest, scaled to a peak of 100.

    Only requests connected to the scope's latest date through overlapping dates are included.
    The rest are excluded because their relative scale cannot be determined.
    """
    days = get_finalized_days(responses_df, keywords).filter(col("total") > 0)
    days = days.filter(col("scope_id").isNotNull())
    counts_df = days.groupBy("scope_id").count()
    counts_df, metrics = materialize_with_metrics(
        counts_df, "scopes", rows=F.sum("count"), most=F.max("count")
    )
    large_scopes_df = broadcast(counts_df.filter(col("count") > _LARGE_SCOPE_ROWS))
    levels_df = _fit_small_scopes(
        days.join(large_scopes_df, "scope_id", "left_anti"), metrics["rows"] or 0
    )
    if (metrics["most"] or 0) > _LARGE_SCOPE_ROWS:
        levels_df = levels_df.unionByName(
            _fit_levels(days.join(large_scopes_df, "scope_id", "left_semi"))
        )
    return levels_df.select(
        "scope_id",
        date_from_unix_date("day").alias("week"),
        col("level").alias("interest_level"),
        "fetches",
    )


def _aggregate_request_days(days: DataFrame) -> DataFrame:
    """Return the maximum total per request and ``day`` as ``value``."""
    group_keys = ["scope_id", "request_id", unix_date("date").alias("day")]
    return days.groupBy(group_keys).agg(F.max("total").alias("value"))


def _fit_small_scopes(days: DataFrame, rows: int) -> DataFrame:
    """Fit scopes small enough for a single task in one shuffle, using one pool per request."""
    cells_df = _aggregate_request_days(
        repartition_by_size(days, ["scope_id"], rows)
    ).withColumnRenamed("request_id", "pool")
    pools_df = cells_df.withColumns({"exposure": lit(1.0), "fetches": lit(1)})
    return materialize(
        pools_df.groupBy("scope_id").applyInArrow(_fit_scope, _LEVELS), "levels"
    )


def _fit_levels(days: DataFrame) -> DataFrame:
    """Fit scopes of any size by alternating between updating the factors and the levels.

    Spark computes each request's factor from the current levels and aggregates requests with the
    same date range into pools. The pooled row count is bounded by the calendar, not the number of
    requests, so a single task can refit the levels. Both steps increase the same likelihood, and
    only requests that share a date are pooled, so this converges to the best unpooled fit.
    """
    cells_df = materialize(_aggregate_request_days(days), "cells")
    request_window = Window.partitionBy("scope_id", "request_id")
    date_range_key = shiftleft(
        F.min("day").over(request_window).cast("bigint"), 32
    ) + F.max("day").over(request_window)
    factor = F.sum("value").over(request_window) / F.sum("level").over(request_window)
    max_change = F.max(F.abs(col("level") / col("before") - 1)).over(
        Window.partitionBy("scope_id")
    )

    levels_df = cells_df.select("scope_id", "day", lit(1.0).alias("level")).distinct()
    converged_dfs = []
    for _ in range(_MAX_STEPS):
        pools_df = (
            skew_join(cells_df, levels_df, ["scope_id", "day"])
            .withColumns({"pool": date_range_key, "factor": factor})
            .groupBy("scope_id", "pool", "day")
            .agg(
                F.sum("value").alias("value"),
                F.sum("factor").alias("exposure"),
                count("*").alias("fetches"),
            )
        )
        fitted_df = (
            pools_df.groupBy("scope_id")
            .applyInArrow(_fit_scope, _LEVELS)
            .join(levels_df.withColumnRenamed("level", "before"), ["scope_id", "day"])
            .withColumn("moving", max_change > _SETTLED)
        )
        fitted_df, metrics = materialize_with_metrics(
            fitted_df, "levels", moving=count_if("moving")
        )
        converged_dfs.append(fitted_df.filter(~col("moving")).drop("before", "moving"))
        if not metrics["moving"]:
            discard(cells_df)
            return reduce(DataFrame.unionByName, converged_dfs)
        levels_df = fitted_df.filter("moving").select("scope_id", "day", "level")
    raise ArithmeticError("the stitched levels did not settle")


def _fit_scope(cells: pa.Table) -> pa.Table:
    """Fit ``value ~ factor[pool] * exposure * level[day]`` to one scope's (pool, day) cells."""
    day, value, exposure, fetches = (
        cells[name].to_numpy() for name in ("day", "value", "exposure", "fetches")
    )
    pool = pc.index_in(cells["pool"], cells["pool"].unique()).to_numpy()
    unique_days, day = np.unique(day, return_inverse=True)
    level = _initialize_levels(pool, day, value / exposure)

    day_mask, cell_mask = level > 0, level[day] > 0
    pool, day = (
        np.unique(index[cell_mask], return_inverse=True)[1] for index in (pool, day)
    )
    level = _solve_levels(
        pool, day, value[cell_mask], exposure[cell_mask], level[day_mask]
    )
    return pa.table(
        {
            "scope_id": pa.repeat(cells["scope_id"][0], len(level)),
            "day": unique_days[day_mask],
            "level": level / level.max() * 100,
            "fetches": np.bincount(day, fetches[cell_mask]).astype(np.int64),
        }
    )


def _initialize_levels(
    pool: np.ndarray, day: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Propagate initial levels from the latest day through overlaps; unreachable days stay 0."""
    level = np.zeros(day.max() + 1)
    level[-1] = 1.0
    while True:
        has_level = level[day] > 0
        overlap_level = np.bincount(pool, level[day])
        overlap_value = np.bincount(pool, value * has_level)
        frontier = ~has_level & (overlap_level[pool] > 0)
        if not frontier.any():
            return level
        level[day[frontier]] = (
            value[frontier]
            * overlap_level[pool[frontier]]
            / overlap_value[pool[frontier]]
        )


def _solve_levels(
    pool: np.ndarray,
    day: np.ndarray,
    value: np.ndarray,
    exposure: np.ndarray,
    level: np.ndarray,
) -> np.ndarray:
    """Solve for the levels with Newton's method in log space.

    Iterative proportional fitting would converge slowly when fetches barely overlap.
    """
    pool_total = np.bincount(pool, value)[pool]
    for _ in range(_MAX_STEPS):
        weight = exposure * level[day]
        share = weight / np.bincount(pool, weight)[pool]
        fitted = share * pool_total
        # A pool's residuals sum to zero. Remove rounding error so it cannot affect other pools.
        residual = value - fitted
        residual -= share * np.bincount(pool, residual)[pool]
        step = _newton_step(pool, day, share, fitted, np.bincount(day, residual))
        step_norm = 2 * np.abs(_subtract_pool_mean(pool, share, step[day])).max()
        # Damp the step to guarantee that the likelihood increases.
        level = level * np.exp(
            step * (np.log1p(step_norm) / step_norm if step_norm else 1.0)
        )
        # Convergence is quadratic, so the remaining error is about the square of the step.
        if step_norm**2 < _SETTLED / 100:
            return level
    raise ArithmeticError("the stitched levels did not settle")


def _newton_step(
    pool: np.ndarray,
    day: np.ndarray,
    share: np.ndarray,
    fitted: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step by conjugate gradients, without building the day-by-day Hessian."""
    preconditioner = np.bincount(day, fitted)
    # The fit is invariant to scaling all levels, so project out rounding error in that direction.
    residual = gradient - preconditioner * gradient.sum() / preconditioner.sum()
    step = np.zeros_like(preconditioner)
    direction = residual / preconditioner
    norm_sq = residual @ direction
    tolerance = norm_sq * 1e-12
    for _ in range(2 * len(preconditioner)):
        if norm_sq <= tolerance:
            break
        hessian_product = np.bincount(
            day, fitted * _subtract_pool_mean(pool, share, direction[day])
        )
        curvature = direction @ hessian_product
        if curvature <= 1e-15 * (direction**2 @ preconditioner):
            break
        step += direction * norm_sq / curvature
        residual = residual - hessian_product * norm_sq / curvature
        norm_sq, previous_norm_sq = residual @ (residual / preconditioner), norm_sq
        direction = residual / preconditioner + direction * norm_sq / previous_norm_sq
    return step


def _subtract_pool_mean(
    pool: np.ndarray, share: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return values - np.bincount(pool, share * values)[pool]
