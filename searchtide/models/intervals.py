"""Prediction intervals calibrated on the same model's backtest errors from two weeks earlier.

A series' error scale is its mean absolute week-over-week change on the model's log scale. Backtest
errors are normalized by that scale and pooled across all series, and two quantiles of the pooled
errors set the bounds of every interval. Noisy series therefore get wider intervals than stable ones.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    greatest,
    lag,
    least,
    percentile,
    when,
)

from searchtide.keywords import MARKETING, Keywords
from searchtide.models import forecast
from searchtide.models.forecast import HORIZON_DAYS, from_log_scale, to_log_scale
from searchtide.operators.reshape import unpivot_keywords
from searchtide.scratch import materialize

COVERAGE = 0.8

# Cap on each change, so that a single spike does not widen an interval for months.
_MAX_CHANGE = 1.0
# Pseudo-observation added to every series, which keeps the error scale of a flat series above zero.
_DEFAULT_CHANGE = 0.1


def backtest_with_intervals(
    daily_scores: DataFrame, keywords: Keywords = MARKETING, coverage: float = COVERAGE
) -> DataFrame:
    """Run ``forecast.backtest``, adding bounds fitted on training days only and a ``covered`` flag."""
    cutoff = F.max("week").over(Window.partitionBy("scope_id")) - HORIZON_DAYS
    training = (
        daily_scores.withColumn("cutoff", cutoff)
        .filter("week <= cutoff")
        .drop("cutoff")
    )
    intervals = _with_interval_bounds(
        forecast.backtest(daily_scores, keywords), training, keywords, coverage
    )
    covered = col("actual").between(col("lower_bound"), col("upper_bound"))
    return intervals.withColumn("covered", covered)


def forecast_with_intervals(
    daily_scores: DataFrame, keywords: Keywords = MARKETING, coverage: float = COVERAGE
) -> DataFrame:
    """Run ``forecast.forecast_ahead``, adding bounds fitted on the full history."""
    return _with_interval_bounds(
        forecast.forecast_ahead(daily_scores, keywords),
        daily_scores,
        keywords,
        coverage,
    )


def evaluate_intervals(backtest_results: DataFrame) -> DataFrame:
    """Return empirical coverage and mean interval width, per keyword and overall (null keyword)."""
    return backtest_results.rollup("keyword").agg(
        count("actual").alias("actuals"),
        avg(col("covered").cast("int")).alias("covered_share"),
        avg(col("upper_bound") - col("lower_bound")).alias("mean_width"),
    )


def _with_interval_bounds(
    forecasts: DataFrame, training: DataFrame, keywords: Keywords, coverage: float
) -> DataFrame:
    series_keys = ["scope_id", "keyword"]
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    error_scales = materialize(
        _estimate_error_scales(training, keywords), "error-units"
    )
    log_forecast = to_log_scale(col("forecast"))
    calibration = (
        forecast.backtest(training, keywords)
        .dropna(subset="actual")
        .join(error_scales, series_keys)
    )
    # Rounding limits the number of distinct errors, so exact quantiles need little memory.
    scaled_error = F.round(
        (to_log_scale(col("actual")) - log_forecast) / col("unit"), 2
    )
    quantiles = calibration.agg(percentile(scaled_error, quantile_levels)).first()[0]
    q_low, q_high = quantiles or map(NormalDist().inv_cdf, quantile_levels)
    lower, upper = (
        from_log_scale(log_forecast + q * col("unit")) for q in (q_low, q_high)
    )
    return forecasts.join(error_scales, series_keys).select(
        *forecasts.columns,
        least(lower, "forecast").alias("lower_bound"),
        greatest(upper, "forecast").alias("upper_bound"),
    )


def _estimate_error_scales(daily_scores: DataFrame, keywords: Keywords) -> DataFrame:
    weekday_window = Window.partitionBy("scope_id", dayofweek("week")).orderBy("week")

    def weekly_change(column: str) -> Column:
        log_score = to_log_scale(col(column))
        abs_change = F.abs(log_score - lag(log_score).over(weekday_window))
        return (
            when(abs_change > _MAX_CHANGE, _MAX_CHANGE)
            .otherwise(abs_change)
            .cast("decimal(9, 6)")
        )

    changes = daily_scores.withColumns(
        {column: weekly_change(column) for column in keywords.columns}
    )
    error_scales = changes.groupBy("scope_id").agg(
        *(
            ((F.sum(c) + _DEFAULT_CHANGE) / (count(c) + 1)).alias(c)
            for c in keywords.columns
        )
    )
    return unpivot_keywords(
        error_scales, ["scope_id"], keywords, lambda column: {"unit": col(column)}
    )
