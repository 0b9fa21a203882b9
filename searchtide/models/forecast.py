"""Short-range forecasts of daily interest from a recent level and weekly seasonality.

The model is fitted on a log scale, which dampens spikes and makes seasonality an additive offset
per day of the week. The level is an exponentially weighted mean of the deseasonalized scores. Both
are computed from plain sums, so all series are fitted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    when,
)

from searchtide.functions.dates import day_of_week
from searchtide.functions.scores import HIGHEST_SCORE, LOWEST_SCORE
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.reshape import unpivot_keywords

HORIZON_DAYS = 14
MIN_TRAINING_DAYS = 28
HALF_LIFE_DAYS = 7

# Added before the log transform so that scores near zero do not distort the fit.
_LOG_OFFSET = 5


def backtest(daily_scores: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Hold out each scope's last two weeks and return the actuals alongside their forecasts."""
    forecasts = _compute_forecasts(daily_scores, keywords, held_out=HORIZON_DAYS)
    return unpivot_keywords(
        forecasts.join(daily_scores, ["scope_id", "week"], "left"),
        ["scope_id"],
        keywords,
        lambda column: {
            "week": col("week"),
            "actual": col(column),
            "forecast": col(f"{column}_forecast"),
        },
    )


def forecast_ahead(
    daily_scores: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Forecast the two weeks after the last day of each scope with enough history to backtest."""
    return unpivot_keywords(
        _compute_forecasts(daily_scores, keywords, held_out=0),
        ["scope_id"],
        keywords,
        lambda column: {"week": col("week"), "forecast": col(f"{column}_forecast")},
    )


def to_log_scale(score: Column) -> Column:
    """Clip a score to the valid range and transform it to the model's log scale."""
    return log(_clip_score(score) + _LOG_OFFSET)


def from_log_scale(value: Column) -> Column:
    """Convert a log-scale value back to a clipped score, rounded to two decimals."""
    return F.round(_clip_score(exp(value) - _LOG_OFFSET), 2)


def _compute_forecasts(
    daily_scores: DataFrame, keywords: Keywords, held_out: int
) -> DataFrame:
    """Return wide-format forecasts, excluding each scope's last ``held_out`` days from training."""
    scope_window = Window.partitionBy("scope_id")
    age_days = datediff("last_week", "week")
    training = (
        daily_scores.withColumn("last_week", F.max("week").over(scope_window))
        .withColumns(
            {
                "history": count_if(age_days >= HORIZON_DAYS).over(scope_window),
                "youngest": F.min(when(age_days >= held_out, age_days)).over(
                    scope_window
                ),
            }
        )
        .filter((col("history") >= MIN_TRAINING_DAYS) & (age_days >= held_out))
        .withColumn("weight", F.pow(0.5, (age_days - col("youngest")) / HALF_LIFE_DAYS))
        .withColumns({c: to_log_scale(col(c)) for c in keywords.columns})
    )
    weekday = day_of_week(col("week"))
    weekday_sums = training.groupBy(
        "scope_id", "last_week", weekday.alias("weekday")
    ).agg(
        count("*").alias("days"),
        F.sum("weight").alias("weight"),
        *(F.sum(c).alias(c) for c in keywords.columns),
        *(F.sum(col("weight") * col(c)).alias(f"{c}_recent") for c in keywords.columns),
    )

    def seasonal_offset(column: str) -> Column:
        """Return the weekday offset; a pseudo-count shrinks sparse weekdays toward the mean."""
        mean = F.sum(column).over(scope_window) / F.sum("days").over(scope_window)
        return (col(column) - col("days") * mean) / (col("days") + 1)

    def level(column: str) -> Column:
        return F.sum(col(f"{column}_recent") - col("weight") * col(column)) / F.sum(
            "weight"
        )

    seasonality = map_from_entries(
        collect_list(struct("weekday", struct(*keywords.columns)))
    )
    models = (
        weekday_sums.withColumns(
            {column: seasonal_offset(column) for column in keywords.columns}
        )
        .groupBy("scope_id", "last_week")
        .agg(
            seasonality.alias("rhythm"),
            *(level(c).alias(f"{c}_level") for c in keywords.columns),
        )
    )

    def forecast(column: str) -> Column:
        seasonal = coalesce(col("rhythm")[weekday][column], lit(0.0))
        return from_log_scale(col(f"{column}_level") + seasonal).alias(
            f"{column}_forecast"
        )

    days_ahead = explode(sequence(lit(1 - held_out), lit(HORIZON_DAYS - held_out)))
    return (
        models.withColumn("ahead", days_ahead)
        .withColumn("week", date_add("last_week", "ahead"))
        .select("scope_id", "week", *map(forecast, keywords.columns))
    )


def _clip_score(score: Column) -> Column:
    return least(greatest(score, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
