"""Time-series analyses of raw trends.

All of them first reduce a scope to one row per calendar day, which takes the weight out of hot
scopes, and then shuffle once more, by scope. Keywords stay side by side as columns until the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    try_multiply,
    unix_date,
    var_pop,
    when,
)

from searchtide.functions.dates import day_of_week
from searchtide.functions.scores import any_of, top_keyword
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import compute_daily_scores, aggregate_daily_max
from searchtide.operators.parts import repartition_by_size, aggregate_partitioned
from searchtide.operators.reshape import (
    explode_records,
    filter_dates,
    unpivot_keywords,
    to_long,
    with_pushdown_barrier,
)

# Anything smaller is rounding noise. Whole-number scores that vary at all vary by more.
EPSILON = 1e-9


def interest_by_period(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Mean and peak interest per calendar week and month, with growth over the period before."""
    grains = explode_records(
        {"grain": lit(grain), "period_start": trunc("week", grain)}
        for grain in ("week", "month")
    )
    periods = (
        _prepare_daily_series(raw, keywords)
        .select("*", grains)
        .groupBy("scope_id", "grain", "period_start")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            *(avg(column).alias(f"{column}_mean") for column in keywords.columns),
            *(F.max(column).alias(f"{column}_peak") for column in keywords.columns),
        )
    )
    in_order = Window.partitionBy("scope_id", "grain").orderBy("period_start")
    one_back = when(col("grain") == "week", date_sub("period_start", 7)).otherwise(
        add_months("period_start", -1)
    )
    adjacent = lag("period_start").over(in_order) == one_back
    before = {
        f"{column}_before": when(adjacent, lag(f"{column}_mean").over(in_order))
        for column in keywords.columns
    }
    return unpivot_keywords(
        periods.withColumns(before),
        ["scope_id"],
        keywords,
        lambda column: {
            **_passthrough_columns("grain", "period_start", "day_count"),
            "avg_interest": col(f"{column}_mean"),
            "peak_interest": col(f"{column}_peak"),
            "growth_ratio": try_divide(f"{column}_mean", f"{column}_before"),
        },
    )


def weekday_profile(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Mean interest per day of the week, and its ratio to the series' overall mean."""
    weekdays = (
        _prepare_daily_series(raw, keywords)
        .groupBy("scope_id", day_of_week(col("week")).alias("day_of_week"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            *(F.sum(column).alias(column) for column in keywords.columns),
        )
    )
    scope = Window.partitionBy("scope_id")
    overall = {
        f"{column}_overall": F.sum(column).over(scope) / F.sum("day_count").over(scope)
        for column in keywords.columns
    }

    def profile(column: str) -> dict[str, Column]:
        mean = col(column) / col("day_count")
        return {
            **_passthrough_columns("day_of_week", "day_count"),
            "avg_interest": mean,
            "weekday_index": try_divide(mean, f"{column}_overall"),
        }

    return unpivot_keywords(
        weekdays.withColumns(overall), ["scope_id"], keywords, profile
    )


def interest_moving_average(
    raw: DataFrame, keywords: Keywords = MARKETING, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Trailing means over ``spans`` calendar days. Missing days are skipped, not taken as zero."""

    def trailing_sum(value: Column, span: int) -> Column:
        # Two running sums cost the same for any span, where a sliding frame is re-added per row.
        def up_to(offset: int) -> Column:
            return F.sum(value).over(
                _scope_day_window().rangeBetween(Window.unboundedPreceding, offset)
            )

        return up_to(0) - coalesce(up_to(-span), lit(0))

    sums = {
        f"days_{span}d": trailing_sum(lit(1), span).cast("int") for span in spans
    } | {
        f"{column}_{span}d": trailing_sum(col(column), span)
        for column in keywords.columns
        for span in spans
    }

    def smoothed(column: str) -> dict[str, Column]:
        fields = {"week": col("week"), "interest": col(column)}
        for span in spans:
            fields[f"avg_{span}d"] = col(f"{column}_{span}d") / col(f"days_{span}d")
            fields[f"days_{span}d"] = col(f"days_{span}d")
        return fields

    return unpivot_keywords(
        _prepare_daily_series(raw, keywords).withColumns(sums),
        ["scope_id"],
        keywords,
        smoothed,
    )


def fill_missing_days(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Every day of every series, with unknown scores interpolated between the nearest known."""
    days = aggregate_partitioned(
        filter_dates(raw),
        ["scope_id", "week"],
        lambda part: aggregate_daily_max(part, keywords),
    )
    # The window sorts a row for every keyword of a day.
    days = repartition_by_size(days, ["scope_id"], raw.count() * len(keywords.columns))
    in_order = Window.partitionBy("scope_id", "keyword").orderBy("week")
    score = col("interest").cast("double")
    stretches = (
        to_long(days, keywords=keywords)
        .filter(score.isNotNull())
        .withColumns(
            {
                "length": coalesce(
                    datediff(lead("week").over(in_order), "week"), lit(1)
                ),
                "rise": coalesce(lead(score).over(in_order) - score, lit(0.0)),
            }
        )
    )
    step = col("step")
    steps = explode(sequence(lit(0), col("length") - 1)).alias("step")
    return stretches.select("*", steps).select(
        "scope_id",
        "keyword",
        date_add("week", step).alias("week"),
        (score + col("rise") * step / col("length")).alias("interest"),
        (step > 0).alias("filled"),
    )


def interest_spikes(
    raw: DataFrame,
    keywords: Keywords = MARKETING,
    lookback: int = 28,
    min_days: int = 14,
    min_lift: float = 2.0,
) -> DataFrame:
    """Days scoring at least ``min_lift`` times the median of the ``lookback`` days before."""
    place = row_number().over(_scope_day_window())
    too_old = F.count("*").over(
        _scope_day_window().rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    days = _prepare_daily_series(raw, keywords).withColumn(
        "baseline_days", (place - 1 - too_old).cast("int")
    )
    # With a series in one array, a day's baseline is a slice of it instead of a window of its own.
    in_order = sort_array(
        collect_list(struct("week", "baseline_days", *keywords.columns))
    )
    packed = unpivot_keywords(
        days.groupBy("scope_id").agg(in_order.alias("days")),
        ["scope_id", "days"],
        keywords,
        lambda column: {"scores": col("days")[column]},
    )
    count = col("day.baseline_days")
    recent = sort_array(F.slice("scores", col("index") + 1 - count, count))
    lower, upper = (
        get("recent", shiftright(n, 1)).cast("double") for n in (count - 1, count)
    )
    each_day = packed.select("*", posexplode("days").alias("index", "day"))
    scored = with_pushdown_barrier(
        each_day.filter(count >= min_days),
        {"recent": recent, "interest": get("scores", "index")},
    ).withColumn("baseline", (lower + upper) / 2)
    interest = col("interest")
    baseline = col("baseline")
    return (
        scored.filter((baseline > 0) & (interest >= min_lift * baseline))
        .select(
            "scope_id",
            "keyword",
            "day.week",
            "interest",
            "baseline",
            "day.baseline_days",
        )
        .withColumn("lift", interest / baseline)
    )


def leader_streaks(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Runs of consecutive days on which one keyword scored highest, and whom each followed."""
    in_order = Window.partitionBy("scope_id").orderBy("first_week")
    same_leader = Window.partitionBy("scope_id", "keyword").orderBy("day")
    # Along a streak the day and the count of days led rise together, so their difference is fixed.
    led = (
        _prepare_daily_series(raw, keywords)
        .withColumn("keyword", top_keyword(keywords, "argmax"))
        .withColumn("streak", col("day") - row_number().over(same_leader))
    )
    streaks = led.groupBy("scope_id", "keyword", "streak").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").cast("int").alias("day_count"),
    )
    previous = lag("keyword").over(in_order).alias("previous_keyword")
    return streaks.select(
        "scope_id", "first_week", "last_week", "keyword", "day_count", previous
    )


def keyword_lead_lag(
    raw: DataFrame, keywords: Keywords = MARKETING, max_lag: int = 7, min_pairs: int = 3
) -> DataFrame:
    """The correlation of each keyword with each later one, shifted by up to ``max_lag`` days."""
    nearby = collect_list(struct("day", *keywords.columns)).over(
        _scope_day_window().rangeBetween(-max_lag, max_lag)
    )
    paired = (
        _prepare_daily_series(raw, keywords)
        .withColumn("nearby", nearby)
        .select("*", explode("nearby").alias("shifted"))
    )
    pairs = list(combinations(keywords, 2))

    def correlation(a: str, b: str) -> Column:
        var_a = var_pop(a)
        var_b = var_pop(f"shifted.{b}")
        value = covar_pop(a, f"shifted.{b}") / sqrt(var_a * var_b)
        return when(least(var_a, var_b) > EPSILON, value)

    lag_days = (col("shifted.day") - col("day")).alias("lag_days")
    lags = paired.groupBy("scope_id", lag_days).agg(
        F.count("*").cast("int").alias("day_pairs"),
        *(
            correlation(a.column, b.column).alias(f"pair_{n}")
            for n, (a, b) in enumerate(pairs)
        ),
    )
    per_pair = explode_records(
        {
            "keyword_a": lit(a.name),
            "keyword_b": lit(b.name),
            **_passthrough_columns("lag_days", "day_pairs"),
            "correlation": _snap_to_zero(col(f"pair_{n}")),
        }
        for n, (a, b) in enumerate(pairs)
    )
    return lags.filter(col("day_pairs") >= min_pairs).select("scope_id", per_pair)


def interest_level_shift(
    raw: DataFrame, keywords: Keywords = MARKETING, min_days: int = 7
) -> DataFrame:
    """The cut of each series into two levels that leaves the least squared error.

    That is the cut with the greatest ``contrast² / (days_before · days_after)``, where the
    contrast is ``days_after · sum_before - days_before · sum_after``. Floating point finds the
    near-best cuts; among those, whole-number arithmetic decides, so the earliest wins a true tie.
    """
    earlier = _scope_day_window().rowsBetween(Window.unboundedPreceding, -1)
    whole = _scope_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parts = {}
    for name, value in {
        "days": lit(1),
        **_passthrough_columns(*keywords.columns),
    }.items():
        parts[f"{name}_before"] = F.sum(value).over(earlier)
        parts[f"{name}_after"] = F.sum(value).over(whole) - F.sum(value).over(earlier)
    days_before = col("days_before")
    days_after = col("days_after")

    def contrast(column: str, number_type: str) -> Column:
        before = col(f"{column}_before")
        after = col(f"{column}_after")
        return days_after * before.cast(number_type) - days_before * after.cast(
            number_type
        )

    gains = {
        f"{column}_gain": contrast(column, "double") ** 2 / (days_before * days_after)
        for column in keywords.columns
    }
    near_best = {
        f"{gain}_near_best": col(gain) >= F.max(gain).over(whole) * (1 - EPSILON)
        for gain in gains
    }
    cuts = (
        _prepare_daily_series(raw, keywords)
        .withColumns(parts)
        .filter(least(days_before, days_after) >= min_days)
        .withColumns(gains)
        .withColumns(near_best)
        .filter(any_of(map(col, near_best)))
    )
    finalists = unpivot_keywords(
        cuts,
        ["scope_id"],
        keywords,
        lambda column: {
            "shift_week": col("week"),
            "days_before": days_before.cast("int"),
            "days_after": days_after.cast("int"),
            "mean_before": col(f"{column}_before") / days_before,
            "mean_after": col(f"{column}_after") / days_after,
            "contrast": contrast(column, "decimal(17,0)"),
            "near_best": col(f"{column}_gain_near_best"),
        },
    ).filter("near_best")
    square = try_multiply("contrast", "contrast")
    size = days_before.cast("bigint") * days_after
    exactly = Window.partitionBy("scope_id", "keyword").orderBy(
        ((square - square % size) / size).desc(),
        ((square % size).cast("double") / size).desc(),
        "shift_week",
    )
    ranked = finalists.withColumn("place", row_number().over(exactly))
    return ranked.filter(col("place") == 1).drop("contrast", "near_best", "place")


def interest_trend_fit(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """The least-squares line of each series: its slope, its value on the last day, and its fit."""
    figures = [F.count("*").cast("int").alias("day_count")]
    for column in keywords.columns:
        covariance = covar_pop("day", column)
        variance = var_pop(column)
        slope = try_divide(covariance, var_pop("day"))
        figures += [
            slope.alias(f"{column}_slope"),
            (avg(column) + slope * (F.max("day") - avg("day"))).alias(f"{column}_last"),
            when(variance > EPSILON, slope * covariance / variance).alias(
                f"{column}_fit"
            ),
        ]
    lines = _prepare_daily_series(raw, keywords).groupBy("scope_id").agg(*figures)
    return unpivot_keywords(
        lines.filter(col("day_count") >= 2),
        ["scope_id"],
        keywords,
        lambda column: {
            "day_count": col("day_count"),
            "slope_per_day": _snap_to_zero(col(f"{column}_slope")),
            "fitted_last": _snap_to_zero(col(f"{column}_last")),
            "r_squared": _snap_to_zero(col(f"{column}_fit")),
        },
    )


def _prepare_daily_series(raw: DataFrame, keywords: Keywords) -> DataFrame:
    """Day scores with a ``day`` number, partitioned so that no later step by scope shuffles."""
    return (
        compute_daily_scores(raw, keywords)
        .repartition("scope_id")
        .withColumn("day", unix_date("week"))
    )


def _scope_day_window() -> WindowSpec:
    return Window.partitionBy("scope_id").orderBy("day")


def _passthrough_columns(*columns: str) -> dict[str, Column]:
    return {column: col(column) for column in columns}


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
