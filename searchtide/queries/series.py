"""Time-series analyses of every scope's raw trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import series
from searchtide.queries.sql_parts import DATED_ROWS, DAILY_SCORES, unpivot_sql
from searchtide.sources.landed import read_table


def interest_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interest by calendar week and month, with period-over-period growth."""
    return series.interest_by_period(read_table(spark, data_dir, "raw_trends"))


INTEREST_BY_PERIOD_SQL = f"""
WITH periods AS (
    SELECT scope_id, keyword, grain, date_trunc(grain, week)::DATE AS period_start,
        count(*)::INT AS day_count, avg(score) AS avg_interest, max(score) AS peak_interest
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {DAILY_SCORES}) GROUP BY ALL
)
SELECT this.*, this.avg_interest / nullif(earlier.avg_interest, 0) AS growth_ratio
FROM periods this LEFT JOIN periods earlier
    ON this.scope_id = earlier.scope_id AND this.keyword = earlier.keyword
    AND this.grain = earlier.grain
    AND earlier.period_start = date_trunc(this.grain, this.period_start - 1)::DATE
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's mean interest by day of week and its ratio to the overall mean."""
    return series.weekday_profile(read_table(spark, data_dir, "raw_trends"))


WEEKDAY_PROFILE_SQL = f"""
SELECT scope_id, keyword, (dayofweek(week) + 1)::INT AS day_of_week, count(*)::INT AS day_count,
    avg(score) AS avg_interest, avg(score) / nullif(any_value(overall), 0) AS weekday_index
FROM (SELECT *, avg(score) OVER (PARTITION BY scope_id, keyword) AS overall FROM {DAILY_SCORES})
GROUP BY ALL
"""


def interest_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing moving averages over 7 and 28 calendar days for each series."""
    return series.interest_moving_average(read_table(spark, data_dir, "raw_trends"))


INTEREST_MOVING_AVERAGE_SQL = f"""
SELECT scope_id, keyword, week, score AS interest,
    avg(score) OVER short AS avg_7d, count(*) OVER short::INT AS days_7d,
    avg(score) OVER long AS avg_28d, count(*) OVER long::INT AS days_28d
FROM {DAILY_SCORES}
WINDOW short AS (PARTITION BY scope_id, keyword ORDER BY week RANGE INTERVAL 6 DAYS PRECEDING),
    long AS (PARTITION BY scope_id, keyword ORDER BY week RANGE INTERVAL 27 DAYS PRECEDING)
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days and null scores in each series by linear interpolation."""
    return series.fill_missing_days(read_table(spark, data_dir, "raw_trends"))


FILL_MISSING_DAYS_SQL = f"""
WITH known AS (
    SELECT scope_id, keyword, week, max(score)::DOUBLE AS score
    FROM {unpivot_sql(DATED_ROWS)} WHERE score IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT scope_id, keyword,
        unnest(generate_series(min(week), max(week), INTERVAL 1 DAY))::DATE AS week
    FROM known GROUP BY scope_id, keyword
)
SELECT c.*,
    CASE WHEN a.week = b.week THEN a.score
        ELSE a.score + (b.score - a.score) * (c.week - a.week) / (b.week - a.week)
    END AS interest,
    a.week <> b.week AS filled
FROM calendar c
ASOF JOIN known a ON a.scope_id = c.scope_id AND a.keyword = c.keyword AND c.week >= a.week
ASOF JOIN known b ON b.scope_id = c.scope_id AND b.keyword = c.keyword AND c.week <= b.week
"""


def interest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which interest is at least twice the median of the previous 28 days."""
    return series.interest_spikes(read_table(spark, data_dir, "raw_trends"))


INTEREST_SPIKES_SQL = f"""
SELECT *, interest / baseline AS lift
FROM (
    SELECT scope_id, keyword, week, score AS interest,
        median(score::DOUBLE) OVER recent AS baseline, count(*) OVER recent::INT AS baseline_days
    FROM {DAILY_SCORES}
    WINDOW recent AS (
        PARTITION BY scope_id, keyword ORDER BY week
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE baseline_days >= 14 AND baseline > 0 AND interest >= 2 * baseline
"""


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days with the same top keyword, and the previous leader."""
    return series.leader_streaks(read_table(spark, data_dir, "raw_trends"))


LEADER_STREAKS_SQL = f"""
WITH leaders AS (
    SELECT scope_id, week, first(keyword ORDER BY score DESC, place) AS keyword
    FROM {DAILY_SCORES} GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(lag(week) OVER days < week - 1 OR lag(keyword) OVER days <> keyword, true)
        AS opens
    FROM leaders WINDOW days AS (PARTITION BY scope_id ORDER BY week)
),
dated AS (
    SELECT *, max(week) FILTER (opens) OVER (PARTITION BY scope_id ORDER BY week) AS first_week
    FROM marked
)
SELECT scope_id, first_week, max(week) AS last_week, keyword, count(*)::INT AS day_count,
    lag(keyword) OVER (PARTITION BY scope_id ORDER BY first_week) AS previous_keyword
FROM dated GROUP BY scope_id, first_week, keyword
"""


def keyword_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of each keyword pair at lags of -7 to 7 days."""
    return series.keyword_lead_lag(read_table(spark, data_dir, "raw_trends"))


KEYWORD_LEAD_LAG_SQL = f"""
WITH days AS {DAILY_SCORES}
SELECT a.scope_id, a.keyword AS keyword_a, b.keyword AS keyword_b, lag_days,
    count(*)::INT AS day_pairs,
    CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        THEN corr(a.score, b.score)
    END AS correlation
FROM (SELECT *, unnest(range(-7, 8))::INT AS lag_days FROM days) a
JOIN days b ON a.scope_id = b.scope_id AND b.week = a.week + lag_days AND a.place < b.place
GROUP BY 1, 2, 3, 4 HAVING day_pairs >= 3
"""


def interest_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in the mean of each series."""
    return series.interest_level_shift(read_table(spark, data_dir, "raw_trends"))


INTEREST_LEVEL_SHIFT_SQL = f"""
WITH cuts AS (
    SELECT scope_id, keyword, week,
        count(*) OVER earlier AS n1, sum(score) OVER earlier AS sum1,
        count(*) OVER later AS n2, sum(score) OVER later AS sum2
    FROM {DAILY_SCORES}
    WINDOW days AS (PARTITION BY scope_id, keyword ORDER BY week),
        earlier AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT scope_id, keyword, week AS shift_week, n1::INT AS days_before, n2::INT AS days_after,
    sum1 / n1 AS mean_before, sum2 / n2 AS mean_after
FROM cuts WHERE n1 >= 7 AND n2 >= 7
QUALIFY 1 = row_number() OVER (
    PARTITION BY scope_id, keyword
    ORDER BY (sum1 * sum1 * n2 + sum2 * sum2 * n1) * 1000000000000 // (n1 * n2) DESC, week
)
"""


def interest_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to identify rising or declining interest."""
    return series.interest_trend_fit(read_table(spark, data_dir, "raw_trends"))


INTEREST_TREND_FIT_SQL = f"""
SELECT scope_id, keyword, count(*)::INT AS day_count,
    regr_slope(score, day) AS slope_per_day, regr_intercept(score, day) AS fitted_last,
    CASE WHEN min(score) < max(score) THEN regr_r2(score, day) END AS r_squared
FROM (SELECT *, week - max(week) OVER (PARTITION BY scope_id) AS day FROM {DAILY_SCORES})
GROUP BY scope_id, keyword HAVING day_count >= 2
"""
