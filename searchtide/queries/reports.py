"""Queries that build the dashboard datasets for every scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators.related import top_related
from searchtide.operators.reshape import filter_dates, to_long
from searchtide.operators.summaries import RangeSummary
from searchtide.plans.report import write_trend_report
from searchtide.queries.sql_parts import DATED_ROWS, TRACKED_KEYWORDS, unpivot_sql
from searchtide.scratch import create_scratch_dir
from searchtide.sources.landed import read_table, tracked_keywords

# Date range and keywords used by the individual panel queries below.
REPORT_PERIOD = ("2026-02-01", "2026-02-28")
CHART_KEYWORDS = ("SEO", "content_marketing", "email_marketing")


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six datasets for all dates and return mean, rank, total and share per keyword."""
    return write_trend_report(
        read_table(spark, data_dir, "raw_trends"),
        read_table(spark, data_dir, "raw_related"),
        tracked_keywords(spark, data_dir),
        create_scratch_dir(spark, "report"),
    )


TREND_REPORT_SQL = f"""
WITH figures AS (
    SELECT scope_id, keyword, min(week) AS first_week, max(week) AS last_week,
        avg(score) AS avg_interest, coalesce(sum(score), 0)::BIGINT AS total_interest
    FROM (SELECT DISTINCT scope_id, keyword FROM {unpivot_sql("raw_trends")})
    LEFT JOIN {unpivot_sql(DATED_ROWS)} USING (scope_id, keyword)
    GROUP BY ALL
)
SELECT scope_id, keyword, first_week, last_week, avg_interest,
    row_number() OVER (
        PARTITION BY scope_id ORDER BY avg_interest DESC NULLS LAST, keyword
    )::INT AS keyword_rank,
    total_interest,
    total_interest / nullif(sum(total_interest) OVER (PARTITION BY scope_id), 0) AS share
FROM figures
"""


def report_rows_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned raw rows within the report period."""
    return filter_dates(read_table(spark, data_dir, "raw_trends"), *REPORT_PERIOD)


REPORT_ROWS_IN_RANGE_SQL = f"""
SELECT * FROM {DATED_ROWS} WHERE week BETWEEN DATE '{REPORT_PERIOD[0]}' AND DATE '{REPORT_PERIOD[1]}'
"""


def report_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report period's row count and the focus keyword's peak and rounded mean score."""
    return RangeSummary.of(
        read_table(spark, data_dir, "raw_trends"), *REPORT_PERIOD
    ).kpi_summary()


REPORT_KPI_CARDS_SQL = f"""
SELECT scope_id, count(week) AS days_tracked, max(seo) AS peak_score,
    round_even(10 * sum(seo) / count(seo), 0) / 10 AS avg_score, 'SEO' AS focus_keyword
FROM (SELECT DISTINCT scope_id FROM raw_trends)
LEFT JOIN ({REPORT_ROWS_IN_RANGE_SQL}) USING (scope_id)
GROUP BY scope_id
"""


def report_interest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the charted keywords' scores in the report period for the line chart."""
    return to_long(report_rows_in_range(spark, data_dir), CHART_KEYWORDS)


REPORT_INTEREST_SERIES_SQL = f"""
SELECT scope_id, week, keyword, score AS interest
FROM {unpivot_sql(f"({REPORT_ROWS_IN_RANGE_SQL})")} WHERE keyword IN {CHART_KEYWORDS}
"""


def report_top_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten related queries per scope and tracked keyword, in file order."""
    related_df = read_table(spark, data_dir, "raw_related")
    return top_related(related_df, tracked_keywords(spark, data_dir))


REPORT_TOP_RELATED_SQL = f"""
SELECT scope_id, source_keyword,
    row_number() OVER (PARTITION BY scope_id, source_keyword ORDER BY line_no)::INT AS source_pos,
    query, value
FROM raw_related WHERE source_keyword IN {TRACKED_KEYWORDS} QUALIFY source_pos <= 10
"""
