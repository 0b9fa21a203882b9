"""Individual report metrics, computed per scope over its full date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtide.functions import scores
from searchtide.operators import related, summaries
from searchtide.queries.reports import REPORT_TOP_RELATED_SQL, TREND_REPORT_SQL
from searchtide.queries.sql_parts import DATED_ROWS, PARSED_TRENDS
from searchtide.sources.landed import read_table

_ROUNDED_MEAN = "round_even(10 * sum(seo) / count(seo), 0) / 10"


def _build_range_summary(spark: SparkSession, data_dir: str) -> summaries.RangeSummary:
    return summaries.RangeSummary.of(read_table(spark, data_dir, "raw_trends"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trends rows."""
    return summaries.row_count(read_table(spark, data_dir, "raw_trends"))


ROW_COUNT_SQL = "SELECT scope_id, count(*) AS row_count FROM raw_trends GROUP BY ALL"


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows where the focus keyword's score is null."""
    return summaries.null_count(read_table(spark, data_dir, "raw_trends"), "seo")


NULL_COUNT_SQL = (
    "SELECT scope_id, count(*) - count(seo) AS null_count FROM raw_trends GROUP BY ALL"
)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest valid dates."""
    return summaries.date_bounds(read_table(spark, data_dir, "raw_trends"))


DATE_BOUNDS_SQL = f"""
SELECT scope_id, min(week) AS first_week, max(week) AS last_week FROM {PARSED_TRENDS} GROUP BY ALL
"""


def peak_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus keyword's maximum score."""
    return summaries.peak_score(read_table(spark, data_dir, "raw_trends"), "seo")


PEAK_SCORE_SQL = "SELECT scope_id, max(seo) AS peak_score FROM raw_trends GROUP BY ALL"


def mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus keyword's mean score."""
    return summaries.mean_score(read_table(spark, data_dir, "raw_trends"), "seo")


MEAN_SCORE_SQL = "SELECT scope_id, avg(seo) AS mean_score FROM raw_trends GROUP BY ALL"


def round_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus keyword's mean score, rounded half to even to one decimal place."""
    rounded_mean = scores.round_score(col("mean_score"))
    return mean_score(spark, data_dir).withColumn("mean_score", rounded_mean)


ROUND_SCORE_SQL = f"""
SELECT scope_id, {_ROUNDED_MEAN} AS mean_score FROM raw_trends GROUP BY scope_id
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated row count and the focus keyword's peak and rounded mean scores."""
    return _build_range_summary(spark, data_dir).kpi_summary()


KPI_SUMMARY_SQL = f"""
SELECT scope_id, count(week) AS days_tracked, max(seo) AS peak_score,
    {_ROUNDED_MEAN} AS avg_score, 'SEO' AS focus_keyword
FROM (SELECT DISTINCT scope_id FROM raw_trends) LEFT JOIN {DATED_ROWS} USING (scope_id)
GROUP BY scope_id
"""


def keyword_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's mean score."""
    return _build_range_summary(spark, data_dir).keyword_means()


KEYWORD_MEANS_SQL = f"SELECT scope_id, keyword, avg_interest FROM ({TREND_REPORT_SQL})"


def rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by descending mean score."""
    return _build_range_summary(spark, data_dir).rank_keywords()


RANK_KEYWORDS_SQL = f"""
SELECT scope_id, keyword, avg_interest, keyword_rank FROM ({TREND_REPORT_SQL})
"""


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each keyword's scores."""
    return _build_range_summary(spark, data_dir).keyword_totals()


KEYWORD_TOTALS_SQL = (
    f"SELECT scope_id, keyword, total_interest FROM ({TREND_REPORT_SQL})"
)


def keyword_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's total interest and its share of the total across keywords."""
    return _build_range_summary(spark, data_dir).keyword_shares()


KEYWORD_SHARES_SQL = (
    f"SELECT scope_id, keyword, total_interest, share FROM ({TREND_REPORT_SQL})"
)


def top_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten related queries for the SEO keyword, in file order."""
    return related.top_related(read_table(spark, data_dir, "raw_related"), ["SEO"])


TOP_RELATED_SQL = (
    f"SELECT * FROM ({REPORT_TOP_RELATED_SQL}) WHERE source_keyword = 'SEO'"
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw trends rows, sorted by all columns."""
    return summaries.preview(read_table(spark, data_dir, "raw_trends"))


PREVIEW_SQL = "SELECT * FROM raw_trends ORDER BY ALL NULLS LAST LIMIT 5"
