"""Individual data quality checks, run per scope on raw trends before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.scores import total_interest
from searchtide.keywords import MARKETING
from searchtide.operators import checks
from searchtide.operators.clean import to_silver
from searchtide.plans.audit import ROW_COUNT_THRESHOLD, build_raw_checks
from searchtide.queries.audits import AUDIT_LAYERS_SQL
from searchtide.queries.sql_parts import (
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    TOTAL_INTEREST,
    build_scorecard_sql,
)
from searchtide.sources.landed import read_with_stored_schema, read_table

_DISTINCT_ROW_COUNT = f"count(DISTINCT struct_pack(week, {SCORE_COLUMNS}))"


def _run_raw_checks(
    spark: SparkSession, data_dir: str, *raw_checks: checks.Check
) -> DataFrame:
    raw_df = read_with_stored_schema(spark, data_dir, "raw_trends")
    if set(MARKETING.columns) <= set(raw_df.columns):
        raw_df = raw_df.withColumn("total_interest", total_interest())
    silver_df = to_silver(read_table(spark, data_dir, "raw_trends"))
    return checks.run_checks({"raw": raw_df, "silver": silver_df}, {"raw": raw_checks})


def _build_check_sql(
    check_name: str, observed_expr: str, pass_condition: str = "= 0"
) -> str:
    return f"""
SELECT scope_id, 1 AS check_id, 'raw' AS layer, '{check_name}' AS check_name,
    {observed_expr} AS observed, {observed_expr} {pass_condition} AS passed
FROM raw_trends GROUP BY scope_id
"""


def check_rows_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scope's row count exceeds the threshold for a complete response."""
    return _run_raw_checks(
        spark, data_dir, checks.check_row_count_above(ROW_COUNT_THRESHOLD)
    )


CHECK_ROWS_ABOVE_SQL = _build_check_sql("more than 50 rows", "count(*)", "> 50")


def check_has_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the schema has a ``week`` column."""
    return _run_raw_checks(spark, data_dir, checks.check_has_column("week"))


CHECK_HAS_COLUMN_SQL = _build_check_sql(
    "has column week",
    "(SELECT count(*) FROM (DESCRIBE raw_trends) WHERE column_name = 'week')",
    "= 1",
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the focus keyword's score is never null."""
    return _run_raw_checks(spark, data_dir, checks.check_not_null("seo"))


CHECK_NOT_NULL_SQL = _build_check_sql("seo is never null", "count(*) - count(seo)")


def check_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the focus keyword's scores are between 0 and 100."""
    return _run_raw_checks(spark, data_dir, checks.check_in_range("seo"))


CHECK_IN_RANGE_SQL = _build_check_sql(
    "seo is from 0 to 100", "count(*) FILTER (seo < 0 OR seo > 100)"
)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``total_interest`` is positive for every row with no null scores."""
    return _run_raw_checks(spark, data_dir, checks.check_positive("total_interest"))


CHECK_POSITIVE_SQL = _build_check_sql(
    "total_interest is positive", f"count(*) FILTER ({TOTAL_INTEREST} <= 0)"
)


def check_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that there are no duplicate rows."""
    return _run_raw_checks(spark, data_dir, checks.check_unique_rows())


CHECK_UNIQUE_ROWS_SQL = _build_check_sql(
    "no repeated rows", f"count(*) - {_DISTINCT_ROW_COUNT}"
)


def check_same_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw and silver row counts match, so cleaning would drop no rows."""
    return _run_raw_checks(spark, data_dir, checks.check_row_count_matches("silver"))


CHECK_SAME_COUNT_SQL = _build_check_sql(
    "as many rows as silver",
    f"count(*) - {_DISTINCT_ROW_COUNT} FILTER (week <> '' AND {SCORES_NOT_NULL})",
)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard raw-layer checks for every scope, including those with no raw rows."""
    raw_df = read_with_stored_schema(spark, data_dir, "raw_trends")
    scopes_df = read_table(spark, data_dir, "request_scopes")
    return checks.run_checks(
        {"raw": raw_df}, {"raw": build_raw_checks("seo")}, expected=scopes_df
    )


RUN_CHECKS_SQL = f"SELECT * FROM ({AUDIT_LAYERS_SQL}) WHERE layer = 'raw'"


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five standard raw-layer checks per scope."""
    return checks.quality_score(run_checks(spark, data_dir)).drop("failed_names")


QUALITY_SCORE_SQL = build_scorecard_sql(RUN_CHECKS_SQL)
