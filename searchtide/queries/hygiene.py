"""Queries that profile data quality issues and measure the effects of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import hygiene
from searchtide.plans import quarantine
from searchtide.queries.sql_parts import (
    CLEAN_ROWS,
    DATED_ROWS,
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    TOP_KEYWORD,
    TOTAL_INTEREST,
    render_per_keyword,
    parse_date_sql,
    unpivot_sql,
)
from searchtide.scratch import create_scratch_dir
from searchtide.sources.landed import read_table


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation and return them with one flag per rule."""
    path = f"{create_scratch_dir(spark, 'quarantine')}/trends"
    return quarantine.quarantine_bad_rows(
        read_table(spark, data_dir, "raw_trends"), path
    )


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT *,
    coalesce(week, '') = '' OR NOT ({SCORES_NOT_NULL}) AS incomplete,
    coalesce(week, '') <> '' AND {parse_date_sql("week")} IS NULL AS bad_date,
    coalesce(least({SCORE_COLUMNS}) < 0 OR greatest({SCORE_COLUMNS}) > 100, false) AS out_of_range,
    coalesce({TOTAL_INTEREST} <= 0, false) AS non_positive
FROM raw_trends WHERE incomplete OR bad_date OR out_of_range OR non_positive
"""


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete and silver-eligible landed rows for each request."""
    return hygiene.cleaning_losses(read_table(spark, data_dir, "interest_responses"))


CLEANING_LOSSES_SQL = f"""
SELECT scope_id, request_id, count(*) AS raw_rows,
    count(*) - count(DISTINCT version) AS duplicate_rows,
    count(DISTINCT version) FILTER (NOT complete) AS incomplete_rows,
    count(DISTINCT version) FILTER (complete) AS silver_rows,
    count(DISTINCT date) FILTER (complete) AS silver_dates
FROM (
    SELECT *, struct_pack(date, {SCORE_COLUMNS}) AS version, date IS NOT NULL AND {SCORES_NOT_NULL} AS complete
    FROM interest_responses
)
GROUP BY scope_id, request_id
"""


def score_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed scores per scope and keyword: nulls, zeros, range violations, min and max."""
    return hygiene.score_column_profile(
        read_table(spark, data_dir, "interest_responses")
    )


SCORE_COLUMN_PROFILE_SQL = f"""
SELECT scope_id, keyword, count(*) AS row_count,
    count(*) FILTER (score IS NULL) AS null_count,
    count(*) FILTER (score = 0) AS zero_count,
    count(*) FILTER (score < 0 OR score > 100) AS out_of_range_count,
    count(DISTINCT score) AS distinct_scores, min(score) AS min_score, max(score) AS max_score
FROM {unpivot_sql("interest_responses")} GROUP BY scope_id, keyword
"""


def conflicting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates in each scope that have multiple distinct rows after cleaning."""
    return hygiene.conflicting_dates(read_table(spark, data_dir, "raw_trends"))


CONFLICTING_DATES_SQL = f"""
SELECT scope_id, week, count(*) AS versions, min({TOTAL_INTEREST}) AS min_total, max({TOTAL_INTEREST}) AS max_total,
    greatest({render_per_keyword("max({column})::BIGINT - min({column})")}) AS max_spread
FROM {CLEAN_ROWS} GROUP BY scope_id, week HAVING versions > 1
"""


def missing_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each cleaned series and count the days in them dropped by cleaning."""
    return hygiene.missing_date_gaps(read_table(spark, data_dir, "raw_trends"))


MISSING_DATE_GAPS_SQL = f"""
WITH gaps AS (
    SELECT scope_id, week + 1 AS gap_start,
        lead(week) OVER (PARTITION BY scope_id ORDER BY week) - 1 AS gap_end
    FROM {CLEAN_ROWS} QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    (
        SELECT count(DISTINCT week)::INT FROM {DATED_ROWS}
        WHERE scope_id = gaps.scope_id AND week BETWEEN gap_start AND gap_end
    ) AS dropped_days
FROM gaps
"""


def highest_keyword_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned row's highest-scoring keyword with its stored ``top_keyword``."""
    return hygiene.highest_keyword_by_day(read_table(spark, data_dir, "raw_trends"))


HIGHEST_KEYWORD_BY_DAY_SQL = f"""
SELECT scope_id, week, {TOP_KEYWORD} AS top_keyword,
    CASE ordered[1] {render_per_keyword("WHEN {column} THEN '{name}'", " ")} END AS highest_keyword,
    ordered[1] AS highest_score, ordered[1]::BIGINT - ordered[2] AS margin,
    top_keyword = highest_keyword AS agrees
FROM (SELECT *, list_reverse_sort([{SCORE_COLUMNS}]) AS ordered FROM {CLEAN_ROWS})
"""
