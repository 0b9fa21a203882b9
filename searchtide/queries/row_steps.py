"""Queries that run each row-level transformation in isolation so its output can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from searchtide.functions import dates, scores
from searchtide.operators import clean, ingest, related, reshape
from searchtide.queries.reports import CHART_KEYWORDS, REPORT_PERIOD
from searchtide.queries.sql_parts import (
    DATED_ROWS,
    PARSED_TRENDS,
    SCORES_NOT_NULL,
    TOP_KEYWORD,
    TOTAL_INTEREST,
    parse_date_sql,
    unpivot_sql,
)
from searchtide.sources.landed import read_table

_WEEK_DATE = parse_date_sql("week")


def _select_trends_with_column(
    name: str, expr: Column, spark: SparkSession, data_dir: str
) -> DataFrame:
    return read_table(spark, data_dir, "raw_trends").select(
        "scope_id", "week", expr.alias(name)
    )


def drop_partial_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ``is_partial`` column from the interest responses, keeping partial rows."""
    return ingest.drop_partial_flag(read_table(spark, data_dir, "interest_responses"))


DROP_PARTIAL_FLAG_SQL = "SELECT * EXCLUDE (is_partial) FROM interest_responses"


def name_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``date`` to ``week`` in the interest responses to match the layer schemas."""
    return ingest.name_time_column(read_table(spark, data_dir, "interest_responses"))


NAME_TIME_COLUMN_SQL = "SELECT * RENAME (date AS week) FROM interest_responses"


def skip_missing_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the related responses with a non-empty ``top`` list, with their entry counts."""
    non_empty_df = ingest.skip_missing_related(
        read_table(spark, data_dir, "related_responses")
    )
    return non_empty_df.select(
        "request_id", "scope_id", "keyword", size("top").alias("entries")
    )


SKIP_MISSING_RELATED_SQL = """
SELECT request_id, scope_id, keyword, len(top)::INT AS entries
FROM related_responses WHERE entries > 0
"""


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed related-query lists and tag each entry with its source keyword."""
    responses_df = read_table(spark, data_dir, "related_responses")
    entries_df = ingest.explode_list_entries(
        responses_df, "scope_id", "request_id", "keyword"
    )
    return ingest.tag_source(entries_df, col("keyword")).drop("keyword")


TAG_SOURCE_SQL = """
SELECT scope_id, request_id, generate_subscripts(top, 1)::INT AS source_pos,
    unnest(top).query AS query, unnest(top).value AS value, keyword AS source_keyword
FROM related_responses
"""


def union_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and landed related queries, keeping duplicates."""
    stored_df = read_table(spark, data_dir, "raw_related")
    return ingest.union_related([stored_df, tag_source(spark, data_dir)])


UNION_RELATED_SQL = f"SELECT * FROM raw_related UNION ALL BY NAME {TAG_SOURCE_SQL}"


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored related queries by an exact match on one source keyword."""
    return related.filter_source(read_table(spark, data_dir, "raw_related"), "SEO")


FILTER_SOURCE_SQL = "SELECT * FROM raw_related WHERE source_keyword = 'SEO'"


def project_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scope, query and value columns from the stored related queries."""
    return related.project_related(read_table(spark, data_dir, "raw_related"))


PROJECT_RELATED_SQL = "SELECT scope_id, query, value FROM raw_related"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw trend rows that are missing the week or any score."""
    return clean.drop_incomplete_rows(read_table(spark, data_dir, "raw_trends"))


DROP_INCOMPLETE_SQL = f"SELECT * FROM raw_trends WHERE week <> '' AND {SCORES_NOT_NULL}"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the raw trends."""
    return clean.drop_duplicate_rows(read_table(spark, data_dir, "raw_trends"))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_trends"


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trend rows where the focus keyword's score is null."""
    return clean.null_rows(read_table(spark, data_dir, "raw_trends"), "seo")


NULL_ROWS_SQL = "SELECT * FROM raw_trends WHERE seo IS NULL"


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trend rows where the focus keyword's score is outside the 0-100 range."""
    return clean.out_of_range_rows(read_table(spark, data_dir, "raw_trends"), "seo")


OUT_OF_RANGE_ROWS_SQL = "SELECT * FROM raw_trends WHERE seo < 0 OR seo > 100"


def total_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each raw row's scores. The total is null if any score is null."""
    return _select_trends_with_column(
        "total_interest", scores.total_interest(), spark, data_dir
    )


TOTAL_INTEREST_SQL = (
    f"SELECT scope_id, week, {TOTAL_INTEREST} AS total_interest FROM raw_trends"
)


def non_positive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trend rows whose total interest is zero or negative."""
    return clean.non_positive_rows(total_interest(spark, data_dir), "total_interest")


NON_POSITIVE_ROWS_SQL = f"{TOTAL_INTEREST_SQL} WHERE total_interest <= 0"


def top_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw row's top keyword using the same rule as the stored layers."""
    return _select_trends_with_column(
        "top_keyword", scores.top_keyword(), spark, data_dir
    )


TOP_KEYWORD_SQL = f"SELECT scope_id, week, {TOP_KEYWORD} AS top_keyword FROM raw_trends"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's ``week`` string alongside its parsed date."""
    return _select_trends_with_column(
        "date", dates.parse_date(col("week")), spark, data_dir
    )


PARSE_DATE_SQL = f"SELECT scope_id, week, {_WEEK_DATE} AS date FROM raw_trends"


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's day of the week (1 = Sunday)."""
    day_of_week_col = dates.day_of_week(dates.parse_date(col("week")))
    return _select_trends_with_column("day_of_week", day_of_week_col, spark, data_dir)


DAY_OF_WEEK_SQL = f"""
SELECT scope_id, week, (dayofweek({_WEEK_DATE}) + 1)::INT AS day_of_week FROM raw_trends
"""


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's month number (1 = January)."""
    month_col = dates.month_number(dates.parse_date(col("week")))
    return _select_trends_with_column("month", month_col, spark, data_dir)


MONTH_NUMBER_SQL = (
    f"SELECT scope_id, week, month({_WEEK_DATE})::INT AS month FROM raw_trends"
)


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same load timestamp to every raw row."""
    return _select_trends_with_column(
        "loaded_at", dates.load_timestamp(), spark, data_dir
    )


LOAD_TIMESTAMP_SQL = "SELECT scope_id, week, now() AS loaded_at FROM raw_trends"


def date_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's date to a midnight timestamp and flag those in the report period."""
    midnight_col = dates.start_of_day(dates.parse_date(col("week")))
    period_start, period_end = (
        dates.start_of_day(dates.date_bound(day)) for day in REPORT_PERIOD
    )
    timestamped_df = _select_trends_with_column(
        "midnight", midnight_col, spark, data_dir
    )
    return timestamped_df.withColumn(
        "in_period", col("midnight").between(period_start, period_end)
    )


DATE_BOUND_SQL = f"""
SELECT scope_id, week, {_WEEK_DATE}::TIMESTAMP AS midnight,
    midnight BETWEEN TIMESTAMP '{REPORT_PERIOD[0]}' AND TIMESTAMP '{REPORT_PERIOD[1]}' AS in_period
FROM raw_trends
"""


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trend rows on or after the start of the report period, with no upper bound."""
    return reshape.filter_dates(
        read_table(spark, data_dir, "raw_trends"), start=REPORT_PERIOD[0]
    )


FILTER_DATES_SQL = (
    f"SELECT * FROM {PARSED_TRENDS} WHERE week >= DATE '{REPORT_PERIOD[0]}'"
)


def select_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trends with only the charted keywords' score columns."""
    return reshape.select_keywords(
        read_table(spark, data_dir, "raw_trends"), CHART_KEYWORDS
    )


SELECT_KEYWORDS_SQL = """
SELECT scope_id, week, seo, content_marketing, email_marketing FROM raw_trends
"""


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot raw trend rows that have a valid date into one row per keyword score."""
    return reshape.to_long(
        reshape.filter_dates(read_table(spark, data_dir, "raw_trends"))
    )


TO_LONG_SQL = (
    f"SELECT scope_id, week, keyword, score AS interest FROM {unpivot_sql(DATED_ROWS)}"
)
