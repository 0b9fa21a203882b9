"""Clean and enrich raw trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from searchtide.functions.dates import day_of_week, load_timestamp, month_number
from searchtide.functions.scores import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    TopKeywordMode,
    all_of,
    out_of_range,
    top_keyword,
    total_interest,
)
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.reshape import filter_dates, parse_week_date

ENRICHED_SCHEMA = (
    "day_of_week int, month int, top_keyword string, total_interest bigint"
)


def normalize_column_names(
    trends: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Rename keyword label columns to identifiers that do not require quoting."""
    return trends.withColumnsRenamed(dict(zip(keywords.labels, keywords.columns)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which any field is null, an empty string or NaN."""
    return df.filter(all_of(_is_populated(field) for field in df.schema))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that share a date but differ otherwise are kept."""
    return df.distinct()


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def out_of_range_rows(
    df: DataFrame, column: str, low: int = LOWEST_SCORE, high: int = HIGHEST_SCORE
) -> DataFrame:
    """Return rows where ``column`` is outside the inclusive range, excluding nulls."""
    return df.filter(out_of_range(col(column), low, high))


def non_positive_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is zero or negative, excluding nulls."""
    return df.filter(col(column) <= 0)


def enrich_trends(
    trends: DataFrame, keywords: Keywords = MARKETING, mode: TopKeywordMode = "adjacent"
) -> DataFrame:
    """Parse ``week`` as a date and add calendar columns, the top keyword and total interest."""
    return trends.withColumn("week", parse_week_date(trends)).withColumns(
        {
            "day_of_week": day_of_week(col("week")),
            "month": month_number(col("week")),
            "top_keyword": top_keyword(keywords, mode),
            "total_interest": total_interest(keywords),
        }
    )


def to_silver(
    raw_df: DataFrame,
    keywords: Keywords = MARKETING,
    mode: TopKeywordMode = "adjacent",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Build silver trends: drop incomplete rows, deduplicate, enrich and add the load timestamp.

    Dates are parsed after cleaning, so a row with an unparseable date is kept with a null
    ``week`` for the audit to detect.
    """
    cleaned_df = drop_duplicate_rows(
        drop_incomplete_rows(normalize_column_names(raw_df, keywords))
    )
    return enrich_trends(cleaned_df, keywords, mode).withColumn(
        "loaded_at", load_timestamp(loaded_at)
    )


def filter_valid_rows(raw_df: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Return rows with a parseable date and no missing scores. Duplicates are kept."""
    return filter_dates(
        drop_incomplete_rows(raw_df.select("scope_id", "week", *keywords.columns))
    )


def clean_rows(raw_df: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Apply ``filter_valid_rows`` and deduplicate the result."""
    return drop_duplicate_rows(filter_valid_rows(raw_df, keywords))


def aggregate_daily_max(trends: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Return the maximum score of each keyword per scope and date.

    The output has at most one row per scope and calendar day regardless of input size, so
    downstream steps can safely sort a scope's time series in a single task.
    """
    max_scores = [F.max(column).alias(column) for column in keywords.columns]
    return trends.groupBy("scope_id", "week").agg(*max_scores)


def compute_daily_scores(
    raw_df: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Build each scope's daily time series by applying ``aggregate_daily_max`` to valid rows."""
    return aggregate_daily_max(filter_valid_rows(raw_df, keywords), keywords)


def _is_populated(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return value != ""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNotNull() & ~isnan(value)
    return value.isNotNull()
