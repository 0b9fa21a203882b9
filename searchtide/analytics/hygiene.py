"""Data quality diagnostics and the effects of cleaning, in more detail than the audit gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    unix_date,
    when,
)

from searchtide.functions.scores import (
    all_not_null,
    any_of,
    largest,
    out_of_range,
    top_keyword,
    total_interest,
)
from searchtide.functions.text import empty_to_null
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import clean_rows
from searchtide.operators.reshape import filter_dates, parse_week_date


def flag_bad_rows(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with a flag column for each rule."""
    has_week = empty_to_null(col("week").cast("string")).isNotNull()
    flags = {
        "incomplete": ~(has_week & all_not_null(*keywords.columns)),
        "bad_date": has_week & parse_week_date(raw).isNull(),
        "out_of_range": any_of(
            out_of_range(col(column)) for column in keywords.columns
        ),
        "non_positive": any_of([total_interest(keywords) <= 0]),
    }
    return raw.withColumns(flags).filter(any_of(map(col, flags)))


def cleaning_losses(responses: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Count each request's landed rows that are duplicates, incomplete, or valid for silver."""
    request_keys = ["scope_id", "request_id"]
    is_complete = all_not_null("date", *keywords.columns)
    distinct_rows = responses.groupBy(*request_keys, "date", *keywords.columns).agg(
        count("*").alias("copies")
    )
    # Count distinct dates in 64-day bitmaps, so the final aggregation reads 2-3 rows per request.
    epoch_day = unix_date("date")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(epoch_day, 64))
    bucket_counts = distinct_rows.groupBy(*request_keys, shiftright(epoch_day, 6)).agg(
        F.sum("copies").alias("landed"),
        count("*").alias("different"),
        count_if(is_complete).alias("complete"),
        bit_count(bit_or(when(is_complete, day_bit).otherwise(0))).alias("dates"),
    )
    return bucket_counts.groupBy(*request_keys).agg(
        F.sum("landed").alias("raw_rows"),
        (F.sum("landed") - F.sum("different")).alias("duplicate_rows"),
        (F.sum("different") - F.sum("complete")).alias("incomplete_rows"),
        F.sum("complete").alias("silver_rows"),
        F.sum("dates").alias("silver_dates"),
    )


def score_column_profile(
    responses: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Profile nulls, zeros, range violations and min/max per scope and keyword from a histogram."""
    scores = responses.select(
        "scope_id", posexplode(array(*keywords.columns)).alias("place", "score")
    )
    histogram = scores.groupBy("scope_id", "place", "score").agg(
        count("*").alias("rows")
    )
    score, row_count = col("score"), col("rows")
    checks = {
        "null_count": score.isNull(),
        "zero_count": score == 0,
        "out_of_range_count": out_of_range(score),
    }
    keyword = get(lit(list(keywords.names)), "place").alias("keyword")
    return histogram.groupBy("scope_id", keyword).agg(
        F.sum(row_count).alias("row_count"),
        *(
            F.sum(when(check, row_count).otherwise(0)).alias(name)
            for name, check in checks.items()
        ),
        count(score).alias("distinct_scores"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )


def conflicting_dates(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Find dates with multiple distinct rows after cleaning, and measure how much they differ."""
    total = total_interest(keywords)
    score_ranges = [
        F.max(column).cast("bigint") - F.min(column) for column in keywords.columns
    ]
    by_date = clean_rows(raw, keywords).groupBy("scope_id", "week")
    return by_date.agg(
        count("*").alias("versions"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
        largest(score_ranges).alias("max_spread"),
    ).filter(col("versions") > 1)


def missing_date_gaps(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Find gaps between dates with a clean row, and count the days in each dropped by cleaning."""
    days = (
        filter_dates(raw)
        .groupBy("scope_id", "week")
        .agg(F.max(all_not_null(*keywords.columns)).alias("clean"))
    )
    window = Window.partitionBy("scope_id").orderBy("week")
    previous_date = lag("week").over(window)
    clean_days = days.withColumn("place", row_number().over(window)).filter("clean")
    return clean_days.select(
        "scope_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("week", 1).alias("gap_end"),
        (datediff("week", previous_date) - 1).alias("missing_days"),
        (col("place") - lag("place").over(window) - 1).alias("dropped_days"),
    ).filter(col("missing_days") > 0)


def highest_keyword_by_day(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Compare each clean row's highest-scoring keyword with the stored top keyword."""
    stored_keyword = top_keyword(keywords)
    highest_keyword = top_keyword(keywords, "argmax")
    max_score = largest(keywords.columns)
    second_score = get(sort_array(array(*keywords.columns), asc=False), 1)
    return clean_rows(raw, keywords).select(
        "scope_id",
        "week",
        stored_keyword.alias("top_keyword"),
        highest_keyword.alias("highest_keyword"),
        max_score.alias("highest_score"),
        (max_score.cast("bigint") - second_score).alias("margin"),
        (stored_keyword == highest_keyword).alias("agrees"),
    )
