"""Parse manually created trends CSV files in bulk, each with its own header.

Spark's CSV reader applies one schema to all files in a scan, so a file with reordered columns
would either swap scores or fail the job. Here each file is a row of ``(file_id, scope_id, content)``
and is validated independently. Lines end in LF or CRLF and are split on every comma; empty lines
and a byte-order mark are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    when,
)

from searchtide.functions.dates import parse_date
from searchtide.functions.scores import parse_score
from searchtide.functions.text import empty_to_null, strip_byte_order_mark
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.reshape import spread, with_pushdown_barrier
from searchtide.sources.text_files import ParseResult

_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_INT_PATTERN = r"\A-?[0-9]{1,9}\z"
_DOUBLE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Bit flags for the candidate types, in order of precedence.
_TYPE_BITS = {"int": 1, "double": 2, "date": 4}


def split_header_and_lines(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields and data ``lines``; both are empty if it has no lines."""
    content = coalesce("content", lit(""))
    # Extract the header separately, so that filtering on it does not require splitting the file.
    first_line = empty_to_null(regexp_extract(content, _FIRST_LINE_PATTERN, 1))
    header = coalesce(split(first_line, ","), array().cast("array<string>"))
    normalized_text = replace(strip_byte_order_mark(content), lit("\r\n"), lit("\n"))
    lines = array_remove(split(normalized_text, "\n"), "")
    split_df = (
        spread(files_df).withColumns({"header": header, "lines": lines}).drop("content")
    )
    return split_df.withColumn("lines", F.slice("lines", 2, size("lines")))


def scan_trend_files(
    files_df: DataFrame, keywords: Keywords = MARKETING
) -> ParseResult:
    """Parse typed rows from files whose header is exactly ``week`` and the labels, in order.

    A missing or malformed field becomes null without affecting the rest of its row.
    """
    expected_header = ["week", *keywords.labels]
    split_df = split_header_and_lines(files_df)
    has_valid_header = col("header") == lit(expected_header)
    week, *scores = (get("fields", index) for index in range(len(expected_header)))
    parsed_df = _explode_line_fields(split_df.filter(has_valid_header)).select(
        "file_id",
        "row_no",
        "scope_id",
        parse_date(week).alias("week"),
        *(
            parse_score(score).alias(column)
            for score, column in zip(scores, keywords.columns)
        ),
    )
    reason = concat(lit("unexpected header: "), array_join("header", ","))
    return ParseResult(
        parsed_df, _build_rejections(split_df.filter(~has_valid_header), reason)
    )


def parse_trend_files(
    files_df: DataFrame, keywords: Keywords = MARKETING
) -> ParseResult:
    """Parse raw trends from files whose header has ``week`` and the labels, in any order or case.

    ``week`` stays a string, as in the raw layer. If a column name is duplicated, the first is used.
    """
    required_columns = transform(lit(["week", *keywords.labels]), lower)
    lower_header = transform("header", lower)
    missing_columns = array_except(required_columns, lower_header)
    split_df = split_header_and_lines(files_df)
    column_indices = transform(
        required_columns,
        lambda name: (array_position(lower_header, name) - 1).cast("int"),
    )
    valid_df = split_df.filter(size(missing_columns) == 0).withColumn(
        "places", column_indices
    )
    week, *scores = (
        get("fields", get("places", index)) for index in range(len(keywords) + 1)
    )
    column_exprs = {
        "week": week,
        **dict(zip(keywords.columns, map(parse_score, scores))),
    }
    parsed_df = with_pushdown_barrier(
        _explode_line_fields(valid_df), column_exprs
    ).select("file_id", "scope_id", *column_exprs)
    reason = concat(lit("missing columns: "), array_join(missing_columns, ","))
    return ParseResult(
        parsed_df, _build_rejections(split_df.filter(size(missing_columns) > 0), reason)
    )


def parse_rows_by_exact_header(
    files_df: DataFrame, column_to_header: Mapping[str, str]
) -> DataFrame:
    """Parse each line into a string ``week`` and the score columns mapped in ``column_to_header``.

    Columns missing from a file are null. A file with no data lines yields one row of nulls.
    """
    header_names = lit(["week", *column_to_header.values()])
    column_indices = transform(
        header_names, lambda name: (array_position("header", name) - 1).cast("int")
    )
    lines_df = split_header_and_lines(files_df).withColumn("places", column_indices)
    lines_df = lines_df.withColumn("line", explode_outer("lines"))
    week, *scores = (
        get("fields", get("places", index))
        for index in range(len(column_to_header) + 1)
    )
    column_exprs = {
        "week": week,
        **dict(zip(column_to_header, map(parse_score, scores))),
    }
    fields_df = lines_df.withColumn("fields", split("line", ","))
    return with_pushdown_barrier(fields_df, column_exprs).select(
        "file_id", "scope_id", *column_exprs
    )


def infer_trend_file_types(files_df: DataFrame) -> DataFrame:
    """Infer column types per file: the first of int, double or date to fit all values, else string."""
    # explode_outer preserves the columns of header-only files.
    lines_df = split_header_and_lines(files_df).select(
        "file_id", "header", explode_outer("lines").alias("line")
    )
    cells_df = (
        lines_df.withColumn("fields", split("line", ","))
        .select("file_id", "fields", posexplode("header").alias("index", "column_name"))
        .withColumn("value", empty_to_null(get("fields", "index")))
    )
    column_stats_df = cells_df.groupBy("file_id", "index", "column_name").agg(
        bit_and(_compatible_type_mask(col("value"))).alias("fits"),
        count("value").alias("filled_values"),
        count("fields").alias("lines"),
    )
    candidate_types = (
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return column_stats_df.select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "filled_values",
        (col("lines") - col("filled_values")).alias("empty_values"),
    )


def _compatible_type_mask(value: Column) -> Column:
    return (
        when(value.rlike(_INT_PATTERN), _TYPE_BITS["int"] | _TYPE_BITS["double"])
        .when(parse_date(value).isNotNull(), _TYPE_BITS["date"])
        .when(value.rlike(_DOUBLE_PATTERN), _TYPE_BITS["double"])
        .when(value.isNotNull(), 0)
    )


def _explode_line_fields(split_df: DataFrame) -> DataFrame:
    lines_df = split_df.select("*", posexplode("lines").alias("index", "line"))
    return lines_df.withColumns(
        {"row_no": col("index") + 1, "fields": split("line", ",")}
    )


def _build_rejections(split_df: DataFrame, reason: Column) -> DataFrame:
    rejection_reason = when(size("header") == 0, "empty file").otherwise(reason)
    return split_df.select("file_id", "scope_id", rejection_reason.alias("reason"))
