"""Parse manually created related-queries CSV files in bulk, preserving free text and record order.

Each file is a row of ``(file_id, scope_id, content)``. Spark's CSV reader supports neither per-file
headers nor record positions, so records are extracted with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    size,
    substr,
    transform,
    when,
)

from searchtide.functions.scores import parse_score
from searchtide.functions.text import empty_to_null, strip_byte_order_mark
from searchtide.operators.reshape import spread
from searchtide.sources.text_files import ParseResult

_COLUMNS = ["query", "value", "source_keyword"]

# A field is an optional quoted section followed by anything up to a comma or line ending. All
# quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def scan_related_files(files_df: DataFrame) -> ParseResult:
    """Parse the files whose header contains query, value and source_keyword, in any order.

    ``line_no`` is a record's position in its file and ``source_pos`` its position among that file's
    records for the same keyword. Empty and missing fields become null; other text is unchanged.
    """
    content = strip_byte_order_mark(coalesce("content", lit("")))
    header = transform(_fields(regexp_extract(content, _RECORD_PATTERN, 1)), _unquote)
    missing_columns = array_except(lit(_COLUMNS), header)
    rejected_df = files_df.filter(size(missing_columns) > 0).select(
        "file_id",
        "scope_id",
        concat(lit("missing columns: "), array_join(missing_columns, ",")).alias(
            "reason"
        ),
    )

    column_indices = array(
        *((array_position(header, name) - 1).cast("int") for name in _COLUMNS)
    )
    all_records = array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN)), "")
    records_df = (
        spread(files_df.filter(size(missing_columns) == 0))
        .withColumn("places", column_indices)
        .select(
            "file_id",
            "scope_id",
            "places",
            posexplode(all_records).alias("line_no", "text"),
        )
        .filter(col("line_no") > 0)
        .withColumn("fields", _fields(col("text")))
    )
    query, value, keyword = (
        empty_to_null(_unquote(get("fields", get("places", index))))
        for index in range(len(_COLUMNS))
    )
    parsed_df = records_df.select(
        "file_id",
        "line_no",
        "scope_id",
        query.alias("query"),
        parse_score(value).alias("value"),
        keyword.alias("source_keyword"),
    )
    # Each window partition comes from a single input row, which bounds its size.
    keyword_window = Window.partitionBy("file_id", "source_keyword").orderBy("line_no")
    return ParseResult(
        parsed_df.withColumn("source_pos", row_number().over(keyword_window)),
        rejected_df,
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
