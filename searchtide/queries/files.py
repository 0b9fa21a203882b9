"""Queries that load and validate the CSV files and JSON response bodies from manual runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.keywords import MARKETING
from searchtide.plans import audit
from searchtide.plans.csv_pairs import CsvFilePairs
from searchtide.plans.imports import FileImport
from searchtide.queries.sql_parts import (
    render_per_keyword,
    parse_date_sql,
    build_silver_sql,
    parse_int_sql,
)
from searchtide.scratch import create_scratch_dir
from searchtide.sources import trend_files
from searchtide.sources.landed import read_table, tracked_keywords

_TRENDS_HEADER = ["week", *MARKETING.labels]
_FILES_AND_LINES_CTES = r"""
files AS (
    SELECT file_id, scope_id, string_split(lines[1], ',') AS header, lines[2:] AS lines
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''
        ) AS lines
        FROM trend_files
    )
),
lines AS (
    SELECT file_id, scope_id, header, generate_subscripts(lines, 1)::INT AS row_no,
        string_split(unnest(lines), ',') AS fields
    FROM files
)"""


def _create_file_import(spark: SparkSession, data_dir: str, table: str) -> FileImport:
    rejected_path = f"{create_scratch_dir(spark, 'import')}/rejected"
    return FileImport(spark, read_table(spark, data_dir, table), rejected_path)


def load_interest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON interest responses into typed daily rows, reporting malformed bodies."""
    return _create_file_import(spark, data_dir, "response_bodies").interest_bodies()


def load_related_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON related responses into ordered related queries, reporting malformed bodies."""
    keywords_df = tracked_keywords(spark, data_dir)
    return _create_file_import(spark, data_dir, "response_bodies").related_bodies(
        keywords_df
    )


def scan_related_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the related-queries files, preserving each record's text and position."""
    return _create_file_import(spark, data_dir, "related_files").related_rows()


def scan_trend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trends files into typed rows, rejecting and reporting files with unexpected headers."""
    return _create_file_import(spark, data_dir, "trend_files").trend_rows()


SCAN_TREND_FILES_SQL = f"""
WITH {_FILES_AND_LINES_CTES}
SELECT file_id, row_no, scope_id, {parse_date_sql("fields[1]")} AS week,
    {render_per_keyword(parse_int_sql("fields[{place} + 1]") + " AS {column}")}
FROM lines WHERE header = {_TRENDS_HEADER}
"""


def infer_trend_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each trends file from its values."""
    return trend_files.infer_trend_file_types(
        read_table(spark, data_dir, "trend_files")
    )


INFER_TREND_FILE_TYPES_SQL = f"""
WITH {_FILES_AND_LINES_CTES},
cells AS (
    SELECT file_id, column_no, column_name, row_no, nullif(fields[column_no], '') AS cell
    FROM (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no,
            unnest(header) AS column_name
        FROM files
    ) LEFT JOIN lines USING (file_id)
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,9}}')) THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN count({parse_date_sql("cell")}) = count(cell) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_values, count(row_no) - count(cell) AS empty_values
FROM cells GROUP BY file_id, column_no, column_name
"""


def silver_from_trend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer directly from the trends files, resolving columns by header name."""
    path = f"{create_scratch_dir(spark, 'files')}/silver"
    return _create_file_import(spark, data_dir, "trend_files").silver(path)


_FIELD_BY_LABEL = "fields[list_position(headings, lower('{label}'))]"
SILVER_FROM_TREND_FILES_SQL = f"""
WITH {_FILES_AND_LINES_CTES},
raw AS (
    SELECT file_id, scope_id, fields[list_position(headings, 'week')] AS week,
        {render_per_keyword(parse_int_sql(_FIELD_BY_LABEL) + " AS {column}")}
    FROM (SELECT *, list_transform(header, lambda name: lower(name)) AS headings FROM lines)
)
SELECT *, now() AS loaded_at FROM {build_silver_sql("raw", "file_id, scope_id")}
"""


def audit_trend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five raw-layer data quality checks on each trends file, using its actual header."""
    return audit.audit_trend_files(read_table(spark, data_dir, "trend_files")).drop(
        "layer"
    )


AUDIT_TREND_FILES_SQL = f"""
WITH {_FILES_AND_LINES_CTES},
seen AS (
    SELECT file_id, count(row_no) AS n,
        coalesce(list_contains(files.header, 'SEO'), false) AS has_focus,
        coalesce(list_contains(files.header, 'week'), false) AS has_week,
        n - count(nullif(fields[list_position(files.header, 'SEO')], '')) AS blank
    FROM files LEFT JOIN lines USING (file_id) GROUP BY file_id, files.header
)
SELECT file_id, results.* FROM seen, LATERAL (VALUES
    (1, 'more than 0 rows', n, n > 0),
    (2, 'more than 50 rows', n, n > 50),
    (3, 'has column SEO', has_focus::BIGINT, has_focus),
    (4, 'has column week', has_week::BIGINT, has_week),
    (5, 'SEO is never null', CASE WHEN has_focus THEN blank END, has_focus AND blank = 0)
) results(check_id, check_name, observed, passed)
"""


def report_from_csv_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and report on each CSV file pair, returning a summary per trends file and keyword."""
    file_dfs = (
        read_table(spark, data_dir, table) for table in ("trend_files", "related_files")
    )
    pairs = CsvFilePairs(spark, *file_dfs, tracked=tracked_keywords(spark, data_dir))
    return pairs.write_report(create_scratch_dir(spark, "report"))
