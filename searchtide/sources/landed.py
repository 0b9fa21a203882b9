"""Schemas and readers for the landed input tables.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
Explicit schemas avoid a schema inference pass in every job, and allow responses that are missing
an optional column, such as the partial flag, to be read like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.keywords import MARKETING, Keywords

# Keywords are configuration that is inlined into query plans, so the list must stay small.
MAX_TRACKED_KEYWORDS = 100

_FETCH_FIELDS = "request_id bigint, scope_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz"
_ENTRIES_SCHEMA = "array<struct<query: string, value: int>>"
_FILE_SCHEMA = "file_id bigint, scope_id bigint, content string"
_SCHEMAS = {
    "tracked_keywords": "keyword string, list_pos int",
    "request_scopes": (
        "scope_id bigint, geo string, category int, search_property string, locale string, "
        "tz_minutes int"
    ),
    "fetch_log": (
        "request_id bigint, scope_id bigint, fetched_at timestamp_ntz, attempt int, "
        "interest_status int, related_status int, error_text string"
    ),
    "interest_responses": _FETCH_FIELDS + ", date date, {scores}, is_partial boolean",
    "related_responses": f"{_FETCH_FIELDS}, keyword string, top {_ENTRIES_SCHEMA}, rising {_ENTRIES_SCHEMA}",
    "raw_trends": "scope_id bigint, week string, {scores}",
    "raw_related": "scope_id bigint, line_no int, query string, value int, source_keyword string",
    "trend_files": _FILE_SCHEMA,
    "related_files": _FILE_SCHEMA,
    "response_bodies": "body_id bigint, scope_id bigint, kind string, body string",
}


def score_schema(keywords: Keywords = MARKETING) -> str:
    """Return the DDL schema of the score columns."""
    return ", ".join(f"`{column}` int" for column in keywords.columns)


def table_schema(table: str, keywords: Keywords = MARKETING) -> str:
    """Return the DDL schema of a landed table."""
    return _SCHEMAS[table].format(scores=score_schema(keywords))


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, keywords: Keywords = MARKETING
) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(table_schema(table, keywords)).parquet(
        table_path(data_dir, table)
    )


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its stored schema. A declared schema would add missing columns as nulls."""
    return spark.read.parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    keywords: Keywords = MARKETING,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from a data directory as a file stream."""
    reader = spark.readStream.schema(table_schema(table, keywords))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest one it has seen, which
    # would drop late-arriving files copied in with their original modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def load_interest(
    spark: SparkSession, path: str, keywords: Keywords = MARKETING, fmt: str = "parquet"
) -> DataFrame:
    """Read interest responses from any format with named columns, such as JSON Lines."""
    return spark.read.load(path, fmt, table_schema("interest_responses", keywords))


def load_related_responses(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read related-queries responses from any format that supports nested arrays."""
    return spark.read.load(path, fmt, table_schema("related_responses"))


def tracked_keywords(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the tracked labels in list order, for use in pushed-down filters instead of a join."""
    keywords_df = read_table(spark, data_dir, "tracked_keywords").orderBy(
        "list_pos", "keyword"
    )
    labels = [row.keyword for row in keywords_df.take(MAX_TRACKED_KEYWORDS + 1)]
    if len(labels) > MAX_TRACKED_KEYWORDS:
        raise ValueError(
            f"more than {MAX_TRACKED_KEYWORDS} keywords are tracked in {data_dir}"
        )
    return labels
