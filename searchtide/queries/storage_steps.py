"""Round-trip queries that exercise each reader and writer against a cluster's storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtide.operators import clean, ingest
from searchtide.operators.reshape import filter_dates
from searchtide.queries.sql_parts import (
    DATED_ROWS,
    LIST_ENTRIES,
    LATEST_RESPONSES,
    PARSED_TRENDS,
    SCORE_COLUMNS,
    SILVER_ROWS,
    render_per_keyword,
)
from searchtide.scratch import materialize, create_scratch_dir
from searchtide.sources import landed, layers
from searchtide.sources.landed import read_table, table_path, tracked_keywords

_SCOPE_FIELDS = ["scope_id bigint"]


def _create_scratch_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'storage')}/table"


def _stage_trends_csv(spark: SparkSession, data_dir: str) -> str:
    path = _create_scratch_path(spark)
    layers.write_trends_csv(read_table(spark, data_dir, "raw_trends"), path)
    return path


def _stage_related_csv(spark: SparkSession, data_dir: str) -> str:
    path = _create_scratch_path(spark)
    layers.write_related_csv(read_table(spark, data_dir, "raw_related"), path)
    return path


def _read_trends(spark: SparkSession, path: str, parse_dates: bool = True) -> DataFrame:
    csv_df = layers.scan_trends_csv(
        spark,
        path,
        leading=_SCOPE_FIELDS,
        parse_dates=parse_dates,
        lines=layers.MULTILINE_LF_OPTIONS,
    )
    return clean.normalize_column_names(csv_df)


def _build_silver_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_silver(read_table(spark, data_dir, "raw_trends"))


def load_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed interest responses with the declared schema."""
    return landed.load_interest(spark, table_path(data_dir, "interest_responses"))


LOAD_INTEREST_SQL = "SELECT * FROM interest_responses"


def load_related_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the landed lists for tracked keywords, then explode their entries."""
    responses_df = landed.load_related_responses(
        spark, table_path(data_dir, "related_responses")
    )
    lists_df = ingest.filter_tracked_lists(
        responses_df, tracked_keywords(spark, data_dir)
    )
    keys = ["request_id", "scope_id", "keyword"]
    return ingest.explode_list_entries(lists_df.select(*keys, "top").distinct(), *keys)


LOAD_RELATED_RESPONSES_SQL = f"""
SELECT request_id, scope_id, keyword, pos AS source_pos, query, value FROM {LIST_ENTRIES}
"""


def write_trends_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw trends to CSV and read every field back as a string."""
    csv_df = layers.scan_csv_as_strings(
        spark, _stage_trends_csv(spark, data_dir), layers.MULTILINE_LF_OPTIONS
    )
    return clean.normalize_column_names(csv_df)


WRITE_TRENDS_CSV_SQL = f"""
SELECT scope_id::VARCHAR AS scope_id, nullif(week, '') AS week,
    {render_per_keyword("{column}::VARCHAR AS {column}")}
FROM raw_trends
"""


def write_related_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw related queries to CSV and read every field back as a string."""
    return layers.scan_csv_as_strings(
        spark, _stage_related_csv(spark, data_dir), layers.MULTILINE_LF_OPTIONS
    )


WRITE_RELATED_CSV_SQL = "SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM raw_related"


def scan_trends_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trends from CSV with the declared schema, parsing ``week`` as a date."""
    return _read_trends(spark, _stage_trends_csv(spark, data_dir))


SCAN_TRENDS_CSV_SQL = f"SELECT * FROM {PARSED_TRENDS}"


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trends from CSV without parsing dates and normalize the column names."""
    return _read_trends(spark, _stage_trends_csv(spark, data_dir), parse_dates=False)


NORMALIZE_NAMES_SQL = "SELECT * REPLACE (nullif(week, '') AS week) FROM raw_trends"


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dated raw trends from CSV with schema inference, then cast to the original types."""
    dated_df = filter_dates(read_table(spark, data_dir, "raw_trends"))
    path = _create_scratch_path(spark)
    layers.write_trends_csv(dated_df, path)
    inferred_df = clean.normalize_column_names(layers.scan_csv_inferred(spark, path))
    return inferred_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dated_df.dtypes}
    )


SCAN_CSV_INFERRED_SQL = f"SELECT * FROM {DATED_ROWS}"


def scan_related_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw related queries from CSV with the declared schema, including line numbers."""
    path = _stage_related_csv(spark, data_dir)
    leading_fields = [*_SCOPE_FIELDS, "line_no int"]
    return layers.scan_related_csv(
        spark, path, leading=leading_fields, lines=layers.MULTILINE_LF_OPTIONS
    )


SCAN_RELATED_CSV_SQL = """
SELECT * REPLACE (nullif(query, '') AS query, nullif(source_keyword, '') AS source_keyword)
FROM raw_related
"""


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by month to allow partition pruning, and read it back."""
    silver_df = _build_silver_df(spark, data_dir)
    path = _create_scratch_path(spark)
    layers.write_silver(silver_df, path, partition_by=["month"])
    return spark.read.schema(silver_df.schema).parquet(path).select(silver_df.columns)


WRITE_SILVER_SQL = f"SELECT *, now() AS loaded_at FROM {SILVER_ROWS}"


def scan_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read it back with its stored schema."""
    path = _create_scratch_path(spark)
    layers.write_silver(_build_silver_df(spark, data_dir), path)
    return layers.scan_silver(spark, path)


SCAN_SILVER_SQL = WRITE_SILVER_SQL


def write_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold in a non-default format (JSON Lines) and read it back."""
    path = _create_scratch_path(spark)
    layers.write_gold(_build_silver_df(spark, data_dir), path, "json")
    return layers.scan_gold(spark, path, "json")


WRITE_GOLD_SQL = WRITE_SILVER_SQL


def scan_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold twice and read it back. Only the second snapshot is returned."""
    path = _create_scratch_path(spark)
    layers.write_gold(_build_silver_df(spark, data_dir), path)
    layers.write_gold(layers.scan_gold(spark, path), path)
    return layers.scan_gold(spark, path)


SCAN_GOLD_SQL = WRITE_SILVER_SQL


def write_if_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each scope's raw trends with its latest fetch, if any, and read them back."""
    path = _stage_trends_csv(spark, data_dir)
    existing_df = read_table(spark, data_dir, "raw_trends")

    def merge_and_write(responses_df: DataFrame) -> None:
        fetches_df = materialize(ingest.get_latest_fetches(responses_df), "fetches")
        updates_df = ingest.to_raw_trends(
            ingest.get_latest_fetch_rows(responses_df, fetches_df)
        )
        merged_df = ingest.replace_scopes(existing_df, updates_df, fetches_df)
        layers.write_trends_csv(merged_df.drop("replaced"), path)

    layers.write_if_nonempty(
        read_table(spark, data_dir, "interest_responses"), merge_and_write
    )
    return _read_trends(spark, path)


WRITE_IF_NONEMPTY_SQL = f"""
SELECT scope_id, date AS week, {SCORE_COLUMNS} FROM {LATEST_RESPONSES}
UNION ALL
SELECT * FROM {PARSED_TRENDS} WHERE scope_id NOT IN (SELECT scope_id FROM interest_responses)
"""
