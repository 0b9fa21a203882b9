"""Readers and writers for each layer: raw as CSV, silver as Parquet, gold in a configurable format.

Layer writers overwrite the existing data and return the number of rows written.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    row_number,
    when,
)

from searchtide.functions.dates import parse_date
from searchtide.keywords import MARKETING, Keywords
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and outer whitespace and line breaks are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Single-line mode keeps large files splittable; multiline mode allows line breaks inside quotes.
# This module writes multiline with a fixed LF separator, so quoted line breaks round-trip exactly.
CsvLineOptions = Mapping[str, object]
SINGLE_LINE_OPTIONS: CsvLineOptions = {"multiLine": False}
MULTILINE_OPTIONS: CsvLineOptions = {"multiLine": True}
MULTILINE_LF_OPTIONS: CsvLineOptions = {"multiLine": True, "lineSep": "\n"}

# Multiline CSV files are not splittable, so cap their size.
CSV_ROWS_PER_FILE = 2_000_000

# Formats whose connectors provide atomic overwrites.
TRANSACTIONAL_FORMATS = frozenset({"delta", "iceberg", "hudi"})

# Entries Spark writes to a table directory: data files, partitions, hidden markers and checksums.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[^=]+=|_|\.(part-|_|spark-staging)")


def write_new_parquet(rows: DataFrame, path: str) -> int:
    """Write Parquet to a new directory, failing if it already exists."""
    return _save(rows, path, format="parquet", mode="errorifexists")


def overwrite(
    rows: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> int:
    """Overwrite the table at ``path``. Raise if it is an input of ``rows`` or has non-table files."""
    target = StoragePath(rows.sparkSession, path)
    if entries := target.names():
        target_prefix = f"{target.uri()}/"
        if any(f"{file}/".startswith(target_prefix) for file in rows.inputFiles()):
            raise ValueError(
                f"cannot overwrite {path}: the rows to write are read from it"
            )
        if unexpected_entries := [
            name for name in entries if not _TABLE_ENTRY_PATTERN.match(name)
        ]:
            raise ValueError(
                f"cannot overwrite {path}: {unexpected_entries[0]} is not part of a table"
            )
    overwrite_options = {"mode": "overwrite", "partitionOverwriteMode": "static"}
    return _save(
        rows,
        path,
        format=fmt,
        partitionBy=list(partition_by),
        **overwrite_options,
        **options,
    )


def write_if_nonempty(rows: DataFrame, sink: Callable[[DataFrame], object]) -> bool:
    """Pass ``rows`` to ``sink`` only if non-empty, so an empty fetch cannot erase existing data."""
    if rows.isEmpty():
        log.warning("no rows to write; the stored data is kept")
        return False
    sink(rows)
    return True


def write_trends_csv(
    trends_df: DataFrame, path: str, keywords: Keywords = MARKETING
) -> int:
    """Write trends as CSV, using the keyword labels as column headers."""
    labelled_df = trends_df.withColumnsRenamed(
        dict(zip(keywords.columns, keywords.labels))
    )
    return _write_csv(labelled_df, path)


def write_related_csv(related_df: DataFrame, path: str) -> int:
    """Write related queries as CSV. ``line_no`` preserves their order across part files."""
    if "line_no" not in related_df.columns:
        raise ValueError(
            "related queries need a line_no column, or their order would be lost"
        )
    return _write_csv(related_df, path)


def scan_csv_as_strings(
    spark: SparkSession, path: str, lines: CsvLineOptions = SINGLE_LINE_OPTIONS
) -> DataFrame:
    """Read CSV with any header, loading every column as a string."""
    return _csv_reader(spark, lines).csv(path)


def scan_csv_inferred(
    spark: SparkSession, path: str, lines: CsvLineOptions = SINGLE_LINE_OPTIONS
) -> DataFrame:
    """Read CSV with any header, inferring the schema at the cost of an extra pass."""
    return _csv_reader(spark, lines).csv(path, inferSchema=True)


def scan_trends_csv(
    spark: SparkSession,
    path: str,
    keywords: Keywords = MARKETING,
    *,
    leading: Sequence[str] = (),
    parse_dates: bool = True,
    lines: CsvLineOptions = SINGLE_LINE_OPTIONS,
) -> DataFrame:
    """Read trends CSV with a header of ``week`` and the keyword labels. Any other header fails.

    ``leading`` declares columns that precede ``week``, such as ``"scope_id bigint"``.
    """
    columns = [
        *leading,
        "week string",
        *(f"`{label}` int" for label in keywords.labels),
    ]
    trends_df = _scan_csv_with_schema(spark, path, columns, lines)
    return (
        trends_df.withColumn("week", parse_date(col("week")))
        if parse_dates
        else trends_df
    )


def scan_related_csv(
    spark: SparkSession,
    path: str,
    *,
    leading: Sequence[str] = (),
    lines: CsvLineOptions = MULTILINE_OPTIONS,
) -> DataFrame:
    """Read related-queries CSV, generating ``line_no`` per file unless ``leading`` declares it."""
    columns = [*leading, "query string", "value int", "source_keyword string"]
    related_df = _scan_csv_with_schema(spark, path, columns, lines)
    if "line_no" in related_df.columns:
        return related_df
    # A single task reads each file sequentially, so IDs assigned at scan time follow file order.
    indexed_df = related_df.withColumns(
        {"_file": col("_metadata.file_path"), "_place": monotonically_increasing_id()}
    )
    line_no = row_number().over(Window.partitionBy("_file").orderBy("_place"))
    return indexed_df.select(line_no.alias("line_no"), *related_df.columns)


def write_silver(
    silver_df: DataFrame,
    path: str,
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> int:
    """Write the silver layer as Parquet, repartitioning to ``files`` partitions if specified."""
    output_df = silver_df if files is None else silver_df.repartition(files)
    return overwrite(output_df, path, "parquet", partition_by)


def scan_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver layer with its stored schema."""
    return spark.read.parquet(path)


def write_gold(
    gold_df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Atomically overwrite the gold layer. Readers never see partial data, even after a failure."""
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        # Not all connectors report write metrics, so count the rows by reading the table back.
        gold_df.write.save(path, fmt, "overwrite", list(partition_by) or None)
        return scan_gold(gold_df.sparkSession, path, fmt).count()
    return write_gold_version(
        gold_df, VersionedFolder(gold_df.sparkSession, path), fmt, partition_by
    )


def write_gold_version(
    gold_df: DataFrame,
    table: VersionedFolder,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Write the gold layer as a new version of ``table``, which becomes current on commit."""
    if fmt.lower() == "orc":
        gold_df = _validate_orc_dates(gold_df)
    with table.new_version() as version_path:
        row_count = overwrite(
            gold_df, version_path, fmt, partition_by, **_timestamp_format_options(fmt)
        )
        (StoragePath(gold_df.sparkSession, version_path) / "_schema").write_text(
            gold_df.schema.toDDL()
        )
    return row_count


def scan_gold(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the latest committed version of the gold layer."""
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        return spark.read.load(path, fmt)
    version_path = VersionedFolder(spark, path).current()
    schema = (StoragePath(spark, version_path) / "_schema").read_text()
    return spark.read.load(version_path, fmt, schema, **_timestamp_format_options(fmt))


def _save(rows: DataFrame, path: str, **options) -> int:
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.save(path, **options)
    return observation.get["rows"]


def _validate_orc_dates(rows: DataFrame) -> DataFrame:
    """Fail on dates in ORC's ten-day calendar gap in 1582, which Spark would silently shift."""
    for column in (name for name, dtype in rows.dtypes if dtype == "date"):
        in_calendar_gap = col(column).between("1582-10-05", "1582-10-14")
        error = raise_error(f"ORC cannot store a date in {column}")
        rows = rows.withColumn(
            column, when(in_calendar_gap, error).otherwise(col(column))
        )
    return rows


def _timestamp_format_options(fmt: str) -> dict[str, object]:
    """Return options that preserve microseconds, as text formats default to milliseconds."""
    if fmt.lower() not in ("csv", "json"):
        return {}
    return {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _write_csv(rows: DataFrame, path: str) -> int:
    options = {
        **CSV_DIALECT,
        **MULTILINE_LF_OPTIONS,
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    }
    return overwrite(rows, path, "csv", **options)


def _csv_reader(spark: SparkSession, lines: CsvLineOptions) -> DataFrameReader:
    return spark.read.options(enforceSchema=False, **CSV_DIALECT, **lines)


def _scan_csv_with_schema(
    spark: SparkSession, path: str, columns: Sequence[str], lines: CsvLineOptions
) -> DataFrame:
    return _csv_reader(spark, lines).csv(path, ", ".join(columns), mode="FAILFAST")
