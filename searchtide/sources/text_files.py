"""Read directories of small files into DataFrames with one row per file, for the file parsers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, lit

from searchtide.sources.filesystem import StoragePath


class ParseResult(NamedTuple):
    """The parsed ``rows`` and the ``rejected`` inputs, each rejection with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_file_folder(
    spark: SparkSession, directory: str, scope_id: int = 0
) -> DataFrame:
    """Read a directory as ``(file_id, scope_id, content)``, using each file's path as its ID.

    Files in partition directories such as ``scope_id=7`` take that scope. In an unpartitioned
    directory, all files use ``scope_id``. Spark skips zero-byte files.
    """
    files_df = spark.read.text(directory, wholetext=True)
    scope_col = col("scope_id") if "scope_id" in files_df.columns else lit(scope_id)
    return files_df.select(
        col("_metadata.file_path").alias("file_id"),
        scope_col.cast("bigint").alias("scope_id"),
        col("value").alias("content"),
    )


def read_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a file as one row with scope 0, even if it is empty. Return no rows if it is missing."""
    if path is None or not StoragePath(spark, path).exists():
        return spark.createDataFrame(
            [], "file_id string, scope_id bigint, content string"
        )
    content_df = spark.read.text(path, wholetext=True).agg(
        first("value").alias("content")
    )
    return content_df.select(
        lit(path).alias("file_id"), expr("0L AS scope_id"), "content"
    )


def read_body_folder(
    spark: SparkSession, directory: str, kind: str, scope_id: int = 0
) -> DataFrame:
    """Read a directory of JSON responses of one ``kind`` as ``(body_id, scope_id, kind, body)``."""
    return read_file_folder(spark, directory, scope_id).select(
        col("file_id").alias("body_id"),
        "scope_id",
        lit(kind).alias("kind"),
        col("content").alias("body"),
    )
