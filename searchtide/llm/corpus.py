"""Helpers for reading corpus tables and joining per-document results back to their rows.

A document is identified by a composite key of ``doc_id`` and a hash of its text, so ids may be null
or duplicated. Rows with the same key are treated as the same document and share one result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    nvl2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from searchtide.operators.ordered import top_n_per_group

DOC_KEY = ("doc_id", "text_key")

ColumnDeriver = Callable[[Column], Column]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOC_KEY`` columns from a document row."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the key and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(*doc_key_columns(), "text")


def with_derived_columns(
    docs: DataFrame, results: DataFrame, /, **derivers: ColumnDeriver
) -> DataFrame:
    """Add or replace columns in order, deriving each from the document's row in ``results``.

    Each deriver receives that row as a struct, which is null for unmatched documents.
    """
    key_col = _unused_column_name(docs)
    result_col = f"{_unused_column_name(docs)}facts"
    keyed_results = results.select(
        struct(*DOC_KEY).alias(key_col), struct(*results.columns).alias(result_col)
    )
    # A struct join key makes the join null-safe, since null fields compare equal.
    joined = docs.withColumn(key_col, struct(*doc_key_columns())).join(
        keyed_results, key_col, "left"
    )
    for column, derive in derivers.items():
        joined = joined.withColumn(column, derive(col(result_col)))
    return joined.drop(key_col, result_col)


def text_update_columns(
    docs: DataFrame, derive_text: ColumnDeriver
) -> dict[str, ColumnDeriver]:
    """Build ``with_derived_columns`` updates for matched rows' ``text`` and any ``n_chars``."""
    derivers = {
        "text": lambda result: when(result.isNull(), col("text")).otherwise(
            derive_text(result)
        )
    }
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        derivers["n_chars"] = lambda result: nvl2(result, length, col("n_chars"))
    return derivers


def exclude_documents(
    docs: DataFrame, keys: DataFrame, once_each: bool = False
) -> DataFrame:
    """Anti-join ``docs`` against ``keys``, also deduplicating by key if ``once_each`` is set."""
    key_col = _unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, struct(*doc_key_columns()))
    if once_each:
        tiebreak_cols = (
            f"`{column.replace('`', '``')}`" for column in docs.drop("text").columns
        )
        keyed_docs = deduplicate_by_key(
            keyed_docs, key_col, struct(*tiebreak_cols).cast("string")
        )
    return keyed_docs.join(
        keys.select(struct(*DOC_KEY).alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column | None = None
) -> DataFrame:
    """Keep one row per ``key``. Each partition is deduplicated locally before the shuffle."""
    rank_col = _unused_column_name(df)
    order_by = col(key) if order_by is None else order_by
    return top_n_per_group(df, [key], [order_by], 1, rank_col).drop(rank_col)


def merge_spans(spans: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into sorted ``starts`` and ``ends``.

    ``spans`` must have the ``key`` columns, ``start`` and an exclusive ``end``.
    """
    preceding_rows = (
        Window.partitionBy(*key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn("reached", F.max("end").over(preceding_rows))
    is_group_start = col("reached").isNull() | (col("start") > col("reached"))

    def collect_at_group_starts(column: str) -> Column:
        return sort_array(collect_list(when(is_group_start, col(column))))

    return with_max_end.groupBy(*key).agg(
        collect_at_group_starts("start").alias("starts"),
        array_append(collect_at_group_starts("reached"), F.max("end")).alias("ends"),
    )


def span_list(merged: Column) -> Column:
    """Convert a ``merge_spans`` row to an array of ``(start, end)``, empty if the row is null."""
    pairs = arrays_zip(merged["starts"], merged["ends"])
    return coalesce(pairs.cast("array<struct<start: int, end: int>>"), array())


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans in a ``span_list``."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))
