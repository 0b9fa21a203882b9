"""Refresh stages. Each stage reads only persisted data and is idempotent."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from searchtide.functions.scores import TopKeywordMode
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators import ingest
from searchtide.operators.clean import to_silver
from searchtide.operators.summaries import RowCounter
from searchtide.plans.lake import Lake
from searchtide.scratch import materialize
from searchtide.sources import layers
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """A raw table after ingestion and the number of rows loaded from responses."""

    layer: DataFrame
    fetched_rows: int
    skipped: bool


class CleanResult(NamedTuple):
    """The row counts before and after cleaning."""

    raw_rows: int
    clean_rows: int


class PublishResult(NamedTuple):
    """The published gold table, the number of rows copied from silver, and a five-row preview."""

    gold: DataFrame
    silver_rows: int
    preview: list[Row]


def ingest_trends(lake: Lake, responses_df: DataFrame) -> IngestResult:
    """Replace each scope's raw trends with its latest interest response, if it has one."""
    return _ingest(
        lake.trends_folder,
        responses_df,
        lambda latest_df: ingest.to_raw_trends(latest_df, lake.keywords),
        lake.raw_trends,
        lake.store_raw_trends,
    )


def ingest_related(
    lake: Lake, responses_df: DataFrame, tracked: Sequence[str]
) -> IngestResult:
    """Replace each scope's raw related queries with its latest non-empty fetch."""
    return _ingest(
        lake.related_folder,
        ingest.filter_tracked_lists(responses_df, tracked),
        lambda latest_df: ingest.to_raw_related(latest_df, tracked),
        lake.raw_related,
        lake.store_raw_related,
    )


def store_silver(
    raw_df: DataFrame,
    path: str,
    keywords: Keywords = MARKETING,
    mode: TopKeywordMode = "adjacent",
    loaded_at: dt.datetime | None = None,
) -> CleanResult:
    """Clean raw trends and write silver, counting input and output rows in a single pass."""
    counter = RowCounter(raw_df)
    clean_count = layers.write_silver(
        to_silver(counter.rows, keywords, mode, loaded_at), path
    )
    result = CleanResult(counter.count(), clean_count)
    log.info("silver: %d raw rows, %d clean rows", *result)
    return result


def build_silver(
    lake: Lake, mode: TopKeywordMode = "adjacent", loaded_at: dt.datetime | None = None
) -> CleanResult:
    """Rebuild the lake's silver layer from its raw trends."""
    raw_df = lake.raw_trends().drop("replaced")
    return store_silver(raw_df, lake.silver_path, lake.keywords, mode, loaded_at)


def publish_gold(
    spark: SparkSession, silver_path: str, gold_path: str, fmt: str = "parquet"
) -> PublishResult:
    """Publish the stored silver table, unchanged, as the new gold snapshot."""
    if StoragePath(spark, gold_path).overlaps(StoragePath(spark, silver_path)):
        raise ValueError(
            f"gold at {gold_path} must be kept apart from silver at {silver_path}"
        )
    silver_count = layers.write_gold(
        layers.scan_silver(spark, silver_path), gold_path, fmt
    )
    gold_df = layers.scan_gold(spark, gold_path, fmt)
    preview = gold_df.take(5)
    log.info(
        "gold: published %d silver rows as %s, such as %s", silver_count, fmt, preview
    )
    return PublishResult(gold_df, silver_count, preview)


def build_gold(lake: Lake) -> PublishResult:
    """Publish the lake's silver layer to gold."""
    return publish_gold(lake.spark, lake.silver_path, lake.gold_path, lake.gold_format)


def _ingest(
    table: VersionedFolder,
    responses_df: DataFrame,
    flatten_fn: Callable[[DataFrame], DataFrame],
    read_fn: Callable[[], DataFrame],
    write_fn: Callable[[DataFrame], int],
) -> IngestResult:
    latest_fetches_df = materialize(ingest.get_latest_fetches(responses_df), "fetches")
    incoming_counter = RowCounter(
        flatten_fn(ingest.get_latest_fetch_rows(responses_df, latest_fetches_df))
    )
    merged_df = ingest.replace_scopes(
        read_fn(), incoming_counter.rows, latest_fetches_df
    )
    if not layers.write_if_nonempty(latest_fetches_df, lambda _: write_fn(merged_df)):
        log.warning("%s: nothing was fetched, so the write was skipped", table.path)
        if not table.versions():
            # Persist the seed rows now, since later runs may not be given the seed.
            write_fn(read_fn())
        return IngestResult(
            read_fn().withColumn("replaced", lit(False)), 0, skipped=True
        )
    fetched_count = incoming_counter.count()
    log.info("%s: saved %d fetched rows", table.path, fetched_count)
    return IngestResult(read_fn(), fetched_count, skipped=False)
