"""Base class for streaming jobs, covering checkpointing, startup and recovery.

Responses can arrive days late and must still be counted, so jobs cannot evict state with a
watermark. Spark's state store therefore holds at most one small row per request. Finer-grained
state is persisted in tables, from which each batch reads only its own time range or requests.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from searchtide.keywords import MARKETING, Keywords
from searchtide.sources.landed import stream_table


class StreamJob(ABC):
    """Streams tables from ``data_dir`` and writes its output and checkpoint under ``root``.

    Restarting a job with the same ``root`` resumes it with exactly-once semantics.
    """

    output_mode = "append"
    # Default Spark configs for the stream, applied only if the session has not set them.
    defaults: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        *,
        keywords: Keywords = MARKETING,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.keywords = keywords
        self.files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def follow(self, table: str) -> DataFrame:
        """Read a landed table as a streaming DataFrame."""
        return stream_table(
            self.spark, self.data_dir, table, self.keywords, self.files_per_batch
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``).

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _with_default_conf(self.spark, self.defaults):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for the duration of a block that runs several actions on it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set.

    A streaming query copies the session config at startup, so the values are only needed until then.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
