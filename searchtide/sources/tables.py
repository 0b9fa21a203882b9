"""Incremental Parquet tables whose write cost scales with the batch size, not the table size.

Writes are idempotent per micro-batch ID. After a restart, Spark replays its last batch
with the same ID, and a table that has already committed that batch skips it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from searchtide.operators.parts import deduplicate_partitioned
from searchtide.scratch import stored_briefly
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.versioned import Version, VersionedFolder


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = VersionedFolder(spark, path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*(v.path for v in versions))

    def _write(
        self, df: DataFrame, full: bool, batch_id: int | None, note: str = ""
    ) -> None:
        with self.folder.new_version(full, batch_id, note) as path:
            df.write.parquet(path)

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the rows added by the given batches. A replay gets the same rows as the first run."""
        return self._scan([v for v in self.folder.live() if v.number in batch_ids])

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self.folder.versions()

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this batch has already been committed."""
        versions = self.folder.versions()
        if batch_id is None or not versions:
            return False
        if batch_id < versions[-1].number:
            raise ValueError(f"{self.folder.path} is ahead of the stream's checkpoint")
        return batch_id == versions[-1].number


class AppendTable(_BatchTable):
    """An append-only table that deduplicates rows on write.

    Each batch's directory name records its date range in ``time_column``. This enables data
    skipping: lookups by date scan only the overlapping batches, regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.time_column = time_column

    def read(self) -> DataFrame:
        return self._scan(self.folder.live())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id])

    def read_around(self, times_df: DataFrame) -> DataFrame:
        """Read the batches that overlap the date range of the time column in ``times_df``."""
        return self._scan(self._overlapping(self._days(times_df)))

    def append_new(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append the distinct rows of ``df`` not already in the table. ``df`` must have no nulls."""
        if self.holds(batch_id) or not (day_range := self._days(df)):
            return
        new_df = deduplicate_partitioned(df)
        if overlapping_versions := self._overlapping(day_range):
            new_df = new_df.join(
                self._scan(overlapping_versions), df.columns, "left_anti"
            )
        self._write(new_df, False, batch_id, f"{day_range.start}to{day_range.stop}")

    def _days(self, df: DataFrame) -> range:
        epoch_day = unix_date(col(self.time_column).cast("date"))
        min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
        return range(0) if min_day is None else range(min_day, max_day + 1)

    def _overlapping(self, day_range: range) -> list[Version]:
        def overlaps(version: Version) -> bool:
            start, stop = map(int, version.note.split("to"))
            return max(start, day_range.start) < min(stop, day_range.stop)

        return list(filter(overlaps, self.folder.live()))


class MergeTable(_BatchTable):
    """A merge-on-read table that supports upserts.

    ``merge`` reduces any mix of existing and new rows to the table's final rows. Its result must
    not depend on how rows are batched, e.g. keeping the latest row per key or summing counts.
    Each upsert then writes only its own merged rows as a delta. Readers merge the pending
    deltas until enough have accumulated to trigger compaction.
    """

    REWRITE_AT_SHARE = 0.25
    REWRITE_AT_COUNT = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self) -> DataFrame:
        live_versions = self.folder.live()
        return (
            self._scan(live_versions)
            if len(live_versions) <= 1
            else self._merge(self._scan(live_versions))
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, filtering first so that only those are merged."""
        return self._merge(
            self._scan(self.folder.live()).join(keys_df, keys_df.columns, "left_semi")
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        if self.holds(batch_id):
            return
        self._write(self._merge(df), self.is_new(), batch_id)
        if self._worth_rewriting(self.folder.live()):
            self.compact()

    def compact(self) -> None:
        """Compact pending deltas into a full snapshot, so that reads need no merge."""
        live_versions = self.folder.live()
        if len(live_versions) > 1:
            self._write(self.read(), True, live_versions[-1].number)

    def _worth_rewriting(self, live_versions: Sequence[Version]) -> bool:
        base_size, *delta_sizes = (
            StoragePath(self.spark, version.path).size() for version in live_versions
        )
        return (
            len(delta_sizes) >= self.REWRITE_AT_COUNT
            or sum(delta_sizes) > self.REWRITE_AT_SHARE * base_size
        )


class KeyedAppendTable(_BatchTable):
    """An append-only table that deduplicates on write, where duplicates always share a ``key``.

    A small index maps each key to its batches, so appending only new keys scans no existing batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        index_schema = f"{key} bigint, batch_id bigint"
        self._index = MergeTable(
            spark, f"{path}/index", index_schema, lambda df: df.distinct()
        )

    def read(self) -> DataFrame:
        return self._scan(self.folder.live())

    def append_new(
        self, df: DataFrame, batch_id: int, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the distinct rows of ``df`` not already in the table. ``df`` must have no nulls.

        ``df`` is evaluated once. ``enrich`` adds the table's remaining columns after deduplication.
        """
        if self.holds(batch_id):
            return
        with (
            stored_briefly(df, "batch") as batch_df,
            stored_briefly(batch_df.select(self.key).distinct(), "keys") as keys_df,
        ):
            matching_batches = (
                self._index.look_up(keys_df).select("batch_id").distinct().collect()
            )
            index_entries_df = keys_df.withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            self._index.upsert(index_entries_df, batch_id)
            existing_df = self.read_batches({row.batch_id for row in matching_batches})
            deduped_df = deduplicate_partitioned(batch_df)
            new_df = (
                deduped_df.join(existing_df, df.columns, "left_anti")
                if matching_batches
                else deduped_df
            )
            self._write(enrich(new_df), False, batch_id)
