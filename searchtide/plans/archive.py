"""Archive superseded fetches from the landing zone, so a refresh does not scan the full history.

A run first commits an archive batch and then a landing snapshot without those rows, both under the
version number of the last delivery it processed. If it fails between the two commits, the next run
detects this from the version numbers and completes the move before processing newer deliveries.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit, trunc

from searchtide.functions.scores import sum_columns
from searchtide.operators.ingest import (
    FETCH,
    count_rows_per_fetch,
    get_latest_fetches,
    filter_tracked_lists,
)
from searchtide.operators.joins import (
    hint_hash_join,
    find_hot_keys,
    skew_join,
    is_broadcastable,
)
from searchtide.scratch import materialize
from searchtide.session import switched_on
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.landed import tracked_keywords
from searchtide.sources.landing import KINDS, Landing
from searchtide.sources.versioned import VersionedFolder

# Maximum open writers per task, one per month partition. If unset, each task sorts its rows first.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "36"


class FetchArchive:
    """Superseded fetches from ``landing``, stored under ``path`` and partitioned by fetch month."""

    def __init__(self, landing: Landing, path: str) -> None:
        self.spark = landing.spark
        if StoragePath(self.spark, path).overlaps(
            StoragePath(self.spark, landing.path)
        ):
            raise ValueError(
                f"the archive at {path} must be kept apart from {landing.path}"
            )
        self.landing = landing
        self.tables = {
            k: VersionedFolder(self.spark, f"{path}/{k}_responses") for k in KINDS
        }

    def take_superseded(self) -> list[str]:
        """Move every fetch that a refresh would not use, with all its rows, to the archive.

        Returns the superseded landing folders written by earlier runs, which can now be deleted.
        """
        expired_paths = []
        for kind in KINDS:
            landing_table = self.landing.tables[kind]
            for table in (self.tables[kind], landing_table):
                if versions := table.versions():
                    self._move(kind, versions[-1].number)
            expired_paths += landing_table.expire()
        return expired_paths

    def read(self, kind: str, month: dt.date | None = None) -> DataFrame:
        """Read the archived responses of one kind, pruned to the ``month`` partitions if given."""
        prefix = "fetch_month=" + (month.replace(day=1).isoformat() if month else "")
        partition_paths = [
            f"{version.path}/{name}"
            for version in self.tables[kind].versions()
            for name in StoragePath(self.spark, version.path).names()
            if name.startswith(prefix)
        ]
        reader = self.spark.read.schema(self.landing.schema(kind))
        return reader.parquet(*partition_paths, recursiveFileLookup=True)

    def holdings(self) -> DataFrame:
        """Return fetch counts, row counts and value sums by kind, location, scope and month."""
        locations = {"landing": self.landing, "archive": self}
        dfs = (
            store.read(kind).select(
                lit(kind).alias("kind"),
                lit(name).alias("location"),
                *FETCH,
                self._value(kind).alias("value"),
            )
            for kind in KINDS
            for name, store in locations.items()
        )
        fetches = reduce(DataFrame.union, dfs).groupBy("kind", "location", *FETCH)
        fetches = fetches.agg(count("*").alias("rows"), F.sum("value").alias("value"))
        return fetches.groupBy("kind", "location", "scope_id", _fetch_month()).agg(
            count("*").alias("fetches"),
            F.sum("rows").alias("row_count"),
            F.sum("value").alias("value_sum"),
        )

    def _move(self, kind: str, version_number: int) -> None:
        """Archive superseded fetches up to ``version_number``, skipping steps already committed."""
        landing_table = self.landing.tables[kind]
        archive_table = self.tables[kind]
        deliveries = [
            version
            for version in landing_table.live()
            if version.number <= version_number
        ]
        if all(version.full for version in deliveries):
            return
        responses = eligible_df = self.landing.read(kind, deliveries)
        if kind == "related":
            eligible_df = filter_tracked_lists(
                responses, tracked_keywords(self.spark, self.landing.path)
            )
        latest_fetches = materialize(get_latest_fetches(eligible_df), "fetches")
        hot_keys = (
            []
            if is_broadcastable(latest_fetches)
            else find_hot_keys(count_rows_per_fetch(responses), FETCH)
        )
        if version_number not in {
            version.number for version in archive_table.versions()
        }:
            superseded_df = skew_join(
                responses, hint_hash_join(latest_fetches), FETCH, "left_anti", hot_keys
            )
            with archive_table.new_version(False, version_number) as folder:
                with switched_on(self.spark, *_MAX_WRITERS_CONF):
                    superseded_df.select("*", _fetch_month()).write.parquet(
                        folder, partitionBy="fetch_month"
                    )
                # A resumed run must retain exactly these fetches, even if tracked keywords change.
                latest_fetches.write.parquet(f"{folder}/kept")
        retained_fetches = self.spark.read.schema(latest_fetches.schema).parquet(
            f"{archive_table.current()}/kept"
        )
        with landing_table.new_version(True, version_number) as folder:
            skew_join(
                responses,
                hint_hash_join(retained_fetches),
                FETCH,
                "left_semi",
                hot_keys,
            ).write.parquet(folder)

    def _value(self, kind: str) -> Column:
        zero = lit(0).cast("bigint")
        if kind == "interest":
            return sum_columns(
                coalesce(column, zero) for column in self.landing.keywords.columns
            )
        sums = (
            aggregate(
                f"{array_column}.value", zero, lambda acc, x: acc + coalesce(x, zero)
            )
            for array_column in ("top", "rising")
        )
        return sum_columns(coalesce(total, zero) for total in sums)


def _fetch_month() -> Column:
    return trunc(col("fetched_at").cast("date"), "month").alias("fetch_month")
