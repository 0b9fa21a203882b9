"""Versioned gold snapshots, each stored as a plain Parquet directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from searchtide.keywords import MARKETING, Keywords
from searchtide.operators import ingest
from searchtide.operators.clean import to_silver
from searchtide.scratch import materialize
from searchtide.sources.layers import write_gold_version
from searchtide.sources.versioned import VersionedFolder


class GoldSnapshots:
    """The gold table at ``path``, with a retention policy of the latest ``keep`` snapshots."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 2) -> None:
        self.spark = spark
        self.keep = keep
        self._folder = VersionedFolder(spark, path)

    def publish(self, gold_df: DataFrame) -> str:
        """Publish ``gold_df`` as the current snapshot and return its path."""
        write_gold_version(gold_df, self._folder)
        return self._folder.current()

    def expirable(self) -> list[str]:
        """List the directories of failed writes and of snapshots past retention."""
        return self._folder.expirable(self.keep)

    def expire(self) -> list[str]:
        """Log the ``expirable`` directories and delete those written by this run.

        Directories from earlier runs are returned for cleanup by external storage tools.
        """
        return self._folder.expire(self.keep)

    def summary(self) -> DataFrame:
        """Return the row count, total interest and latest date per remaining snapshot and scope.

        Snapshots are numbered from 1.
        """
        current_path = self._folder.current()
        snapshot_dfs = (
            self.spark.read.parquet(version.path)
            .withColumn("snapshot_no", lit(version.number + 1))
            .withColumn("is_current", lit(version.path == current_path))
            for version in self._folder.versions()
        )
        union_df = reduce(DataFrame.unionByName, snapshot_dfs)
        return union_df.groupBy("snapshot_no", "scope_id", "is_current").agg(
            count("*").alias("gold_rows"),
            F.sum("total_interest").alias("gold_interest"),
            F.max("week").alias("last_week"),
        )


def compute_gold_rows(
    raw_df: DataFrame, responses_df: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Return the gold rows that refreshing ``raw_df`` with ``responses_df`` would publish."""
    latest_fetches_df = materialize(ingest.get_latest_fetches(responses_df), "fetches")
    incoming_df = ingest.to_raw_trends(
        ingest.get_latest_fetch_rows(responses_df, latest_fetches_df), keywords
    )
    return to_silver(
        ingest.replace_scopes(raw_df, incoming_df, latest_fetches_df).drop("replaced"),
        keywords,
    )
