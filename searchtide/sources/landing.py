"""A landing zone whose response tables support atomic appends and pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchtide.keywords import MARKETING, Keywords
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.landed import read_table, table_path, table_schema
from searchtide.sources.layers import write_new_parquet
from searchtide.sources.versioned import Version, VersionedFolder

KINDS = ("interest", "related")


class Landing:
    """Response tables under ``path``, read as a plain data directory until the first append."""

    def __init__(
        self, spark: SparkSession, path: str, keywords: Keywords = MARKETING
    ) -> None:
        self.spark = spark
        self.path = path
        self.keywords = keywords
        self.tables = {
            kind: VersionedFolder(spark, f"{path}/{kind}_responses") for kind in KINDS
        }

    def schema(self, kind: str) -> str:
        return table_schema(f"{kind}_responses", self.keywords)

    def read(self, kind: str, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the responses of one kind, from all live versions by default."""
        if versions := versions or self.tables[kind].live():
            return self.spark.read.schema(self.schema(kind)).parquet(
                *(v.path for v in versions)
            )
        return read_table(self.spark, self.path, f"{kind}_responses", self.keywords)

    def add_from(self, data_dir: str) -> None:
        """Append the responses in ``data_dir``. The first load also copies its tracked keywords."""
        for kind, table in self.tables.items():
            if StoragePath(
                self.spark, table_path(self.path, f"{kind}_responses")
            ).exists():
                raise ValueError(
                    f"{self.path} is a plain data folder; name a folder of its own"
                )
            responses_df = read_table(
                self.spark, data_dir, f"{kind}_responses", self.keywords
            )
            with table.new_version(full=False) as version_path:
                write_new_parquet(responses_df, version_path)
        keywords_path = table_path(self.path, "tracked_keywords")
        if not (StoragePath(self.spark, keywords_path) / "_SUCCESS").exists():
            read_table(self.spark, data_dir, "tracked_keywords").write.parquet(
                keywords_path, "append"
            )
