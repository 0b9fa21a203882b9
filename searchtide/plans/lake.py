"""Read and write access to the raw, silver and gold layers under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchtide.functions.text import empty_to_null
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import normalize_column_names
from searchtide.sources import layers
from searchtide.sources.landed import read_table, table_schema
from searchtide.sources.versioned import VersionedFolder


class Lake:
    """Storage paths, readers and writers for the raw, silver and gold layers.

    Raw rows carry a ``replaced`` flag indicating whether the write that stored them loaded them
    from a response. Until a raw table is first written, reads fall back to the table of the same
    name in ``seed_dir``, or to an empty table if there is no seed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        keywords: Keywords = MARKETING,
        gold_format: str = "parquet",
        seed_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.keywords = keywords
        self.gold_format = gold_format
        self.seed_dir = seed_dir
        self.trends_folder = VersionedFolder(spark, f"{root}/raw/trends")
        self.related_folder = VersionedFolder(spark, f"{root}/raw/related")
        self.silver_path = f"{root}/silver"
        self.gold_path = f"{root}/gold"

    def raw_trends(self) -> DataFrame:
        """Read raw trends, leaving ``week`` as an unparsed string."""
        if not self.trends_folder.versions():
            return self._seed("raw_trends")
        trends_df = layers.scan_trends_csv(
            self.spark,
            self.trends_folder.current(),
            self.keywords,
            leading=["scope_id bigint", "replaced boolean"],
            parse_dates=False,
            lines=layers.MULTILINE_LF_OPTIONS,
        )
        columns = ["scope_id", "week", *self.keywords.columns, "replaced"]
        return normalize_column_names(trends_df, self.keywords).select(columns)

    def raw_related(self) -> DataFrame:
        if not self.related_folder.versions():
            return self._seed("raw_related")
        related_df = layers.scan_related_csv(
            self.spark,
            self.related_folder.current(),
            leading=["scope_id bigint", "replaced boolean", "line_no int"],
            lines=layers.MULTILINE_LF_OPTIONS,
        )
        return related_df.select(
            "scope_id", "line_no", "query", "value", "source_keyword", "replaced"
        )

    def silver(self) -> DataFrame:
        return layers.scan_silver(self.spark, self.silver_path)

    def gold(self) -> DataFrame:
        return layers.scan_gold(self.spark, self.gold_path, self.gold_format)

    def gold_folder(self) -> str:
        """Return the path where external tools can read only the current gold version."""
        if self.gold_format.lower() in layers.TRANSACTIONAL_FORMATS:
            return self.gold_path
        return VersionedFolder(self.spark, self.gold_path).current()

    def expirable(self, keep: int = 1) -> list[str]:
        """List raw and gold directories of failed writes and all but the last ``keep`` versions."""
        gold_table = VersionedFolder(self.spark, self.gold_path)
        tables = self.trends_folder, self.related_folder, gold_table
        return [path for table in tables for path in table.expirable(keep)]

    def store_raw_trends(self, trends_df: DataFrame) -> int:
        """Replace raw trends and return the row count.

        ``trends_df`` may safely read from the table being replaced.
        """
        output_df = trends_df.select(
            "scope_id", "replaced", "week", *self.keywords.columns
        )
        with self.trends_folder.new_version() as path:
            return layers.write_trends_csv(output_df, path, self.keywords)

    def store_raw_related(self, related_df: DataFrame) -> int:
        """Replace raw related queries and return the row count.

        ``related_df`` may safely read from the table being replaced.
        """
        output_df = related_df.select(
            "scope_id", "replaced", "line_no", "query", "value", "source_keyword"
        )
        with self.related_folder.new_version() as path:
            return layers.write_related_csv(output_df, path)

    def _seed(self, table_name: str) -> DataFrame:
        if self.seed_dir is None:
            seed_df = self.spark.createDataFrame(
                [], table_schema(table_name, self.keywords)
            )
        else:
            seed_df = read_table(self.spark, self.seed_dir, table_name, self.keywords)
        string_cols = {
            name: empty_to_null(col(name))
            for name, dtype in seed_df.dtypes
            if dtype == "string"
        }
        return seed_df.withColumns({**string_cols, "replaced": lit(False)})
