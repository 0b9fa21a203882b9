"""A history table with one row per scope and date, retaining dates outside the fetch window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import drop_incomplete_rows, filter_valid_rows
from searchtide.operators.ingest import FETCH_ORDER, name_time_column
from searchtide.operators.parts import aggregate_partitioned
from searchtide.sources.landed import score_schema
from searchtide.sources.tables import MergeTable


class ScoreHistory:
    """The latest known scores for each scope and date.

    Rows are deduplicated by taking the maximum by fetch time, request ID and scores. Seed rows have
    no fetch metadata and rank lowest. Because it is a maximum, the result does not depend on how
    responses are batched, ordered or replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, keywords: Keywords = MARKETING
    ) -> None:
        self.keywords = keywords
        self._columns = [
            "scope_id",
            "week",
            *keywords.columns,
            "request_id",
            "fetched_at",
        ]
        schema = (
            f"scope_id bigint, week date, {score_schema(keywords)}, "
            "request_id bigint, fetched_at timestamp_ntz"
        )
        self.table = MergeTable(spark, path, schema, self._winners)

    def start_from(self, raw_trends: DataFrame) -> None:
        """Seed the table with valid raw trends rows, which any fetched response supersedes."""
        null_fetch_columns = {
            "request_id": lit(None).cast("bigint"),
            "fetched_at": lit(None).cast("timestamp_ntz"),
        }
        self.table.upsert(
            filter_valid_rows(raw_trends, self.keywords).withColumns(null_fetch_columns)
        )

    def upsert(self, responses: DataFrame) -> None:
        """Upsert the response rows that have a date and no missing scores."""
        self.table.upsert(
            drop_incomplete_rows(name_time_column(responses).select(self._columns))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _winners(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*FETCH_ORDER, *self.keywords.columns)).alias(
            "winner"
        )
        key_columns = ["scope_id", "week"]
        latest_df = aggregate_partitioned(
            df, key_columns, lambda part: part.groupBy(key_columns).agg(latest_record)
        )
        return latest_df.select(*key_columns, "winner.*").select(self._columns)
