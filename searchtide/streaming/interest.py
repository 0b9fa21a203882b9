"""Streaming jobs that process incoming interest responses."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    max_by,
    struct,
    when,
    xxhash64,
)

from searchtide.functions.scores import (
    all_of,
    all_not_null,
    out_of_range,
    top_keyword,
    total_interest,
)
from searchtide.operators import parts
from searchtide.operators.clean import (
    ENRICHED_SCHEMA,
    drop_incomplete_rows,
    enrich_trends,
)
from searchtide.operators.ingest import (
    FETCH,
    name_time_column,
    get_latest_fetch_rows,
    get_latest_fetches,
)
from searchtide.operators.joins import skew_join
from searchtide.plans.audit import ROW_COUNT_THRESHOLD
from searchtide.scratch import discard, materialize_with_metrics
from searchtide.sources.landed import read_table, score_schema
from searchtide.sources.tables import AppendTable, KeyedAppendTable, MergeTable
from searchtide.streaming.job import StreamJob, read_once

_FETCH_SCHEMA = "scope_id bigint, fetched_at timestamp_ntz, request_id bigint"


class SilverHistory(StreamJob):
    """Appends the cleaned, enriched rows of every fetch, deduplicating redelivered rows."""

    @cached_property
    def history(self) -> KeyedAppendTable:
        schema = (
            "request_id bigint, scope_id bigint, week date, "
            f"{score_schema(self.keywords)}, {ENRICHED_SCHEMA}"
        )
        return KeyedAppendTable(
            self.spark, f"{self.root}/history", schema, "request_id"
        )

    def stream(self) -> DataFrame:
        responses_df = name_time_column(self.follow("interest_responses"))
        return drop_incomplete_rows(
            responses_df.select(
                "request_id", "scope_id", "week", *self.keywords.columns
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.append_new(
            batch_df, batch_id, lambda df: enrich_trends(df, self.keywords)
        )

    def read(self) -> DataFrame:
        return self.history.read()


class GoldSnapshot(StreamJob):
    """Maintains the cleaned rows of each scope's latest fetch, ignoring older ones that arrive late."""

    @cached_property
    def gold(self) -> MergeTable:
        return self._gold()

    def stream(self) -> DataFrame:
        # Null out incomplete rows instead of dropping them, so that a fetch with no complete rows
        # still supersedes the previous one.
        value_columns = ["week", *self.keywords.columns]
        masked_columns = (
            when(all_not_null(*value_columns), col(name)).alias(name)
            for name in value_columns
        )
        responses_df = name_time_column(self.follow("interest_responses"))
        return enrich_trends(
            responses_df.select(*FETCH, *masked_columns), self.keywords
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df), ExitStack() as cleanup:
            self._gold(cleanup).upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.gold.read().filter(col("week").isNotNull()).drop("fetched_at")

    def _gold(self, cleanup: ExitStack | None = None) -> MergeTable:
        schema = f"{_FETCH_SCHEMA}, week date, {score_schema(self.keywords)}, {ENRICHED_SCHEMA}"
        merge = partial(_deduplicate_latest_fetches, cleanup=cleanup)
        return MergeTable(self.spark, f"{self.root}/gold", schema, merge)


class FetchChecks(StreamJob):
    """Maintains data quality check results per request, updated as more of its rows arrive."""

    output_mode = "update"
    # The aggregation state is never evicted, so store it on disk rather than on the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    @cached_property
    def verdicts(self) -> MergeTable:
        schema = self.stream().schema.toNullable().toDDL()
        return MergeTable(
            self.spark, f"{self.root}/verdicts", schema, _get_latest_verdicts
        )

    def stream(self) -> DataFrame:
        focus_column = self.keywords.focus().column
        violations = {
            f"null_{focus_column}": col(focus_column).isNull(),
            f"out_of_range_{focus_column}": out_of_range(col(focus_column)),
            "non_positive_rows": total_interest(self.keywords) <= 0,
        }
        passed = all_of(
            [
                col("row_count") > ROW_COUNT_THRESHOLD,
                *(col(name) == 0 for name in violations),
            ]
        )
        return (
            self.follow("interest_responses")
            .groupBy("scope_id", "request_id")
            .agg(
                count("*").alias("row_count"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
                F.max("landed_at").alias("last_landed_at"),
            )
            .withColumn("passed", passed)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.verdicts.holds(batch_id):
            # Spark commits state only when a batch is evaluated, so a replayed batch must still run.
            batch_df.write.save(format="noop", mode="append")
        self.verdicts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.verdicts.read()


class TopKeywordCounts(StreamJob):
    """Counts how often each keyword is the top keyword, by fetch date and search property."""

    _GROUP = ("fetch_date", "search_property", "top_keyword")

    @cached_property
    def counted(self) -> AppendTable:
        schema = f"{_FETCH_SCHEMA}, date date, {score_schema(self.keywords)}"
        return AppendTable(self.spark, f"{self.root}/counted", schema, "fetched_at")

    @cached_property
    def counts(self) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.root}/counts",
            "fetch_date date, search_property string, top_keyword string, row_count bigint",
            lambda rows: rows.groupBy(*self._GROUP).agg(
                F.sum("row_count").alias("row_count")
            ),
        )

    def stream(self) -> DataFrame:
        responses_df = self.follow("interest_responses")
        return drop_incomplete_rows(
            responses_df.select(*FETCH, "date", *self.keywords.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df):
            self.counted.append_new(batch_df, batch_id)
        scope_counts_df = (
            self.counted.read_batch(batch_id)
            .groupBy(
                "scope_id",
                col("fetched_at").cast("date").alias("fetch_date"),
                top_keyword(self.keywords).alias("top_keyword"),
            )
            .agg(count("*").alias("row_count"))
        )
        scopes_df = read_table(self.spark, self.data_dir, "request_scopes")
        joined_df = skew_join(scope_counts_df, scopes_df, "scope_id", "left")
        self.counts.upsert(joined_df.select(*self._GROUP, "row_count"), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


def _deduplicate_latest_fetches(
    rows: DataFrame, cleanup: ExitStack | None
) -> DataFrame:
    """Return the deduplicated rows of each scope's latest fetch.

    One pass over ``rows`` counts them and finds the latest fetches; a second filters to those.
    The fetches stay in a scratch table until ``cleanup`` closes, or otherwise until the
    application exits.
    """
    hot_scope_hash = when(col("scope_rows") > parts.ROWS_PER_TASK, xxhash64("scope_id"))
    fetches_df, metrics = materialize_with_metrics(
        get_latest_fetches(rows, scope_rows=F.sum("rows")),
        "fetches",
        count=F.sum("scope_rows"),
        largest=F.max("rows"),
        hot_scopes=collect_list(hot_scope_hash),
    )
    if cleanup is not None:
        cleanup.callback(discard, fetches_df)
    row_count = metrics["count"] or 0
    max_fetch_rows = metrics["largest"] or 0
    latest_df = get_latest_fetch_rows(
        rows, fetches_df.drop("scope_rows"), row_count, metrics["hot_scopes"]
    )
    if max_fetch_rows > parts.ROWS_PER_TASK:
        # A fetch this large may be skewed by duplicates of one row, which takes sampling to detect.
        return parts.deduplicate_partitioned(latest_df, among=rows)
    return parts.deduplicate_partitioned(latest_df, count=row_count)


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest check result per request, using the monotonically increasing row count."""
    latest = max_by(struct(*verdicts.columns), "row_count").alias("latest")
    return verdicts.groupBy("scope_id", "request_id").agg(latest).select("latest.*")
