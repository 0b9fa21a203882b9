"""Streaming jobs over the fetch log."""

from __future__ import annotations

import datetime as dt
from functools import cached_property
from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit

from searchtide.analytics.fetches import LANDING_DEADLINE
from searchtide.functions.dates import time_bucket
from searchtide.operators.joins import skew_join
from searchtide.scratch import stored_briefly
from searchtide.sources.tables import AppendTable, MergeTable
from searchtide.streaming.job import StreamJob

# Long enough to merge rate-limited requests from two consecutive daily runs into one episode.
EPISODE_GAP = dt.timedelta(hours=36)

_REQUEST_COLUMNS = ("request_id", "scope_id", "fetched_at", "attempt")
_EPISODE_COUNT_COLUMNS = ("requests", "interest_limited", "related_limited")


class UnansweredFetches(StreamJob):
    """Maintains an alert for each successful request with no response row landed by the deadline.

    Only the timestamps in the data are used, never processing time. An alert is raised as soon as
    a request is seen without an on-time row, and retracted if one appears in any later batch.
    """

    @cached_property
    def landings(self) -> AppendTable:
        schema = "request_id bigint, landed_at timestamp_ntz"
        return AppendTable(self.spark, f"{self.root}/landings", schema, "landed_at")

    @cached_property
    def alerts(self) -> MergeTable:
        schema = (
            "request_id bigint, scope_id bigint, fetched_at timestamp_ntz, attempt int, "
            "raised bigint"
        )
        return MergeTable(self.spark, f"{self.root}/alerts", schema, _net_alert_changes)

    def stream(self) -> DataFrame:
        succeeded = self.follow("fetch_log").filter(
            col("interest_status") == HTTPStatus.OK.value
        )
        landings = self.follow("interest_responses").select("request_id", "landed_at")
        return succeeded.select(*_REQUEST_COLUMNS).unionByName(
            landings, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # A response's rows land together, so deduplicating leaves about one row per request.
        with stored_briefly(batch.distinct(), "batch") as events:
            self._store_events(events, batch_id)

    def _store_events(self, batch: DataFrame, batch_id: int) -> None:
        is_landing = col("landed_at").isNotNull()
        landings = batch.filter(is_landing).select("request_id", "landed_at")
        self.landings.append_new(landings, batch_id)

        requests = batch.filter(~is_landing).select(*_REQUEST_COLUMNS)
        window_bounds = array("fetched_at", col("fetched_at") + lit(LANDING_DEADLINE))
        bounds = requests.select(explode(window_bounds).alias("landed_at"))
        open_alerts = self.alerts.look_up(landings.select("request_id")).select(
            *_REQUEST_COLUMNS
        )
        answered = _get_answered_requests(
            requests, self.landings.read_around(bounds)
        ).unionByName(
            _get_answered_requests(open_alerts, self.landings.read_batch(batch_id))
        )
        changes = requests.withColumn("raised", lit(1)).unionByName(
            answered.withColumn("raised", lit(-1))
        )
        self.alerts.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().select(*_REQUEST_COLUMNS)


class RateLimitEpisodes(StreamJob):
    """Sessionizes each scope's rate-limited requests into episodes.

    A late-arriving request can merge two existing episodes.
    """

    @cached_property
    def episodes(self) -> MergeTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _EPISODE_COUNT_COLUMNS)
        schema = f"scope_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, {counts_ddl}"
        return MergeTable(self.spark, f"{self.root}/episodes", schema, merge_episodes)

    def stream(self) -> DataFrame:
        interest_limited, related_limited = (
            col(status_col).eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value)
            for status_col in ("interest_status", "related_status")
        )
        rate_limited = self.follow("fetch_log").filter(
            interest_limited | related_limited
        )
        return rate_limited.select(
            "scope_id",
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            lit(1).alias("requests"),
            interest_limited.cast("int").alias("interest_limited"),
            related_limited.cast("int").alias("related_limited"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.episodes.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.episodes.read()


def merge_episodes(episodes: DataFrame, gap: dt.timedelta = EPISODE_GAP) -> DataFrame:
    """Merge each scope's episodes that overlap or are at most ``gap`` apart."""
    aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _EPISODE_COUNT_COLUMNS),
    ]
    # Episodes that start in the same gap-sized time bucket always merge. Pre-aggregating them
    # leaves only one row per bucket to sort, even for the busiest scope.
    bucket = time_bucket(col("started_at"), gap).alias("slot")
    bucketed = episodes.groupBy("scope_id", bucket).agg(*aggs)
    window = Window.partitionBy("scope_id").orderBy("slot")
    cutoff = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    sessionized = bucketed.withColumn("opens", col("started_at") > cutoff).withColumn(
        "episode", count_if("opens").over(window)
    )
    return sessionized.groupBy("scope_id", "episode").agg(*aggs).drop("episode")


def _get_answered_requests(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the requests with at least one response that landed within the deadline."""
    fetched_at = col("fetched_at")
    on_time = col("landed_at").between(fetched_at, fetched_at + lit(LANDING_DEADLINE))
    return (
        skew_join(landings, requests, "request_id")
        .filter(on_time)
        .select(*_REQUEST_COLUMNS)
        .distinct()
    )


def _net_alert_changes(changes: DataFrame) -> DataFrame:
    """Sum raises (+1) and retractions (-1) per request, dropping rows that net to zero."""
    net = changes.groupBy(*_REQUEST_COLUMNS).agg(F.sum("raised").alias("raised"))
    return net.filter(col("raised") != 0)
