"""Streaming jobs match the batch result regardless of micro-batch boundaries or crash points."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from searchtide import streaming
from searchtide.operators import parts
from searchtide.queries import streams
from searchtide.scratch import get_scratch_root
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.tables import KeyedAppendTable
from searchtide.sources.versioned import VersionedFolder
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, rows_of, settings

STREAMED_TABLES = ("fetch_log", "interest_responses", "related_responses")
SQL_BY_JOB = {
    streaming.SilverHistory: streams.STREAM_SILVER_HISTORY_SQL,
    streaming.GoldSnapshot: streams.STREAM_GOLD_SNAPSHOT_SQL,
    streaming.FetchChecks: streams.STREAM_FETCH_CHECKS_SQL,
    streaming.TopKeywordCounts: streams.STREAM_TOP_KEYWORD_COUNTS_SQL,
    streaming.NewRelatedQueries: streams.STREAM_NEW_RELATED_QUERIES_SQL,
    streaming.UnansweredFetches: streams.STREAM_UNANSWERED_FETCHES_SQL,
    streaming.RateLimitEpisodes: streams.STREAM_RATE_LIMIT_EPISODES_SQL,
}
BASE_TIME = dt.datetime(2026, 4, 1, 6)


class StreamingDataFolder:
    """A test data directory whose streaming source tables are appended to one file at a time."""

    def __init__(self, folder):
        self.folder, self.files = folder, 0
        for table_name, rows in awkward.tables().items():
            if table_name in STREAMED_TABLES:
                (folder / f"{table_name}.parquet").mkdir(parents=True)
            else:
                awkward.write_table(folder / f"{table_name}.parquet", table_name, rows)

    def land(self, table_name, rows):
        self.files += 1
        path = self.folder / f"{table_name}.parquet" / f"{self.files}.parquet"
        awkward.write_table(path, table_name, rows)
        return path


@pytest.fixture
def landing(tmp_path):
    return StreamingDataFolder(tmp_path / "landing")


@pytest.fixture
def resume(spark, landing, tmp_path):
    """Return a function that restarts a job, as a new process would, and processes all landed files."""

    def run_job(job, **options):
        return job(
            spark, str(landing.folder), str(tmp_path / "job"), **options
        ).catch_up()

    return run_job


def response(request_id, hours, day, seo):
    fetched_at = BASE_TIME + dt.timedelta(hours=hours)
    return (
        request_id,
        1,
        fetched_at,
        fetched_at,
        dt.date(2026, 3, day),
        seo,
        1,
        1,
        1,
        1,
        False,
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_batch_result_after_out_of_order_input_and_crashes(
    landing, resume, monkeypatch, job
):
    rows_by_table = awkward.tables()
    original_new_version = VersionedFolder.new_version

    def land_slice(offset):
        for table_name in STREAMED_TABLES:
            landing.land(table_name, rows_by_table[table_name][offset::3])

    @contextmanager
    def crash_before_commit(*args):
        with original_new_version(*args) as path:
            yield path
            raise OSError("made-up crash")

    @contextmanager
    def crash_after_commit(*args):
        with original_new_version(*args) as path:
            yield path
        raise OSError("made-up crash")

    land_slice(0)
    resume(job)
    land_slice(1)
    for crash in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedFolder, "new_version", crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                resume(job)
    land_slice(2)
    assert_matches_sql(
        resume(job, files_per_batch=1), str(landing.folder), SQL_BY_JOB[job]
    )


def test_gold_uses_latest_fetch_even_without_valid_rows(landing, resume):
    def ingest_and_read_gold(*rows):
        landing.land("interest_responses", rows)
        return sorted(
            rows_of(resume(streaming.GoldSnapshot).select("request_id", "seo"))
        )

    assert ingest_and_read_gold(response(5, 0, 1, 10)) == [(5, 10)]
    assert ingest_and_read_gold(response(4, 2, 1, None)) == []
    assert ingest_and_read_gold(response(6, 1, 1, 30)) == []
    assert ingest_and_read_gold(response(4, 2, 2, 20), response(4, 2, 2, 20)) == [
        (4, 20)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_gold_scans_each_batch_only_twice(
    spark, landing, resume, monkeypatch, broadcast_limit
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    class CountingGoldSnapshot(streaming.GoldSnapshot):
        def store(self, batch, batch_id):
            super().store(
                spark.createDataFrame(batch.rdd.map(count_row), batch.schema), batch_id
            )

    # Disable caching so that every scan increments the accumulator.
    monkeypatch.setattr(streaming.interest, "read_once", nullcontext)
    landing.land("interest_responses", [response(n, n, 1, 5) for n in range(7)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert rows_of(resume(CountingGoldSnapshot).select("request_id")) == [(6,)]
    assert rows_read.value == 2 * 7


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_gold_handles_empty_batches_null_keys_and_many_duplicates(
    spark, landing, resume, monkeypatch, broadcast_limit
):
    def ingest_and_read_gold(*rows):
        landing.land("interest_responses", rows)
        return resume(streaming.GoldSnapshot).select("scope_id", "request_id", "seo")

    def with_scope_id(scope_id, row):
        return row[0], scope_id, *row[2:]

    monkeypatch.setattr(parts, "ROWS_PER_TASK", 10)
    null_scope_rows = [with_scope_id(None, response(n, n, 1, n)) for n in (1, 2, 2)]
    null_request_rows = [
        with_scope_id(2, response(None, 0, 1, seo)) for seo in (7, 8, None)
    ]
    expected = [(None, 2, 2), (2, None, 7), (2, None, 8)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert ingest_and_read_gold().isEmpty()
        assert_same_rows(
            ingest_and_read_gold(*null_scope_rows, *null_request_rows), expected
        )
        assert_same_rows(
            ingest_and_read_gold(*[response(2, 0, 1, 5)] * 30), [*expected, (1, 2, 5)]
        )


def test_gold_batches_leave_no_scratch_tables(spark, landing, resume):
    scratch_dir = StoragePath(spark, get_scratch_root(spark))
    names_before = scratch_dir.names()
    for request_id in range(2):
        landing.land("interest_responses", [response(request_id, request_id, 1, 5)])
    assert resume(streaming.GoldSnapshot, files_per_batch=1).count() == 1
    assert scratch_dir.names() == names_before


def test_late_request_merges_two_rate_limit_episodes(landing, resume):
    def make_rate_limited_row(request_id, hours):
        return request_id, 1, BASE_TIME + dt.timedelta(hours=hours), 1, 429, None

    landing.land(
        "fetch_log", [make_rate_limited_row(1, 0), make_rate_limited_row(2, 72)]
    )
    assert resume(streaming.RateLimitEpisodes).count() == 2
    # Simulate a file copied in with its original mtime, much older than the files already processed.
    os.utime(landing.land("fetch_log", [make_rate_limited_row(3, 36)]), (10**9, 10**9))
    merged_episode = (1, BASE_TIME, BASE_TIME + dt.timedelta(hours=72), 3, 3, 0)
    assert rows_of(resume(streaming.RateLimitEpisodes)) == [merged_episode]


def test_alert_is_retracted_when_on_time_response_is_ingested(landing, resume):
    assert resume(streaming.UnansweredFetches).isEmpty()
    landing.land("fetch_log", [(1, 1, BASE_TIME, 1, 200, 200)])
    assert rows_of(resume(streaming.UnansweredFetches)) == [(1, 1, BASE_TIME, 1)]
    for _ in range(2):
        landing.land("interest_responses", [response(1, 1, 1, None)])
        assert resume(streaming.UnansweredFetches).isEmpty()


def test_job_uses_rocksdb_state_store_without_changing_session_conf(
    spark, landing, tmp_path
):
    landing.land("interest_responses", [response(1, 0, 1, 5)])
    conf_before = spark.conf.getAll
    query = streaming.FetchChecks(
        spark, str(landing.folder), str(tmp_path / "job")
    ).start()
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_micro_batch_reads_source_rows_once(spark, landing, tmp_path, job):
    landing.land("interest_responses", [response(n, n, 1, 5) for n in range(7)])
    landing.land("fetch_log", [(n, 1, BASE_TIME, 1, 200, 429) for n in range(7)])
    top_queries = [{"query": "new", "value": 1}]
    related_rows = [
        (n, 1, BASE_TIME, BASE_TIME, "SEO", top_queries, []) for n in range(7)
    ]
    landing.land("related_responses", related_rows)
    query = job(spark, str(landing.folder), str(tmp_path / "job")).start()
    query.awaitTermination()
    assert {source.numInputRows for source in query.recentProgress[0].sources} == {7}


def test_history_reads_earlier_batches_only_for_redelivered_requests(
    landing, resume, monkeypatch
):
    batch_ids_read = []
    original_read_batches = KeyedAppendTable.read_batches

    def spy_read_batches(table, batch_ids):
        batch_ids_read.append(set(batch_ids))
        return original_read_batches(table, batch_ids)

    def make_fetch_rows(request_id):
        days = (
            dt.date(2026, 1, 1) + dt.timedelta(request_id + day) for day in range(90)
        )
        return [
            (request_id, 1, BASE_TIME, BASE_TIME, day, 5, 1, 1, 1, 1, False)
            for day in days
        ]

    monkeypatch.setattr(KeyedAppendTable, "read_batches", spy_read_batches)
    for i, request_id in enumerate([*range(10), 3]):
        os.utime(
            landing.land("interest_responses", make_fetch_rows(request_id)),
            (10**9, 10**9 + i),
        )
    assert resume(streaming.SilverHistory, files_per_batch=1).count() == 900
    assert batch_ids_read == [set()] * 10 + [{3}]


def test_stored_query_lists_are_prepared_once_across_batches(
    landing, resume, monkeypatch
):
    calls = []
    original_list_members = streaming.related.list_members

    def spy_list_members(*args):
        calls.append(args)
        return original_list_members(*args)

    monkeypatch.setattr(streaming.related, "list_members", spy_list_members)
    for request_id in range(2):
        top_queries = [{"query": "new", "value": 1}]
        landing.land(
            "related_responses",
            [(request_id, 1, BASE_TIME, BASE_TIME, "SEO", top_queries, [])],
        )
    assert resume(streaming.NewRelatedQueries, files_per_batch=1).first().fetches == 2
    assert len(calls) == 1


@pytest.mark.parametrize("rows_per_task", [parts.ROWS_PER_TASK, 32])
def test_queries_count_once_per_request_despite_nulls_and_duplicates(
    landing, resume, monkeypatch, rows_per_task
):
    noon = BASE_TIME + dt.timedelta(hours=6)

    def make_related_row(request_id, scope_id, fetched_at, *queries):
        return (
            request_id,
            scope_id,
            fetched_at,
            fetched_at,
            "SEO",
            [{"query": q, "value": 1} for q in queries],
            [],
        )

    def ingest_and_read_new_queries(*rows):
        landing.land("related_responses", rows)
        return resume(streaming.NewRelatedQueries)

    monkeypatch.setattr(parts, "ROWS_PER_TASK", rows_per_task)
    assert ingest_and_read_new_queries(
        make_related_row(9, 1, noon), (8, 1, noon, noon, "SEO", None, None)
    ).isEmpty()
    first_row = make_related_row(1, 1, BASE_TIME, None, "new", "new")
    ingest_and_read_new_queries(
        first_row,
        first_row,
        make_related_row(1, 1, noon, "New", "new"),
        make_related_row(None, 1, noon, "New"),
        (2, None, noon, noon, "SEO", [None, {"query": "", "value": None}], None),
    )
    assert_same_rows(
        ingest_and_read_new_queries(
            first_row, make_related_row(3, 1, BASE_TIME, "New")
        ),
        [
            (1, "SEO", "new", BASE_TIME, noon, 1, 2),
            (1, "SEO", "New", BASE_TIME, noon, 3, 1),
            (None, "SEO", "", noon, noon, 1, 2),
        ],
    )
