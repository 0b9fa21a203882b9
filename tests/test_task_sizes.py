"""Large inputs are repartitioned by row count, so task size stays bounded as the data grows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from searchtide.analytics import fetches
from searchtide.operators import ingest, parts
from searchtide.queries import get_catalog, get_query_sql
from searchtide.streaming import related
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
)

TASK_ROW_LIMIT = 500
# Make Spark size its tasks as it would for a large, highly compressed table on few cores.
FEW_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", TASK_ROW_LIMIT)
    with settings(spark, FEW_TASKS_CONF):
        yield


@pytest.fixture(scope="module")
def many_scopes(tmp_path_factory):
    """Write raw daily trends and three fetches for each of 300 scopes, with some duplicate rows."""
    days = [dt.date(2026, 3, 1) + dt.timedelta(day) for day in range(13)]
    fetch_times = [dt.datetime(2026, month, 1, 6) for month in (4, 5, 6)]
    responses = [
        (
            3 * scope_id + n,
            scope_id,
            fetched_at,
            fetched_at,
            day,
            day.day + n,
            5,
            1,
            1,
            1,
            False,
        )
        for scope_id in range(300)
        for n, fetched_at in enumerate(fetch_times)
        for day in days[n : n + 10]
    ]
    raw_rows = [
        (scope_id, str(day), day.day, 5, 1, 1, 1)
        for scope_id in range(300)
        for day in days[:8]
    ]
    tables = {
        "interest_responses": responses + responses[::7],
        "raw_trends": raw_rows[:3] + raw_rows[4:],
    }
    return awkward.write_tables(
        tmp_path_factory.mktemp("many"), awkward.tables() | tables
    )


def run_and_check_query(spark, query_name, data_dir):
    query = get_catalog()[query_name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_query_sql(query))
    return result_df


def max_rows_per_task(df, task_col):
    return df.groupBy(task_col).count().agg(F.max("count")).first()[0]


def test_skewed_duplicates_are_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id < 3000, id % 2000, null) AS key"
    )
    task_sizes = []

    def count_by_key(df):
        task_sizes.append(max_rows_per_task(df, spark_partition_id()))
        return df.groupBy("key").count()

    assert_same_rows(
        parts.aggregate_partitioned(skewed_df, ["key"], count_by_key),
        count_by_key(skewed_df).collect(),
    )
    assert task_sizes[0] <= TASK_ROW_LIMIT and task_sizes[1] == 3000


def test_top_keyword_rows_are_deduplicated_in_small_tasks(
    spark, many_scopes, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    task_sizes = []

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        task_sizes.append(
            max_rows_per_task(spark.read.parquet(path), input_file_name())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    run_and_check_query(spark, "stream_top_keyword_counts", many_scopes)
    assert max(task_sizes) <= 2 * TASK_ROW_LIMIT


def test_history_is_upserted_in_small_tasks(spark, many_scopes):
    history_df = run_and_check_query(spark, "history_upsert", many_scopes)
    assert max_rows_per_task(history_df, input_file_name()) <= TASK_ROW_LIMIT


def test_silver_history_is_deduplicated_in_small_tasks(spark, many_scopes):
    history_df = run_and_check_query(spark, "stream_silver_history", many_scopes)
    assert max_rows_per_task(history_df, input_file_name()) <= 2 * TASK_ROW_LIMIT


def test_gold_is_deduplicated_in_small_tasks(spark, many_scopes):
    gold_df = run_and_check_query(spark, "stream_gold_snapshot", many_scopes)
    assert max_rows_per_task(gold_df, input_file_name()) <= TASK_ROW_LIMIT


@pytest.mark.parametrize("scopes", [1, 100])
def test_related_queries_are_counted_in_small_tasks(
    spark, tmp_path, monkeypatch, scopes
):
    original_listed_queries = related.listed_queries
    task_sizes = []

    def spy_listed_queries(*args):
        entries_df = original_listed_queries(*args)
        task_sizes.append(max_rows_per_task(entries_df, spark_partition_id()))
        return entries_df

    def make_related_row(request_id):
        fetched_at = dt.datetime(2026, 4, 1) + dt.timedelta(hours=request_id)
        top_queries = [
            {"query": f"query {(request_id + n) % 7}", "value": 1} for n in range(4)
        ]
        return (
            request_id,
            request_id % scopes,
            fetched_at,
            fetched_at,
            "SEO",
            top_queries,
            [],
        )

    responses = [make_related_row(request_id) for request_id in range(300)]
    tables = {
        "related_responses": responses + responses[::7],
        "raw_related": [
            (scope_id, 1, "query 0", 1, "SEO") for scope_id in range(scopes)
        ],
    }
    data_dir = awkward.write_tables(tmp_path, awkward.tables() | tables)
    monkeypatch.setattr(related, "listed_queries", spy_listed_queries)
    run_and_check_query(spark, "stream_new_related_queries", data_dir)
    assert max(task_sizes) <= TASK_ROW_LIMIT / 2


def test_latest_fetch_uses_hash_join_instead_of_window_for_large_tasks(
    spark, many_scopes
):
    responses_df = spark.read.parquet(f"{many_scopes}/interest_responses.parquet")
    plan = get_executed_plan(ingest.get_latest_fetch_rows(responses_df))
    assert "ShuffledHashJoin" in plan and "Window" not in plan


def test_missing_days_are_filled_in_small_tasks(spark, many_scopes):
    filled_df = run_and_check_query(spark, "fill_missing_days", many_scopes)
    assert max_rows_per_task(filled_df, spark_partition_id()) <= 2 * TASK_ROW_LIMIT


def test_change_feed_repartitions_without_sorting(spark, many_scopes):
    plan = get_executed_plan(
        run_and_check_query(spark, "gold_change_feed", many_scopes)
    )
    assert "REPARTITION_BY_NUM" in plan and "Sort" not in plan


def test_daily_share_shuffles_once_into_small_tasks(spark, many_scopes):
    shares_df = run_and_check_query(spark, "consensus_daily_share", many_scopes)
    assert get_executed_plan(shares_df).count("Exchange") == 1
    assert max_rows_per_task(shares_df, spark_partition_id()) <= TASK_ROW_LIMIT / 5


def test_skewed_day_is_deduplicated_across_many_tasks(spark, tmp_path, monkeypatch):
    original_exact_spread = fetches.exact_spread
    task_sizes = []

    def spy_exact_spread(readings_df, *args):
        task_sizes.append(max_rows_per_task(readings_df, spark_partition_id()))
        return original_exact_spread(readings_df, *args)

    ts = dt.datetime(2026, 4, 1, 6)
    day = dt.date(2026, 3, 1)
    responses = [
        (n, max(n, 1500), ts, ts, day, n % 9, 5, 1, 1, 1, False) for n in range(2000)
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"interest_responses": responses + responses[::7]}
    )
    monkeypatch.setattr(fetches, "exact_spread", spy_exact_spread)
    many_tasks_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, many_tasks_conf):
        run_and_check_query(spark, "consensus_daily_share", data_dir)
    assert max(task_sizes) <= TASK_ROW_LIMIT


@pytest.mark.parametrize("deliveries", [1, 10, 30])
def test_daily_share_edge_cases_match_for_small_repartitioned_and_skewed_inputs(
    spark, tmp_path, deliveries
):
    ts = dt.datetime(2026, 4, 1, 6)
    day = dt.date(2026, 3, 1)
    responses = [
        (1, 1, ts, ts, day, 1, 3, 0, 0, 0, False),
        (1, 1, ts, ts, day, 1, 3, 0, 0, 0, None),
        (1, 1, ts, ts, day, 1, 0, 3, 0, 0, False),
        (2, 1, ts, ts, day, 3, 1, 0, 0, 0, False),
        (None, 1, ts, ts, day, 4, 0, 0, 0, 0, False),
        (3, 1, ts, ts, day, 9, 0, 0, 0, 0, True),
        (4, 1, ts, ts, day, 0, 0, 0, 0, 0, False),
        (5, 1, ts, ts, day, 9, None, 0, 0, 0, False),
        (6, 1, ts, ts, None, 9, 0, 0, 0, 0, False),
        (1, 2, ts, ts, day, -1, 3, 0, 0, 0, False),
        (1, None, ts, ts, day, 1, 1, 0, 0, 0, False),
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"interest_responses": responses * deliveries}
    )
    assert_same_rows(
        run_and_check_query(spark, "consensus_daily_share", data_dir),
        [
            (1, day, 4, 0.5, 0.25, 1.0),
            (2, day, 1, -0.5, -0.5, -0.5),
            (None, day, 1, 0.5, 0.5, 0.5),
        ],
    )


def test_archiving_avoids_sorting_responses(spark, many_scopes, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []
    writer_limits = []

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        if "partitionBy" in kwargs:
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    conf_before = spark.conf.getAll
    run_and_check_query(spark, "archive_landed_responses", many_scopes)
    assert (
        not any("SortMergeJoin" in plan for plan in plans) and min(writer_limits) >= 12
    )
    assert spark.conf.getAll == conf_before
