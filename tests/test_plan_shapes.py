"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from searchtide.analytics import centrality
from searchtide.operators import ingest
from searchtide.operators.clean import to_silver
from searchtide.operators.ingest import get_latest_fetch_rows, get_latest_fetches
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.ordered import top_n_per_group, with_adjacent_value
from searchtide.queries import get_catalog
from searchtide.scratch import materialize
from searchtide.sources.landed import read_table
from tests.support import assert_same_rows, get_executed_plan, rows_of, settings

# Simulate large tables: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?!RoundRobin)", plan))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("report_interest_series", 0),
        ("scan_trend_files", 0),
        ("audit_trend_files", 0),
        ("report_kpi_cards", 1),
        ("keyword_shares", 1),
        ("report_top_related", 1),
        ("approx_frequent_queries", 1),
        ("interest_by_period", 2),
        ("weekday_profile", 2),
        ("interest_moving_average", 2),
        ("fill_missing_days", 2),
        ("interest_spikes", 2),
        ("leader_streaks", 2),
        ("keyword_lead_lag", 2),
        ("interest_level_shift", 2),
        ("interest_trend_fit", 2),
    ],
)
def test_plan_limits_shuffles_and_has_no_joins_or_python_udfs(
    spark, small_dir, name, most
):
    plan = get_executed_plan(get_catalog()[name](spark, small_dir))
    assert count_shuffles(plan) <= most
    assert not re.search("Join|Cartesian|Python|Arrow", plan)


def test_to_silver_shuffles_once(spark, small_dir):
    assert (
        count_shuffles(
            get_executed_plan(to_silver(read_table(spark, small_dir, "raw_trends")))
        )
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        series_plan = get_executed_plan(
            get_catalog()["report_interest_series"](spark, small_dir)
        )
        frequent_plan = get_executed_plan(
            get_catalog()["approx_frequent_queries"](spark, small_dir)
        )
    assert (
        "GreaterThanOrEqual(week,2026-02-01), LessThanOrEqual(week,2026-02-28)"
        in series_plan
    )
    assert "digital_marketing" not in series_plan
    assert "In(keyword" in frequent_plan
    assert (
        "ReadSchema: struct<keyword:string,top:array<struct<query:string>>>"
        in frequent_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(get_catalog()["report_top_related"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_large_top_n_is_ranked_across_range_partitions(spark):
    df = spark.range(6000).withColumn("small", col("id") < 10)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        top_df = top_n_per_group(df, ["small"], [desc("id")], 2500, "rank")
    expected = [(6000 - rank, False, rank) for rank in range(1, 2501)]
    assert_same_rows(
        top_df, expected + [(10 - rank, True, rank) for rank in range(1, 11)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = (
        spark.range(150_000, numPartitions=8)
        .select(key, xxhash64("id"))
        .toDF("key", "x")
    )
    joined_df = skew_join(
        df, df.groupBy("key").count().filter("count > 20"), "key", how
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_identical_rows_and_preserves_results(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    df = spark.range(6000, numPartitions=8).select(key.alias("key"))
    counts_df = df.groupBy("key").agg(count("*").alias("rows")).filter("key < 40")
    hot_keys = find_hot_keys(counts_df, "key", above=1000)
    assert len(hot_keys) == 1
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = skew_join(df, counts_df, "key", how, hot_keys)
        rows = rows_of(salted_df.select("*", spark_partition_id()))
    assert_same_rows(df.join(counts_df, "key", how), [row[:-1] for row in rows])
    assert max(Counter(row[-1] for row in rows).values()) < 1200


def test_lag_over_single_large_group_uses_multiple_partitions(spark):
    df = spark.range(20_000).withColumn("scope", lit(1))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lagged_df = with_adjacent_value(
            df, "before", col("id"), by=["scope"], order=["id"]
        )
        rows = rows_of(lagged_df.select("id", "before", spark_partition_id()))
    assert all(
        prev_id == (row_id - 1 if row_id else None) for row_id, prev_id, _ in rows
    )
    assert len(rows) == 20_000 and len({partition_id for *_, partition_id in rows}) >= 4


def test_history_read_is_scan_only_after_large_upsert(spark, small_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(get_catalog()["history_upsert"](spark, small_dir))
    assert not re.search("Exchange|Aggregate|Sort", plan)


def test_superseded_fetches_are_dropped_before_first_shuffle(spark, small_dir):
    responses_df = read_table(spark, small_dir, "interest_responses")
    fetches_df = materialize(get_latest_fetches(responses_df), "fetches")
    assert (
        count_shuffles(
            get_executed_plan(get_latest_fetch_rows(responses_df, fetches_df))
        )
        == 0
    )
    with settings(spark, LARGE_DATA_CONF):
        latest_df = get_latest_fetch_rows(responses_df, fetches_df)
        pre_shuffle_plan = (
            get_executed_plan(latest_df).split("FileScan")[0].rpartition("Exchange")[2]
        )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert_same_rows(
        latest_df, rows_of(get_latest_fetch_rows(responses_df, fetches_df))
    )


def test_superseded_fetches_reach_join_only_for_hot_scopes(spark, monkeypatch):
    joined_request_ids = []

    def skew_join_spy(df, *args):
        joined_request_ids.extend(row.request_id for row in df.collect())
        return skew_join(df, *args)

    requests_df = spark.range(16, numPartitions=4)
    responses_df = requests_df.selectExpr(
        "id % 2 scope_id", "id fetched_at", "id request_id"
    )
    hot_keys = list(
        responses_df.filter("scope_id = 0").select(xxhash64("scope_id")).first()
    )
    monkeypatch.setattr(ingest, "skew_join", skew_join_spy)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            get_latest_fetch_rows(responses_df, hot_scopes=hot_keys),
            [(0, 14, 14), (1, 15, 15)],
        )
    assert sorted(joined_request_ids) == [2, 6, 10, 14, 15]


def test_random_walk_step_does_not_shuffle_edges(spark):
    edges_df = spark.range(500).selectExpr("id % 7 scope_id", "id query_id", "1 weight")
    ranks_df = spark.range(7).selectExpr(
        "id scope_id", "1D rank", "72L strength", "72L edges"
    )
    with settings(spark, LARGE_DATA_CONF):
        walk = centrality._BipartiteRandomWalk(materialize(edges_df, "edges"), 0.85)
        plan = get_executed_plan(walk.to_queries(ranks_df))
        walk.release()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0].rpartition("Join")[2]
