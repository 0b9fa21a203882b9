"""Test writer guarantees: lossless round trips, full overwrites and no data loss on failure."""

from __future__ import annotations

import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, lit, spark_partition_id

from searchtide.operators.clean import to_silver
from searchtide.plans.history import ScoreHistory
from searchtide.plans.quarantine import quarantine_bad_rows
from searchtide.plans.stages import publish_gold
from searchtide.queries.layers import HISTORY_UPSERT_SQL
from searchtide.scratch import discard, materialize, get_scratch_root
from searchtide.sources import landed, layers
from searchtide.sources.landed import read_table, table_schema
from searchtide.sources.tables import AppendTable, MergeTable
from searchtide.sources.versioned import VersionedFolder
from tests.awkward import HEADER, write_tables
from tests.support import assert_matches_sql, assert_same_rows, rows_of, settings


@pytest.fixture(scope="module")
def silver(spark, awkward_dir):
    return materialize(
        to_silver(read_table(spark, awkward_dir, "raw_trends")), "silver"
    )


def test_related_csv_round_trips_special_characters(spark, tmp_path):
    # Generate every string of up to four characters from those that CSV treats specially.
    special_chars = '",\\\n\r \t#a\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    rows = [
        (1, n, text, n, text[::-1])
        for n, text in enumerate([*texts, special_chars * 100_000])
    ]
    path = str(tmp_path / "related")
    related_df = spark.createDataFrame(rows, table_schema("raw_related"))
    assert layers.write_related_csv(related_df, path) == len(rows)
    leading_cols = ["scope_id bigint", "line_no int"]
    stored_df = layers.scan_related_csv(
        spark, path, leading=leading_cols, lines=layers.MULTILINE_LF_OPTIONS
    )
    assert_same_rows(stored_df, rows)


def test_large_trends_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "trends.csv").write_text(HEADER + "\r\n2026-01-01,1,2,3,4,5" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        trends_df = layers.scan_trends_csv(spark, str(tmp_path)).dropna()
        partition_counts = rows_of(trends_df.groupBy(spark_partition_id()).count())
    assert (
        len(partition_counts) > 5
        and sum(count for _, count in partition_counts) == 5000
    )


def test_trends_csv_header_uses_keyword_labels(spark, small_dir, tmp_path):
    layers.write_trends_csv(read_table(spark, small_dir, "raw_trends"), str(tmp_path))
    assert next(tmp_path.glob("*.csv")).read_text().startswith(f"scope_id,{HEADER}\n")


def test_reordered_header_raises_instead_of_swapping_scores(spark, tmp_path):
    swapped_header = HEADER.replace("SEO,digital marketing", "digital marketing,SEO")
    (tmp_path / "trends.csv").write_text(f"{swapped_header}\n2026-01-01,1,2,3,4,5\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        layers.scan_trends_csv(spark, str(tmp_path)).collect()


def test_silver_overwrite_removes_previous_files(spark, silver, tmp_path):
    layers.write_silver(silver, str(tmp_path), partition_by=["month"])
    assert layers.write_silver(silver.limit(3), str(tmp_path), files=1) == 3
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert layers.scan_silver(spark, str(tmp_path)).count() == 3


def test_write_rejects_overwriting_own_input(spark, silver, tmp_path):
    path = str(tmp_path / "with space")
    layers.write_silver(silver, path)
    stored_df = layers.scan_silver(spark, path)
    for target in (path, f"file://{path}/", str(tmp_path)):
        with pytest.raises(ValueError, match="are read from it"):
            layers.write_silver(stored_df.distinct(), target)
    with pytest.raises(ValueError, match="are read from it"):
        quarantine_bad_rows(stored_df, path)
    assert stored_df.count() == silver.count()


def test_write_rejects_overwriting_non_table_files(silver, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="notes.txt is not part of a table"):
            layers.write_silver(silver, str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "gold", ["silver", "silver/", "other/../silver", "silver/gold", ""]
)
def test_publish_gold_rejects_path_overlapping_silver(spark, silver, tmp_path, gold):
    layers.write_silver(silver, f"{tmp_path}/silver")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="kept apart"):
        publish_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/{gold}")
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_gold_matches_silver_in_each_format(spark, silver, tmp_path, fmt):
    layers.write_gold(silver.limit(1), f"{tmp_path}/gold", fmt)
    layers.write_silver(silver, f"{tmp_path}/silver")
    published = publish_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold", fmt)
    assert published.gold.dtypes == silver.dtypes
    assert_same_rows(published.gold, rows_of(silver))
    assert (published.silver_rows, len(published.preview)) == (silver.count(), 5)


def test_orc_gold_round_trips_and_rejects_unsupported_dates(spark, silver, tmp_path):
    orc_compatible_df = silver.filter("NOT week <=> DATE '1582-10-09'")
    layers.write_gold(orc_compatible_df, str(tmp_path), "orc")
    with pytest.raises(Exception, match="ORC cannot store a date in week"):
        layers.write_gold(silver, str(tmp_path), "orc")
    assert_same_rows(
        layers.scan_gold(spark, str(tmp_path), "orc"), rows_of(orc_compatible_df)
    )


def test_missing_connector_raises_instead_of_falling_back(silver, tmp_path):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        layers.write_gold(silver, str(tmp_path), "hudi")


def test_gold_readers_keep_snapshot_across_failed_and_successful_writes(
    spark, tmp_path
):
    path = str(tmp_path)
    layers.write_gold(spark.range(10), path)
    snapshot_df = layers.scan_gold(spark, path)
    failing_df = spark.range(1000, numPartitions=20).filter(
        assert_true(col("id") < 990).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        layers.write_gold(failing_df, path)
    assert layers.scan_gold(spark, path).count() == 10

    layers.write_gold(spark.range(3), path)
    assert (snapshot_df.count(), layers.scan_gold(spark, path).count()) == (10, 3)
    table = VersionedFolder(spark, path)
    assert table.versions()[0].path in table.expirable()
    assert table.current() not in table.expirable()


def test_history_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "interest_responses")
    is_recent = expr("fetched_at > TIMESTAMP_NTZ '2026-04-05'")
    history = ScoreHistory(spark, str(tmp_path))
    history.start_from(read_table(spark, awkward_dir, "raw_trends"))
    for batch_df in (
        responses_df.filter(is_recent),
        responses_df.filter(~is_recent),
        responses_df.filter(~is_recent),
    ):
        history.upsert(batch_df)
    assert_matches_sql(history.read(), awkward_dir, HISTORY_UPSERT_SQL)
    history.table.compact()
    assert len(history.table.folder.live()) == 1
    assert_matches_sql(
        ScoreHistory(spark, str(tmp_path)).read(), awkward_dir, HISTORY_UPSERT_SQL
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    for batch_id, size in [(0, 100_000), (1, 2), (1, 2), (2, 1)]:
        table.upsert(spark.range(size).withColumn("n", lit(1)), batch_id)
    assert [version.full for version in table.folder.versions()] == [True, False, False]
    assert_same_rows(table.read().filter("id < 3"), [(0, 3), (1, 2), (2, 1)])
    with pytest.raises(ValueError, match="ahead of the stream's checkpoint"):
        table.upsert(table.read(), 0)


def test_append_reads_only_batches_with_overlapping_dates(spark, tmp_path):
    def make_days_df(first, last):
        return spark.range(first, last + 1).selectExpr("date_from_unix_date(id) AS day")

    table = AppendTable(spark, str(tmp_path), "day date", "day")
    for batch_id, day_range in enumerate([(-5, 4), (100, 109), (109, 111)]):
        table.append_new(make_days_df(*day_range), batch_id)
    assert (table.read().count(), table.read_batch(2).count()) == (22, 2)
    assert set(table.read_around(make_days_df(4, 99)).inputFiles()) == set(
        table.read_batch(0).inputFiles()
    )


def test_responses_load_from_json_without_is_partial_column(spark, small_dir, tmp_path):
    responses_df = read_table(spark, small_dir, "interest_responses")
    responses_df.drop("is_partial").write.json(f"{tmp_path}/landed")
    loaded_df = landed.load_interest(spark, f"{tmp_path}/landed", fmt="json")
    assert loaded_df.dtypes == responses_df.dtypes
    assert loaded_df.filter("is_partial IS NULL").count() == responses_df.count()


def test_rejects_too_many_tracked_keywords(spark, tmp_path):
    keyword_rows = [(f"keyword {n}", n) for n in range(landed.MAX_TRACKED_KEYWORDS + 1)]
    with pytest.raises(ValueError, match="keywords are tracked"):
        landed.tracked_keywords(
            spark, write_tables(tmp_path, {"tracked_keywords": keyword_rows})
        )


def test_scratch_tables_are_written_under_scratch_root(spark):
    root = Path(get_scratch_root(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(root)
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///work"


def test_discard_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    scratch_df = materialize(spark.range(3), "test")
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (external_df, scratch_df)
    ]
    discard(external_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]
