"""Tests for audited publishing, snapshot retention and archiving, including failure recovery."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from searchtide.plans.archive import FetchArchive
from searchtide.plans.checked_gold import AuditedGoldTable
from searchtide.plans.lake import Lake
from searchtide.plans.refresh import count_layer_rows, refresh
from searchtide.plans.snapshots import GoldSnapshots
from searchtide.queries import layers, upkeep
from searchtide.sources.landed import read_table
from searchtide.sources.landing import Landing
from searchtide.sources.versioned import VersionedFolder
from tests.awkward import tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows, rows_of

BASE_TIME = dt.datetime(2026, 4, 1, 6)


def test_quarantined_scope_keeps_existing_gold_and_publish_is_idempotent(
    spark, tmp_path
):
    def make_fetch_rows(scope_id, num_days):
        dates = (dt.date(2026, 1, 1) + dt.timedelta(day) for day in range(num_days))
        return [
            (10 * scope_id, scope_id, BASE_TIME, BASE_TIME, date, 2, 2, 2, 2, 2, False)
            for date in dates
        ]

    raw_rows = [(scope_id, "2025-12-01", 1, 1, 1, 1, 1) for scope_id in (1, 2, 3)]
    responses = make_fetch_rows(1, 51) + make_fetch_rows(2, 50)
    data_dir = write_tables(
        tmp_path / "data", {"raw_trends": raw_rows, "interest_responses": responses}
    )
    gold_table = AuditedGoldTable(spark, f"{tmp_path}/gold", f"{tmp_path}/held")
    gold_table.start_from(read_table(spark, data_dir, "raw_trends"))
    gold_rows_per_run = []
    for _ in range(2):
        assert sorted(
            rows_of(
                gold_table.publish(read_table(spark, data_dir, "interest_responses"))
            )
        ) == [
            (1, "published", 10, "", 51, 510),
            (2, "held", 20, "2", 1, 5),
            (3, "unchanged", None, "", 1, 5),
        ]
        gold_rows_per_run.append(rows_of(gold_table.read()))
    assert_same_rows(*gold_rows_per_run)
    quarantined_df = spark.read.parquet(f"{tmp_path}/held/rows").select(
        "scope_id", "request_id"
    )
    assert rows_of(quarantined_df) == [(2, 20)] * 50
    failed_checks_df = spark.read.parquet(f"{tmp_path}/held/checks")
    assert rows_of(failed_checks_df.select("scope_id", "check_id", "observed")) == [
        (2, 2, 50)
    ]


def test_expire_removes_only_old_snapshots_and_failed_writes(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    previous_run_path = GoldSnapshots(spark, path).publish(spark.range(9))
    monkeypatch.setattr("searchtide.sources.versioned._written", set())
    snapshots = GoldSnapshots(spark, path, keep=2)
    oldest_path = snapshots.publish(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        snapshots.publish(
            spark.range(1).filter(raise_error("made-up failure").isNull())
        )
    retained_paths = [snapshots.publish(spark.range(num_rows)) for num_rows in (2, 3)]
    (tmp_path / "notes.txt").write_text("not a snapshot")

    with VersionedFolder(spark, path).new_version() as in_progress_path:
        spark.range(4).write.parquet(in_progress_path)
        expirable_paths = snapshots.expirable()
        assert len(expirable_paths) == 3 and {previous_run_path, oldest_path} < set(
            expirable_paths
        )
        assert snapshots.expire() == snapshots.expire() == [previous_run_path]
        assert [Path(folder).exists() for folder in expirable_paths] == [
            True,
            False,
            False,
        ]
    assert [
        len(pq.read_table(folder)) for folder in (*retained_paths, in_progress_path)
    ] == [2, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_archiving_resumes_after_crash_and_retains_refresh_inputs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_new_version = VersionedFolder.new_version

    @contextmanager
    def crash_before_pruning(table, full=True, *args):
        with original_new_version(table, full, *args) as folder:
            yield folder
            if full:
                raise OSError("made-up crash")

    def land_slice(offset):
        rows_by_table = {
            name: rows[offset::2]
            for name, rows in tables().items()
            if "_responses" in name
        }
        landing = Landing(spark, f"{tmp_path}/landing")
        landing.add_from(write_tables(tmp_path / f"delivery-{offset}", rows_by_table))
        return FetchArchive(landing, f"{tmp_path}/archive")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(VersionedFolder, "new_version", crash_before_pruning)
        land_slice(0).take_superseded()
    archive = land_slice(1)
    archive.take_superseded()
    paths_before = sorted(tmp_path.rglob("*"))
    archive.take_superseded()
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_matches_sql(
        archive.holdings(), awkward_dir, upkeep.ARCHIVE_LANDED_RESPONSES_SQL
    )

    month = archive.read("interest").first().fetched_at.date()
    input_files = archive.read("interest", month).inputFiles()
    assert input_files and all(
        f"fetch_month={month:%Y-%m}-01" in file for file in input_files
    )
    lake = Lake(spark, f"{tmp_path}/lake", seed_dir=awkward_dir)
    counts_df = count_layer_rows(
        lake, refresh(lake, f"{tmp_path}/landing", retry_wait=0)
    )
    assert_matches_sql(counts_df, awkward_dir, layers.REFRESH_LAYERS_SQL)
