"""Test the daily refresh with reruns, empty input, failures and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from searchtide.plans import stages
from searchtide.plans.drill import run_restart_drill
from searchtide.plans.lake import Lake
from searchtide.plans.refresh import count_layer_rows, refresh
from tests.awkward import write_tables
from tests.support import rows_of

BASE_TIME = dt.datetime(2026, 4, 1, 6)
INITIAL_TABLES = {
    "raw_trends": [
        (1, "2026-01-01", 10, 0, 0, 0, 0),
        (2, "2026-01-01", 20, 0, 0, 0, 0),
    ],
    "raw_related": [(1, 1, "stored", 5, "SEO"), (3, 1, "stored", 5, "SEO")],
}


def make_fetch_tables(request_id, seo):
    ts = BASE_TIME + dt.timedelta(days=request_id)
    return {
        "interest_responses": [
            (request_id, 1, ts, ts, ts.date(), seo, 0, 0, 0, 0, True)
        ]
        * 2,
        "related_responses": [
            (request_id, 1, ts, ts, "SEO", [("first", 9), ("second", 3)], None)
        ],
    }


def collect_gold_scores(lake):
    return sorted(rows_of(lake.gold().select("scope_id", "seo")))


class StageFailureInjector:
    """Hook that records every stage attempt and fails the first `times` attempts of `stage`."""

    def __init__(self, stage=None, times=0):
        self.stage = stage
        self.times = times
        self.attempts = []

    def __call__(self, stage):
        self.attempts.append(stage)
        if stage == self.stage and self.attempts.count(stage) <= self.times:
            raise OSError("made-up failure")


@pytest.fixture
def landing(tmp_path):
    return write_tables(tmp_path / "landing", INITIAL_TABLES | make_fetch_tables(1, 50))


@pytest.fixture
def lake(spark, landing, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), seed_dir=landing)


@pytest.fixture(autouse=True)
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("searchtide.plans.refresh.sleep", sleep_durations.append)
    return sleep_durations


def test_refresh_reports_stage_metrics_and_is_idempotent(lake, landing):
    for _ in range(2):
        reports = refresh(lake, landing)
        assert (
            lake.spark.read.parquet(reports.pop("storage")["gold_folder"]).count() == 2
        )
        assert reports == {
            "trends": {"fetched_rows": 2, "skipped": False},
            "related": {"fetched_rows": 2, "skipped": False},
            "silver": {"raw_rows": 3, "clean_rows": 2},
            "gold": {"silver_rows": 2},
        }
        assert sorted(rows_of(count_layer_rows(lake, reports))) == [
            (1, True, True, 2, 2, 1, 1, 50),
            (2, False, False, 1, 0, 1, 1, 20),
            (3, False, False, 0, 1, 0, 0, 0),
        ]


def test_empty_fetch_republishes_stored_rows(lake, landing, empty_dir):
    refresh(lake, landing)
    versions_before = lake.trends_folder.current(), lake.related_folder.current()
    reports = refresh(lake, empty_dir)
    assert (
        reports["trends"] == reports["related"] == {"fetched_rows": 0, "skipped": True}
    )
    assert (
        lake.trends_folder.current(),
        lake.related_folder.current(),
    ) == versions_before
    assert min(rows_of(count_layer_rows(lake, reports))) == (
        1,
        False,
        False,
        2,
        2,
        1,
        1,
        50,
    )


def test_seed_data_is_persisted_when_first_fetch_is_empty(spark, lake, empty_dir):
    refresh(lake, empty_dir)
    unseeded_lake = Lake(spark, lake.root)
    assert (
        unseeded_lake.raw_trends().count(),
        unseeded_lake.raw_related().count(),
    ) == (2, 2)


def test_unseeded_lake_starts_empty(spark, landing, tmp_path):
    lake = Lake(spark, str(tmp_path / "unseeded"))
    refresh(lake, landing)
    assert collect_gold_scores(lake) == [(1, 50)]


def test_corrupt_related_responses_are_reported_without_failing_refresh(
    lake, landing, tmp_path, waits
):
    (tmp_path / "landing" / "related_responses.parquet").write_text("made-up damage")
    reports = refresh(lake, landing)
    assert "related_responses" in reports["related"]["error"] and not waits
    assert min(rows_of(count_layer_rows(lake, reports))) == (
        1,
        True,
        False,
        2,
        1,
        1,
        1,
        50,
    )


def test_failed_stage_is_retried_once_after_five_minutes(lake, landing, waits):
    hook = StageFailureInjector("silver", times=1)
    refresh(lake, landing, before_stage=hook)
    assert hook.attempts == ["trends", "related", "silver", "silver", "gold"]
    assert waits == [300]


def test_failed_retry_aborts_downstream_stages(lake, tmp_path, waits):
    hook = StageFailureInjector()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(lake, str(tmp_path / "nowhere"), retry_wait=7, before_stage=hook)
    assert (hook.attempts, waits) == (["trends", "trends"], [7])


def test_previous_gold_is_kept_until_restart_completes_remaining_stage(
    spark, lake, landing
):
    stages.build_silver(lake)
    stages.build_gold(lake)
    with pytest.raises(OSError, match="made-up"):
        refresh(
            lake,
            landing,
            run_id="monday",
            before_stage=StageFailureInjector("gold", times=2),
        )
    assert collect_gold_scores(lake) == [(1, 10), (2, 20)]

    hook = StageFailureInjector()
    reports = refresh(
        Lake(spark, lake.root), landing, run_id="monday", before_stage=hook
    )
    assert hook.attempts == ["gold"] and reports["trends"]["fetched_rows"] == 2
    assert collect_gold_scores(lake) == [(1, 50), (2, 20)]


def test_restart_drill_retries_once_and_skips_completed_stages(lake, landing, waits):
    stages.build_silver(lake)
    stages.build_gold(lake)
    run_restart_drill(lake, landing, retry_wait=2)
    assert waits == [2] and len(lake.trends_folder.versions()) == 1
    assert collect_gold_scores(lake) == [(1, 50), (2, 20)]


def test_later_run_publishes_latest_fetch_without_backfilling(lake, landing, tmp_path):
    with pytest.raises(OSError, match="made-up"):
        refresh(
            lake,
            landing,
            run_id="monday",
            before_stage=StageFailureInjector("gold", times=2),
        )
    refresh(
        lake,
        write_tables(tmp_path / "later", make_fetch_tables(3, 70)),
        run_id="wednesday",
    )
    assert collect_gold_scores(lake) == [(1, 70), (2, 20)]
