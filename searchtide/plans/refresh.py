"""Daily refresh: load landed responses into raw, silver and gold in one Spark application."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from functools import reduce
from time import sleep
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from searchtide.functions.scores import TopKeywordMode
from searchtide.plans import stages
from searchtide.plans.lake import Lake
from searchtide.sources.filesystem import StoragePath
from searchtide.sources.landed import tracked_keywords
from searchtide.sources.landing import Landing

log = logging.getLogger(__name__)

RETRY_WAIT_SECONDS = 300.0

# The metrics reported by one stage, and all such reports keyed by stage name.
Report = dict[str, Any]
Reports = dict[str, Report]


def refresh(
    lake: Lake,
    landing_dir: str,
    *,
    run_id: str | None = None,
    related: bool = True,
    retry_wait: float = RETRY_WAIT_SECONDS,
    mode: TopKeywordMode = "adjacent",
    keep_versions: int = 2,
    before_stage: Callable[[str], None] | None = None,
) -> Reports:
    """Run the stages ``trends``, ``related``, ``silver`` and ``gold`` in order.

    A failed stage is retried once after ``retry_wait`` seconds. A second failure aborts the run
    and leaves the previous gold published. The ``related`` stage is optional and is not retried:
    its failure is reported under ``error`` and does not block later stages.

    Passing the ``run_id`` of the lake's latest run, such as its scheduled date, resumes that run
    and skips its completed stages. Any other id starts a new run from the latest fetches, so
    missed runs need no backfill. The ``before_stage`` hook is called with the stage name before
    each attempt and can fail the attempt by raising, for example to gate gold on a silver audit.

    The ``storage`` report gives the current ``gold_folder`` and the ``expirable`` directories when
    retaining ``keep_versions`` versions of each table. The refresh itself deletes nothing.
    """
    spark = lake.spark
    landing_zone = Landing(spark, landing_dir, lake.keywords)
    checkpoint = _RefreshCheckpoint(lake, run_id or uuid.uuid4().hex)

    def ingest_trends() -> Report:
        responses_df = landing_zone.read("interest")
        return _build_ingest_report(stages.ingest_trends(lake, responses_df))

    def ingest_related() -> Report:
        responses_df = landing_zone.read("related")
        tracked = tracked_keywords(spark, landing_dir)
        return _build_ingest_report(stages.ingest_related(lake, responses_df, tracked))

    def run_stage(name: str, stage_fn: Callable[[], Report]) -> None:
        if name in checkpoint.finished:
            log.info("%s: finished earlier in run %s", name, checkpoint.run_id)
            return
        if before_stage is not None:
            before_stage(name)
        checkpoint.record(name, stage_fn())

    def run_with_retry(name: str, stage_fn: Callable[[], Report]) -> None:
        try:
            run_stage(name, stage_fn)
        except Exception as error:
            log.warning(
                "%s: failed, retrying in %g seconds: %s", name, retry_wait, error
            )
            sleep(retry_wait)
            run_stage(name, stage_fn)

    run_with_retry("trends", ingest_trends)
    default_related_report = {"fetched_rows": 0, "skipped": True}
    if related:
        try:
            run_stage("related", ingest_related)
        except Exception as error:
            log.warning("related: failed, keeping the stored queries: %s", error)
            default_related_report["error"] = str(error)
    run_with_retry("silver", lambda: stages.build_silver(lake, mode)._asdict())
    run_with_retry("gold", lambda: {"silver_rows": stages.build_gold(lake).silver_rows})
    storage_report = {
        "gold_folder": lake.gold_folder(),
        "expirable": lake.expirable(keep_versions),
    }
    return (
        {"related": default_related_report}
        | checkpoint.finished
        | {"storage": storage_report}
    )


def count_layer_rows(lake: Lake, reports: Reports) -> DataFrame:
    """Return each scope's row count per layer and whether the refresh replaced its raw data."""
    row_count = count("*")
    replaced_flags = {
        stage: (F.max("replaced") & lit(not reports[stage]["skipped"])).alias(
            f"{stage}_replaced"
        )
        for stage in ("trends", "related")
    }
    gold_interest = F.sum("total_interest").alias("gold_interest")
    layer_dfs = [
        lake.raw_trends()
        .groupBy("scope_id")
        .agg(replaced_flags["trends"], row_count.alias("raw_rows")),
        lake.raw_related()
        .groupBy("scope_id")
        .agg(replaced_flags["related"], row_count.alias("related_rows")),
        lake.silver().groupBy("scope_id").agg(row_count.alias("silver_rows")),
        lake.gold()
        .groupBy("scope_id")
        .agg(row_count.alias("gold_rows"), gold_interest),
    ]
    flag_cols = ("trends_replaced", "related_replaced")
    metric_cols = (
        "raw_rows",
        "related_rows",
        "silver_rows",
        "gold_rows",
        "gold_interest",
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
    )
    return union_df.groupBy("scope_id").agg(
        *(coalesce(F.max(flag), lit(False)).alias(flag) for flag in flag_cols),
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metric_cols),
    )


def _build_ingest_report(result: stages.IngestResult) -> Report:
    return {"fetched_rows": result.fetched_rows, "skipped": result.skipped}


class _RefreshCheckpoint:
    """The completed stages of a lake's latest run, persisted in the lake to survive restarts."""

    def __init__(self, lake: Lake, run_id: str) -> None:
        self.run_id = run_id
        self._file = StoragePath(lake.spark, f"{lake.root}/_refresh.json")
        self.finished: Reports = self._load().get(run_id, {})
        self._save()

    def record(self, stage: str, report: Report) -> None:
        self.finished[stage] = report
        self._save()

    def _load(self) -> dict[str, Reports]:
        try:
            return json.loads(self._file.read_text()) if self._file.exists() else {}
        except json.JSONDecodeError:
            # The checkpoint write was interrupted. Stages are idempotent, so a rerun only costs time.
            return {}

    def _save(self) -> None:
        self._file.write_text(json.dumps({self.run_id: self.finished}))
