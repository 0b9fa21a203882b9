"""Write-audit-publish for gold: a scope whose new data fails the audit keeps its previous rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from searchtide.keywords import MARKETING, Keywords
from searchtide.operators import ingest
from searchtide.operators.checks import failed_checks, quality_score
from searchtide.operators.clean import to_silver
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.plans.audit import audit_layers
from searchtide.scratch import discard, materialize
from searchtide.sources.layers import overwrite, scan_gold, write_gold
from searchtide.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


class AuditedGoldTable:
    """A gold table at ``path`` that only accepts new data that passes the audit.

    The latest run's quarantined ``rows`` and failed ``checks`` are stored under ``quarantine_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        quarantine_dir: str,
        keywords: Keywords = MARKETING,
    ) -> None:
        self.spark = spark
        self.path = path
        self.held_dir = quarantine_dir
        self.keywords = keywords

    def is_new(self) -> bool:
        return not VersionedFolder(self.spark, self.path).versions()

    def start_from(self, raw_trends: DataFrame) -> None:
        """Seed gold with the cleaned rows of existing raw trends, without auditing them."""
        write_gold(to_silver(raw_trends, self.keywords), self.path)

    def read(self) -> DataFrame:
        return scan_gold(self.spark, self.path)

    def publish(
        self, responses: DataFrame, expected: DataFrame | None = None
    ) -> DataFrame:
        """Audit each scope's latest fetch and atomically publish the scopes that pass every check.

        Returns the ``decision`` and resulting gold metrics for every scope that has a fetch, gold
        rows or a row in ``expected``. Rows already in gold keep their load time, so this is
        idempotent.
        """
        fetches = materialize(ingest.get_latest_fetches(responses), "fetches")
        raw = ingest.to_raw_trends(
            ingest.get_latest_fetch_rows(responses, fetches), self.keywords
        )
        raw = materialize(raw, "candidates")
        staged = materialize(to_silver(raw, self.keywords), "staged")
        results = materialize(
            audit_layers(raw, staged, staged, keywords=self.keywords), "audit"
        )
        audit_summary = materialize(
            quality_score(results).join(fetches, "scope_id"), "verdicts"
        )
        passed = audit_summary.filter("all_passed")
        failed = audit_summary.filter(~col("all_passed"))

        hot_keys = find_hot_keys(failed, "scope_id")
        quarantined_df = skew_join(
            raw, failed.select("scope_id", "request_id"), "scope_id", hot=hot_keys
        )
        quarantined_count = overwrite(quarantined_df, f"{self.held_dir}/rows")
        overwrite(failed_checks(results), f"{self.held_dir}/checks")
        log.info(
            "gold: %d rows are held back and listed in %s",
            quarantined_count,
            self.held_dir,
        )

        existing_df = staged.limit(0) if self.is_new() else self.read()
        updates_df = skew_join(staged, passed, "scope_id", "left_semi")
        data_columns = [
            column for column in existing_df.columns if column != "loaded_at"
        ]
        updates_df = updates_df.join(
            existing_df.withColumnRenamed("loaded_at", "first_loaded_at"),
            data_columns,
            "left",
        )
        updates_df = updates_df.select(
            *data_columns, coalesce("first_loaded_at", "loaded_at").alias("loaded_at")
        )
        write_gold(
            skew_join(existing_df, passed, "scope_id", "left_anti").unionByName(
                updates_df
            ),
            self.path,
        )
        discard(fetches, raw, staged, results)
        return self._decisions(audit_summary, expected)

    def _decisions(
        self, audit_summary: DataFrame, expected: DataFrame | None
    ) -> DataFrame:
        aggregations = count("*").alias("gold_rows"), F.sum("total_interest").alias(
            "gold_interest"
        )
        scopes = (
            self.read()
            .groupBy("scope_id")
            .agg(*aggregations)
            .join(audit_summary, "scope_id", "full")
        )
        if expected is not None:
            scopes = scopes.join(
                expected.select("scope_id").distinct(), "scope_id", "full"
            )
        passed = col("all_passed")
        decision = (
            when(passed, "published").when(~passed, "held").otherwise("unchanged")
        )
        defaults = {"failed_ids": "", "gold_rows": 0, "gold_interest": 0}
        decisions = scopes.select(
            "scope_id", decision.alias("decision"), "request_id", *defaults
        )
        return decisions.fillna(defaults)
