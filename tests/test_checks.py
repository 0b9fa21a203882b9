"""Tests for data quality audits with invalid layers and custom checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from searchtide.operators.checks import Check, check_no_rows, run_checks
from searchtide.operators.clean import to_silver
from searchtide.plans.audit import (
    audit_layers,
    audit_related,
    describe_failures,
    build_related_checks,
)
from searchtide.queries import audits, check_steps
from searchtide.sources.landed import table_schema
from tests.awkward import LABELS, write_table
from tests.support import rows_of


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(1, "2026-01-01", seo, 1, 1, 1, 1) for seo in range(51)]
    return spark.createDataFrame(rows, table_schema("raw_trends"))


def failures(results):
    return dict(rows_of(results.filter("NOT passed").select("check_id", "observed")))


def test_row_count_check_requires_more_than_fifty_rows(raw):
    silver = to_silver(raw)
    assert failures(audit_layers(raw, silver, silver)) == {}
    assert failures(audit_layers(raw.filter("seo > 0"), silver, silver)) == {2: 50}


def test_missing_column_fails_dependent_checks(raw):
    silver = to_silver(raw)
    renamed = raw.withColumnRenamed("week", "Week").drop("seo")
    gold = silver.drop("total_interest")
    results = audit_layers(renamed, silver.drop("seo", "top_keyword"), gold)
    assert failures(results) == {
        3: 0,
        4: 0,
        5: None,
        8: 0,
        10: None,
        11: None,
        15: None,
    }


def test_detects_mismatch_between_gold_and_silver(raw):
    silver = to_silver(raw)
    duplicate_results = audit_layers(
        raw, silver, silver.union(silver.filter("seo = 3"))
    )
    assert failures(duplicate_results) == {13: 1, 14: 1}
    assert describe_failures(duplicate_results) == [
        "check 13 (gold: as many rows as silver) failed in 1 scope(s)",
        "check 14 (gold: no repeated rows) failed in 1 scope(s)",
    ]
    assert failures(audit_layers(raw, silver, silver.limit(0))) == {12: 0, 13: -51}


def test_check_accepts_boolean_aggregate(raw):
    def check_max(score):
        return Check(
            f"peaks at {score}",
            lambda _: F.max("seo") == score,
            lambda value: value == 1,
        )

    assert failures(
        run_checks({"raw": raw}, {"raw": [check_max(50), check_max(100)]})
    ) == {2: 0}


def test_related_audit_accepts_custom_checks(spark):
    rows = [(1, 1, "fine", 9, "SEO"), (1, 2, "x" * 300, 8, "SEO")]
    checks = [
        *build_related_checks(LABELS),
        check_no_rows("long_query", length("query") > 200, "query"),
        check_no_rows("no_language", col("language").isNull(), "language"),
    ]
    results = audit_related(
        spark.createDataFrame(rows, table_schema("raw_related")), checks
    )
    assert results.count() == 8 and failures(results) == {7: 1, 8: None}


@pytest.mark.parametrize(
    ("changes", "failing"),
    [({"week": "day"}, {4}), ({"seo": "other"}, {3, 5}), ({"seo": "Seo"}, {3, 5})],
)
def test_queries_detect_missing_columns_in_stored_table(
    spark, raw, tmp_path, changes, failing
):
    raw.withColumnsRenamed(changes).write.parquet(f"{tmp_path}/raw_trends.parquet")
    write_table(tmp_path / "request_scopes.parquet", "request_scopes", [])
    assert (
        failures(audits.audit_layers(spark, tmp_path).filter("layer = 'raw'")).keys()
        == failing
    )
    assert failures(check_steps.run_checks(spark, tmp_path)).keys() == failing
    assert bool(failures(check_steps.check_has_column(spark, tmp_path))) == (
        "week" in changes
    )
