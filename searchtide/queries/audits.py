"""Data quality audits of the lake layers and the related queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators import checks
from searchtide.plans import audit, stages
from searchtide.plans.lake import Lake
from searchtide.queries.sql_parts import (
    SILVER_ROWS,
    TRACKED_KEYWORDS,
    build_scorecard_sql,
)
from searchtide.scratch import materialize, create_scratch_dir
from searchtide.sources.landed import read_table, tracked_keywords

log = logging.getLogger(__name__)


def audit_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then run the fifteen standard checks for every scope."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"), seed_dir=data_dir)
    stages.build_silver(lake)
    stages.build_gold(lake)
    return audit.audit_lake(
        lake, expected=read_table(spark, data_dir, "request_scopes")
    )


AUDIT_LAYERS_SQL = f"""
WITH silver AS {SILVER_ROWS},
scopes AS (SELECT scope_id FROM raw_trends UNION SELECT scope_id FROM request_scopes),
seen AS (
    SELECT scope_id,
        (SELECT count(*) FROM raw_trends WHERE scope_id = s.scope_id) AS raw_rows,
        (SELECT count(*) FROM raw_trends WHERE scope_id = s.scope_id AND seo IS NULL) AS nulls,
        (SELECT count(*) FROM silver WHERE scope_id = s.scope_id) AS kept,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM silver) WHERE scope_id = s.scope_id) AS once,
        (SELECT count(*) FROM silver WHERE scope_id = s.scope_id AND seo NOT BETWEEN 0 AND 100)
            AS wild,
        (SELECT count(*) FROM silver WHERE scope_id = s.scope_id AND total_interest <= 0) AS idle
    FROM scopes s
)
SELECT scope_id, results.* FROM seen, LATERAL (VALUES
    (1, 'raw', 'more than 0 rows', raw_rows, raw_rows > 0),
    (2, 'raw', 'more than 50 rows', raw_rows, raw_rows > 50),
    (3, 'raw', 'has column seo', 1, true),
    (4, 'raw', 'has column week', 1, true),
    (5, 'raw', 'seo is never null', nulls, nulls = 0),
    (6, 'silver', 'more than 0 rows', kept, kept > 0),
    (7, 'silver', 'has column day_of_week', 1, true),
    (8, 'silver', 'has column top_keyword', 1, true),
    (9, 'silver', 'has column total_interest', 1, true),
    (10, 'silver', 'seo is never null', 0, true),
    (11, 'silver', 'seo is from 0 to 100', wild, wild = 0),
    (12, 'gold', 'more than 0 rows', kept, kept > 0),
    (13, 'gold', 'as many rows as silver', 0, true),
    (14, 'gold', 'no repeated rows', kept - once, kept = once),
    (15, 'gold', 'total_interest is positive', idle, idle = 0)
) results(check_id, layer, check_name, observed, passed)
"""


def audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the standard checks per scope and log the failed checks by name."""
    results_df = materialize(audit_layers(spark, data_dir), "audit")
    for failure in audit.describe_failures(results_df):
        log.warning("audit: %s", failure)
    return checks.quality_score(results_df).drop("failed_names")


AUDIT_SCORECARD_SQL = build_scorecard_sql(AUDIT_LAYERS_SQL)


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed standard checks, in check order within each scope."""
    return checks.failed_checks(audit_layers(spark, data_dir))


FAILED_CHECKS_SQL = (
    f"SELECT * EXCLUDE (passed) FROM ({AUDIT_LAYERS_SQL}) WHERE NOT passed"
)


def audit_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six checks on the raw related queries of every scope."""
    related_checks = audit.build_related_checks(tracked_keywords(spark, data_dir))
    results_df = audit.audit_related(
        read_table(spark, data_dir, "raw_related"), related_checks
    )
    return results_df.drop("check_id", "layer")


AUDIT_RELATED_SQL = f"""
WITH rising AS (
    SELECT scope_id, line_no, true AS rises FROM raw_related
    WHERE value IS NOT NULL AND source_keyword IS NOT NULL
    QUALIFY value > lag(value) OVER (PARTITION BY scope_id, source_keyword ORDER BY line_no)
),
seen AS (
    SELECT scope_id,
        count(*) FILTER (query IS NULL) AS null_query,
        count(*) FILTER (value IS NULL) AS null_value,
        count(*) FILTER (value < 0 OR value > 100) AS value_out_of_range,
        count(*) - count(*) FILTER (source_keyword IN {TRACKED_KEYWORDS}) AS untracked_keyword,
        count(*) - count(DISTINCT (query, value, source_keyword)) AS duplicate_rows,
        count(rises) AS out_of_order
    FROM raw_related LEFT JOIN rising USING (scope_id, line_no) GROUP BY scope_id
)
SELECT *, observed = 0 AS passed
FROM (UNPIVOT seen ON COLUMNS(* EXCLUDE scope_id) INTO NAME check_name VALUE observed)
"""
