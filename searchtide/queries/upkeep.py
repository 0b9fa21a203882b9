"""Table maintenance queries: audited publishing, snapshot retention and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchtide.plans.archive import FetchArchive
from searchtide.plans.checked_gold import AuditedGoldTable
from searchtide.plans.snapshots import GoldSnapshots, compute_gold_rows
from searchtide.queries.sql_parts import (
    LATEST_RESPONSES,
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    SILVER_ROWS,
    TOTAL_INTEREST,
    TRACKED_KEYWORDS,
    render_per_keyword,
    build_silver_sql,
)
from searchtide.scratch import create_scratch_dir
from searchtide.sources.landed import read_table
from searchtide.sources.landing import Landing

MIDYEAR_CUTOFF = "2026-07-01"


def publish_checked_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest fetches that pass the audit.

    Returns the publish decision and resulting gold totals for each scope.
    """
    scratch_dir = create_scratch_dir(spark, "gold")
    raw_df = read_table(spark, data_dir, "raw_trends")
    gold_table = AuditedGoldTable(spark, f"{scratch_dir}/gold", f"{scratch_dir}/held")
    gold_table.start_from(raw_df)
    return gold_table.publish(
        read_table(spark, data_dir, "interest_responses"), expected=raw_df
    )


PUBLISH_CHECKED_GOLD_SQL = f"""
WITH candidates AS (
    SELECT scope_id, request_id, count(*) AS landed, count(*) - count(seo) AS unscored
    FROM {LATEST_RESPONSES} GROUP BY ALL
),
fresh AS (
    SELECT scope_id, count(*) AS n, sum({TOTAL_INTEREST}) AS interest,
        bool_or(seo NOT BETWEEN 0 AND 100) AS wild, bool_or({TOTAL_INTEREST} <= 0) AS idle
    FROM (SELECT DISTINCT scope_id, date, {SCORE_COLUMNS} FROM {LATEST_RESPONSES})
    WHERE date IS NOT NULL AND {SCORES_NOT_NULL} GROUP BY ALL
),
previous AS (
    SELECT scope_id, count(*) AS n, sum(total_interest) AS interest FROM {SILVER_ROWS} GROUP BY ALL
),
judged AS (
    SELECT scope_id, request_id, fresh, previous, concat_ws(',',
        if(landed <= 50, '2', NULL), if(unscored > 0, '5', NULL),
        if(landed > 0 AND fresh.n IS NULL, '6,12', NULL), if(wild, '11', NULL), if(idle, '15', NULL)
    ) AS failed_ids, request_id IS NOT NULL AND failed_ids = '' AS passed
    FROM (SELECT scope_id FROM raw_trends UNION SELECT scope_id FROM interest_responses)
    LEFT JOIN candidates USING (scope_id)
    LEFT JOIN fresh USING (scope_id) LEFT JOIN previous USING (scope_id)
)
SELECT scope_id, if(passed, 'published', if(request_id IS NULL, 'unchanged', 'held')) AS decision,
    request_id, failed_ids, coalesce(if(passed, fresh.n, previous.n), 0) AS gold_rows,
    coalesce(if(passed, fresh.interest, previous.interest), 0)::BIGINT AS gold_interest
FROM judged
"""


def gold_snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three gold snapshots, expire the oldest and summarize the two retained.

    The snapshots include no responses, those landed before midyear, and all responses.
    """
    snapshots = GoldSnapshots(spark, create_scratch_dir(spark, "gold"), keep=2)
    raw_df = read_table(spark, data_dir, "raw_trends")
    responses_df = read_table(spark, data_dir, "interest_responses")
    landed_before_midyear = col("landed_at") < lit(MIDYEAR_CUTOFF).cast("timestamp_ntz")
    for predicate in (lit(False), landed_before_midyear, lit(True)):
        snapshots.publish(compute_gold_rows(raw_df, responses_df.filter(predicate)))
    snapshots.expire()
    return snapshots.summary()


GOLD_SNAPSHOT_RETENTION_SQL = f"""
WITH numbers AS (SELECT unnest([2, 3]) AS snapshot_no),
known AS (
    SELECT snapshot_no, scope_id, date::VARCHAR AS week, {SCORE_COLUMNS}
    FROM interest_responses, numbers WHERE snapshot_no = 3 OR landed_at < '{MIDYEAR_CUTOFF}'
    QUALIFY 1 = rank() OVER (
        PARTITION BY snapshot_no, scope_id ORDER BY fetched_at DESC, request_id DESC
    )
),
raw AS (
    SELECT * FROM known
    UNION ALL BY NAME
    SELECT * FROM (SELECT * FROM raw_trends, numbers) ANTI JOIN known USING (snapshot_no, scope_id)
)
SELECT snapshot_no, scope_id, snapshot_no = 3 AS is_current, count(*) AS gold_rows,
    sum(total_interest)::BIGINT AS gold_interest, max(week) AS last_week
FROM {build_silver_sql("raw", "snapshot_no, scope_id")} GROUP BY ALL
"""


def archive_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the responses to a landing zone, archive superseded fetches and summarize both."""
    scratch_dir = create_scratch_dir(spark, "archive")
    landing = Landing(spark, f"{scratch_dir}/landing")
    landing.add_from(data_dir)
    archive = FetchArchive(landing, f"{scratch_dir}/archive")
    archive.take_superseded()
    return archive.holdings()


ARCHIVE_LANDED_RESPONSES_SQL = f"""
WITH landed AS (
    SELECT 'interest' AS kind, scope_id, fetched_at, request_id, true AS usable,
        {render_per_keyword("coalesce({column}, 0)::BIGINT", " + ")} AS total
    FROM interest_responses
    UNION ALL
    SELECT 'related', scope_id, fetched_at, request_id,
        coalesce(keyword IN {TRACKED_KEYWORDS} AND len(top) > 0, false),
        coalesce(list_sum(list_transform(list_concat(top, rising), lambda entry: entry.value)), 0)
    FROM related_responses
),
fetched AS (
    SELECT kind, scope_id, fetched_at, request_id, bool_or(usable) AS usable, count(*) AS n,
        sum(total) AS total
    FROM landed GROUP BY ALL
),
placed AS (
    SELECT *, usable AND 1 = rank() OVER (
        PARTITION BY kind, scope_id, usable ORDER BY fetched_at DESC, request_id DESC
    ) AS stays
    FROM fetched
)
SELECT kind, if(stays, 'landing', 'archive') AS location, scope_id,
    date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS fetches,
    sum(n)::BIGINT AS row_count, sum(total)::BIGINT AS value_sum
FROM placed GROUP BY ALL
"""
