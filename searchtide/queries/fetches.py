"""Queries for monitoring fetch health and reconciling overlapping fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import fetches, stitching
from searchtide.queries.sql_parts import (
    CLEAN_ROWS,
    DATED_ROWS,
    LATEST_RESPONSES,
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    TOTAL_INTEREST,
)
from searchtide.sources.landed import read_table


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries, failures, rate-limited requests, and empty or late responses per day."""
    return fetches.fetch_health_daily(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "interest_responses"),
    )


FETCH_HEALTH_DAILY_SQL = """
SELECT fetched_at::DATE AS fetch_date, count(*) AS requests, count(DISTINCT scope_id) AS scopes,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (interest_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (related_status = 429) AS related_rate_limited,
    count(*) FILTER (interest_status = 200 AND landed = 0) AS empty_responses,
    count(*) FILTER (late) AS late_responses, sum(landed)::BIGINT AS landed_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM interest_responses WHERE request_id = run.request_id) AS landed,
        EXISTS (
            SELECT 1 FROM interest_responses
            WHERE request_id = run.request_id AND landed_at > run.fetched_at + INTERVAL 1 HOUR
        ) AS late
    FROM fetch_log run
)
GROUP BY fetch_date
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate for each failure status."""
    return fetches.retry_outcomes(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "interest_responses"),
    )


RETRY_OUTCOMES_SQL = """
WITH failed AS (
    SELECT * FROM fetch_log WHERE attempt <= 1 AND interest_status IS DISTINCT FROM 200
),
retried AS (
    SELECT failed.request_id,
        retry.request_id IN (SELECT request_id FROM interest_responses) AS landed
    FROM fetch_log retry
    JOIN failed ON failed.scope_id = retry.scope_id AND failed.fetched_at <= retry.fetched_at
    WHERE retry.attempt > 1 AND retry.fetched_at <= failed.fetched_at + INTERVAL 1 HOUR
    QUALIFY 1 = row_number() OVER (
        PARTITION BY retry.request_id
        ORDER BY failed.fetched_at DESC, failed.attempt DESC, failed.request_id DESC
    )
)
SELECT interest_status AS failed_status, count(DISTINCT request_id) AS failures,
    count(DISTINCT request_id) FILTER (landed IS NOT NULL) AS retries,
    count(DISTINCT request_id) FILTER (landed) AS rescued,
    rescued / nullif(retries, 0) AS rescue_rate
FROM failed LEFT JOIN retried USING (request_id) GROUP BY interest_status
"""


def redundant_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scopes that duplicate another scope's settings, with their request counts."""
    return fetches.redundant_scopes(
        read_table(spark, data_dir, "request_scopes"),
        read_table(spark, data_dir, "fetch_log"),
    )


REDUNDANT_SCOPES_SQL = """
SELECT this.scope_id, min(other.scope_id) AS same_as_scope_id,
    (SELECT count(*) FROM fetch_log WHERE scope_id = this.scope_id) AS requests
FROM request_scopes this
JOIN request_scopes other USING (geo, category, search_property, locale, tz_minutes)
WHERE other.scope_id < this.scope_id GROUP BY this.scope_id
"""


def scope_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's data freshness and the number of requests since it last received data."""
    table_names = ("request_scopes", "fetch_log", "interest_responses", "raw_trends")
    return fetches.scope_freshness(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


SCOPE_FRESHNESS_SQL = f"""
WITH dates AS (
    SELECT scope_id, date FROM interest_responses UNION SELECT scope_id, week FROM {DATED_ROWS}
),
latest AS (
    SELECT scope_id,
        (SELECT max(fetched_at) FROM fetch_log WHERE scope_id = s.scope_id) AS last_attempt_at,
        (SELECT max(fetched_at) FROM interest_responses WHERE scope_id = s.scope_id)
            AS last_data_at,
        (SELECT max(date) FROM dates WHERE scope_id = s.scope_id) AS newest_date
    FROM request_scopes s
)
SELECT scope_id, last_attempt_at, last_data_at,
    (
        SELECT count(*) FROM fetch_log
        WHERE scope_id = latest.scope_id AND (last_data_at IS NULL OR fetched_at > last_data_at)
    ) AS requests_since,
    newest_date, ((SELECT max(fetched_at)::DATE FROM fetch_log) - newest_date)::INT AS days_behind
FROM latest
"""


def published_fetch_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published fetch as of each logged run, flagging runs that republished stale data."""
    table_names = ("fetch_log", "interest_responses", "raw_trends")
    return fetches.published_fetch_by_run(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


PUBLISHED_FETCH_BY_RUN_SQL = """
SELECT run.request_id, run.scope_id, run.fetched_at,
    landed.request_id AS published_request_id, landed.fetched_at AS published_fetched_at,
    coalesce(landed.n, (SELECT count(*) FROM raw_trends WHERE scope_id = run.scope_id)) AS raw_rows,
    landed.request_id IS DISTINCT FROM run.request_id AS kept_old_data
FROM fetch_log run
LEFT JOIN (
    SELECT scope_id, fetched_at, request_id, count(*) AS n FROM interest_responses GROUP BY ALL
) landed ON landed.scope_id = run.scope_id
    AND (landed.fetched_at, landed.request_id) <= (run.fetched_at, run.request_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY run.request_id ORDER BY landed.fetched_at DESC, landed.request_id DESC
)
"""


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that a refresh inserts, deletes or updates in each scope's snapshot."""
    return fetches.gold_change_feed(
        read_table(spark, data_dir, "raw_trends"),
        read_table(spark, data_dir, "interest_responses"),
    )


_VERSIONS = f"list_sort(list(DISTINCT [{SCORE_COLUMNS}])) AS versions, max({TOTAL_INTEREST}) AS total"
GOLD_CHANGE_FEED_SQL = f"""
WITH stored AS (
    SELECT scope_id, week, {_VERSIONS} FROM {CLEAN_ROWS}
    WHERE scope_id IN (SELECT scope_id FROM interest_responses) GROUP BY ALL
),
fetched AS (
    SELECT scope_id, date AS week, {_VERSIONS} FROM {LATEST_RESPONSES}
    WHERE date IS NOT NULL AND {SCORES_NOT_NULL} GROUP BY ALL
)
SELECT scope_id, week,
    CASE WHEN stored.total IS NULL THEN 'insert' WHEN fetched.total IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_type,
    coalesce(len(stored.versions), 0) AS old_rows, coalesce(len(fetched.versions), 0) AS new_rows,
    stored.total AS old_total, fetched.total AS new_total
FROM stored FULL JOIN fetched USING (scope_id, week)
WHERE stored.versions IS DISTINCT FROM fetched.versions
"""


def fetch_rescale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor that rescales each fetch to match the previous fetch."""
    return fetches.fetch_rescale_factors(
        read_table(spark, data_dir, "interest_responses")
    )


FETCH_RESCALE_FACTORS_SQL = f"""
WITH days AS (
    SELECT scope_id, fetched_at, request_id, date, max({TOTAL_INTEREST}) AS total,
        dense_rank() OVER (PARTITION BY scope_id ORDER BY fetched_at, request_id) AS turn
    FROM interest_responses WHERE date IS NOT NULL AND {SCORES_NOT_NULL} AND is_partial IS NOT TRUE
    GROUP BY scope_id, fetched_at, request_id, date
)
SELECT this.scope_id, this.fetched_at, this.request_id, turns.request_id AS previous_request_id,
    count(earlier.total)::INT AS shared_days,
    sum(earlier.total) / nullif(sum(this.total) FILTER (earlier.total IS NOT NULL), 0) AS factor
FROM days this
LEFT JOIN (SELECT DISTINCT scope_id, turn, request_id FROM days) turns
    ON turns.scope_id = this.scope_id AND turns.turn = this.turn - 1
LEFT JOIN days earlier
    ON earlier.scope_id = this.scope_id AND earlier.turn = this.turn - 1
    AND earlier.date = this.date
GROUP BY 1, 2, 3, 4
"""


def partial_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetch's partial last day with its final value from a later fetch."""
    return fetches.partial_day_revisions(
        read_table(spark, data_dir, "interest_responses")
    )


PARTIAL_DAY_REVISIONS_SQL = f"""
WITH totals AS (
    SELECT scope_id, fetched_at, request_id, date, is_partial, max({TOTAL_INTEREST}) AS total
    FROM interest_responses WHERE date IS NOT NULL AND {TOTAL_INTEREST} > 0 GROUP BY ALL
),
ratios AS (
    SELECT this.*, this.total / eve.total AS ratio
    FROM totals this JOIN (SELECT * REPLACE (date + 1 AS date) FROM totals WHERE NOT is_partial) eve
    USING (scope_id, fetched_at, request_id, date)
)
SELECT early.scope_id, early.fetched_at, early.request_id, early.date AS week,
    early.ratio AS partial_ratio, later.request_id AS settled_request_id,
    later.ratio AS settled_ratio, early.ratio / later.ratio AS completeness
FROM (SELECT * FROM ratios WHERE is_partial) early
LEFT JOIN (SELECT * FROM ratios WHERE NOT is_partial) later
    ON later.scope_id = early.scope_id AND later.date = early.date
    AND later.fetched_at > early.fetched_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY early.scope_id, early.fetched_at, early.request_id, early.date
    ORDER BY later.fetched_at, later.request_id
)
"""


def consensus_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, minimum and maximum of the focus keyword's daily share across fetches."""
    return fetches.consensus_daily_share(
        read_table(spark, data_dir, "interest_responses")
    )


CONSENSUS_DAILY_SHARE_SQL = f"""
SELECT scope_id, date AS week, count(*) AS readings,
    median(share) AS median_share, min(share) AS min_share, max(share) AS max_share
FROM (
    SELECT DISTINCT scope_id, request_id, date, {SCORE_COLUMNS}, seo / {TOTAL_INTEREST} AS share
    FROM interest_responses WHERE date IS NOT NULL AND {TOTAL_INTEREST} > 0 AND is_partial IS NOT TRUE
)
GROUP BY scope_id, date
"""


def stitch_long_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch each scope's overlapping fetches into one total interest series on a common scale."""
    return stitching.stitch_long_history(
        read_table(spark, data_dir, "interest_responses")
    )
