"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide import streaming
from searchtide.queries.sql_parts import (
    ENRICHMENT_COLUMNS,
    LIST_ENTRIES,
    LATEST_RESPONSES,
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    TOP_KEYWORD,
    TOTAL_INTEREST,
)
from searchtide.scratch import create_scratch_dir


def _run_stream_job(
    job_cls: type[streaming.StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_cls(spark, data_dir, create_scratch_dir(spark, "stream")).catch_up()


def stream_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deduplicated silver rows of each fetch as it arrives."""
    return _run_stream_job(streaming.SilverHistory, spark, data_dir)


STREAM_SILVER_HISTORY_SQL = f"""
SELECT *, {ENRICHMENT_COLUMNS}
FROM (SELECT DISTINCT request_id, scope_id, date AS week, {SCORE_COLUMNS} FROM interest_responses)
WHERE week IS NOT NULL AND {SCORES_NOT_NULL}
"""


def stream_gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold with each scope's latest fetch as responses arrive."""
    return _run_stream_job(streaming.GoldSnapshot, spark, data_dir)


STREAM_GOLD_SNAPSHOT_SQL = f"""
SELECT *, {ENRICHMENT_COLUMNS}
FROM (SELECT DISTINCT scope_id, request_id, date AS week, {SCORE_COLUMNS} FROM {LATEST_RESPONSES})
WHERE week IS NOT NULL AND {SCORES_NOT_NULL}
"""


def stream_fetch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current data quality check results for each request with landed rows."""
    return _run_stream_job(streaming.FetchChecks, spark, data_dir)


STREAM_FETCH_CHECKS_SQL = f"""
SELECT scope_id, request_id, count(*) AS row_count,
    count(*) FILTER (seo IS NULL) AS null_seo,
    count(*) FILTER (seo < 0 OR seo > 100) AS out_of_range_seo,
    count(*) FILTER ({TOTAL_INTEREST} <= 0) AS non_positive_rows,
    max(landed_at) AS last_landed_at,
    row_count > 50 AND null_seo + out_of_range_seo + non_positive_rows = 0 AS passed
FROM interest_responses GROUP BY scope_id, request_id
"""


def stream_top_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of the top keyword per fetch date and search property."""
    return _run_stream_job(streaming.TopKeywordCounts, spark, data_dir)


STREAM_TOP_KEYWORD_COUNTS_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, search_property, {TOP_KEYWORD} AS top_keyword,
    count(*) AS row_count
FROM (SELECT DISTINCT * EXCLUDE (landed_at, is_partial) FROM interest_responses)
LEFT JOIN request_scopes USING (scope_id)
WHERE date IS NOT NULL AND {SCORES_NOT_NULL} GROUP BY ALL
"""


def stream_new_related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track occurrences of related queries that are new to their scope and keyword."""
    return _run_stream_job(streaming.NewRelatedQueries, spark, data_dir)


STREAM_NEW_RELATED_QUERIES_SQL = f"""
SELECT scope_id, keyword, query, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    count(DISTINCT request_id) AS fetches, min(pos) AS best_pos
FROM {LIST_ENTRIES} seen
WHERE query IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM raw_related
    WHERE scope_id = seen.scope_id AND source_keyword = seen.keyword AND query = seen.query
)
GROUP BY scope_id, keyword, query
"""


def stream_unanswered_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on requests that logged HTTP 200 but had no rows land within an hour."""
    return _run_stream_job(streaming.UnansweredFetches, spark, data_dir)


STREAM_UNANSWERED_FETCHES_SQL = """
SELECT request_id, scope_id, fetched_at, attempt FROM fetch_log run
WHERE interest_status = 200 AND NOT EXISTS (
    SELECT 1 FROM interest_responses
    WHERE request_id = run.request_id
        AND landed_at BETWEEN run.fetched_at AND run.fetched_at + INTERVAL 1 HOUR
)
"""


def stream_rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each scope's rate-limited requests into episodes as they are logged."""
    return _run_stream_job(streaming.RateLimitEpisodes, spark, data_dir)


STREAM_RATE_LIMIT_EPISODES_SQL = """
WITH limited AS (SELECT * FROM fetch_log WHERE interest_status = 429 OR related_status = 429),
starts AS (
    SELECT DISTINCT scope_id, fetched_at AS started_at FROM limited this
    WHERE NOT EXISTS (
        SELECT 1 FROM limited
        WHERE scope_id = this.scope_id AND fetched_at < this.fetched_at
            AND fetched_at >= this.fetched_at - INTERVAL 36 HOURS
    )
)
SELECT limited.scope_id, started_at, max(fetched_at) AS ended_at, count(*) AS requests,
    count(*) FILTER (interest_status = 429) AS interest_limited,
    count(*) FILTER (related_status = 429) AS related_limited
FROM limited ASOF JOIN starts ON starts.scope_id = limited.scope_id AND fetched_at >= started_at
GROUP BY 1, 2
"""
