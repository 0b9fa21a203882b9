"""Queries for raw ingestion, silver and gold builds, the full refresh and the score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from searchtide.operators.summaries import preview
from searchtide.plans import stages
from searchtide.plans.drill import run_restart_drill
from searchtide.plans.history import ScoreHistory
from searchtide.plans.lake import Lake
from searchtide.plans.refresh import count_layer_rows, refresh
from searchtide.plans.samples import ingest_with_samples
from searchtide.queries.sql_parts import (
    DATED_ROWS,
    LIST_ENTRIES,
    LATEST_FETCH_WINDOW,
    LATEST_RESPONSES,
    SCORES_NOT_NULL,
    SCORE_COLUMNS,
    SILVER_ROWS,
    render_per_keyword,
    build_silver_sql,
)
from searchtide.scratch import create_scratch_dir
from searchtide.sources.landed import read_table, tracked_keywords


def _create_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a data lake whose raw layer is seeded from the raw tables in ``data_dir``."""
    return Lake(spark, create_scratch_dir(spark, "lake"), seed_dir=data_dir)


def ingest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trends after overwriting each scope's rows with its latest interest response."""
    responses_df = read_table(spark, data_dir, "interest_responses")
    return stages.ingest_trends(_create_lake(spark, data_dir), responses_df).layer


INGEST_TRENDS_SQL = f"""
SELECT scope_id, date::VARCHAR AS week, {SCORE_COLUMNS}, true AS replaced FROM {LATEST_RESPONSES}
UNION ALL
SELECT scope_id, nullif(week, ''), {SCORE_COLUMNS}, false FROM raw_trends
WHERE scope_id NOT IN (SELECT scope_id FROM interest_responses)
"""


def ingest_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw related queries after overwriting each scope's rows with its latest lists."""
    responses_df = read_table(spark, data_dir, "related_responses")
    keywords_df = tracked_keywords(spark, data_dir)
    return stages.ingest_related(
        _create_lake(spark, data_dir), responses_df, keywords_df
    ).layer


INGEST_RELATED_SQL = f"""
WITH newest AS (SELECT * FROM {LIST_ENTRIES} QUALIFY rank() OVER ({LATEST_FETCH_WINDOW}) = 1)
SELECT scope_id, row_number() OVER (PARTITION BY scope_id ORDER BY list_pos, pos)::INT AS line_no,
    nullif(query, '') AS query, value, keyword AS source_keyword, true AS replaced
FROM newest JOIN tracked_keywords USING (keyword)
UNION ALL
SELECT scope_id, line_no, nullif(query, ''), value, nullif(source_keyword, ''), false
FROM raw_related WHERE scope_id NOT IN (SELECT scope_id FROM newest)
"""


def build_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both response types and count fetched or retained rows per raw table and scope."""
    lake = _create_lake(spark, data_dir)
    trends = stages.ingest_trends(
        lake, read_table(spark, data_dir, "interest_responses")
    )
    related = stages.ingest_related(
        lake,
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )
    trends_df, related_df = (
        result.layer.select(lit(table).alias("raw_table"), "scope_id", "replaced")
        for table, result in (("trends", trends), ("related", related))
    )
    return (
        trends_df.union(related_df)
        .groupBy(trends_df.columns)
        .agg(count("*").alias("row_count"))
    )


BUILD_RAW_SQL = f"""
SELECT 'trends' AS raw_table, scope_id, replaced, count(*) AS row_count
FROM ({INGEST_TRENDS_SQL}) GROUP BY ALL
UNION ALL
SELECT 'related', scope_id, replaced, count(*) FROM ({INGEST_RELATED_SQL}) GROUP BY ALL
"""


def ingest_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both response types and return each scope's saved row count and first five rows."""
    return ingest_with_samples(Lake(spark, create_scratch_dir(spark, "lake")), data_dir)


INGEST_SAMPLE_ROWS_SQL = f"""
SELECT scope_id, 'trends' AS dataset,
    row_number() OVER (
        PARTITION BY scope_id ORDER BY date NULLS LAST, {render_per_keyword("{column} NULLS LAST")}
    )::INT AS sample_no,
    count(*) OVER (PARTITION BY scope_id) AS saved_rows, date AS week, {SCORE_COLUMNS}
FROM {LATEST_RESPONSES} QUALIFY sample_no <= 5
UNION ALL BY NAME
SELECT scope_id, 'related' AS dataset, line_no AS sample_no,
    count(*) OVER (PARTITION BY scope_id) AS saved_rows, query, value, source_keyword
FROM ({INGEST_RELATED_SQL}) WHERE replaced QUALIFY sample_no <= 5
"""


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from the raw trends CSV: complete, deduplicated, enriched rows."""
    lake = _create_lake(spark, data_dir)
    lake.store_raw_trends(lake.raw_trends())
    stages.build_silver(lake)
    return lake.silver()


BUILD_SILVER_SQL = f"SELECT *, now() AS loaded_at FROM {SILVER_ROWS}"


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, publish it to the gold layer and read gold back."""
    lake = _create_lake(spark, data_dir)
    stages.build_silver(lake)
    return stages.build_gold(lake).gold


PUBLISH_GOLD_SQL = BUILD_SILVER_SQL


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold layer and return its first five rows in sort order."""
    return preview(publish_gold(spark, data_dir).drop("loaded_at"))


BUILD_GOLD_SQL = f"SELECT * FROM {SILVER_ROWS} ORDER BY ALL NULLS LAST LIMIT 5"


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each layer's row count per scope."""
    lake = _create_lake(spark, data_dir)
    return count_layer_rows(lake, refresh(lake, data_dir, retry_wait=0))


REFRESH_LAYERS_SQL = f"""
WITH raw AS ({INGEST_TRENDS_SQL}),
trends AS (SELECT scope_id, bool_or(replaced) AS replaced, count(*) AS n FROM raw GROUP BY ALL),
related AS (
    SELECT scope_id, bool_or(replaced) AS replaced, count(*) AS n
    FROM ({INGEST_RELATED_SQL}) GROUP BY ALL
),
silver AS (
    SELECT scope_id, count(*) AS n, sum(total_interest)::BIGINT AS interest
    FROM {build_silver_sql("raw")} GROUP BY ALL
)
SELECT scope_id,
    coalesce(trends.replaced, false) AS trends_replaced,
    coalesce(related.replaced, false) AS related_replaced,
    coalesce(trends.n, 0) AS raw_rows, coalesce(related.n, 0) AS related_rows,
    coalesce(silver.n, 0) AS silver_rows, coalesce(silver.n, 0) AS gold_rows,
    coalesce(interest, 0) AS gold_interest
FROM trends FULL JOIN related USING (scope_id) LEFT JOIN silver USING (scope_id)
"""


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restart drill: interrupt a refresh before publishing, resume it and return gold."""
    lake = _create_lake(spark, data_dir)
    stages.build_silver(lake)
    stages.build_gold(lake)
    run_restart_drill(lake, data_dir)
    return lake.gold()


REFRESH_AFTER_STOP_SQL = (
    f"SELECT *, now() AS loaded_at FROM {build_silver_sql(f'({INGEST_TRENDS_SQL})')}"
)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches into the stored rows and return the latest scores per scope and date."""
    history = ScoreHistory(spark, create_scratch_dir(spark, "history"))
    history.start_from(read_table(spark, data_dir, "raw_trends"))
    history.upsert(read_table(spark, data_dir, "interest_responses"))
    return history.read()


HISTORY_UPSERT_SQL = f"""
SELECT * FROM (
    SELECT scope_id, date AS week, {SCORE_COLUMNS}, request_id, fetched_at FROM interest_responses
    UNION ALL
    SELECT *, NULL, NULL FROM {DATED_ROWS}
)
WHERE week IS NOT NULL AND {SCORES_NOT_NULL}
QUALIFY 1 = row_number() OVER (
    PARTITION BY scope_id, week
    ORDER BY fetched_at DESC NULLS LAST, request_id DESC, {render_per_keyword("{column} DESC")}
)
"""
