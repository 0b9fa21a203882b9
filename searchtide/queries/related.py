"""Analytics on the search queries related to the tracked keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import centrality, related, sketches, topics
from searchtide.queries.sql_parts import (
    DATED_ROWS,
    LIST_ENTRIES,
    TRACKED_KEYWORDS,
    TRACKED_LISTS,
    unpivot_sql,
)
from searchtide.sources.landed import read_table, tracked_keywords


def leader_related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten related queries for each scope's top keyword by mean interest."""
    return related.top_keyword_related_queries(
        read_table(spark, data_dir, "raw_trends"),
        read_table(spark, data_dir, "raw_related"),
    )


LEADER_RELATED_QUERIES_SQL = f"""
WITH leaders AS (
    SELECT scope_id, keyword, replace(keyword, '_', ' ') AS source_keyword, avg(score) AS mean
    FROM {unpivot_sql(DATED_ROWS)} WHERE score IS NOT NULL GROUP BY scope_id, keyword
    QUALIFY row_number() OVER (PARTITION BY scope_id ORDER BY mean DESC, keyword) = 1
),
panels AS (
    SELECT *, row_number() OVER (PARTITION BY scope_id, source_keyword ORDER BY line_no) AS pos
    FROM raw_related QUALIFY pos <= 10
)
SELECT scope_id, pos::INT AS source_pos, keyword, mean AS avg_interest, query, value
FROM leaders LEFT JOIN panels USING (scope_id, source_keyword)
"""


def related_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that enter, leave or change rank in a list between consecutive fetches."""
    return related.related_rank_changes(
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )


RELATED_RANK_CHANGES_SQL = f"""
WITH steps AS (
    SELECT request_id, keyword, scope_id,
        lag(request_id) OVER (PARTITION BY scope_id, keyword ORDER BY fetched_at, request_id)
            AS previous_request_id
    FROM {TRACKED_LISTS} QUALIFY previous_request_id IS NOT NULL
),
places AS (
    SELECT request_id AS listed_by, keyword AS listed_under, query, min(pos) AS pos
    FROM {LIST_ENTRIES} WHERE query IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT steps.*, query, pos AS old_pos
    FROM steps JOIN places ON listed_by = previous_request_id AND listed_under = keyword
),
later AS (
    SELECT steps.*, query, pos AS new_pos
    FROM steps JOIN places ON listed_by = request_id AND listed_under = keyword
)
SELECT request_id, keyword, query, scope_id, previous_request_id, old_pos, new_pos,
    CASE WHEN old_pos IS NULL THEN 'entered' WHEN new_pos IS NULL THEN 'left'
        WHEN new_pos < old_pos THEN 'up' ELSE 'down'
    END AS movement
FROM earlier FULL JOIN later USING (request_id, keyword, query, scope_id, previous_request_id)
WHERE old_pos IS DISTINCT FROM new_pos
"""


def related_query_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related queries by scope count for each country and keyword."""
    return related.related_query_leaderboard(
        read_table(spark, data_dir, "raw_related"),
        read_table(spark, data_dir, "request_scopes"),
        tracked_keywords(spark, data_dir),
    )


RELATED_QUERY_LEADERBOARD_SQL = rf"""
WITH listed AS (
    SELECT scope_id, split_part(geo, '-', 1) AS country, source_keyword,
        trim(regexp_replace(lower(query), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded,
        max(value) AS value
    FROM raw_related LEFT JOIN request_scopes USING (scope_id)
    WHERE source_keyword IN {TRACKED_KEYWORDS} GROUP BY ALL
)
SELECT country, source_keyword,
    row_number() OVER (
        PARTITION BY country, source_keyword ORDER BY count(*) DESC, folded
    )::INT AS query_rank,
    folded AS query, count(*) AS scopes, avg(value) AS avg_value
FROM listed WHERE folded <> '' GROUP BY country, source_keyword, folded QUALIFY query_rank <= 10
"""


def related_keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of related queries per scope and pair of tracked keywords."""
    return related.related_keyword_overlap(
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )


RELATED_KEYWORD_OVERLAP_SQL = f"""
WITH drawn AS (
    SELECT scope_id, keyword, list_pos, list(DISTINCT query) AS queries
    FROM {LIST_ENTRIES} JOIN tracked_keywords USING (keyword) WHERE query IS NOT NULL GROUP BY ALL
)
SELECT a.scope_id, a.keyword AS keyword_a, b.keyword AS keyword_b,
    len(a.queries) AS queries_a, len(b.queries) AS queries_b,
    len(list_intersect(a.queries, b.queries)) AS shared_queries,
    shared_queries / len(list_distinct(a.queries || b.queries)) AS jaccard
FROM drawn a JOIN drawn b ON a.scope_id = b.scope_id AND a.list_pos < b.list_pos
"""


def related_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and specificity of each term in each keyword's related queries."""
    return related.related_term_weights(
        read_table(spark, data_dir, "raw_related"), tracked_keywords(spark, data_dir)
    )


RELATED_TERM_WEIGHTS_SQL = rf"""
SELECT source_keyword, term, count(*) AS mentions, count(DISTINCT scope_id) AS scopes,
    coalesce(sum(value), 0)::BIGINT AS total_value,
    count(*) / sum(count(*)) OVER (PARTITION BY term) AS specificity
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(query), '[^ \t\r\n]+'))) AS term
    FROM raw_related WHERE source_keyword IN {TRACKED_KEYWORDS}
)
GROUP BY source_keyword, term
"""


def rising_query_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rising query reached the top list and how many days it took."""
    return related.rising_query_outcomes(
        read_table(spark, data_dir, "related_responses"),
        read_table(spark, data_dir, "raw_related"),
        tracked_keywords(spark, data_dir),
    )


RISING_QUERY_OUTCOMES_SQL = f"""
WITH risen AS (
    SELECT scope_id, keyword, entry.query AS query, min(fetched_at) AS first_rising_at,
        max(entry.value) AS peak_growth
    FROM (SELECT *, unnest(rising) AS entry FROM related_responses)
    WHERE keyword IN {TRACKED_KEYWORDS} AND entry.query IS NOT NULL GROUP BY ALL
),
topped AS (
    SELECT scope_id, keyword, query, min(fetched_at) AS first_top_at
    FROM {LIST_ENTRIES} GROUP BY ALL
)
SELECT * EXCLUDE (was_listed),
    CASE WHEN was_listed THEN 'established'
        WHEN first_top_at IS NULL THEN 'still_outside'
        WHEN first_top_at > first_rising_at THEN 'broken_through' ELSE 'established'
    END AS outcome,
    CASE WHEN outcome = 'broken_through' THEN first_top_at::DATE - first_rising_at::DATE END::INT
        AS days_to_top
FROM risen LEFT JOIN topped USING (scope_id, keyword, query)
LEFT JOIN (
    SELECT DISTINCT scope_id, source_keyword AS keyword, query, true AS was_listed FROM raw_related
) USING (scope_id, keyword, query)
"""


def related_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related queries into topics, the connected components of their co-occurrence graph."""
    return topics.related_topic_groups(
        read_table(spark, data_dir, "raw_related"), tracked_keywords(spark, data_dir)
    )


RELATED_TOPIC_GROUPS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY query) AS list_count
    FROM (
        SELECT DISTINCT scope_id, source_keyword, query FROM raw_related
        WHERE query IS NOT NULL AND source_keyword IN {TRACKED_KEYWORDS}
    )
),
queries AS (SELECT DISTINCT query, list_count FROM members),
links AS MATERIALIZED (
    SELECT a.query AS this, b.query AS that
    FROM members a JOIN members b USING (scope_id, source_keyword)
    GROUP BY a.query, b.query, a.list_count, b.list_count
    HAVING count(*) >= 2 AND 4 * count(*) >= a.list_count + b.list_count - count(*)
),
reached(query, list_count, other) AS (
    SELECT query, list_count, query FROM queries
    UNION
    SELECT query, list_count, that FROM reached JOIN links ON this = other
)
SELECT reached.query, reached.list_count,
    first(other ORDER BY queries.list_count DESC, other) AS group_query, count(*) AS group_size
FROM reached JOIN queries ON queries.query = other GROUP BY 1, 2
"""


def related_query_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each related query's centrality in the graph of scopes and their queries."""
    return centrality.related_query_centrality(
        read_table(spark, data_dir, "raw_related")
    )


def approx_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of related queries per keyword and month, with totals."""
    return sketches.approx_distinct_queries(
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent related queries for each keyword, with approximate counts."""
    return sketches.approx_frequent_queries(
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )
