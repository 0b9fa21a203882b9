"""SQL fragments shared by the queries. They favour readability over performance."""

from __future__ import annotations

from searchtide.keywords import MARKETING


def render_per_keyword(template: str, separator: str = ", ") -> str:
    """Render the template once per keyword and join the results with ``separator``.

    The placeholders are ``column``, ``name``, ``label`` and ``place`` (the 1-based position).
    """
    return separator.join(
        template.replace("{column}", keyword.column)
        .replace("{name}", keyword.name)
        .replace("{label}", keyword.label)
        .replace("{place}", str(position))
        for position, keyword in enumerate(MARKETING, start=1)
    )


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a strict ``yyyy-MM-dd`` date, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def parse_int_sql(expr: str) -> str:
    """Build SQL that parses up to nine digits with an optional ``.0``, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,9}}([.]0)?') "
        f"THEN try_cast(split_part({expr}, '.', 1) AS INT) END"
    )


def unpivot_sql(table: str) -> str:
    """Build a subquery that unpivots a wide table, adding ``keyword``, ``place`` and ``score``."""
    select_template = (
        "SELECT *, '{name}' AS keyword, {place} AS place, {column} AS score FROM "
        + table
    )
    return f"({render_per_keyword(select_template, ' UNION ALL ')})"


def build_silver_sql(raw_table: str, keys: str = "scope_id") -> str:
    """Build a subquery that derives silver rows from a raw table, without the load timestamp."""
    return f"""(
    SELECT *, {ENRICHMENT_COLUMNS}
    FROM (
        SELECT {keys}, {parse_date_sql("week")} AS week, {SCORE_COLUMNS}
        FROM (SELECT DISTINCT {keys}, week, {SCORE_COLUMNS} FROM {raw_table} WHERE week <> '' AND {SCORES_NOT_NULL})
    )
)"""


def build_scorecard_sql(checks_sql: str) -> str:
    """Build a query that aggregates the check results of ``checks_sql`` per scope."""
    return f"""
SELECT scope_id, count(*)::INT AS total_checks,
    count(*) FILTER (passed)::INT AS passed_checks,
    count(*) FILTER (NOT passed)::INT AS failed_checks,
    passed_checks || '/' || total_checks AS score,
    bool_and(passed) AS all_passed,
    coalesce(string_agg(check_id, ',' ORDER BY check_id) FILTER (NOT passed), '') AS failed_ids
FROM ({checks_sql}) GROUP BY scope_id
"""


SCORE_COLUMNS = render_per_keyword("{column}")
SCORES_NOT_NULL = render_per_keyword("{column} IS NOT NULL", " AND ")
TOTAL_INTEREST = f"({render_per_keyword('{column}::BIGINT', ' + ')})"
TOP_KEYWORD = """CASE
    WHEN seo >= digital_marketing THEN 'SEO'
    WHEN digital_marketing >= social_media_marketing THEN 'digital_marketing'
    WHEN social_media_marketing >= content_marketing THEN 'social_media_marketing'
    WHEN content_marketing >= email_marketing THEN 'content_marketing'
    ELSE 'email_marketing'
END"""
ENRICHMENT_COLUMNS = f"""(dayofweek(week) + 1)::INT AS day_of_week, month(week)::INT AS month,
    {TOP_KEYWORD} AS top_keyword, {TOTAL_INTEREST} AS total_interest"""

TRACKED_KEYWORDS = "(SELECT keyword FROM tracked_keywords)"
PARSED_TRENDS = f"(SELECT scope_id, {parse_date_sql('week')} AS week, {SCORE_COLUMNS} FROM raw_trends)"
DATED_ROWS = f"(SELECT * FROM {PARSED_TRENDS} WHERE week IS NOT NULL)"
CLEAN_ROWS = f"(SELECT DISTINCT * FROM {DATED_ROWS} WHERE {SCORES_NOT_NULL})"
DAILY_SCORES = f"""(
    SELECT scope_id, keyword, place, week, max(score) AS score
    FROM {unpivot_sql(CLEAN_ROWS)} GROUP BY ALL
)"""
SILVER_ROWS = build_silver_sql("raw_trends")

LATEST_FETCH_WINDOW = "PARTITION BY scope_id ORDER BY fetched_at DESC, request_id DESC"
LATEST_RESPONSES = f"(SELECT * FROM interest_responses QUALIFY rank() OVER ({LATEST_FETCH_WINDOW}) = 1)"
TRACKED_LISTS = f"""(
    SELECT DISTINCT scope_id, fetched_at, request_id, keyword, top
    FROM related_responses WHERE keyword IN {TRACKED_KEYWORDS} AND len(top) > 0
)"""
LIST_ENTRIES = f"""(
    SELECT * EXCLUDE (entry), entry.query AS query, entry.value AS value
    FROM (
        SELECT * EXCLUDE (top), generate_subscripts(top, 1)::INT AS pos, unnest(top) AS entry
        FROM {TRACKED_LISTS}
    )
)"""
