"""Queries that compare scopes by each keyword's share of total interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import markets, sketches
from searchtide.queries.sql_parts import CLEAN_ROWS, TOTAL_INTEREST, unpivot_sql
from searchtide.sources.landed import read_table

_KEYWORD_SHARES = f"""(
    SELECT scope_id, keyword, sum(score) / sum({TOTAL_INTEREST}) AS share
    FROM {unpivot_sql(CLEAN_ROWS)} GROUP BY scope_id, keyword HAVING sum({TOTAL_INTEREST}) > 0
)"""


def market_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean keyword shares by country and search property, with subtotals."""
    return markets.market_share_rollup(
        read_table(spark, data_dir, "raw_trends"),
        read_table(spark, data_dir, "request_scopes"),
    )


MARKET_SHARE_ROLLUP_SQL = f"""
WITH shares AS (
    SELECT split_part(geo, '-', 1) AS country, search_property, keyword, share
    FROM {_KEYWORD_SHARES} LEFT JOIN request_scopes USING (scope_id)
)
SELECT grouping_level, country, search_property, keyword, count(*) AS scopes,
    avg(share) AS avg_share
FROM (
    SELECT 'country_property' AS grouping_level, * FROM shares
    UNION ALL SELECT 'country', country, NULL, keyword, share FROM shares
    UNION ALL SELECT 'property', NULL, search_property, keyword, share FROM shares
    UNION ALL SELECT 'all', NULL, NULL, keyword, share FROM shares
)
GROUP BY ALL
"""


def top_scopes_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scopes by share for each keyword and search property."""
    return markets.top_scopes_per_keyword(
        read_table(spark, data_dir, "raw_trends"),
        read_table(spark, data_dir, "request_scopes"),
    )


TOP_SCOPES_PER_KEYWORD_SQL = f"""
SELECT keyword, search_property,
    row_number() OVER (
        PARTITION BY keyword, search_property ORDER BY share DESC, scope_id
    )::INT AS scope_rank,
    scope_id, geo, category, share
FROM {_KEYWORD_SHARES} JOIN request_scopes USING (scope_id) QUALIFY scope_rank <= 10
"""


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each keyword's daily share per search property."""
    return sketches.approx_share_quantiles(
        read_table(spark, data_dir, "interest_responses"),
        read_table(spark, data_dir, "request_scopes"),
    )
