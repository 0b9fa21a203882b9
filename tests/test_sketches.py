"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np

from searchtide.analytics import sketches
from searchtide.queries import markets, related
from searchtide.queries.sql_parts import TOTAL_INTEREST, TRACKED_KEYWORDS, unpivot_sql
from tests.support import rows_of, fetch_sql_rows

ENTRIES_SQL = f"""(
    SELECT * FROM (
        SELECT keyword, date_trunc('month', fetched_at)::DATE AS month, unnest(top).query AS query
        FROM related_responses WHERE keyword IN {TRACKED_KEYWORDS}
    ) WHERE query IS NOT NULL
)"""


def assert_frequent_items_within_bounds(rows, exact_counts):
    totals = Counter()
    for (keyword, _), count in exact_counts.items():
        totals[keyword] += count
    result_keys = {(keyword, query) for keyword, query, *_ in rows}
    assert len(result_keys) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    } <= result_keys
    for keyword, query, estimate, entries in rows:
        assert entries == totals[keyword]
        assert exact_counts[keyword, query] >= 0.0025 * entries
        assert abs(estimate - exact_counts[keyword, query]) <= 0.001 * entries


def test_approx_distinct_queries(spark, data_dir):
    sql = f"""SELECT keyword, month, count(*), count(DISTINCT query) FROM {ENTRIES_SQL}
        GROUP BY CUBE (keyword, month) HAVING count(*) > 0"""
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, sql)}
    rows = rows_of(related.approx_distinct_queries(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for keyword, month, entries, estimate in rows:
        exact_entries, exact_distinct = exact_counts[keyword, month]
        assert entries == exact_entries
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_approx_frequent_queries(spark, data_dir):
    sql = f"SELECT keyword, query, count(*) FROM {ENTRIES_SQL} GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql)}
    assert_frequent_items_within_bounds(
        rows_of(related.approx_frequent_queries(spark, data_dir)), exact_counts
    )


def test_approx_frequent_queries_with_long_tail_exceeding_sketch_size(spark):
    responses_df = spark.range(400_000, numPartitions=7).selectExpr(
        "'SEO' AS keyword",
        """array(named_struct('query',
            CASE WHEN id % 200 = 0 THEN 'just frequent' WHEN id % 401 = 1 THEN 'just rare'
            ELSE string(id) END
        )) AS top""",
    )
    exact_counts = Counter(rows_of(responses_df.selectExpr("keyword", "top[0].query")))
    frequent_df = sketches.approx_frequent_queries(responses_df, ["SEO"])
    assert_frequent_items_within_bounds(rows_of(frequent_df), exact_counts)


def test_approx_share_quantiles(spark, data_dir):
    sql = f"""SELECT search_property, keyword, list(score / {TOTAL_INTEREST})
        FROM {unpivot_sql("interest_responses")} LEFT JOIN request_scopes USING (scope_id)
        WHERE {TOTAL_INTEREST} > 0 GROUP BY ALL"""
    exact_shares = {row[:2]: np.array(row[2]) for row in fetch_sql_rows(data_dir, sql)}
    rows = rows_of(markets.approx_share_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(exact_shares)
    rows.sort(key=lambda row: (repr(row[:2]), row[2]))
    for group_key, group_rows in groupby(rows, key=lambda row: row[:2]):
        _, _, percentiles, sample_counts, quantiles = zip(*group_rows)
        shares = exact_shares[group_key]
        assert percentiles == (5, 25, 50, 75, 95) and set(sample_counts) == {
            len(shares)
        }
        assert list(quantiles) == sorted(quantiles)
        for percentile, quantile in zip(percentiles, quantiles):
            assert 100 * np.mean(shares < quantile) <= percentile + 1
            assert 100 * np.mean(shares <= quantile) >= percentile - 1
