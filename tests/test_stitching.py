"""Test stitched levels against iterative proportional fitting and known ground truth."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from searchtide.analytics import stitching
from searchtide.analytics.stitching import stitch_long_history
from searchtide.queries import fetches
from searchtide.queries.sql_parts import TOTAL_INTEREST
from searchtide.sources.landed import read_table
from tests.awkward import write_tables
from tests.support import rows_of, fetch_sql_rows

START = dt.datetime(2026, 1, 1)


def iterative_proportional_fit(cells):
    """Alternately rescale requests and dates until both marginal totals match.

    Only the connected component containing the latest date is fitted.
    """
    dates = {max(date for _, date, _ in cells)}
    while True:
        requests = {request for request, date, _ in cells if date in dates}
        reachable_dates = {date for request, date, _ in cells if request in requests}
        if reachable_dates == dates:
            break
        dates = reachable_dates
    row_index, col_index = (
        {key: i for i, key in enumerate(keys)} for keys in (requests, dates)
    )
    values = np.zeros((len(row_index), len(col_index)))
    for request, date, value in cells:
        if request in row_index:
            values[row_index[request], col_index[date]] = value
    mask, level = (values > 0).astype(float), np.ones(len(col_index))
    while True:
        prev_level, level = level, values.sum(0) / (
            values.sum(1) / (mask @ level) @ mask
        )
        if np.abs(level / prev_level - 1).max() < 1e-11:
            level = level / level.max() * 100
            return {date: (level[i], mask[:, i].sum()) for date, i in col_index.items()}


def assert_matches_proportional_fit(result_df, data_dir):
    sql = f"""SELECT scope_id, request_id, date, max({TOTAL_INTEREST}) FROM interest_responses
        WHERE date IS NOT NULL AND {TOTAL_INTEREST} > 0 AND is_partial IS NOT TRUE GROUP BY ALL"""
    cells_by_scope = defaultdict(list)
    for scope, *cell in fetch_sql_rows(data_dir, sql):
        cells_by_scope[scope].append(cell)
    expected = {
        (scope, date): fit
        for scope in cells_by_scope
        for date, fit in iterative_proportional_fit(cells_by_scope[scope]).items()
    }
    rows = rows_of(result_df)
    assert Counter(row[:2] for row in rows) == Counter(expected.keys())
    for scope, date, level, count in rows:
        assert level == pytest.approx(expected[scope, date][0], rel=1e-4)
        assert count == expected[scope, date][1]


def make_response_row(request_id, day, total):
    return (
        request_id,
        1,
        START,
        START,
        START.date() + dt.timedelta(day),
        total,
        0,
        0,
        0,
        0,
        False,
    )


def test_levels_match_proportional_fitting(spark, data_dir):
    assert_matches_proportional_fit(
        fetches.stitch_long_history(spark, data_dir), data_dir
    )


def test_a_long_chain_linked_by_single_days_recovers_the_true_levels(spark, tmp_path):
    """Stitching recovers the ground truth when consecutive requests overlap by only one day."""
    rng = random.Random(5)
    true_levels = [rng.randint(1, 50) for _ in range(1201)]
    rows = [make_response_row(-1, -5, 7)]
    for request in range(60):
        scale_factor = rng.choice([1, 3, 1000, 10**7])
        days = range(20 * request, 20 * request + 21)
        rows += [
            make_response_row(request, day, scale_factor * true_levels[day])
            for day in days
        ]
    data_dir = write_tables(tmp_path, {"interest_responses": rows})
    responses_df = read_table(spark, data_dir, "interest_responses")
    stitched_df = stitch_long_history(responses_df)
    levels = [row[2] for row in sorted(rows_of(stitched_df))]
    assert levels == pytest.approx(
        [100 * x / max(true_levels) for x in true_levels], rel=1e-5
    )


def test_fetches_that_disagree_wildly_still_balance(spark, tmp_path):
    """The fit converges even when overlapping fetches are highly inconsistent."""
    rng = random.Random(6)
    rows = [
        make_response_row(request, day, round(10 ** rng.uniform(0, 3)))
        for request in range(12)
        for day in range(4 * request, 4 * request + rng.randint(6, 12))
    ]
    data_dir = write_tables(tmp_path, {"interest_responses": rows})
    assert_matches_proportional_fit(
        fetches.stitch_long_history(spark, data_dir), data_dir
    )


def test_only_large_scopes_use_distributed_fit(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    rows = [
        (request, scope, *make_response_row(request, day, rng.randint(1, 100))[2:])
        for scope, requests in {1: range(30), 2: [2**60, 2**60 + 1, None]}.items()
        for i, request in enumerate(requests)
        for day in rng.sample(range(i // 3, i // 3 + 10), 8)
    ]
    original_fit_levels = stitching._fit_levels
    distributed_scope_ids = set()

    def fit_levels_spy(days):
        distributed_scope_ids.update(row.scope_id for row in days.collect())
        return original_fit_levels(days)

    monkeypatch.setattr(stitching, "_fit_levels", fit_levels_spy)
    monkeypatch.setattr(stitching, "_LARGE_SCOPE_ROWS", 100)
    data_dir = write_tables(tmp_path, {"interest_responses": rows})
    assert_matches_proportional_fit(
        fetches.stitch_long_history(spark, data_dir), data_dir
    )
    assert distributed_scope_ids == {1}


@pytest.mark.parametrize(
    "case",
    [
        test_a_long_chain_linked_by_single_days_recovers_the_true_levels,
        test_fetches_that_disagree_wildly_still_balance,
    ],
)
def test_distributed_fit_converges_on_edge_cases(spark, tmp_path, monkeypatch, case):
    monkeypatch.setattr(stitching, "_LARGE_SCOPE_ROWS", 0)
    case(spark, tmp_path)
