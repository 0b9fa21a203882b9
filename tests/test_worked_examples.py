"""Check time series, data quality and fetch analyses against hand-computed results on synthetic rows."""

from __future__ import annotations

import datetime as dt

import pytest

from searchtide.queries import get_catalog
from tests.awkward import write_tables
from tests.support import assert_same_rows


def june_date(day):
    """Return the date for a day number, where day 1 is Monday, 1 June 2026."""
    return dt.date(2026, 6, 1) + dt.timedelta(day - 1)


def at(day, minutes=0):
    return dt.datetime.combine(june_date(day), dt.time(6)) + dt.timedelta(
        minutes=minutes
    )


def raw(day, seo, digital=0, social=0):
    return 1, str(june_date(day)), seo, digital, social, 0, 0


def response(request_id, fetch_day, day, seo, digital=0, partial=False, minutes_late=0):
    landed_at = at(fetch_day, minutes_late)
    date = day and june_date(day)
    return request_id, 1, at(fetch_day), landed_at, date, seo, digital, 0, 0, 0, partial


def make_log_row(request_id, day, status, minutes=0, attempt=1, related_status=200):
    return request_id, 1, at(day, minutes), attempt, status, related_status


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that asserts a query's output on the given tables, filtered by ``where``."""

    def assert_query_result(query_name, expected, where="true", **tables):
        assert_same_rows(
            get_catalog()[query_name](spark, write_tables(tmp_path, tables)).filter(
                where
            ),
            expected,
        )

    return assert_query_result


# Daily scores are 10, 30, 20 and 60: duplicate dates use the higher score and incomplete rows are dropped.
SERIES_ROWS = [
    raw(1, 10),
    raw(2, 30),
    raw(2, 5),
    raw(3, None),
    raw(5, 20),
    raw(8, 60),
    raw(8, 60),
]
SEO = "keyword = 'SEO'"


def test_interest_by_period(expect):
    expected = [
        (1, "SEO", "week", june_date(1), 3, 20.0, 30, None),
        (1, "SEO", "week", june_date(8), 1, 60.0, 60, 3.0),
        (1, "SEO", "month", june_date(1), 4, 30.0, 60, None),
    ]
    expect("interest_by_period", expected, SEO, raw_trends=SERIES_ROWS)


def test_weekday_profile(expect):
    expected = [
        (1, "SEO", 2, 2, 35.0, 7 / 6),
        (1, "SEO", 3, 1, 30.0, 1.0),
        (1, "SEO", 6, 1, 20.0, 2 / 3),
    ]
    expect("weekday_profile", expected, SEO, raw_trends=SERIES_ROWS)


def test_moving_average_uses_calendar_day_window(expect):
    expected = [(1, "SEO", june_date(8), 60, 110 / 3, 3, 30.0, 4)]
    expect(
        "interest_moving_average",
        expected,
        f"{SEO} AND day(week) = 8",
        raw_trends=SERIES_ROWS,
    )


def test_missing_days_are_interpolated(expect):
    expected = [
        (1, "SEO", june_date(day), 10.0 * day, day in (2, 3)) for day in (1, 2, 3, 4)
    ]
    trends = [raw(1, 10), raw(2, None), raw(4, 40, None), raw(5, None)]
    expect("fill_missing_days", expected, SEO, raw_trends=trends)


def test_spike_requires_two_week_baseline_and_twice_its_median(expect):
    scores = [8] * 7 + [12] * 6 + [90, 20, 23]
    trends = [raw(day, score) for day, score in enumerate(scores, 1)]
    expect(
        "interest_spikes",
        [(1, "SEO", june_date(15), 20, 10.0, 14, 2.0)],
        raw_trends=trends,
    )


def test_leader_streaks_end_at_date_gaps(expect):
    expected = [
        (1, june_date(1), june_date(2), "SEO", 2, None),
        (1, june_date(3), june_date(3), "digital_marketing", 1, "SEO"),
        (1, june_date(5), june_date(5), "digital_marketing", 1, "digital_marketing"),
    ]
    expect(
        "leader_streaks",
        expected,
        raw_trends=[raw(1, 5), raw(2, 5, 5), raw(3, 1, 2), raw(5, 1, 2)],
    )


def test_lead_lag_detects_one_day_lag(expect):
    trends = [raw(1, 1, 4), raw(2, 3, 2), raw(3, 2, 6), raw(4, 2, 4)]
    expected = [
        (1, "SEO", "digital_marketing", 0, 4, -0.5),
        (1, "SEO", "digital_marketing", 1, 3, 1.0),
    ]
    predicate = "keyword_b = 'digital_marketing' AND lag_days >= 0"
    expect("keyword_lead_lag", expected, predicate, raw_trends=trends)


def test_level_shift(expect):
    trends = [raw(day, 10 if day <= 8 else 50) for day in range(1, 17)]
    expect(
        "interest_level_shift",
        [(1, "SEO", june_date(9), 8, 8, 10.0, 50.0)],
        SEO,
        raw_trends=trends,
    )


def test_trend_fit(expect):
    # Centered sums of squares are 30 for days and 1400 for scores; the cross-product sum is 170.
    expected = [(1, "SEO", 4, 170 / 30, 30 + 4 * 170 / 30, 170**2 / (30 * 1400))]
    expect("interest_trend_fit", expected, SEO, raw_trends=SERIES_ROWS)


def test_quarantine_bad_rows(expect):
    invalid_date_row = (1, "2026-02-30", 101, 0, 0, 0, 0)
    expected = [
        (*raw(2, None), True, False, False, False),
        (*invalid_date_row, False, True, True, False),
        *[(*raw(3, 0), False, False, False, True)] * 2,
    ]
    trends = [raw(1, 100), raw(2, None), invalid_date_row, raw(3, 0), raw(3, 0)]
    expect("quarantine_bad_rows", expected, raw_trends=trends)


DIRTY_RESPONSE_ROWS = [
    response(7, 9, day, seo)
    for day, seo in [(1, 0), (1, 0), (1, 120), (2, None), (None, 5)]
]


def test_cleaning_losses(expect):
    expect(
        "cleaning_losses",
        [(1, 7, 5, 1, 2, 2, 1)],
        interest_responses=DIRTY_RESPONSE_ROWS,
    )


def test_column_profile(expect):
    expected = [(1, "SEO", 5, 1, 2, 1, 3, 0, 120)]
    expect(
        "score_column_profile", expected, SEO, interest_responses=DIRTY_RESPONSE_ROWS
    )


def test_exact_duplicates_are_not_conflicts(expect):
    expect(
        "conflicting_dates", [(1, june_date(2), 2, 5, 30, 25)], raw_trends=SERIES_ROWS
    )


def test_missing_date_gaps(expect):
    expected = [
        (1, june_date(3), june_date(4), 2, 1),
        (1, june_date(6), june_date(7), 2, 0),
    ]
    expect("missing_date_gaps", expected, raw_trends=SERIES_ROWS)


def test_highest_keyword(expect):
    expected = [
        (1, june_date(1), "SEO", "social_media_marketing", 90, 40, False),
        (1, june_date(2), "SEO", "SEO", 7, 0, True),
    ]
    expect(
        "highest_keyword_by_day",
        expected,
        raw_trends=[raw(1, 50, 40, 90), raw(2, 7, 7)],
    )


# Request 1 fails, 2 arrives late, 3 is scaled by a factor of two, and 4 returns an empty response.
FETCH_LOG_ROWS = [
    make_log_row(1, 2, 429, related_status=429),
    make_log_row(2, 3, 200),
    make_log_row(3, 4, 200),
    make_log_row(4, 9, 200),
]
RESPONSE_ROWS = [
    response(2, 3, 1, 5, 15),
    response(2, 3, 2, 10),
    response(2, 3, 3, 5, partial=True, minutes_late=61),
    response(3, 4, 1, 30, 10),
    response(3, 4, 2, 20),
    response(3, 4, 3, 40, minutes_late=60),
]
FETCH_TABLES = {
    "fetch_log": FETCH_LOG_ROWS,
    "interest_responses": RESPONSE_ROWS,
    "raw_trends": [raw(0, 9), raw(1, 30, 10), raw(2, 1), raw(2, 1)],
    "request_scopes": [(scope_id, "XAB", 0, "", "en", 0) for scope_id in (0, 1)],
}


def test_fetch_health(expect):
    expected = [
        (june_date(2), 1, 1, 0, 1, 1, 0, 0, 0),
        (june_date(3), 1, 1, 0, 0, 0, 0, 1, 3),
        (june_date(4), 1, 1, 0, 0, 0, 0, 0, 3),
        (june_date(9), 1, 1, 0, 0, 0, 1, 0, 0),
    ]
    expect("fetch_health_daily", expected, **FETCH_TABLES)


def test_scope_freshness(expect):
    expected = [(0, None, None, 0, None, None), (1, at(9), at(4), 1, june_date(3), 6)]
    expect("scope_freshness", expected, **FETCH_TABLES)


def test_redundant_scopes(expect):
    expect("redundant_scopes", [(1, 0, 4)], **FETCH_TABLES)


def test_published_fetch_by_run(expect):
    expected = [
        (1, 1, at(2), None, None, 4, True),
        (2, 1, at(3), 2, at(3), 3, False),
        (3, 1, at(4), 3, at(4), 3, False),
        (4, 1, at(9), 3, at(4), 3, True),
    ]
    expect("published_fetch_by_run", expected, **FETCH_TABLES)


def test_change_feed(expect):
    expected = [
        (1, june_date(0), "delete", 1, 0, 9, None),
        (1, june_date(2), "update", 1, 1, 1, 20),
        (1, june_date(3), "insert", 0, 1, None, 40),
    ]
    expect("gold_change_feed", expected, **FETCH_TABLES)


def test_rescale_factors_exclude_partial_days(expect):
    expected = [(1, at(3), 2, None, 0, None), (1, at(4), 3, 2, 2, 0.5)]
    expect("fetch_rescale_factors", expected, **FETCH_TABLES)


def test_partial_day_revisions(expect):
    expect(
        "partial_day_revisions",
        [(1, at(3), 2, june_date(3), 0.5, 3, 2.0, 0.25)],
        **FETCH_TABLES,
    )


def test_consensus_share(expect):
    expected = [
        (1, june_date(1), 2, 0.5, 0.25, 0.75),
        (1, june_date(3), 1, 1.0, 1.0, 1.0),
    ]
    expect("consensus_daily_share", expected, "day(week) <> 2", **FETCH_TABLES)


def test_only_timely_retry_with_rows_counts_as_recovery(expect):
    log_rows = [
        *[make_log_row(1, 1, 429), make_log_row(2, 1, 200, minutes=5, attempt=2)],
        *[make_log_row(3, 2, 429), make_log_row(4, 2, 200, minutes=5, attempt=2)],
        *[make_log_row(5, 3, 429), make_log_row(6, 4, 200, attempt=2)],
        *[
            make_log_row(7, 5, None),
            make_log_row(8, 5, 500, 5, attempt=2),
            make_log_row(9, 5, 500, 6, attempt=2),
        ],
    ]
    responses = [response(2, 1, 1, 5), response(6, 4, 1, 5)]
    expected = [(429, 3, 2, 1, 0.5), (None, 1, 1, 0, 0.0)]
    expect("retry_outcomes", expected, fetch_log=log_rows, interest_responses=responses)


def test_query_in_stored_list_is_classified_as_established(expect):
    def make_related_row(day, top, rising):
        entries = (
            [{"query": query, "value": 50} for query in queries]
            for queries in (top, rising)
        )
        return day, 1, at(day), at(day), "SEO", *entries

    expected = [
        (1, "SEO", "old", at(1), 50, at(4), "established", None),
        (1, "SEO", "new", at(1), 50, at(4), "broken_through", 3),
        (1, "SEO", "out", at(1), 50, None, "still_outside", None),
    ]
    responses = [
        make_related_row(1, [], ["old", "new", "out"]),
        make_related_row(4, ["old", "new"], []),
    ]
    stored_rows = [(1, 1, "old", 9, "SEO"), (1, 2, "new", 9, "email marketing")]
    expect(
        "rising_query_outcomes",
        expected,
        related_responses=responses,
        raw_related=stored_rows,
    )
