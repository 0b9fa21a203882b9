"""End-to-end tests of one unscoped pair of CSV files against hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchtide import Keywords
from searchtide.operators.checks import failed_checks, quality_score
from searchtide.operators.clean import normalize_column_names, to_silver
from searchtide.operators.related import top_related
from searchtide.operators.reshape import filter_dates, to_long
from searchtide.operators.summaries import RangeSummary
from searchtide.plans.audit import audit_layers
from searchtide.plans.report import write_trend_report
from searchtide.sources.layers import (
    scan_csv_inferred,
    scan_related_csv,
    scan_trends_csv,
)
from tests.awkward import HEADER, LABELS
from tests.support import assert_same_rows, rows_of

TRENDS_CSV = f"""{HEADER}
2026-01-30,80,40,10,6,8
2026-01-31,30,55,20,5,5
2026-02-01,10,20,60,30,5
2026-02-02,5,10,20,70,30
2026-02-03,1,2,3,4,100
2026-02-04,50,40,90,10,10
2026-02-05,25,25,25,25,25
2026-02-05,25,25,25,25,25
2026-02-06,,30,10,5,5
2026-02-07,0,0,0,0,0
2026-02-08,101,10,10,10,10
2026-02-08,99,10,10,10,10
2026-02-09,60,10,10,,10
"""
RELATED_CSV = "\r\n".join(
    [
        "query,value,source_keyword",
        '"what is ""seo"", really",80,SEO',
        *(f"seo query {n},{70 - n},SEO" for n in range(2, 12)),
        "seo late entry,95,SEO",
        "marketing numérique,45,digital marketing",
    ]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("plain")
    (path / "trends.csv").write_bytes(TRENDS_CSV.encode())
    (path / "related.csv").write_bytes(RELATED_CSV.encode())
    return path


@pytest.fixture(scope="module")
def raw(spark, folder):
    return normalize_column_names(scan_trends_csv(spark, str(folder / "trends.csv")))


@pytest.fixture(scope="module")
def related(spark, folder):
    return scan_related_csv(spark, str(folder / "related.csv"))


@pytest.mark.parametrize("scan", [scan_trends_csv, scan_csv_inferred])
def test_silver_rows(spark, folder, scan):
    silver_df = to_silver(scan(spark, str(folder / "trends.csv")))
    derived_df = silver_df.select(
        "seo", "day_of_week", "month", "top_keyword", "total_interest"
    )
    assert_same_rows(
        derived_df,
        [
            (80, 6, 1, "SEO", 144),
            (30, 7, 1, "digital_marketing", 115),
            (10, 1, 2, "social_media_marketing", 125),
            (5, 2, 2, "content_marketing", 135),
            (1, 3, 2, "email_marketing", 110),
            (50, 4, 2, "SEO", 200),
            (25, 5, 2, "SEO", 125),
            (0, 7, 2, "SEO", 0),
            (99, 1, 2, "SEO", 139),
            (101, 1, 2, "SEO", 141),
        ],
    )


def test_argmax_mode_differs_only_when_later_keyword_is_highest(raw):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    diff_df = to_silver(raw, mode="argmax", loaded_at=ts).exceptAll(
        to_silver(raw, loaded_at=ts)
    )
    expected = (dt.date(2026, 2, 4), "social_media_marketing", ts)
    assert rows_of(diff_df.select("week", "top_keyword", "loaded_at")) == [expected]


def test_keyword_summary_is_sorted_by_mean_descending(raw):
    summary_df = (
        RangeSummary.of(raw, by=()).keyword_summary().drop("first_week", "last_week")
    )
    totals = [
        ("SEO", 486, 12),
        ("social_media_marketing", 293, 13),
        ("digital_marketing", 277, 13),
        ("email_marketing", 243, 13),
        ("content_marketing", 200, 12),
    ]
    assert rows_of(summary_df) == [
        (name, total / count, rank, total, total / 1499)
        for rank, (name, total, count) in enumerate(totals, start=1)
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, (13, 101, 40.5, "SEO")),
        (dt.date(2026, 1, 30), "2026-02-02", (4, 80, 31.2, "SEO")),
        ("2026-02-02", "2026-01-30", (0, None, None, "SEO")),
    ],
)
def test_kpi_summary(raw, start, end, expected):
    assert rows_of(RangeSummary.of(raw, start, end, by=()).kpi_summary()) == [expected]
    assert filter_dates(raw, start, end).count() == expected[0]


def test_empty_date_range_has_zero_totals_and_null_shares(raw):
    shares_df = RangeSummary.of(raw, "2030-01-01", by=()).keyword_shares()
    assert rows_of(shares_df.drop("keyword")) == [(0, None)] * 5


def test_to_long_preserves_nulls_and_allows_empty_selection(raw):
    full_df = to_long(raw, by=())
    empty_df = to_long(raw, [], by=())
    assert tuple(full_df.agg(F.count("*"), F.count("interest")).first()) == (65, 63)
    assert empty_df.isEmpty() and empty_df.dtypes == full_df.dtypes
    with pytest.raises(ValueError, match="not one of"):
        to_long(raw, ["untracked"], by=())


def test_audit_lists_failed_checks_in_order(raw):
    silver_df = to_silver(raw)
    results_df = audit_layers(raw, silver_df, silver_df, by=())
    score = quality_score(results_df, by=()).first()
    assert (score.score, score.all_passed, score.failed_ids) == (
        "11/15",
        False,
        "2,5,11,15",
    )
    assert score.failed_names[::3] == [
        "raw: more than 50 rows",
        "gold: total_interest is positive",
    ]
    assert [row[0] for row in rows_of(failed_checks(results_df, by=()))] == [
        2,
        5,
        11,
        15,
    ]


def test_top_related_selects_queries_in_file_order(related):
    top_rows = rows_of(
        top_related(related, ["SEO"], by=()).orderBy("source_pos").select("query")
    )
    assert top_rows == [
        ('what is "seo", really',),
        *((f"seo query {n}",) for n in range(2, 11)),
    ]
    assert top_related(related, ["digital marketing"], by=()).count() == 1
    assert top_related(related, ["seo", "digital_marketing"], by=()).isEmpty()


def test_report_filters_apply_only_to_relevant_datasets(spark, raw, related, tmp_path):
    filters = {
        "start": "2026-02-01",
        "end": "2026-02-03",
        "selected": ["email marketing"],
    }
    write_trend_report(raw, related, LABELS, str(tmp_path), by=(), **filters)
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    } == {
        "kpi_cards": 1,
        "interest_series": 3,
        "keyword_means": 5,
        "keyword_shares": 5,
        "top_related": 11,
        "rows_in_range": 3,
    }


def test_custom_keywords_require_only_labels(spark):
    keywords = Keywords(["Node.js", "deno land"])
    raw_df = spark.createDataFrame([("2026-01-01", 1, 3)], ["week", *keywords.labels])
    silver_df = to_silver(raw_df, keywords)
    derived_df = silver_df.select("node_js", "top_keyword", "total_interest")
    assert rows_of(derived_df) == [(1, "deno_land", 4)]
    shares_df = RangeSummary.of(silver_df, keywords=keywords, by=()).keyword_shares()
    assert rows_of(shares_df) == [("deno_land", 3, 0.75), ("Node.js", 1, 0.25)]


def test_keywords_reject_column_name_collisions():
    with pytest.raises(ValueError, match="share a score column"):
        Keywords(["email marketing", "Email_Marketing"])
