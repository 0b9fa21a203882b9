"""Tests for auditing and reporting on plain CSV files."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from searchtide.cli import main
from searchtide.plans.csv_pairs import CsvFilePairs
from searchtide.queries import files
from tests.awkward import HEADER, LABELS, BOM
from tests.support import assert_same_rows, rows_of, fetch_sql_rows
from tests.test_parsers import parse_strict_iso_date


def test_summary_matches_python_reference(spark, data_dir):
    file_by_scope = dict(
        fetch_sql_rows(
            data_dir, "SELECT scope_id, max(file_id) FROM related_files GROUP BY 1"
        )
    )
    query_lists = defaultdict(list)
    for row in sorted(
        files.scan_related_files(spark, data_dir).collect(), key=lambda row: row[:2]
    ):
        query_lists[row.file_id, row.source_keyword].append(row.query)
    expected = []
    for file_id, scope_id, content in fetch_sql_rows(
        data_dir, "SELECT * FROM trend_files"
    ):
        lines = filter(None, re.split(r"\r?\n", (content or "").removeprefix(BOM)))
        header, *rows = [line.split(",") for line in lines] or [[]]
        rows = [
            dict(reversed([*zip(header, row + [""] * len(header))])) for row in rows
        ]
        seo_complete = "SEO" in header and all(row["SEO"] for row in rows)
        passed = sum(
            [
                bool(rows),
                len(rows) > 50,
                "SEO" in header,
                "week" in header,
                seo_complete,
            ]
        )
        for label in LABELS:
            fields = (
                row.get(label, "")
                for row in rows
                if parse_strict_iso_date(row.get("week"))
            )
            scores = [
                int(float(f)) for f in fields if re.fullmatch(r"-?[0-9]{1,9}(\.0)?", f)
            ]
            interest = sum(scores) / len(scores) if scores else None, sum(scores)
            queries = query_lists[file_by_scope.get(scope_id), label]
            related = file_by_scope.get(scope_id), len(queries), [*queries, None][0]
            expected.append((file_id, label, scope_id, passed, *interest, *related))
    assert_same_rows(files.report_from_csv_pair(spark, data_dir), expected)


def test_audit_and_report_commands_accept_csv_pair(spark, tmp_path, capsys):
    (tmp_path / "t.csv").write_text(
        f"{HEADER}\n2026-01-01,10,2,3,4,5\n2026-02-01,30,2,3,4,5\n"
    )
    (tmp_path / "r.csv").write_text('query,value,source_keyword\n"a, b",100,SEO\n')
    csv_args = [
        "--trends-csv",
        f"{tmp_path}/t.csv",
        "--related-csv",
        f"{tmp_path}/r.csv",
    ]
    assert (
        main(["audit", *csv_args, "--strict", "--out", f"{tmp_path}/audit"], spark) == 1
    )
    assert capsys.readouterr().out.startswith("check 2 ")
    assert spark.read.parquet(f"{tmp_path}/audit/scorecard").first().score == "14/15"

    main(
        [
            "report",
            *csv_args,
            f"--out={tmp_path}/out",
            "--start=2026-02-01",
            "--chart=SEO",
        ],
        spark,
    )

    def read_output(name, *columns):
        return rows_of(spark.read.parquet(f"{tmp_path}/out/{name}").select(*columns))

    assert read_output("interest_series", "keyword", "interest") == [("SEO", 30)]
    assert read_output("top_related", "source_keyword", "query") == [("SEO", "a, b")]
    assert len(read_output("checks", "check_id")) == 15 and not read_output(
        "unpaired", "reason"
    )


@pytest.mark.parametrize(
    ("content", "passed"), [("", 0), ("week,Seo\n2026-01-01,1\n", 2)]
)
def test_report_tolerates_missing_columns_and_related_file(
    spark, tmp_path, content, passed
):
    (tmp_path / "t.csv").write_text(content)
    pairs = CsvFilePairs(spark, f"{tmp_path}/t.csv", f"{tmp_path}/absent.csv")
    summary = pairs.write_report(f"{tmp_path}/out")
    actual = summary.select(
        "keyword", "raw_checks_passed", "total_interest", "related_rows"
    )
    assert_same_rows(actual, [(label, passed, 0, 0) for label in LABELS])
    assert (
        spark.read.parquet(f"{tmp_path}/out/unpaired").first().reason
        == "no related file"
    )
