"""End-to-end CLI tests, from ingesting landed responses to writing reports."""

from __future__ import annotations

import json

import pytest

from searchtide.cli import main
from searchtide.plans.history import ScoreHistory
from searchtide.queries import get_catalog, layers, streams
from tests.awkward import HEADER
from tests.support import assert_matches_sql, fetch_sql_rows


def test_refresh_audit_and_report(spark, awkward_dir, tmp_path, capsys):
    lake_args = ["--lake", f"{tmp_path}/lake", "--gold-format", "json"]
    assert (
        main(
            ["refresh", "--landing", awkward_dir, "--seed", awkward_dir, *lake_args],
            spark,
        )
        == 0
    )
    reports = json.loads(capsys.readouterr().out)
    assert reports["gold"]["silver_rows"] == reports["silver"]["clean_rows"] > 0

    assert main(["audit", *lake_args, "--out", f"{tmp_path}/audit"], spark) == 0
    assert "failed_names" in spark.read.parquet(f"{tmp_path}/audit/scorecard").columns
    assert main(["audit", *lake_args, "--strict"], spark) == 1
    null_seo_sql = (
        f"SELECT DISTINCT scope_id FROM ({layers.INGEST_TRENDS_SQL}) WHERE seo IS NULL"
    )
    scope_count = len(fetch_sql_rows(awkward_dir, null_seo_sql))
    assert (
        f"(raw: seo is never null) failed in {scope_count} scope(s)"
        in capsys.readouterr().out
    )

    assert (
        main(["report", *lake_args, "--out", f"{tmp_path}/report", "--chart"], spark)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report/interest_series").isEmpty()
    assert not spark.read.parquet(f"{tmp_path}/report/kpi_cards").isEmpty()


def test_report_exits_when_lake_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no raw layer"):
        main(
            ["report", "--lake", f"{tmp_path}/mistyped", "--out", f"{tmp_path}/report"],
            spark,
        )


def test_history_and_stream(spark, small_dir, tmp_path):
    landing_args = ["--landing", small_dir]
    main(
        [
            "history",
            *landing_args,
            "--seed",
            small_dir,
            "--table",
            f"{tmp_path}/history",
        ],
        spark,
    )
    history = ScoreHistory(spark, f"{tmp_path}/history").read()
    assert_matches_sql(history, small_dir, layers.HISTORY_UPSERT_SQL)

    path_args = ["--root", f"{tmp_path}/job", "--out", f"{tmp_path}/episodes"]
    main(["stream", "rate-limit-episodes", *landing_args, *path_args], spark)
    episodes = spark.read.parquet(f"{tmp_path}/episodes")
    assert_matches_sql(episodes, small_dir, streams.STREAM_RATE_LIMIT_EPISODES_SQL)


@pytest.mark.parametrize(
    ("kind", "rows"),
    {
        "trends-csv": 2,
        "silver": 1,
        "related-csv": 1,
        "interest-json": 3,
        "related-json": 1,
    }.items(),
)
def test_load_writes_parsed_rows_and_rejected_files(spark, tmp_path, kind, rows):
    contents = [
        f"{HEADER}\n2026-01-01,1,2,3,4,5\n2026-01-02,1\n",
        "query,value,source_keyword\nseo tools,100,SEO\n",
        json.dumps([{"SEO": 1}] * 3),
        json.dumps({"SEO": {"top": [{"query": "seo tools"}]}}),
    ]
    (tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "in" / f"{index}.txt").write_text(content)
    main(
        ["load", kind, "--folder", f"{tmp_path}/in", "--out", f"{tmp_path}/out"], spark
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("rows", "rejected")
    ]
    assert counts == [rows, 3]


def test_queries_can_be_listed_and_run(spark, small_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_catalog())
    assert main(["query", "report_kpi_cards", "--data", small_dir], spark) == 0
    assert "days_tracked" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        (["forecast"], ["ahead", "backtest"]),
        (["forecast", "--ranges"], ["ahead", "backtest", "quality"]),
        (["segments"], ["segments", "scopes"]),
        (["quarantine"], [""]),
    ],
)
def test_commands_write_tables_to_output_dir(
    spark, small_dir, tmp_path, command, tables
):
    path_args = [
        "--lake",
        f"{tmp_path}/lake",
        "--seed",
        small_dir,
        "--out",
        f"{tmp_path}/out",
    ]
    assert main([*command, *path_args], spark) == 0
    assert not any(
        spark.read.parquet(f"{tmp_path}/out/{table}").isEmpty() for table in tables
    )


def test_ingest_and_publish_after_archiving(spark, small_dir, tmp_path):
    landing = ["--landing", f"{tmp_path}/landing"]
    main(
        ["archive", *landing, "--add", small_dir, "--archive", f"{tmp_path}/archive"],
        spark,
    )
    main(
        [
            "ingest",
            *landing,
            "--lake",
            f"{tmp_path}/lake",
            "--out",
            f"{tmp_path}/samples",
        ],
        spark,
    )
    samples = spark.read.parquet(f"{tmp_path}/samples")
    assert_matches_sql(samples, small_dir, layers.INGEST_SAMPLE_ROWS_SQL)
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("gold", "held", "out")]
    main(["publish", *landing, *path_args], spark)
    decisions = spark.read.parquet(f"{tmp_path}/out").collect()
    assert decisions
    assert all(
        (row.gold_rows > 0) == (row.decision == "published") for row in decisions
    )
