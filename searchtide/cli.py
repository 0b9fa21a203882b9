"""The command line: one subcommand per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from searchtide import streaming
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.checks import quality_score
from searchtide.operators.reshape import SCOPE_KEYS
from searchtide.plans.archive import FetchArchive
from searchtide.plans.audit import audit_lake, describe_failures
from searchtide.plans.checked_gold import AuditedGoldTable
from searchtide.plans.csv_pairs import FILE_KEYS, CsvFilePairs
from searchtide.plans.history import ScoreHistory
from searchtide.plans.imports import FileImport
from searchtide.plans.lake import Lake
from searchtide.plans.models import (
    write_forecast_ranges,
    write_forecasts,
    write_segments,
)
from searchtide.plans.quarantine import quarantine_bad_rows
from searchtide.plans.refresh import RETRY_WAIT_SECONDS, refresh
from searchtide.plans.report import write_trend_report
from searchtide.plans.samples import ingest_with_samples
from searchtide.queries import get_catalog
from searchtide.scratch import materialize
from searchtide.session import start_session
from searchtide.sources.landed import read_table
from searchtide.sources.landing import Landing
from searchtide.sources.layers import write_new_parquet

STREAMS = {
    "silver-history": streaming.SilverHistory,
    "gold-snapshot": streaming.GoldSnapshot,
    "fetch-checks": streaming.FetchChecks,
    "top-keyword-counts": streaming.TopKeywordCounts,
    "new-related-queries": streaming.NewRelatedQueries,
    "unanswered-fetches": streaming.UnansweredFetches,
    "rate-limit-episodes": streaming.RateLimitEpisodes,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    args.keywords = Keywords(args.keywords) if args.keywords else MARKETING
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searchtide").setLevel(logging.INFO)
    if args.run is _list:
        return _list()
    return args.run(spark or start_session(), args) or 0


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh raw, silver and gold from the landed responses."""
    reports = refresh(
        _open_lake(spark, args),
        args.landing,
        run_id=args.run_id,
        related=args.related,
        retry_wait=args.retry_wait,
        mode=args.top_keyword,
        keep_versions=args.keep,
    )
    print(json.dumps(reports, indent=2))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Save the newest responses as the raw layer, and show the first rows of what was saved."""
    _write_or_show(ingest_with_samples(_open_lake(spark, args), args.landing), args.out)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish as gold only the scopes whose newest response passes every check."""
    gold = AuditedGoldTable(spark, args.gold, args.held, args.keywords)
    if args.seed and gold.is_new():
        gold.start_from(read_table(spark, args.seed, "raw_trends", args.keywords))
    _write_or_show(
        gold.publish(Landing(spark, args.landing, args.keywords).read("interest")),
        args.out,
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move superseded fetches from the landing into a monthly archive."""
    landing = Landing(spark, args.landing, args.keywords)
    if args.add:
        landing.add_from(args.add)
    elif not any(table.versions() for table in landing.tables.values()):
        raise SystemExit(
            f"nothing was added to {args.landing}; name a data folder with --add"
        )
    print(
        json.dumps(
            {"expirable": FetchArchive(landing, args.archive).take_superseded()},
            indent=2,
        )
    )


def _audit(spark: SparkSession, args: Namespace) -> int:
    """Run the standard quality checks on a lake or on a plain trends CSV file."""
    if args.trends_csv:
        results = CsvFilePairs(spark, args.trends_csv, keywords=args.keywords).checks
        by = FILE_KEYS
    else:
        results = materialize(audit_lake(_open_lake(spark, args)), "audit")
        by = SCOPE_KEYS
    if args.out:
        write_new_parquet(results, f"{args.out}/checks")
        write_new_parquet(quality_score(results, by), f"{args.out}/scorecard")
    failures = describe_failures(results)
    print("\n".join(failures) or "all checks passed")
    return 1 if failures and args.strict else 0


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's six datasets from a lake's raw layer or a plain pair of CSV files."""
    shown = {"start": args.start, "end": args.end, "selected": args.chart}
    if args.trends_csv:
        pairs = CsvFilePairs(spark, args.trends_csv, args.related_csv, args.keywords)
        summary = pairs.write_report(args.out, **shown)
    else:
        raw = _read_raw_trends(spark, args)
        related = _open_lake(spark, args).raw_related()
        keywords = args.keywords
        summary = write_trend_report(
            raw, related, keywords.labels, args.out, keywords=keywords, **shown
        )
    summary.show(truncate=False)


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Write two-week forecasts for a lake's raw trends, and their test on the latest two weeks."""
    write = write_forecast_ranges if args.ranges else write_forecasts
    write(_read_raw_trends(spark, args), args.out, args.keywords)


def _segments(spark: SparkSession, args: Namespace) -> None:
    """Write the market segments of a lake's scopes."""
    write_segments(_read_raw_trends(spark, args), args.out, args.keywords)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the raw rows of a lake that break a rule."""
    quarantine_bad_rows(_read_raw_trends(spark, args), args.out, args.keywords)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Merge landed responses into the lasting history."""
    history = ScoreHistory(spark, args.table, args.keywords)
    if args.seed and history.table.is_new():
        history.start_from(read_table(spark, args.seed, "raw_trends", args.keywords))
    history.upsert(Landing(spark, args.landing, args.keywords).read("interest"))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Parse a folder of hand-made files into Parquet, listing those that cannot be read."""
    files = FileImport(
        spark, args.folder, f"{args.out}/rejected", args.keywords, args.scope_id
    )
    if args.kind == "silver":
        files.silver(f"{args.out}/rows")
        return
    parse = {
        "trends-csv": files.trend_rows,
        "related-csv": files.related_rows,
        "interest-json": files.interest_bodies,
        "related-json": lambda: files.related_bodies(args.keywords.labels),
    }[args.kind]
    write_new_parquet(parse(), f"{args.out}/rows")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.job](
        spark,
        args.landing,
        args.root,
        keywords=args.keywords,
        files_per_batch=args.files_per_batch,
    )
    job.start(args.every).awaitTermination()
    _write_or_show(job.read(), args.out)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(get_catalog()[args.name](spark, args.data), args.out)


def _list() -> int:
    """List the ready-made queries."""
    for name, query in sorted(get_catalog().items()):
        print(f"{name:28}{inspect.getdoc(query)}")
    return 0


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark,
        args.lake,
        keywords=args.keywords,
        gold_format=args.gold_format,
        seed_dir=args.seed,
    )


def _read_raw_trends(spark: SparkSession, args: Namespace) -> DataFrame:
    lake = _open_lake(spark, args)
    if not (args.seed or lake.trends_folder.versions()):
        raise SystemExit(f"{args.lake} has no raw layer yet; refresh it first")
    return lake.raw_trends().drop("replaced")


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        write_new_parquet(result, out)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchtide", description=__doc__)
    parser.set_defaults(keywords=None)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> Callable[..., object]:
        name, text = run.__name__.lstrip("_"), run.__doc__
        sub = commands.add_parser(name, help=text, description=text, parents=shared)
        sub.set_defaults(run=run)
        return sub.add_argument

    shared = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    keywords, landing, lake, lake_or_files, result = shared
    keywords.add_argument(
        "--keywords", nargs="+", help="labels of the score columns, in order"
    )
    landing.add_argument(
        "--landing", required=True, help="data folder that responses land in"
    )
    lake.add_argument("--lake", required=True, help="root folder of the layers")
    either = lake_or_files.add_mutually_exclusive_group(required=True)
    either.add_argument("--lake", help="root folder of the layers")
    either.add_argument("--trends-csv", help="a plain trends file, instead of a lake")
    lake_or_files.add_argument(
        "--related-csv", help="the related-queries file that goes with it"
    )
    for each in (lake, lake_or_files):
        each.add_argument(
            "--seed", help="data folder whose raw tables a new lake starts from"
        )
        each.add_argument(
            "--gold-format", default="parquet", help="such as parquet, orc or delta"
        )
    result.add_argument(
        "--out", help="new Parquet folder for the result; else its start is shown"
    )

    option = command(_refresh, keywords, landing, lake)
    option("--run-id", help="give the id of a stopped run to resume it")
    option(
        "--retry-wait",
        type=float,
        default=RETRY_WAIT_SECONDS,
        help="seconds before a retry",
    )
    option("--top-keyword", choices=["adjacent", "argmax"], default="adjacent")
    option(
        "--no-related",
        dest="related",
        action="store_false",
        help="skip related queries",
    )
    option(
        "--keep",
        type=int,
        default=2,
        help="versions of a table not to report as expirable",
    )

    command(_ingest, keywords, landing, lake, result)

    option = command(_publish, keywords, landing, result)
    option("--gold", required=True, help="folder of the gold table")
    option(
        "--held", required=True, help="folder for the held rows and their failed checks"
    )
    option("--seed", help="data folder whose raw trends a new gold table starts from")

    option = command(_archive, keywords, landing)
    option("--archive", required=True, help="folder of the archive")
    option(
        "--add", help="data folder whose responses are first copied into the landing"
    )

    option = command(_audit, keywords, lake_or_files)
    option("--out", help="new folder for the tables checks and scorecard")
    option("--strict", action="store_true", help="exit with 1 if a check fails")

    option = command(_report, keywords, lake_or_files)
    option("--out", required=True, help="new folder for the datasets")
    option("--start", help="first date, as yyyy-MM-dd")
    option("--end", help="last date, as yyyy-MM-dd")
    option("--chart", nargs="*", help="keywords of the series; all by default")

    option = command(_forecast, keywords, lake)
    option("--out", required=True, help="new folder for the tables ahead and backtest")
    option(
        "--ranges",
        action="store_true",
        help="add ranges, and the table quality on them",
    )

    option = command(_segments, keywords, lake)
    option("--out", required=True, help="new folder for the tables segments and scopes")

    option = command(_quarantine, keywords, lake)
    option(
        "--out", required=True, help="folder of the quarantine table, which is replaced"
    )

    option = command(_history, keywords, landing)
    option("--table", required=True, help="folder of the history")
    option("--seed", help="data folder whose raw trends a new history starts from")

    option = command(_load, keywords)
    kinds = ["trends-csv", "related-csv", "interest-json", "related-json", "silver"]
    option(
        "kind", choices=kinds, help="what the files hold; silver also cleans trends CSV"
    )
    option(
        "--folder", required=True, help="the files, flat or in folders like scope_id=7"
    )
    option(
        "--scope-id", type=int, default=0, help="scope of the files in a flat folder"
    )
    option("--out", required=True, help="new folder for the tables rows and rejected")

    option = command(_stream, keywords, landing, result)
    option("job", choices=STREAMS)
    option("--root", required=True, help="folder of the job's tables and checkpoint")
    option("--every", help="keep running at this interval, such as '5 minutes'")
    option("--files-per-batch", type=int, help="most landed files to take in at once")

    option = command(_query, result)
    option(
        "name",
        choices=get_catalog(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    option("--data", required=True, help="data folder to read")

    command(_list)
    return parser
