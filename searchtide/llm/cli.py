"""Corpus jobs from the command line. Each reads Parquet tables and writes one new folder.

Jobs that filter or shorten documents keep their columns, so one's output is the next one's input.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from searchtide.llm import (
    decontamination,
    language_model,
    licenses,
    line_dedup,
    nearest,
    quality,
    sharding,
    simhash,
    substring_dedup,
)
from searchtide.llm.license_templates import standard_templates
from searchtide.llm.tokenizer import Tokenizer, encode_documents
from searchtide.session import start_session

_TABLE_DESCRIPTIONS = {
    "docs": "documents, with doc_id and text",
    "labels": "doc_id and a label of 0 or 1",
    "benchmark": "test items, with item_id and text",
    "encoded": "doc_id and ids, as encode writes them",
    "vectors": "vec_id and embedding",
    "index": "the graphs that build-index wrote",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. A result that exists already is never replaced."""
    args = _build_parser().parse_args(argv)
    spark = spark or start_session()
    for table in _TABLE_DESCRIPTIONS.keys() & vars(args).keys():
        setattr(args, table, spark.read.parquet(getattr(args, table)))
    if (result := args.run(spark, args)) is not None:
        result.write.parquet(args.out)


def _train_quality(spark: SparkSession, args: Namespace) -> None:
    """Learn a quality classifier from labelled documents."""
    model = quality.fit_quality_model(args.docs, args.labels, args.label)
    quality.save_quality_model(spark, model, args.out)


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that a classifier accepts."""
    apply = quality.score_quality if args.scores else quality.keep_quality
    return apply(
        args.docs, quality.load_quality_model(spark, args.model), args.threshold
    )


def _dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the later copies of repeated runs of lines."""
    runs = line_dedup.find_repeated_line_runs(args.docs, args.min_lines, args.min_chars)
    return line_dedup.delete_line_runs(args.docs, runs)


def _dedup_near(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        args.docs, args.shingle_words, args.max_distance
    )


def _dedup_substrings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete every copy of long repeated strings."""
    spans = substring_dedup.repeated_spans(args.docs, args.min_length)
    return substring_dedup.delete_spans(args.docs, spans)


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(
        args.docs, args.benchmark, args.min_match, args.min_coverage, args.long_match
    )
    apply = (
        decontamination.flag_contaminated
        if args.flags
        else decontamination.drop_contaminated
    )
    return apply(args.docs, leaks)


def _scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each document's license notices."""
    templates = (
        spark.read.parquet(args.templates)
        if args.templates
        else standard_templates(spark)
    )
    return licenses.scan_licenses(
        args.docs, licenses.find_license_notices(args.docs, templates)
    )


def _train_language_model(spark: SparkSession, args: Namespace) -> None:
    """Train a hidden Markov language model."""
    model = language_model.train_language_model(
        args.docs, states=args.states, iterations=args.iterations
    )
    language_model.save_language_model(spark, model, args.out)


def _score_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give each document its log10 probability under a language model."""
    model = language_model.load_language_model(spark, args.model)
    return language_model.score_texts(args.docs, model)


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode documents to SentencePiece ids."""
    return encode_documents(args.docs, Tokenizer.load(args.model))


def _decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode SentencePiece ids to documents."""
    return args.encoded.select(
        "doc_id", Tokenizer.load(args.model).decode("ids").alias("text")
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write documents as shards of nearly equal bytes, with a manifest of their files."""
    size = sharding.text_size()
    group = sharding.text_digest()
    placed = sharding.assign_shards(args.docs, args.shards, size=size, group=group)
    sharding.write_shards(placed, args.out)


def _build_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index vectors in sharded small-world graphs."""
    return nearest.build_index(args.vectors)


def _search_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the indexed vectors with the largest inner product for each given one."""
    return nearest.search_index(args.index, args.vectors, args.neighbours)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchtide.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Callable, *tables: str) -> Callable[..., object]:
        name = run.__name__.lstrip("_").replace("_", "-")
        text = run.__doc__
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(run=run)
        for table in tables:
            sub.add_argument(
                f"--{table}",
                required=True,
                help=f"table of {_TABLE_DESCRIPTIONS[table]}",
            )
        sub.add_argument("--out", required=True, help="new folder for the result")
        return sub.add_argument

    def number(default: float, text: str) -> dict[str, object]:
        return {
            "type": type(default),
            "default": default,
            "help": f"{text}; {default} by default",
        }

    option = command(_train_quality, "docs", "labels")
    option("--label", default="quality", help="the column of the labels to learn")

    option = command(_filter_quality, "docs")
    option("--model", required=True, help="folder that train-quality wrote")
    option("--threshold", **number(quality.THRESHOLD, "least score to accept"))
    option(
        "--scores",
        action="store_true",
        help="keep all rows, and add score and predicted",
    )

    option = command(_dedup_lines, "docs")
    option("--min-lines", **number(line_dedup.MIN_LINES, "least lines of a run"))
    option(
        "--min-chars",
        type=int,
        help="least characters of a run; by default any non-blank run",
    )

    option = command(_dedup_near, "docs")
    option("--shingle-words", **number(simhash.SHINGLE_WORDS, "words in a shingle"))
    option(
        "--max-distance",
        **number(simhash.MAX_DISTANCE, "most differing bits of a link"),
    )

    option = command(_dedup_substrings, "docs")
    option(
        "--min-length", **number(substring_dedup.MIN_LENGTH, "least bytes of a repeat")
    )

    option = command(_decontaminate, "docs", "benchmark")
    option("--min-match", **number(decontamination.MIN_MATCH, "least tokens of a tile"))
    option(
        "--min-coverage",
        **number(decontamination.MIN_COVERAGE, "least share of an item"),
    )
    option(
        "--long-match",
        **number(decontamination.LONG_MATCH_TOKENS, "tokens in a row that always leak"),
    )
    option("--flags", action="store_true", help="report on every document instead")

    option = command(_scan_licenses, "docs")
    option(
        "--templates", help="table of license and text, instead of the standard notices"
    )

    option = command(_train_language_model, "docs")
    option("--states", **number(language_model.STATES, "hidden states"))
    option("--iterations", **number(language_model.ITERATIONS, "passes of Baum-Welch"))

    option = command(_score_texts, "docs")
    option("--model", required=True, help="folder that train-language-model wrote")

    for option in command(_encode, "docs"), command(_decode, "encoded"):
        option(
            "--model", required=True, help="SentencePiece model file on this machine"
        )

    option = command(_shard, "docs")
    option("--shards", type=int, required=True, help="number of shards")

    command(_build_index, "vectors")
    option = command(_search_index, "index", "vectors")
    option("--neighbours", **number(20, "neighbours of each vector"))
    return parser
