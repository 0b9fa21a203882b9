"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Null or duplicate ids, null or empty texts and empty tables are handled
as documented by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.llm import decontamination, line_dedup, quality, simhash
from searchtide.llm.corpus import read_table
from searchtide.llm.queries import fit_default_quality_model, load_default_tokenizer
from searchtide.llm.tokenizer import encode_documents
from searchtide.scratch import discard, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects."""
    model = fit_default_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_quality(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. A document may be left empty."""
    return line_dedup.delete_line_runs(docs, line_dedup.find_repeated_line_runs(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a leftover part of one.

    Line deduplication may have split an item, so the original ``documents`` are searched as well.
    """
    originals, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    leaks = decontamination.find_remaining_leaks(docs, originals, benchmark)
    return decontamination.drop_contaminated(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, and check that they decode to its text."""
    return encode_documents(docs, load_default_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is written as Parquet to the shared checkpoint directory and read back by the next
    stage, so losing an executor never causes a completed stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), name)
        discard(docs)
        docs = result
    return docs
