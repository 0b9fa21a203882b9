"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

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
from searchtide.llm.corpus import read_table, total_span_length
from searchtide.llm.license_templates import standard_templates
from searchtide.llm.tokenizer import Tokenizer, encode_documents

QUALITY_NUM_FOLDS = 5
LANGUAGE_MODEL_NUM_FOLDS = 10
QUERY_ID_MODULUS = 20
NUM_SHARDS = 16
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def fit_default_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    return quality.fit_quality_model(docs, labels.filter(~held_out(QUALITY_NUM_FOLDS)))


def load_default_tokenizer(model_dir: str | None = None) -> Tokenizer:
    """The usual SentencePiece model, from ``folder`` or else from ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_default_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(QUALITY_NUM_FOLDS).alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest.search_index(nearest.build_index(vectors), queries)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    assigned = sharding.assign_shards(
        manifest, NUM_SHARDS, size=col("size"), group=col("digest")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and report the runs removed per document."""
    docs = read_table(spark, data_dir, "documents")
    result = line_dedup.delete_line_runs(
        docs, line_dedup.find_repeated_line_runs(docs), "removed_runs"
    )
    return result.withColumn("n_removed_lines", total_span_length(col("removed_runs")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(
        docs, licenses.find_license_notices(docs, standard_templates(spark))
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_default_tokenizer()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item in any order, or 8 consecutive tokens."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 400-byte substrings that also occur elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.with_span_removal_columns(
        docs, substring_dedup.repeated_spans(docs)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram model."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_NUM_FOLDS)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
