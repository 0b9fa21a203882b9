"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "text_key position rank start end score predicted fingerprint component_id size shard slot "
    "group row count rows symbol seed item kept removed ids license words source a.b"
).split()

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "One"),
    (9005, "two WORDS"),
    (9006, "Ünï İstanbul ẞ 日本語のテキスト 😀 a b\x00c\x1fd\x85e\n\nlast line\n"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
    (9008, "one id"),
    (9008, "with two different texts"),
    (None, "a text that has no id"),
    (None, None),
    (-(1 << 63), "the least id there is"),
]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions.

    If ``clashing`` is true, add extra columns to check that operators handle name collisions.
    """
    ids, texts = [*zip(*docs)] or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).coalesce(3)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
