import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from searchtide.llm import queries
from searchtide.llm.tokenizer import Tokenizer, encode_documents
from searchtide.llm.viterbi import StreamingViterbi
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text, stored_rows
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def bpe_model(tokenizer_dir):
    return Path(tokenizer_dir, queries.SENTENCEPIECE_MODEL_FILE).read_bytes()


def make_synthetic_model(kind):
    """Build a small serialized model with random scores, cross-word pieces and no byte fallback."""
    rng = random.Random(0)
    model = model_format.ModelProto()
    model.trainer_spec.model_type = kind
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    multi_char_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(150)
    }
    for piece in sorted({*"abc▁", *multi_char_pieces}):
        model.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    return model.SerializeToString()


def assert_encoding_matches_library(spark, model, docs):
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = Tokenizer(model)
    expected = []
    for doc_id, text in docs:
        ids = reference.encode(text or "")
        decoded = reference.decode(ids) if ids else ""
        expected.append(
            (doc_id, tuple(ids), len(ids), decoded == (text or ""), decoded)
        )
    result = encode_documents(make_docs_df(spark, docs), tokenizer)
    actual = rows_of(result.withColumn("decoded", tokenizer.decode("ids")))
    assert_same_rows(
        [(doc_id, tuple(ids), *rest) for doc_id, ids, *rest in actual], expected
    )


def test_query_matches_sentencepiece_ids_and_round_trips(spark, sample_dir, bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    texts = dict(stored_rows(sample_dir, "documents", "doc_id", "text"))
    rows = rows_of(queries.piece_ids(spark, sample_dir))
    assert len(rows) == len(texts)
    assert all(
        ids == reference.encode(texts[i]) and round_trip
        for i, ids, _, round_trip in rows
    )


def test_edge_case_rows(spark, bpe_model):
    rng = random.Random(0)
    alphabet = "ab  e\n\t.-=_0é日本ж😀\U0010ffff�<s>"
    docs = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(60)))) for i in range(500)
    ]
    edge_case_texts = [
        "a" * 3001,
        " " * 777 + "x",
        "-" * 500,
        "abcde" * 300,
        "a▁b",
        "<unk></s><0x41>",
    ]
    docs += [
        *enumerate(
            [
                *edge_case_texts,
                generate_text(rng, 150_000),
                Path(os.__file__).read_text(),
            ],
            500,
        )
    ]
    assert_encoding_matches_library(spark, bpe_model, docs + EDGE_CASE_DOCS)


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_synthetic_models_match_sentencepiece(spark, kind):
    rng = random.Random(1)
    docs = [(i, "".join(rng.choices("aaabbcc  xé", k=i))) for i in range(200)]
    assert_encoding_matches_library(
        spark, make_synthetic_model(kind), [*docs, (200, "a" * 999)]
    )


def test_very_long_words_without_whitespace(spark, bpe_model):
    dna_sequence = "".join(random.Random(2).choices("ACGT", k=300_000))
    words = ["a" * 1_000_003, "b" + "ab" * 200_000, "=" * 100_001, dna_sequence]
    assert_encoding_matches_library(spark, bpe_model, [*enumerate(words)])


@pytest.mark.parametrize("merges", [False, True])
def test_identical_texts_in_a_batch_get_identical_segmentations(merges):
    rng = random.Random(3)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(80)}
    viterbi = StreamingViterbi(
        {piece: -rng.randint(1, 6) for piece in sorted(pieces)}, merges
    )
    for _ in range(20):
        chars = [*map(ord, rng.choices("aaaabbbccx", k=300))]
        copies = 100
        segmentation = np.zeros(copies * len(chars), int)
        bounds = np.arange(copies + 1) * len(chars)
        for pieces, positions in viterbi.segment(np.tile(chars, copies), bounds):
            segmentation[positions] = pieces
        assert len(np.unique(segmentation.reshape(copies, -1), axis=0)) == 1


@pytest.mark.parametrize("copies", [1, 100])
def test_streaming_viterbi_commits_pieces_incrementally(copies):
    viterbi = StreamingViterbi({"a": -2, "b": -2, "ab": -1, "abb": -9}, merges=False)
    chars = np.array([*map(ord, "ab" * 5000 * copies)])
    bounds = np.arange(copies + 1) * 10_000
    commits = viterbi.segment(chars, bounds)
    pieces, positions = next(
        commit for commit in commits if commit[1].max() >= bounds[-2]
    )
    assert viterbi.prefixes[pieces[0]] == "ab" and positions.max() < bounds[-2] + 64


def test_decodes_edge_case_ids(spark, bpe_model):
    cases = [
        (None, None),
        ([], ""),
        ([1, 2], ""),
        ([258], "�"),
        ([68, None, -5], "A ⁇  ⁇ "),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(
        1
    )
    for expected, decoded in cases_df.select(
        "expected", Tokenizer(bpe_model).decode("ids")
    ).collect():
        assert decoded == expected


def test_empty_table_and_unsupported_model(spark):
    assert (
        encode_documents(
            make_docs_df(spark, []), Tokenizer(make_synthetic_model("BPE"))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="unigram and BPE"):
        Tokenizer(make_synthetic_model("WORD"))
