import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm import queries
from searchtide.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from searchtide.llm.hashing import karp_rabin
from searchtide.llm.tiling import greedy_tiles
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text, stored_rows
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(item, text, min_match):
    item = [*item, "end"]
    text = [*text, "stop"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while item[i + length] == text[j + length]:
                    length += 1
                if length > best[2]:
                    best = (i, j, length)
        i, j, length = best
        if length < min_match:
            return tiles
        item[i : i + length], text[j : j + length] = ["end"] * length, ["stop"] * length
        tiles.append(best)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_matches_brute_force(item, text, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(item, text, min_match)


def test_greedy_tiles_returns_first_match_in_long_periodic_text():
    item = np.array([7] * 60 + [1, 2, 3, 4], np.uint64)
    text = np.full(400_000, 7, np.uint64)
    assert greedy_tiles(item, text, 4) == [(0, 0, 60)]


def test_greedy_tiles_ignores_hash_collisions():
    # The Thue-Morse sequence and its complement collide under every polynomial hash modulo 2**64.
    item = np.bitwise_count(np.arange(2048)).astype(np.uint64) % 2
    text = 1 - item
    assert karp_rabin(item, 2048) == karp_rabin(text, 2048)
    assert greedy_tiles(item, text, 4) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_find_leaks_matches_all_pairs_brute_force(spark):
    rng = random.Random(0)
    items = [
        (i, "which of the following " + generate_text(rng, 3 + i, 4)) for i in range(16)
    ]
    docs = [
        (i, generate_text(rng, i, 4) + " which of the following" * (i % 2))
        for i in range(60)
    ]
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = sorted(brute_force_tiles(item.split(), text.split(), 4))
            coverage = sum(tile[2] for tile in tiles) / len(item.split())
            is_leak = coverage >= 0.5 or any(tile[2] >= 8 for tile in tiles)
            expected += [(doc_id, item_id, coverage, tuple(tiles))] * is_leak
    assert 50 < len(expected) < 900
    actual = find_leaks(
        make_docs_df(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    actual = [
        (r.doc_id, r.item_id, r.coverage, tuple(map(tuple, r.tiles))) for r in actual
    ]
    assert_same_rows(actual, expected)


def test_long_match_is_a_leak_regardless_of_coverage(spark):
    words = [f"q{i}" for i in range(100)]
    # Passages shared by many documents contain the item's most frequent seed n-grams.
    passages = [(0, 100), *[(0, 8), (40, 13), (92, 8), (20, 7), (93, 7)] * 6]
    docs = [
        (i, f"so {' '.join(words[start : start + n])} then")
        for i, (start, n) in enumerate(passages)
    ]
    leaks = find_leaks(
        make_docs_df(spark, docs),
        spark.createDataFrame([(1, " ".join(words))], ITEM_SCHEMA),
    )
    expected = [(i, n / 100) for i, (_, n) in enumerate(passages) if n >= 8]
    assert_same_rows(leaks.select("doc_id", "coverage"), expected)


def test_query_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        i: normalize(text)
        for i, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts) and exact_match_ids
    assert exact_match_ids <= flagged_ids and len(flagged_ids) <= 1.25 * len(
        exact_match_ids
    )


def test_handles_reordered_passages_and_edge_case_rows(spark):
    rng = random.Random(1)
    parts = [generate_text(rng, 6) for _ in range(5)]
    filler = generate_text(rng, 120_000)
    contaminated = [
        (1, f" {generate_text(rng, 9)} ".join(reversed(parts))),
        (2, f"{filler} “{'”—“'.join(parts).upper()}”"),
        (3, "la " * 20_000),
        (5, " ".join(parts[:2] * 9)),
        *[(None, ", ".join(parts[:3]))] * 2,
    ]
    clean = [
        (4, filler),
        (6, " ".join(parts[1::2] * 9)),
        (1, "shares only an id"),
        *EDGE_CASE_DOCS,
    ]
    items = [
        *[(7, " ".join(parts))] * 2,
        (None, "la " * 12),
        (8, None),
        (9, ""),
        (10, "two words"),
    ]
    docs = make_docs_df(spark, contaminated + clean)
    leaks = find_leaks(
        docs, spark.createDataFrame(items, ITEM_SCHEMA).selectExpr("*", "1 seed")
    )
    flags = flag_contaminated(docs, leaks).select("doc_id", "contaminated", "n_items")
    assert_same_rows(
        flags,
        [(i, True, 1) for i, _ in contaminated] + [(i, False, 0) for i, _ in clean],
    )
    decontaminated = drop_contaminated(docs, leaks)
    assert decontaminated.dtypes == docs.dtypes
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)


def test_find_leaks_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert (
        find_leaks(
            make_docs_df(spark, []), spark.createDataFrame(rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_docs_df(spark, rows), spark.createDataFrame([], ITEM_SCHEMA)
        ).collect()
        == []
    )
