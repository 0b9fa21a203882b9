import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm import queries
from searchtide.llm.bwt import compute_bounded_lcp, sort_rotations
from searchtide.llm.substring_dedup import (
    delete_spans,
    with_span_removal_columns,
    repeated_spans,
)
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text, stored_rows
from tests.support import assert_same_rows


def brute_force_substring_dedup(docs, length):
    """Yield each document's ID, maximal removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield doc_id, tuple(zip(bounds[::2], bounds[1::2])), bytes(
            itertools.compress(text, ~removed)
        )


def run_substring_dedup(spark, rows, *options):
    docs_df = make_docs_df(spark, rows)
    result = with_span_removal_columns(
        docs_df, repeated_spans(docs_df, *options)
    ).collect()
    return [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40), st.integers(1, 25)
)
def test_bounded_lcp_matches_naive_rotation_comparison(values, limit):
    data = np.array(values, np.uint8)
    order = sort_rotations(data, limit)
    prefixes = [(bytes(values) * (limit + 1))[start : start + limit] for start in order]
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)),
    ]
    assert prefixes == sorted(prefixes)
    assert compute_bounded_lcp(data[order - 1], limit).tolist() == expected


def test_query_matches_brute_force(spark, small_dir):
    expected = []
    docs = stored_rows(small_dir, "documents", "doc_id", "text")
    for doc_id, spans, remaining in brute_force_substring_dedup(docs, 400):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, num_removed + len(remaining), num_removed, len(spans), digest)
        )
    assert_same_rows(queries.repeated_substrings(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(1, 1000), (14, 1 << 19), (40, 300)]
)
def test_dense_repeats_and_skewed_anchors(spark, length, anchor_bytes):
    rng = random.Random(length)
    boilerplate = generate_text(rng, 6)

    def make_noise():
        return "".join(rng.choices("aé", k=rng.randrange(40)))

    rows = [
        (i, make_noise() + boilerplate * (i % 3) + make_noise()) for i in range(150)
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows, length, anchor_bytes),
        brute_force_substring_dedup(rows, length),
    )


def test_edge_case_rows_and_min_length_boundaries(spark):
    rng = random.Random(0)
    a, b, c, d, filler = (
        generate_text(rng, size) for size in (100, 100, 100, 100, 30_000)
    )
    rows = [
        *[(1, a[:400]), (2, f"<{a[:400]}>"), (3, b[:399]), (4, f"<{b[:399]}>")],
        *[(5, "x" * 400), (6, "y" * 401), (7, "z" * 600_000), (8, "abc" * 134 + "a")],
        *[(9, c[:250]), (10, c[250:]), (11, c)],
        *[
            (None, d),
            (None, d),
            (12, f"{filler}{filler[65_300:66_000]}"),
            (12, "same id"),
        ],
        *EDGE_CASE_DOCS,
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows), brute_force_substring_dedup(rows, 400)
    )


def test_empty_table(spark):
    assert run_substring_dedup(spark, []) == []


def test_delete_spans_respects_utf8_character_boundaries(spark):
    # The repeated span includes the last byte of é and ũ, and the first two bytes of 日 and 旧.
    rows = [(1, "aé a shared passage 日b", 0), (2, "cũ a shared passage 旧d", 0)]
    unchanged_rows = [(3, "é日", 7), (4, None, None), (None, "", 0)]
    docs_df = spark.createDataFrame(
        rows + unchanged_rows, "doc_id bigint, text string, n_chars int"
    )
    result = delete_spans(docs_df, repeated_spans(docs_df.coalesce(1), 12))
    assert result.dtypes == docs_df.dtypes
    assert_same_rows(result, [(1, "ab", 2), (2, "cd", 2), *unchanged_rows])
