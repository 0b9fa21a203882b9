import itertools
import random

import numpy as np
import pytest
import xxhash

from searchtide.llm import queries
from searchtide.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_docs_df,
    tokenize_words,
    generate_text,
    stored_rows,
)
from tests.support import assert_same_rows, rows_of


def reference_simhash(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def brute_force_simhash_clusters(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = [value for _, value in doc_fingerprints]
    roots = find_component_roots(fingerprints, find_near_pairs(fingerprints, 2))
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            i
            for i, other in doc_fingerprints
            if roots[other] == roots[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_simhash_clusters(
        stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("distance", [2, 3])
def test_spanning_edges_preserve_components_in_skewed_buckets_and_chains(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    centre = chain = rng.getrandbits(64)
    for _ in range(400):
        fingerprints.add(
            centre ^ sum(1 << 2 * b for b in rng.sample(range(24), rng.randint(2, 6)))
        )
        chain ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints.add(chain)
    fingerprints = [value - (1 << 63) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(find_spanning_edges(fingerprints_df, distance, cell_rows=24))
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 120_000)
    rows = [
        *EDGE_CASE_DOCS,
        (1, long_text),
        (2, long_text.upper() + " more"),
        (3, "Two\n\twords "),
    ]
    docs_df = make_docs_df(spark, rows)
    actual = rows_of(
        near_duplicate_groups(docs_df).select("doc_id", "fingerprint", "component_id")
    )
    assert_same_rows(
        [
            (i, fingerprint % (1 << 64), component_id)
            for i, fingerprint, component_id in actual
        ],
        brute_force_simhash_clusters(rows),
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {
        row
        for row in rows
        if row[0] not in (2, 9002, 9003, 9005) and row != (None, None)
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []
