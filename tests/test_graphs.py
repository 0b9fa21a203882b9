"""Test connected components, set similarity and centrality against brute-force references."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from searchtide.analytics import centrality
from searchtide.analytics.topics import TOPIC_LINK_THRESHOLD
from searchtide.operators import similar_sets
from searchtide.operators.components import connected_components
from searchtide.operators.similar_sets import SimilarityThreshold, cluster_similar_sets
from searchtide.queries import related
from tests.support import assert_same_rows, rows_of, fetch_sql_rows


def reference_connected_components(edges):
    """Return (node, root) for each non-root node, where root is its component's minimum ID."""
    components = {}
    for a, b in edges:
        first = components.setdefault(a, {a})
        second = components.setdefault(b, {b})
        if first is not second:
            smaller, larger = sorted((first, second), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def make_sets_df(spark, sets):
    rows = [
        (set_id, len(tokens), token)
        for set_id, tokens in enumerate(sets)
        for token in tokens
    ]
    return spark.createDataFrame(rows, "set_id bigint, size bigint, token bigint")


def test_components_handle_long_chain_hub_and_cycles(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges += [(900, leaf) for leaf in range(800, 1000)] + [
        (2000, 2000),
        (3000, 3001),
        (3001, 3000),
    ]
    rng.shuffle(edges)
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(actual, reference_connected_components(edges))


def test_components_converge_with_single_row_chunks(spark):
    edges = list(pairwise(random.Random(2).sample(range(40), 40)))
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), chunk_rows=1
    )
    assert_same_rows(actual, reference_connected_components(edges))


@pytest.mark.parametrize(
    "similarity", [TOPIC_LINK_THRESHOLD, SimilarityThreshold(Fraction(2, 5))]
)
def test_groups_are_what_all_similar_pairs_connect(spark, similarity):
    """Clusters match the connected components of a brute-force all-pairs similarity graph."""
    rng = random.Random(3)
    weights = [1 / (token + 4) for token in range(500)]
    sizes = [1, 2, 3, 5, 14]
    sets = [
        set(rng.choices(range(500), weights, k=rng.choice(sizes))) for _ in range(260)
    ]
    sets += [
        set(rng.sample(sorted(tokens), len(tokens) // 3 + 1)) for tokens in sets[:60]
    ]
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(similarity.min_shared, similarity.threshold * len(x | y))
    ]
    expected = reference_connected_components(similar_pairs)
    assert len({root for _, root in expected}) > 10
    assert_same_rows(
        cluster_similar_sets(make_sets_df(spark, sets), similarity), expected
    )


def test_candidate_and_edge_counts_scale_linearly_with_skewed_tokens(
    spark, monkeypatch
):
    original_links, counts = similar_sets._links, []

    def links_spy(candidates, *args):
        edges = original_links(candidates, *args)
        counts[-1] += [candidates.count(), edges.count()]
        return edges

    monkeypatch.setattr(similar_sets, "_links", links_spy)
    for n in (1000, 2000, 4000):
        rng = random.Random(n)
        sets = [{-1, -2, *rng.sample(range(n // 70), 2)} for _ in range(n)]
        counts.append(np.zeros(2))
        clusters = cluster_similar_sets(make_sets_df(spark, sets), TOPIC_LINK_THRESHOLD)
        assert_same_rows(clusters, [(node, 0) for node in range(1, n)])
        assert (counts[-1] <= 4 * n).all()
    assert all((larger <= 2.2 * smaller).all() for smaller, larger in pairwise(counts))


def test_centrality_matches_converged_power_iteration(spark, data_dir, monkeypatch):
    monkeypatch.setattr(centrality, "_EDGES_PER_PART", 20)
    sql = """SELECT scope_id, query, max(value) FROM raw_related
        WHERE query IS NOT NULL AND value > 0 GROUP BY ALL"""
    edges = fetch_sql_rows(data_dir, sql)
    index = {
        node: i
        for i, node in enumerate({vertex for edge in edges for vertex in edge[:2]})
    }
    symmetric_edges = edges + [(query, scope, weight) for scope, query, weight in edges]
    source, target = (
        np.array([index[edge[i]] for edge in symmetric_edges], int) for i in (0, 1)
    )
    weight = np.array([edge[2] for edge in symmetric_edges], float)
    transition_prob = weight / np.bincount(source, weight)[source]
    rank = np.ones(len(index))
    for _ in range(300):
        rank = 0.15 + 0.85 * np.bincount(target, rank[source] * transition_prob)

    rows = rows_of(related.related_query_centrality(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted({edge[1] for edge in edges})
    degree = np.bincount(source)
    for query, scope_count, actual_rank in rows:
        assert scope_count == degree[index[query]]
        assert actual_rank == pytest.approx(rank[index[query]], rel=1e-3)


@pytest.mark.parametrize("small_crowd", [2, 8])
def test_clusters_are_independent_of_token_frequency_cutoff(
    spark, monkeypatch, small_crowd
):
    monkeypatch.setattr(similar_sets, "_SMALL_CROWD", small_crowd)
    test_groups_are_what_all_similar_pairs_connect(spark, TOPIC_LINK_THRESHOLD)


def test_large_sets_sharing_rare_tokens_avoid_pairwise_lookups(spark, monkeypatch):
    original_links = similar_sets._links
    lookup_counts = []

    def links_spy(candidates, sets, similarity):
        lookup_counts.append(candidates.select("a.set_id").join(sets, "set_id").count())
        return original_links(candidates, sets, similarity)

    monkeypatch.setattr(similar_sets, "_links", links_spy)
    rng = random.Random(4)
    posting_lists = [rng.sample(range(60), 6) for _ in range(3000)]
    sets = [
        {token for token, ids in enumerate(posting_lists) if n in ids}
        for n in range(60)
    ]
    clusters = cluster_similar_sets(
        make_sets_df(spark, [*sets, sets[7]]), TOPIC_LINK_THRESHOLD
    )
    assert_same_rows(clusters, [(60, 7)])
    assert sum(lookup_counts) <= sum(map(len, sets))
