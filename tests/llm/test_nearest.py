import math

import numpy as np
import pytest

from searchtide.llm import queries
from searchtide.llm.hnsw import HnswGraph
from searchtide.llm.nearest import build_index, recall, search_brute_force, search_index
from tests.llm.support import stored_rows
from tests.support import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def compute_recall(approx, exact):
    return len({(r[0], r[2]) for r in approx} & {(r[0], r[2]) for r in exact}) / len(
        exact
    )


def test_query_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = dict(stored_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    exact = list(brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20))
    approx = rows_of(queries.nearest_neighbours(spark, sample_dir))
    assert len(approx) == len(exact) and compute_recall(approx, exact) >= 0.9
    assert sorted(approx) == sorted(approx, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in approx:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_recall_in_large_shards_with_duplicates_clusters_and_unequal_norms(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.3, (4500, 1))
    matrix[:1500] = matrix[0]
    matrix[1500:2200] = matrix[1500] + rng.normal(scale=0.02, size=(700, 32))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    build_index(vectors_df, shard_rows=2500, min_shards=1).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert sorted(
        i for row in index_df.select("vec_ids").collect() for i in row[0]
    ) == list(vectors)

    expected = list(brute_force_knn(vectors, range(0, 4500, 20), 20))
    exact_df = search_brute_force(index_df, queries_df)
    approx_df = search_index(index_df, queries_df, block_rows=100)
    assert_same_rows(exact_df, expected)
    assert (
        recall(approx_df, exact_df)
        >= compute_recall(rows_of(approx_df), expected)
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        4: [-1e30, 2.0],
        5: [2.0, 0.0],
    }
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (5, [2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' shard", "'x' score"
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df),
        brute_force_knn(valid, valid, 20),
    )


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []


def test_hnsw_graph_has_valid_layers_and_round_trips_through_flat_format():
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    graph = HnswGraph.build(vectors, 8, 32)
    assert [layer.shape for layer in graph.layers] == [(600, 16), (75, 8), (9, 8)]
    restored = HnswGraph.from_flat(vectors, 8, graph.flat()[0])
    assert all(map(np.array_equal, graph.layers, restored.layers))
    for adjacency in graph.layers:
        for node, row in enumerate(adjacency.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                neighbours
                and len(set(neighbours) - {node}) == len(neighbours)
                and max(neighbours) < len(adjacency)
            )
