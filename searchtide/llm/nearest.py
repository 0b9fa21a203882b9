"""Approximate nearest neighbour search by inner product, using a sharded HNSW index.

Rows are hash-partitioned by id into shards of bounded size, so dense regions and duplicate
vectors cannot cause skew. Each shard's HNSW graph is stored as a regular table of flattened
adjacency lists. Each block of queries searches every shard, and Spark merges the results.

Vectors have a bigint ``vec_id`` and an array ``embedding``; other columns are ignored. Rows are
dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite element.
Duplicate ids are deduplicated by keeping the minimum vector. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from searchtide.llm.batches import to_list_array, sizes_to_offsets, ranges
from searchtide.llm.hnsw import SEARCH_BATCH_SIZE, HnswGraph
from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize

register_pickle_by_value(__name__)

_NUM_PROBES = 48
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's index rows, its vectors and the query vectors; returns each query's nearest nodes.
_ShardSearchFn = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    *,
    degree: int = 16,
    beam: int = 64,
    shard_rows: int = 50_000,
    min_shards: int = 12,
) -> DataFrame:
    """Build the index ``(shard, node, degree, vec_ids, embedding, neighbours)``, one row per node.

    Identical vectors within a shard share a node. The index can be saved and searched later.
    Each task holds one shard of up to about ``shard_rows`` vectors. Empty input produces an
    empty index.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most beam")

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_embedding_matrix(rows), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[inverse]
        vec_ids = rows["vec_id"].to_numpy()
        num_nodes, width = unique_vectors.shape
        return pa.table(
            {
                "shard": rows["shard"][:num_nodes],
                "node": np.arange(num_nodes, dtype=np.int32),
                "degree": np.full(num_nodes, degree, np.int32),
                "vec_ids": to_list_array(
                    vec_ids[np.lexsort((vec_ids, node_ids))],
                    sizes_to_offsets(np.bincount(node_ids)),
                ),
                "embedding": to_list_array(
                    unique_vectors.ravel(), np.arange(num_nodes + 1) * width
                ),
                "neighbours": to_list_array(
                    *HnswGraph.build(unique_vectors, degree, beam).flat()
                ),
            }
        )

    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    num_shards = max(min_shards, math.ceil(valid_vectors.count() / shard_rows))
    sharded = valid_vectors.withColumn(
        "shard", _hash_bucket(num_shards)
    ).repartitionById(num_shards, "shard")
    index = sharded.groupBy("shard").applyInArrow(
        build_shard,
        "shard int, node int, degree int, vec_ids array<bigint>, embedding array<double>, "
        "neighbours array<int>",
    )
    index = materialize(index, "index")
    discard(valid_vectors)
    return index


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    beam: int = 64,
    min_recall: float = 0.95,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    A query's own id is excluded. Scores are double-precision inner products of the original
    vectors, and ties are broken by the smaller id. Each task first compares a few probe queries
    with brute-force search, and doubles ``beam`` until they reach ``min_recall`` in its shard.
    Recall is measured on three times as many neighbours as a shard is expected to contribute.
    """
    recall_k = 1 + min(k, math.ceil(3 * k / _shard_count(index)))

    def search_graph(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        neighbours = pc.list_flatten(nodes["neighbours"]).to_numpy()
        graph = HnswGraph.from_flat(vectors, nodes["degree"][0].as_py(), neighbours)
        probes, beam_width = query_vectors[:_NUM_PROBES], max(beam, 2 * k)
        ground_truth = _scan(vectors, probes, recall_k)
        cutoffs = np.einsum("ij,ij->i", probes, vectors[ground_truth[:, -1]])[:, None]
        while beam_width < len(vectors):
            candidates = graph.search(probes, beam_width)[:, :recall_k]
            scores = np.einsum("ij,ikj->ik", probes, vectors[candidates])
            if (
                np.mean((candidates >= 0) & (scores >= cutoffs - 1e-9 * abs(cutoffs)))
                >= min_recall
            ):
                break
            beam_width *= 2
        batches = np.split(
            query_vectors,
            range(SEARCH_BATCH_SIZE, len(query_vectors), SEARCH_BATCH_SIZE),
        )
        return np.vstack(
            [graph.search(batch, beam_width)[:, : 2 * k].copy() for batch in batches]
        )

    return _search_shards(index, queries, k, block_rows, search_graph)


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int = 20, *, block_rows: int = 20_000
) -> DataFrame:
    """Run an exact version of ``search_index``, giving the ground truth for ``recall``."""
    return _search_shards(
        index,
        queries,
        k,
        block_rows,
        lambda _, vectors, query_vectors: _scan(vectors, query_vectors, 2 * k),
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, counting tied scores as hits."""
    cutoffs = exact.groupBy("query_id").agg(F.min("score").alias("bar"))
    num_expected = exact.count()
    num_hits = (
        approximate.join(cutoffs, "query_id").filter(col("score") >= col("bar")).count()
    )
    return num_hits / num_expected if num_expected else 1.0


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: _ShardSearchFn,
) -> DataFrame:
    """Cogroup every query block with every shard, then merge the per-shard top ``k``."""

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(block)):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        block = block.sort_by("vec_id")
        width = max(_embedding_dim(nodes), _embedding_dim(block))
        vectors = _to_embedding_matrix(nodes, width)
        query_vectors = _to_embedding_matrix(block, width)
        node_vec_ids = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()
        candidates = search_fn(nodes, vectors, query_vectors)
        query_ids = block["vec_id"].to_numpy()
        slices = (
            slice(start, start + SEARCH_BATCH_SIZE)
            for start in range(0, len(query_ids), SEARCH_BATCH_SIZE)
        )
        top_k = (
            _rerank_top_k(
                query_ids[s], query_vectors[s], candidates[s], vectors, node_vec_ids, k
            )
            for s in slices
        )
        return pa.concat_tables(top_k)

    valid_queries = materialize(_clean_vectors(queries), "queries")
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    num_shards = _shard_count(index)

    def replicate_to_cells(
        df: DataFrame, first_cell: Column, num_copies: int, step: int
    ) -> DataFrame:
        cells = explode(
            sequence(first_cell, first_cell + (num_copies - 1) * step, lit(step))
        )
        return df.withColumn("cell", cells).repartitionById(
            num_shards * num_blocks, "cell"
        )

    nodes = replicate_to_cells(index, col("shard"), num_blocks, num_shards).groupBy(
        "cell"
    )
    valid_queries = replicate_to_cells(
        valid_queries, _hash_bucket(num_blocks) * num_shards, num_shards, 1
    ).groupBy("cell")
    shard_results = nodes.cogroup(valid_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    merged = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _rerank_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    node_vec_ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Score candidate nodes exactly, expand them to vector ids and keep the top ``k`` per query."""
    query_idx = np.nonzero(candidates >= 0)[0]
    node_idx = candidates[candidates >= 0]
    # Sum sequentially so that identical vectors get identical scores in every shard.
    scores = np.cumsum(query_vectors[query_idx] * vectors[node_idx], axis=1)[:, -1]
    id_lists = node_vec_ids.take(node_idx)
    pair_idx = pc.list_parent_indices(id_lists).to_numpy()
    vec_ids = id_lists.flatten().to_numpy()
    order = np.lexsort((vec_ids, -scores[pair_idx], query_idx[pair_idx]))
    order = order[vec_ids[order] != query_ids[query_idx[pair_idx[order]]]]
    order = order[ranges(0, np.bincount(query_idx[pair_idx[order]])) < k]
    return pa.table(
        [
            query_ids[query_idx[pair_idx[order]]],
            vec_ids[order],
            scores[pair_idx[order]],
        ],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _scan(vectors: np.ndarray, query_vectors: np.ndarray, k: int) -> np.ndarray:
    batches = np.split(
        query_vectors, range(_NUM_PROBES, len(query_vectors), _NUM_PROBES)
    )
    return np.vstack(
        [np.argsort(-(batch @ vectors.T), axis=1)[:, :k].copy() for batch in batches]
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _shard_count(index: DataFrame) -> int:
    return 1 + (index.agg(F.max("shard")).first()[0] or 0)


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _embedding_dim(rows: pa.Table) -> int:
    return pc.max(pc.list_value_length(rows["embedding"])).as_py()


def _to_embedding_matrix(rows: pa.Table, width: int | None = None) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), width or _embedding_dim(rows)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return matrix
