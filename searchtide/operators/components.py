"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path. Only aggregations and joins are used,
so a node's adjacency list never has to be collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from searchtide.operators.joins import skew_join
from searchtide.operators.reshape import explode_records
from searchtide.operators.tasks import iter_chunks, register_pickle_by_value
from searchtide.scratch import discard, materialize

register_pickle_by_value(__name__)


def connected_components(links: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Return ``(node, root)`` for bigint edges ``(a, b)``, where root is the component's minimum.

    Root nodes have no row of their own. Before each iteration, every task compresses paths locally
    in chunks of ``chunk_rows`` edges, which saves iterations without affecting the result.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(link_to_least, iter_chunks(batches, chunk_rows))

    links = links.select(col("a").alias("node"), col("b").alias("root"))
    previous_df = links
    while True:
        current_df = materialize(
            links.mapInArrow(compress_paths, "node bigint, root bigint"), "components"
        )
        discard(previous_df)
        if _is_star_forest(current_df):
            return current_df
        previous_df = current_df
        links = _small_star(_large_star(current_df))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return links.select(
        explode_records([{"node": node, "other": root}, {"node": root, "other": node}])
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(links).groupBy("node")
    is_unconverged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(is_unconverged.alias("tangled")).filter("tangled").isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_df = _symmetrize_edges(links)
    min_nodes_df = edges_df.groupBy("node").agg(
        least(F.min("other"), "node").alias("root")
    )
    larger_df = skew_join(
        edges_df.filter(col("other") > col("node")), min_nodes_df, "node"
    )
    return larger_df.select(col("other").alias("node"), "root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes_df = links.groupBy("node").agg(F.min("root").alias("least"))
    endpoint = explode(array("node", "root")).alias("node")
    relinked_df = skew_join(links, min_nodes_df, "node").select(
        endpoint, col("least").alias("root")
    )
    return relinked_df.filter(col("node") != col("root")).distinct()


def link_to_least(links: pa.Table) -> pa.RecordBatch:
    """Run union-find on a chunk of edges and link each non-root node to its component's minimum."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        a, b = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent][is_non_root]}
    )
