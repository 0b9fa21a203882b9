"""PageRank on the bipartite graph of scopes and their related queries."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from searchtide.operators.joins import skew_join
from searchtide.scratch import discard, materialize, materialize_with_metrics

# Relative rank changes below this threshold are treated as floating-point error.
_ROUNDING = 1e-11
# Nodes with more edges than this are salted across several partitions.
_EDGES_PER_PART = 50_000


def related_query_centrality(
    related: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each query's PageRank to within a relative ``tolerance``.

    Ranks are scaled so that the mean over all nodes is 1. Each scope is connected to its related
    queries by undirected edges, weighted by the pair's maximum value.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    valid = related.filter(col("query").isNotNull() & (col("value") > 0))
    # Shuffle numeric ids instead of strings. Materialize them so task retries cannot change them.
    texts = valid.select("query").distinct()
    queries = materialize(
        texts.withColumn("query_id", monotonically_increasing_id()), "queries"
    )
    edges = (
        skew_join(valid, queries, "query")
        .groupBy("scope_id", "query_id")
        .agg(F.max("value").alias("weight"))
    )
    walk = _BipartiteRandomWalk(materialize(edges, "edges"), damping)
    try:
        ranks = materialize(
            walk.to_queries(_iterate_scope_ranks(walk, tolerance)), "ranks"
        )
    finally:
        walk.release()
    ranks = ranks.join(queries, "query_id")
    return ranks.select(
        "query", col("edges").alias("scopes"), col("rank").alias("centrality")
    )


class _BipartiteRandomWalk:
    """Propagates ranks from one side of the bipartite graph to the other.

    Input nodes need ``rank``, ``edges`` (degree) and ``strength`` (weighted degree) columns. The
    edges are partitioned and cached once per direction, so each hop shuffles only ranks. Lost
    cache partitions are recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame, damping: float) -> None:
        self.edges = edges
        self.damping = damping
        self._layouts = {
            source: self._lay_out(source) for source in ("scope_id", "query_id")
        }
        self._flow = (col("rank") / col("strength")).alias("flow")
        self._gathered = [
            (1 - damping + damping * F.sum(col("weight") * col("flow"))).alias("rank"),
            F.sum("weight").alias("strength"),
            count("*").alias("edges"),
        ]

    def to_queries(self, scopes: DataFrame) -> DataFrame:
        return self._hop(scopes, "scope_id", "query_id")

    def to_scopes(self, queries: DataFrame) -> DataFrame:
        return self._hop(queries, "query_id", "scope_id")

    def release(self) -> None:
        for cached_edges in self._layouts.values():
            cached_edges.unpersist()

    def _lay_out(self, source: str) -> DataFrame:
        degrees = self.edges.groupBy(source).agg(count("*").alias("edges"))
        salt = pmod(xxhash64("scope_id", "query_id"), _salt_bucket_count())
        salted = (
            skew_join(self.edges, degrees, source)
            .withColumn("part", salt)
            .drop("edges")
        )
        num_partitions = int(
            self.edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted = salted.repartition(num_partitions, source, "part")
        return salted.sortWithinPartitions(source, "part").persist()

    def _hop(self, ranks: DataFrame, source: str, target: str) -> DataFrame:
        salts = explode(sequence(lit(0), _salt_bucket_count() - 1)).alias("part")
        contributions = ranks.select(source, self._flow, salts)
        edge_contributions = self._layouts[source].join(contributions, [source, "part"])
        return edge_contributions.groupBy(target).agg(*self._gathered)


def _salt_bucket_count() -> Column:
    return ceil(col("edges") / _EDGES_PER_PART)


def _iterate_scope_ranks(walk: _BipartiteRandomWalk, tolerance: float) -> DataFrame:
    """Update scope ranks, two hops per iteration, until they are provably within ``tolerance``.

    A scope's ``floor`` is a lower bound: its rank if all other scopes had rank zero. Once no rank
    changes in an iteration by more than a given fraction of its floor, that fraction also bounds
    every rank's relative error. The graph is undirected, so the spectrum is real and Chebyshev
    acceleration applies, which takes about a quarter as many iterations as plain power iteration.
    """
    decay = walk.damping**2
    query_degrees = walk.edges.groupBy("query_id").agg(
        F.sum("weight").alias("strength"), count("*").alias("edges")
    )
    floors = walk.to_scopes(query_degrees.withColumn("rank", lit(1 - walk.damping)))
    guess = col("floor") / (1 - decay)
    state = floors.withColumnRenamed("rank", "floor").withColumns(
        {"rank": guess, "before": guess}
    )
    state = materialize(state, "ranks")

    rank = col("rank")
    prev = col("before")
    next_rank = col("passed")
    step = rank + (next_rank - rank) * 2 / (2 - decay) - prev
    unconverged = count_if(
        F.abs(next_rank - prev) > tolerance * col("floor") + _ROUNDING * prev
    )
    for momentum in _chebyshev_weights(decay):
        propagated = walk.to_scopes(walk.to_queries(state)).select(
            "scope_id", rank.alias("passed")
        )
        updated = state.drop("passed").join(propagated, "scope_id")
        updated = updated.withColumns({"rank": prev + momentum * step, "before": rank})
        stale, (state, metrics) = state, materialize_with_metrics(
            updated, "ranks", unsettled=unconverged
        )
        discard(stale)
        if not metrics["unsettled"]:
            break
    return state.withColumn("rank", next_rank)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for eigenvalues between 0 and ``spectral_radius``."""
    rho_squared = (spectral_radius / (2 - spectral_radius)) ** 2
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - rho_squared * weight / 4)
        yield weight
