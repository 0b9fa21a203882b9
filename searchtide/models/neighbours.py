"""Approximate nearest neighbour search over the scopes' weekly keyword profiles.

Profiles are range-partitioned along a randomly rotated Z-order curve, so nearby points tend to land
in the same partition. Each task recursively splits its points into small cells and compares points
only within a cell. Cell size is bounded, so work scales linearly and without skew, even when many
scopes have the same profile. Curves are added until the target recall is reached, as measured by
an exact search for a fixed-size sample of probe scopes.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from searchtide.functions.dates import day_of_week
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import clean_rows
from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.tasks import iter_chunks, register_pickle_by_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

CELL_SIZE = 512
MAX_PROBES = 500

_CURVES_PER_PASS = 3
_CURVE_AXES = 8
_CURVE_BITS = 24
# The search has no iteration limit, but fails if recall is unchanged for this many passes in a row.
_MAX_IDLE_PASSES = 20
_ROWS_PER_TASK = 500_000
_PAIRS_SCHEMA = "scope_id bigint, similar_scope_id bigint, distance double"


def weekly_profiles(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Return each scope's vector of mean scores per weekday and keyword, normalized to sum to 1.

    Scopes with a missing weekday or zero total interest are dropped.
    """
    weekday_means = (
        clean_rows(raw, keywords)
        .groupBy("scope_id", day_of_week(col("week")).alias("weekday"))
        .agg(*(avg(column).alias(column) for column in keywords.columns))
    )
    weekday_struct = struct("weekday", array(*keywords.columns).alias("means"))
    means = flatten(sort_array(collect_list(weekday_struct))["means"])
    total = col("total")
    return (
        weekday_means.groupBy("scope_id")
        .agg(means.alias("means"), count("*").alias("weekdays"))
        .withColumn("total", aggregate("means", lit(0.0), lambda acc, mean: acc + mean))
        .filter((col("weekdays") == 7) & (total > 0))
        .select(
            "scope_id", transform("means", lambda mean: mean / total).alias("profile")
        )
    )


def nearest_scopes(
    profiles: DataFrame, k: int = 5, recall: float = 0.95, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each scope's ``k`` approximate nearest neighbours at the target ``recall``."""
    profiles, metrics = materialize_with_metrics(
        profiles, "profiles", scopes=count("*")
    )
    num_scopes = metrics["scopes"]
    k = min(k, num_scopes - 1)
    neighbours = profiles.sparkSession.createDataFrame([], _PAIRS_SCHEMA)
    if k < 1:
        return _top_k_neighbours(neighbours, 1)

    radii = _compute_probe_radii(profiles, k)
    recall_history = []
    for first_curve in itertools.count(0, _CURVES_PER_PASS):
        curves = range(first_curve, first_curve + _CURVES_PER_PASS)
        pairs = _find_candidate_pairs(profiles, curves, num_scopes, k, cell_size)
        if first_curve:
            pairs = pairs.unionByName(neighbours.select(pairs.columns))
        previous_neighbours = neighbours
        neighbours, metrics = materialize_with_metrics(
            _top_k_neighbours(pairs, k), "neighbours", rows=count("*")
        )
        discard(previous_neighbours)
        within_radius = (col("distance") <= col("radius") + 1e-12).cast("int")
        measured_recall = (
            neighbours.join(radii, "scope_id").agg(avg(within_radius)).first()[0]
        )
        log.info(
            "neighbours: recall %.3f after %d curves", measured_recall, curves.stop
        )
        if measured_recall >= recall and metrics["rows"] == k * num_scopes:
            return neighbours
        recall_history.append(measured_recall)
        if recall_history[-_MAX_IDLE_PASSES:] == [measured_recall] * _MAX_IDLE_PASSES:
            raise ArithmeticError(
                f"recall stays at {measured_recall:.3f}; use a larger cell_size"
            )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    # A scope has only a few pairs per curve, so deduplication and ranking can share one shuffle.
    deduplicated = pairs.repartition("scope_id").dropDuplicates(
        ["scope_id", "similar_scope_id"]
    )
    top_k = top_n_per_group(
        deduplicated, ["scope_id"], ["distance", "similar_scope_id"], k, "similar_rank"
    )
    return top_k.select("scope_id", "similar_rank", "similar_scope_id", "distance")


def _compute_probe_radii(profiles: DataFrame, k: int) -> DataFrame:
    """Return the exact distance to the ``k``-th nearest neighbour for up to ``MAX_PROBES`` scopes."""
    probes = _to_ids_and_points(
        profiles.orderBy(xxhash64("scope_id")).limit(MAX_PROBES).toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _brute_force_knn(*probes, *_to_ids_and_points(chunk), k)
            for chunk in iter_chunks(batches, 10_000)
        )

    nearest = top_n_per_group(
        profiles.mapInArrow(search_partition, _PAIRS_SCHEMA),
        ["scope_id"],
        ["distance"],
        k,
        "n",
    )
    return materialize(
        nearest.groupBy("scope_id").agg(F.max("distance").alias("radius")), "radii"
    )


def _find_candidate_pairs(
    profiles: DataFrame, curves: range, num_scopes: int, k: int, cell_size: int
) -> DataFrame:
    """Find each scope's ``k`` nearest neighbours within its cell on each curve."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 100 * cell_size):
            ids, points = _to_ids_and_points(chunk)
            curve_ids = chunk["curve"].to_numpy()
            for indices in np.split(
                np.arange(len(ids)), np.flatnonzero(np.diff(curve_ids)) + 1
            ):
                for cell in _split_into_cells(
                    points,
                    indices,
                    cell_size,
                    np.random.default_rng(curve_ids[indices[0]]),
                ):
                    yield _brute_force_knn(
                        ids[cell], points[cell], ids[cell], points[cell], k
                    )

    num_rows = num_scopes * len(curves)
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, num_rows // _ROWS_PER_TASK, min(parallelism, num_rows // (8 * cell_size))
    )
    schema = "scope_id bigint, profile array<double>, curve bigint, place binary"
    return (
        profiles.mapInArrow(partial(_compute_z_order_keys, curves), schema)
        .repartitionByRange(num_partitions, "curve", "place", "scope_id")
        .sortWithinPartitions("curve", "place", "scope_id")
        .mapInArrow(search_partition, _PAIRS_SCHEMA)
    )


def _compute_z_order_keys(
    curves: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project each profile onto random orthogonal axes and interleave the coordinates' bits."""
    for chunk in iter_chunks(batches, 10_000):
        points = _to_ids_and_points(chunk)[1]
        for curve in curves:
            rng = np.random.default_rng(curve)
            axes = np.linalg.qr(rng.normal(size=(points.shape[1], _CURVE_AXES)))[0]
            normalized = np.clip(
                (points @ axes + 1 + rng.random(axes.shape[1])) / 3, 0, 1
            )
            quantized = (normalized * (2**_CURVE_BITS - 1)).astype(np.int32)
            bits = (
                quantized[:, None, :]
                >> np.arange(_CURVE_BITS, dtype=np.int32)[::-1, None]
            ) & 1
            z_keys = np.packbits(bits.reshape(len(points), -1), axis=1)
            with_curve = chunk.append_column("curve", pa.repeat(curve, len(points)))
            yield from with_curve.append_column(
                "place", pa.array(map(bytes, z_keys))
            ).to_batches()


def _split_into_cells(
    points: np.ndarray, indices: np.ndarray, cell_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` into cells of at most ``cell_size`` points.

    Each split is near the median of a random projection biased toward high-variance directions.
    """
    if len(indices) <= cell_size:
        yield indices
        return
    sample = points[rng.choice(indices, 64)]
    direction = rng.normal(size=len(sample)) @ (sample - sample.mean(axis=0))
    sorted_indices = indices[np.argsort(points[indices] @ direction)]
    for half in np.split(sorted_indices, [int(len(indices) * rng.uniform(0.4, 0.6))]):
        yield from _split_into_cells(points, half, cell_size, rng)


def _to_ids_and_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    coordinates = table["profile"].combine_chunks().flatten().to_numpy()
    return table["scope_id"].to_numpy(), coordinates.reshape(table.num_rows, -1)


def _brute_force_knn(
    ids: np.ndarray,
    points: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each point's ``k`` nearest candidates, excluding self-matches."""
    centroid = candidates.mean(axis=0)
    partial_sq_dist = ((candidates - centroid) ** 2).sum(axis=1) - 2 * (
        points - centroid
    ) @ (candidates - centroid).T
    partial_sq_dist[ids[:, None] == candidate_ids] = np.inf
    k = min(k, len(candidate_ids))
    neighbour_idx = np.argpartition(partial_sq_dist, k - 1, axis=1)[:, :k].ravel()
    point_idx = np.repeat(np.arange(len(ids)), k)
    distance = np.linalg.norm(points[point_idx] - candidates[neighbour_idx], axis=1)
    pairs = {
        "scope_id": ids[point_idx],
        "similar_scope_id": candidate_ids[neighbour_idx],
        "distance": distance,
    }
    return pa.record_batch(pairs).filter(ids[point_idx] != candidate_ids[neighbour_idx])
