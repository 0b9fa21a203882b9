"""Market segmentation using k-means over the scopes' keyword shares.

Clusters are initialized by each scope's largest share, and iterations only improve on that
baseline. MLlib's k-means does not support this initialization, and its result depends on how the
input is partitioned. Each iteration here is one aggregation that collects one row per segment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    expr,
    lit,
    sqrt,
)

from searchtide.keywords import MARKETING, Keywords
from searchtide.scratch import materialize


class Segmentation(NamedTuple):
    """Clustering result: each scope's segment, and each segment's size and mean shares."""

    scopes: DataFrame
    segments: DataFrame


class _SegmentStats(NamedTuple):
    number: int
    size: int
    mean: list[float]
    scatter: list[float]
    arrivals: int


def cluster_scopes(
    shares: DataFrame,
    keywords: Keywords = MARKETING,
    count: int = 6,
    tolerance: float = 0.02,
) -> Segmentation:
    """Cluster the output of ``compute_scope_shares`` into ``count`` segments.

    With fewer than ``count`` distinct points, each gets its own segment. Iteration stops once the
    fraction of scopes closer to another segment's centroid is at most ``tolerance``.
    """
    columns = keywords.columns
    points = materialize(shares, "shares")
    seed_shares = array(*columns[:count])
    assignment = array_position(seed_shares, array_max(seed_shares))
    segments = _compute_segment_stats(points, columns, assignment, assignment)

    centroid_history = []
    while len(centroids := _compute_centroids(segments, count)) > 1:
        # Each iteration lowers the within-cluster sum of squares, so only rounding can cause a cycle.
        if centroids in centroid_history[:-1]:
            raise ArithmeticError("the segments do not settle")
        centroid_history.append(centroids)
        new_assignment = _nearest_centroid(columns, centroids)
        new_segments = _compute_segment_stats(
            points, columns, new_assignment, _renumber_segments(assignment, segments)
        )
        num_reassigned = sum(s.arrivals for s in new_segments)
        num_scopes = sum(s.size for s in new_segments)
        if len(centroids) == len(segments) and num_reassigned <= tolerance * num_scopes:
            break
        assignment, segments = new_assignment, new_segments

    def lookup_by_segment(values: Sequence[Column]) -> Column:
        return element_at(array(*values), col("segment"))

    assigned = points.withColumn("segment", _renumber_segments(assignment, segments))
    squared_distances = [
        _squared_distance(columns, segment.mean) for segment in segments
    ]
    return Segmentation(
        assigned.select(
            "scope_id",
            "segment",
            lookup_by_segment([lit(s.size) for s in segments])
            .cast("bigint")
            .alias("segment_size"),
            sqrt(lookup_by_segment(squared_distances)).alias("distance"),
        ),
        assigned.groupBy("segment").agg(
            F.count("*").alias("segment_size"), *(avg(c).alias(c) for c in columns)
        ),
    )


def _compute_segment_stats(
    points: DataFrame,
    columns: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> list[_SegmentStats]:
    """Collect per-segment statistics, using decimal sums so that row order cannot affect them."""
    assigned = points.withColumns({"number": assignment, "before": previous_assignment})
    aggregates = assigned.groupBy("number").agg(
        F.count("*"),
        array(*(F.sum(col(c).cast("decimal(38,17)")) for c in columns)),
        array(*(F.sum(F.pow(c, 2).cast("decimal(38,8)")) for c in columns)),
        array(*(F.max(c) - F.min(c) for c in columns)),
        count_if(col("number") != col("before")),
    )
    segments = []
    for segment_id, size, sums, sums_of_squares, value_ranges, num_reassigned in sorted(
        aggregates.collect()
    ):
        # The range (max - min) shows exactly whether points differ, which the rounded sums cannot.
        scatter = [
            (
                max(float(sum_of_squares - total**2 / size), value_range**2 / 2)
                if value_range
                else 0.0
            )
            for total, sum_of_squares, value_range in zip(
                sums, sums_of_squares, value_ranges
            )
        ]
        mean = [float(total / size) for total in sums]
        segments.append(_SegmentStats(segment_id, size, mean, scatter, num_reassigned))
    return segments


def _compute_centroids(
    segments: Sequence[_SegmentStats], count: int
) -> list[list[float]]:
    """Return the centroids, splitting the highest-scatter segments if there are fewer than ``count``."""
    centroids = [list(segment.mean) for segment in segments]
    indices_by_scatter = sorted(
        range(len(segments)), key=lambda idx: -max(segments[idx].scatter)
    )
    for idx in indices_by_scatter[: count - len(segments)]:
        scatter = segments[idx].scatter
        size = segments[idx].size
        if max(scatter) > 0:
            # A tiny perturbation splits the segment at its mean without affecting other segments.
            axis = scatter.index(max(scatter))
            epsilon = math.sqrt(max(scatter) / size) / 1000
            centroids.append(list(centroids[idx]))
            centroids[idx][axis] -= epsilon
            centroids[-1][axis] += epsilon
    return centroids


def _squared_distance(columns: Sequence[str], centroid: Sequence[float]) -> Column:
    diffs = (f"(`{column}` - {value!r}D)" for column, value in zip(columns, centroid))
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _nearest_centroid(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(*(_squared_distance(columns, centroid) for centroid in centroids))
    return array_position(distances, array_min(distances))


def _renumber_segments(assignment: Column, segments: Sequence[_SegmentStats]) -> Column:
    """Renumber the segments consecutively from 1, closing gaps left by empty segments."""
    segment_ids = lit([segment.number for segment in segments]).cast("array<bigint>")
    return array_position(segment_ids, assignment).cast("int")
