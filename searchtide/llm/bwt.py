"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first backward search of Beller,
Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). It produces LCP values in increasing order, so it can stop early
at the target length.
"""

from __future__ import annotations

import numpy as np

from searchtide.llm.batches import ranges, run_start_mask
from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_BLOCK_BYTES = 1 << _RANK_BITS


def count_substring_occurrences(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """For each position, sum the ``weights`` of all occurrences of its ``length``-byte substring.

    The block is treated as circular, so it needs no sentinel.
    """
    order = sort_rotations(data, length)
    lcp = compute_bounded_lcp(data[order - 1], length)
    interval_ids = np.cumsum(lcp < length) - 1
    counts = np.empty(len(data))
    counts[order] = np.bincount(interval_ids, weights[order])[interval_ids]
    return counts


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all rotations, sorted by at least ``depth`` leading bytes."""
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    positions = np.arange(len(data))
    keys = np.zeros(len(data), np.int64)
    prefix_length = 5
    for offset in range(prefix_length):
        keys = keys << 8 | np.roll(data, -offset)
    ranks = np.empty(len(data), np.int32)
    while True:
        keys <<= _RANK_BITS
        keys |= positions
        keys.sort()
        order = keys & MAX_BLOCK_BYTES - 1
        if prefix_length >= depth:
            return order
        keys >>= _RANK_BITS
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.int32) - 1
        np.left_shift(ranks, _RANK_BITS, out=keys, dtype=np.int64)
        keys |= np.roll(ranks, -prefix_length)
        prefix_length *= 2


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``.

    Level n holds the row intervals of substrings of n + 1 bytes. An interval end not visited at an
    earlier level is a boundary between rows with an LCP of exactly n. Only intervals that found
    such a boundary are extended backward, by each byte that precedes them.
    """
    size = len(bwt)
    # LF mapping: prepending its BWT byte to row i gives row lf_mapping[i]. prev_same and next_same
    # hold the nearest rows with the same byte, or -1 and size respectively if there is none.
    inverse_lf = np.argsort(bwt, kind="stable").astype(np.int32)
    is_bucket_start = run_start_mask(bwt[inverse_lf])
    lf_mapping, prev_same, next_same = (np.empty(size, np.int32) for _ in range(3))
    lf_mapping[inverse_lf] = np.arange(size, dtype=np.int32)
    prev_same[inverse_lf] = np.where(is_bucket_start, -1, np.roll(inverse_lf, 1))
    next_same[inverse_lf] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(inverse_lf, -1)
    )
    # The BWT of repetitive text has long single-byte runs, so process each run as a unit.
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_offsets = np.append(np.flatnonzero(is_run_start), size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        first_runs = run_ids[starts]
        run_counts = run_ids[ends - 1] - first_runs + 1
        runs = ranges(first_runs, run_counts)
        starts = np.repeat(starts, run_counts)
        ends = np.repeat(ends, run_counts)
        first_rows = np.maximum(run_offsets[runs], starts)
        last_rows = np.minimum(run_offsets[runs + 1], ends) - 1
        # The new intervals are disjoint, so their sorted starts and ends pair up.
        starts = np.sort(lf_mapping[first_rows[prev_same[first_rows] < starts]])
        ends = np.sort(lf_mapping[last_rows[next_same[last_rows] >= ends]]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = level
        if not len(ends):
            break
    return lcp[:size]
