"""Vectorized hashing of byte spans and sliding windows."""

from __future__ import annotations

import numpy as np
import xxhash

from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_SEED = 42
_STRIPE_BYTES = 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]`` with XXH64 and seed 42, matching Spark's ``xxhash64``.

    Spans under 32 bytes, which include nearly all words and shingles, take a vectorized path.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    state = sizes.astype(np.uint64) + (_P5 + _SEED)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
    tail = uint64_view[ends - (sizes & 7)]
    rows = np.flatnonzero(sizes & 4 > 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(sizes & 3 > offset)
        state[rows] = (
            _rotate_left(state[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11)
            * _P1
        )
    hashes = avalanche(state)
    rows = np.flatnonzero(sizes >= _STRIPE_BYTES)
    raw_bytes = data.tobytes()
    long_spans = zip(starts[rows].tolist(), ends[rows].tolist())
    long_hashes = (
        xxhash.xxh64_intdigest(raw_bytes[start:end], _SEED) for start, end in long_spans
    )
    hashes[rows] = np.fromiter(long_hashes, np.uint64, len(rows))
    return hashes


def karp_rabin(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each window, in time independent of ``width``."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(values)) * values, out=prefix_sums[1:])
    return (
        (prefix_sums[width:] - prefix_sums[:num_windows])
        * _powers(_INVERSE_BASE, num_windows)
        * _BASE
    )


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer to 64-bit values, so each input bit affects every output bit."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
