import numpy as np
import xxhash

from searchtide.llm.hashing import karp_rabin, xxh64


def test_xxh64_matches_xxhash_library_for_all_span_lengths():
    data = np.random.default_rng(0).integers(256, size=100, dtype=np.uint8)
    starts, ends = np.triu_indices(101)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends).tolist() == expected


def test_rolling_hash_depends_only_on_window_content():
    values = np.random.default_rng(0).integers(3, size=300, dtype=np.uint8)
    windows = [values[i : i + 4].tobytes() for i in range(297)]
    hashes = karp_rabin(values, 4).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert len(karp_rabin(values[:3], 4)) == 0
