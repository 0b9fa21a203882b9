"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

Each distinct fingerprint is mapped to its Hamming distances from a set of reference fingerprints,
the pivots. By the triangle inequality, two fingerprints within d bits differ by at most d in each
of these coordinates. Pairs with a larger difference are pruned, and the rest are verified.

Pivot distances also drive candidate generation. The bits are split into d + 3 blocks, and some
pivots differ from a base pivot only within one block. A near-duplicate pair matches in at least
three blocks, so it has the same distances to those blocks' pivots, relative to the base. These
relative coordinates form the bucket key (the ``cell`` column). Oversized buckets are split again
with new pivots, without losing any matching pair.

Texts are lower-cased (ASCII only) and split on ASCII whitespace. A text that is null or has no
words gets fingerprint zero and is matched like any other. Other columns are ignored.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from searchtide.llm.batches import (
    slice_by_size,
    flatten_to_bytes,
    split_words,
    text_udf,
)
from searchtide.llm.corpus import DOC_KEY, doc_key_columns, exclude_documents
from searchtide.llm.hashing import xxh64
from searchtide.operators.components import connected_components, link_to_least
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_MATCHING_BLOCKS = 3
_PIVOTS_PER_BLOCK = 10
_FILTER_PIVOTS = np.random.default_rng(0).integers(1 << 64, size=32, dtype=np.uint64)
_SWEEP_ROWS = 1 << 14
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the bigint SimHash, whose bits are those set in over half of the shingles' XXH64s.

    Repeated shingles count each time. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return text_udf(partial(_compute_fingerprints, width=shingle_words), "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = 256,
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all
    its ids are null. ``is_first`` marks one document per component: the one with the minimum id,
    with ties broken by text hash. Duplicate rows get identical results, and empty input produces
    no rows.
    """
    fingerprints = docs.select(
        *doc_key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance, cell_rows)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    components = skew_join(
        with_roots.select("fingerprint", "root"), representatives, "root"
    )
    return skew_join(
        fingerprints,
        components,
        "fingerprint",
        hot=find_hot_keys(distinct, "fingerprint"),
    ).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row for the first document in each of the ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter(~col("is_first")).select(*DOC_KEY), "near-duplicates"
    )
    return exclude_documents(docs, duplicates, once_each=True)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` giving the same connected components as all near-duplicate pairs.

    Input fingerprints must be distinct. Buckets with more than ``cell_rows`` fingerprints are split
    before being collected, and each task reduces its verified pairs to a spanning forest before
    emitting them.
    """
    if not 0 <= max_distance <= 7 or cell_rows < 2 << max_distance:
        raise ValueError(
            "max_distance must be 0 to 7, and cell_rows at least 2 << max_distance"
        )
    pending = fingerprints.withColumn("cell", lit(0).cast("bigint"))
    edge_dfs = []
    for level in itertools.count():
        bucketed = materialize(
            _split_into_buckets(pending, max_distance, level), "cells"
        )
        bucket_sizes = (
            bucketed.groupBy("cell")
            .agg(count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        candidates = skew_join(bucketed, bucket_sizes, "cell")
        candidates, metrics = materialize_with_metrics(
            candidates, "shared-cells", largest=F.max("rows")
        )
        buckets = candidates.filter(col("rows") <= cell_rows).groupBy("cell")
        buckets = buckets.agg(collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets.mapInArrow(
                partial(_find_bucket_edges, reach=max_distance), "a long, b long"
            )
        )
        discard(bucketed)
        if (metrics["largest"] or 0) <= cell_rows:
            return materialize(reduce(DataFrame.union, edge_dfs), "links")
        pending = candidates.filter(col("rows") > cell_rows)


def _split_into_buckets(df: DataFrame, max_distance: int, level: int) -> DataFrame:
    """Explode each ``(fingerprint, cell)`` row into one sub-bucket per combination of blocks."""
    rng = random.Random(level)
    num_blocks = max_distance + _MATCHING_BLOCKS
    base_pivot = rng.getrandbits(64)
    shuffled_bits = rng.sample(range(64), 64)

    def distance_sql(pivot: int) -> str:
        return f"bit_count(fingerprint ^ {pivot - (pivot >> 63 << 64)}L)"

    def hash_block_coordinates(block_bits: list[int]) -> Column:
        halves = (
            rng.sample(block_bits, len(block_bits) // 2)
            for _ in range(_PIVOTS_PER_BLOCK - 1)
        )
        pivots = (
            base_pivot ^ sum(1 << bit for bit in flipped)
            for flipped in (block_bits, *halves)
        )
        return xxhash64(
            *(
                expr(f"{distance_sql(pivot)} - {distance_sql(base_pivot)}")
                for pivot in pivots
            )
        )

    block_hashes = {
        f"zone_{i}": hash_block_coordinates(shuffled_bits[i::num_blocks])
        for i in range(num_blocks)
    }
    combinations = enumerate(itertools.combinations(block_hashes, _MATCHING_BLOCKS))
    bucket_keys = array(
        *(xxhash64("cell", lit(i), *block_cols) for i, block_cols in combinations)
    )
    return df.withColumns(block_hashes).select(
        "fingerprint", explode(bucket_keys).alias("cell")
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        for chunk in slice_by_size(buckets.value_lengths().to_numpy(), _SWEEP_ROWS):
            bucket_idx = pc.list_parent_indices(buckets[chunk])
            fingerprints = buckets[chunk].flatten()
            a, b = _find_near_pairs(
                bucket_idx.to_numpy(), fingerprints.to_numpy(), reach
            )
            yield link_to_least(pa.table({"node": a, "root": b})).rename_columns(
                ["a", "b"]
            )


def _find_near_pairs(
    bucket_idx: np.ndarray, fingerprints: np.ndarray, reach: int
) -> np.ndarray:
    """Find the pairs in each bucket whose Hamming distance is at most ``reach``.

    Sweeps along the first pivot distance, prunes on all pivot distances, then verifies exactly.
    """
    distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ _FILTER_PIVOTS
    ).view(np.int8)
    sweep_key = bucket_idx * 128 + distances[:, 0]
    order = np.argsort(sweep_key)
    sweep_key = sweep_key[order]
    distances = distances[order]
    fingerprints = fingerprints[order]
    active, pairs = np.arange(len(fingerprints)), []
    for offset in itertools.count(1):
        active = active[active + offset < len(fingerprints)]
        active = active[sweep_key[active + offset] - sweep_key[active] <= reach]
        candidates = active[
            np.abs(distances[active] - distances[active + offset]).max(axis=1) <= reach
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + offset]
        pairs.append(
            np.stack([a, b])[:, np.bitwise_count((a ^ b).view(np.uint64)) <= reach]
        )
        if not len(active):
            return np.hstack(pairs)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, doc_idx, doc_offsets = split_words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, word_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(words, empty, space)
    )
    shingle_starts = np.arange(len(words))
    doc_ends = doc_offsets[doc_idx + 1]
    shingle_starts = shingle_starts[
        (shingle_starts + width <= doc_ends) | (shingle_starts == doc_offsets[doc_idx])
    ]
    hashes = xxh64(
        data,
        word_offsets[shingle_starts],
        word_offsets[np.minimum(shingle_starts + width, doc_ends[shingle_starts])] - 1,
    )
    doc_idx = doc_idx[shingle_starts]
    shingle_counts = np.bincount(doc_idx, minlength=len(texts))[:, None]
    bin_offsets = doc_idx * 256
    fingerprint_bytes = []
    for hash_byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            bin_offsets + hash_byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts, axis=1)
        )
    return pa.array(np.hstack(fingerprint_bytes).view(np.int64).ravel())
