"""Detect documents that contain benchmark items, even if passages are reordered or edited.

Tokens are lowercased runs of letters, marks and digits, compared by 64-bit hash. A seed is an
n-gram of ``min_match`` tokens. Documents and items are joined on shared seeds, and each candidate
pair is aligned with greedy string tiling. Coverage is the fraction of the item's tokens covered by
tiles. A pair is a leak if its coverage is high, or if one tile is too long to be a chance match.

Every tile consists of shared seeds, so the scan emits only those and no text is shuffled. A
fixed-size Bloom filter drops nearly all other seeds before the join, regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtide.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_to_bytes,
    map_texts,
    run_start_mask,
    split_text_batches,
)
from searchtide.llm.corpus import DOC_KEY, select_keyed_texts, exclude_documents
from searchtide.llm.hashing import karp_rabin, xxh64
from searchtide.llm.tiling import greedy_tiles
from searchtide.operators.joins import skew_join
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize

register_pickle_by_value(__name__)

MIN_MATCH = 4
MIN_COVERAGE = 0.5
LONG_MATCH_TOKENS = 8

_FILTER_BITS = 26
_PAIRS_PER_BATCH = 256
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_IS_TOKEN_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "text_start": pa.int32(), "length": pa.int32()}
)
_TILED_PAIRS_SCHEMA = (
    "doc_id bigint, text_key bigint, item_id bigint, size int, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH_TOKENS,
) -> DataFrame:
    """Return one row per document and leaked item: key, ``item_id``, ``coverage`` and ``tiles``.

    A pair is a leak if it reaches ``min_coverage``, or if it has a tile of at least ``long_match``
    tokens regardless of coverage.

    ``benchmark`` must have a bigint ``item_id`` and ``text``. Tile starts are zero-based token
    offsets. Texts on either side never match if they are null or shorter than ``min_match`` tokens.
    Ids may be null, duplicate rows count once, extra columns are ignored, and an empty input on
    either side gives an empty result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    if long_match < 1:
        raise ValueError("long_match must be positive")
    long_match_seeds = max(long_match - min_match + 1, 1)
    items = materialize(_tokenize_benchmark_items(benchmark, min_match), "items")
    seeds = items.select("item", posexplode("seeds").alias("at", "seed"))
    scan = partial(_find_shared_seeds, width=min_match, bits=_build_seed_filter(seeds))
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    hits = map_texts(
        texts, scan, "doc_id bigint, text_key bigint, seed bigint, starts array<int>"
    )
    hits = materialize(hits, "seeds")

    blocking_seeds = _select_blocking_seeds(
        seeds, hits, min_match, min_coverage, long_match_seeds
    )
    pairs = skew_join(hits, blocking_seeds, "seed").select(*DOC_KEY, "item").distinct()
    seed_stats = seeds.groupBy("item", "seed")
    seed_stats = seed_stats.agg(F.min("at").alias("at"), count("*").alias("uses"))
    shared_seeds = skew_join(
        hits.distinct(), skew_join(pairs, seed_stats, "item"), [*DOC_KEY, "seed"]
    )
    shared_seeds = shared_seeds.groupBy(*DOC_KEY, "item").agg(
        collect_list(struct("at", "starts")).alias("shared"),
        F.sum("uses").alias("uses"),
    )
    items_with_size = items.select(
        "item", "item_id", "tokens", size("tokens").alias("size")
    )
    can_reach_coverage = col("uses") * min_match / col("size") >= min_coverage
    candidates = skew_join(shared_seeds, items_with_size, "item").filter(
        can_reach_coverage | (col("uses") >= long_match_seeds)
    )
    tiled_pairs = candidates.mapInArrow(
        partial(_tile_pairs, width=min_match), _TILED_PAIRS_SCHEMA
    )
    covered_tokens = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    leaks = tiled_pairs.select(
        *DOC_KEY, "item_id", (covered_tokens / col("size")).alias("coverage"), "tiles"
    )
    is_leak = (col("coverage") >= min_coverage) | (
        array_max("tiles.length") >= long_match
    )
    leaks = materialize(leaks.filter(is_leak), "leaks")
    discard(items, hits)
    return leaks


def find_remaining_leaks(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Like ``find_leaks``, for ``docs`` that are trimmed versions of same-id ``originals``.

    Trimming can leave too little of an item to distinguish from a chance match. Any single tile
    therefore counts as a leak if a text with the same id leaks that item before or after trimming.
    """
    texts = select_keyed_texts(docs)
    known_leaks = find_leaks(
        texts.unionByName(select_keyed_texts(originals)), benchmark
    )
    candidate_docs = skew_join(
        texts, known_leaks.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    partial_matches = find_leaks(candidate_docs, benchmark, long_match=MIN_MATCH)
    join_keys = ["doc_id", "item_id"]
    leaks = skew_join(
        partial_matches,
        known_leaks.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    leaks = materialize(leaks, "leaks")
    discard(known_leaks, partial_matches)
    return leaks


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and highest-coverage leak.

    That leak's ``item_id``, ``coverage`` and ``tiles`` are null for clean documents. Ties are
    broken by the smallest ``item_id``.
    """
    leak = struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    top_leaks = leaks.groupBy(*DOC_KEY).agg(
        count("*").alias("n_items"), F.min(leak).alias("leak")
    )
    return skew_join(
        select_keyed_texts(docs).select(*DOC_KEY), top_leaks, DOC_KEY, "left"
    ).select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"leak.{name}" for name in ("item_id", "coverage", "tiles")),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks``, leaving other rows unchanged."""
    return exclude_documents(docs, leaks)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of all texts and each text's offsets into them."""
    data, offsets = flatten_to_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    in_token = _IS_TOKEN_BYTE.take(data)
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return xxh64(data, starts, ends), np.searchsorted(starts, offsets)


def _tokenize_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, offsets = _tokenize(batch["text"])
            seeds = karp_rabin(tokens, width)
            token_counts = np.diff(offsets)
            in_bounds = (
                np.arange(len(seeds)) + width
                <= np.repeat(offsets[1:], token_counts)[: len(seeds)]
            )
            seed_counts = np.maximum(token_counts - width + 1, 0)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "tokens": to_list_array(tokens.view(np.int64), offsets),
                    "seeds": to_list_array(
                        seeds[in_bounds].view(np.int64), sizes_to_offsets(seed_counts)
                    ),
                }
            )

    item_id = col("item_id").cast("bigint")
    text = make_valid_utf8("text")
    items = benchmark.select(item_id.alias("item_id"), text.alias("text"))
    items = items.mapInArrow(
        tokenize, "item_id bigint, tokens array<bigint>, seeds array<bigint>"
    )
    return items.distinct().withColumn("item", xxhash64("item_id", "tokens"))


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build an 8 MB single-hash Bloom filter, indexed by the high bits of each seed."""
    bit_index = f"shiftrightunsigned(seed, {64 - _FILTER_BITS})"
    words = seeds.groupBy(expr(f"{bit_index} div 64").alias("word"))
    words = words.agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("bits")
    ).toArrow()
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _find_shared_seeds(
    batches: Iterator[pa.RecordBatch], width: int, bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document and seed passing the filter, with token offsets in ``starts``."""
    for batch in split_text_batches(batches):
        tokens, offsets = _tokenize(batch["text"])
        seeds = karp_rabin(tokens, width)
        bit_indices = seeds >> 64 - _FILTER_BITS
        positions = np.flatnonzero(
            bits.take((bit_indices >> 6).view(np.int64)) >> (bit_indices & 63) & 1
        )
        positions = positions[
            positions + width <= offsets[np.searchsorted(offsets, positions, "right")]
        ]
        positions = positions[np.argsort(seeds[positions], kind="stable")]
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        group_starts = np.flatnonzero(
            run_start_mask(seeds[positions]) | run_start_mask(doc_indices)
        )
        yield (
            batch.select(DOC_KEY)
            .take(doc_indices[group_starts])
            .append_column(
                "seed", pa.array(seeds[positions[group_starts]].view(np.int64))
            )
            .append_column(
                "starts",
                to_list_array(
                    np.int32(positions - offsets[doc_indices]),
                    [*group_starts, len(positions)],
                ),
            )
        )


def _select_blocking_seeds(
    seeds: DataFrame,
    hits: DataFrame,
    width: int,
    min_coverage: float,
    long_match_seeds: int,
) -> DataFrame:
    """Return ``(item, seed)`` blocking keys. A document must share at least one to leak the item.

    An item's most frequent seeds are pruned as long as they cannot reach ``min_coverage`` on their
    own, so a common phrase does not pair every document with every item that contains it. A long
    tile spans ``long_match_seeds`` consecutive seeds, so the rarest in each such window is also kept.
    """
    doc_frequencies = hits.groupBy("seed").agg(count("*").alias("spread"))
    seeds_with_frequency = skew_join(seeds, doc_frequencies, "seed", "left").fillna(
        0, "spread"
    )
    sorted_seeds = sort_array(collect_list(struct("at", "seed", "spread"))).alias(
        "seeds"
    )
    items = seeds_with_frequency.groupBy("item").agg(sorted_seeds)
    token_count = size("seeds") + width - 1

    def max_frequency_at(position: Column) -> Column:
        first_seed = greatest(position - width + 1, lit(1))
        return array_max(
            F.slice("seeds", first_seed, position - first_seed + 1)["spread"]
        )

    def rarest_seed_in_window(start_seed: Column) -> Column:
        window = F.slice("seeds", start_seed["at"] + 1, long_match_seeds)
        rarest = array_min(
            transform(window, lambda seed: struct(seed["spread"], seed["seed"]))
        )
        return when(
            (size(window) == long_match_seeds) & (rarest["spread"] > 0), rarest["seed"]
        )

    token_frequencies = sort_array(
        transform(sequence(lit(1), token_count), max_frequency_at), asc=False
    )
    required_tokens = greatest(ceil(token_count * min_coverage - 1e-9), lit(1)).cast(
        "int"
    )
    items_with_limit = items.withColumn(
        "limit", element_at(token_frequencies, required_tokens)
    )
    coverage_seeds = F.filter(
        "seeds", lambda seed: seed["spread"].between(1, col("limit"))
    )["seed"]
    blocking_seeds = concat(
        coverage_seeds, array_compact(transform("seeds", rarest_seed_in_window))
    )
    return items_with_limit.select(
        "item", explode(blocking_seeds).alias("seed")
    ).distinct()


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_PER_BATCH):
            pairs = batch[start : start + _PAIRS_PER_BATCH]
            pair_inputs = zip(pairs["tokens"].to_pylist(), pairs["shared"].to_pylist())
            tiles = pa.array(
                [_tile_pair(*pair, width) for pair in pair_inputs], pa.list_(_TILE_TYPE)
            )
            yield pairs.select([*DOC_KEY, "item_id", "size"]).append_column(
                "tiles", tiles
            )


def _tile_pair(
    item_tokens: list[int], shared_seeds: list[dict], width: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document segments reconstructed from their shared seeds."""
    tokens_by_position = {}
    for seed in shared_seeds:
        seed_tokens = item_tokens[seed["at"] : seed["at"] + width]
        for start in seed["starts"]:
            tokens_by_position.update(enumerate(seed_tokens, start))
            # Terminate each segment with a zero sentinel, which matches no token.
            tokens_by_position.setdefault(start + width, 0)
    positions = sorted(tokens_by_position)
    doc_tokens = [tokens_by_position[position] for position in positions]
    token_arrays = (
        np.array(tokens, np.int64).view(np.uint64)
        for tokens in (item_tokens, doc_tokens)
    )
    return sorted(
        (i, positions[j], length) for i, j, length in greedy_tiles(*token_arrays, width)
    )
