"""Exact substring deduplication: remove every byte in a long substring repeated in the corpus.

Repeats are detected with Burrows-Wheeler transforms of small blocks, which works because all
occurrences of a window can be routed to the same block:

1. A window's anchor is its minimizer, the minimum hash among its substrings of a shorter length, so
   equal windows have equal anchors. Consecutive windows with the same anchor form a fragment.
2. A fragment whose anchor is unique cannot contain a repeat. Identical fragments are deduplicated
   and shuffled once, weighted by their count, so many copies cost no more than two.
3. All fragments of an anchor go to the same block. A skewed anchor with too many distinct
   fragments, such as those around boilerplate, is split by recursing on them with longer anchors.

Texts are processed as UTF-8 bytes, null texts are treated as empty, and matches never cross
documents. Every occurrence is removed, including the first, and duplicate rows count as copies of
each other. Ids may be null or duplicated, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from searchtide.llm.batches import (
    slice_by_size,
    flatten_to_bytes,
    map_texts,
    ranges,
    run_start_mask,
    split_text_batches,
)
from searchtide.llm.bwt import count_substring_occurrences
from searchtide.llm.corpus import (
    deduplicate_by_key,
    doc_key_columns,
    merge_spans,
    span_list,
    text_update_columns,
    with_derived_columns,
)
from searchtide.llm.hashing import karp_rabin
from searchtide.operators.joins import skew_join
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(__name__)

MIN_LENGTH = 400

_SCAN_BYTES = 1 << 16
_FRAGMENT_WINDOWS = 1024
_BLOCK_BYTES = 1 << 19


def repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_anchor_bytes: int = 1 << 19
) -> DataFrame:
    """Return the key, ``starts`` and ``ends`` of each document's maximal runs of repeated bytes.

    A byte is repeated if it lies in a ``min_length``-byte window that also occurs at another
    position, including overlapping positions and those in the same document. Anchors with more than
    ``max_anchor_bytes`` of distinct fragments are split, which bounds task memory without affecting
    the result.
    """
    if not 1 <= min_length <= _SCAN_BYTES or max_anchor_bytes > 1 << 20:
        raise ValueError(
            "min_length must be 1 to 65536, and anchor_bytes at most 2**20"
        )
    texts = docs.filter(octet_length("text") >= min_length).select(
        struct(*doc_key_columns()).alias("source"),
        col("text").cast("binary").alias("text"),
        lit(1).cast("bigint").alias("copies"),
    )
    spans = _find_repeats(
        texts, min_length, min_length - min_length // 4, max_anchor_bytes
    )
    return materialize(
        merge_spans(spans.select("source.*", "start", "end")), "repeated-spans"
    )


def with_span_removal_columns(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each row's ``removed`` spans as ``(start, end)`` and its remaining bytes as ``kept``.

    ``spans`` is the output of ``repeated_spans``. ``kept`` is binary because a span may end inside
    a multi-byte character. Existing columns with either name are replaced.
    """

    def remaining_bytes(doc_spans: Column) -> Column:
        stripped = _bytes_outside_spans(doc_spans, whole_characters=False)
        return coalesce(stripped, col("text").cast("binary"), lit(b""))

    return with_derived_columns(docs, spans, removed=span_list, kept=remaining_bytes)


def delete_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ``spans`` of ``repeated_spans`` from ``text``, preserving all rows and columns.

    A character is dropped if any of its bytes is in a span, so the output is valid text for
    downstream steps. ``n_chars``, if present, is updated for modified texts. Null texts stay null.
    """

    def remaining_text(doc_spans: Column) -> Column:
        return _bytes_outside_spans(doc_spans, whole_characters=True).cast("string")

    return with_derived_columns(
        docs, spans, **text_update_columns(docs, remaining_text)
    )


def _bytes_outside_spans(doc_spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside its spans.

    Texts without spans yield null and never leave the JVM.
    """

    def strip_spans(
        text: pa.Scalar, starts: list[int] | None, ends: list[int] | None
    ) -> bytes | None:
        if (data := text.as_py()) is None:
            return None
        parts = (data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts, starts.to_pylist(), ends.to_pylist()), pa.binary()
        )

    affected_text = when(doc_spans.isNotNull(), col("text").cast("binary"))
    return strip_spans_udf(affected_text, doc_spans["starts"], doc_spans["ends"])


def _find_repeats(
    texts: DataFrame, length: int, choices: int, max_anchor_bytes: int
) -> DataFrame:
    """Return ``(source, start, end)`` spans covering the repeats in ``(source, text, copies)``.

    ``choices`` is the number of candidate substrings for a window's anchor. When it is 1, the
    window is its own anchor.
    """
    locations = _find_candidate_fragments(texts, length, choices)
    fragments = _deduplicate_fragments(texts, locations)
    fragments, metrics = materialize_with_metrics(
        fragments, "fragments", most=F.max("anchor_bytes")
    )
    is_skewed = (col("anchor_bytes") > max_anchor_bytes) & lit(choices > 1)

    fragment_list = collect_list(struct("digest", "copies", "text")).alias("fragments")
    anchors = (
        fragments.filter(~is_skewed)
        .groupBy("anchor", "anchor_bytes")
        .agg(fragment_list)
    )
    search = partial(_search_blocks, length=length)
    spans = map_texts(anchors, search, "digest binary, start int, end int")
    if choices > 1 and (metrics["most"] or 0) > max_anchor_bytes:
        skewed = fragments.filter(is_skewed).selectExpr(
            "digest AS source", "text", "copies"
        )
        skewed_spans = merge_spans(
            _find_repeats(skewed, length, max(choices // 8, 1), max_anchor_bytes),
            ["source"],
        )
        spans = spans.union(
            skewed_spans.select("source", inline(arrays_zip("starts", "ends")))
        )

    absolute_bounds = (
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    )
    return skew_join(locations, spans, "digest").select("source", *absolute_bounds)


def _find_candidate_fragments(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Return the locations, without the bytes, of fragments whose anchor occurs more than once."""
    source_type = texts.schema["source"].dataType.simpleString()
    locations = map_texts(
        texts,
        partial(_locate_fragments, length=length, choices=choices),
        f"source {source_type}, copies bigint, offset int, size int, anchor bigint, recurs boolean, "
        "digest binary",
    )
    locations = materialize(locations, "places")
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("sightings")
    repeated_anchors = (
        locations.groupBy("anchor").agg(occurrences).filter(col("sightings") > 1)
    )
    candidates = skew_join(
        locations.drop("recurs"),
        repeated_anchors.select("anchor"),
        "anchor",
        "left_semi",
    )
    candidates = materialize(candidates, "shared-places")
    discard(locations)
    return candidates


def _deduplicate_fragments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct fragment with its ``text``, ``copies`` and its anchor's total bytes."""
    distinct = locations.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("source", "offset")).alias("first"),
    )
    anchor_sizes = distinct.groupBy("anchor").agg(F.sum("size").alias("anchor_bytes"))
    read_request = struct(
        "first.offset", "size", "anchor", "anchor_bytes", "digest", "copies"
    )
    read_requests = skew_join(distinct, anchor_sizes, "anchor").groupBy("first.source")
    read_requests = read_requests.agg(collect_list(read_request).alias("wishes"))
    sources = deduplicate_by_key(texts.select("source", "text"), "source")
    return map_texts(
        sources.join(read_requests, "source"),
        _read_fragments,
        "anchor bigint, anchor_bytes bigint, digest binary, copies bigint, text binary",
    )


def _locate_fragments(
    batches: Iterator[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, bounds = flatten_to_bytes(batch["text"])
        changes, anchors = _find_anchor_changes(data, length, choices)
        # Fragments end where the anchor value changes and after the last full window of each text.
        text_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        edges = np.unique(
            np.concatenate([changes[run_start_mask(anchors)], bounds, text_ends])
        )
        row_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        n_fragments = np.where(
            edges[:-1] < text_ends[row_idx], -(-np.diff(edges) // _FRAGMENT_WINDOWS), 0
        )
        row_idx, run_start, run_end = (
            np.repeat(a, n_fragments) for a in (row_idx, edges[:-1], edges[1:])
        )
        first_change, last_change = np.searchsorted(
            changes, [run_start, run_end - 1], "right"
        )
        starts = run_start + ranges(0, n_fragments) * _FRAGMENT_WINDOWS
        ends = np.minimum(starts + _FRAGMENT_WINDOWS, run_end) + length - 1
        raw = data.tobytes()
        digests = [
            xxhash.xxh3_128_digest(raw[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "source": batch["source"].take(row_idx),
                "copies": batch["copies"].take(row_idx),
                "offset": np.int32(starts - bounds[row_idx]),
                "size": np.int32(ends - starts),
                "anchor": anchors[first_change - 1].view(np.int64),
                "recurs": first_change != last_change,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    windows, positions, anchors = [], [], []
    position_mask = np.uint64(2 * _SCAN_BYTES - 1)
    for start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = karp_rabin(
            data[start : start + _SCAN_BYTES + length - 1], length - choices + 1
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < choices:
            step = min(covered, choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = np.flatnonzero(run_start_mask(minima))
        anchor_idx = (minima[changes] & position_mask).view(np.int64)
        windows.append(start + changes)
        positions.append(start + anchor_idx)
        anchors.append(hashes[anchor_idx])
    is_new_position = run_start_mask(np.concatenate(positions))
    return (
        np.concatenate(windows)[is_new_position],
        np.concatenate(anchors)[is_new_position],
    )


def _read_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts, row_idx = batch["text"].to_pylist(), pc.list_parent_indices(
            batch["wishes"]
        )
        read_requests = pa.RecordBatch.from_struct_array(batch["wishes"].flatten())
        spans = zip(
            *(
                a.to_numpy().tolist()
                for a in (row_idx, read_requests["offset"], read_requests["size"])
            )
        )
        fragments = pa.array(
            [texts[i][start : start + size] for i, start, size in spans], pa.binary()
        )
        yield read_requests.drop_columns(["offset", "size"]).append_column(
            "text", fragments
        )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_by_size(batch["anchor_bytes"].to_numpy(), _BLOCK_BYTES):
            fragments = pa.RecordBatch.from_struct_array(
                batch["fragments"][block].flatten()
            )
            data, bounds = flatten_to_bytes(fragments["text"])
            # Positions too close to the end of a fragment to start a full window get zero weight.
            sizes = np.diff(bounds)
            is_window = np.arange(len(data)) + length <= np.repeat(bounds[1:], sizes)
            weights = np.repeat(fragments["copies"].to_numpy(), sizes) * is_window
            repeated = np.flatnonzero(
                is_window & (count_substring_occurrences(data, weights, length) > 1)
            )
            fragment_idx = np.searchsorted(bounds, repeated, "right") - 1
            is_span_start = run_start_mask(
                repeated - np.arange(len(repeated))
            ) | run_start_mask(fragment_idx)
            offsets = np.int32(repeated - bounds[fragment_idx])
            yield pa.record_batch(
                {
                    "digest": fragments["digest"].take(fragment_idx[is_span_start]),
                    "start": offsets[is_span_start],
                    "end": offsets[np.roll(is_span_start, -1)] + length,
                }
            )
