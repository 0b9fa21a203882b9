"""Detect license notices in documents, using only DataFrame operations.

Texts are normalized to word shingles of lowercase letters and digits, so matching ignores case,
punctuation, comment markers and line breaks. Templates are split into segments, and documents into
windows that overlap enough for any segment to fit in one. A template is a candidate if one of its
segments shares a MinHash band with a window. Candidates are then verified by computing the exact
containment of the template's shingles.

Shingles that appear in no template are filtered out of the windows. This can only increase a
window's similarity to a segment, and it avoids MinHashing or shuffling most of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    exists,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtide.llm.corpus import DOC_KEY, select_keyed_texts
from searchtide.operators.joins import skew_join
from searchtide.scratch import discard, materialize

# Sizes in shingles. A window spans two strides, so any segment of stride + 1 shingles fits in one.
_STRIDE = 4
_WINDOW = 2 * _STRIDE
_SEGMENT_LENGTH = _STRIDE + 1
# Enough for the full texts of over a thousand licenses. Larger template sets use a shuffle join.
_MAX_BROADCAST_SHINGLES = 4_000_000


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters that keep the false negative probability at or below ``miss``.

    A passage that contains a fraction ``containment`` of a template contains at least that fraction
    of some segment. Unless words were inserted into that segment, it lies within one window, which
    gives a minimum Jaccard similarity J. A signature split into b bands of r rows then misses the
    match with probability ``(1 - J**r)**b``.
    """

    containment: float
    miss: float

    def least_similarity(self, segment_size: int) -> float:
        overlap = math.ceil(self.containment * segment_size - 1e-9)
        return overlap / (_WINDOW + segment_size - overlap)

    @property
    def hashes(self) -> int:
        """The signature length needed for the least similar segment with one row per band."""
        min_similarity = min(map(self.least_similarity, range(1, _SEGMENT_LENGTH + 1)))
        return math.ceil(math.log(self.miss) / math.log(1 - min_similarity))

    def miss_probability(self, segment_size: int, rows: int) -> float:
        return (1 - self.least_similarity(segment_size) ** rows) ** (
            self.hashes // rows
        )

    def rows(self, segment_size: int) -> int:
        """Return the largest (most selective) band size that meets the ``miss`` bound."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            rows
            for rows in band_sizes
            if self.miss_probability(segment_size, rows) <= self.miss
        )


def find_license_notices(
    docs: DataFrame,
    templates: DataFrame,
    *,
    shingle_words: int = 5,
    containment: float = 0.8,
    miss: float = 1e-4,
    max_gap: int = 50,
) -> DataFrame:
    """Return the key, ``license``, ``containment`` and word span of each document-template match.

    ``templates`` has ``license`` and ``text`` columns. A template shorter than ``shingle_words``
    words forms a single shingle. Templates with no words or a null license are ignored, and
    duplicates count once. A template matches a passage that contains at least the fraction
    ``containment`` of its distinct shingles, each within ``max_gap`` words of the previous one.
    The passage with the highest containment is reported as the word range ``[start, end)``, with
    ties going to the earliest. Null and empty texts never match.
    """
    if shingle_words < 1 or not 0 < containment <= 1 or not 0 < miss < 1:
        raise ValueError(
            "shingle_words must be positive, and containment and miss be fractions"
        )
    template_shingles = materialize(
        _template_shingles(templates, shingle_words), "templates"
    )
    doc_shingles = materialize(
        _find_matching_shingles(docs, template_shingles), "known-shingles"
    )
    candidates = _find_candidate_pairs(
        doc_shingles, template_shingles, LshBanding(containment, miss)
    )

    distinct_shingles = template_shingles.select(
        "template", "license", "shingle"
    ).distinct()
    distinct_shingles = distinct_shingles.withColumn(
        "size", count("*").over(Window.partitionBy("template"))
    )
    matches = skew_join(
        doc_shingles,
        skew_join(candidates, distinct_shingles, "template"),
        [*DOC_KEY, "shingle"],
    )
    pair_key = [*DOC_KEY, "template"]
    position_window = Window.partitionBy(pair_key).orderBy("position")
    exceeds_gap = col("position") - lag("position").over(position_window) > max_gap
    passages = (
        matches.withColumn("is_far", exceeds_gap)
        .withColumn("passage", count_if("is_far").over(position_window))
        .groupBy(*pair_key, "license", "passage")
        .agg(
            (count_distinct("shingle") / F.max("size")).alias("containment"),
            F.min("position").alias("start"),
            F.max(col("position") + col("width")).alias("end"),
        )
        .filter(col("containment") >= containment)
    )
    rank = row_number().over(
        Window.partitionBy(pair_key).orderBy(desc("containment"), "start")
    )
    best_passages = passages.withColumn("place", rank).filter(col("place") == 1)
    notices = materialize(
        best_passages.select(*DOC_KEY, "license", "containment", "start", "end"),
        "notices",
    )
    discard(template_shingles, doc_shingles)
    return notices


def scan_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and ordered ``notices`` for each row of ``docs``.

    ``notices`` is the output of ``find_license_notices``. Where notices mostly overlap, as with two
    versions of one license, only those with the highest containment are kept. Documents with no
    notices get empty arrays, and duplicate rows get identical results.
    """
    sorted_notices = sort_array(
        collect_set(struct("start", "end", "license", "containment"))
    )

    def is_best_match(notice: Column) -> Column:
        def supersedes(other: Column) -> Column:
            end = least(notice["end"], other["end"])
            overlap = end - greatest(notice["start"], other["start"])
            mostly_overlaps = 2 * overlap > notice["end"] - notice["start"]
            return mostly_overlaps & (other["containment"] > notice["containment"])

        return ~exists("notices", supersedes)

    doc_notices = notices.groupBy(*DOC_KEY).agg(sorted_notices.alias("notices"))
    doc_notices = doc_notices.withColumn("notices", F.filter("notices", is_best_match))
    notices_or_empty = coalesce("notices", array())
    return skew_join(
        select_keyed_texts(docs).select(*DOC_KEY), doc_notices, DOC_KEY, "left"
    ).select(
        "doc_id",
        sort_array(array_distinct(notices_or_empty["license"])).alias("licenses"),
        notices_or_empty.alias("notices"),
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _explode_shingles(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``words`` into shingles of ``width`` words, one row per start ``position``."""
    last_position = size("words") - col("width")
    positions = explode(when(last_position >= 0, sequence(lit(0), last_position)))
    shingle = concat_ws(" ", F.slice("words", col("position") + 1, col("width")))
    exploded = texts.withColumn("position", positions)
    return exploded.select(
        *passthrough_cols, "width", "position", shingle.alias("shingle")
    )


def _template_shingles(templates: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = (
        templates.select("license", _extract_words().alias("words")).dropna().distinct()
    )
    tokenized = tokenized.filter(size("words") > 0).withColumns(
        {
            "template": xxhash64("license", "words"),
            "width": least(size("words"), lit(shingle_words)),
        }
    )
    return _explode_shingles(tokenized, "template", "license")


def _find_matching_shingles(docs: DataFrame, template_shingles: DataFrame) -> DataFrame:
    """Return the document shingles whose hash matches that of a template shingle."""
    digest = xxhash64("shingle").alias("digest")
    template_digests = template_shingles.select(digest)
    widths, n_shingles = template_shingles.agg(collect_set("width"), count("*")).first()
    if n_shingles <= _MAX_BROADCAST_SHINGLES:
        template_digests = broadcast(template_digests)
    texts = select_keyed_texts(docs).select(*DOC_KEY, _extract_words().alias("words"))
    texts = texts.withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
    shingles = _explode_shingles(texts, *DOC_KEY).select("*", digest)
    return (
        shingles.join(template_digests, "digest", "left_semi").drop("digest").distinct()
    )


def _find_candidate_pairs(
    doc_shingles: DataFrame, template_shingles: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return the document key and ``template`` pairs that collide in at least one LSH band."""
    band_sizes = [
        banding.rows(segment_size) for segment_size in range(1, _SEGMENT_LENGTH + 1)
    ]
    members = collect_set(xxhash64("shingle")).alias("members")
    segments = template_shingles.groupBy(
        "template", floor(col("position") / _SEGMENT_LENGTH)
    ).agg(members)
    segments = _explode_minhash_bands(
        segments, banding, array(element_at(lit(band_sizes), size("members")))
    )
    stride_index = floor(col("position") / _STRIDE)
    windows = doc_shingles.withColumn(
        "window", explode(array(stride_index - 1, stride_index))
    )
    windows = windows.groupBy(*DOC_KEY, "width", "window").agg(members)
    windows = windows.select(*DOC_KEY, sort_array("members").alias("members"))

    # Notices are boilerplate, so deduplicate the windows before computing MinHash signatures.
    window_bands = _explode_minhash_bands(
        windows.select("members").distinct(), banding, lit(sorted(set(band_sizes)))
    )
    collisions = skew_join(
        window_bands, segments.select("band", "template").distinct(), "band"
    )
    collisions = collisions.select("members", "template").distinct()
    return (
        skew_join(windows, collisions, "members")
        .select(*DOC_KEY, "template")
        .distinct()
    )


def _explode_minhash_bands(
    shingle_sets: DataFrame, banding: LshBanding, band_sizes: Column
) -> DataFrame:
    """Return one row per ``band`` of the MinHash signature of ``members``, for each band size."""

    def min_hash(seed: Column) -> Column:
        return array_min(transform("members", lambda member: xxhash64(seed, member)))

    rows = col("rows")
    signature = transform(sequence(lit(1), lit(banding.hashes)), min_hash)
    starts = sequence(lit(1), banding.hashes - rows + 1, rows)
    bands = transform(
        starts, lambda start: xxhash64(start, F.slice("signature", start, rows))
    )
    signatures = shingle_sets.withColumn("signature", signature).withColumn(
        "rows", explode(band_sizes)
    )
    return signatures.select(*shingle_sets.columns, explode(bands).alias("band"))
