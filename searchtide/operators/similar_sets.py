"""Cluster sets by transitive Jaccard similarity without enumerating all pairs of a frequent token.

Sets are rows of ``(set_id, size, token)``. Two sets are similar if they share at least
``min_shared`` tokens and their Jaccard similarity is at least ``threshold``. A token's frequency
(the ``crowd`` column) is the number of sets that contain it.

A rare token pairs each set with only a few others, so these co-occurrences are counted directly,
at a cost linear in the input regardless of set size. Only the frequent tokens of such a pair need
to be looked up. That leaves the pairs that share only frequent tokens.

A set needs some minimum overlap ``t`` with any similar set, so it can omit ``t - 1`` tokens from
the index without missing a match. It omits its most frequent ones. This is the prefix filter of
Chaudhuri et al., "A Primitive Operator for Similarity Joins" (2006).

For each token, a few probe sets at a time are compared with the sets of other clusters and then
removed from that token's index entries. Clusters are merged after each pass, and a token is done
once all its sets are in one cluster. Many similar sets therefore cost one comparison per set
rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from searchtide.functions.scores import sum_columns
from searchtide.operators.components import connected_components
from searchtide.operators.joins import skew_join
from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.parts import repartition_by_size
from searchtide.scratch import discard, materialize, materialize_with_metrics

_SMALL_CROWD = 64
# Factor by which the number of probes per token grows after each pass.
_PROBE_GROWTH = 8
_SETS_PER_BLOCK = 256
_BITMAP_WORDS = 4


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard similarity and token overlap for two sets to be similar."""

    threshold: Fraction
    min_shared: int = 1

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (overlap >= self.min_shared) & (
            overlap * denominator >= (size_a + size_b - overlap) * numerator
        )

    def reachable(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of ``size`` tokens can meet the threshold with this ``overlap``."""
        return self.holds(overlap, size, overlap)


def cluster_similar_sets(sets: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Return ``(node, root)`` for each non-root set; a cluster's root is its smallest set ID."""
    token_counts = sets.groupBy("token").agg(count("*").alias("crowd"))
    is_rare = col("crowd") <= _SMALL_CROWD
    shared_tokens, metrics = materialize_with_metrics(
        skew_join(sets, token_counts.filter(col("crowd") > 1), "token"),
        "sets",
        meetings=F.sum(when(is_rare, (col("crowd") - 1) / 2)),
        crowded=count_if(~is_rare),
    )
    rare_tokens = shared_tokens.filter(is_rare)
    frequent_tokens = shared_tokens.filter(~is_rare)
    pairs = materialize(
        _find_pairs_by_overlap(
            rare_tokens, frequent_tokens, similarity, metrics["meetings"] or 0
        ),
        "pairs",
    )
    is_confirmed = similarity.holds(col("counted"), col("a.size"), col("b.size"))
    edges = pairs.filter(is_confirmed).select(
        col("a.root").alias("a"), col("b.root").alias("b")
    )
    if metrics["crowded"]:
        edges = _links(pairs.filter(~is_confirmed), frequent_tokens, similarity).union(
            edges
        )
        prefix_index = _build_prefix_index(shared_tokens, similarity).filter(~is_rare)
        roots = _merge_by_frequent_tokens(
            prefix_index, frequent_tokens, connected_components(edges), similarity
        )
    else:
        roots = connected_components(edges)
    discard(shared_tokens, pairs)
    return roots


def _find_pairs_by_overlap(
    rare_tokens: DataFrame,
    crowded: DataFrame,
    similarity: SimilarityThreshold,
    meetings: float,
) -> DataFrame:
    """Return candidate pairs that share rare tokens, with that overlap in ``counted``."""
    frequent_counts = crowded.groupBy("set_id").agg(count("*").alias("rest"))
    postings = skew_join(rare_tokens, frequent_counts, "set_id", "left").fillna(
        {"rest": 0}
    )
    columns = "set_id", "size", "rest"
    a, b = (
        postings.selectExpr("token", *(f"{name} {name}_{side}" for name in columns))
        for side in "ab"
    )
    sizes = col("size_a"), col("size_b")
    matches = skew_join(a, b, "token").filter(
        (col("set_id_a") < col("set_id_b")) & similarity.holds(least(*sizes), *sizes)
    )
    matches = matches.select(
        "set_id_a", "set_id_b", *sizes, least("rest_a", "rest_b").alias("rest")
    )
    pairs = (
        repartition_by_size(matches, ["set_id_a", "set_id_b"], meetings)
        .groupBy(matches.columns)
        .count()
    )
    endpoints = (
        f"struct(size_{side} AS size, set_id_{side} AS set_id, set_id_{side} AS root) {side}"
        for side in "ab"
    )
    is_candidate = similarity.holds(col("count") + col("rest"), *sizes)
    return pairs.filter(is_candidate).selectExpr(*endpoints, "count AS counted")


def _merge_by_frequent_tokens(
    postings: DataFrame,
    crowded: DataFrame,
    roots: DataFrame,
    similarity: SimilarityThreshold,
) -> DataFrame:
    """Merge clusters in ``roots`` whose sets are similar on frequent (``crowded``) tokens alone."""
    postings = _materialize_with_roots(postings, roots)
    probes_per_token = 1
    while not (
        unresolved := materialize(_filter_multi_group_tokens(postings), "contested")
    ).isEmpty():
        minority_postings = unresolved.filter(col("root") != col("main"))
        probes = top_n_per_group(
            minority_postings, ["token"], ["size", "set_id"], probes_per_token, "turn"
        )
        probes = materialize(probes, "probes")
        candidates = _generate_candidate_pairs(
            unresolved, probes, similarity
        ).withColumn("counted", lit(0))
        roots = connected_components(
            _links(candidates, crowded, similarity).union(roots)
        )
        remaining = unresolved.join(probes, ["token", "set_id"], "left_anti").select(
            postings.columns
        )
        remaining = _materialize_with_roots(remaining, roots)
        discard(postings, unresolved, probes)
        postings = remaining
        probes_per_token = probes_per_token * _PROBE_GROWTH
    discard(postings, unresolved)
    return roots


def _materialize_with_roots(postings: DataFrame, roots: DataFrame) -> DataFrame:
    joined = postings.drop("root").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return materialize(
        joined.withColumn("root", coalesce("root", "set_id")), "prefixes"
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Return each set's prefix tokens, with columns that bound its overlap with another set.

    ``room`` counts the set's tokens that are at least as frequent as this one, and ``bitmap`` has
    a bit flipped for each token. Both come from a histogram of token frequencies, so a very large
    set is never sorted in one task.
    """
    bit_index = f"pmod(xxhash64(token), {64 * _BITMAP_WORDS})"
    words = {
        f"word_{i}": expr(
            f"if({bit_index} div 64 = {i}, shiftleft(1L, int({bit_index} % 64)), 0L)"
        )
        for i in range(_BITMAP_WORDS)
    }
    xor_aggs = (bit_xor(bit).alias(word) for word, bit in words.items())
    histogram = sets.groupBy("set_id", "size", "crowd").agg(
        count("*").alias("n"), *xor_aggs
    )
    set_window = Window.partitionBy("set_id")
    prefix_buckets = (
        histogram.withColumn("room", F.sum("n").over(set_window.orderBy(desc("crowd"))))
        .withColumn(
            "bitmap", array(*(bit_xor(word).over(set_window) for word in words))
        )
        .filter(similarity.reachable(col("room"), col("size")))
        .select("set_id", "crowd", "room", "bitmap")
    )
    return skew_join(sets, prefix_buckets, ["set_id", "crowd"])


def _filter_multi_group_tokens(postings: DataFrame) -> DataFrame:
    """Keep postings whose token spans several clusters, adding the largest one as ``main``."""
    cluster_counts = postings.groupBy("token", "root").count()
    token_stats = cluster_counts.groupBy("token").agg(
        F.max(struct("count", "root"))["root"].alias("main"), count("*").alias("groups")
    )
    return skew_join(
        postings, token_stats.filter(col("groups") > 1).drop("groups"), "token"
    )


def _generate_candidate_pairs(
    postings: DataFrame, probes: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Pair probes with sets of other clusters, pruning by an upper bound on their overlap.

    A pair only needs to be found under its rarest shared token, where the overlap cannot exceed
    either set's ``room``. A token's postings are split into blocks, and its probes are replicated
    to every block.
    """
    num_blocks = ceil(col("crowd") / _SETS_PER_BLOCK)
    a, b = (
        df.select("token", block.alias("block"), struct(*postings.columns).alias(side))
        for side, df, block in (
            ("a", postings, pmod(xxhash64("set_id"), num_blocks)),
            ("b", probes, explode(sequence(lit(0), num_blocks - 1))),
        )
    )
    size_a, size_b = col("a.size"), col("b.size")
    hamming_distance = sum_columns(
        expr(f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])") for i in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        "a.room", "b.room", floor((size_a + size_b - hamming_distance) / 2)
    )
    endpoints = [
        struct(f"{side}.size", f"{side}.set_id", f"{side}.root") for side in "ab"
    ]
    return (
        a.join(b, ["token", "block"])
        .filter(
            (col("a.root") != col("b.root"))
            & similarity.holds(max_overlap, size_a, size_b)
        )
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )


def _links(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Verify candidate pairs and return the distinct edges between the clusters of similar ones.

    A pair's overlap is its ``counted`` value plus the number of tokens it shares in ``sets``.
    """
    tokens = sets.select("set_id", "token")
    tokens_a = skew_join(candidates.select("*", "a.set_id"), tokens, "set_id")
    shared_tokens = skew_join(
        tokens_a.withColumn("set_id", col("b.set_id")), tokens, tokens.columns
    )
    return (
        shared_tokens.groupBy("a", "b", "counted")
        .agg((col("counted") + count("*")).alias("shared"))
        .filter(similarity.holds(col("shared"), col("a.size"), col("b.size")))
        .select(col("a.root").alias("a"), col("b.root").alias("b"))
        .distinct()
    )
