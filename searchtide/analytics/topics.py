"""Cluster related queries into topics by how often they co-occur in the same lists."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    struct,
)

from searchtide.operators.joins import skew_join
from searchtide.operators.related import RELATED_LIST_KEYS, list_members
from searchtide.operators.similar_sets import SimilarityThreshold, cluster_similar_sets
from searchtide.scratch import materialize

# Link two queries if they share at least two lists and have a Jaccard similarity of at least 1/4.
TOPIC_LINK_THRESHOLD = SimilarityThreshold(Fraction(1, 4), min_shared=2)


def related_topic_groups(
    related_df: DataFrame,
    tracked_keywords: Sequence[str],
    threshold: SimilarityThreshold = TOPIC_LINK_THRESHOLD,
) -> DataFrame:
    """Assign each query to a cluster of linked queries, labeled by its most frequent query."""
    members_df = list_members(related_df, tracked_keywords)
    counts_df = members_df.groupBy("query").agg(count("*").alias("list_count"))
    # Generated IDs can change between task attempts, so materialize them before use.
    queries_df = materialize(
        counts_df.withColumn("node", monotonically_increasing_id()), "queries"
    )

    candidates_df = queries_df.filter(col("list_count") >= threshold.min_shared)
    sets_df = skew_join(members_df, candidates_df, "query").select(
        col("node").alias("set_id"),
        col("list_count").alias("size"),
        concat_ws("/", *RELATED_LIST_KEYS).alias("token"),
    )
    roots_df = cluster_similar_sets(sets_df, threshold)

    assignments_df = queries_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters_df = assignments_df.groupBy("root").agg(
        F.min(struct(-col("list_count"), "query"))["query"].alias("group_query"),
        count("*").alias("group_size"),
    )
    return skew_join(assignments_df, clusters_df, "root").select(
        "query", "list_count", "group_query", "group_size"
    )
