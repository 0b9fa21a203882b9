"""Filter and project raw related queries, which are ordered by ``line_no``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.reshape import SCOPE_KEYS

PANEL_SIZE = 10

# A related-query list is identified by its scope and source keyword.
RELATED_LIST_KEYS = ("scope_id", "source_keyword")


def filter_source(related: DataFrame, *labels: str) -> DataFrame:
    """Return rows whose ``source_keyword`` matches a label exactly, including case and spacing."""
    return related.filter(col("source_keyword").isin(*labels))


def project_related(related: DataFrame, by: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Select the grouping keys and the display columns ``query`` and ``value``."""
    return related.select(*by, "query", "value")


def top_related(
    related: DataFrame,
    labels: Sequence[str],
    n: int = PANEL_SIZE,
    by: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Return the first ``n`` queries per keyword in file order, regardless of ``value``."""
    group_keys = [*by, "source_keyword"]
    top_df = top_n_per_group(
        filter_source(related, *labels), group_keys, ["line_no"], n, "source_pos"
    )
    return project_related(top_df, [*group_keys, "source_pos"])


def filter_tracked_queries(related: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Return raw related rows that have a non-null query for a tracked keyword."""
    return filter_source(related, *tracked).filter(col("query").isNotNull())


def list_members(related: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Return the distinct queries per scope and tracked keyword."""
    return (
        filter_tracked_queries(related, tracked)
        .select(*RELATED_LIST_KEYS, "query")
        .distinct()
    )


def listed_queries(
    responses: DataFrame, tracked: Sequence[str], *keep: str
) -> DataFrame:
    """Explode tracked keywords' responses into one row per non-null query, with ``source_pos``."""
    entries = responses.filter(col("keyword").isin(*tracked)).select(
        *keep, "keyword", posexplode("top.query").alias("_index", "query")
    )
    return entries.filter(col("query").isNotNull()).select(
        *keep, "keyword", "query", (col("_index") + 1).alias("source_pos")
    )
