"""Cross-scope comparisons. These use keyword shares because score scales differ between scopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, get, grouping_id, lit

from searchtide.functions.scores import total_interest
from searchtide.functions.text import extract_country_code
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.clean import clean_rows
from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.reshape import unpivot_keywords


def compute_scope_shares(raw: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Return one row per scope with positive interest, with keyword shares in the score columns."""
    sums = (F.sum(column).alias(column) for column in keywords.columns)
    total = total_interest(keywords)
    return (
        clean_rows(raw, keywords)
        .groupBy("scope_id")
        .agg(*sums)
        .filter(total > 0)
        .select(
            "scope_id",
            *((col(column) / total).alias(column) for column in keywords.columns),
        )
    )


def market_share_rollup(
    raw: DataFrame, scopes: DataFrame, keywords: Keywords = MARKETING
) -> DataFrame:
    """Average keyword shares by country and search property, by each alone, and overall."""
    grouping_levels = lit(["country_property", "country", "property", "all"])
    share_cube = (
        compute_scope_shares(raw, keywords)
        .join(scopes, "scope_id", "left")
        .withColumn("country", extract_country_code(col("geo")))
        .cube("country", "search_property")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("grouping_level"),
            count("*").alias("scopes"),
            *(avg(column).alias(column) for column in keywords.columns),
        )
    )
    return unpivot_keywords(
        share_cube,
        ["grouping_level", "country", "search_property"],
        keywords,
        lambda column: {"scopes": col("scopes"), "avg_share": col(column)},
    )


def top_scopes_per_keyword(
    raw: DataFrame, scopes: DataFrame, keywords: Keywords = MARKETING, n: int = 10
) -> DataFrame:
    """Return the top ``n`` scopes in ``scopes`` by share for each keyword and search property."""
    enriched = compute_scope_shares(raw, keywords).join(scopes, "scope_id")
    shares = unpivot_keywords(
        enriched, scopes.columns, keywords, lambda column: {"share": col(column)}
    )
    group_cols = ["keyword", "search_property"]
    ranked = top_n_per_group(
        shares, group_cols, [desc("share"), "scope_id"], n, "scope_rank"
    )
    return ranked.select(
        *group_cols, "scope_rank", "scope_id", "geo", "category", "share"
    )
