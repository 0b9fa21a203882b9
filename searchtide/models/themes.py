"""Topic modelling that groups related queries into themes by their words.

Themes are bootstrapped from seed words by self-training. Queries containing a seed train a word
model, which labels every query with an in-vocabulary word, and those labels train the next model.
A theme therefore expands to co-occurring words. Queries are deduplicated, so each counts once
regardless of how many lists contain it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    nullifzero,
    sort_array,
    struct,
    transform,
    when,
)

from searchtide.functions.text import query_words
from searchtide.models.wording import WordModel
from searchtide.operators.joins import skew_join
from searchtide.operators.ordered import top_n_per_group
from searchtide.scratch import materialize

# Fallback theme for queries that share no word with any learned theme.
OTHER_THEME_ID, OTHER_THEME = 0, "(other)"


class Themes(NamedTuple):
    """Fitted themes: each distinct query's ``theme_id``, and each ``theme_id``'s ``theme`` name."""

    queries: DataFrame
    names: DataFrame


def fit_themes(
    related: DataFrame,
    count: int = 12,
    num_iterations: int = 2,
    words_per_name: int = 3,
) -> Themes:
    """Fit up to ``count`` themes, numbered from 1 and named after their most distinctive words."""
    queries = materialize(related.select("query").dropna().distinct(), "queries")
    seeds = _select_seed_words(queries, count)
    # Seeds are ordered from common to rare. A query takes its rarest seed, the most informative one.
    seed_array = lit(seeds).cast("array<string>")
    seed_positions = transform(
        query_words(col("query")), lambda word: array_position(seed_array, word)
    )
    labelled = queries.withColumn("label", nullifzero(array_max(seed_positions)) - 1)
    for _ in range(num_iterations if seeds else 0):
        model = WordModel.fit(labelled.filter(col("label").isNotNull()), len(seeds))
        labelled = model.predict(queries).withColumn(
            "label", when(col("known_words") > 0, col("label"))
        )
    theme_id = coalesce(col("label") + 1, lit(OTHER_THEME_ID)).alias("theme_id")
    labelled = materialize(labelled.select("query", theme_id), "themes")
    return Themes(labelled, _name_themes(labelled, words_per_name))


def compute_theme_shares(related: DataFrame, themes: Themes) -> DataFrame:
    """Count distinct ``queries`` per scope and theme, with their ``share`` of the scope's total."""
    scope_queries = related.select("scope_id", "query").dropna().distinct()
    counts = (
        skew_join(scope_queries, themes.queries, "query")
        .groupBy("scope_id", "theme_id")
        .agg(F.count("*").alias("queries"))
    )
    # Safe to broadcast: there is one row per theme, and the caller sets the number of themes.
    return counts.join(broadcast(themes.names), "theme_id", "left").select(
        "scope_id",
        "theme_id",
        coalesce("theme", lit(OTHER_THEME)).alias("theme"),
        "queries",
        expr("queries / sum(queries) OVER (PARTITION BY scope_id)").alias("share"),
    )


def _select_seed_words(queries: DataFrame, count: int) -> list[str]:
    """Select up to ``count`` seed words, with each query voting for its globally most frequent word.

    A word that always co-occurs with a more frequent one gets no votes, which keeps a single phrase
    from producing several seeds.
    """
    tokens = _explode_query_words(queries)
    votes = (
        skew_join(tokens, tokens.groupBy("word").count(), "word", "left")
        .groupBy("query")
        .agg(F.max(struct("count", "word"))["word"].alias("word"))
        .groupBy("word")
        .count()
    )
    return [row.word for row in votes.orderBy(desc("count"), "word").take(count)]


def _name_themes(labelled: DataFrame, words_per_name: int) -> DataFrame:
    """Name each theme after its top words, ranked by frequency and exclusivity to the theme."""
    tokens = _explode_query_words(labelled.filter(col("theme_id") != OTHER_THEME_ID))
    distinctiveness = expr("pow(count, 2) / sum(count) OVER (PARTITION BY word)")
    scored = (
        tokens.groupBy("theme_id", "word")
        .count()
        .withColumn("telling", distinctiveness)
    )
    top_words = top_n_per_group(
        scored, ["theme_id"], [desc("telling"), "word"], words_per_name, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme_id").agg(
        array_join(sorted_words, ", ").alias("theme")
    )


def _explode_query_words(queries: DataFrame) -> DataFrame:
    return queries.withColumn("word", explode(query_words(col("query"))))
