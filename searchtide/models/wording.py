"""A bag-of-words naive Bayes classifier for queries, backed by a DataFrame.

The vocabulary grows with the data, so it stays distributed: fitting is one aggregation and
prediction is one join, with no vocabulary size limit and no feature hashing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    lit,
    log,
    posexplode,
    zip_with,
)

from searchtide.functions.text import query_words
from searchtide.operators.joins import skew_join
from searchtide.scratch import materialize_with_metrics

_SMOOTHING = 0.1

# Log-likelihoods are summed as fixed-point integers so that row order cannot affect the result.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class WordModel:
    """A fitted model: each word's log-likelihood per class (``evidence``) and the class log priors."""

    words: DataFrame
    priors: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, num_classes: int) -> WordModel:
        """Fit the model on rows of ``query`` and zero-based ``label``."""
        words = query_words(col("query"))
        tokens = examples.select("label", posexplode(words).alias("n", "word"))
        class_conditions = [col("label") == label for label in range(num_classes)]
        counts = tokens.groupBy("word").agg(
            array(*map(count_if, class_conditions)).alias("uses"),
            array(
                *(count_if(in_class & (col("n") == 0)) for in_class in class_conditions)
            ).alias("queries"),
        )
        class_totals = {
            name: array(
                *(
                    coalesce(F.sum(col(name)[label]), lit(0))
                    for label in range(num_classes)
                )
            )
            for name in ("uses", "queries")
        }
        counts, metrics = materialize_with_metrics(
            counts, "words", vocabulary=F.count("*"), **class_totals
        )

        smoothed_totals = lit(
            [total + _SMOOTHING * metrics["vocabulary"] for total in metrics["uses"]]
        )
        log_likelihoods = zip_with(
            "uses",
            smoothed_totals,
            lambda count, total: (
                log((count + _SMOOTHING) / total) * _FIXED_POINT_SCALE
            ).cast("bigint"),
        )
        priors = [
            math.log(num_queries) if num_queries else -math.inf
            for num_queries in metrics["queries"]
        ]
        if not metrics["vocabulary"]:
            priors = [0.0] * num_classes
        return cls(counts.select("word", log_likelihoods.alias("evidence")), priors)

    def predict(self, queries: DataFrame) -> DataFrame:
        """Add the predicted ``label``, ``confidence`` and ``known_words`` count to distinct queries."""
        tokens = queries.withColumn("word", explode_outer(query_words(col("query"))))
        scores = (
            coalesce(F.sum(col("evidence")[label]), lit(0)) / _FIXED_POINT_SCALE + prior
            for label, prior in enumerate(self.priors)
        )
        scored = (
            skew_join(tokens, self.words, "word", "left")
            .groupBy(queries.columns)
            .agg(
                array(*scores).alias("scores"), F.count("evidence").alias("known_words")
            )
        )
        max_score = array_max("scores")
        softmax_denominator = aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        return scored.select(
            *queries.columns,
            (array_position("scores", max_score) - 1).cast("int").alias("label"),
            (1 / softmax_denominator).alias("confidence"),
            "known_words",
        )
