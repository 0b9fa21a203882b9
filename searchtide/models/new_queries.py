"""Text classification of newly seen related queries into tracked keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, get, lit

from searchtide.models.wording import WordModel
from searchtide.operators.related import listed_queries, filter_tracked_queries
from searchtide.scratch import materialize_with_metrics


def classify_new_queries(
    related: DataFrame, responses: DataFrame, tracked: Sequence[str]
) -> DataFrame:
    """Predict the keyword of each query that appears in responses but not in the stored layer.

    The model is trained on the stored layer only. ``listed_under_prediction`` is true when any
    response lists the query under the predicted keyword, so its mean is the model's accuracy on
    unseen queries.
    """
    labels = lit(list(tracked)).cast("array<string>")
    label = array_position(labels, col("source_keyword")) - 1
    examples = (
        filter_tracked_queries(related, tracked)
        .select("query", label.alias("label"))
        .distinct()
    )
    examples, metrics = materialize_with_metrics(examples, "examples", count=count("*"))
    model = WordModel.fit(examples, max(len(tracked), 1))

    # Return no predictions when there are no training examples.
    responses_to_score = responses if metrics["count"] else responses.limit(0)
    listed_under = array(*(F.max(col("keyword") == keyword) for keyword in tracked))
    new_queries = (
        listed_queries(responses_to_score, tracked)
        .groupBy("query")
        .agg(listed_under.cast("array<boolean>").alias("listed_under"))
        .join(examples, "query", "left_anti")
    )
    return model.predict(new_queries).select(
        "query",
        get(labels, "label").alias("predicted_keyword"),
        "confidence",
        get("listed_under", "label").alias("listed_under_prediction"),
    )
