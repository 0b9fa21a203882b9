"""Ingest responses and return a sample of the written rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from searchtide.operators.ordered import top_n_per_group
from searchtide.operators.summaries import preview
from searchtide.plans import stages
from searchtide.plans.lake import Lake
from searchtide.scratch import materialize
from searchtide.sources.landed import tracked_keywords
from searchtide.sources.landing import Landing

log = logging.getLogger(__name__)


def ingest_with_samples(lake: Lake, landing_dir: str, n: int = 5) -> DataFrame:
    """Ingest both response types and return the first ``n`` rows per replaced scope and dataset.

    Samples are read back from the raw CSV and include the row count as ``saved_rows``. Trends are
    ordered by date and scores, related queries by line number. Columns that belong to the other
    dataset are null.
    """
    landing_zone = Landing(lake.spark, landing_dir, lake.keywords)
    tracked = tracked_keywords(lake.spark, landing_dir)
    trends_df = stages.ingest_trends(lake, landing_zone.read("interest")).layer
    related_df = stages.ingest_related(
        lake, landing_zone.read("related"), tracked
    ).layer
    log.info("trends: saved with the columns %s", ["week", *lake.keywords.labels])

    def sample_rows(df: DataFrame, dataset: str, order_by: Sequence[str]) -> DataFrame:
        replaced_df = df.filter("replaced")
        counts_df = replaced_df.groupBy("scope_id").agg(count("*").alias("saved_rows"))
        top_n_df = top_n_per_group(
            replaced_df, ["scope_id"], [*map(asc_nulls_last, order_by)], n, "sample_no"
        )
        value_cols = replaced_df.drop("scope_id", "replaced", "line_no").columns
        sample_df = top_n_df.join(counts_df, "scope_id").select(
            "scope_id",
            lit(dataset).alias("dataset"),
            "sample_no",
            "saved_rows",
            *value_cols,
        )
        sample_df = materialize(sample_df, "sample")
        log.info("%s: saved rows such as %s", dataset, preview(sample_df, n).collect())
        return sample_df

    parsed_trends_df = trends_df.withColumn("week", col("week").try_cast("date"))
    return sample_rows(
        parsed_trends_df, "trends", ["week", *lake.keywords.columns]
    ).unionByName(
        sample_rows(related_df, "related", ["line_no"]), allowMissingColumns=True
    )
