"""Copy invalid raw rows to a quarantine table for inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from searchtide.analytics.hygiene import flag_bad_rows
from searchtide.keywords import MARKETING, Keywords
from searchtide.sources.layers import overwrite

log = logging.getLogger(__name__)


def quarantine_bad_rows(
    raw_df: DataFrame, path: str, keywords: Keywords = MARKETING
) -> DataFrame:
    """Overwrite the table at ``path`` with the raw rows that fail validation and read it back."""
    invalid_df = flag_bad_rows(raw_df, keywords)
    log.info(
        "quarantine: %d raw rows are listed in %s", overwrite(invalid_df, path), path
    )
    return raw_df.sparkSession.read.schema(invalid_df.schema).parquet(path)
