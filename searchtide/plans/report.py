"""Build the dashboard datasets for all scopes from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from searchtide.functions.dates import DateLike
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.related import top_related
from searchtide.operators.reshape import (
    SCOPE_KEYS,
    filter_dates,
    select_keywords,
    to_long,
)
from searchtide.operators.summaries import RangeSummary
from searchtide.scratch import materialize
from searchtide.sources.layers import write_new_parquet

log = logging.getLogger(__name__)


def write_trend_report(
    trends: DataFrame,
    related: DataFrame,
    tracked: Sequence[str],
    out_dir: str,
    *,
    start: DateLike | None = None,
    end: DateLike | None = None,
    selected: Iterable[str] | None = None,
    keywords: Keywords = MARKETING,
    by: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Write the six datasets as new Parquet directories in ``out_dir``; return the keyword summary.

    The date filter applies to every dataset except the related queries, which have no dates. The
    keyword filter applies only to the time series, so shares are always computed over all keywords.
    """
    in_range_df = filter_dates(select_keywords(trends, None, keywords, by), start, end)
    stats_df = materialize(
        RangeSummary.of(trends, start, end, keywords, by).stats, "report"
    )
    summary = RangeSummary(stats_df, keywords, by)
    datasets = {
        "kpi_cards": summary.kpi_summary(),
        "interest_series": to_long(in_range_df, selected, keywords, by),
        "keyword_means": summary.rank_keywords(),
        "keyword_shares": summary.keyword_shares(),
        "top_related": top_related(related, tracked, by=by),
        "rows_in_range": in_range_df,
    }

    def write_dataset(name: str) -> None:
        row_count = write_new_parquet(datasets[name], f"{out_dir}/{name}")
        log.info("report: wrote %d rows of %s", row_count, name)

    # Write concurrently so that small jobs can use the cores the large ones leave idle.
    spark = trends.sparkSession
    with ThreadPoolExecutor(len(datasets)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_dataset), name)
            for name in datasets
        ]
    for future in futures:
        future.result()
    return summary.keyword_summary()
