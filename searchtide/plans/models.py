"""Jobs that fit a model on raw trends and write its outputs to a given directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from searchtide.analytics.markets import compute_scope_shares
from searchtide.keywords import MARKETING, Keywords
from searchtide.models import forecast, intervals, segments
from searchtide.operators.clean import compute_daily_scores
from searchtide.scratch import stored_briefly
from searchtide.sources.layers import write_new_parquet

log = logging.getLogger(__name__)


def write_forecasts(
    raw: DataFrame, out_dir: str, keywords: Keywords = MARKETING
) -> DataFrame:
    """Write ``ahead`` (next two weeks) and ``backtest`` (last two weeks); return the backtest."""
    with stored_briefly(compute_daily_scores(raw, keywords), "days") as daily_df:
        _write_and_read_back(
            forecast.forecast_ahead(daily_df, keywords), out_dir, "ahead"
        )
        return _write_and_read_back(
            forecast.backtest(daily_df, keywords), out_dir, "backtest"
        )


def write_forecast_ranges(
    raw: DataFrame,
    out_dir: str,
    keywords: Keywords = MARKETING,
    coverage: float = intervals.COVERAGE,
) -> DataFrame:
    """Like ``write_forecasts``, adding prediction intervals and their evaluation in ``quality``."""
    with stored_briefly(compute_daily_scores(raw, keywords), "days") as daily_df:
        _write_and_read_back(
            intervals.forecast_with_intervals(daily_df, keywords, coverage),
            out_dir,
            "ahead",
        )
        backtest_df = _write_and_read_back(
            intervals.backtest_with_intervals(daily_df, keywords, coverage),
            out_dir,
            "backtest",
        )
    _write_and_read_back(intervals.evaluate_intervals(backtest_df), out_dir, "quality")
    return backtest_df


def write_segments(
    raw: DataFrame, out_dir: str, keywords: Keywords = MARKETING
) -> DataFrame:
    """Write ``segments`` (cluster sizes and mean shares) and ``scopes``; return ``scopes``."""
    clustering = segments.cluster_scopes(compute_scope_shares(raw, keywords), keywords)
    _write_and_read_back(clustering.segments, out_dir, "segments")
    return _write_and_read_back(clustering.scopes, out_dir, "scopes")


def _write_and_read_back(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir}/{name}"
    log.info("wrote %d rows to %s", write_new_parquet(df, path), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
