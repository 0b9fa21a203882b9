"""Queries that run the machine learning models with their default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.models import neighbours, new_queries, suggestions, themes
from searchtide.plans.models import (
    write_forecast_ranges,
    write_forecasts,
    write_segments,
)
from searchtide.scratch import create_scratch_dir
from searchtide.sources.landed import read_table, tracked_keywords


def interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two-week forecasts and return a backtest of the method on the latest two weeks."""
    raw_df = read_table(spark, data_dir, "raw_trends")
    return write_forecasts(raw_df, create_scratch_dir(spark, "forecast"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with 80% prediction intervals and check their coverage on the latest two weeks."""
    raw_df = read_table(spark, data_dir, "raw_trends")
    return write_forecast_ranges(raw_df, create_scratch_dir(spark, "forecast"))


def scope_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scope to one of six market segments and write segment sizes and mean shares."""
    raw_df = read_table(spark, data_dir, "raw_trends")
    return write_segments(raw_df, create_scratch_dir(spark, "segments"))


def approx_similar_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per scope by keyword mix and weekly seasonality."""
    profiles_df = neighbours.weekly_profiles(read_table(spark, data_dir, "raw_trends"))
    return neighbours.nearest_scopes(profiles_df)


def new_query_keyword_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tracked keyword for each previously unseen query from its text."""
    return new_queries.classify_new_queries(
        read_table(spark, data_dir, "raw_related"),
        read_table(spark, data_dir, "related_responses"),
        tracked_keywords(spark, data_dir),
    )


def related_query_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new queries per list from similar lists, flagging those that appear later."""
    keywords_df = tracked_keywords(spark, data_dir)
    suggestions_df = suggestions.suggest_queries(
        read_table(spark, data_dir, "raw_related"), keywords_df
    )
    responses_df = read_table(spark, data_dir, "related_responses")
    return suggestions.with_seen_later(suggestions_df, responses_df, keywords_df)


def related_query_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit themes to the text of all related queries and return each scope's theme distribution."""
    related_df = read_table(spark, data_dir, "raw_related")
    return themes.compute_theme_shares(related_df, themes.fit_themes(related_df))
