"""Structured Streaming jobs that incrementally update tables as requests and responses arrive."""

from searchtide.streaming.interest import (
    FetchChecks,
    GoldSnapshot,
    SilverHistory,
    TopKeywordCounts,
)
from searchtide.streaming.job import StreamJob
from searchtide.streaming.related import NewRelatedQueries
from searchtide.streaming.requests import RateLimitEpisodes, UnansweredFetches

__all__ = [
    "FetchChecks",
    "GoldSnapshot",
    "NewRelatedQueries",
    "RateLimitEpisodes",
    "SilverHistory",
    "StreamJob",
    "TopKeywordCounts",
    "UnansweredFetches",
]
