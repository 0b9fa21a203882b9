"""Summary metrics for the dashboard.

These accept any wide trends table without cleaning it: duplicate, incomplete and out-of-range rows
are all included. Each is a single aggregation over the wide rows, reshaped afterwards. With
``by=()`` the whole table is treated as one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from searchtide.functions.dates import DateLike
from searchtide.functions.scores import sum_columns, rounded_mean
from searchtide.keywords import MARKETING, Keyword, Keywords
from searchtide.operators.reshape import SCOPE_KEYS, parse_week_date, in_date_range


def row_count(rows: DataFrame, by: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Count the rows in each group, including duplicates."""
    return rows.groupBy(*by).agg(F.count("*").alias("row_count"))


class RowCounter:
    """Counts ``rows`` while another action consumes them, avoiding a separate scan.

    For reporting only: rows that Spark recomputes after losing an executor may be counted twice.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._uncounted = rows
        self._seen = Observation()
        self.rows = rows.observe(self._seen, F.count("*").alias("rows"))

    def count(self) -> int:
        """Return the row count. Call this only after the action has run."""
        try:
            return self._seen.get["rows"]
        except (KeyError, Py4JJavaError):
            # Spark prunes empty branches from the plan, along with their observed metrics.
            return self._uncounted.count()


def null_count(
    rows: DataFrame, column: str, by: Sequence[str] = SCOPE_KEYS
) -> DataFrame:
    """Count the rows in which ``column`` is null."""
    return rows.groupBy(*by).agg(count_if(col(column).isNull()).alias("null_count"))


def date_bounds(trends: DataFrame, by: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Return the earliest and latest parseable dates, which form a report's default range."""
    week = parse_week_date(trends)
    return trends.groupBy(*by).agg(
        F.min(week).alias("first_week"), F.max(week).alias("last_week")
    )


def peak_score(
    trends: DataFrame, column: str, by: Sequence[str] = SCOPE_KEYS
) -> DataFrame:
    """Return the maximum score in ``column``, or null if there are no scores."""
    return trends.groupBy(*by).agg(F.max(column).alias("peak_score"))


def mean_score(
    trends: DataFrame, column: str, by: Sequence[str] = SCOPE_KEYS
) -> DataFrame:
    """Return the mean score in ``column``, or null if there are no scores."""
    return trends.groupBy(*by).agg(avg(column).alias("mean_score"))


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the preview is deterministic."""
    return rows.orderBy(
        *(asc_nulls_last(f"`{column}`") for column in rows.columns)
    ).limit(n)


class RangeSummary:
    """KPIs and per-keyword means, ranks, totals and shares over a date range.

    All are derived from ``stats``, which has one row per group. A group with no rows in the range
    is retained, with zero totals and null means.
    """

    def __init__(self, stats: DataFrame, keywords: Keywords, by: Sequence[str]) -> None:
        self.stats = stats
        self.keywords = keywords
        self.by = by

    @classmethod
    def of(
        cls,
        trends: DataFrame,
        start: DateLike | None = None,
        end: DateLike | None = None,
        keywords: Keywords = MARKETING,
        by: Sequence[str] = SCOPE_KEYS,
    ) -> RangeSummary:
        """Summarize the rows with a parseable date from ``start`` to ``end``, inclusive."""
        dated_df = trends.withColumn(
            "week",
            when(in_date_range(trends, start, end), col("week").try_cast("date")),
        )
        aggregations = [
            F.count("week").alias("days_tracked"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        ]
        for column in keywords.columns:
            score = when(col("week").isNotNull(), col(column))
            aggregations += [
                coalesce(F.sum(score), lit(0)).alias(f"{column}_total"),
                F.count(score).alias(f"{column}_count"),
                F.max(score).alias(f"{column}_peak"),
            ]
        return cls(dated_df.groupBy(*by).agg(*aggregations), keywords, by)

    def kpi_summary(self, focus: str | None = None) -> DataFrame:
        """Return the in-range row count and the focus keyword's peak and rounded mean scores."""
        keyword = self.keywords.focus(focus)
        total = col(f"{keyword.column}_total")
        count = col(f"{keyword.column}_count")
        return self.stats.select(
            *self.by,
            "days_tracked",
            col(f"{keyword.column}_peak").alias("peak_score"),
            rounded_mean(total, count).alias("avg_score"),
            lit(keyword.name).alias("focus_keyword"),
        )

    def keyword_summary(self) -> DataFrame:
        """Return one row per keyword, ranked by descending mean, nulls last and ties by name."""
        ranking = sort_array(array(*map(_build_ranking_struct, self.keywords)))
        grand_total = sum_columns(
            col(f"{column}_total") for column in self.keywords.columns
        )
        return self.stats.select(
            "*", posexplode(ranking).alias("place", "entry")
        ).select(
            *self.by,
            "entry.keyword",
            "first_week",
            "last_week",
            "entry.avg_interest",
            (col("place") + 1).alias("keyword_rank"),
            "entry.total_interest",
            try_divide("entry.total_interest", grand_total).alias("share"),
        )

    def keyword_means(self) -> DataFrame:
        """Return each keyword's mean score."""
        return self._per_keyword("avg_interest")

    def rank_keywords(self) -> DataFrame:
        """Return keyword means and ranks. Each group's rows are contiguous, highest mean first."""
        return self._per_keyword("avg_interest", "keyword_rank")

    def keyword_totals(self) -> DataFrame:
        """Return each keyword's total score over the range."""
        return self._per_keyword("total_interest")

    def keyword_shares(self) -> DataFrame:
        """Return keyword totals and their share of the group total (null if that is zero)."""
        return self._per_keyword("total_interest", "share")

    def _per_keyword(self, *metric_columns: str) -> DataFrame:
        return self.keyword_summary().select(*self.by, "keyword", *metric_columns)


def _build_ranking_struct(keyword: Keyword) -> Column:
    """Build a struct of a keyword's metrics, with leading sort keys that give the rank order."""
    total = col(f"{keyword.column}_total")
    mean = try_divide(total, col(f"{keyword.column}_count"))
    return struct(
        mean.isNull().alias("unscored"),
        (-mean).alias("descending"),
        lit(keyword.name).alias("keyword"),
        mean.alias("avg_interest"),
        total.alias("total_interest"),
    )
