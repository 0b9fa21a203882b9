"""Filter and reshape wide trends tables, which have ``week`` and one column per keyword."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, named_struct
from pyspark.sql.types import StringType

from searchtide.functions.dates import DateLike, date_bound, parse_date
from searchtide.functions.scores import all_of
from searchtide.keywords import MARKETING, Keywords

# Default grouping keys. Scores are scaled per request, so they must never be summed
# across scopes.
SCOPE_KEYS = ("scope_id",)


def parse_week_date(trends: DataFrame) -> Column:
    """Return ``week`` as a date, whether stored as a date or a string; null if unparseable."""
    week = col("week")
    return parse_date(week) if _is_week_string(trends) else week.cast("date")


def in_date_range(
    trends: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> Column:
    """Build a predicate matching rows with a valid date from ``start`` to ``end``, inclusive.

    ISO dates sort lexicographically, so the bounds are compared against the stored column, which
    allows predicate pushdown.
    """
    stored_type = "string" if _is_week_string(trends) else "date"
    week = col("week").cast(stored_type)
    conditions = []
    if start is not None:
        conditions.append(week >= date_bound(start).cast(stored_type))
    if end is not None:
        conditions.append(week <= date_bound(end).cast(stored_type))
    return all_of([*conditions, parse_week_date(trends).isNotNull()])


def filter_dates(
    trends: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Filter by ``in_date_range`` and cast ``week`` to a date. A reversed range returns no rows."""
    filtered_df = trends.filter(in_date_range(trends, start, end))
    return filtered_df.withColumn("week", col("week").try_cast("date"))


def select_keywords(
    trends: DataFrame,
    selected: Iterable[str] | None = None,
    keywords: Keywords = MARKETING,
    by: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Select the grouping keys, ``week`` and the selected keywords' scores (default: all)."""
    return trends.select(*by, "week", *keywords.pick(selected).columns)


def to_long(
    trends: DataFrame,
    selected: Iterable[str] | None = None,
    keywords: Keywords = MARKETING,
    by: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Unpivot the selected keywords into ``(week, keyword, interest)`` rows, keeping nulls."""
    selected_keywords = keywords.pick(selected)
    if not selected_keywords:
        return to_long(trends.limit(0), None, keywords, by)
    return unpivot_keywords(
        trends,
        [*by, "week"],
        selected_keywords,
        lambda column: {"interest": col(column)},
    )


def unpivot_keywords(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    keywords: Keywords,
    build_fields: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per keyword, applying ``build_fields`` to its column name.

    Jobs keep data in wide format through their shuffles and unpivot last to shuffle fewer rows.
    """
    records = [
        {"keyword": lit(keyword.name), **build_fields(keyword.column)}
        for keyword in keywords
    ]
    return wide_df.select(*id_cols, explode_records(records))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that emits one row per record, for use in a ``select``."""
    structs = [
        named_struct(
            *(arg for name, value in record.items() for arg in (lit(name), value))
        )
        for record in records
    ]
    return inline(array(*structs))


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns while preventing downstream filters from recomputing them.

    Predicate pushdown would inline each expression wherever a filter references its column.
    Generator outputs are not inlined, so they are evaluated only once.
    """
    return df.select("*", explode_records([columns]))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Inputs with more splits than half the default parallelism are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def _is_week_string(trends: DataFrame) -> bool:
    return isinstance(trends.schema["week"].dataType, StringType)
