"""Row-level expressions over the score columns of trends data."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    greatest,
    lit,
    substring_index,
    try_divide,
    when,
)

from searchtide.keywords import MARKETING, Keywords

# Inclusive bounds of a valid interest score.
LOWEST_SCORE, HIGHEST_SCORE = 0, 100

TopKeywordMode = Literal["adjacent", "argmax"]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any column is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating nulls as false so the result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def largest(values: Sequence[Column | str]) -> Column:
    """Return the row-wise maximum. Unlike ``greatest``, this also accepts a single column."""
    return greatest(values[0], *values)


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null."""
    return all_of(col(column).isNotNull() for column in columns)


def out_of_range(
    value: Column, low: int = LOWEST_SCORE, high: int = HIGHEST_SCORE
) -> Column:
    """Return true for values below ``low`` or above ``high``, and null for null values."""
    return ~value.between(low, high)


def total_interest(keywords: Keywords = MARKETING) -> Column:
    """Sum a row's scores as ``bigint`` to avoid overflow. Return null if any score is null."""
    return sum_columns(col(column).cast("bigint") for column in keywords.columns)


def top_keyword(
    keywords: Keywords = MARKETING, mode: TopKeywordMode = "adjacent"
) -> Column:
    """Return the name of a row's top keyword.

    ``adjacent``, the rule used by the stored layers, picks the first keyword that scores at least
    as high as the next one, falling back to the last. This is not necessarily the highest score.
    ``argmax`` picks the highest score, breaking ties by keyword order.
    """
    if mode == "adjacent":
        conditions = [
            col(left) >= col(right) for left, right in pairwise(keywords.columns)
        ]
    elif mode == "argmax":
        max_score = largest(keywords.columns)
        conditions = [col(column) == max_score for column in keywords.columns]
    else:
        raise ValueError(f"unknown top keyword mode {mode!r}")
    return coalesce(*map(when, conditions, keywords.names), lit(keywords.names[-1]))


def round_score(score: Column) -> Column:
    """Round to one decimal place using half-even (banker's) rounding."""
    return bround(score, 1).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """Apply ``round_score`` to a mean, using decimal division so exact halves round correctly."""
    return round_score(
        try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    )


def parse_score(text: Column) -> Column:
    """Parse an integer of up to nine digits, returning null for anything else.

    A trailing ``.0`` is accepted because spreadsheet exports may append it.
    """
    is_integer = text.rlike(r"\A-?[0-9]{1,9}(?:\.0)?\z")
    return when(is_integer, substring_index(text, ".", 1).try_cast("int"))
