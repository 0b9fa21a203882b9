"""String expressions for query text, geo codes and file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WHITESPACE_PATTERN = r"[ \t\r\n]+"
_TERM_PATTERN = r"[^ \t\r\n]+"
# Listing the ASCII ranges first avoids a Unicode category lookup for most characters.
_WORD_PATTERN = r"[a-z0-9\p{L}\p{M}\p{N}]+"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. CSV cannot distinguish the two, so neither do the layers."""
    return nullif(text, lit(""))


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors write at the start of a file."""
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def normalize_query(query: Column) -> Column:
    """Lowercase a query, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(query), _WHITESPACE_PATTERN, " "))


def query_terms(query: Column) -> Column:
    """Return the distinct lowercase whitespace-delimited tokens, including punctuation."""
    return _extract_distinct_tokens(query, _TERM_PATTERN)


def query_words(query: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, in any Unicode script."""
    return _extract_distinct_tokens(query, _WORD_PATTERN)


def extract_country_code(geo: Column) -> Column:
    """Extract the country from a geo code such as ``XAB`` or ``XAB-07``."""
    return substring_index(geo, "-", 1)


def _extract_distinct_tokens(text: Column, pattern: str) -> Column:
    # regexp_extract_all compiles its pattern once, whereas split would recompile it for every row.
    return array_distinct(regexp_extract_all(lower(text), lit(pattern), 0))
