"""Parse JSON response bodies, given as rows of ``(body_id, scope_id, kind, body)``.

The declared schemas enforce the structure but read scalar values as variants. A value of the
wrong type therefore becomes null, instead of being coerced or invalidating the whole body.
If an object has duplicate keys, the last value is used.

Bodies are parsed once and materialized to a scratch table, from which both the valid and the
rejected rows are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from searchtide.functions.dates import parse_date
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.ingest import explode_list_entries
from searchtide.operators.reshape import spread
from searchtide.scratch import materialize
from searchtide.session import switched_on
from searchtide.sources.text_files import ParseResult

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_TOP_LIST_SCHEMA = "array<struct<query: variant, value: variant>>"


def load_interest_bodies(
    bodies_df: DataFrame, keywords: Keywords = MARKETING
) -> ParseResult:
    """Parse interest bodies into one typed row per object.

    Bodies that are not a JSON array of objects are rejected.
    """
    fields_ddl = ", ".join(
        f"`{name}`: variant" for name in ("date", *keywords.labels, "isPartial")
    )

    def parse_item(item: Column) -> Column:
        return struct(
            parse_date(item["date"].try_cast("string")).alias("week"),
            *(
                _strict_cast_int(item[keyword.label]).alias(keyword.column)
                for keyword in keywords
            ),
            _strict_cast(item["isPartial"], "BOOLEAN", "boolean").alias("is_partial"),
        )

    has_only_objects = forall("document", lambda item: item.isNotNull())
    items = when(has_only_objects, transform("document", parse_item))
    parsed_df, rejected_df = _parse_bodies(
        bodies_df, "interest", f"array<struct<{fields_ddl}>>", items
    )
    valid_df = parsed_df.select("*", posexplode("items").alias("index", "item")).select(
        "body_id", (col("index") + 1).alias("item_no"), "scope_id", "item.*"
    )
    return ParseResult(valid_df, rejected_df)


def load_related_bodies(
    bodies_df: DataFrame, tracked_keywords: Sequence[str]
) -> ParseResult:
    """Parse related bodies into one row per ``top`` entry of each tracked keyword, in list order."""

    def parse_entry(entry: Column) -> Column:
        query = _strict_cast(entry["query"], "STRING", "string")
        return struct(
            query.alias("query"), _strict_cast_int(entry["value"]).alias("value")
        )

    def extract_top_list(label: Column) -> Column:
        matches = F.filter(
            map_entries("document"), lambda map_entry: map_entry["key"] == label
        )
        top = try_variant_get(
            try_element_at(matches, lit(-1))["value"], "$.top", _TOP_LIST_SCHEMA
        )
        return struct(
            label.alias("source_keyword"), transform(top, parse_entry).alias("top")
        )

    labels = lit(list(tracked_keywords)).cast("array<string>")
    items = when(col("document").isNotNull(), transform(labels, extract_top_list))
    parsed_df, rejected_df = _parse_bodies(
        bodies_df, "related", "map<string, variant>", items
    )
    lists_df = parsed_df.select("*", inline("items"))
    valid_df = explode_list_entries(
        lists_df, "body_id", "source_keyword", "scope_id"
    ).select("body_id", "source_keyword", "source_pos", "scope_id", "query", "value")
    return ParseResult(valid_df, rejected_df)


def _parse_bodies(
    bodies_df: DataFrame, kind: str, schema: str, items: Column
) -> ParseResult:
    """Parse each body into ``document`` and materialize the derived ``items``, null if malformed."""
    # The parser stops after the first complete value and ignores trailing content. Wrap each body
    # in an envelope ending in a checksum ("seal"), which is only read if the whole body is
    # well-formed. A body cannot forge the checksum, as it would have to contain its own hash, and
    # one that escapes the "documents" array adds a third top-level key.
    checksum = xxhash64("body").cast("string")
    envelope = concat(
        lit('{"documents":['), "body", lit('],"seal":"'), checksum, lit('"}')
    )
    envelope_schema = f"documents array<{schema}>, seal string, broken string"
    envelopes_df = (
        spread(bodies_df.filter(col("kind") == kind))
        .withColumn(
            "envelope", from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("members", size(json_object_keys(envelope)))
        .select(
            "body_id", "scope_id", "members", checksum.alias("expected"), "envelope.*"
        )
    )
    is_single_document = (size("documents") == 1) & (col("members") == 2)
    is_well_formed = (
        (col("seal") == col("expected")) & col("broken").isNull() & is_single_document
    )
    documents_df = envelopes_df.withColumn(
        "document", when(is_well_formed, get("documents", 0))
    )
    parsed_df = documents_df.select("body_id", "scope_id", items.alias("items"))
    with switched_on(bodies_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        parsed_df = materialize(parsed_df, "bodies")
    rejected_df = parsed_df.filter(col("items").isNull()).select(
        "body_id", "scope_id", lit(f"not a well-formed {kind} response").alias("reason")
    )
    return ParseResult(parsed_df, rejected_df)


def _strict_cast(value: Column, json_type: str, spark_type: str) -> Column:
    return when(schema_of_variant(value) == json_type, value.try_cast(spark_type))


def _strict_cast_int(value: Column) -> Column:
    return _strict_cast(value, "BIGINT", "int")
