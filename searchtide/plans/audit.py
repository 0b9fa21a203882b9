"""Data quality suites for the three layers, related queries and manually produced files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count_if,
    lit,
    size,
    split_part,
    when,
)

from searchtide.functions.scores import out_of_range
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.checks import (
    Check,
    check_has_column,
    check_in_range,
    check_no_rows,
    check_not_null,
    check_result_columns,
    check_positive,
    check_row_count_above,
    check_row_count_matches,
    check_unique_rows,
    run_checks,
)
from searchtide.operators.clean import normalize_column_names
from searchtide.operators.ordered import with_adjacent_value
from searchtide.operators.related import RELATED_LIST_KEYS
from searchtide.operators.reshape import SCOPE_KEYS, explode_records
from searchtide.plans.lake import Lake
from searchtide.sources.landed import read_with_stored_schema
from searchtide.sources.layers import MULTILINE_LF_OPTIONS, scan_csv_as_strings
from searchtide.sources.trend_files import split_header_and_lines

# A response covers about 90 days, so one with this many rows or fewer has been truncated.
ROW_COUNT_THRESHOLD = 50


def build_raw_checks(focus_column: str) -> list[Check]:
    """Build the checks for a raw trends table, validating the scores in ``focus_column``."""
    return [
        check_row_count_above(0),
        check_row_count_above(ROW_COUNT_THRESHOLD),
        check_has_column(focus_column),
        check_has_column("week"),
        check_not_null(focus_column),
    ]


def build_layer_checks(focus_column: str) -> dict[str, list[Check]]:
    """Build the fifteen standard checks, keyed by layer."""
    return {
        "raw": build_raw_checks(focus_column),
        "silver": [
            check_row_count_above(0),
            check_has_column("day_of_week"),
            check_has_column("top_keyword"),
            check_has_column("total_interest"),
            check_not_null(focus_column),
            check_in_range(focus_column),
        ],
        "gold": [
            check_row_count_above(0),
            check_row_count_matches("silver"),
            check_unique_rows(),
            check_positive("total_interest"),
        ],
    }


def audit_layers(
    raw: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    expected: DataFrame | None = None,
    keywords: Keywords = MARKETING,
    by: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Run the standard checks for every scope present in a layer or in ``expected``.

    A raw score column's header must exactly match its keyword's label or column name.
    """
    labeled_keywords = Keywords(
        label for label in keywords.labels if label in raw.columns
    )
    tables = {
        "raw": normalize_column_names(raw, labeled_keywords),
        "silver": silver,
        "gold": gold,
    }
    return run_checks(tables, build_layer_checks(keywords.focus().column), by, expected)


def audit_lake(lake: Lake, expected: DataFrame | None = None) -> DataFrame:
    """Run the standard checks on a lake, reading the raw layer with its stored columns."""
    if lake.trends_folder.versions():
        untyped_df = scan_csv_as_strings(
            lake.spark, lake.trends_folder.current(), MULTILINE_LF_OPTIONS
        )
        raw = untyped_df.withColumn("scope_id", col("scope_id").try_cast("bigint"))
    elif lake.seed_dir:
        raw = read_with_stored_schema(lake.spark, lake.seed_dir, "raw_trends")
    else:
        raw = lake.raw_trends()
    return audit_layers(raw, lake.silver(), lake.gold(), expected, lake.keywords)


def describe_failures(results: DataFrame) -> list[str]:
    """Return one message per check that failed in any scope, ordered by check ID."""
    failure_counts = (
        results.filter(~col("passed"))
        .groupBy("check_id", "layer", "check_name")
        .count()
    )
    return [
        f"check {check_id} ({layer}: {name}) failed in {scope_count} scope(s)"
        for check_id, layer, name, scope_count in sorted(failure_counts.collect())
    ]


def build_related_checks(tracked: Sequence[str]) -> list[Check]:
    """Build the checks for raw related queries. Append to the list to add custom checks."""
    value = col("value")
    keyword = col("source_keyword")
    return [
        check_no_rows("null_query", col("query").isNull(), "query"),
        check_no_rows("null_value", value.isNull(), "value"),
        check_no_rows("value_out_of_range", out_of_range(value), "value"),
        check_no_rows(
            "untracked_keyword",
            keyword.isNull() | ~keyword.isin(*tracked),
            "source_keyword",
        ),
        check_unique_rows("query", "value", "source_keyword", name="duplicate_rows"),
        Check(
            "out_of_order",
            lambda _: count_if(value > col("previous_value")),
            needs=("line_no", "value", "source_keyword"),
            prepare=_with_previous_value,
        ),
    ]


def audit_related(related: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` on the raw related queries of every scope."""
    return run_checks({"related": related}, {"related": checks})


def audit_trend_files(files: DataFrame, keywords: Keywords = MARKETING) -> DataFrame:
    """Run the raw checks on each trends file using its own header. Requires no aggregation."""
    focus_label = keywords.focus().label
    focus_position = col("focus_place")
    missing_score_lines = F.filter(
        "lines", lambda line: split_part(line, lit(","), focus_position) == ""
    )
    metrics = [
        size("lines"),
        size("lines"),
        focus_position > 0,
        array_contains("header", "week"),
        when(focus_position > 0, size(missing_score_lines)),
    ]
    results = [
        check_result_columns(check_id, "raw", check, metric)
        for check_id, (check, metric) in enumerate(
            zip(build_raw_checks(focus_label), metrics, strict=True), 1
        )
    ]
    parsed_df = split_header_and_lines(files).withColumn(
        "focus_place", array_position("header", focus_label).cast("int")
    )
    return parsed_df.select("file_id", explode_records(results))


def _with_previous_value(related: DataFrame) -> DataFrame:
    non_null_df = related.select(*RELATED_LIST_KEYS, "line_no", "value").dropna()
    return with_adjacent_value(
        non_null_df,
        "previous_value",
        col("value"),
        by=RELATED_LIST_KEYS,
        order=["line_no"],
    )
