"""Data quality checks. Results are returned as rows, so a failed check does not abort the job."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from searchtide.functions.scores import HIGHEST_SCORE, LOWEST_SCORE, out_of_range
from searchtide.operators.reshape import SCOPE_KEYS, explode_records


def _is_zero(observed: Column) -> Column:
    return observed == 0


@dataclass(frozen=True)
class Check:
    """A named data quality rule.

    Attributes:
        measure: Builds the aggregate metric for a table, either a count or a boolean. An empty
            group yields 0. If None, the observed value is 1 when all ``needs`` exist, else 0.
        passes: Predicate on the observed value that determines whether the check passes.
        needs: Required columns, matched case-sensitively. If one is missing, the check fails
            instead of raising.
        prepare: Transform that adds columns the measure depends on, such as a lagged value.
        minus_layer: Another layer whose metric is subtracted from this layer's metric.
    """

    name: str
    measure: Callable[[DataFrame], Column] | None
    passes: Callable[[Column], Column] = _is_zero
    needs: tuple[str, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None
    minus_layer: str | None = None


def check_no_rows(name: str, condition: Column, *required_columns: str) -> Check:
    """Check that no row matches the condition."""
    return Check(name, lambda _: count_if(condition), needs=required_columns)


def check_row_count_above(n: int) -> Check:
    """Check that the row count is greater than ``n``."""
    return Check(
        f"more than {n} rows", lambda _: count("*"), lambda row_count: row_count > n
    )


def check_has_column(column: str) -> Check:
    """Check that the column exists (case-sensitive)."""
    return Check(f"has column {column}", None, lambda found: found == 1, (column,))


def check_not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return check_no_rows(f"{column} is never null", col(f"`{column}`").isNull(), column)


def check_in_range(
    column: str, low: int = LOWEST_SCORE, high: int = HIGHEST_SCORE
) -> Check:
    """Check that all values are within the inclusive range. Nulls pass."""
    is_out_of_range = out_of_range(col(f"`{column}`"), low, high)
    return check_no_rows(f"{column} is from {low} to {high}", is_out_of_range, column)


def check_positive(column: str) -> Check:
    """Check that all values are greater than zero. Nulls pass."""
    return check_no_rows(f"{column} is positive", col(f"`{column}`") <= 0, column)


def check_row_count_matches(layer: str) -> Check:
    """Check that the row count matches another layer's. Row contents are not compared."""
    return Check(f"as many rows as {layer}", lambda _: count("*"), minus_layer=layer)


def check_unique_rows(*columns: str, name: str = "no repeated rows") -> Check:
    """Check that rows are unique on ``columns`` (default: all). Nulls compare as equal."""

    def count_duplicates(df: DataFrame) -> Column:
        key = struct(*(f"`{column}`" for column in columns or df.columns))
        return count("*") - count_distinct(key)

    return Check(name, count_duplicates, needs=columns)


def run_checks(
    layers: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Check]],
    by: Sequence[str] = SCOPE_KEYS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one ``(check_id, layer, check_name, observed, passed)`` row per group and check.

    Checks are numbered from 1 in ``suite`` order. All checks on a layer share a single scan.
    Every check runs for every group found in any layer or in ``expected``, so a group that is
    missing from a layer fails that layer's row count checks instead of being silently skipped.
    """
    checks = [
        (layer, check)
        for layer, layer_checks in suite.items()
        for check in layer_checks
    ]
    metrics = defaultdict(list, {(layer, None): [] for layer in suite})
    totals, results = [], []
    for check_id, (layer, check) in enumerate(checks, start=1):
        has_columns = set(check.needs) <= set(layers[layer].columns)
        if check.measure is None:
            observed = lit(int(has_columns))
        elif not has_columns:
            observed = lit(None)
        else:
            metric_col = f"_check_{check_id}"
            for source, sign in ((layer, 1), (check.minus_layer, -1)):
                if source is not None:
                    metric = sign * check.measure(layers[source]).cast("bigint")
                    metrics[source, check.prepare].append(metric.alias(metric_col))
            totals.append(coalesce(F.sum(metric_col), lit(0)).alias(metric_col))
            observed = col(metric_col)
        results.append(check_result_columns(check_id, layer, check, observed))

    # agg() requires at least one expression, even when only the group keys are needed.
    placeholder = count("*").alias("_rows")
    metric_dfs = [
        (prepare(layers[layer]) if prepare else layers[layer])
        .groupBy(*by)
        .agg(placeholder, *aggs)
        for (layer, prepare), aggs in metrics.items()
    ]
    if expected is not None:
        metric_dfs.append(expected.select(*by))
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return (
        combined_df.groupBy(*by)
        .agg(placeholder, *totals)
        .select(*by, explode_records(results))
    )


def check_result_columns(
    check_id: int, layer: str, check: Check, observed: Column
) -> dict[str, Column]:
    """Build the result columns for one check. A null observed value counts as a failure."""
    observed = observed.cast("bigint")
    return {
        "check_id": lit(check_id),
        "layer": lit(layer),
        "check_name": lit(check.name),
        "observed": observed,
        "passed": coalesce(check.passes(observed), lit(False)),
    }


def quality_score(results: DataFrame, by: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Summarize check results per group, listing failed check IDs and names in check order."""
    failed = ~col("passed")
    title = concat_ws(": ", "layer", "check_name").alias("title")
    summary_df = results.groupBy(*by).agg(
        count("*").cast("int").alias("total_checks"),
        count_if("passed").cast("int").alias("passed_checks"),
        sort_array(collect_list(when(failed, struct("check_id", title)))).alias(
            "failures"
        ),
    )
    return summary_df.select(
        *by,
        "total_checks",
        "passed_checks",
        size("failures").alias("failed_checks"),
        concat_ws("/", "passed_checks", "total_checks").alias("score"),
        (size("failures") == 0).alias("all_passed"),
        array_join(col("failures.check_id").cast("array<string>"), ",").alias(
            "failed_ids"
        ),
        col("failures.title").alias("failed_names"),
    )


def failed_checks(results: DataFrame, by: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Return failed results, partitioned by group and sorted by ``check_id`` within each group."""
    failures_df = results.filter(~col("passed")).drop("passed")
    if not by:
        return failures_df.orderBy("check_id")
    return failures_df.repartition(*by).sortWithinPartitions(*by, "check_id")
