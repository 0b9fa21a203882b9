"""Property-based tests that check operator invariants on generated rows."""

from __future__ import annotations

import statistics

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from searchtide import MARKETING
from searchtide.operators.clean import clean_rows
from searchtide.operators.ordered import exact_spread, with_adjacent_value
from searchtide.operators.reshape import to_long
from searchtide.operators.summaries import RangeSummary
from tests import support
from tests.awkward import SCHEMAS
from tests.support import assert_same_rows, rows_of

examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)

small = st.integers(0, 3)
week_strategy = st.sampled_from(
    [None, "", "n/a", "2026-01-01", "2026-01-02", "2026-01-03"]
)
scores = st.sampled_from([None, -1, 0, 0, 1, 1, 7, 7, 100, 101])
trend_rows = st.lists(
    st.tuples(small, week_strategy, *[scores] * len(MARKETING)), max_size=40
)


def table(spark, rows, schema):
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))


@examples
@given(rows=trend_rows)
def test_clean_rows_is_idempotent(spark, rows):
    cleaned_df = clean_rows(table(spark, rows + rows[::2], SCHEMAS["raw_trends"]))
    assert_same_rows(clean_rows(cleaned_df), rows_of(cleaned_df))


@examples
@given(rows=trend_rows)
def test_unpivot_keeps_all_scores_and_shares_sum_to_one(spark, rows):
    raw_df = table(spark, rows, SCHEMAS["raw_trends"])
    assert to_long(raw_df).count() == len(rows) * len(MARKETING)
    totals = dict(
        rows_of(
            RangeSummary.of(raw_df).keyword_shares().groupBy("scope_id").sum("share")
        )
    )
    assert set(totals) == {row[0] for row in rows}
    assert all(total is None or abs(total - 1) < 1e-9 for total in totals.values())


@examples
@given(
    marks=st.lists(
        st.tuples(st.none() | small, st.none() | small), min_size=20, max_size=60
    ),
    following=st.booleans(),
)
def test_adjacent_value_is_found_across_small_range_partitions(spark, marks, following):
    rows = [(position, group, value) for position, (group, value) in enumerate(marks)]
    expected, last_non_null = [], {}
    for position, group, value in reversed(rows) if following else rows:
        expected.append((position, group, value, last_non_null.get(group)))
        if value is not None:
            last_non_null[group] = value
    df = table(spark, rows, dict.fromkeys(["place", "group", "value"], pa.int32()))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_adjacent_value(
            df,
            "neighbour",
            col("value"),
            by=["group"],
            order=["place"],
            following=following,
        )
    assert_same_rows(result_df, expected)


@examples
@given(groups=st.dictionaries(small, st.lists(st.integers(-4, 4), min_size=1)))
def test_median_is_exact(spark, groups):
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = table(spark, rows, dict.fromkeys(["group", "value"], pa.int32()))
    assert_same_rows(
        exact_spread(df, ["group"], "value"),
        [
            (key, len(v), min(v), float(statistics.median(v)), max(v))
            for key, v in groups.items()
        ],
    )
