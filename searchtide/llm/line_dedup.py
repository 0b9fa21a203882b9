"""Deduplicate repeated runs of lines, using only DataFrame operations.

Texts are split on line feeds, and lines are compared exactly by a 128-bit digest. Each document
becomes a sequence of these line IDs, split at unique lines, which cannot be part of a repeat. In
the suffix array of the sequences, the occurrences of a run of d lines form an interval whose
longest common prefixes (LCPs) are at least d. The first occurrence in each interval is kept and
the others are deleted.

Occurrences are ordered by ``doc_id``, nulls first, and then by line number; repeats within a
document also count. Different texts with the same ID are ordered by their hash. Rows with the same
ID and text are treated as one document and get identical results. Null texts, empty texts and
empty DataFrames are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from searchtide.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    merge_spans,
    span_list,
    text_update_columns,
    with_derived_columns,
)
from searchtide.llm.suffix_array import (
    POSITION_KEY,
    SUFFIX_ORDER,
    sequence_window,
    sort_suffixes,
    with_lcp,
)
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.ordered import with_adjacent_value
from searchtide.scratch import discard, materialize

MIN_LINES = 1

_BLANK_RUN_CHARS = 50


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int | None = None
) -> DataFrame:
    """Return the key, ``starts`` and ``ends`` of each document's maximal runs of lines to delete.

    A line is deleted if it is part of a run that has an earlier occurrence and at least
    ``min_lines`` lines, regardless of their length. Whitespace-only runs under 50 characters are
    kept because they separate paragraphs. A line ending counts as one character, and line numbers
    are zero-based.

    If ``min_chars`` is given, every run must have at least that many characters instead. This suits
    source code, where a closing brace should be deleted only as part of a longer repeat.
    """
    min_run_chars = _BLANK_RUN_CHARS if min_chars is None else min_chars
    if min(min_lines, min_run_chars) < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    symbols = _find_duplicate_lines(docs, min_run_chars if min_chars is None else 1)
    suffixes = with_lcp(sort_suffixes(symbols))
    discard(symbols)

    runs = _with_candidate_depths(suffixes, min_lines, min_run_chars).select(
        *SUFFIX_ORDER, "lcp", "depth"
    )
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    runs = with_adjacent_value(
        runs, "opened", interval_start, by=["depth"], order=SUFFIX_ORDER
    )
    intervals = runs.groupBy("depth", coalesce(interval_start, "opened"))
    earliest = intervals.agg(F.min(struct(*POSITION_KEY)).alias("first")).select(
        "first.*", "depth"
    )
    duplicates = skew_join(
        runs.select(*POSITION_KEY, "depth"),
        earliest,
        [*POSITION_KEY, "depth"],
        "left_anti",
    )
    start = col("position")
    end = col("position") + col("depth")
    merged = merge_spans(
        duplicates.select(*DOC_KEY, start.alias("start"), end.alias("end"))
    )
    return materialize(merged, "line-runs")


def delete_line_runs(
    docs: DataFrame, runs: DataFrame, report: str | None = None
) -> DataFrame:
    """Remove the ``runs`` found by ``find_repeated_line_runs`` from ``text``, keeping every row.

    A text with all its lines removed becomes empty. ``n_chars``, if present, is updated for changed
    texts. ``report`` names a column to add or replace, which lists the runs as ``(start, end)``.
    """
    column_updates = text_update_columns(docs, _text_without_runs)
    if report:
        column_updates[report] = span_list
    return with_derived_columns(docs, runs, **column_updates)


def _find_duplicate_lines(docs: DataFrame, min_line_chars: int) -> DataFrame:
    """Return the lines that occur more than once, grouping consecutive ones into sequences.

    A non-blank line counts as at least ``min_line_chars`` characters.
    """
    exploded_lines = posexplode(split("text", "\n")).alias("position", "line")
    lines = (
        select_keyed_texts(docs)
        .filter(col("text") != "")
        .select(*DOC_KEY, exploded_lines)
    )
    symbol = unhex(md5("line")).alias("symbol")
    size = length("line") + 1
    is_short = (size < min_line_chars) & col("line").rlike(r"(?U)\S")
    chars = when(is_short, min_line_chars).otherwise(size).alias("chars")
    lines = materialize(lines.select(*POSITION_KEY, symbol, chars), "lines")
    counts = lines.groupBy("symbol").agg(count("*").alias("rows"))
    counts = materialize(counts.filter(col("rows") > 1), "line-counts")
    hot_keys = find_hot_keys(counts, "symbol")
    duplicates = skew_join(
        lines, counts.select("symbol"), "symbol", "left_semi", hot_keys
    ).distinct()
    sequence_id = col("position") - row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("position")
    )
    last_position = F.max("position").over(Window.partitionBy(*DOC_KEY, "stretch"))
    duplicates = duplicates.withColumn("stretch", sequence_id)
    duplicates = duplicates.withColumn(
        "length", last_position - col("position") + 1
    ).drop("stretch")
    duplicates = materialize(duplicates, "recurring-lines")
    discard(lines, counts)
    return duplicates


def _with_candidate_depths(
    suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Explode each suffix into one row per run length (``depth``) to check for duplicates.

    Candidates are runs that meet the length thresholds, but would not without their first line, or
    without their last. Every longer repeat is a union of them, and there are at most two per line.
    """
    line_window = sequence_window()
    char_window = (
        Window.partitionBy(*DOC_KEY, "stop")
        .orderBy("offset")
        .rangeBetween(0, min_chars - 1)
    )
    min_depth = greatest(count("*").over(char_window).cast("int"), lit(min_lines))
    is_long_enough = (F.sum("chars").over(char_window) >= min_chars) & (
        col("length") >= min_lines
    )
    max_depth = greatest(
        "shortest", coalesce(lead("shortest").over(line_window), "length")
    )
    return (
        suffixes.withColumn("offset", F.sum("chars").over(line_window) - col("chars"))
        .withColumn("shortest", when(is_long_enough, min_depth))
        .withColumn("deepest", max_depth)
        .withColumn("depth", explode(sequence("shortest", "deepest")))
    )


def _text_without_runs(runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs["ends"], 0)
        ends = array_append(runs["starts"], F.size(lines))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(slices), "\n")

    # Wrap in a single-element array so the text is split once rather than once per slice.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
