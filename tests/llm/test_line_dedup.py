import os
import random

import pytest
from pyspark.sql.functions import col

from searchtide.llm import queries
from searchtide.llm.line_dedup import delete_line_runs, find_repeated_line_runs
from searchtide.llm.suffix_array import SUFFIX_ORDER, sort_suffixes, with_lcp
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, stored_rows
from tests.support import assert_same_rows, rows_of


def brute_force_line_dedup(docs, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(docs):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines) if text else 0):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                char_threshold = min_chars or (1 if "".join(run).strip() else 50)
                if run in seen and len("\n".join(run)) + 1 >= char_threshold:
                    deleted.update(range(start, end))
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(60)]
    texts += [
        "banana",
        "banana",
        "a" * 16,
        "a" * 13 + "b",
        "ab" * 8,
        "c" + "ab" * 6 + "c",
    ]
    rows = [
        (doc_id, 0, pos, len(text) - pos, text[pos].encode())
        for doc_id, text in enumerate(texts)
        for pos in range(len(text))
    ]
    schema = "doc_id long, text_key long, position int, length int, symbol binary"
    result = with_lcp(sort_suffixes(spark.createDataFrame(rows, schema)))
    ordered = sorted(
        (texts[doc_id][pos:], doc_id, pos) for doc_id, _, pos, _, _ in rows
    )
    suffixes = [suffix for suffix, _, _ in ordered]
    expected = [
        (
            doc_id,
            pos,
            suffixes.index(suffix),
            len(os.path.commonprefix([previous, suffix])),
        )
        for previous, (suffix, doc_id, pos) in zip(["", *suffixes], ordered)
    ]
    actual_df = result.orderBy(*SUFFIX_ORDER).select(
        "doc_id", "position", "rank", "lcp"
    )
    assert rows_of(actual_df) == expected


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 14), (3, 8), (1, None)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["", "}", "ab", "cde", "fghij", "a rather long line"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(40)]
    docs_df = make_docs_df(spark, rows)
    result = delete_line_runs(
        docs_df, find_repeated_line_runs(docs_df, min_lines, min_chars)
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        brute_force_line_dedup(rows, min_lines, min_chars),
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (i, text, len(text)) for i, text in brute_force_line_dedup(rows, 1, None)
    ]
    assert [row[:2] for row in expected] != sorted(rows)
    result = queries.deduplicated_lines(spark, small_dir)
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)


def test_removes_short_duplicate_lines_and_preserves_paragraph_breaks(spark):
    footer = "Thank you for reading our page"
    rare_line = "See you."
    rows = [
        *((i, f"a{i}\n\nb{i}\n{footer}") for i in range(300)),
        (300, rare_line),
        (301, f"c\n{rare_line}"),
    ]
    docs_df = make_docs_df(spark, rows)
    result = delete_line_runs(docs_df, find_repeated_line_runs(docs_df))
    expected = [
        rows[0],
        *((i, f"a{i}\n\nb{i}") for i in range(1, 300)),
        (300, rare_line),
        (301, "c"),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_edge_case_rows(spark):
    line = "a line that is long enough " * 3
    unique_lines = "\n".join(map(str, range(30_000)))
    rows = [
        (None, line),
        *[(1, f"a\n{line}\nb")] * 2,
        (2, line),
        (3, f"{unique_lines}\n{line}"),
    ]
    docs_df = make_docs_df(spark, rows + EDGE_CASE_DOCS)
    result = delete_line_runs(docs_df, find_repeated_line_runs(docs_df), report="runs")
    assert result.drop("runs").dtypes == docs_df.dtypes
    deduplicated = [
        (None, line, []),
        *[(1, "a\nb", [1])] * 2,
        (2, "", [0]),
        (3, unique_lines, [30_000]),
    ]
    expected = [
        (*doc, str(runs))
        for *doc, runs in deduplicated + [(*doc, []) for doc in EDGE_CASE_DOCS]
    ]
    assert_same_rows(
        result.select("doc_id", "text", col("runs.start").cast("string")), expected
    )


def test_empty_table(spark):
    docs_df = make_docs_df(spark, [])
    assert delete_line_runs(docs_df, find_repeated_line_runs(docs_df)).collect() == []
