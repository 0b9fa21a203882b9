"""Test the file and response body parsers against Python's ``json`` and ``csv`` modules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import Counter

from searchtide.queries import files
from searchtide.sources import bodies, related_files, trend_files
from searchtide.sources.landed import read_table, table_schema
from searchtide.sources.text_files import read_body_folder, read_file_folder
from tests.awkward import HEADER, INT_MAX, LABELS, BOM
from tests.support import assert_same_rows, rows_of, fetch_sql_rows


def decoded(data_dir, kind):
    sql = f"SELECT body_id, scope_id, body FROM response_bodies WHERE kind = '{kind}'"
    for body_id, scope_id, body in fetch_sql_rows(data_dir, sql):
        try:
            yield body_id, scope_id, json.loads(body or "")
        except json.JSONDecodeError:
            yield body_id, scope_id, None


def only(kind, value):
    is_valid = type(value) is kind and (
        kind is not int or -INT_MAX - 1 <= value <= INT_MAX
    )
    return value if is_valid else None


def parse_strict_iso_date(text):
    try:
        date = dt.date.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return date if date.isoformat() == text else None


def is_array_of_objects(document):
    return isinstance(document, list) and all(
        isinstance(item, dict) for item in document
    )


def test_interest_bodies_match_json_module(spark, data_dir):
    expected = [
        (body_id, item_no, scope_id, parse_strict_iso_date(item.get("date")))
        + tuple(only(int, item.get(label)) for label in LABELS)
        + (only(bool, item.get("isPartial")),)
        for body_id, scope_id, document in decoded(data_dir, "interest")
        if is_array_of_objects(document)
        for item_no, item in enumerate(document, start=1)
    ]
    assert_same_rows(files.load_interest_bodies(spark, data_dir), expected)


def test_related_bodies_match_json_module(spark, data_dir):
    expected = []
    for body_id, scope_id, document in decoded(data_dir, "related"):
        for label in LABELS:
            keyword_data = only(dict, (only(dict, document) or {}).get(label)) or {}
            for position, entry in enumerate(
                only(list, keyword_data.get("top")) or [], start=1
            ):
                fields = entry or {}
                query = only(str, fields.get("query"))
                value = only(int, fields.get("value"))
                expected.append((body_id, label, position, scope_id, query, value))
    assert_same_rows(files.load_related_bodies(spark, data_dir), expected)


def test_rejects_exactly_the_malformed_bodies(spark, awkward_dir):
    landed = read_table(spark, awkward_dir, "response_bodies")
    for kind, parsed, is_valid in [
        ("interest", bodies.load_interest_bodies(landed), is_array_of_objects),
        (
            "related",
            bodies.load_related_bodies(landed, LABELS),
            lambda doc: isinstance(doc, dict),
        ),
    ]:
        expected = [
            body[:1] for body in decoded(awkward_dir, kind) if not is_valid(body[2])
        ]
        assert_same_rows(parsed.rejected.select("body_id"), expected)


def test_related_files_match_csv_module(spark, data_dir):
    expected = []
    for file_id, scope_id, content in fetch_sql_rows(
        data_dir, "SELECT * FROM related_files"
    ):
        text = io.StringIO((content or "").removeprefix(BOM), newline="")
        header, *records = [record for record in csv.reader(text) if record] or [[]]
        if not {"query", "value", "source_keyword"} <= set(header):
            continue
        counts = Counter()
        for line_no, record in enumerate(records, start=1):
            fields = {name: field for name, field in zip(header, record) if field}
            int_match = re.fullmatch(r"(-?[0-9]{1,9})(\.0)?", fields.get("value", ""))
            keyword = fields.get("source_keyword")
            counts[keyword] += 1
            values = (
                fields.get("query"),
                int_match and int(int_match[1]),
                keyword,
                counts[keyword],
            )
            expected.append((file_id, line_no, scope_id, *values))
    assert_same_rows(files.scan_related_files(spark, data_dir), expected)


def test_malformed_quotes_do_not_affect_other_files(spark):
    # Synthetic files; the first has a stray quote and an unclosed quote.
    header = "query,value,source_keyword\n"
    contents = [
        (1, 1, header + '5" disk,1,SEO\n"open,2,SEO\n'),
        (2, 1, header + "fine,3,SEO"),
    ]
    files_df = spark.createDataFrame(
        contents, "file_id bigint, scope_id bigint, content string"
    )
    rows = related_files.scan_related_files(files_df).rows.select(
        "file_id", "query", "value"
    )
    assert_same_rows(rows, [(1, '5" disk', 1), (1, '"open', 2), (2, "fine", 3)])


def test_reads_trend_files_from_folder_and_reports_rejection_reasons(spark, tmp_path):
    swapped_header = HEADER.replace("SEO,digital marketing", "digital marketing,SEO")
    contents = {
        "scope_id=7/good.csv": f"{BOM}{HEADER}\r\n2026-01-01,1,2,3,4,5\r\n",
        "scope_id=8/swapped.csv": f"{swapped_header}\n2026-01-01,2,1,3,4,5\n",
        "scope_id=9/short.csv": HEADER.removesuffix(",email marketing"),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content.encode())
    files_df = read_file_folder(spark, str(tmp_path))

    strict = trend_files.scan_trend_files(files_df)
    assert rows_of(strict.rows.drop("file_id")) == [
        (1, 7, dt.date(2026, 1, 1), 1, 2, 3, 4, 5)
    ]
    assert strict.rows.first().file_id.endswith("scope_id=7/good.csv")
    assert (8, f"unexpected header: {swapped_header}") in rows_of(
        strict.rejected.drop("file_id")
    )

    by_name = trend_files.parse_trend_files(files_df)
    assert_same_rows(by_name.rows.select("scope_id", "seo"), [(7, 1), (8, 1)])
    assert rows_of(by_name.rejected.drop("file_id")) == [
        (9, "missing columns: email marketing")
    ]


def test_reads_bodies_from_unpartitioned_folder(spark, tmp_path):
    document = {"SEO": {"top": [{"query": "seo tools", "value": 100}]}}
    (tmp_path / "whole.json").write_text(json.dumps(document, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(document)[:-2])
    bodies_df = read_body_folder(spark, str(tmp_path), "related", scope_id=4)
    parsed = bodies.load_related_bodies(bodies_df, LABELS)
    assert rows_of(parsed.rows.drop("body_id")) == [("SEO", 1, 4, "seo tools", 100)]
    assert parsed.rejected.first().body_id.endswith("cut.json")


def test_accepts_duplicate_keys_and_rejects_trailing_text(spark):
    # Synthetic bodies; those with text after the JSON document are deliberately malformed.
    top = '{"top":[{"query":"a","value":1}]}'
    payloads = [
        ("related", f'{{"SEO":{top},"other":{{"x":1,"x":2}}}}'),
        ("related", f'{{"SEO":{{"top":[{{"query":"b"}}]}},"SEO":{top}}}'),
        ("related", f'{{"SEO":{top[:-1]},"rising":[{{"x":1,"x":2}}]}}}}'),
        ("related", f'{{"SEO":{top}}}],"x":[1'),
        ("interest", '[{"SEO":{"a":1,"a":2},"email marketing":4}]'),
        ("interest", '[{"SEO":1}]],"x":[1'),
        ("interest", '[{"SEO":1}]],"seal":"0"}'),
    ]
    rows = [(body_id, 1, *body) for body_id, body in enumerate(payloads)]
    landed = spark.createDataFrame(rows, table_schema("response_bodies"))
    related = bodies.load_related_bodies(landed, LABELS)
    interest = bodies.load_interest_bodies(landed)
    assert_same_rows(
        related.rows, [(body_id, "SEO", 1, 1, "a", 1) for body_id in range(3)]
    )
    assert_same_rows(interest.rows, [(4, 1, 1, *[None] * 5, 4, None)])
    assert_same_rows(
        related.rejected.union(interest.rejected).select("body_id"), [(3,), (5,), (6,)]
    )
