"""Small edge-case tables for tests. All rows, malformed files and corrupt text are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
import random
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from searchtide import MARKETING

LABELS = list(MARKETING.labels)
HEADER = ",".join(["week", *LABELS])
BOM = "\N{BYTE ORDER MARK}"
INT_MAX = 2**31 - 1
TRACKED_KEYWORD_ROWS = [
    (label, position) for position, label in enumerate(LABELS, start=1)
]

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_SCORE_FIELDS = dict.fromkeys(MARKETING.columns, _INT)
_FETCH_FIELDS = {"request_id": _ID, "scope_id": _ID, "fetched_at": _TIME}
_ENTRY_LIST_TYPE = pa.list_(pa.struct({"query": _TEXT, "value": _INT}))
_FILE_FIELDS = {"file_id": _ID, "scope_id": _ID, "content": _TEXT}
SCHEMAS = {
    "tracked_keywords": {"keyword": _TEXT, "list_pos": _INT},
    "request_scopes": {
        "scope_id": _ID,
        "geo": _TEXT,
        "category": _INT,
        "search_property": _TEXT,
        "locale": _TEXT,
        "tz_minutes": _INT,
    },
    "fetch_log": {
        **_FETCH_FIELDS,
        "attempt": _INT,
        "interest_status": _INT,
        "related_status": _INT,
    },
    "interest_responses": {
        **_FETCH_FIELDS,
        "landed_at": _TIME,
        "date": pa.date32(),
        **_SCORE_FIELDS,
        "is_partial": pa.bool_(),
    },
    "related_responses": {
        **_FETCH_FIELDS,
        "landed_at": _TIME,
        "keyword": _TEXT,
        "top": _ENTRY_LIST_TYPE,
        "rising": _ENTRY_LIST_TYPE,
    },
    "raw_trends": {"scope_id": _ID, "week": _TEXT, **_SCORE_FIELDS},
    "raw_related": {
        "scope_id": _ID,
        "line_no": _INT,
        "query": _TEXT,
        "value": _INT,
        "source_keyword": _TEXT,
    },
    "trend_files": _FILE_FIELDS,
    "related_files": _FILE_FIELDS,
    "response_bodies": {"body_id": _ID, "scope_id": _ID, "kind": _TEXT, "body": _TEXT},
}

INVALID_WEEKS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2026-02-30",
        "2026-2-3",
        "2026",
        "0000-01-01",
        "+026-02-03",
    ),
    *(
        "2026-02-03 ",
        "2026-02-03\n",
        "2026-02-03T00",
        '2026,"02"',
        "２０２６-02-03",
        "2026-02-1x",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t",
        "NA",
        "null",
        " padded ",
        "a,b",
        '"quoted"',
        '""',
        "back\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "ends\r",
        "#hash",
        "Big  Small",
        "big small",
    ),
    *("café", "café", "no break", "\U0001f600", "～", "ЖУК", "long " * 500),
]
EDGE_CASE_KEYWORDS = ["seo", "SEO ", "digital_marketing", "untracked", ""]


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write a data folder. The usual keywords are tracked; other tables not given are empty."""
    for table in SCHEMAS:
        default = TRACKED_KEYWORD_ROWS if table == "tracked_keywords" else []
        write_table(
            data_dir / f"{table}.parquet", table, rows_by_table.get(table, default)
        )
    return str(data_dir)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    fetch_log = list(_generate_fetch_log(rng))
    geos = [None, "", "XAB", "XAB-07", "XAB-07-1", "-3", "xab"]
    generated = {
        "tracked_keywords": TRACKED_KEYWORD_ROWS,
        "request_scopes": [
            (
                scope_id,
                *map(rng.choice, [geos, [None, 0, 3], [None, "", "news"]]),
                "en-US",
                360,
            )
            for scope_id in [*range(2, 26), *range(90, 110)]
        ],
        "fetch_log": fetch_log[2:],
        "interest_responses": _generate_interest_responses(rng, fetch_log),
        "related_responses": _generate_related_responses(rng, fetch_log),
        "raw_trends": _generate_raw_trends(rng),
        "raw_related": _generate_raw_related(rng),
        "trend_files": [(n, n % 3, content) for n, content in enumerate(trend_files())],
        "related_files": [
            (n, n % 3, content) for n, content in enumerate(related_files())
        ],
        "response_bodies": [(n, n % 3, *body) for n, body in enumerate(bodies())],
    }
    return {
        table: sorted(rows, key=lambda _: rng.random())
        for table, rows in generated.items()
    }


def _generate_scores(rng: random.Random) -> list[int | None]:
    if rng.random() < 0.04:
        return [0] * 5
    scores = [rng.randint(1, 6) * rng.choice([1, 1, 1, 1, 4]) for _ in range(5)]
    if rng.random() < 0.12:
        scores[rng.randrange(5)] = rng.choice([None, None, 101, -1, -40])
    return scores


def _generate_raw_trends(rng: random.Random) -> Iterator[tuple]:
    def iso_date(offset_days: int) -> str:
        return (dt.date(2025, 12, 20) + dt.timedelta(days=offset_days)).isoformat()

    for scope_id in range(1, 15):
        for n in range(rng.choice([3, 20, 60, 90, 90])):
            for _ in range(rng.choice([0, *[1] * 10, 2])):
                row = (scope_id, iso_date(n), *_generate_scores(rng))
                yield from [row] * rng.choice([*[1] * 10, 3])
    for scope_id, week in itertools.product((1, 15), INVALID_WEEKS):
        yield scope_id, week, 5, 4, 3, 2, 1
    for n in range(51):
        # Constant, symmetric and step series give exact ties; these scopes have identical profiles.
        for scope_id in (16, 17, 18):
            yield scope_id, iso_date(n + 20), 7, 0, abs(n - 25), 10 * (n >= 17) + 10 * (
                n >= 34
            ), n
        yield 19, iso_date(n + 20), INT_MAX, INT_MAX - 10**8 * (
            n % 3
        ), -INT_MAX - 1, n % 2, INT_MAX
        yield 20, iso_date(n), None, *_generate_scores(rng)[1:]
        yield 21, iso_date(n), 0, 0, 0, 0, 0
    for n in range(50):
        yield 22, iso_date(n * 9), n, 1, 1, 1, 1
    for n in range(3):
        yield -(2**63), f"0001-01-0{n + 2}", n, 1, 1, 1, 1
        yield 2**63 - 1, f"9999-12-{2 * n + 27}", n, 1, 1, 1, 1
        yield 25, f"1582-10-{6 * n + 3:02}", n, 1, 1, 1, 1
    # Means of 31.25 and 31.35, which round in opposite directions.
    for scope_id, scores in ((23, [31, 31, 31, 32]), (24, [31] * 13 + [32] * 7)):
        for n, score in enumerate(scores):
            yield scope_id, iso_date(45 + n), score, score, 1, 1, 1


def _generate_fetch_log(rng: random.Random) -> Iterator[tuple]:
    request_ids = iter(rng.sample(range(-50, 5000), 400))
    epsilon = dt.timedelta(microseconds=1)
    day = dt.timedelta(days=1)
    gap = dt.timedelta(hours=36)
    intervals = [
        0 * epsilon,
        epsilon,
        dt.timedelta(minutes=5),
        day,
        gap,
        gap + epsilon,
        9 * gap,
    ]
    for scope_id in (1, 1, 1, 2, 3, 4, 5, 6, 30, 31):
        fetched_at = dt.datetime(2026, 3, 18, 23, 59, 59, 999_999)
        for _ in range(rng.choice([1, 8, 14, 14])):
            fetched_at += rng.choice(intervals)
            statuses = [
                rng.choice([200, 200, 200, 429, 429, 500, None]) for _ in range(2)
            ]
            yield next(request_ids), scope_id, fetched_at, rng.choice(
                [1, 1, 2]
            ), *statuses


def _generate_landing_time(rng: random.Random, fetched_at: dt.datetime) -> dt.datetime:
    return fetched_at + dt.timedelta(
        seconds=rng.choice([-1, 0, 60, 3600, 3600.000001, 200_000])
    )


def _generate_interest_responses(
    rng: random.Random, fetch_log: Sequence[tuple]
) -> Iterator[tuple]:
    for request_id, scope_id, fetched_at, *_ in fetch_log:
        landing_times = [_generate_landing_time(rng, fetched_at) for _ in range(2)]
        has_partial_flag = rng.random() < 0.8
        for days_ago in range(rng.choice([0, 1, 12, 12, 15])):
            date = (
                fetched_at.date() - dt.timedelta(days=days_ago)
                if rng.random() < 0.95
                else None
            )
            for _ in range(rng.choice([0, *[1] * 10, 2])):
                is_partial = days_ago == 0 or rng.random() < 0.1
                values = (
                    date,
                    *_generate_scores(rng),
                    is_partial if has_partial_flag else None,
                )
                row_scope_id = scope_id if rng.random() < 0.99 else 7
                for _ in range(rng.choice([1, 1, 1, 2])):
                    yield request_id, row_scope_id, fetched_at, rng.choice(
                        landing_times
                    ), *values
    noon = dt.datetime(2026, 6, 1, 12)
    yield 9001, 8, noon, noon, noon.date(), 1, 2, 3, 4, 5, False
    yield 9002, 8, noon, noon, noon.date(), None, 2, 3, 4, 5, False
    yield 9003, 9, noon, noon, noon.date(), *[INT_MAX] * 5, False
    yield 9003, 9, noon + dt.timedelta(days=1), noon, noon.date(), *[INT_MAX] * 5, False
    for n, request_id in itertools.product(range(-20, 3), (9005, 9006)):
        fetched_at = dt.datetime(1969, 12, 31, request_id % 24)
        date = fetched_at.date() + dt.timedelta(days=n)
        is_partial = n % 3 == 0 and request_id == 9005
        yield request_id, 10, fetched_at, fetched_at, date, 30 + n, request_id % 7, 1, 1, 1, is_partial
    yield 9004, 23, noon, noon, dt.date(2026, 2, 3), 31, 31, 1, 1, 1, None


def _generate_entries(rng: random.Random) -> list[tuple]:
    topic = rng.randrange(14)
    texts = [
        f"topic{topic + rng.randrange(2)} word{rng.randrange(3)}" for _ in range(4)
    ]
    texts += rng.choices(EDGE_CASE_TEXTS, k=rng.choice([0, 1, 9]))
    return [(text, rng.choice([None, -3, 0, 5, 5, 40, 100, INT_MAX])) for text in texts]


def _generate_related_responses(
    rng: random.Random, fetch_log: Sequence[tuple]
) -> Iterator[tuple]:
    for request_id, scope_id, fetched_at, *_ in fetch_log:
        for keyword in rng.sample(LABELS + EDGE_CASE_KEYWORDS[:2], 3):
            new_entry = (f"topic{rng.randrange(20)} fresh", 1)
            top = rng.choice(
                [
                    None,
                    [],
                    [None],
                    _generate_entries(rng),
                    [None, *_generate_entries(rng), new_entry],
                ]
            )
            rising = rng.choice([None, [], [*_generate_entries(rng), None]])
            row = (
                request_id,
                scope_id,
                fetched_at,
                _generate_landing_time(rng, fetched_at),
                keyword,
                top,
                rising,
            )
            yield from [row] * rng.choice([1, 1, 3])


def _generate_raw_related(rng: random.Random) -> Iterator[tuple]:
    for scope_id in range(1, 20, 2):
        line_numbers = iter(sorted(rng.sample(range(-70_000, 400_000), 200)))
        for keyword in rng.sample([*LABELS, *LABELS, *EDGE_CASE_KEYWORDS, None], 9):
            for text, value in _generate_entries(rng):
                yield scope_id, next(line_numbers), text, value, keyword


def trend_files() -> list[str | None]:
    valid_lines = [f"2026-01-{day:02},{day},2,3,4,5" for day in range(1, 26)]
    edge_case_lines = [
        *(
            "2026-02-30,1,2,3,4,5",
            "n/a,1,2,3,4,5",
            ",1,2,3,4,5",
            "2026-02-01,,2,3,4,5",
            " ",
            ",,",
        ),
        *(
            "2026-02-02,42.0,2,3,4,5",
            "2026-02-02,42,2,3,4,5",
            "2026-02-02,042,2,3,4,5,surplus",
        ),
        *(
            "2026-02-03,12.5,<1, 3,+4,1234567890",
            "2026-02-04,-0,-999999999,3.00,4.,5",
            HEADER,
        ),
        *("2026-02-05,1,2", '"2026-02-06","1",2,3,4,5', "2026-02-07,1,2,3,4,5\r\r"),
    ]
    reordered_header = (
        "email marketing,extra,WEEK,seo,SEO,Digital Marketing,social media marketing,"
    )
    return [
        *(None, "", "\n\r\n", BOM, HEADER, HEADER + "\n", HEADER + "\r", ",\n,\n"),
        "\n".join([HEADER, *valid_lines, *valid_lines]),
        "\n".join([HEADER, *valid_lines, *valid_lines, valid_lines[0], ""]),
        BOM
        + "\r\n\n"
        + "\r\n".join([HEADER, "", *edge_case_lines, "", *valid_lines, ""]),
        "\n".join([HEADER, *edge_case_lines]) + "\n2026-02-08,1,2,3,4,5\r",
        BOM + BOM + "\n".join([HEADER, *valid_lines]),
        "\n".join([HEADER + ",isPartial", *(f"{line},False" for line in valid_lines)]),
        "\n".join([HEADER.replace("SEO,", ""), *valid_lines]),
        "\n".join([HEADER.replace("week", "date"), *valid_lines]),
        f"{reordered_header}content marketing\n1,x,2026-03-01,2,3,4,5,6\n1,y,2026-03-01,2,,4,5,6\n1,z\n",
        "a,b,c,d,e\n1,1.5,2026-01-01,,1234567890\n-2,2,2026-02-30,,2\n",
    ]


def related_files() -> list[str | None]:
    def to_csv(rows: Sequence[Sequence], **dialect) -> str:
        buffer = io.StringIO(newline="")
        csv.writer(buffer, **dialect).writerows(rows)
        return buffer.getvalue()

    header = ["query", "value", "source_keyword"]
    values = itertools.cycle([100, "42.0", "<1", "", -7, "1234567890", " 5", "12.5"])
    keywords = itertools.cycle(["SEO", "digital marketing", None, "seo", "a,\nb"])
    rows = [
        [text, next(values), next(keywords)]
        for text in [*EDGE_CASE_TEXTS, 'say "hi" ' * 4000]
    ]
    return [
        *(None, "", BOM, "\n\n", "query,value,source_keyword"),
        "Query,value,source_keyword\na,1,b",
        "query,value\na,1\n",
        to_csv([header, *rows]),
        to_csv([header, *rows], lineterminator="\n", quoting=csv.QUOTE_ALL),
        BOM + "\r\n" + to_csv([row[::-1] for row in [header, *rows, *rows]]),
        'query,value,source_keyword\n\nshort\n\r\n""\n \n,,\na,1,SEO,surplus\n"x\n\ny",2,SEO',
    ]


def bodies() -> list[tuple[str, str | None]]:
    record = {
        "date": "2026-05-01",
        **dict(zip(LABELS, range(61, 66))),
        "isPartial": False,
    }
    edge_case_values = [None, "7", 7.0, 1e2, True, [7], {"n": 7}]
    edge_case_values += [INT_MAX, INT_MAX + 1, -INT_MAX - 1, 10**30]
    interest_payload = [
        *(
            record,
            record,
            {},
            dict(reversed(record.items())),
            {"seo": 1, "Date": "2026-05-01", "note": "]"},
        ),
        *(
            {**record, "SEO": value, "isPartial": value}
            for value in [*edge_case_values, "true"]
        ),
        *(
            {**record, "date": value}
            for value in [*INVALID_WEEKS, 20260501, ["2026-05-01"]]
        ),
    ]
    entries = [
        *({"query": text, "value": 5} for text in EDGE_CASE_TEXTS),
        *({"value": value, "query": value, "extra": 1} for value in edge_case_values),
        *(None, {}),
    ]
    related_payload = {
        "untracked": {"top": entries},
        "email marketing": {"rising": entries, "top": entries[:3]},
        "SEO": {"top": entries},
        "seo": {"top": entries},
        "digital marketing": None,
        "content marketing": {"top": None},
        "social media marketing": {"top": []},
    }
    malformed = {
        "SEO": "none",
        "digital marketing": {"top": 3},
        "email marketing": {"top": [{}]},
    }
    texts = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "7",
        "<html>Slow down</html>",
        "[null]",
        "[[]]",
    ]
    texts += [
        json.dumps(record),
        json.dumps([record, 5]),
        json.dumps(malformed),
        "[{'SEO': 1}]",
    ]
    for payload in (interest_payload, related_payload):
        body = json.dumps(payload)
        texts += [body, json.dumps(payload, indent=1, ensure_ascii=False), f" {body}\n"]
        texts += [body[:-1], body[:200], body + " x", body + body[-1], f"{body},{body}"]
    return [
        (kind, text) for kind in ("interest", "related", "Interest") for text in texts
    ]
