import random

import pytest

from searchtide.llm import queries
from searchtide.llm.license_templates import LICENSE_NOTICES, standard_templates
from searchtide.llm.licenses import LshBanding, find_license_notices, scan_licenses
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text, stored_rows
from tests.support import assert_same_rows

TEMPLATE_SCHEMA = "license string, text string"


def collect_licenses(df):
    return [(row.doc_id, tuple(row.licenses)) for row in df.collect()]


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_lsh_banding_meets_target_miss_probability(containment):
    banding = LshBanding(containment, 1e-4)
    for piece in range(1, 6):
        rows_per_band = banding.rows(piece)
        assert banding.miss_probability(piece, rows_per_band) <= 1e-4
        assert banding.miss_probability(piece, rows_per_band + 1) > 1e-4


def test_query_finds_every_verbatim_notice(spark, sample_dir):
    licenses_by_doc = dict(collect_licenses(queries.license_notices(spark, sample_dir)))
    docs = stored_rows(sample_dir, "documents", "doc_id", "text")
    assert len(licenses_by_doc) == len(docs) and any(licenses_by_doc.values())
    for doc_id, text in docs:
        assert {name for name, notice in LICENSE_NOTICES if notice in text} <= set(
            licenses_by_doc[doc_id]
        )
        assert (
            not licenses_by_doc[doc_id]
            or "license" in text.lower()
            or "rights" in text.lower()
        )


def test_edited_notice_detection_matches_brute_force(spark):
    def get_shingles(text, width):
        words = text.split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    rng = random.Random(0)
    templates = [
        (f"L{size}", generate_text(rng, size))
        for size in (2, 4, 5, 6, 9, 14, 30, 55, 120)
    ]
    docs = []
    for doc_id in range(200):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["edit"]
        docs.append(
            (
                doc_id,
                " ".join(
                    [generate_text(rng, doc_id % 9), *words, generate_text(rng, 5)]
                ),
            )
        )
    expected = []
    for name, template in templates:
        width = min(5, len(template.split()))
        template_shingles = get_shingles(template, width)
        containments = (
            (
                i,
                len(template_shingles & get_shingles(text, width))
                / len(template_shingles),
            )
            for i, text in docs
        )
        expected += [
            (i, name, containment)
            for i, containment in containments
            if containment >= 0.8
        ]
    assert any(containment < 1 for *_, containment in expected)
    matches_df = find_license_notices(
        make_docs_df(spark, docs), spark.createDataFrame(templates, TEMPLATE_SCHEMA)
    )
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_edge_case_rows_license_versions_and_fragmented_notices(spark):
    filler = generate_text(random.Random(0), 60_000)
    fragment = "the Apache License Version"
    cases = [
        (1, f"{filler} // RELEASED under\n// the MIT-license", ("MIT",)),
        (
            2,
            "This work is licensed under the GNU General Public License, version 2",
            ("GPL-2.0",),
        ),
        (3, f"Licensed under {fragment} {filler} {fragment} 2.0", ()),
        (
            4,
            "Licensed under CC BY-NC-SA 4.0. CC0 1.0 Universal",
            ("CC-BY-NC-SA-4.0", "CC0-1.0"),
        ),
        *[(None, "All rights reserved. " * 2000, ("LicenseRef-All-Rights-Reserved",))]
        * 2,
        *((*doc, ()) for doc in EDGE_CASE_DOCS),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases])
    edge_case_templates = [
        (None, "two words"),
        ("a", None),
        ("b", "!"),
        LICENSE_NOTICES[1],
    ]
    edge_case_templates = spark.createDataFrame(edge_case_templates, TEMPLATE_SCHEMA)
    result = scan_licenses(
        docs_df,
        find_license_notices(
            docs_df, standard_templates(spark).union(edge_case_templates)
        ),
    )
    assert_same_rows(
        collect_licenses(result), [(doc_id, names) for doc_id, _, names in cases]
    )


def test_empty_tables(spark):
    empty_df = make_docs_df(spark, [])
    docs_df = make_docs_df(spark, [(1, "All rights reserved.")])
    assert (
        collect_licenses(
            scan_licenses(
                empty_df, find_license_notices(empty_df, standard_templates(spark))
            )
        )
        == []
    )
    assert (
        find_license_notices(
            docs_df, spark.createDataFrame([], TEMPLATE_SCHEMA)
        ).collect()
        == []
    )
