import random
import zlib

import numpy as np
import pytest

from searchtide.llm import queries
from searchtide.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    keep_quality,
    log_count_ratios,
    score_quality,
)
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text, stored_rows
from tests.support import assert_same_rows, rows_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def examples(count):
    """Return synthetic documents: clean text for odd IDs and low-quality text for even IDs."""
    rng = random.Random(1)
    texts = [generate_text(rng, 40, 300) for _ in range(count)]
    texts[::2] = [text.upper().replace(" ", "!! ") for text in texts[::2]]
    return list(enumerate(texts))


def test_classifier_is_accurate_on_held_out_docs(spark, sample_dir):
    result = queries.quality_scores(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = rows_of(result)
    labels = dict(stored_rows(sample_dir, "labels", "doc_id", "quality"))
    assert len(rows) == len(stored_rows(sample_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        labels[i] == predicted
        for i, is_held_out, _, predicted in rows
        if is_held_out and i in labels
    ]
    assert np.mean(is_correct) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_docs_df(spark, examples(60))
    is_held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(60)]
    baseline_model, flipped_model = (
        queries.fit_default_quality_model(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
        )
        for labels in (
            [(i, i % 2) for i in range(60)],
            [(i, i % 2 ^ is_held_out[i]) for i in range(60)],
        )
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_edge_case_rows_are_scored_and_ratios_ignore_max_fit_rows(spark):
    long_text = generate_text(random.Random(2), 150_000, 300)
    rows = [*examples(200), *EDGE_CASE_DOCS, (500, long_text)]
    docs_df = make_docs_df(spark, rows)
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9004, None),
        (9005, 7),
        (9006, 0),
        (9006, 1),
        (1, 1),
    ]
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(150)] + edge_case_labels, LABEL_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, max_fit_rows=40)
    assert np.array_equal(model.ratios, fit_quality_model(docs_df, labels_df).ratios)

    scored = rows_of(
        score_quality(docs_df, model).select("doc_id", "text", "score", "predicted")
    )
    assert_same_rows([row[:2] for row in scored], rows)
    scores = {doc_id: score for doc_id, _, score, _ in scored}
    assert scores[9001] == scores[9002] and scores[500] > 0.5
    assert all((scores[i] >= 0.3) == i % 2 for i in range(150, 200))
    filtered_df = keep_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row[:2] for row in scored if row[3]]
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (3, 1), (5, 1)], 0.6, 1)]
)
def test_scores_follow_prior_when_a_class_is_missing(spark, labels, low, high):
    docs_df = make_docs_df(spark, examples(6))
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(
        low <= row.score <= high for row in score_quality(docs_df, model).collect()
    )
    assert score_quality(make_docs_df(spark, []), model).collect() == []


def test_log_count_ratios_are_normalized_and_zero_for_unseen_features():
    ratios = log_count_ratios(np.array([[3e6, 1e6, 0], [2e6, 6e6, 0]]))
    assert ratios == pytest.approx([np.log(1 / 3), np.log(3), 0], abs=1e-4)


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points[:, 0] + rng.normal(size=60) + 0.3)
    rows = [(np.arange(3), point) for point in points]
    solution = np.append(*dual_coordinate_descent(rows, labels, 3, 0.5, tolerance=1e-9))

    def objective(w):
        return (
            w @ w / 2 + 0.5 * np.maximum(0, 1 - labels * (points @ w[:3] + w[3])).sum()
        )

    perturbations = rng.normal(scale=1e-3, size=(500, 4))
    assert objective(solution) <= min(
        objective(solution + delta) for delta in perturbations
    )
