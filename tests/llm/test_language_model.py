import cProfile
import itertools
import math
import random
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from searchtide.llm import language_model, queries
from searchtide.llm.hmm import Hmm
from searchtide.llm.language_model import Lexicon, score_texts, train_language_model
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_docs_df,
    tokenize_words,
    generate_text,
    stored_rows,
)
from tests.support import assert_same_rows, rows_of

END = ""


def compute_unigram_scores(docs, train_docs):
    counts = Counter(
        token for _, text in train_docs for token in [*tokenize_words(text), END]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*tokenize_words(text), END]]
        score = math.fsum(
            math.log10((count + 0.1) / denominator) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def make_random_hmm(states, num_symbols):
    rng = np.random.default_rng(0)
    shapes = (states, None), (states, states), (num_symbols, states)
    return Hmm(*(rng.dirichlet(np.ones(n), rows) for n, rows in shapes))


def training_task(batches, lexicon, hmm):
    encoded = (
        pa.record_batch({"symbols": lexicon.encode(batch["text"])}) for batch in batches
    )
    return language_model._expected_counts(encoded, hmm)


def scoring_task(batches, lexicon, hmm):
    scored = language_model._score_batches(
        batches, lexicon, np.ones(language_model._CLASSES), hmm
    )
    return pa.Table.from_batches(scored).sort_by("doc_id")["score"].to_numpy()


def run_task(task, batch_size):
    """Run a task on 30 texts in batches and return its result and matrix multiplication count."""
    rng = random.Random(0)
    texts = [
        None,
        *(generate_text(rng, rng.randrange(100, 300), 30) for _ in range(29)),
    ]
    batches = pa.table({"doc_id": range(30), "text": texts}).to_batches(batch_size)
    lexicon = Lexicon(pa.array([f"w{i}" for i in range(20)]), np.full(20, 5), 20)
    with cProfile.Profile() as profile:
        result = task(
            batches, lexicon, make_random_hmm(4, language_model._CLASSES + 20)
        )
    return result, sum(
        entry.callcount for entry in profile.getstats() if "dot" in str(entry.code)
    )


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    hmm = Hmm(
        *(rng.dirichlet(np.ones(n), rows) for n, rows in ((3, None), (3, 3), (4, 3)))
    )
    sequences = [[0, 1], [2, 3, 3, 0, 1], [1], [3, 0, 2]]
    likelihoods = []
    counts = [np.zeros(param.shape) for param in hmm]
    for symbols in sequences:
        paths = [
            list(path) for path in itertools.product(range(3), repeat=len(symbols))
        ]
        path_indices = [
            (path[0], (path[:-1], path[1:]), (path, symbols)) for path in paths
        ]
        weights = [
            math.prod(param[idx].prod() for param, idx in zip(hmm, indices))
            for indices in path_indices
        ]
        likelihoods.append(math.log10(sum(weights)))
        for indices, weight in zip(path_indices, weights):
            for param_counts, idx in zip(counts, indices):
                np.add.at(param_counts, idx, weight / sum(weights))
    flattened = np.concatenate(sequences), np.array([*map(len, sequences)])
    assert hmm.log10_likelihoods(*flattened) == pytest.approx(likelihoods, abs=1e-12)
    assert hmm.expected_counts(*flattened) == pytest.approx(
        np.concatenate(counts, None), abs=1e-5
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    docs = stored_rows(sample_dir, "documents", "doc_id", "text")
    train_docs = {i: text for i, text in docs if zlib.crc32(str(i).encode()) % 10}
    rows = queries.language_model_scores(spark, sample_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, compute_unigram_scores(docs, train_docs.items()))
    assert all(row.held_out == (row.doc_id not in train_docs) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_edge_case_scores_match_unigram_and_hmm_references(spark):
    rng = random.Random(0)
    train_docs = [
        *((i, generate_text(rng, 50, 400)) for i in range(40)),
        *EDGE_CASE_DOCS,
    ]
    rows = [
        *train_docs,
        (50, generate_text(rng, 30_000, 800)),
        (51, "never seen before"),
    ]
    model = train_language_model(
        make_docs_df(spark, train_docs), states=3, common_tokens=20, iterations=1
    )
    scored = rows_of(score_texts(make_docs_df(spark, rows), model))
    assert_same_rows(
        [row[:4] for row in scored], compute_unigram_scores(rows, train_docs)
    )

    counts, (initial, transitions, emissions) = (
        dict(rows_of(model.vocabulary)),
        model.hmm,
    )
    expected = []
    for doc_id, text in rows:
        tokens = [*tokenize_words(text), END]
        predicted = initial
        total = 0.0
        for token, symbol in zip(tokens, model.lexicon.look_up(pa.array(tokens))[0]):
            alpha = predicted * emissions[:, symbol]
            if symbol < len(model.class_totals):
                alpha *= (counts.get(token, 0) + 0.1) / model.class_totals[symbol]
            predicted = alpha / alpha.sum() @ transitions
            total = total + math.log10(alpha.sum())
        expected.append((doc_id, total))
    assert_same_rows([(row[0], row[4]) for row in scored], expected)


def test_model_trained_on_monolingual_texts_penalizes_language_mixing(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 60, 12).replace("w", "wv"[i % 2]) for i in range(80)]
    model = train_language_model(
        make_docs_df(spark, enumerate(texts)), states=6, iterations=2
    )
    words = f"{texts[0]} {texts[1]}".split()
    eval_docs = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(
        score_texts(make_docs_df(spark, eval_docs), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 20


def test_frequent_tokens_get_distinct_emission_symbols(spark):
    words = [f"w{i}" for i in range(20_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] * 5
    model = train_language_model(
        make_docs_df(spark, enumerate(texts)), states=2, iterations=1
    )
    symbols, _ = model.lexicon.look_up(pa.array(words))
    assert len(set(symbols)) == len(words) and symbols.min() >= len(model.class_totals)


def test_training_counts_every_transition_of_a_long_text(spark):
    text = generate_text(random.Random(0), 3000, 20)
    docs_df = make_docs_df(spark, [(1, text)])
    initial, trained = (
        train_language_model(docs_df, states=3, iterations=n) for n in (0, 1)
    )
    symbols, _ = initial.lexicon.look_up(pa.array([*tokenize_words(text), END]))
    expected = initial.hmm.reestimated(
        initial.hmm.expected_counts(symbols, np.array([len(symbols)]))
    )
    for actual_param, expected_param in zip(trained.hmm, expected):
        assert actual_param == pytest.approx(expected_param, abs=1e-6)


@pytest.mark.parametrize("task", [training_task, scoring_task])
def test_batch_size_does_not_change_results_or_matmul_count(task):
    (expected, baseline_matmuls), (actual, matmuls) = run_task(task, 30), run_task(
        task, 2
    )
    assert actual == pytest.approx(expected)
    assert 0 < matmuls == baseline_matmuls


@pytest.mark.parametrize("task", [training_task, scoring_task])
def test_memory_limits_do_not_change_results(monkeypatch, task):
    expected, baseline_matmuls = run_task(task, 30)
    monkeypatch.setattr(
        language_model, "_pools", partial(language_model._pools, budget=6000)
    )
    monkeypatch.setattr("searchtide.llm.hmm._PART_SYMBOLS", 250)
    monkeypatch.setattr("searchtide.llm.hmm._TALLY_ROWS", 64)
    actual, matmuls = run_task(task, 2)
    assert actual == pytest.approx(expected) and matmuls > baseline_matmuls


@pytest.mark.parametrize("states", [1, 3, 4])
def test_expected_emission_counts_match_log_likelihood_gradient(states):
    hmm = make_random_hmm(states, 5)
    sequences = np.random.default_rng(1).integers(5, size=100), np.array([20, 1, 70, 9])
    gradient = []
    for perturbation in 1e-6 * np.eye(states * 5).reshape(-1, states, 5):
        perturbed = hmm._replace(emissions=hmm.emissions * 10**perturbation)
        delta = perturbed.log10_likelihoods(*sequences) - hmm.log10_likelihoods(
            *sequences
        )
        gradient.append(delta.sum() / 1e-6)
    assert hmm.expected_counts(*sequences)[-len(gradient) :] == pytest.approx(
        gradient, rel=1e-4
    )


@pytest.mark.parametrize("unlikely", [1e-3, 1e-12, 1e-60, 1e-200])
def test_long_low_probability_sequence_does_not_underflow(unlikely):
    probs = np.array([[1 - unlikely, unlikely], [unlikely, 1 - unlikely]])
    symbols = np.arange(1000) % 2
    log_probs = np.log(probs)
    predicted = np.log([0.5, 0.5])
    for symbol in symbols:
        predicted = np.logaddexp.reduce(
            (predicted + log_probs[:, symbol])[:, None] + log_probs
        )
    actual = Hmm(np.full(2, 0.5), probs, probs).log10_likelihoods(
        symbols, np.array([1000])
    )
    assert actual == pytest.approx(
        [np.logaddexp.reduce(predicted) / math.log(10)], rel=1e-12
    )


def test_empty_tables(spark):
    model = train_language_model(make_docs_df(spark, []), iterations=1)
    assert score_texts(make_docs_df(spark, []), model).collect() == []
    (row,) = score_texts(make_docs_df(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
