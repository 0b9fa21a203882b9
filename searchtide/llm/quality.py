"""Document quality classifier using a support vector machine over naive Bayes features (NBSVM).

Following Wang and Manning, "Baselines and Bigrams" (2012), each n-gram indicator is scaled by its
log-count ratio between the two classes. A hinge-loss model is fitted on these features by dual
coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margins to probabilities.

Features are n-grams of words and of word shapes. A shape encodes the classes of a word's first and
last characters and whether it repeats the previous word, so it generalises to unseen words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, lit, pmod, xxhash64

from searchtide.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    run_start_mask,
    split_words,
    split_text_batches,
    text_udf,
)
from searchtide.llm.hashing import karp_rabin, avalanche, xxh64
from searchtide.llm.parameters import read_parameters, write_parameters
from searchtide.llm.totals import tree_sum_partitions
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize

register_pickle_by_value(__name__)

THRESHOLD = 0.3

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3, 5)
_SMOOTHING = 10.0
_BUCKET_RADIX = 1024
_MAX_BROADCAST_LABELS = 1_000_000

# Character class of each byte. Uppercase letters, digits and other letters (including non-ASCII
# bytes) form one class each; every remaining byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size is fixed, as n-grams are hashed to 2**20 features."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts use only the intercept."""
        return text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        doc_idx, features = ngram_indicators(texts)
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(doc_idx, scaled * scaled, len(texts)) + 1)
        margins = (
            np.bincount(doc_idx, scaled * self.weights[features], len(texts)) / norms
        )
        return pa.array(_sigmoid(margins + self.intercept))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    cost: float = 1.0,
    max_fit_rows: int = 20_000,
    max_fit_features: int = 16_000_000,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    Log-count ratios are computed from all labelled documents. The SVM is fitted on a hash-based
    sample of whole documents, limited to ``max_fit_rows`` rows and ``max_fit_features`` n-grams
    in total. Fitting runs in a single task and uses four bytes per n-gram.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels
    count once, while duplicate documents count each time. With no examples every score is 0.5;
    with examples of only one class, every score is biased towards that class.
    """
    labelled = materialize(_join_labels(docs, labels, label_col), "labelled")
    counts = tree_sum_partitions(labelled, _count_by_class, 2 * _NUM_FEATURES).reshape(
        2, _NUM_FEATURES
    )
    sample = _bounded_sample(labelled, max_fit_rows)
    discard(labelled)

    # Use leave-one-out ratios so that training examples are scaled the same way as unseen text.
    fit_fn = partial(
        _fit, ratios=[log_count_ratios(counts, label) for label in (0, 1)], cost=cost
    )
    examples = _take_first_buckets(
        sample, F.size("features"), max_fit_features
    ).repartition(1)
    examples = examples.sortWithinPartitions("lot", "label", "features")
    fitted = examples.mapInArrow(fit_fn, "weights binary, intercept double").collect()
    weights, intercept = fitted[0] if fitted else (bytes(4 * _NUM_FEATURES), 0.0)
    discard(sample)
    return QualityModel(
        log_count_ratios(counts), np.frombuffer(weights, np.float32), intercept
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a classifier to a new directory so later jobs can score without labels or training."""
    write_parameters(spark, f"{path}/parameters", **vars(model))


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a classifier saved by ``save_quality_model``. Its scores match the original exactly."""
    names = "ratios", "weights", "intercept"
    ratios, weights, intercept = read_parameters(spark, f"{path}/parameters", *names)
    return QualityModel(ratios, weights, float(intercept))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    Existing columns with those names are replaced. Only ``text`` is used for scoring.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` predicts as 1, without adding columns."""
    return docs.filter(model.score("text") >= threshold)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two arrays, sorted by pair."""
    words, doc_idx, _ = split_words(texts)
    data, offsets = flatten_to_bytes(words)
    word_hashes = xxh64(data, offsets[:-1], offsets[1:])
    is_run_start = run_start_mask(word_hashes) | run_start_mask(doc_idx)
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 9
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 1
        | is_run_start
    )
    pairs = []
    for tokens, orders in ((word_hashes, _WORD_ORDERS), (shapes, _SHAPE_ORDERS)):
        for order in orders:
            ngram_hashes = avalanche(karp_rabin(tokens, order) if order > 1 else tokens)
            start_doc_idx = doc_idx[: len(ngram_hashes)]
            packed = start_doc_idx << _FEATURE_BITS | (
                ngram_hashes >> 64 - _FEATURE_BITS
            ).view(np.int64)
            pairs.append(packed[start_doc_idx == doc_idx[order - 1 :]])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> _FEATURE_BITS, pairs & _NUM_FEATURES - 1


def log_count_ratios(
    counts: np.ndarray, leave_out_class: int | None = None
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Each class is smoothed in proportion to its size, so an unseen feature has a log ratio of zero.
    If ``leave_out_class`` is set, one occurrence of every feature is subtracted from that class.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    counts = np.maximum(counts - (np.arange(2) == leave_out_class)[:, None], 0)
    frequencies = counts / class_totals + _SMOOTHING / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * sum of hinge losses``.

    ``rows`` are sparse ``(features, values)`` pairs. Each step solves for one row's dual variable.
    Rows that stay at a bound leave the active set until the others converge (shrinking). The
    solver stops when a full pass finds no projected gradient above ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    while True:
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            gradient = signs[i] * (weights.take(features) @ values + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0), cost)
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * signs[i], dual
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
                updated.append(i)
        if max_gradient <= tolerance and len(active) == len(rows):
            return weights, float(bias)
        active = updated if max_gradient > tolerance else range(len(rows))


def _join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    if labels.count() <= _MAX_BROADCAST_LABELS:
        valid_labels = broadcast(valid_labels)
    joined = docs.select("doc_id", "text").join(valid_labels, "doc_id")
    return joined.select(
        col("label").cast("int").alias("label"),
        pmod(xxhash64("doc_id"), lit(_BUCKET_RADIX**3)).alias("lot"),
        "text",
    )


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(2 * _NUM_FEATURES, np.int64)
    for batch in split_text_batches(batches):
        doc_idx, features = ngram_indicators(batch["text"])
        np.add.at(
            counts, batch["label"].to_numpy()[doc_idx] * _NUM_FEATURES + features, 1
        )
    return counts


def _bounded_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from the lowest hash buckets as ``(lot, label, features)``."""

    def extract_features(texts: pa.Array) -> pa.Array:
        doc_idx, features = ngram_indicators(texts)
        return to_list_array(
            np.int32(features), np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        )

    sample = _take_first_buckets(labelled, lit(1), max_rows)
    features = text_udf(extract_features, "array<int>")("text").alias("features")
    return materialize(sample.select("lot", "label", features), "examples")


def _take_first_buckets(df: DataFrame, size: Column, budget: int) -> DataFrame:
    """Return the rows of the lowest hash buckets (``lot``) whose total ``size`` fits ``budget``.

    The cutoff bucket is found by radix selection, one digit at a time.
    """
    start = 0
    for step in (_BUCKET_RADIX**2, _BUCKET_RADIX, 1):
        candidates = df.filter(
            col("lot").between(start, start + step * _BUCKET_RADIX - 1)
        )
        range_sizes = candidates.groupBy(floor(col("lot") / step) * step).agg(
            F.sum(size)
        )
        for start, range_size in sorted(range_sizes.collect()):
            if range_size > budget:
                break
            budget -= range_size
        else:
            return df
    return df.filter(col("lot") < start)


def _fit(
    batches: Iterator[pa.RecordBatch], ratios: Sequence[np.ndarray], cost: float
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM and Platt scaling on the bounded sample, and yield them as one linear model."""
    examples = _ScaledExamples(ratios)
    for batch in batches:
        examples.labels += batch["label"].to_pylist()
        examples.features += [
            feature_list.values.to_numpy() for feature_list in batch["features"]
        ]
    labels = np.array(examples.labels)
    weights, bias = dual_coordinate_descent(
        examples, 2.0 * labels - 1, _NUM_FEATURES, cost
    )
    margins = np.array(
        [weights[features] @ values + bias for features, values in examples]
    )
    slope, offset = _fit_sigmoid(margins, labels)
    weights = np.float32(slope * weights).tobytes()
    yield pa.record_batch({"weights": [weights], "intercept": [slope * bias + offset]})


class _ScaledExamples(Sequence):
    """Sparse rows whose values are computed lazily, which halves memory usage."""

    def __init__(self, ratios: Sequence[np.ndarray]) -> None:
        self.ratios = ratios
        self.labels = []
        self.features = []

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.ratios[self.labels[index]].take(self.features[index])
        return self.features[index], scaled / np.sqrt(scaled @ scaled + 1)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and offset by Newton's method with a weak L2 penalty."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs, l2_penalty = np.zeros(2), 0.2
    while True:
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - l2_penalty * coefs
        )
        max_logit_change = np.abs(inputs @ step).max(initial=0)
        if max_logit_change < 1e-6:
            return float(coefs[0]), float(coefs[1])
        # Damp the step so that the logistic loss decreases on every iteration.
        coefs += step * np.log1p(max_logit_change) / max_logit_change


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
