"""Score texts with a hidden Markov language model, trained with distributed Baum-Welch.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each state
emits a symbol: either a common token, or a class of rarer tokens hashed by prefix and suffix.
Within a class, a token's probability is its smoothed share of the class's training count, and
unseen tokens have a count of zero. Every token therefore has a probability, and the trained
matrices grow only with the number of common tokens. The full vocabulary stays in a DataFrame, and
rare tokens are looked up with a join.

A null text is treated as empty, so it has only the end token. Duplicate rows are each counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from searchtide.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    flatten_to_bytes,
    map_texts,
    run_start_mask,
    split_text_batches,
    text_udf,
)
from searchtide.llm.hashing import avalanche
from searchtide.llm.hmm import Hmm
from searchtide.llm.parameters import read_parameters, write_parameters
from searchtide.llm.totals import tree_sum_partitions
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize

register_pickle_by_value(__name__)

STATES = 12
ITERATIONS = 4
SMOOTHING = 0.1

_CLASSES = 2048
_LEAST_COMMON_COUNT = 5
_MOST_FREQUENT_TOKENS = 1 << 21
_LONGEST_FREQUENT_TOKEN = 32
_SLICE_BYTES = 7 << 19
_TRAINING_TOKENS = 1 << 18
_POOL_BYTES = 20 << 20
_SYMBOL = np.dtype("<i4")


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary subset sent to tasks: frequent ``tokens`` and ``counts``, by descending count.

    Symbol IDs are assigned to the token classes first, then to the first ``common`` tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    common: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is zero for tokens not in the lexicon."""
        indices = pc.fill_null(
            pc.index_in(tokens, self.tokens), len(self.tokens)
        ).to_numpy()
        symbols = indices + _CLASSES
        uncommon = np.flatnonzero(indices >= self.common)
        symbols[uncommon] = _hash_token_classes(tokens.take(uncommon))
        return symbols, np.append(self.counts, 0)[indices]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a symbol sequence packed into one binary value."""
        tokens = _tokenize(texts)
        return _pack_symbols(self.look_up(tokens.values)[0], tokens.offsets.to_numpy())


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a ``(token, count)`` DataFrame of all training tokens."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    class_totals: np.ndarray
    hmm: Hmm


def train_language_model(
    docs: DataFrame,
    *,
    states: int = STATES,
    iterations: int = ITERATIONS,
    common_tokens: int | None = None,
) -> LanguageModel:
    """Count the tokens in ``docs``, then run ``iterations`` passes of Baum-Welch over them.

    A token of up to 32 bytes gets its own symbol if it occurs at least 5 times and more than once
    per 2**21 tokens. ``common_tokens``, if given, caps the number of such tokens. Each text is one
    training sequence, so all of its transitions are counted.

    Only the ``text`` column is read. Empty input produces a model with an empty vocabulary.
    """
    if states < 1:
        raise ValueError("states must be at least 1")
    texts = docs.select("text")
    token_counts = map_texts(texts, _count_tokens, "token string, count bigint")
    vocabulary = materialize(
        token_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    n_tokens, n_distinct, lexicon = _summarize_vocabulary(vocabulary, common_tokens)
    width = _CLASSES + lexicon.common
    weights = tree_sum_partitions(
        vocabulary, partial(_sum_symbol_counts, lexicon=lexicon), width
    )

    encoded = text_udf(lexicon.encode, "binary", _SLICE_BYTES)("text")
    sequences = materialize(texts.select(encoded.alias("symbols")), "symbols")
    count_emissions = partial(_initial_emission_counts, states=states, width=width)
    hmm = Hmm.starting_point(
        tree_sum_partitions(sequences, count_emissions, states * width).reshape(
            states, -1
        )
    )
    for _ in range(iterations):
        e_step = partial(_expected_counts, hmm=hmm)
        # Forward-backward runs in single precision, so doubles would only increase shuffle size.
        hmm = hmm.reestimated(
            tree_sum_partitions(sequences, e_step, hmm.size, np.float32)
        )
    discard(sequences)
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, lexicon, weights[:_CLASSES] + SMOOTHING, hmm
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory. An unsaved vocabulary is lost when the application ends."""
    parameters = {"class_totals": model.class_totals, **model.hmm._asdict()}
    write_parameters(spark, f"{path}/parameters", **parameters)
    model.vocabulary.write.parquet(f"{path}/vocabulary")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``. The vocabulary is read lazily from ``path``."""
    totals, *matrices = read_parameters(
        spark, f"{path}/parameters", "class_totals", *Hmm._fields
    )
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    hmm = Hmm(*matrices)
    common_tokens = hmm.emissions.shape[1] - _CLASSES
    return LanguageModel(
        vocabulary, *_summarize_vocabulary(vocabulary, common_tokens), totals, hmm
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is the
    same under a unigram baseline with add-0.1 smoothing. ``n_known`` counts the tokens seen in
    training. Null and duplicate IDs are passed through, other columns are ignored, and empty input
    produces empty output.
    """
    score_partition = partial(
        _score_batches, lexicon=model.lexicon, totals=model.class_totals, hmm=model.hmm
    )
    scored = map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"),
        score_partition,
        "doc_id bigint, n_tokens bigint, base double, rare array<string>, score double",
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    gain = log10(col("count") / SMOOTHING + 1)
    rare_token_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(count("*").alias("seen"), F.sum(gain).alias("gain"))
    )

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0))

    log_normalizer = math.log10(
        model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    )
    scored = scored.withColumn("frequent", col("n_tokens") - size("rare")).drop("rare")
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("frequent") + zero_if_null("seen")).alias("n_known"),
        (col("base") + zero_if_null("gain") - col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (col("score") + zero_if_null("gain")).alias("score"),
    )


def _summarize_vocabulary(
    vocabulary: DataFrame, common_tokens: int | None
) -> tuple[int, int, Lexicon]:
    """Return the total token count, the distinct token count and a lexicon of bounded size."""
    n_tokens, n_distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    # Bounds the lexicon size: fewer than n tokens can each exceed 1/n of all occurrences.
    min_count = max(n_tokens // _MOST_FREQUENT_TOKENS + 1, _LEAST_COMMON_COUNT)
    is_short = octet_length("token") <= _LONGEST_FREQUENT_TOKEN
    frequent = vocabulary.filter((col("count") >= min_count) & is_short).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].combine_chunks()
    counts = frequent["count"].to_numpy()
    return n_tokens, n_distinct, Lexicon(tokens, counts, len(counts[:common_tokens]))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens. An appended space yields the end token, the empty string."""
    lowercased = pc.ascii_lower(pc.fill_null(texts, "").cast(pa.string()))
    terminated = pc.binary_join_element_wise(lowercased, "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _hash_token_classes(tokens: pa.Array) -> np.ndarray:
    """Assign each token to a class by hashing its first two and last two bytes."""
    data, offsets = flatten_to_bytes(tokens)
    data = np.append(data, np.zeros(2, np.uint8))
    starts = offsets[:-1]
    ends = offsets[1:]
    affix_bytes = np.zeros(len(tokens), np.uint64)
    for pos in (starts, starts + 1, ends - 2, ends - 1):
        affix_bytes = affix_bytes << 8 | data[pos] * ((starts <= pos) & (pos < ends))
    return avalanche(affix_bytes) % _CLASSES


def _pack_symbols(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences as binary values, which Spark copies in bulk rather than per element."""
    buffers = np.int32(offsets * _SYMBOL.itemsize), symbols.astype(_SYMBOL, copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_symbols(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``symbols`` of all rows and each row's sequence length."""
    data, offsets = zip(*(flatten_to_bytes(batch["symbols"]) for batch in batches))
    sizes = np.concatenate([*map(np.diff, offsets)])
    return np.concatenate(data).view(_SYMBOL), sizes // _SYMBOL.itemsize


def _pools(
    batches: Iterable[pa.RecordBatch], budget: int = _POOL_BYTES
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of batches of at most ``budget`` bytes. An oversized batch is its own group."""
    group, group_bytes = [], 0
    for batch in batches:
        if group and group_bytes + batch.nbytes > budget:
            yield group
            group, group_bytes = [], 0
        group.append(batch)
        group_bytes += batch.nbytes
    if group:
        yield group


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2 * BATCH_BYTES):
        token_chunks = [
            _tokenize(chunk["text"]).values for chunk in split_text_batches([batch])
        ]
        token_counts = pc.value_counts(pa.chunked_array(token_chunks))
        yield pa.record_batch(token_counts.flatten(), names=["token", "count"])


def _sum_symbol_counts(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> np.ndarray:
    """Sum the smoothed token counts for each symbol."""
    weights = np.zeros(_CLASSES + lexicon.common)
    # Group the batches because each lookup rehashes the whole lexicon.
    for group in _pools(batches, BATCH_BYTES):
        table = pa.Table.from_batches(group)
        symbols, _ = lexicon.look_up(table["token"].combine_chunks())
        weights += np.bincount(
            symbols, table["count"].to_numpy() + SMOOTHING, len(weights)
        )
    return weights


def _initial_emission_counts(
    batches: Iterator[pa.RecordBatch], states: int, width: int
) -> np.ndarray:
    """Count symbols per state, assigning each text to a state by its most frequent symbol.

    Texts of the same language or type tend to share that symbol, which speeds up convergence.
    """
    counts = np.zeros(states * width)
    for batch in batches:
        symbols, lengths = _unpack_symbols([batch])
        offsets = sizes_to_offsets(lengths)
        for chunk in slice_by_size(lengths, _TRAINING_TOKENS):
            doc_index = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
            pairs = np.sort(
                doc_index * width + symbols[offsets[chunk.start] : offsets[chunk.stop]]
            )
            run_starts = np.flatnonzero(run_start_mask(pairs))
            doc_index, symbol = np.divmod(pairs[run_starts], width)
            frequencies = np.diff(run_starts, append=len(pairs))
            most_frequent = np.zeros(len(lengths), np.int64)
            np.maximum.at(most_frequent, doc_index, frequencies * width + symbol)
            state = most_frequent[doc_index] % width % states
            np.add.at(counts, state * width + symbol, frequencies.astype(np.float64))
    return counts


def _expected_counts(batches: Iterator[pa.RecordBatch], hmm: Hmm) -> np.ndarray:
    counts = np.zeros(hmm.size)
    for group in _pools(batches):
        counts += hmm.expected_counts(*_unpack_symbols(group))
    return counts


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, totals: np.ndarray, hmm: Hmm
) -> Iterator[pa.RecordBatch]:
    """Score texts treating ``rare`` tokens as unseen, and emit those for the vocabulary join."""
    slices = split_text_batches(batches, _SLICE_BYTES)
    for group in _pools(_encode_texts(batch, lexicon, totals) for batch in slices):
        likelihoods = hmm.log10_likelihoods(*_unpack_symbols(group))
        for batch, start in zip(group, sizes_to_offsets([*map(len, group)])):
            score = (
                likelihoods[start : start + len(batch)]
                + batch["within_class"].to_numpy()
            )
            yield batch.drop_columns(["symbols", "within_class"]).append_column(
                "score", score
            )


def _encode_texts(
    batch: pa.RecordBatch, lexicon: Lexicon, totals: np.ndarray
) -> pa.RecordBatch:
    """Return each text's symbols, rare tokens and state-independent score terms."""
    tokens = _tokenize(batch["text"])
    offsets = tokens.offsets.to_numpy()
    symbols, counts = lexicon.look_up(tokens.values)
    log_counts = np.log10(counts + SMOOTHING)
    within_class = log_counts - np.log10(totals).take(symbols, mode="clip")
    within_class *= symbols < _CLASSES
    rare_indices = np.flatnonzero(counts == 0)
    return pa.record_batch(
        {
            # Copy the column, since it shares memory with the texts and would keep them alive.
            "doc_id": pa.concat_arrays([batch["doc_id"]]),
            "n_tokens": np.int64(np.diff(offsets)),
            "base": np.add.reduceat(log_counts, offsets[:-1]),
            "rare": to_list_array(
                tokens.values.take(rare_indices), np.searchsorted(rare_indices, offsets)
            ),
            "symbols": _pack_symbols(symbols, offsets),
            "within_class": np.add.reduceat(within_class, offsets[:-1]),
        }
    )
