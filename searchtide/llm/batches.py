"""Arrow and NumPy helpers for processing a partition's texts in size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 19
BATCH_BYTES = 6 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened into one array."""

    words: pa.Array
    owner: np.ndarray  # index of each word's source text
    bounds: np.ndarray  # offsets: text i has words[bounds[i]:bounds[i + 1]]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        tokens.filter(is_word),
        text_indices,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``budget``. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), budget)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``budget`` bytes of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], budget):
            yield batch[row_slice]


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, budget: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of ``budget`` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, budget):
                yield func(texts[row_slice])

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to rows that contain full texts."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if it is unset, since both the JVM and Python hold copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
