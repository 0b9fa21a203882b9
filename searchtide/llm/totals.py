"""Element-wise sums of fixed-size arrays over a DataFrame, such as the counts used to fit a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_SIZE = 4096
_FAN_IN = 1024
_CHUNK_SCHEMA = "start bigint, piece binary"


def tree_sum_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    shuffle_dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays of ``size`` doubles that ``aggregate_partition`` returns for each partition.

    The arrays are split into chunks and summed in a two-level tree aggregation. Only the final
    array is collected to the driver, regardless of the number of partitions. Chunks are serialized
    as ``shuffle_dtype`` but always accumulated as doubles.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = aggregate_partition(batches).astype(shuffle_dtype).ravel()
        yield _chunks_to_batch(
            {
                start: values[start : start + _CHUNK_SIZE]
                for start in range(0, size, _CHUNK_SIZE)
            }
        )

    chunks = df.mapInArrow(emit_chunks, _CHUNK_SCHEMA)
    chunks = chunks.withColumn("group", floor(spark_partition_id() / _FAN_IN))
    for keys in (["start", "group"], ["start"]):
        chunks = chunks.repartition(*keys).mapInArrow(
            partial(_sum_chunks, kind=shuffle_dtype), _CHUNK_SCHEMA
        )
    total = np.zeros(size)
    for start, chunk in chunks.collect():
        total[start : start + _CHUNK_SIZE] = np.frombuffer(chunk, shuffle_dtype)
    return total


def _sum_chunks(
    batches: Iterator[pa.RecordBatch], kind: type
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["piece"]):
            sums[start] = sums.get(start, 0) + np.frombuffer(
                chunk.as_py(), kind
            ).astype(np.float64)
    if sums:
        yield _chunks_to_batch(
            {start: chunk.astype(kind) for start, chunk in sums.items()}
        )


def _chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": list(chunks), "piece": [chunk.tobytes() for chunk in chunks.values()]}
    )
