"""Read and write fixed-size model parameters as Parquet, on any storage that Spark supports."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def write_parameters(
    spark: SparkSession, path: str, /, **parameters: ArrayLike
) -> None:
    """Write named numeric arrays to a new directory, one row per array in ``.npy`` format."""

    def serialize(values: ArrayLike) -> bytes:
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": [*parameters], "npy": [*map(serialize, parameters.values())]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_parameters(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Read the named arrays, raising ``ValueError`` unless ``names`` matches the stored set."""
    stored = dict(spark.read.parquet(path).select("name", "npy").collect())
    if stored.keys() != set(names):
        raise ValueError(
            f"{path} holds another kind of model, with {', '.join(sorted(stored))}"
        )
    return [np.load(io.BytesIO(stored[name])) for name in names]
