"""Scratch directories on the cluster's shared storage.

Reused results and the intermediate state of iterative jobs are materialized here as tables.
This truncates their lineage and lets them survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from searchtide.session import switched_on
from searchtide.sources.filesystem import StoragePath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchtide-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    scratch_dir = (
        StoragePath(spark, get_scratch_root(spark))
        / f"searchtide-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    # Clean up shuffle files, which are no longer needed once the table is written.
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables, ignoring any DataFrame that ``materialize`` did not return."""
    for table in tables:
        if scratch_dir := _materialized_paths.pop(table, None):
            StoragePath(table.sparkSession, scratch_dir).remove_temporary()


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a scratch table that is deleted when the context exits."""
    materialized_df = materialize(rows, label)
    try:
        yield materialized_df
    finally:
        discard(materialized_df)
