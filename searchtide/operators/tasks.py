"""Support for the few steps that run NumPy inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with tasks, so executors need not install this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition into tables of at most ``rows`` rows, which bounds a task's memory."""
    held, room = [], rows
    for batch in batches:
        while batch.num_rows >= room:
            yield pa.Table.from_batches([*held, batch[:room]])
            batch, held, room = batch[room:], [], rows
        held.append(batch)
        room -= batch.num_rows
    if room < rows:
        yield pa.Table.from_batches(held)


register_pickle_by_value(__name__)
