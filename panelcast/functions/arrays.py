"""Arrow batch and NumPy matrix helpers for operators that run dense arithmetic on executors."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result", pa.RecordBatch, pa.Array)
Item = TypeVar("Item")

# Maximum output that a task buffers before flushing.
MAX_BUFFER_BYTES = 256 * 2**20
# Maximum spooled output kept in memory before spilling to disk.
MAX_SPOOL_MEMORY_BYTES = 2**20


def buffer_results(results: Iterable[Result]) -> Iterator[Result]:
    """Buffer a task's Arrow results until its input is exhausted or the buffer reaches ``MAX_BUFFER_BYTES``.

    If a Python worker writes while Spark is still sending input, the socket buffers fill in both directions.
    On some Linux kernels, this occasionally hangs the connection indefinitely.
    """
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffered_bytes += result.nbytes
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def spool_results(results: Iterable[Item]) -> Iterator[Item]:
    """Like ``buffer_results``, but spool to a temporary file, for output as large as the task's input."""
    with tempfile.SpooledTemporaryFile(MAX_SPOOL_MEMORY_BYTES) as file:
        count = 0
        for result in results:
            pickle.dump(result, file, pickle.HIGHEST_PROTOCOL)
            count += 1
        file.seek(0)
        for _ in range(count):
            yield pickle.load(file)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, buffering its output with ``buffer_results``."""
    return df.mapInArrow(lambda batches: buffer_results(func(batches)), schema)


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns as the rows of a float matrix, with NaN for null. Vector columns give one row per element."""
    num_records = len(columns[0])
    flattened = (
        column.flatten() if pa.types.is_nested(column.type) else column
        for column in columns
    )
    blocks = [
        values.to_numpy(zero_copy_only=False).reshape(num_records, -1).T
        for values in flattened
    ]
    return np.concatenate(blocks, out=np.empty((sum(map(len, blocks)), num_records)))
