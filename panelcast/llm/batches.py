"""Helpers for running vectorized code over a text column, in small slices that bound each task's memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.sql import quoted

SLICE_BYTES = 2**20


def as_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_batch_udf(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema_ddl: str,
    *inputs: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``func`` to each slice of ``inputs``. The first input is the text."""
    return with_iterator_udf(df, partial(starmap, func), schema_ddl, *inputs, size=size)


def with_iterator_udf(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterator[pa.StructArray]],
    schema_ddl: str,
    *inputs: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``with_batch_udf``, but ``func`` receives an iterator over all slices of a partition.

    Only ``inputs`` are sent to the Python worker. Output fields replace existing columns of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[span].flatten()
            for batch in batches
            for span in slice_values(batch.field(0), size)
        )

    # Wrap the UDF in a generator (inline) so that a downstream filter on an output field does not re-evaluate it.
    results = F.inline(
        F.array(
            compute(
                F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
            )
        )
    )
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in schema.names),
        results,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_values(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to an Arrow array, sizing strings by byte length and lists by element count."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return slice_by_size(lengths.fill_null(0).to_numpy() + 1, limit)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``data``. ``offsets`` are in elements, not bytes."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(data.view(np.uint8))],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
