"""Utilities for passing Arrow text batches to NumPy in size-bounded slices and for working with ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foliowalk.llm.rows import rename_by_position

SLICE_BYTES = 2 * 1024**2

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[pa.Array], Sequence[pa.Array]]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, max_size: int = SLICE_BYTES
) -> Batches:
    """Slice batches so that a text or list column holds at most ``max_size`` bytes or items per slice.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def with_computed_columns(
    df: DataFrame,
    column: str,
    schema: str,
    make_transform: Callable[[], BatchTransform],
    max_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``column`` without a shuffle, replacing any of the same name.

    Each task calls ``make_transform`` once and applies the returned function to every slice of the column.
    """
    added_schema = StructType.fromDDL(schema)
    df = df.drop(*added_schema.names)
    column_index = df.columns.index(column)
    renamed_df = rename_by_position(df)
    output_names = [*renamed_df.columns, *added_schema.names]

    def append_columns(batches: Batches) -> Batches:
        transform = make_transform()
        for batch in slice_batches(batches, column_index, max_size):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *transform(batch.column(column_index))], output_names
            )

    result_df = renamed_df.mapInArrow(
        append_columns, StructType([*renamed_df.schema.toNullable(), *added_schema])
    )
    return result_df.toDF(*df.columns, *added_schema.names)


def to_byte_strings(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of ``values``, split at the given element offsets."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from ``values``, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the number of values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer (Steele et al., 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
