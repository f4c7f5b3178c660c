"""Helpers for splitting a task's Arrow batches into chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from reelsift.functions.arrays import ArrowColumn, slice_by_size

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def release_unused_memory() -> None:
    """Release unused allocator memory from within a task. Otherwise the worker stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_nullable_size(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Apply ``slice_by_size``, treating null sizes as 0."""
    return slice_by_size(sizes.fill_null(0).to_numpy(), max_size)


def slice_by_text_bytes(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    return slice_by_nullable_size(pc.binary_length(texts), max_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_column`` into tables of about ``target_rows`` rows without splitting a key."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key_column].to_numpy()
            if split_index := int(np.searchsorted(keys, keys[-1])):
                yield table.slice(0, split_index)
                buffer = table.slice(split_index).to_batches()
                buffered_rows = buffered_rows - split_index
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def as_numpy(*columns: ArrowColumn) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def build_binary_column(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string column from ``data`` and its byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
