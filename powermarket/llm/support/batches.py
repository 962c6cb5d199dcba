"""Executor-side helpers for Arrow batches and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of ``values`` between consecutive offsets, or 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices whose weight, excluding the last item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` between offsets into a binary value, which Spark treats as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack_runs(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_runs(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of :func:`pack_runs`."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets_buffer, data = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def once_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` and caches it per Python worker.

    The arguments are broadcast, so their size must not grow with the data (a model file, for example).
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
