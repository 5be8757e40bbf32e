"""Vectorised text processing in Arrow batches of a few megabytes, and helpers for ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triagelake.llm.frames import column, text_or_empty

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 6 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    result_schema: str,
    keep: Sequence[str] = ("doc_id",),
    arguments: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
    text: Column | None = None,
) -> DataFrame:
    """Apply ``batch_fn`` to the texts, returning one row per document with the ``keep`` and ``result_schema`` columns.

    ``batch_fn`` receives Arrow arrays (the texts, then one per column in ``arguments``) and returns one array or list
    per result column. Each call processes about ``slice_bytes`` of text, plus one document.
    ``text`` is an optional non-null string or binary column that overrides the document text.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    result_fields = StructType.fromDDL(result_schema)
    result_types = to_arrow_schema(result_fields).types
    passthrough_fields = (
        docs.select(*map(column, keep)).drop(*result_fields.names).schema
    )
    schema = StructType([*passthrough_fields, *result_fields])
    names, n_inputs = schema.names, 1 + len(arguments)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            results = batch_fn(*batch.columns[:n_inputs])
            result_arrays = [
                _as_array(values, dtype)
                for values, dtype in zip(results, result_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[n_inputs:], *result_arrays], names
            )

    inputs = [
        valid_utf8_text() if text is None else text,
        *map(column, arguments),
        *map(column, passthrough_fields.names),
    ]
    return docs.select(
        *(col.alias(f"input_{i}") for i, col in enumerate(inputs))
    ).mapInArrow(process_batches, schema)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size to `BATCH_BYTES`, unless it is already configured.

    Each task holds several off-heap copies of a batch. The setting cannot be restored because evaluation is lazy.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def valid_utf8_text() -> Column:
    """Return text that Python can safely decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices with about ``slice_bytes`` in their first column.

    Unused memory is released to the OS at the end. Workers are reused and would otherwise retain their peak allocation.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.column(0)).to_numpy())
        slice_ids = offsets[:-1] * round(offsets[-1] / slice_bytes) // (offsets[-1] + 1)
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(np.arange(len(lengths)), lengths), np.arange(
        offsets[-1]
    ) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and zero-based offsets of a string or binary array."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _as_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
