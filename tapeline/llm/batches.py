"""Utilities for passing text to Python workers in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Process text in small slices, since a worker's intermediate arrays are many times the input size.
_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_ROWS = 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a byte limit.

    Spark's default suits short rows. A batch of 10,000 documents uses tens of megabytes of off-heap
    memory, both in the executor and in each of its Python workers.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * _SLICE_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits, or holding one oversized text."""
    offsets, _ = flatten_column(texts, np.uint8)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])

    return arrow_udf(apply, from_arrow_type(result_type))


def flatten_column(
    column: pa.Array | pa.ChunkedArray, dtype: Any
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as ``(offsets, values)``, with all rows concatenated."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(1, np.int64), np.empty(0, dtype)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[int(offsets[0]) : int(offsets[-1])], dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def to_binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Invert ``flatten_column``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, byte_offsets.buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size object together with its code.

    Each Python worker deserializes it once for all its tasks in a job, so its caches stay warm.
    """
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
