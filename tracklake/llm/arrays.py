"""Helpers for processing Arrow batches with NumPy inside tasks.

Ragged data is stored as one flat array and ``offsets``: item ``i`` is
``flat[offsets[i]:offsets[i+1]]``.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Batches are sliced to this size because intermediate arrays are tens of times the input size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array]
Built = TypeVar("Built")


def limit_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in the executor and in its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Memoise ``factory`` so that consecutive tasks in a Python worker share one result.

    The result is cached in the worker's copy of a broadcast variable, which Spark evicts when the
    worker runs unrelated tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and its offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert ragged data to an Arrow binary array with one value per item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    starts = run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of texts, each at most ``max_bytes`` excluding its last text."""
    return run_slices(flat_bytes(texts)[1][:-1] // max_bytes)


def make_text_udf(
    factory: Callable[[], TextFunction], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF for a text column. Each task calls ``factory`` once to get its transform.

    The transform receives size-bounded slices, with nulls replaced by empty strings.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = factory()
        for batch in batches:
            texts = pc.fill_null(batch, "")
            for chunk in bounded_slices(texts, max_bytes):
                yield transform(texts[chunk])

    limit_batch_size(SparkSession.active())
    # Marked nondeterministic so the optimiser does not evaluate it in both a filter and the output.
    return arrow_udf(apply, return_type).asNondeterministic()
