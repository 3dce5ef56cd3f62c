"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.sources import files
from sojourn.sources.scratch import get_session_scratch_dir

# Intermediate arrays use tens of bytes of memory per byte of text.
SUB_BATCH_BYTES = 1024**2

Columns = Mapping[str, object]
Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_sessions = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, once per session."""
    context = spark.sparkContext
    with _prepare_lock:
        if context in _prepared_sessions or not _PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_session_scratch_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, archive.getvalue())
        context.addPyFile(path)
        _prepared_sessions.add(context)


def map_arrow_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's batches and cast its named output arrays to ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The worker outlives the task, so release Arrow's unused memory for later stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    cut: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Rebatch each partition with ``cut``, then apply ``work`` to each batch."""
    return map_arrow_batches(rows, lambda batches: map(work, cut(batches)), schema)


def rebatch_by_size(
    column: str = "text", max_bytes: int = SUB_BATCH_BYTES
) -> Callable[[Batches], Batches]:
    """Return a rebatcher that caps ``column`` at ``max_bytes`` per batch, excluding the last row."""

    def rebatch(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).to_numpy()
            bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes)
            yield from (batch[start:end] for start, end in zip(bounds[:-1], bounds[1:]))

    return rebatch


def rebatch_by_group(key: str) -> Callable[[Batches], Batches]:
    """Return a rebatcher that never splits a group across batches.

    The input must be sorted by the integer column ``key``, and group sizes must be bounded.
    """

    def rebatch(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
        yield from pending

    return rebatch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, and the index of the range it belongs to."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
        range_ids,
    )


def lists_of(offsets: np.ndarray, values: object) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings, and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries_of(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array from the values' raw bytes, one item per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _as_array(values: object, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
