"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlywarn.sources.storage import create_scratch_folder, write_file

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Processing a batch of text uses about 30 times its size in memory.
BATCH_BYTES = 1 << 20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()
_init_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship this package to executors once per SparkContext."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _init_lock:
        if spark.sparkContext not in _initialized_contexts:
            archive_path = (
                f"{create_scratch_folder(spark, 'library')}/earlywarn-library.zip"
            )
            write_file(spark, archive_path, _build_library_archive())
            spark.sparkContext.addPyFile(archive_path)
            _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches that match ``schema``."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared_memory_pool():
            yield from func(batches)

    return df.mapInArrow(apply, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a vectorized Arrow UDF that returns ``return_type``."""
    prepare_workers(spark)

    def apply(values: pa.Array) -> pa.Array:
        with _shared_memory_pool():
            return func(values)

    return F.arrow_udf(apply, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_func: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their combined size reaches ``min_size``. The last may be smaller."""
    pending, pending_size = [], 0
    for batch in batches:
        pending.append(batch)
        pending_size += size_func(batch)
        if pending_size >= min_size:
            yield pa.concat_batches(pending)
            pending, pending_size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


@contextmanager
def _shared_memory_pool() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit, as workers are reused."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.default_memory_pool().release_unused()


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
