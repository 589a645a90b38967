"""Parquet table I/O and scratch directories on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from earlywarn.concurrency import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
OWNER_MARKER = "_OWNER"

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.save(
        path, file_format, "overwrite", partition_by, **_WRITE_OPTIONS, **options
    )
    stored_df = rows.sparkSession.read.load(path, file_format, rows.schema)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<folder>/<name>`` and return DataFrames that read them back."""

    def write(name: str) -> DataFrame:
        return write_table(
            tables[name], f"{folder}/{name}", (partition_by or {}).get(name)
        )

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, write, tables)))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage so that it can be reused without recomputation.

    A written table survives executor loss, and later reads benefit from column pruning.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


class WorkingTable:
    """Context manager for a cached table that is replaced on each iteration of a loop.

    Each version is written to storage to truncate its lineage, then cached with ``transform`` applied. The previous
    version is unpersisted and deleted, so memory and disk usage do not grow with the number of iterations.
    """

    def __init__(self, label: str, transform: Callable[[DataFrame], DataFrame]):
        self._label, self._arrange = label, transform
        self._current = ExitStack()

    def start(self, stored_df: DataFrame) -> DataFrame:
        """Initialize from an already stored table. It is cached, but its files are neither copied nor deleted."""
        cached_df = self._arrange(stored_df).persist()
        self._current.callback(cached_df.unpersist)
        return cached_df

    def replace(self, rows: DataFrame) -> DataFrame:
        with self._current.pop_all():
            folder = self._current.enter_context(
                passing_folder(rows.sparkSession, self._label)
            )
            return self.start(write_table(rows, f"{folder}/rows"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._current.close()


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary scratch folder that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        filesystem, path = resolve_hadoop_path(spark, folder)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = f"{_get_shared_root(spark)}/earlywarn-{label}-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    filesystem, marker = resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    return filesystem.exists(marker)


def list_complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, glob_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    ]


def commit_staged_folder(
    spark: SparkSession, staging_folder: str, location: str
) -> None:
    """Rename a staging folder to its final location. The commit is atomic on file systems with atomic renames."""
    (filesystem, source), (_, target) = resolve_hadoop_path(
        spark, staging_folder
    ), resolve_hadoop_path(spark, location)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"cannot rename {staging_folder} to {location}")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, such as a config file, overwriting any existing one."""
    filesystem, path = resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, location: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def claim_folder(spark: SparkSession, folder: str, owner: str) -> None:
    """Record the owner of ``folder`` on first use, and raise ValueError if it already has a different owner."""
    existing_owner = read_file(spark, f"{folder}/{OWNER_MARKER}")
    if not existing_owner:
        write_file(spark, f"{folder}/{OWNER_MARKER}", owner.encode())
    elif existing_owner.decode() != owner:
        raise ValueError(
            f"{folder} belongs to {existing_owner.decode()}, not to {owner}; use a new folder"
        )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="earlywarn-"))
    return context.getCheckpointDir()
