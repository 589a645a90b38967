"""Helpers for reading and writing binary files on shared storage from Spark tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from earlywarn.sources.storage import resolve_hadoop_path


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Fail if it is not empty, to avoid mixing files from two runs."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.mkdirs(path)
    return to_qualified_uri(spark, folder)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once it is complete.

    A failed task leaves at most a hidden temporary file, and a retried task overwrites its own earlier output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
