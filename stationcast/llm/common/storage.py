"""Direct binary file I/O from tasks, on any file system supported by both Spark and Arrow."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stationcast.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its URI. Raise `FileExistsError` if it is not empty."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` once it is complete.

    A failed task leaves at most a hidden file behind, and a retry overwrites the previous attempt's output.
    """
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
