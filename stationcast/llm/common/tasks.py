"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import typing
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import stationcast
from stationcast.llm.common import storage
from stationcast.llm.common.arrays import lengths_to_offsets, run_offsets
from stationcast.llm.common.memory import release_memory, releasing_memory
from stationcast.session import create_scratch_folder
from stationcast.sources import files

# Lower Spark's default Arrow batch limit of 64 MB, since the JVM and Python each hold a few copies per task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Kernels need up to 100 bytes of memory per byte of text, so batches are split into slices of this size.
SLICE_BYTES, SLICE_ROWS = 1 << 19, 1024

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(stationcast.__file__).parent
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark)}/stationcast-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_slices(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices whose `sizes` sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def apply_to_slices(
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply `kernel` as an Arrow UDF to bounded slices of a string or list column."""
    prepare_session(SparkSession.active())

    # Spark infers the UDF type from these hints, and only recognizes `typing.Iterator`.
    def run(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(get_value_lengths(batch), max_size, max_rows):
                yield kernel(batch[row_slice])
            release_memory()

    return arrow_udf(run, return_type)(column)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    memory_policy: Callable[[], AbstractContextManager] = releasing_memory,
) -> DataFrame:
    """Apply `kernel` to each partition's iterator of Arrow batches."""
    prepare_session(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memory_policy():
            yield from kernel(batches)

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    memory_policy: Callable[[], AbstractContextManager] = releasing_memory,
) -> DataFrame:
    """Apply `kernel` to each Arrow batch and flatten the results."""
    return map_partitions(
        df,
        lambda batches: (out for batch in batches for out in kernel(batch)),
        schema,
        memory_policy,
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by the integer column `key` and apply `kernel` to each group. The caller must keep groups small.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
                yield batch[start:stop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        buffer_size = 0
        for _, group in groupby(
            split_by_key(batches), lambda chunk: chunk[key][0].as_py()
        ):
            for batch in kernel(pa.concat_batches(list(group))):
                buffer.append(batch)
                buffer_size += len(batch) + 1
                if buffer_size >= SLICE_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return map_partitions(df.repartition(key).sortWithinPartitions(key), run, schema)
