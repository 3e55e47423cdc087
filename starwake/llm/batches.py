"""Limit the size of Arrow batches exchanged between an executor and its Python workers.

An executor holds each batch off-heap, in buffers that grow by doubling, and the process retains
much of that memory after they are freed. With Spark's default of 64 MB, a whole block or partition
of texts fits in one batch, so a long-lived executor's memory usage grows from job to job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 512 << 10
SLICE_ROWS = 256


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to `BATCH_BYTES` for queries run in this context.

    An oversized row is not split, and a group still arrives as a single table.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if previous_limit != str(BATCH_BYTES):
            spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def rebatch(rows: pa.Table) -> pa.Table:
    """Split a table returned to the executor into batches averaging about `BATCH_BYTES`."""
    batches = []
    for batch in rows.to_batches():
        step = max(batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1), 1)
        batches += [
            batch.slice(start, step) for start in range(0, batch.num_rows, step)
        ]
    return pa.Table.from_batches(batches) if batches else rows


def iter_nested_values(column: pa.Array) -> Iterator:
    """Yield the values of a list or struct column as NumPy arrays and dicts, with None for null.

    Converting a slice at a time is several times faster than `as_py` or `to_pylist`, which wrap
    every field in an Arrow scalar first.
    """
    for start in range(0, len(column), SLICE_ROWS):
        chunk = column.slice(start, SLICE_ROWS)
        yield from chunk.to_pandas(integer_object_nulls=True, deduplicate_objects=False)
