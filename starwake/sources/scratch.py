"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dfs: ContextVar[list[DataFrame]] = ContextVar("short_lived")


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="starwake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to every executor.

    Falls back to a temporary folder only in local mode.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/starwake-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new scratch folder as Parquet and read them back.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics. The folder is deleted by `release` or when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark)
    rows.write.parquet(folder)
    files.remove_at_exit(spark, folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    _scoped_dfs.get([]).append(materialized_df)
    return materialized_df


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them during the write (only those matching `where`, if set)."""
    observation = Observation()
    count_expr = F.count("*") if where is None else F.count_if(where)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            files.remove_now(df.sparkSession, folder)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Release the DataFrames this thread materializes in the block when it exits, even on error."""
    materialized_dfs: list[DataFrame] = []
    token = _scoped_dfs.set(materialized_dfs)
    try:
        yield
    finally:
        _scoped_dfs.reset(token)
        release(*materialized_dfs)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, have Spark delete a query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection, and a chain of materialized steps needs enough
    disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
