"""The raw layer: every search hit exactly as delivered, partitioned by run.

The store is a plain append-only dataset, so batch jobs can prune the partitions they do not need
and file streams pick up each newly ingested delivery.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.operators.reduce import collect_distinct_values, get_first_per_key
from starwake.sources import files
from starwake.sources.datasets import dataset_path, create_empty_df, read_dataset
from starwake.sources.schemas import RAW

HIT_KEY = ["run_ts", "seq"]


def read_json_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with one raw row per line and the payload as a JSON string.

    A malformed line fails the read: without its run_ts and seq it cannot be stored or traced.
    """
    return spark.read.schema(RAW.schema).option("mode", "FAILFAST").json(path)


def read_raw_store(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw store at `location`, or return an empty DataFrame if it does not exist yet."""
    if files.is_folder(spark, dataset_path(location, RAW)):
        return read_dataset(spark, location, RAW)
    return create_empty_df(spark, RAW)


def list_delivered_runs(delivery: DataFrame) -> list[datetime]:
    """Return a delivery's distinct run timestamps. Fail if a required column contains a null."""
    RAW.check(delivery.schema)
    return collect_distinct_values(delivery, _validated_run_ts())


def land(delivery: DataFrame, location: str, runs: Sequence[datetime]) -> None:
    """Deduplicate `delivery` and append the hits that are not yet in the raw store at `location`.

    Existing keys are read only for `runs`, the result of `list_delivered_runs(delivery)`. Retrying
    a partial write appends only the missing rows. Do not run concurrently against the same store.
    """
    existing_df = read_raw_store(delivery.sparkSession, location).filter(
        F.col("run_ts").isin([instant(run) for run in runs])
    )
    deduplicated_df = get_first_per_key(
        delivery.select(*RAW.columns), HIT_KEY, "landed_at"
    )
    (
        deduplicated_df.join(existing_df, HIT_KEY, "left_anti")
        .write.mode("append")
        # A unique attempt ID keeps this write from committing files left by a crashed write.
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
        .parquet(dataset_path(location, RAW), partitionBy="run_ts")
    )


def _validated_run_ts() -> Column:
    """Return a run_ts expression that raises an error if any required column is null."""
    required_columns = (*HIT_KEY, "search_query", "landed_at")
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
    )
    error = F.raise_error(f"Every delivered row needs {', '.join(required_columns)}")
    return F.when(is_complete, F.col("run_ts")).otherwise(error)
