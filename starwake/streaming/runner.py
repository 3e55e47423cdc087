"""Run streaming jobs over newly ingested files, processing each micro-batch exactly once."""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.instants import day_of
from starwake.operators.reduce import collect_distinct_values
from starwake.sources.datasets import (
    read_validated_dataset,
    repartition_small_scan,
    stream_dataset,
)
from starwake.sources.schemas import RAW, Table
from starwake.sources.scratch import short_lived_tables
from starwake.sources.warehouse import Warehouse, TableWrite


class StreamStateError(RuntimeError):
    """The target tables were not written by this stream, so a batch cannot be applied to them."""


@dataclass(frozen=True)
class HitStream:
    """A streaming job over the raw layer.

    `fold` applies one micro-batch of raw rows to the warehouse and must commit at most once; any
    DataFrames it materializes are released after the batch. `result` is the job's output table.
    `settings` are the parameters that stored state depends on.
    """

    name: str
    result: Table
    fold: Callable[[Warehouse, DataFrame], None]
    settings: Mapping[str, float] = field(default_factory=dict)

    def run(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Process the files ingested since the last call, stop, and return the output table."""
        root = Warehouse(spark, target).root
        # Spark lists the files for all batches up front, so one schema validation covers them.
        validate_schema_once = functools.cache(
            lambda: read_validated_dataset(spark, source, RAW)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            validate_schema_once()
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply_once(
                Warehouse(batch_df.sparkSession, root), batch_df, query_id, batch_id
            )

        query = (
            stream_dataset(spark, source, RAW, files_per_batch)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{root}/_checkpoints/{self.name}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return Warehouse(spark, root).table_or_empty(self.result)

    def apply_once(
        self, warehouse: Warehouse, batch_df: DataFrame, query_id: str, batch_id: int
    ) -> None:
        """Apply a micro-batch idempotently, skipping it if it was already committed.

        Spark may redeliver the last batch after a restart. The batch ID is committed atomically
        with its rows, so the duplicate is detected.
        """
        identity = {"query": query_id, "settings": dict(self.settings)}
        progress = warehouse.note(self.name)
        if progress is None and warehouse.holds(self.result.name):
            raise StreamStateError(
                f"{self.result.name} in {warehouse.root} belongs to another job"
            )
        if progress and progress["identity"] != identity:
            raise StreamStateError(
                f"{self.name} began with another checkpoint or other settings; use a new target"
            )
        if progress is None or batch_id > progress["batch"]:
            warehouse.set_note(self.name, {"identity": identity, "batch": batch_id})
            with short_lived_tables():
                self.fold(warehouse, repartition_small_scan(batch_df))


def list_daily_partitions(df: DataFrame, timestamp_column: str) -> list[str]:
    """Return the sorted names of the daily partitions that the rows of `df` belong to."""
    return [
        day.isoformat() for day in collect_distinct_values(df, day_of(timestamp_column))
    ]


def list_partitions_from(
    warehouse: Warehouse, table: Table, start_day: str
) -> list[str]:
    """Return the table's daily partitions on or after `start_day`."""
    return [p for p in warehouse.parts(table.name) if p[0].isdigit() and p >= start_day]


def write_by_day(
    table: Table, df: DataFrame, timestamp_column: str, replacing: Collection[str]
) -> TableWrite:
    """Build a write that partitions `df` by the date of `timestamp_column`."""
    return TableWrite(
        table.name,
        df.select(*table.columns),
        day_of(timestamp_column).cast("string"),
        replacing,
    )
