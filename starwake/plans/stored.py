"""Helpers for reading the raw layer and maintaining a warehouse's SCD2 and quarantine tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import instant, naive_utc
from starwake.operators.hits import valid_hits
from starwake.operators.reduce import collect_scalar
from starwake.operators.runs import find_latest_valid_run
from starwake.operators.scd2 import HISTORY_LAYOUT, SNAPSHOT_LAYOUT, Layout
from starwake.sources.datasets import create_empty_df, repartition_small_scan
from starwake.sources.schemas import HISTORY, QUARANTINE, RAW, SNAPSHOT, Table
from starwake.sources.warehouse import (
    LIVE_PARTITION,
    RECENT_PARTITION,
    Transaction,
    Warehouse,
    TableWrite,
    read_table,
)

LIVE_PARTITIONS = (LIVE_PARTITION, RECENT_PARTITION)
CLOSED_PARTITION = "closed"
# Raw rows are roughly ordered by run, so filtering to a few runs leaves most input splits empty.
FEW_RUNS_SHARE = 0.25


class Scd2Table:
    """An SCD2 table with live versions stored separately and closed ones partitioned by end month.

    A merge overwrites the live partition and appends the newly closed versions. The commit records
    the latest start time, so merging a newer run reads no closed versions and its cost is
    independent of history length.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, layout: Layout, optional: bool = False
    ):
        self._warehouse = warehouse
        self._table = table
        self._layout = layout
        self._absent = optional and not warehouse.has_input(table)
        self._divided = LIVE_PARTITION in warehouse.parts(table.name)
        self._latest = warehouse.latest(table.name)
        if self._divided:
            self.live = warehouse.table(table.name, LIVE_PARTITIONS)
        else:
            self.live = self.rows.filter(layout.is_live())

    @cached_property
    def rows(self) -> DataFrame:
        """All versions."""
        if self._absent:
            return create_empty_df(self._warehouse.spark, self._table)
        return self._warehouse.input(self._table)

    def closed(self) -> DataFrame:
        """Return the closed versions."""
        if not self._divided:
            return self.rows.filter(~self._layout.is_live())
        partitions = [
            p
            for p in self._warehouse.parts(self._table.name)
            if p not in LIVE_PARTITIONS
        ]
        return self._warehouse.table(self._table.name, partitions)

    def latest_start(self) -> datetime | None:
        """Return the start time of the latest version, or None if there is none."""
        return self._latest or collect_scalar(self.rows, F.max(self._layout.start))

    def closed_from(self, cutoff: datetime) -> DataFrame:
        """Return the closed versions that started at or after `cutoff`."""
        if self._latest and self._latest < naive_utc(cutoff):
            return create_empty_df(self._warehouse.spark, self._table)
        is_recent = F.col(self._layout.start) >= instant(cutoff)
        return self.rows.filter(~self._layout.is_live() & is_recent)

    def lasting_beyond(self, cutoff: datetime) -> DataFrame:
        """Read the versions, pruning closed partitions for months before that of `cutoff`."""
        name = self._table.name
        min_partition = f"{CLOSED_PARTITION}-{naive_utc(cutoff).isoformat()[:7]}"
        if not self._warehouse.holds(name):
            return self.rows
        partitions = [
            p
            for p in self._warehouse.parts(name)
            if not CLOSED_PARTITION < p < min_partition
        ]
        return self._warehouse.table(name, partitions)

    def kept_in(self, transaction: Transaction) -> Scd2Table:
        """Return this table backed by `transaction`, copying it there in a single scan if needed.

        Without the copy, every step that needs the live versions requires a full source scan.
        """
        table = self._table
        layout = self._layout
        observation = Observation()
        if self._absent or transaction.holds(table.name):
            return self
        # As in `advance`, drop rows that are neither live nor closed. They still count towards
        # the latest start time.
        df = self.rows.observe(
            observation, F.max(layout.start).cast("string").alias("latest")
        )
        transaction.write(
            _build_write(table, layout, df.filter(layout.is_live().isNotNull()))
        )
        copied_table = Scd2Table(transaction, table, layout)
        if latest := observation.get["latest"]:
            copied_table._latest = datetime.fromisoformat(latest)
        return copied_table

    def advance(self, merged: DataFrame) -> TableWrite:
        """Build a write that replaces the live versions with `merged`.

        `merged` contains the previously live versions after the merge, plus any new versions.
        """
        if self._divided:
            return _build_write(
                self._table, self._layout, merged, replacing=LIVE_PARTITIONS
            )
        closed = self.rows.filter(~self._layout.is_live())
        return _build_write(self._table, self._layout, merged.unionByName(closed))


def closed_partition_name(layout: Layout) -> Column:
    """Return a closed version's partition: "closed-YYYY-MM", or "closed" if its end is null."""
    return F.concat_ws(
        "-", F.lit(CLOSED_PARTITION), F.left(F.col(layout.end).cast("string"), F.lit(7))
    )


def _build_write(
    table: Table,
    layout: Layout,
    versions: DataFrame,
    replacing: Collection[str] | None = None,
) -> TableWrite:
    partition = F.when(layout.is_live(), LIVE_PARTITION).otherwise(
        closed_partition_name(layout)
    )
    return TableWrite(
        table.name, versions.select(*table.columns), partition, replacing, layout.start
    )


def load_history_table(warehouse: Warehouse, optional: bool = False) -> Scd2Table:
    """Load the history table. If `optional`, a missing table is treated as empty."""
    return Scd2Table(warehouse, HISTORY, HISTORY_LAYOUT, optional)


def load_snapshot_table(warehouse: Warehouse) -> Scd2Table:
    """Load the snapshot table, which is empty until the first snapshot is taken."""
    return Scd2Table(warehouse, SNAPSHOT, SNAPSHOT_LAYOUT, optional=True)


def overwrite_history(versions: DataFrame) -> TableWrite:
    """Build a write that overwrites the entire history table."""
    return _build_write(HISTORY, HISTORY_LAYOUT, versions)


def overwrite_snapshot(versions: DataFrame) -> TableWrite:
    """Build a write that overwrites the entire snapshot table."""
    return _build_write(SNAPSHOT, SNAPSHOT_LAYOUT, versions)


def read_versions(spark: SparkSession, location: str, table: Table) -> Scd2Table:
    """Load the history or snapshot at `location`, for reports that need only some versions."""
    layout = HISTORY_LAYOUT if table is HISTORY else SNAPSHOT_LAYOUT
    return Scd2Table(Warehouse(spark, location), table, layout)


def filter_from_latest_run(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows at or after the latest run with a valid hit, partitioned for parsing."""
    run_ts = find_latest_valid_run(raw_df)
    return repartition_small_scan(
        raw_df.filter(F.col("run_ts") >= instant(run_ts)) if run_ts else raw_df,
        FEW_RUNS_SHARE,
    )


def read_hits(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid hits from the raw layer at `location`, including redelivered duplicates."""
    return valid_hits(repartition_small_scan(read_table(spark, location, RAW)))


def quarantine(warehouse: Warehouse, rejected_df: DataFrame) -> TableWrite:
    """Build a write that appends the rejected hits not already in the quarantine table."""
    existing_df = warehouse.table_or_empty(QUARANTINE)
    return TableWrite(
        QUARANTINE.name,
        rejected_df.join(existing_df, ["run_ts", "seq"], "left_anti"),
        replacing=(),
    )
