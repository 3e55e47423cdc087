"""Upsert live rows by repository, at a cost that scales with batch size rather than state size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.operators.sieve import KeyBloomFilter
from starwake.sources.schemas import Table
from starwake.sources.warehouse import (
    LIVE_PARTITION,
    RECENT_PARTITION,
    DEFAULT_PARTITION,
    Warehouse,
    TableWrite,
)
from starwake.streaming.runner import StreamStateError

# Compact the recent partition into the live one once it reaches this fraction of the live size.
FOLD_SHARE = 0.1


class LiveRows:
    """Read and update the live rows of a table within one micro-batch.

    `touched` holds the rows of repositories that match `bloom_filter`; all other rows are scanned
    but never shuffled. Updates are written to the small recent partition, and the live partition
    is rewritten only when the recent one reaches the compaction threshold.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, bloom_filter: KeyBloomFilter
    ):
        self._table = table
        if DEFAULT_PARTITION in warehouse.parts(table.name):
            raise StreamStateError(
                f"Another job has replaced {table.name} in {warehouse.root}"
            )
        live_df, recent_df = (
            warehouse.table_or_empty(table, [p])
            for p in (LIVE_PARTITION, RECENT_PARTITION)
        )
        self.touched = _apply_recent_updates(
            bloom_filter.passed(live_df), bloom_filter.passed(recent_df)
        )
        live_bytes = warehouse.part_bytes(table.name, LIVE_PARTITION)
        if warehouse.part_bytes(table.name, RECENT_PARTITION) < FOLD_SHARE * live_bytes:
            self._part = RECENT_PARTITION
            self._carried = bloom_filter.rest(recent_df)
        else:
            self._part = LIVE_PARTITION
            self._carried = _apply_recent_updates(
                bloom_filter.rest(live_df), bloom_filter.rest(recent_df)
            )

    def write(
        self,
        rows: DataFrame,
        partition_override: Column | None = None,
        replacing: Sequence[str] = (),
    ) -> TableWrite:
        """Build the write that replaces `touched` with `rows`.

        `rows` must include a live row for each touched repository. `partition_override` is null
        for live rows and gives the target partition of all other rows. `replacing` lists
        additional partitions to overwrite.
        """
        rows = rows.select(*self._table.columns).unionByName(self._carried)
        live_row_partition = F.lit(self._part)
        partition = (
            live_row_partition
            if partition_override is None
            else F.coalesce(partition_override, live_row_partition)
        )
        return TableWrite(
            self._table.name,
            rows,
            partition,
            {self._part, RECENT_PARTITION, *replacing},
        )


def _apply_recent_updates(live_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    return recent_df.unionByName(live_df.join(recent_df, "repo_id", "left_anti"))
