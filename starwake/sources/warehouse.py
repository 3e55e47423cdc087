"""Parquet output tables with atomic multi-table commits.

Plain Parquet cannot be updated in place, and overwriting a folder deletes the old rows before the
new ones are durable. So a job writes only to new folders, then publishes one small commit file that
lists the folders of every table:

    <root>/_commits/0000000007.json
    <root>/repo_history/<write id>/_part=live/*.parquet
    <root>/repo_history/<write id>/_part=closed/*.parquet

Readers use the latest commit, so a job that fails before committing has no visible effect. A table
can have named partitions; a job then rewrites only the affected ones. Nothing is ever deleted.

Two partitions are merged on read: rows in `recent` override rows with the same repo_id in `live`,
so that a job can upsert a few repositories without rewriting all of them.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwake.sources import files
from starwake.sources.datasets import (
    dataset_path,
    create_empty_df,
    read_validated_dataset,
)
from starwake.sources.schemas import Table
from starwake.sources.scratch import new_scratch_path

LIVE_PARTITION = "live"
RECENT_PARTITION = "recent"
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "_part"
_UNCOMMITTED_FOLDERS = "folders_never_listed"
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table that this job used. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    `part` gives each row's partition name (letters, digits and dashes). `replacing` lists the
    partitions to overwrite: the whole table by default, or `()` to append. The maximum of the
    timestamp column `dated_by` is collected during the write, for `Warehouse.latest`. A table that
    is `derived_from` another is dropped by any commit that updates the upstream table without it.
    """

    table: str
    rows: DataFrame
    part: Column | None = None
    replacing: Collection[str] | None = None
    dated_by: str | None = None
    derived_from: str | None = None


class _UncommittedWrite(NamedTuple):
    """A completed but uncommitted write, with the output folder of each partition."""

    write: TableWrite
    folders: dict[str, str]
    latest: str | None

    def applied_to(self, previous_entry: dict[str, Any] | None) -> dict[str, Any]:
        """Build the table's entry for the next commit from its previous entry."""
        partitions, latest = {}, self.latest
        if previous_entry and self.write.replacing is not None:
            partitions = {
                p: f
                for p, f in previous_entry["parts"].items()
                if p not in self.write.replacing
            }
            latest = (
                latest
                and previous_entry["latest"]
                and max(latest, previous_entry["latest"])
            )
        for partition, folder in self.folders.items():
            partitions[partition] = [*partitions.get(partition, []), folder]
        entry = {
            "schema": self.write.rows.schema.jsonValue(),
            "parts": partitions,
            "latest": latest,
        }
        return {**entry, "derived_from": self.write.derived_from}


class Warehouse:
    """The tables under `root`, as of this object's creation or its most recent commit.

    `root` defaults to a new folder in the shared scratch space. Input tables are read from `source`
    until the warehouse has committed its own version of them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self.source = source or self.root
        self._commit = self._newest_commit()
        self._used: set[str] = set()
        self._new_notes: dict[str, Any] = {}

    def tables(self) -> list[str]:
        """List the committed tables."""
        return sorted(self._commit["tables"])

    def holds(self, name: str) -> bool:
        """Return whether a table with this name has been committed."""
        self._used.add(name)
        return name in self._commit["tables"]

    def parts(self, name: str) -> list[str]:
        """List a table's partitions. The list is empty before the table's first commit."""
        return sorted(self._commit["tables"][name]["parts"]) if self.holds(name) else []

    def latest(self, name: str) -> datetime | None:
        """Return the maximum `dated_by` value written since the last full overwrite, if known."""
        max_timestamp = self.holds(name) and self._commit["tables"][name]["latest"]
        return datetime.fromisoformat(max_timestamp) if max_timestamp else None

    def table(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a committed table, optionally limited to the given partitions."""
        if not self.holds(name):
            raise LookupError(f"{self.root} holds no table {name}")
        entry = self._commit["tables"][name]
        selected = [p for p in entry["parts"] if partitions is None or p in partitions]
        if LIVE_PARTITION in selected and RECENT_PARTITION in selected:
            live_df, recent_df = (
                self.table(name, [p]) for p in (LIVE_PARTITION, RECENT_PARTITION)
            )
            non_live_df = self.table(name, [p for p in selected if p != LIVE_PARTITION])
            return non_live_df.unionByName(
                live_df.join(recent_df, "repo_id", "left_anti")
            )
        schema = StructType.fromJson(entry["schema"])
        folders = [
            f"{self.root}/{folder}" for p in selected for folder in entry["parts"][p]
        ]
        if not folders:
            return create_empty_df(self.spark, Table(name, schema))
        return self.spark.read.schema(schema).parquet(*folders)

    def part_bytes(self, name: str, partition: str) -> int:
        """Return a partition's size in bytes, or 0 if it does not exist."""
        folders = (
            self._commit["tables"][name]["parts"].get(partition, [])
            if self.holds(name)
            else []
        )
        return sum(
            files.get_folder_size(self.spark, f"{self.root}/{folder}")
            for folder in folders
        )

    def table_or_empty(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a job's state table, or return an empty DataFrame before its first commit."""
        if self.holds(table.name):
            return self.table(table.name, partitions)
        return create_empty_df(self.spark, table)

    def has_input(self, table: Table) -> bool:
        """Return whether `input` would find the table."""
        if self.holds(table.name):
            return True
        if self.source != self.root:
            return Warehouse(self.spark, self.source).has_input(table)
        return files.exists(self.spark, dataset_path(self.root, table))

    def input(self, table: Table) -> DataFrame:
        """Read an input table, preferring this warehouse's own version, and validate its schema."""
        if self.holds(table.name):
            df = self.table(table.name)
            table.check(df.schema)
            return df.select(*table.columns)
        if self.source != self.root:
            return Warehouse(self.spark, self.source).input(table)
        return read_validated_dataset(self.spark, self.root, table)

    def note(self, key: str) -> Any:
        """Return a metadata value stored with an earlier commit, or None."""
        return self._commit["notes"].get(key)

    def set_note(self, key: str, value: Any) -> None:
        """Store a small JSON metadata value, such as job progress, with the next commit."""
        self._new_notes[key] = value

    def commit(self, *writes: TableWrite) -> None:
        """Run the writes concurrently, then commit them atomically."""
        with ThreadPoolExecutor(max_workers=len(writes) or 1) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._store), write)
                for write in writes
            ]
        staged_writes = [future.result() for future in futures]
        with _COMMIT_LOCK:
            self._publish(staged_writes)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, commit, and read the table back."""
        self.commit(TableWrite(name, df))
        return self.table(name)

    def superseded_folders(self, keep_commits: int = 1) -> list[str]:
        """List the folders referenced only by commits older than the latest `keep_commits`.

        A retention policy may delete them once no reader uses those commits. Includes partitions
        that a `Transaction` overwrote before committing them.
        """
        if keep_commits < 1:
            raise ValueError("The newest commit must be kept")
        commit_files = files.list_glob_matches(
            self.spark, f"{self.root}/_commits/*.json"
        )
        expired, retained = (
            {
                folder
                for filename in group
                for entry in self._read_commit(filename)["tables"].values()
                for folders in entry["parts"].values()
                for folder in folders
            }
            for group in (commit_files[:-keep_commits], commit_files[-keep_commits:])
        )
        expired.update(self._newest_commit()["notes"].get(_UNCOMMITTED_FOLDERS, ()))
        return sorted(f"{self.root}/{folder}" for folder in expired - retained)

    def _store(self, write: TableWrite) -> _UncommittedWrite:
        """Write rows to a new folder without committing them."""
        folder = f"{write.table}/{uuid4().hex}"
        path = f"{self.root}/{folder}"
        df, observation = write.rows, Observation()
        if write.dated_by:
            df = df.observe(
                observation, F.max(write.dated_by).cast("string").alias("latest")
            )
        if write.part is None:
            df.write.parquet(path)
            folders = {DEFAULT_PARTITION: folder}
        else:
            df.withColumn(_PARTITION_COLUMN, write.part).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
            folder_names = files.list_glob_matches(
                self.spark, f"{path}/{_PARTITION_COLUMN}=*"
            )
            folders = {
                name.partition("=")[2]: f"{folder}/{name}" for name in folder_names
            }
        return _UncommittedWrite(
            write, folders, observation.get["latest"] if write.dated_by else None
        )

    def _publish(self, staged_writes: list[_UncommittedWrite]) -> None:
        """Commit staged writes on top of the latest commit. Fail if a table this job used changed."""
        commit = self._newest_commit()
        tables = commit["tables"]
        written_tables = {staged.write.table for staged in staged_writes}
        for name in self._used | written_tables:
            if tables.get(name) != self._commit["tables"].get(name):
                raise ConcurrentWriteError(
                    f"{name} in {self.root} changed while this job ran"
                )
        for name in [
            name
            for name in tables
            if tables[name].get("derived_from") in written_tables
        ]:
            del tables[name]
        for staged in staged_writes:
            tables[staged.write.table] = staged.applied_to(
                tables.get(staged.write.table)
            )
        commit["notes"].update(self._new_notes)
        commit["number"] += 1
        files.publish_text(
            self.spark,
            f"{self.root}/_commits",
            f"{commit['number']:010}.json",
            json.dumps(commit),
        )
        self._commit, self._used, self._new_notes = commit, set(), {}

    def _newest_commit(self) -> dict[str, Any]:
        filename = files.get_last_glob_match(self.spark, f"{self.root}/_commits/*.json")
        return (
            self._read_commit(filename)
            if filename
            else {"number": 0, "tables": {}, "notes": {}}
        )

    def _read_commit(self, filename: str) -> dict[str, Any]:
        return json.loads(
            files.read_text(self.spark, f"{self.root}/_commits/{filename}")
        )


class Transaction(Warehouse):
    """A warehouse in which a job can read its own uncommitted writes.

    Later steps reuse the written files instead of recomputing the rows. Staged writes are invisible
    to other readers until the next `commit`, which publishes them together with its own writes.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        super().__init__(spark, root, source)
        self._published = self._commit
        self._early: list[_UncommittedWrite] = []

    def write(self, write: TableWrite) -> DataFrame:
        """Run a write now, stage it for the next commit, and read its table back."""
        self._early.append(self._store(write))
        self._commit = {**self._published, "tables": self._tables_after(self._early)}
        return self.table(write.table)

    def _tables_after(self, staged_writes: list[_UncommittedWrite]) -> dict[str, Any]:
        tables = dict(self._published["tables"])
        for staged in staged_writes:
            tables[staged.write.table] = staged.applied_to(
                tables.get(staged.write.table)
            )
        return tables

    def _publish(self, staged_writes: list[_UncommittedWrite]) -> None:
        staged_writes = [*self._early, *staged_writes]
        # Record partitions written and overwritten within one commit for `superseded_folders`.
        orphaned_folders = {
            folder for staged in staged_writes for folder in staged.folders.values()
        }
        for entry in self._tables_after(staged_writes).values():
            orphaned_folders.difference_update(*entry["parts"].values())
        if orphaned_folders:
            self.set_note(
                _UNCOMMITTED_FOLDERS,
                sorted(orphaned_folders.union(self.note(_UNCOMMITTED_FOLDERS) or ())),
            )
        self._commit, self._early = self._published, []
        super()._publish(staged_writes)
        self._published = self._commit


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table from `location`, which may be a warehouse or a folder of plain datasets."""
    return Warehouse(spark, location).input(table)
