"""Tests for atomic commits, input schema validation and shared scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwake.plans.history.jobs import repair_history
from starwake.plans.ingestion.reports import parse_raw
from starwake.plans.models.jobs import build_models
from starwake.plans.models.reports import stage
from starwake.plans.quality.jobs import validate_sources
from starwake.sources import datasets, scratch
from starwake.sources.schemas import SchemaError
from starwake.sources.warehouse import (
    ConcurrentWriteError,
    Transaction,
    Warehouse,
    TableWrite,
)
from tests.rows import to_arrow_table, day, make_hit, staged, version, write_tables


def get_sorted_ids(warehouse: Warehouse, table_name: str, partitions=None) -> list[int]:
    return sorted(row.id for row in warehouse.table(table_name, partitions).collect())


def test_partitions_support_append_overwrite_and_truncate(spark, target):
    warehouse = Warehouse(spark, target)
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    warehouse.commit(TableWrite("t", spark.range(4), parity))
    snapshot_reader = Warehouse(spark, target)

    warehouse.commit(TableWrite("t", spark.range(4, 6), parity, replacing=["odd"]))
    assert get_sorted_ids(warehouse, "t") == [0, 2, 4, 5]
    assert get_sorted_ids(warehouse, "t", ["odd"]) == [5]
    warehouse.commit(TableWrite("t", spark.range(0), parity))
    assert get_sorted_ids(Warehouse(spark, target), "t") == []
    assert get_sorted_ids(snapshot_reader, "t") == [0, 1, 2, 3]


def test_only_folders_unreferenced_by_retained_commits_are_superseded(spark, target):
    warehouse = Warehouse(spark, target)
    replaced_files = warehouse.replace("t", spark.range(1)).inputFiles()
    warehouse.replace("t", spark.range(2))
    warehouse.commit(TableWrite("t", spark.range(3), replacing=()))

    [superseded_dir] = warehouse.superseded_folders()
    assert all(superseded_dir in path for path in replaced_files)
    assert warehouse.superseded_folders(keep_commits=3) == []


def test_failed_write_aborts_entire_commit(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace("a", spark.range(1))
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("id")
    )
    warehouse.set_note("progress", 1)
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(TableWrite("a", spark.range(5)), TableWrite("b", failing_df))

    reopened = Warehouse(spark, target)
    assert (
        reopened.tables(),
        get_sorted_ids(reopened, "a"),
        reopened.note("progress"),
    ) == (["a"], [0], None)


def test_jobs_conflict_only_on_tables_they_read_or_write(spark, target):
    first_writer, unrelated_writer, stale_writer, stale_reader = (
        Warehouse(spark, target) for _ in range(4)
    )
    stale_reader.holds("a")
    first_writer.replace("a", spark.range(1))
    unrelated_writer.replace("b", spark.range(2))

    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace("a", spark.range(3))
    with pytest.raises(ConcurrentWriteError):
        stale_reader.replace("c", spark.range(3))
    assert Warehouse(spark, target).tables() == ["a", "b"]


def test_transaction_writes_are_isolated_until_commit(spark, target):
    txn = Transaction(spark, target)
    concurrent_txn = Transaction(spark, target)
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    initial_df = txn.write(TableWrite("t", spark.range(4), parity))
    concurrent_txn.write(TableWrite("t", spark.range(9)))
    assert get_sorted_ids(txn, "t", ["odd"]) == [1, 3]
    assert Warehouse(spark, target).tables() == []

    txn.commit(
        TableWrite("t", spark.range(4, 6), parity, replacing=["odd"]),
        TableWrite("copy", initial_df),
    )
    txn.commit()
    with pytest.raises(ConcurrentWriteError):
        concurrent_txn.commit()

    reader = Warehouse(spark, target)
    assert (get_sorted_ids(reader, "t"), get_sorted_ids(reader, "copy")) == (
        [0, 2, 4, 5],
        [0, 1, 2, 3],
    )
    [superseded_dir] = reader.superseded_folders()
    assert sorted(row.id for row in spark.read.parquet(superseded_dir).collect()) == [
        1,
        3,
    ]


@pytest.mark.parametrize("found", ["missing", "string"])
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, target, found):
    table = to_arrow_table("repo_history", [version(1, day(1))]).drop_columns("stars")
    if found == "string":
        table = table.append_column("stars", pa.array(["1"]))
    pq.write_table(table, tmp_path / "repo_history.parquet")
    with pytest.raises(SchemaError, match=f"stars should be bigint but is {found}"):
        repair_history(spark, str(tmp_path), target)
    assert Warehouse(spark, target).tables() == []


@pytest.mark.parametrize("few_files", [1, 16])
@pytest.mark.parametrize(
    "run",
    [validate_sources, build_models, lambda spark, source, _: stage(spark, source)],
)
def test_detects_column_missing_from_any_file(
    spark, tmp_path, target, monkeypatch, run, few_files
):
    monkeypatch.setattr(datasets, "FEW_FILES", few_files)
    source = write_tables(
        tmp_path / "a b", staging_cleaned=[], repo_history=[], repo_history_snapshot=[]
    )
    valid_table = to_arrow_table("staging_cleaned", [staged(1)])
    for name, table in (
        ("0", valid_table),
        ("m[1]", valid_table.drop_columns("description")),
        ("z", valid_table),
    ):
        pq.write_table(
            table, Path(source, "staging_cleaned.parquet", f"{name}.parquet")
        )

    with pytest.raises(
        SchemaError, match="description should be string but is missing"
    ):
        run(spark, source, target)
    assert Warehouse(spark, target).tables() == []


@pytest.mark.parametrize("few_files", [1, 16])
def test_detects_column_missing_from_older_partition(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(datasets, "FEW_FILES", few_files)
    table = to_arrow_table("raw_repos", [make_hit(day(1), 1, 1)]).drop_columns("run_ts")

    def write_partition(date: str, rows: pa.Table) -> None:
        partition_dir = tmp_path / "raw_repos.parquet" / f"run_ts={date} 00%3A00%3A00"
        partition_dir.mkdir(parents=True)
        pq.write_table(rows, partition_dir / "0.parquet")

    write_partition("2024-01-02", table)
    write_partition("2024-01-03", table)
    assert parse_raw(spark, str(tmp_path)).count() == 2
    write_partition("2024-01-01", table.drop_columns("topic"))
    with pytest.raises(SchemaError, match="topic should be string but is missing"):
        parse_raw(spark, str(tmp_path))


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = scratch.materialize(source_df)
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, materialized_df)
    ]
    scratch.release(source_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_scratch_context_releases_only_its_own_tables_on_error(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    paths = [get_first_input_file(scratch.materialize(spark.range(1)))]
    with pytest.raises(ConnectionError), scratch.short_lived_tables():
        paths.append(get_first_input_file(scratch.materialize(spark.range(1))))
        raise ConnectionError
    paths.append(get_first_input_file(scratch.materialize(spark.range(1))))
    assert [path.exists() for path in paths] == [True, False, True]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, even_count = scratch.materialize_with_count(
        spark.range(5), where=F.col("id") % 2 == 0
    )
    assert (materialized_df.count(), even_count) == (5, 3)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
