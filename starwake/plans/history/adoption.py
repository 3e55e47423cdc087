"""Migrate an existing installation's tables into a warehouse."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import day_of
from starwake.functions.numbers import total
from starwake.operators.scd2 import HISTORY_LAYOUT, SNAPSHOT_LAYOUT
from starwake.plans.stored import overwrite_history, overwrite_snapshot
from starwake.sources.catalog_tables import read_catalog_table
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING, Table
from starwake.sources.warehouse import Warehouse, TableWrite, read_table

_TEXT_COLUMNS = ("name", "description", "language", "topic", "fingerprint")


def adopt_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
    history: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Copy three catalog tables into a warehouse atomically and return the copies' daily totals.

    `staging`, `history` and `snapshot` are qualified table names. If one is omitted, the dataset
    in `source` is read through a temporary view instead. Subsequent jobs use the copies. Extra
    columns, such as tool metadata, are dropped, and nothing is merged or repaired.
    """
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        TableWrite(STAGING.name, _read_from_catalog(spark, staging, source, STAGING)),
        overwrite_history(_read_from_catalog(spark, history, source, HISTORY)),
        overwrite_snapshot(_read_from_catalog(spark, snapshot, source, SNAPSHOT)),
    )
    daily_totals = [
        _compute_daily_totals(warehouse, STAGING, "loaded_at", F.lit(True)),
        _compute_daily_totals(
            warehouse, HISTORY, HISTORY_LAYOUT.start, HISTORY_LAYOUT.is_live()
        ),
        _compute_daily_totals(
            warehouse, SNAPSHOT, SNAPSHOT_LAYOUT.start, SNAPSHOT_LAYOUT.is_live()
        ),
    ]
    return reduce(DataFrame.union, daily_totals)


def _read_from_catalog(
    spark: SparkSession, qualified_name: str | None, source: str, table: Table
) -> DataFrame:
    if qualified_name:
        return read_catalog_table(spark, qualified_name, table)
    view_name = f"{table.name}_{uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    read_table(spark, source, table).createGlobalTempView(view_name)
    try:
        return read_catalog_table(spark, f"{database}.{view_name}", table)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _compute_daily_totals(
    warehouse: Warehouse, table: Table, timestamp_column: str, is_live: Column
) -> DataFrame:
    group_keys = F.lit(table.name).alias("source_table"), day_of(
        timestamp_column
    ).alias("row_date")
    return (
        warehouse.table(table.name)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("repo_id").alias("repos"),
            F.count_if(is_live).alias("live_rows"),
            total("stars").alias("total_stars"),
            total(F.octet_length(F.concat_ws("", *_TEXT_COLUMNS))).alias("text_bytes"),
        )
    )
