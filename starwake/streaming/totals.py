"""Streaming aggregations by day and category, and by run and search query.

Later hits can supersede or duplicate earlier ones, so totals cannot simply be incremented. Each
stream stores narrow detail rows partitioned by day and re-aggregates the days a batch affects.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import day_of, epoch_micros, to_micros
from starwake.functions.numbers import total
from starwake.operators import hits
from starwake.operators.classify import with_label
from starwake.operators.reduce import get_last_per_key
from starwake.sources.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP_NTZ,
    TEXT,
    Table,
    declare_table,
)
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse, TableWrite
from starwake.streaming.runner import HitStream, list_daily_partitions, write_by_day

DAILY_TOTALS = declare_table(
    "daily_category_totals",
    report_date=DATE,
    topic_reclassified=TEXT,
    repos=BIGINT,
    total_stars=BIGINT,
)
DAILY_LABELS = declare_table(
    "daily_category_members",
    report_date=DATE,
    repo_id=BIGINT,
    run_ts=TIMESTAMP_NTZ,
    seq=BIGINT,
    topic_reclassified=TEXT,
    stars=BIGINT,
)
RUN_MONITOR = declare_table(
    "run_monitor",
    run_ts=TIMESTAMP_NTZ,
    search_query=TEXT,
    deliveries=BIGINT,
    hits=BIGINT,
    invalid_hits=BIGINT,
    late_hits=BIGINT,
    repos=BIGINT,
    last_landed_at=TIMESTAMP_NTZ,
)
DELIVERIES = declare_table(
    "run_monitor_deliveries",
    run_ts=TIMESTAMP_NTZ,
    seq=BIGINT,
    search_query=TEXT,
    repo_id=BIGINT,
    landed_at=TIMESTAMP_NTZ,
)


def _replace_daily_totals(
    warehouse: Warehouse,
    totals_table: Table,
    date_column: str,
    days: list[str],
    new_totals_df: DataFrame,
) -> TableWrite:
    unchanged_df = warehouse.table_or_empty(totals_table).filter(
        ~day_of(date_column).cast("string").isin(days)
    )
    return TableWrite(
        totals_table.name, unchanged_df.unionByName(new_totals_df).hint("rebalance")
    )


def stream_daily_category_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain repository and star totals by day and label, using each repository's last run of the day."""
    stream = HitStream(
        "stream_daily_category_totals", DAILY_TOTALS, _process_daily_totals_batch
    )
    return stream.run(spark, source, target, files_per_batch)


def _process_daily_totals_batch(warehouse: Warehouse, raw: DataFrame) -> None:
    def get_latest_daily_records(df: DataFrame) -> DataFrame:
        return get_last_per_key(df, ["report_date", "repo_id"], hits.recency_sort_key())

    batch_df = get_latest_daily_records(
        hits.valid_hits(raw).withColumn("report_date", day_of("run_ts"))
    )
    labelled_df = materialize(with_label(batch_df).select(*DAILY_LABELS.columns))
    days = list_daily_partitions(labelled_df, "report_date")
    members_df = get_latest_daily_records(
        labelled_df.unionByName(warehouse.table_or_empty(DAILY_LABELS, days))
    )
    new_totals_df = members_df.groupBy("report_date", "topic_reclassified").agg(
        F.count("*").alias("repos"), total("stars").alias("total_stars")
    )
    warehouse.commit(
        write_by_day(DAILY_LABELS, members_df, "report_date", replacing=days),
        _replace_daily_totals(
            warehouse, DAILY_TOTALS, "report_date", days, new_totals_df
        ),
    )


def stream_run_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    late_after: timedelta = timedelta(hours=1),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track volume, redeliveries, invalid payloads and late arrivals by run and search query."""
    process_batch = partial(_process_run_monitor_batch, late_after=late_after)
    stream = HitStream(
        "stream_run_monitor",
        RUN_MONITOR,
        process_batch,
        {"late_after": to_micros(late_after)},
    )
    return stream.run(spark, source, target, files_per_batch)


def _process_run_monitor_batch(
    warehouse: Warehouse, raw: DataFrame, late_after: timedelta
) -> None:
    delay_micros = epoch_micros(F.col("first_landed_at")) - epoch_micros(
        F.col("run_ts")
    )
    batch_df = materialize(hits.decode_payloads(raw).select(*DELIVERIES.columns))
    days = list_daily_partitions(batch_df, "run_ts")
    new_totals_df = (
        batch_df.unionByName(warehouse.table_or_empty(DELIVERIES, days))
        .groupBy("run_ts", "seq", "search_query", "repo_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .groupBy("run_ts", "search_query")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("hits"),
            F.count_if(~hits.is_valid()).alias("invalid_hits"),
            F.count_if(delay_micros > to_micros(late_after)).alias("late_hits"),
            F.count_distinct("repo_id").alias("repos"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
    )
    warehouse.commit(
        write_by_day(DELIVERIES, batch_df, "run_ts", replacing=()),
        _replace_daily_totals(warehouse, RUN_MONITOR, "run_ts", days, new_totals_df),
    )
