"""Streaming jobs that maintain SCD2 versions for the history, its snapshot and the growth mart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.fingerprint import fingerprint
from starwake.functions.instants import instant
from starwake.operators import hits
from starwake.operators.history import snapshot_each_run
from starwake.operators.reduce import collect_distinct_values
from starwake.operators.scd2 import HISTORY_LAYOUT, SNAPSHOT_LAYOUT
from starwake.operators.sieve import KeyBloomFilter
from starwake.operators.trends import trend_columns
from starwake.plans.stored import closed_partition_name, quarantine
from starwake.sources.datasets import create_empty_df
from starwake.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    HISTORY,
    TIMESTAMP_NTZ,
    REPOSITORY_COLUMNS,
    SNAPSHOT,
    STAGING,
    TEXT,
    declare_table,
)
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import LIVE_PARTITION, Warehouse, TableWrite
from starwake.streaming.revision import get_observations_table, revise_versions
from starwake.streaming.runner import HitStream, list_daily_partitions
from starwake.streaming.state import LiveRows

LIVE_TRENDS = declare_table(
    "live_trends",
    repo_id=BIGINT,
    name=TEXT,
    topic=TEXT,
    current_stars=BIGINT,
    prev_stars=BIGINT,
    star_growth=BIGINT,
    growth_pct=DOUBLE,
    last_updated=TIMESTAMP_NTZ,
)
# Each version stores the previous version's stars, so trends never need to read older partitions.
TREND_VERSIONS = declare_table(
    "live_trend_versions",
    **REPOSITORY_COLUMNS,
    prev_stars=BIGINT,
    start_date=TIMESTAMP_NTZ,
    end_date=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)


def incremental_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update staging, history and snapshot with newly ingested hits, and return the history.

    Starts from an empty history and produces the same one as `replay_history`, even if runs arrive
    out of order or split across batches.

    Each new run is snapshotted at its own timestamp, so complete runs arriving in order produce the
    same snapshot as `daily_run`, regardless of batching. The snapshot records what was known at the
    time: late data never rewrites it, and appears only if it changes a current row. That change is
    dated at the batch's first new run or, if there is none, a microsecond after the last snapshot.
    """
    stream = HitStream("incremental_history", HISTORY, _process_history_batch)
    return stream.run(spark, source, target, files_per_batch)


def _process_history_batch(warehouse: Warehouse, raw: DataFrame) -> None:
    validated_df = materialize(hits.validate_and_deduplicate(raw))
    quarantine_write = quarantine(warehouse, hits.select_rejects(validated_df))
    observations_df = hits.select_observations(validated_df)
    runs = collect_distinct_values(observations_df, "run_ts")
    if not runs:
        warehouse.commit(quarantine_write)
        return
    revision = revise_versions(
        warehouse, HISTORY, observations_df, runs[0].date().isoformat()
    )
    versions_df = materialize(
        revision.rechained.withColumn("fingerprint", fingerprint())
    )
    snapshot_state = LiveRows(
        warehouse, SNAPSHOT, KeyBloomFilter(observations_df, "repo_id")
    )
    snapshot_times = _get_snapshot_times(warehouse, runs)
    snapshot_df = snapshot_each_run(
        versions_df,
        snapshot_state.touched,
        create_empty_df(warehouse.spark, SNAPSHOT),
        snapshot_times,
    )
    warehouse.commit(
        quarantine_write,
        *_update_staging(warehouse, revision.observed, runs[-1]),
        *revision.writes(versions_df),
        snapshot_state.write(
            snapshot_df,
            F.when(~SNAPSHOT_LAYOUT.is_live(), closed_partition_name(SNAPSHOT_LAYOUT)),
        ),
    )


def _get_recorded_timestamp(warehouse: Warehouse, key: str) -> datetime:
    value = warehouse.note(key)
    return datetime.fromisoformat(value) if value else datetime.min


def _get_snapshot_times(warehouse: Warehouse, runs: list[datetime]) -> list[datetime]:
    """Return the runs after the last snapshot or, if none, its timestamp plus one microsecond."""
    last_snapshot_ts = _get_recorded_timestamp(warehouse, "last_snapshot")
    snapshot_times = [run for run in runs if run > last_snapshot_ts] or [
        last_snapshot_ts + timedelta(microseconds=1)
    ]
    warehouse.set_note("last_snapshot", snapshot_times[-1].isoformat())
    return snapshot_times


def _update_staging(
    warehouse: Warehouse, observations_df: DataFrame, run_ts: datetime
) -> list[TableWrite]:
    """Build writes that overwrite staging with a newer run or upsert more rows of the staged run."""
    staged_run_ts = _get_recorded_timestamp(warehouse, "staged_run")
    is_in_run = F.col("run_ts") == instant(run_ts)
    if run_ts < staged_run_ts:
        return []
    if run_ts > staged_run_ts:
        warehouse.set_note("staged_run", run_ts.isoformat())
        return [
            TableWrite(
                STAGING.name,
                hits.to_staging_schema(observations_df.filter(is_in_run)),
                F.lit(LIVE_PARTITION),
            )
        ]
    bloom_filter = KeyBloomFilter(observations_df.filter(is_in_run), "repo_id")
    logged_df = warehouse.table(
        get_observations_table(HISTORY).name, [run_ts.date().isoformat()]
    )
    combined_df = observations_df.unionByName(bloom_filter.passed(logged_df)).filter(
        is_in_run
    )
    return [
        LiveRows(warehouse, STAGING, bloom_filter).write(
            hits.to_staging_schema(hits.extract_observations(combined_df))
        )
    ]


def stream_trends(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each repository's star growth between its last two versions."""
    stream = HitStream("stream_trends", LIVE_TRENDS, _process_trends_batch)
    return stream.run(spark, source, target, files_per_batch)


def _process_trends_batch(warehouse: Warehouse, raw: DataFrame) -> None:
    observations_df = materialize(
        hits.extract_observations(hits.valid_hits(raw).drop("search_query"))
    )
    days = list_daily_partitions(observations_df, "run_ts")
    if not days:
        return
    revision = revise_versions(warehouse, TREND_VERSIONS, observations_df, days[0])
    version_window = HISTORY_LAYOUT.timeline()
    prev_stars = F.when(
        F.row_number().over(version_window) == 1, F.col("prev_stars")
    ).otherwise(F.lag("stars").over(version_window))
    versions_df = materialize(revision.rechained.withColumn("prev_stars", prev_stars))
    updates_df = versions_df.filter("is_current").select(*trend_columns("start_date"))
    trends_state = LiveRows(
        warehouse, LIVE_TRENDS, KeyBloomFilter(observations_df, "repo_id")
    )
    unchanged_df = trends_state.touched.join(updates_df, "repo_id", "left_anti")
    warehouse.commit(
        *revision.writes(versions_df),
        trends_state.write(unchanged_df.unionByName(updates_df)),
    )
