"""Jobs that land raw hits and load them into staging, history and the snapshot."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import day_of, instant
from starwake.operators import hits
from starwake.operators.history import merge_staged, snapshot_each_run
from starwake.operators.reduce import collect_distinct_values, collect_scalar
from starwake.operators.runs import summarize_landings
from starwake.plans.models import marts
from starwake.plans.models.views import publish_stored_models
from starwake.plans.stored import (
    filter_from_latest_run,
    quarantine,
    overwrite_snapshot,
    load_history_table,
    load_snapshot_table,
)
from starwake.sources import raw_store
from starwake.sources.datasets import repartition_small_scan
from starwake.sources.schemas import (
    FINISHED_RUNS,
    HISTORY,
    QUARANTINE,
    RAW,
    SNAPSHOT,
    STAGING,
)
from starwake.sources.scratch import materialize, release
from starwake.sources.warehouse import Transaction, Warehouse, TableWrite

LANDED_RUNS = "landed_runs"
_UNSUMMARIZED_RUNS = "runs_not_summed_up"


def land_raw(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Write incoming hits to the raw layer unmodified, by run, and summarise each stored run.

    `source` holds a raw_repos table or, with `json_lines`, JSON Lines files of its rows. Hits that
    are already stored are skipped. `target` can then be the source of every other job. The summary
    is stored in the landed_runs table and is recomputed only for the incoming runs.
    """
    if json_lines:
        batch = raw_store.read_json_delivery(spark, source)
    else:
        batch = Warehouse(spark, source).input(RAW)
    warehouse = Warehouse(spark, target)
    runs = raw_store.list_delivered_runs(batch)
    # Record the runs before writing, so the next load summarises them if this one fails.
    unsummarized_runs = sorted(
        {
            *(warehouse.note(_UNSUMMARIZED_RUNS) or ()),
            *(run.isoformat() for run in runs),
        }
    )
    warehouse.set_note(_UNSUMMARIZED_RUNS, unsummarized_runs)
    warehouse.commit()
    raw_store.land(batch, warehouse.root, runs)

    summary = summarize_landings(raw_store.read_raw_store(spark, warehouse.root))
    if warehouse.holds(LANDED_RUNS):
        needs_refresh = F.col("run_ts").isin(
            [instant(datetime.fromisoformat(run)) for run in unsummarized_runs]
        )
        summary = summary.filter(needs_refresh).union(
            warehouse.table(LANDED_RUNS).filter(~needs_refresh)
        )
    warehouse.set_note(_UNSUMMARIZED_RUNS, [])
    return warehouse.replace(LANDED_RUNS, summary)


def quarantine_raw(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw rows with no valid repository for refetching, with the rejection reason."""
    warehouse = Warehouse(spark, target, source)
    warehouse.commit(
        quarantine(
            warehouse, hits.rejected_hits(repartition_small_scan(warehouse.input(RAW)))
        )
    )
    return warehouse.table(QUARANTINE.name)


def refresh_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite staging with the latest run that has a valid hit: one typed row per repository."""
    warehouse = Warehouse(spark, target, source)
    validated_hits = materialize(
        hits.validate_and_deduplicate(filter_from_latest_run(warehouse.input(RAW)))
    )
    warehouse.commit(
        TableWrite(
            STAGING.name,
            hits.to_staging_schema(hits.select_observations(validated_hits)),
        ),
        quarantine(warehouse, hits.select_rejects(validated_hits)),
    )
    return warehouse.table(STAGING.name)


def ingest_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Merge all pending runs, including any backlog from an outage, and return the history.

    A run is pending if it is later than every stored version and every finished run; older runs
    are handled by `backfill_late_runs`. Runs after `until` stay pending.
    """
    warehouse = Transaction(spark, target, source)
    warehouse.commit(*_merge_pending_runs(warehouse, until).writes)
    return warehouse.table(HISTORY.name)


def daily_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Run the full pipeline from landed hits to published models; return the labelled trends.

    Each pending run is staged, merged into history and snapshotted at its run timestamp. All runs
    are processed in one pass and one commit, so the job is atomic and idempotent. The same commit
    also writes the repo_trends and repo_classification tables.
    """
    warehouse = Transaction(spark, target, source)
    snapshot = load_snapshot_table(warehouse)
    runs, merged, last_run, writes = _merge_pending_runs(warehouse, until)
    snapshot = snapshot.kept_in(warehouse)
    snapshot_rows = snapshot.live
    if runs:
        snapshot_rows = materialize(
            snapshot_each_run(
                merged, snapshot_rows, snapshot.closed_from(runs[0]), runs
            )
        )
        writes.append(snapshot.advance(snapshot_rows))
    elif not warehouse.holds(SNAPSHOT.name):
        writes.append(overwrite_snapshot(snapshot.rows))
    if runs or not warehouse.holds(marts.TRENDS_TABLE):
        writes.append(marts.build_trend_mart_write(warehouse, snapshot, snapshot_rows))
    if runs or (
        warehouse.holds(STAGING.name) and not warehouse.holds(marts.LABELS_TABLE)
    ):
        writes.append(marts.build_label_mart_write(last_run))
    warehouse.commit(*writes)
    release(merged, snapshot_rows)
    return (
        publish_stored_models(warehouse).labelled_trends().drop("de_score", "ai_score")
    )


class _PendingMerge(NamedTuple):
    """The pending runs, the resulting history and staging rows, and the writes to commit."""

    runs: list[datetime]
    merged: DataFrame
    last_run: DataFrame
    writes: list[TableWrite]


def _merge_pending_runs(
    warehouse: Transaction, until: datetime | None
) -> _PendingMerge:
    history = load_history_table(warehouse, optional=True)
    last_finished_ts = None
    if warehouse.holds(FINISHED_RUNS.name):
        last_finished_ts = collect_scalar(
            warehouse.table(FINISHED_RUNS.name), F.max("run_ts")
        )
    history = history.kept_in(warehouse)
    high_watermark = max(
        filter(None, [last_finished_ts, history.latest_start()]), default=None
    )
    raw = warehouse.input(RAW)
    if high_watermark:
        raw = raw.filter(F.col("run_ts") > instant(high_watermark))
    if until:
        raw = raw.filter(F.col("run_ts") <= instant(until))

    validated_hits = materialize(
        hits.validate_and_deduplicate(repartition_small_scan(raw)).withColumn(
            "run_day", day_of("run_ts")
        )
    )
    staged = hits.to_staging_schema(hits.select_observations(validated_hits))
    run_log = materialize(_build_run_log(validated_hits))
    runs = collect_distinct_values(run_log, "run_ts")
    merged = history.live
    last_run = warehouse.table_or_empty(STAGING)
    writes = [quarantine(warehouse, hits.select_rejects(validated_hits))]
    if runs:
        merged = materialize(merge_staged(history.live, staged))
        last_run = warehouse.write(
            TableWrite(STAGING.name, _stage_run(validated_hits, runs[-1]))
        )
        writes.append(TableWrite(FINISHED_RUNS.name, run_log, replacing=()))
    if runs or not warehouse.holds(HISTORY.name):
        writes.append(history.advance(merged))
    return _PendingMerge(runs, merged, last_run, writes)


def _stage_run(validated_hits: DataFrame, run_ts: datetime) -> DataFrame:
    # Filter on run_day too: Spark pushes date predicates down to Parquet, but not TIMESTAMP_NTZ.
    run_filter = (F.col("run_day") == instant(run_ts).cast("date")) & (
        F.col("run_ts") == instant(run_ts)
    )
    return hits.to_staging_schema(
        hits.select_observations(validated_hits.filter(run_filter))
    )


def _build_run_log(validated_hits: DataFrame) -> DataFrame:
    counts = validated_hits.groupBy("run_ts").agg(
        F.count_if(hits.is_valid()).alias("repos"),
        F.count_if(~hits.is_valid()).alias("rejected_hits"),
    )
    return counts.filter(F.col("repos") > 0)
