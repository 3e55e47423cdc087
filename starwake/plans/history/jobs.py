"""Jobs that modify an SCD Type 2 table. Each commits atomically and is safe to rerun."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.operators import history as versions
from starwake.operators import hits
from starwake.operators.names import with_staged_names
from starwake.operators.reduce import collect_scalar
from starwake.operators.runs import find_latest_valid_run
from starwake.operators.scd2 import HISTORY_LAYOUT, SNAPSHOT_LAYOUT, roll_back
from starwake.plans.stored import (
    FEW_RUNS_SHARE,
    quarantine,
    overwrite_history,
    overwrite_snapshot,
    load_history_table,
    load_snapshot_table,
)
from starwake.sources.datasets import repartition_small_scan
from starwake.sources.schemas import (
    BIGINT,
    FINISHED_RUNS,
    HISTORY,
    TIMESTAMP_NTZ,
    RAW,
    SNAPSHOT,
    STAGING,
    declare_table,
)
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse, TableWrite

DEFAULT_SNAPSHOT_TIME = datetime(2024, 5, 1)
# Versions dropped by a backfill because a late-arriving observation recorded the change earlier.
# Their runs must still count as merged, or the next backfill would treat them as late.
ABSORBED_VERSIONS = declare_table(
    "absorbed_versions", repo_id=BIGINT, start_date=TIMESTAMP_NTZ
)


def scd2_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge staging into history: expire changed versions, insert new versions and repositories.

    A repository missing from staging stays current, and a rename alone does not create a version.
    """
    warehouse = Warehouse(spark, target, source)
    history = load_history_table(warehouse, optional=True)
    staged = warehouse.input(STAGING)
    closed = history.closed_from(
        collect_scalar(staged, F.min("loaded_at")) or datetime.max
    )
    warehouse.commit(
        history.advance(versions.merge_staged(history.live, staged, closed))
    )
    return warehouse.table(HISTORY.name)


def scd2_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    at: datetime = DEFAULT_SNAPSHOT_TIME,
) -> DataFrame:
    """Merge changes from the current history rows into the snapshot table, effective at `at`."""
    warehouse = Warehouse(spark, target, source)
    snapshot = load_snapshot_table(warehouse)
    current = load_history_table(warehouse).live
    snapshot_rows = versions.take_snapshot(
        current, snapshot.live, at, snapshot.closed_from(at)
    )
    warehouse.commit(snapshot.advance(snapshot_rows))
    return warehouse.table(SNAPSHOT.name)


def sync_renames(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite stale names on the current history and snapshot rows; return the history.

    A rename alone does not create a version, so the dashboard's join on name loses the repository's
    label. Closed versions keep their names, and missing staged names are ignored.
    """
    warehouse = Warehouse(spark, target, source)
    history = load_history_table(warehouse)
    snapshot = load_snapshot_table(warehouse)
    staged = warehouse.input(STAGING)
    warehouse.commit(
        history.advance(with_staged_names(history.live, "start_date", staged)),
        snapshot.advance(with_staged_names(snapshot.live, "loaded_at", staged)),
    )
    return warehouse.table(HISTORY.name)


def replay_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the history from the raw layer alone, as if every run were merged in time order."""
    warehouse = Warehouse(spark, target, source)
    validated_hits = materialize(
        hits.validate_and_deduplicate(repartition_small_scan(warehouse.input(RAW)))
    )
    rebuilt = versions.rebuild_history(
        versions.observations_to_states(hits.select_observations(validated_hits))
    )
    warehouse.commit(
        overwrite_history(rebuilt),
        quarantine(warehouse, hits.select_rejects(validated_hits)),
    )
    return warehouse.table(HISTORY.name)


def repair_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild history with contiguous intervals, no redundant versions and new fingerprints."""
    warehouse = Warehouse(spark, target, source)
    warehouse.commit(
        overwrite_history(versions.rebuild_history(warehouse.input(HISTORY)))
    )
    return warehouse.table(HISTORY.name)


def backfill_late_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Backfill history with late-arriving observations that missed the daily merge.

    An observation is late if its run is at or before history's latest start_date but its repository
    has no version from that run. Set `since` to avoid parsing older runs.
    """
    warehouse = Warehouse(spark, target, source)
    history = warehouse.input(HISTORY)
    raw = warehouse.input(RAW)
    high_watermark = collect_scalar(history, F.max("start_date"))
    raw = (
        raw.filter(F.col("run_ts") <= instant(high_watermark))
        if high_watermark
        else raw.limit(0)
    )
    if since:
        raw = raw.filter(F.col("run_ts") >= instant(since))

    key_columns = ABSORBED_VERSIONS.columns
    merged_keys = history.select(*key_columns).union(
        warehouse.table_or_empty(ABSORBED_VERSIONS)
    )
    observations = hits.extract_observations(
        hits.valid_hits(repartition_small_scan(raw, FEW_RUNS_SHARE))
    )
    late_states = materialize(versions.unmerged_states(observations, merged_keys))
    affected_history = history.join(late_states, "repo_id", "left_semi")
    backfilled = materialize(versions.merge_late_states(affected_history, late_states))
    dropped_keys = affected_history.select(*key_columns).join(
        backfilled, key_columns, "left_anti"
    )
    warehouse.commit(
        overwrite_history(
            history.join(late_states, "repo_id", "left_anti").unionByName(backfilled)
        ),
        TableWrite(ABSORBED_VERSIONS.name, dropped_keys, replacing=()),
    )
    return warehouse.table(HISTORY.name)


def rollback_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    to: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Roll back all runs after `to`, so that the next daily run replays them from the raw layer.

    The snapshot and the tables that track merged runs are also rolled back if the target has them.
    """
    warehouse = Warehouse(spark, target, source)
    writes = [
        overwrite_history(roll_back(warehouse.input(HISTORY), HISTORY_LAYOUT, to))
    ]
    if warehouse.holds(SNAPSHOT.name):
        writes.append(
            overwrite_snapshot(
                roll_back(warehouse.input(SNAPSHOT), SNAPSHOT_LAYOUT, to)
            )
        )
    for table, timestamp_column in (
        (FINISHED_RUNS, "run_ts"),
        (ABSORBED_VERSIONS, "start_date"),
    ):
        if warehouse.holds(table.name):
            retained_rows = warehouse.table(table.name).filter(
                F.col(timestamp_column) <= instant(to)
            )
            writes.append(TableWrite(table.name, retained_rows))
    warehouse.commit(*writes)
    return warehouse.table(HISTORY.name)


def retire_vanished_repos(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    absence: timedelta = timedelta(days=7),
) -> DataFrame:
    """Expire repositories with no hit or new version for `absence`, as of the latest valid run."""
    warehouse = Warehouse(spark, target, source)
    history = load_history_table(warehouse)
    raw = warehouse.input(RAW)
    current = history.live
    if latest_run := find_latest_valid_run(raw):
        cutoff = instant(latest_run - absence)
        seen_ids = hits.valid_hits(
            repartition_small_scan(raw.filter(F.col("run_ts") > cutoff))
        ).select("repo_id")
        changed_ids = history.rows.filter(F.col("start_date") > cutoff).select(
            "repo_id"
        )
        current = versions.expire_missing_repos(
            current, seen_ids.union(changed_ids), latest_run
        )
    warehouse.commit(history.advance(current))
    return warehouse.table(HISTORY.name)
