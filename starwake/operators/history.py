"""Build, update and repair the two SCD Type 2 repository tables: the history and its snapshot.

Merges use `closed` versions only to detect stale input, so callers only need to pass versions that
started at or after the earliest timestamp being merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.fingerprint import fingerprint
from starwake.functions.instants import instant
from starwake.operators.scd2 import (
    HISTORY_LAYOUT,
    SNAPSHOT_LAYOUT,
    build_version_chain,
    build_changed_key_filter,
    get_current_versions,
    merge_versions,
)
from starwake.sources.schemas import HISTORY, REPOSITORY_COLUMNS, TRACKED_COLUMNS


def merge_staged(
    current: DataFrame, staged: DataFrame, closed: DataFrame | None = None
) -> DataFrame:
    """Merge one or more staged runs into the current history rows, comparing fingerprints."""
    key_filter = build_changed_key_filter(current, staged, HISTORY_LAYOUT)
    updates = key_filter.passed(staged).withColumnRenamed("loaded_at", "start_date")
    merged = merge_versions(key_filter.passed(current), updates, HISTORY_LAYOUT, closed)
    return merged.union(key_filter.rest(current))


def current_rows(history: DataFrame) -> DataFrame:
    """Return each repository's current version in the staging schema, as input for a snapshot."""
    return get_current_versions(history, HISTORY_LAYOUT).select(
        *REPOSITORY_COLUMNS, "fingerprint", F.col("start_date").alias("loaded_at")
    )


def take_snapshot(
    history: DataFrame,
    open_rows: DataFrame,
    snapshot_ts: datetime,
    closed: DataFrame | None = None,
) -> DataFrame:
    """Merge the current history rows into the snapshot's open rows, comparing tracked values."""
    key_filter = build_changed_key_filter(
        open_rows, history.filter("is_current"), SNAPSHOT_LAYOUT
    )
    updates = current_rows(key_filter.passed(history)).withColumn(
        "dbt_valid_from", instant(snapshot_ts)
    )
    merged = merge_versions(
        key_filter.passed(open_rows), updates, SNAPSHOT_LAYOUT, closed
    )
    return merged.union(key_filter.rest(open_rows))


def snapshot_each_run(
    merged: DataFrame, open_rows: DataFrame, closed: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Update the open rows as if a snapshot had been taken after each of `runs`, in one pass.

    `merged` is the output of `merge_staged` for those runs. Each of its rows was current for some
    interval and only needs to be applied to the snapshot once: at the first run after which it was
    its repository's latest current row.
    """
    key_filter = build_changed_key_filter(open_rows, merged, SNAPSHOT_LAYOUT)
    first_run = instant(min(runs))
    max_ts = instant(datetime.max)
    current_until = F.when(F.col("is_current"), max_ts).otherwise(F.col("end_date"))

    # If several rows were current before the first run, later ones take precedence.
    later_rows = (
        Window.partitionBy("repo_id")
        .orderBy(F.desc("start_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_until = F.max(
        F.when(F.col("start_date") < first_run, current_until)
    ).over(later_rows)

    # A repository is skipped until the snapshot time is later than all its existing versions.
    run_timestamps = F.array(*map(instant, runs), max_ts)
    next_run = F.array_min(
        F.filter(run_timestamps, lambda run_ts: run_ts > F.col("newest"))
    )
    ahead_of_history = (
        open_rows.unionByName(closed)
        .filter(F.col("dbt_valid_from") >= first_run)
        .groupBy("repo_id")
        .agg(F.max("dbt_valid_from").alias("newest"))
        .select("repo_id", next_run.alias("skipped_until"))
    )

    valid_from = F.greatest("start_date", first_run, "hidden_until", "skipped_until")
    updates = (
        key_filter.passed(merged)
        .withColumn("hidden_until", superseded_until)
        .join(ahead_of_history, "repo_id", "left")
        .filter(valid_from < current_until)
        .select(
            *REPOSITORY_COLUMNS,
            "fingerprint",
            F.col("start_date").alias("loaded_at"),
            valid_from.alias("dbt_valid_from"),
        )
    )
    snapshot = merge_versions(key_filter.passed(open_rows), updates, SNAPSHOT_LAYOUT)
    return snapshot.union(key_filter.rest(open_rows))


def observations_to_states(observations: DataFrame) -> DataFrame:
    """Convert observations to states, using the run timestamp as start_date."""
    return observations.select(*REPOSITORY_COLUMNS, F.col("run_ts").alias("start_date"))


def rebuild_history(states: DataFrame) -> DataFrame:
    """Rebuild a valid history from timestamped states (observations or corrupted versions)."""
    versions = build_version_chain(
        states.select(*REPOSITORY_COLUMNS, "start_date"),
        HISTORY_LAYOUT,
        TRACKED_COLUMNS,
    )
    return versions.withColumn("fingerprint", fingerprint()).select(*HISTORY.columns)


def unmerged_states(observations: DataFrame, merged_keys: DataFrame) -> DataFrame:
    """Return fingerprinted states for observations with no version starting at their run."""
    states = observations_to_states(observations).join(
        merged_keys, ["repo_id", "start_date"], "left_anti"
    )
    return states.withColumn("fingerprint", fingerprint())


def merge_late_states(history: DataFrame, late_states: DataFrame) -> DataFrame:
    """Merge late-arriving states into the history and rebuild the version chain."""
    states = history.unionByName(late_states, allowMissingColumns=True)
    return build_version_chain(states, HISTORY_LAYOUT, TRACKED_COLUMNS)


def expire_missing_repos(
    current: DataFrame, seen_repos: DataFrame, expiry_ts: datetime
) -> DataFrame:
    """Expire the current rows of repositories missing from `seen_repos`, as of `expiry_ts`."""
    seen_keys = (
        seen_repos.select("repo_id").distinct().withColumn("_present", F.lit(True))
    )
    joined = current.join(seen_keys, "repo_id", "left")
    is_missing = F.col("_present").isNull()
    return HISTORY_LAYOUT.end_where(joined, is_missing, instant(expiry_ts)).drop(
        "_present"
    )
