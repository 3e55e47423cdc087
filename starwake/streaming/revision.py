"""Maintain SCD2 version history when observations arrive out of order.

A late observation can split a version, move its start or remove it. The versions alone cannot
determine which, since they omit runs with no changes, so observations are stored as well. Each
batch rewinds its repositories to just before their earliest new observation and replays from
there. Closed versions are partitioned by end date; earlier partitions are never read, and a
partition is rewritten only if one of its versions is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.instants import day_of
from starwake.operators.history import observations_to_states
from starwake.operators.hits import extract_observations
from starwake.operators.scd2 import HISTORY_LAYOUT, build_version_chain
from starwake.operators.sieve import KeyBloomFilter
from starwake.plans.stored import CLOSED_PARTITION
from starwake.sources.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    REPOSITORY_COLUMNS,
    TRACKED_COLUMNS,
    Table,
    declare_table,
)
from starwake.sources.warehouse import Warehouse, TableWrite
from starwake.streaming.runner import (
    StreamStateError,
    list_daily_partitions,
    list_partitions_from,
    write_by_day,
)
from starwake.streaming.state import LiveRows


def get_observations_table(versions_table: Table) -> Table:
    """Return the definition of the observation log that an SCD2 table is built from."""
    return declare_table(
        f"{versions_table.name}_observations",
        run_ts=TIMESTAMP_NTZ,
        seq=BIGINT,
        **REPOSITORY_COLUMNS,
    )


@dataclass(frozen=True)
class Revision:
    """The changes that one micro-batch makes to an SCD2 table.

    `rechained` holds the rebuilt versions of every repository in the batch; rows derived from
    observations have nulls in any additional table columns. `untouched` holds the remaining rows
    of the daily partitions in `parts` and of `live.touched`.
    """

    table: Table
    observed: DataFrame
    live: LiveRows
    parts: list[str]
    rechained: DataFrame
    untouched: DataFrame

    def writes(self, versions_df: DataFrame) -> list[TableWrite]:
        """Build the writes for the batch's versions and observations.

        `versions_df` is `rechained` with its additional columns populated.
        """
        end_day = day_of("end_date").cast("string")
        return [
            self.live.write(
                self.untouched.unionByName(versions_df), end_day, self.parts
            ),
            write_by_day(
                get_observations_table(self.table),
                self.observed,
                "run_ts",
                replacing=(),
            ),
        ]


def revise_versions(
    warehouse: Warehouse, table: Table, observations_df: DataFrame, first_day: str
) -> Revision:
    """Merge a batch of observations, all on or after `first_day`, into the stored versions."""
    if any(
        partition.startswith(CLOSED_PARTITION)
        for partition in warehouse.parts(table.name)
    ):
        raise StreamStateError(
            f"A batch job has changed {table.name} in {warehouse.root}"
        )
    log_table = get_observations_table(table)
    observations_df = observations_df.select(*log_table.columns)
    replay_starts_df = observations_df.groupBy("repo_id").agg(
        F.min("run_ts").alias("since")
    )
    replay_start = F.col("since")
    bloom_filter = KeyBloomFilter(observations_df, "repo_id")

    replay_df = observations_df
    if logged_days := list_partitions_from(warehouse, log_table, first_day):
        logged_df = bloom_filter.passed(
            warehouse.table(log_table.name, logged_days)
        ).join(replay_starts_df, "repo_id")
        replay_df = extract_observations(
            observations_df.unionByName(
                logged_df.filter(F.col("run_ts") >= replay_start).drop("since")
            )
        )

    live_state = LiveRows(warehouse, table, bloom_filter)
    partitions = list_partitions_from(warehouse, table, first_day)
    if partitions:
        candidates_df = bloom_filter.passed(
            warehouse.table(table.name, partitions)
        ).join(replay_starts_df, "repo_id")
        partitions = list_daily_partitions(
            candidates_df.filter(F.col("end_date") >= replay_start), "end_date"
        )
    closed_df = warehouse.table_or_empty(table, partitions)

    existing_df = live_state.touched.unionByName(bloom_filter.passed(closed_df)).join(
        replay_starts_df, "repo_id", "left"
    )
    is_affected = replay_start.isNotNull() & (
        F.col("is_current") | (F.col("end_date") >= replay_start)
    )
    initial_states_df = existing_df.filter(
        is_affected & (F.col("start_date") < replay_start)
    ).drop("since")
    states_df = initial_states_df.unionByName(
        observations_to_states(replay_df), allowMissingColumns=True
    )
    return Revision(
        table,
        observations_df,
        live_state,
        partitions,
        rechained=build_version_chain(states_df, HISTORY_LAYOUT, TRACKED_COLUMNS),
        untouched=existing_df.filter(~is_affected)
        .drop("since")
        .unionByName(bloom_filter.rest(closed_df)),
    )
