"""Slowly changing dimension Type 2 (SCD2): one row per entity version, with a validity interval.

Windows are partitioned by entity. A run adds at most one version per entity, so window partition
size is bounded by the number of runs, regardless of how many hits the entity has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.operators.reduce import get_last_per_key
from starwake.operators.sieve import KeyBloomFilter
from starwake.sources.schemas import TRACKED_COLUMNS


@dataclass(frozen=True)
class Layout:
    """Column mapping for an SCD2 table.

    A change in any `compared` column creates a new version. A version is current when
    `current_flag` is true or, if the table has no such column, when its end is null.
    """

    key: str
    start: str
    end: str
    compared: tuple[str, ...]
    current_flag: str | None = None

    def is_live(self) -> Column:
        """Return a predicate that matches current versions."""
        return (
            F.col(self.current_flag) if self.current_flag else F.col(self.end).isNull()
        )

    def timeline(self) -> WindowSpec:
        """Return a window over each entity's versions, oldest first."""
        return Window.partitionBy(self.key).orderBy(self.start)

    def end_where(
        self, versions_df: DataFrame, condition: Column, end: Column
    ) -> DataFrame:
        """Set the end time of rows matching `condition`; a null end marks them as current."""
        updates = {self.end: end}
        if self.current_flag:
            updates[self.current_flag] = end.isNull()
        return versions_df.withColumns(
            {
                name: F.when(condition, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )


HISTORY_LAYOUT = Layout(
    "repo_id", "start_date", "end_date", ("fingerprint",), "is_current"
)
SNAPSHOT_LAYOUT = Layout("repo_id", "dbt_valid_from", "dbt_valid_to", TRACKED_COLUMNS)

# Source of each row in a merge. On equal timestamps, incoming rows sort before stored rows.
_ARRIVAL, _LIVE, _CLOSED = range(3)


def get_current_versions(versions_df: DataFrame, layout: Layout) -> DataFrame:
    """Return each entity's current version, choosing the latest start if there are several."""
    return get_last_per_key(
        versions_df.filter(layout.is_live()), [layout.key], layout.start
    )


def build_changed_key_filter(
    live: DataFrame, incoming_df: DataFrame, layout: Layout
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys in `incoming_df` that are new or have differing rows.

    Only a key and a hash are shuffled per row. Current rows for other keys can bypass the merge.
    """
    state_hash = F.xxhash64(F.to_json(F.struct(*layout.compared))).alias("state")
    hashes_df = live.select(
        layout.key, state_hash, F.lit(False).alias("arrived")
    ).union(incoming_df.select(layout.key, state_hash, F.lit(True)))
    has_changed = F.bool_or("arrived") & (F.min("state") != F.max("state"))
    keys_df = hashes_df.groupBy(layout.key).agg(
        (F.bool_and("arrived") | has_changed).alias("changes")
    )
    return KeyBloomFilter(keys_df.filter("changes"), layout.key)


def merge_versions(
    live: DataFrame,
    arrivals: DataFrame,
    layout: Layout,
    closed: DataFrame | None = None,
) -> DataFrame:
    """Merge incoming rows; return the `live` versions, closed where superseded, plus new versions.

    `arrivals` has the table's schema minus the end and current flag columns, with the arrival time
    as start. An entity may have several incoming rows: the result equals merging them sequentially,
    oldest first, but takes a single shuffle. An incoming row is ignored unless it is later than
    every stored start for its key, which makes the merge idempotent. `closed` supplies the closed
    versions for that check; omit it if the incoming rows are known to be newer.
    """
    merged_df = live.withColumn("_origin", F.lit(_LIVE)).unionByName(
        arrivals.withColumn("_origin", F.lit(_ARRIVAL)), allowMissingColumns=True
    )
    if closed is not None:
        closed_starts_df = closed.select(
            layout.key, layout.start, F.lit(_CLOSED).alias("_origin")
        )
        merged_df = merged_df.unionByName(closed_starts_df, allowMissingColumns=True)

    version_window = Window.partitionBy(layout.key).orderBy(layout.start, "_origin")
    entity_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_incoming = F.col("_origin") == _ARRIVAL
    start = F.col(layout.start)
    state = F.struct(*layout.compared)

    # Keep the current rows, plus newer incoming rows that differ from the previous incoming row.
    is_stale = F.coalesce(
        start <= F.max(F.when(~is_incoming, start)).over(entity_window), F.lit(False)
    )
    is_duplicate = state.eqNullSafe(
        F.lag(F.when(is_incoming, state)).over(version_window)
    )
    should_keep = F.when(is_incoming, ~is_stale & ~is_duplicate).otherwise(
        F.col("_origin") == _LIVE
    )
    merged_df = merged_df.withColumn("_keep", should_keep).filter("_keep")

    # The first incoming row expires the current rows that differ from it. If any current rows match
    # it, it is dropped and they stay valid until the second incoming row.
    first_state = F.first(F.when(is_incoming, state), ignorenulls=True).over(
        entity_window
    )
    merged_df = merged_df.withColumns(
        {
            "_first": F.min(F.when(is_incoming, start)).over(entity_window),
            "_next": F.when(is_incoming, F.lead(start).over(version_window)),
            "_confirmed": ~is_incoming & state.eqNullSafe(first_state),
        }
    )
    merged_df = merged_df.withColumns(
        {
            "_expiry": F.when(is_incoming, F.col("_next"))
            .when(F.col("_confirmed"), F.min("_next").over(entity_window))
            .otherwise(F.col("_first")),
            "_absorbed": is_incoming
            & (start == F.col("_first"))
            & F.max("_confirmed").over(entity_window),
        }
    ).filter(~F.col("_absorbed"))
    expiry = F.col("_expiry")
    return layout.end_where(merged_df, is_incoming | expiry.isNotNull(), expiry).select(
        *live.columns
    )


def build_version_chain(
    states_df: DataFrame, layout: Layout, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous SCD2 versions from timestamped states, dropping consecutive duplicates."""
    state = F.struct(*tracked_cols)
    is_duplicate = state.eqNullSafe(F.lag(state).over(layout.timeline()))
    changes_df = (
        states_df.withColumn("_repeated", is_duplicate)
        .filter(~F.col("_repeated"))
        .drop("_repeated")
    )
    versions_df = changes_df.withColumn(
        layout.end, F.lead(layout.start).over(layout.timeline())
    )
    if layout.current_flag:
        return versions_df.withColumn(layout.current_flag, F.col(layout.end).isNull())
    return versions_df


def roll_back(versions_df: DataFrame, layout: Layout, cutoff: datetime) -> DataFrame:
    """Drop versions starting after `cutoff` and reopen each entity's latest if it ended after it.

    Only versions that span the cutoff, about one per entity, are shuffled with all their columns.
    """
    retained_df = versions_df.filter(F.col(layout.start) <= instant(cutoff))
    spans_cutoff = F.coalesce(F.col(layout.end) > instant(cutoff), F.lit(False))
    last_starts_df = retained_df.groupBy(layout.key).agg(
        F.max(layout.start).alias("_last_start")
    )
    reopened_df = layout.end_where(
        retained_df.filter(spans_cutoff).join(last_starts_df, layout.key),
        F.col(layout.start) == F.col("_last_start"),
        F.lit(None),
    )
    return retained_df.filter(~spans_cutoff).unionByName(
        reopened_df.drop("_last_start")
    )
