"""Historical and point-in-time reports on the SCD Type 2 tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.instants import naive_utc
from starwake.operators import history, languages, point_in_time, trends
from starwake.plans.stored import read_versions
from starwake.sources.schemas import HISTORY, LOOKUPS, SNAPSHOT
from starwake.sources.warehouse import read_table


def current_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return each repository's current history row, the input to the next snapshot."""
    return history.current_rows(read_versions(spark, source, HISTORY).live)


def versions(spark: SparkSession, source: str, *, closed: bool = False) -> DataFrame:
    """Return the snapshot's open versions, or its closed versions if `closed` is set."""
    snapshot = read_versions(spark, source, SNAPSHOT)
    return trends.get_closed_versions(snapshot.rows) if closed else snapshot.live


def previous_version(spark: SparkSession, source: str) -> DataFrame:
    """Return the star count of each repository's latest closed version, its growth baseline."""
    return trends.get_previous_versions(read_table(spark, source, SNAPSHOT))


def as_of_instant(
    spark: SparkSession, source: str, *, at: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Return each repository's snapshot state as of `at`."""
    return point_in_time.get_state_as_of(
        read_versions(spark, source, SNAPSHOT).lasting_beyond(at), at
    )


def as_of_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve a table of (repository, timestamp) lookups with an as-of join to the snapshot."""
    return point_in_time.join_lookups_as_of(
        read_table(spark, source, LOOKUPS), read_table(spark, source, SNAPSHOT)
    )


def period_growth(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = datetime(2024, 4, 22),
    end: datetime = datetime(2024, 4, 29),
) -> DataFrame:
    """Rank all repositories by star growth between `start` and `end`."""
    snapshot = read_versions(spark, source, SNAPSHOT).lasting_beyond(
        min(start, end, key=naive_utc)
    )
    return point_in_time.rank_growth_between(snapshot, start, end)


def attribute_change_log(spark: SparkSession, source: str) -> DataFrame:
    """List every recorded attribute change with its old and new values."""
    return point_in_time.get_attribute_changes(read_table(spark, source, HISTORY))


def language_migrations(spark: SparkSession, source: str) -> DataFrame:
    """Count repositories and their stars for each transition between primary languages."""
    return languages.count_language_migrations(read_table(spark, source, HISTORY))
