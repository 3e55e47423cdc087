"""Reports on inconsistencies between tables and errors caused by using name as a join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import names, quality
from starwake.plans.stored import read_versions
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING
from starwake.sources.warehouse import read_table


def reconcile_history_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Report for each repository whether the snapshot lags history and how much it missed."""
    return quality.reconcile(
        read_table(spark, source, HISTORY), read_table(spark, source, SNAPSHOT)
    )


def outdated_names(spark: SparkSession, source: str) -> DataFrame:
    """Find repositories whose stored name is stale, since a rename does not create a version."""
    return names.find_pending_renames(
        read_versions(spark, source, HISTORY).live, read_table(spark, source, STAGING)
    )


def name_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find name collisions that cause wrong labels or inflated totals on the dashboard."""
    live_versions = read_versions(spark, source, SNAPSHOT).live
    return names.count_name_collisions(
        live_versions, read_table(spark, source, STAGING)
    )


def name_lineage_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the repositories that are linked by names they have ever shared or reused."""
    history_names, staging_names = (
        read_table(spark, source, table).select("repo_id", "name")
        for table in (HISTORY, STAGING)
    )
    return names.build_lineage_groups(history_names.union(staging_names))
