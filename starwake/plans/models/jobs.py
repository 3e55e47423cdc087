"""Jobs that publish the models as views, materialized tables and a BI extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.operators import profiles
from starwake.plans.history.jobs import DEFAULT_SNAPSHOT_TIME, scd2_snapshot
from starwake.plans.ingestion.jobs import daily_run
from starwake.plans.models import marts
from starwake.plans.models.views import publish_models
from starwake.plans.stored import overwrite_snapshot, load_snapshot_table
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING
from starwake.sources.scratch import materialize, release
from starwake.sources.warehouse import Transaction, Warehouse, TableWrite


def build_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    at: datetime = DEFAULT_SNAPSHOT_TIME,
) -> DataFrame:
    """Take the snapshot, publish the five models, and return trends with scores and labels."""
    staging_df = Warehouse(spark, target, source).input(STAGING)
    snapshot = scd2_snapshot(spark, source, target, at=at)
    return publish_models(staging_df, snapshot).labelled_trends()


def publish_marts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize the trend and label marts, then refresh them with the pending runs.

    Read back and return both releases, with trends and labels joined on repo_id. Afterwards,
    `daily_run` refreshes repo_trends and repo_classification automatically.
    """
    warehouse = Transaction(spark, target, source)
    snapshot = load_snapshot_table(warehouse)
    writes = []
    # A model's freshness can only be tracked if its source table is in the same warehouse.
    staging_missing = not warehouse.holds(STAGING.name)
    if staging_missing:
        warehouse.write(TableWrite(STAGING.name, warehouse.input(STAGING)))
    if staging_missing or not warehouse.holds(marts.LABELS_TABLE):
        writes.append(marts.build_label_mart_write(warehouse.input(STAGING)))
    snapshot = snapshot.kept_in(warehouse)
    if not warehouse.holds(SNAPSHOT.name):
        writes.append(overwrite_snapshot(snapshot.rows))
    if not warehouse.holds(marts.TRENDS_TABLE):
        writes.append(marts.build_trend_mart_write(warehouse, snapshot, snapshot.live))
    warehouse.commit(*writes)

    first_release = _read_release(warehouse, 1)
    daily_run(spark, source, warehouse.root)
    return first_release.union(_read_release(Warehouse(spark, warehouse.root), 2))


def _read_release(warehouse: Warehouse, release_no: int) -> DataFrame:
    labels = warehouse.table(marts.LABELS_TABLE).withColumnRenamed(
        "name", "staged_name"
    )
    joined_df = warehouse.table(marts.TRENDS_TABLE).join(labels, "repo_id", "full")
    return joined_df.select(F.lit(release_no).alias("release_no"), "*")


def export_bi_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the history as fact and dimension tables for BI tools.

    This avoids repeating descriptions for every star count change. The Parquet tables
    dim_repo_profile and fact_repo_stars are overwritten in a single commit, which records each
    table's directory. Return the facts joined to the dimension.
    """
    warehouse = Warehouse(spark, target, source)
    history_with_profiles = materialize(
        profiles.with_profiles(warehouse.input(HISTORY))
    )
    warehouse.commit(
        TableWrite(
            "dim_repo_profile", profiles.build_profile_dimension(history_with_profiles)
        ),
        TableWrite("fact_repo_stars", profiles.build_star_facts(history_with_profiles)),
    )
    release(history_with_profiles)
    facts = warehouse.table("fact_repo_stars")
    dimension = warehouse.table("dim_repo_profile")
    joined_df = facts.join(dimension, ["repo_id", "profile_no"])
    return joined_df.select(*facts.columns, *dimension.columns[2:])
