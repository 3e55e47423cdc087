"""Materialized trend and label models that other processes can read without recomputing them.

Each is committed as derived from its source table, so a later change to the snapshot or to staging
drops it in the same commit. A materialized model is therefore never stale.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from starwake.operators.classify import classification
from starwake.operators.reduce import get_last_per_key
from starwake.operators.trends import get_closed_versions, star_trends
from starwake.plans.stored import Scd2Table
from starwake.sources.schemas import SNAPSHOT, STAGING, Table
from starwake.sources.warehouse import Transaction, Warehouse, TableWrite

TRENDS_TABLE = "repo_trends"
LABELS_TABLE = "repo_classification"
# Stores each repository's latest closed version, so the next run can skip the older ones.
LAST_CLOSED_TABLE = "last_closed_versions"
_LAST_CLOSED_COLUMNS = ("repo_id", "stars", "dbt_valid_from", "dbt_valid_to")


class Models(NamedTuple):
    """The trend and label models that reports are built on."""

    trends: DataFrame
    labels: DataFrame

    def labelled_trends(self) -> DataFrame:
        """Left join trends to the staged repositories' scores and labels on repo_id."""
        return self.trends.join(self.labels.drop("name"), "repo_id", "left")


def load_current_models(
    warehouse: Warehouse, computed: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Models:
    """Load the materialized models. Missing ones are computed and passed through `computed`."""

    def load_model(
        name: str, compute: Callable[[DataFrame], DataFrame], source: Table
    ) -> DataFrame:
        if warehouse.holds(name):
            return warehouse.table(name)
        return computed(compute(warehouse.input(source)))

    return Models(
        load_model(TRENDS_TABLE, star_trends, SNAPSHOT),
        load_model(LABELS_TABLE, classification, STAGING),
    )


def build_label_mart_write(staging_df: DataFrame) -> TableWrite:
    """Build the label mart write. `staging_df` must be the staging table as of the same commit."""
    return TableWrite(
        LABELS_TABLE, classification(staging_df), derived_from=STAGING.name
    )


def build_trend_mart_write(
    warehouse: Transaction, snapshot: Scd2Table, merged: DataFrame
) -> TableWrite:
    """Build the trend mart write for `snapshot`, with `merged` replacing its live versions.

    The latest closed versions are written eagerly, so the trend query can skip the older ones.
    """
    prior_versions = (
        warehouse.table(LAST_CLOSED_TABLE)
        if warehouse.holds(LAST_CLOSED_TABLE)
        else snapshot.closed()
    )
    prior_closed = get_closed_versions(prior_versions).select(*_LAST_CLOSED_COLUMNS)
    versions = merged.unionByName(prior_closed, allowMissingColumns=True)
    all_closed = get_closed_versions(versions).select(*_LAST_CLOSED_COLUMNS)
    last_closed = get_last_per_key(all_closed, ["repo_id"], "dbt_valid_from")
    stored_closed = warehouse.write(
        TableWrite(LAST_CLOSED_TABLE, last_closed, derived_from=SNAPSHOT.name)
    )
    return TableWrite(
        TRENDS_TABLE,
        star_trends(merged, closed=stored_closed),
        derived_from=SNAPSHOT.name,
    )
