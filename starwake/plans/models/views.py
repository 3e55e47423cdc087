"""Publish the models as temporary views. Views are lazy, so they cost nothing until queried."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import classify, trends
from starwake.plans.models.marts import LABELS_TABLE, TRENDS_TABLE, Models
from starwake.sources.schemas import INPUT_TABLES, SNAPSHOT, STAGING
from starwake.sources.warehouse import Warehouse


def _publish(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def publish_label_models(staging_df: DataFrame) -> DataFrame:
    """Publish stg_repos, repo_features, repo_scoring and repo_classification; return the last."""
    _publish("stg_repos", staging_df)
    _publish("repo_features", classify.features(staging_df))
    _publish("repo_scoring", classify.score_repositories(staging_df))
    return _publish(LABELS_TABLE, classify.classification(staging_df))


def publish_trend_model(snapshot: DataFrame) -> DataFrame:
    """Publish and return repo_trends, ordered by growth. Spark eliminates the sort below a join."""
    return _publish(
        TRENDS_TABLE, trends.star_trends(snapshot).orderBy(*trends.growth_sort_order())
    )


def publish_models(staging_df: DataFrame, snapshot: DataFrame) -> Models:
    """Publish all five models, replacing existing views with the same names."""
    return Models(publish_trend_model(snapshot), publish_label_models(staging_df))


def publish_stored_models(warehouse: Warehouse) -> Models:
    """Publish all five models from a warehouse, using its materialized trends and labels."""
    labels = publish_label_models(warehouse.table_or_empty(STAGING))
    if warehouse.holds(LABELS_TABLE):
        labels = _publish(LABELS_TABLE, warehouse.table(LABELS_TABLE))
    return Models(
        _publish(
            TRENDS_TABLE,
            warehouse.table(TRENDS_TABLE).orderBy(*trends.growth_sort_order()),
        ),
        labels,
    )


def publish_views(spark: SparkSession, location: str) -> None:
    """Register the tables in `location` and their derived models as temporary views in `spark`."""
    warehouse = Warehouse(spark, location)
    tables = {name: warehouse.table(name) for name in warehouse.tables()}
    tables |= {
        t.name: warehouse.input(t) for t in INPUT_TABLES if warehouse.has_input(t)
    }
    if STAGING.name in tables:
        publish_label_models(tables[STAGING.name])
    if SNAPSHOT.name in tables:
        publish_trend_model(tables[SNAPSHOT.name])
    for name, df in tables.items():
        _publish(
            name,
            df.orderBy(*trends.growth_sort_order()) if name == TRENDS_TABLE else df,
        )
