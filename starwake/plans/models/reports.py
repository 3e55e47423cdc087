"""Reports that compute individual models from the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.fingerprint import fingerprint
from starwake.operators import classify
from starwake.plans.models.views import publish_label_models, publish_trend_model
from starwake.sources.schemas import SNAPSHOT, STAGING
from starwake.sources.warehouse import read_table


def stage(spark: SparkSession, source: str) -> DataFrame:
    """Read the staging table, selecting only its declared columns."""
    return read_table(spark, source, STAGING)


def staged_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return the recomputed and stored fingerprints of each staged row."""
    return stage(spark, source).select(
        "repo_id",
        fingerprint().alias("fingerprint"),
        F.col("fingerprint").alias("stored_fingerprint"),
    )


def keyword_features(spark: SparkSession, source: str) -> DataFrame:
    """Extract the eight keyword features of each staged repository."""
    return classify.features(stage(spark, source))


def weighted_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute weighted DE and AI scores from each staged repository's features."""
    return classify.score_repositories(stage(spark, source))


def repo_classification(spark: SparkSession, source: str) -> DataFrame:
    """Label each staged repository DE, AI or OTHER; publish flags, scores and labels as views."""
    return publish_label_models(stage(spark, source))


def repo_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compare each repository's stars with its previous version; publish the result as a view."""
    return publish_trend_model(read_table(spark, source, SNAPSHOT))
