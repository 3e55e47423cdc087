"""Jobs that train and apply models, and store the outputs needed to evaluate them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.functions.numbers import percent
from starwake.learning import classifier, forecast, shapes, themes
from starwake.operators import hits
from starwake.operators.labels import verdicts
from starwake.plans.stored import filter_from_latest_run
from starwake.sources.datasets import create_empty_df
from starwake.sources.schemas import HISTORY, RAW, REVIEWS, SNAPSHOT, STAGING
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse, TableWrite

MODEL_TABLE = "topic_model"
DEFAULT_TEST_START = datetime(2024, 4, 15)


def learned_topic_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    test_from: datetime = DEFAULT_TEST_START,
) -> DataFrame:
    """Train a DE/AI/OTHER classifier on manual reviews and label every staged repository.

    Reviews at or after `test_from` are held out as the test set. Model and keyword accuracy on
    that set are written to topic_model_accuracy. The model is saved to topic_model so that
    `apply_topic_model` can label later runs.
    """
    warehouse = Warehouse(spark, target, source)
    split = (
        F.when(F.col("verdict").isNull(), "unreviewed")
        .when(F.col("reviewed_at") < instant(test_from), "train")
        .otherwise("test")
    )
    repos = materialize(
        classifier.with_features(warehouse.input(STAGING))
        .join(verdicts(warehouse.input(REVIEWS)), "repo_id", "left")
        .select("repo_id", "verdict", split.alias("role"), "keyword_label", "features")
    )
    model = materialize(classifier.train(repos.filter(F.col("role") == "train")))
    test_predictions = classifier.predict(repos.filter(F.col("role") == "test"), model)
    warehouse.commit(
        TableWrite(MODEL_TABLE, model),
        TableWrite(
            "learned_labels", classifier.predict(repos.drop("keyword_label"), model)
        ),
        TableWrite("topic_model_accuracy", _compute_accuracies(test_predictions)),
    )
    return warehouse.table("learned_labels")


def _compute_accuracies(predictions: DataFrame) -> DataFrame:
    label_columns = {
        "model_accuracy_pct": "predicted_label",
        "keyword_accuracy_pct": "keyword_label",
    }
    return predictions.agg(
        F.count("*").alias("test_repos"),
        *[
            percent(F.count_if(F.col(column) == F.col("verdict")), F.count("*")).alias(
                metric
            )
            for metric, column in label_columns.items()
        ],
    )


def apply_topic_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: str | None = None,
    test_from: datetime = DEFAULT_TEST_START,
) -> DataFrame:
    """Apply a saved model to the latest raw run and return predicted and keyword labels.

    `model` is the target of an earlier `learned_topic_classifier` run. If omitted, the model in
    `target` is used, and trained first if missing. Reviews are optional; those at or after
    `test_from` are included as test_verdict.
    """
    warehouse = Warehouse(spark, target, source)
    if not model and not warehouse.holds(MODEL_TABLE):
        learned_topic_classifier(spark, source, warehouse.root, test_from=test_from)
        warehouse = Warehouse(spark, warehouse.root, source)
    weights = Warehouse(spark, model or warehouse.root).table(MODEL_TABLE)

    run_df = hits.to_staging_schema(
        hits.extract_observations(
            hits.valid_hits(filter_from_latest_run(warehouse.input(RAW)))
        )
    )
    output_columns = ["repo_id", "name", "loaded_at", "keyword_label"]
    predictions = classifier.predict(
        classifier.with_features(run_df).select(*output_columns, "features"), weights
    )
    reviews = (
        warehouse.input(REVIEWS)
        if warehouse.has_input(REVIEWS)
        else create_empty_df(spark, REVIEWS)
    )
    test_verdicts = verdicts(reviews).filter(F.col("reviewed_at") >= instant(test_from))
    labelled = predictions.join(test_verdicts, "repo_id", "left").select(
        *output_columns,
        F.col("verdict").alias("test_verdict"),
        "predicted_label",
        "confidence",
    )
    return warehouse.replace("predicted_labels", labelled)


def star_gain_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 4, 17),
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Forecast each repository's star gain after `cutoff` using only earlier data.

    The forecast_errors table compares the model with a baseline that repeats the previous gain.
    """
    warehouse = Warehouse(spark, target, source)
    forecasts = forecast.forecast_gains(warehouse.input(HISTORY), cutoff, horizon)
    warehouse.commit(
        TableWrite("star_forecasts", forecasts),
        TableWrite("forecast_errors", forecast.forecast_errors(forecasts)),
    )
    return warehouse.table("star_forecasts")


def growth_shape_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    k: int = 5,
    min_rise: int = 20,
) -> DataFrame:
    """Cluster growing repositories by star growth profile, such as steady, early or late.

    Each cluster's mean profile is written to growth_shapes.
    """
    warehouse = Warehouse(spark, target, source)
    clusters = shapes.cluster_profiles(
        shapes.growth_profiles(warehouse.input(HISTORY), min_rise), k
    )
    warehouse.commit(
        TableWrite("growth_shape_members", clusters.members),
        TableWrite("growth_shapes", clusters.means),
    )
    return warehouse.table("growth_shape_members")


def topic_discovery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Discover themes more granular than DE/AI/OTHER, with their terms, repositories and growth.

    Each theme's full term and repository lists are written to theme_terms and theme_members.
    """
    warehouse = Warehouse(spark, target, source)
    discovered_themes = themes.discover_themes(warehouse.input(SNAPSHOT))
    warehouse.commit(
        TableWrite("themes", themes.describe_themes(discovered_themes)),
        TableWrite("theme_terms", discovered_themes.terms),
        TableWrite("theme_members", discovered_themes.members),
    )
    return warehouse.table("themes")
