"""Reports that fit a model and return its parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.learning.flag_weights import fit_flag_weights
from starwake.operators.classify import features
from starwake.operators.labels import verdicts
from starwake.sources.schemas import REVIEWS, STAGING
from starwake.sources.warehouse import read_table


def learned_flag_weights(spark: SparkSession, source: str) -> DataFrame:
    """Fit keyword feature weights to manual reviews, to validate the hand-tuned weights."""
    features_df = features(read_table(spark, source, STAGING))
    return fit_flag_weights(
        features_df.join(verdicts(read_table(spark, source, REVIEWS)), "repo_id")
    )
