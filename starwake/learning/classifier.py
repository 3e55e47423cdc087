"""Naive Bayes classifier for the DE, AI and OTHER labels, trained on manual reviews.

Training is a single aggregation and inference is a single broadcast join. The model is a regular
table of weights, so it is committed together with the labels it produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.text import distinct_terms, split_camel_case
from starwake.operators.classify import FLAGS, LABELS, label, with_flags, with_scores

# Default bucket count for feature hashing, which caps the model size at about 16 MB.
NUM_HASH_BUCKETS = 2**19
# Bias feature added to every repository; its weights are the class priors.
_PRIOR_FEATURE_ID = -1
# Weights are fixed-point log probabilities, so sums do not depend on aggregation order.
_SCALE = 1_000_000
# Log prior for a label with no training examples, low enough that no text can outweigh it.
_LOG_ZERO = -1e9


def with_features(
    repos_df: DataFrame, num_buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Add keyword_label and a features column of hashed terms, language and keyword signals.

    Increasing `num_buckets` reduces hash collisions at the cost of a larger model. Use the same
    value for training and inference.
    """
    tokens = F.concat(
        distinct_terms(split_camel_case("name"), "description"),
        F.array_compact(
            F.array(
                F.concat(F.lit("language="), "language"),
                F.concat(F.lit("label="), "keyword_label"),
                *[F.when(F.col(flag) == 1, f"flag={flag}") for flag in FLAGS],
            )
        ),
    )
    feature_ids = F.transform(
        tokens, lambda token: F.pmod(F.hash(token), F.lit(num_buckets))
    )
    return (
        with_scores(with_flags(repos_df))
        .withColumn("keyword_label", label())
        .select(
            *repos_df.columns,
            "keyword_label",
            F.array_append(feature_ids, _PRIOR_FEATURE_ID).alias("features"),
        )
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Fit on the features and verdict columns. Return one row per feature, one weight per label."""
    counts_df = (
        examples_df.select(F.explode("features").alias("feature"), "verdict")
        .groupBy("feature")
        .agg(*[F.count_if(F.col("verdict") == name).alias(name) for name in LABELS])
    )
    is_prior = F.col("feature") == _PRIOR_FEATURE_ID
    # Laplace smoothing prevents a single unseen term from giving a label zero probability.
    smoothed_totals = F.struct(*[F.sum(F.col(name) + 1).alias(name) for name in LABELS])

    def compute_weight(name: str) -> Column:
        log_prior = F.coalesce(F.log(name), F.lit(_LOG_ZERO))
        log_likelihood = F.log((F.col(name) + 1) / F.col("totals")[name])
        return F.floor(
            F.when(is_prior, log_prior).otherwise(log_likelihood) * _SCALE
        ).alias(name)

    totals = counts_df.filter(~is_prior).select(smoothed_totals).scalar()
    return counts_df.withColumn("totals", totals).select(
        "feature", *map(compute_weight, LABELS)
    )


def predict(repos_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Classify each row, replacing the features column with predicted_label and confidence.

    Input rows must be distinct. A model trained on no examples predicts OTHER.
    """
    scores_df = (
        repos_df.withColumn("feature", F.explode("features"))
        .join(F.broadcast(model_df), "feature", "left")
        .groupBy(*[column for column in repos_df.columns if column != "features"])
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in LABELS])
    )
    max_score = F.greatest(*LABELS)
    prediction = F.coalesce(
        *[F.when(F.col(name) == max_score, name) for name in reversed(LABELS)]
    )
    normalizer = sum(F.exp((F.col(name) - max_score) / _SCALE) for name in LABELS)
    return scores_df.withColumns(
        {"predicted_label": prediction, "confidence": 1 / normalizer}
    ).drop(*LABELS)
