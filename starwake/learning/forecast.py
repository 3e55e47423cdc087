"""Forecast star gains with a regression trained on rolling historical cutoffs.

Gains are heavy-tailed and can be negative, so the regression uses an inverse hyperbolic sine
(asinh) transform, which is linear near zero and logarithmic for large magnitudes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.instants import MICROS_PER_DAY, epoch_micros, instant, to_micros
from starwake.functions.numbers import total
from starwake.operators.momentum import star_series
from starwake.sources.scratch import materialize_with_count

LOOKBACK_DAYS = (1, 3, 7, 14, 28, 56)
# Clipping bound on the asinh scale that keeps forecasts finite; it exceeds any real star count.
_MAX_SCALED_GAIN = 25.0


def forecast_gains(
    history_df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return predicted and actual star gains over `horizon` for each repository known at `cutoff`.

    Training examples come from earlier cutoffs spaced one horizon apart, back to the start of the
    history. Every training label window ends by `cutoff`, so no future data leaks into a forecast.
    """
    is_train = F.col("horizons_back") > 0
    examples_df, train_count = materialize_with_count(
        _build_examples(history_df, cutoff, horizon), where=is_train
    )
    scaled_gain = (
        _fit_ridge(examples_df.filter(is_train))
        if train_count
        else F.asinh("prior_gain")
    )
    clipped = F.greatest(
        F.least(scaled_gain, F.lit(_MAX_SCALED_GAIN)), F.lit(-_MAX_SCALED_GAIN)
    )
    return examples_df.filter(~is_train).select(
        "repo_id",
        "stars",
        "prior_gain",
        "actual_gain",
        F.sinh(clipped).alias("predicted_gain"),
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the asinh-scale MSE of the model and of a baseline that repeats the prior gain."""

    def compute_mse(column: str) -> Column:
        return F.avg((F.asinh(column) - F.asinh("actual_gain")) ** 2)

    return forecasts_df.agg(
        F.count("*").alias("repos"),
        compute_mse("predicted_gain").alias("forecast_error"),
        compute_mse("prior_gain").alias("prior_gain_error"),
    )


def _build_examples(
    history_df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build one row per repository and cutoff, with point-in-time features and the target gain."""
    horizon_us = to_micros(horizon)
    star_change = F.col("star_change")
    # Version start time relative to the example's own cutoff; negative if known before the cutoff.
    offset = F.col("offset")
    is_before_cutoff = offset < 0

    def in_window(start: int, end: int) -> Column:
        return (offset >= start) & (offset < end)

    features = []
    for days in LOOKBACK_DAYS:
        in_lookback = in_window(-days * MICROS_PER_DAY, 0)
        features += [
            total(F.when(in_lookback, star_change)),
            F.count_if(in_lookback & (star_change > 0)),
        ]
    stars = F.max_by("stars", F.when(is_before_cutoff, offset))
    idle_days = -F.max(F.when(is_before_cutoff, offset)) / MICROS_PER_DAY
    features += [stars, idle_days]

    return (
        star_series(history_df)
        .withColumn(
            "offset", epoch_micros(F.col("start_date")) - epoch_micros(instant(cutoff))
        )
        .filter(offset < horizon_us)
        # Replicate each version for every cutoff back to the one whose horizon contains its start.
        .withColumn(
            "horizons_back",
            F.explode(
                F.expr(f"sequence(0, ({horizon_us - 1} - offset) DIV {horizon_us})")
            ),
        )
        .withColumn("offset", offset + F.col("horizons_back") * horizon_us)
        .groupBy("repo_id", "horizons_back")
        .agg(
            stars.alias("stars"),
            total(F.when(in_window(-horizon_us, 0), star_change)).alias("prior_gain"),
            total(F.when(in_window(0, horizon_us), star_change)).alias("actual_gain"),
            F.array(*map(F.asinh, features)).alias("features"),
        )
        .filter(F.col("stars").isNotNull())
    )


def _fit_ridge(examples_df: DataFrame) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression."""
    train_df = examples_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.asinh("actual_gain").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, F.lit(model.intercept))
