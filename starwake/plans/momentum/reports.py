"""Reports on star growth. A change is the star count delta between consecutive versions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import momentum, periods, regimes
from starwake.operators.scd2 import SNAPSHOT_LAYOUT
from starwake.sources.schemas import HISTORY, SNAPSHOT
from starwake.sources.warehouse import read_table


def momentum_onset(spark: SparkSession, source: str) -> DataFrame:
    """Find repositories on a growth streak since their last decline, and when the streak began."""
    return momentum.compute_current_streaks(
        read_table(spark, source, SNAPSHOT), SNAPSHOT_LAYOUT
    )


def growth_regimes(spark: SparkSession, source: str) -> DataFrame:
    """Segment each star series into quiet, steady and breakout periods, tolerating small dips."""
    return regimes.build_regime_periods(read_table(spark, source, HISTORY))


def rolling_momentum(spark: SparkSession, source: str) -> DataFrame:
    """Compute trailing star gains and their acceleration at every change."""
    return momentum.compute_trailing_gains(read_table(spark, source, HISTORY))


def decayed_momentum_score(
    spark: SparkSession, source: str, *, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Score repositories by exponentially decayed star gains, so inactive ones drop in rank."""
    return momentum.compute_decayed_scores(
        read_table(spark, source, HISTORY), half_life
    )


def star_spikes(
    spark: SparkSession,
    source: str,
    *,
    min_change: int = 20,
    lookback: timedelta = timedelta(days=14),
) -> DataFrame:
    """Flag star gains and losses that are outliers relative to a repository's recent changes."""
    return momentum.detect_spikes(
        read_table(spark, source, HISTORY), min_change, lookback
    )


def star_rank_movement(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = datetime(2024, 4, 1),
    end: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Compute each repository's change in star rank between `start` and `end`."""
    return momentum.compute_rank_changes(read_table(spark, source, HISTORY), start, end)


def star_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Find when each repository first reached each power of ten from 10 to 100,000 stars."""
    return momentum.find_milestones_reached(read_table(spark, source, HISTORY))


def star_trend_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear trend to each repository's stars, to distinguish steady growth from jumps."""
    return momentum.fit_linear_trends(read_table(spark, source, HISTORY))


def daily_star_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute gap-filled day-over-day growth, with one row per repository and calendar day."""
    return periods.build_daily_series(read_table(spark, source, HISTORY))


def topic_daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute end-of-day totals of tracked repositories and stars per ingest topic."""
    return periods.compute_daily_topic_totals(read_table(spark, source, HISTORY))


def language_share_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute each language's monthly share of the tracked repositories."""
    return periods.compute_monthly_language_shares(read_table(spark, source, HISTORY))


def weekly_top_growers(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Return the top `k` repositories by star gain for each week and ingest topic."""
    return periods.get_weekly_top_gainers(read_table(spark, source, HISTORY), k)


def cohort_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare how repositories grow in the weeks after they are first tracked."""
    return periods.compute_cohort_gains(read_table(spark, source, HISTORY))


def approx_growth_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of percentage growth, since very small repositories skew the mean."""
    return periods.estimate_growth_quantiles(read_table(spark, source, HISTORY))
