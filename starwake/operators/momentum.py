"""Star growth metrics: streaks, trailing gains, spikes, milestones, trends and rank changes.

All functions treat the history as a time series of star counts ordered by start date. End dates
and current flags are ignored, so results remain valid even if those are corrupted. Versions with a
null star count are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import days_between, epoch_micros, instant, to_micros
from starwake.functions.numbers import total
from starwake.operators.ranking import with_prefix_sums
from starwake.operators.scd2 import HISTORY_LAYOUT, Layout
from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize

MILESTONES = (10, 100, 1_000, 10_000, 100_000)


def filter_known_stars(versions: DataFrame) -> DataFrame:
    """Return the versions with a non-null star count."""
    return versions.filter(F.col("stars").isNotNull())


def star_series(versions: DataFrame, layout: Layout = HISTORY_LAYOUT) -> DataFrame:
    """Add star_change, the delta from the previous version (null for a repository's first)."""
    change = F.col("stars") - F.lag("stars").over(layout.timeline())
    return filter_known_stars(versions).withColumn("star_change", change)


def get_star_changes(versions: DataFrame, layout: Layout = HISTORY_LAYOUT) -> DataFrame:
    """Return the rows of `star_series` with a non-null star_change, including zero."""
    return star_series(versions, layout).filter(F.col("star_change").isNotNull())


def latest_start(history: DataFrame) -> Column:
    """Return the table's maximum start_date as a scalar subquery."""
    return history.select(F.max("start_date")).scalar()


def compute_current_streaks(
    versions: DataFrame, layout: Layout = HISTORY_LAYOUT
) -> DataFrame:
    """Return the start, count and sum of each repository's increases since its last decrease."""
    change = F.col("star_change")
    start = F.col(layout.start)
    full_window = layout.timeline().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    increases = (
        star_series(versions, layout)
        .withColumn("last_fall", F.max(F.when(change < 0, start)).over(full_window))
        .filter(
            (change > 0) & (F.col("last_fall").isNull() | (start > F.col("last_fall")))
        )
    )
    return increases.groupBy(layout.key).agg(
        F.min(start).alias("since"),
        F.count("*").alias("steps"),
        F.sum(change).alias("gain"),
    )


def _get_timestamped_changes(history: DataFrame) -> DataFrame:
    return get_star_changes(history).withColumn(
        "_micros", epoch_micros(F.col("start_date"))
    )


def _running_sum_until(values: Column, offset: timedelta = timedelta(0)) -> Column:
    """Return the repository's running sum up to and including `offset` before the current row.

    A trailing sum is the difference of two running sums, which Spark updates in constant time per
    row; a sliding window frame would be recomputed for every row.
    """
    window = (
        Window.partitionBy("repo_id")
        .orderBy("_micros")
        .rangeBetween(Window.unboundedPreceding, -to_micros(offset))
    )
    return F.coalesce(F.sum(values).over(window), F.lit(0))


def compute_trailing_gains(history: DataFrame) -> DataFrame:
    """Compute trailing 7- and 28-day gains and week-over-week acceleration at each change."""
    running_sums = {
        f"_until_{days}": _running_sum_until(F.col("star_change"), timedelta(days=days))
        for days in (0, 7, 14, 28)
    }
    sum_now, sum_7d_ago, sum_14d_ago, sum_28d_ago = map(F.col, running_sums)
    gain_7d = sum_now - sum_7d_ago
    prior_gain_7d = sum_7d_ago - sum_14d_ago
    return (
        _get_timestamped_changes(history)
        .withColumns(running_sums)
        .select(
            "repo_id",
            "start_date",
            "stars",
            gain_7d.alias("gain_7d"),
            prior_gain_7d.alias("prior_gain_7d"),
            (sum_now - sum_28d_ago).alias("gain_28d"),
            (gain_7d - prior_gain_7d).alias("acceleration"),
        )
    )


def detect_spikes(
    history: DataFrame, min_change: int, lookback: timedelta
) -> DataFrame:
    """Return star changes whose magnitude is at least `min_change` and exceeds the baseline.

    The baseline is the sum of absolute changes over the preceding `lookback` period.
    """
    magnitude = F.abs("star_change")
    baseline = (
        _running_sum_until(magnitude)
        - magnitude
        - _running_sum_until(magnitude, lookback + timedelta(microseconds=1))
    )
    spike_type = F.when(F.col("star_change") > 0, "surge").otherwise("plunge")
    return (
        _get_timestamped_changes(history)
        .withColumns({"baseline": baseline, "kind": spike_type})
        .filter((magnitude >= min_change) & (magnitude > F.col("baseline")))
        .select(
            "repo_id", "start_date", "name", "stars", "star_change", "baseline", "kind"
        )
    )


def compute_decayed_scores(history: DataFrame, half_life: timedelta) -> DataFrame:
    """Sum each repository's star changes, weighted by exponential decay with `half_life`."""
    age_days = days_between(
        F.col("start_date"), latest_start(filter_known_stars(history))
    )
    weighted = F.col("star_change") * F.pow(
        F.lit(0.5), age_days / (half_life / timedelta(days=1))
    )
    latest = [
        F.max_by(column, "start_date").alias(column)
        for column in ("name", "topic", "stars")
    ]
    return (
        star_series(history)
        .withColumn("weighted", weighted)
        .groupBy("repo_id")
        .agg(*latest, total("weighted").alias("score"))
    )


def find_milestones_reached(
    history: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Find when each repository first reached each milestone above its initial star count."""
    preceding_rows = HISTORY_LAYOUT.timeline().rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_highs = (
        filter_known_stars(history)
        .select(
            "repo_id",
            F.col("start_date").alias("reached_at"),
            "stars",
            F.max("stars").over(preceding_rows).alias("old_record"),
            F.min("start_date").over(preceding_rows).alias("tracked_since"),
        )
        .filter(F.col("stars") > F.col("old_record"))
    )
    milestone = F.col("milestone")
    days_tracked = F.datediff(
        F.col("reached_at").cast("date"), F.col("tracked_since").cast("date")
    )
    return (
        new_highs.withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter((F.col("old_record") < milestone) & (milestone <= F.col("stars")))
        .select(
            "repo_id",
            "milestone",
            "reached_at",
            "stars",
            days_tracked.alias("days_tracked"),
        )
    )


def fit_linear_trends(history: DataFrame, min_versions: int = 3) -> DataFrame:
    """Return the slope and R-squared of a least-squares fit of stars over time per repository."""
    # Measure relative to the first version to avoid precision loss with large counts and dates.
    window = HISTORY_LAYOUT.timeline()
    points = filter_known_stars(history).select(
        "repo_id",
        days_between(F.first("start_date").over(window), F.col("start_date")).alias(
            "x"
        ),
        (F.col("stars") - F.first("stars").over(window)).alias("y"),
    )
    has_variance = F.bool_or(F.col("y") != 0)
    return (
        points.groupBy("repo_id")
        .agg(
            F.count("*").alias("versions"),
            F.regr_slope("y", "x").alias("stars_per_day"),
            F.when(has_variance, F.regr_r2("y", "x")).alias("r_squared"),
        )
        .filter(F.col("versions") >= min_versions)
    )


def compute_rank_changes(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each repository's overall star rank at `start` and `end`, and the places gained.

    Rank depends only on the star count, so the distinct counts are ranked and joined back. Their
    cardinality is low, and the many repositories with zero stars collapse into a single row.
    """

    def stars_as_of(timestamp: datetime) -> Column:
        eligible_start = F.when(
            F.col("start_date") <= instant(timestamp), F.col("start_date")
        )
        return F.max_by("stars", eligible_start)

    repos = materialize(
        filter_known_stars(history)
        .groupBy("repo_id")
        .agg(
            stars_as_of(start).alias("start_stars"), stars_as_of(end).alias("end_stars")
        )
    )
    prefixes = ("start", "end")
    star_histogram = (
        repos.unpivot([], [f"{prefix}_stars" for prefix in prefixes], "side", "stars")
        .filter(F.col("stars").isNotNull())
        .groupBy("stars")
        .agg(
            *[
                F.count_if(F.col("side") == f"{prefix}_stars").alias(prefix)
                for prefix in prefixes
            ]
        )
    )
    ranks = with_prefix_sums(
        star_histogram,
        [F.desc("stars")],
        {f"{prefix}_ahead": F.col(prefix) for prefix in prefixes},
    )
    lookup_size = ranks.count()

    ranked = repos.filter(F.col("end_stars").isNotNull())
    for prefix in prefixes:
        lookup = ranks.select(
            F.col("stars").alias(f"{prefix}_stars"),
            (F.col(f"{prefix}_ahead") + 1).alias(f"{prefix}_rank"),
        )
        ranked = lookup_join(
            ranked, lookup, f"{prefix}_stars", "repo_id", lookup_size, "left"
        )
    return ranked.select(
        "repo_id",
        "start_stars",
        "start_rank",
        "end_stars",
        "end_rank",
        (F.col("start_rank") - F.col("end_rank")).alias("places_gained"),
    )
