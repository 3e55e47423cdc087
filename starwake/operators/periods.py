"""Daily, weekly and monthly time series built from change-only SCD2 history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import day_of, month_of, week_start
from starwake.functions.numbers import growth_columns, percent, total
from starwake.operators.momentum import (
    latest_start,
    get_star_changes,
    star_series,
    filter_known_stars,
)
from starwake.operators.ranking import get_top_k_per_group
from starwake.operators.scd2 import HISTORY_LAYOUT
from starwake.operators.skew import get_shuffle_partitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class CalendarUnit:
    """Date arithmetic for a calendar unit: truncate a timestamp, add periods and diff periods."""

    period_of: Callable[[str], Column]
    add: Callable[[Column, Column], Column]
    steps: Callable[[Column, Column], Column]


DAY = CalendarUnit(day_of, F.date_add, F.datediff)
MONTH = CalendarUnit(
    month_of,
    F.add_months,
    lambda end, start: (F.year(end) - F.year(start)) * 12
    + F.month(end)
    - F.month(start),
)


def _explode_offsets(count: Column) -> Column:
    """Generate one row per offset from 0 to count - 1."""
    return F.explode(F.sequence(F.lit(0), count - 1))


def build_daily_series(history_df: DataFrame) -> DataFrame:
    """Return each repository's daily stars and day-over-day growth since it was first seen."""
    version_window = HISTORY_LAYOUT.timeline()
    day = day_of("start_date")
    end_exclusive = F.date_add(latest_start(history_df).cast("date"), 1)
    intervals_df = (
        history_df.select("repo_id", "start_date", "stars")
        # An explicit partition count stops AQE from coalescing small inputs before the explode.
        .repartition(get_shuffle_partitions(history_df.sparkSession), "repo_id")
        .withColumn("next_day", F.lead(day).over(version_window))
        .filter(~day.eqNullSafe(F.col("next_day")))
        .withColumn("stars_before", F.lag("stars").over(version_window))
        .select(
            "repo_id",
            day.alias("first_day"),
            F.datediff(F.coalesce("next_day", end_exclusive), day).alias("days"),
            "stars",
            *growth_columns("stars", "stars_before"),
        )
    )
    # Compute growth once per version; the forward-filled days after it have zero growth.
    is_filled = F.col("offset") > 0
    stars = F.col("stars")
    return intervals_df.withColumn("offset", _explode_offsets(F.col("days"))).select(
        "repo_id",
        F.date_add("first_day", "offset").alias("report_date"),
        stars,
        F.when(is_filled, stars - stars)
        .otherwise(F.col("star_growth"))
        .alias("star_growth"),
        F.when(is_filled, F.when(stars != 0, 0.0))
        .otherwise(F.col("growth_pct"))
        .alias("growth_pct"),
    )


def compute_period_end_totals(
    history_df: DataFrame, group_col: str, unit: CalendarUnit
) -> DataFrame:
    """Return period-end repository and star totals for each non-empty group.

    Each version emits a positive delta in the period it starts and a negative one in the period it
    is superseded. Running sums of the deltas give the totals without a row per repository and
    period. Also returns repos_change (vs. the previous period) and new_repos (first seen in this one).
    """
    version_window = HISTORY_LAYOUT.timeline()
    start_period = unit.period_of("start_date")
    intervals_df = history_df.select(
        group_col,
        F.coalesce("stars", F.lit(0)).alias("stars"),
        start_period.alias("opens"),
        F.lead(start_period).over(version_window).alias("closes"),
        (start_period == F.first(start_period).over(version_window)).alias("is_new"),
    ).filter(~F.col("opens").eqNullSafe(F.col("closes")))

    def build_delta(period_col: str, sign: int) -> Column:
        return F.struct(F.col(period_col).alias("period"), F.lit(sign).alias("sign"))

    deltas_df = (
        intervals_df.select(
            "*", F.inline(F.array(build_delta("opens", 1), build_delta("closes", -1)))
        )
        .filter(F.col("period").isNotNull())
        .groupBy(group_col, "period")
        .agg(
            F.sum("sign").alias("repos_change"),
            F.sum(F.col("sign") * F.col("stars")).alias("stars_change"),
            F.count_if(F.col("is_new") & (F.col("sign") > 0)).alias("new_repos"),
        )
    )

    period_window = Window.partitionBy(group_col).orderBy("period")
    end_exclusive = unit.add(history_df.select(F.max(start_period)).scalar(), F.lit(1))
    totals_df = deltas_df.withColumns(
        {
            "repos": F.sum("repos_change").over(period_window),
            "total_stars": F.sum("stars_change").over(period_window),
            "until": F.coalesce(F.lead("period").over(period_window), end_exclusive),
        }
    ).filter(F.col("repos") > 0)
    period, offset = F.col("period"), F.col("offset")
    return totals_df.withColumn(
        "offset", _explode_offsets(unit.steps(F.col("until"), period))
    ).select(
        unit.add(period, offset).alias("period"),
        group_col,
        "repos",
        "total_stars",
        *[
            F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("new_repos", "repos_change")
        ],
    )


def compute_daily_topic_totals(history_df: DataFrame) -> DataFrame:
    """Return end-of-day counts of repositories, stars and new repositories per ingest topic."""
    totals_df = compute_period_end_totals(history_df, "topic", DAY)
    return totals_df.withColumnRenamed("period", "report_date").drop("repos_change")


def compute_monthly_language_shares(history_df: DataFrame) -> DataFrame:
    """Return each language's month-end repository count, share and month-over-month change."""
    totals_df = compute_period_end_totals(history_df, "language", MONTH).filter(
        F.col("language").isNotNull()
    )
    first_month = history_df.select(F.min(month_of("start_date"))).scalar()
    share = percent(F.col("repos"), F.sum("repos").over(Window.partitionBy("period")))
    return totals_df.select(
        F.col("period").alias("month_start"),
        "language",
        "repos",
        share.alias("share_pct"),
        F.when(F.col("period") > first_month, F.col("repos_change")).alias(
            "repos_change"
        ),
    )


def get_weekly_top_gainers(history_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` repositories by star gain for each week and ingest topic."""
    gains_df = (
        get_star_changes(history_df)
        .groupBy("repo_id", week_start("start_date").alias("week_start"))
        .agg(
            F.max_by("topic", "start_date").alias("topic"),
            F.max_by("name", "start_date").alias("name"),
            F.sum("star_change").alias("star_gain"),
            F.max_by("stars", "start_date").alias("end_stars"),
        )
        .filter(F.col("star_gain") > 0)
    )
    top_gainers_df = get_top_k_per_group(
        gains_df, ["week_start", "topic"], [F.desc("star_gain"), "repo_id"], k
    )
    return top_gainers_df.select(
        "week_start", "topic", "place", "repo_id", "name", "star_gain", "end_stars"
    )


def compute_cohort_gains(history_df: DataFrame) -> DataFrame:
    """Return weekly star gains per cohort (first tracked week), including weeks with no changes."""
    week = week_start("start_date")
    active_weeks_df = (
        star_series(history_df)
        .withColumn("cohort_week", F.first(week).over(HISTORY_LAYOUT.timeline()))
        .groupBy("repo_id", "cohort_week", week.alias("week"))
        .agg(total("star_change").alias("gain"))
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("active_repos"),
            F.count_if(F.col("gain") > 0).alias("growing_repos"),
            F.sum("gain").alias("week_gain"),
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    end_exclusive = F.date_add(
        filter_known_stars(history_df).select(F.max(week)).scalar(), 7
    )

    def get_age_weeks(week_start_date: Column) -> Column:
        return (F.datediff(week_start_date, "cohort_week") / 7).cast("int")

    # Every member has a version in the first week, so that week's count is the cohort size.
    intervals_df = active_weeks_df.withColumns(
        {
            "repos": F.first("active_repos").over(cohort_window),
            "cumulative_gain": F.sum("week_gain").over(cohort_window),
            "age": get_age_weeks(F.col("week")),
            "next_age": get_age_weeks(
                F.coalesce(F.lead("week").over(cohort_window), end_exclusive)
            ),
        }
    )
    offset = F.col("offset")
    return intervals_df.withColumn(
        "offset", _explode_offsets(F.col("next_age") - F.col("age"))
    ).select(
        "cohort_week",
        (F.col("age") + offset).alias("age_weeks"),
        "repos",
        *[
            F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("growing_repos", "week_gain")
        ],
        "cumulative_gain",
    )


def estimate_growth_quantiles(history_df: DataFrame) -> DataFrame:
    """Estimate quantiles of percentage star changes per month and topic with mergeable sketches."""
    previous_stars = F.col("stars") - F.col("star_change")
    estimates = F.percentile_approx(
        percent(F.col("star_change"), previous_stars),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    quantiles_df = (
        get_star_changes(history_df)
        .filter(previous_stars > 0)
        .groupBy(month_of("start_date").alias("month_start"), "topic")
        .agg(F.count("*").alias("changes"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return quantiles_df.withColumns(quantile_cols).drop("estimates")
