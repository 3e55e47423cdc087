"""Segment each repository's star series into quiet, steady and breakout periods.

A streak is a sequence of qualifying days separated by short gaps. It is evaluated on net gain, so
a small dip or a missed run does not end it. Only days with a change are processed; idle days are
never expanded into daily rows. All windows are partitioned by repository and share one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwake.functions.instants import day_of
from starwake.functions.numbers import total
from starwake.operators.momentum import latest_start, star_series, filter_known_stars


@dataclass(frozen=True)
class StreakRule:
    """Streak thresholds: minimum qualifying days, maximum days apart and minimum net star gain."""

    min_days: int
    max_gap: int
    min_gain: int


@dataclass(frozen=True)
class RegimeRules:
    """Regime thresholds. Any day with a gain qualifies for steady growth. A breakout day must gain
    at least `surge_gain` stars and `surge_factor` times the repository's typical daily gain.
    """

    steady: StreakRule = StreakRule(min_days=3, max_gap=10, min_gain=4)
    breakout: StreakRule = StreakRule(min_days=1, max_gap=3, min_gain=20)
    surge_gain: int = 5
    surge_factor: float = 4.0


DEFAULT_RULES = RegimeRules()


def build_regime_periods(
    history_df: DataFrame, rules: RegimeRules = DEFAULT_RULES
) -> DataFrame:
    """Build contiguous regime periods from each repository's first version to the table's last day.

    momentum_since is the start date of the consecutive steady and breakout periods that a period
    belongs to; it is null for quiet periods.
    """
    day, gain = F.col("day"), F.col("gain")
    daily_df = (
        star_series(history_df)
        .groupBy("repo_id", day_of("start_date").alias("day"))
        .agg(
            total("star_change").alias("gain"),
            F.max_by("stars", "start_date").alias("stars"),
        )
        .withColumn(
            "after_last",
            F.date_add(latest_start(filter_known_stars(history_df)).cast("date"), 1),
        )
    )

    # Use a geometric mean over all tracked days so the baseline is robust to spikes.
    repo_window = _window_by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_gain_sum = F.sum(F.log1p(F.greatest(gain, F.lit(0)))).over(repo_window)
    typical_gain = F.expm1(
        log_gain_sum / F.datediff("after_last", F.min(day).over(repo_window))
    )
    is_surge = (gain >= rules.surge_gain) & (gain >= typical_gain * rules.surge_factor)
    daily_df = _mark_streaks(daily_df, is_surge, rules.breakout, "breakout_until")

    # Evaluate steady streaks separately between breakouts so they cannot span one.
    in_breakout = F.col("breakout_until").isNotNull()
    daily_df = daily_df.withColumn(
        "lull", F.count_if(in_breakout).over(_window_by_day())
    )
    daily_df = _mark_streaks(
        daily_df, (gain > 0) & ~in_breakout, rules.steady, "steady_until", "lull"
    )
    return _merge_segments(_build_regime_segments(daily_df, rules.steady.max_gap))


def _window_by_day(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("repo_id", *partition_cols).orderBy("day")


def _mark_streaks(
    daily_df: DataFrame,
    is_qualifying: Column,
    rule: StreakRule,
    output_col: str,
    *partition_cols: str,
) -> DataFrame:
    """Add `output_col` with the last day of the row's streak, or null if not in a valid streak."""
    qualifying_day = F.when(F.col("good"), F.col("day"))
    preceding_window = _window_by_day(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_streak = (
        F.datediff("day", F.max(qualifying_day).over(preceding_window)) <= rule.max_gap
    )
    streak_window = Window.partitionBy("repo_id", *partition_cols, "stretch")
    last_day = F.max(qualifying_day).over(streak_window)
    stars_after = F.max_by("stars", qualifying_day).over(streak_window)
    stars_before = F.min_by(F.col("stars") - F.col("gain"), qualifying_day).over(
        streak_window
    )
    meets_rule = (stars_after - stars_before >= rule.min_gain) & (
        F.count(qualifying_day).over(streak_window) >= rule.min_days
    )
    return (
        daily_df.withColumn("good", is_qualifying)
        .withColumn(
            "opens", F.col("good") & ~F.coalesce(continues_streak, F.lit(False))
        )
        .withColumn(
            "stretch", F.count_if("opens").over(_window_by_day(*partition_cols))
        )
        .select(
            *daily_df.columns,
            F.when(meets_rule & (F.col("day") <= last_day), last_day).alias(output_col),
        )
    )


def _build_regime_segments(daily_df: DataFrame, max_gap: int) -> DataFrame:
    """Build a regime segment for each day with a change, and one for any idle days after it."""
    day = F.col("day")
    is_active = F.coalesce("breakout_until", "steady_until").isNotNull()
    daily_df = daily_df.withColumns(
        {
            "gap": F.datediff(
                F.coalesce(F.lead(day).over(_window_by_day()), "after_last"), day
            ),
            "next_active": F.lead(is_active).over(_window_by_day()),
        }
    )

    def build_segment(start: Column, is_steady: Column, gain: Column) -> Column:
        regime = F.when(F.col("breakout_until") >= start, "breakout").when(
            is_steady, "steady"
        )
        return F.struct(
            start.alias("day"),
            regime.otherwise("quiet").alias("regime"),
            gain.alias("gain"),
        )

    is_gap_bridged = is_active & F.col("next_active") & (F.col("gap") <= max_gap)
    idle_segment = F.when(
        F.col("gap") > 1,
        build_segment(F.date_add(day, 1), is_gap_bridged, F.lit(0).cast("bigint")),
    )
    segments = F.inline(
        F.array(build_segment(day, is_active, F.col("gain")), idle_segment)
    )
    return daily_df.select("repo_id", "stars", "after_last", segments).filter(
        day.isNotNull()
    )


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    regime = F.col("regime")
    periods_df = (
        segments_df.withColumn(
            "opens", ~regime.eqNullSafe(F.lag(regime).over(_window_by_day()))
        )
        .withColumn("period_no", F.count_if("opens").over(_window_by_day()).cast("int"))
        .groupBy("repo_id", "period_no", regime, "after_last")
        .agg(
            F.min("day").alias("day"),
            F.sum("gain").alias("star_gain"),
            F.max_by("stars", "day").alias("end_stars"),
        )
        .withColumns(
            {
                "next_start": F.coalesce(
                    F.lead("day").over(_window_by_day()), "after_last"
                ),
                "after_quiet": F.lag(regime, default="quiet").over(_window_by_day())
                == "quiet",
            }
        )
    )
    duration_days = F.datediff("next_start", "day")
    momentum_start = F.max(F.when(F.col("after_quiet"), F.col("day"))).over(
        _window_by_day()
    )
    return periods_df.select(
        "repo_id",
        "period_no",
        regime,
        F.col("day").alias("first_day"),
        F.date_sub("next_start", 1).alias("last_day"),
        duration_days.alias("days"),
        "star_gain",
        (F.col("star_gain") / duration_days).alias("stars_per_day"),
        "end_stars",
        F.when(regime != "quiet", momentum_start).alias("momentum_since"),
    )
