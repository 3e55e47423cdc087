"""Model the history as a star schema: a profile dimension and a narrow star-count fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.operators.classify import with_label
from starwake.operators.scd2 import HISTORY_LAYOUT

PROFILE_COLUMNS = ("name", "description", "language", "topic")


def with_profiles(history_df: DataFrame) -> DataFrame:
    """Assign a per-repository profile number to consecutive versions with equal profile columns.

    Uses a single shuffle. Only the first row of each profile populates the `profile` struct, so
    the result is barely wider than the fact table.
    """
    version_window = HISTORY_LAYOUT.timeline()
    values = F.struct(*PROFILE_COLUMNS)
    is_profile_start = ~values.eqNullSafe(F.lag(values).over(version_window))
    marked_df = history_df.select(
        "repo_id",
        "start_date",
        "stars",
        F.when(is_profile_start, values).alias("profile"),
    )
    running_window = version_window.rowsBetween(Window.unboundedPreceding, 0)
    next_profile_start = F.expr(
        "lead(IF(profile IS NULL, NULL, start_date)) IGNORE NULLS"
    )
    return marked_df.select(
        "*",
        F.count("profile").over(running_window).cast("int").alias("profile_no"),
        next_profile_start.over(version_window).alias("valid_to"),
    )


def build_profile_dimension(profiled_df: DataFrame) -> DataFrame:
    """Return one labelled row per profile, valid from its first version until the next profile."""
    profiles_df = profiled_df.filter(F.col("profile").isNotNull()).select(
        "*", "profile.*"
    )
    return with_label(profiles_df).select(
        "repo_id",
        "profile_no",
        *PROFILE_COLUMNS,
        "topic_reclassified",
        F.col("start_date").alias("valid_from"),
        "valid_to",
    )


def build_star_facts(profiled_df: DataFrame) -> DataFrame:
    """Return one fact row per version with its star count and profile number."""
    return profiled_df.select("repo_id", "start_date", "stars", "profile_no")
