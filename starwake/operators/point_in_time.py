"""Point-in-time repository lookups and attribute changes between versions.

Validity intervals are half-open: [start, end). If bad data leaves overlapping versions, the one
with the latest start takes precedence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.functions.numbers import growth_columns
from starwake.operators.ranking import with_global_row_number
from starwake.operators.reduce import get_last_per_key
from starwake.operators.scd2 import HISTORY_LAYOUT
from starwake.operators.skew import SALT_COLUMN, salt_hot_keys

ATTRIBUTES = ("name", "description", "language", "stars", "topic")


def _ends_after(end: Column, timestamp: Column) -> Column:
    return end.isNull() | (end > timestamp)


def _is_valid_at(as_of: datetime) -> Column:
    has_started = F.col("dbt_valid_from") <= instant(as_of)
    return has_started & _ends_after(F.col("dbt_valid_to"), instant(as_of))


def get_state_as_of(snapshot_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each repository's version valid at `as_of`, omitting repositories without one."""
    valid_df = snapshot_df.filter(_is_valid_at(as_of))
    columns = ["repo_id", *ATTRIBUTES, "dbt_valid_from", "dbt_valid_to"]
    return get_last_per_key(valid_df.select(*columns), ["repo_id"], "dbt_valid_from")


def join_lookups_as_of(lookups_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Join each lookup to the repository version that was valid at its as_of timestamp.

    A range join would compare every lookup with every version of its repository. Instead, both are
    unioned and sorted by time, and a window matches each lookup to the latest preceding valid
    version. Hot keys are salted, with the repository's versions replicated for each salt.
    """
    version_cols = [*ATTRIBUTES, "dbt_valid_from"]
    versions_df = snapshot_df.select(
        "repo_id",
        F.col("dbt_valid_from").alias("as_of"),
        F.struct(*version_cols, "dbt_valid_to").alias("version"),
    )
    salted_lookups_df, versions_df = salt_hot_keys(
        lookups_df, versions_df, "repo_id", "lookup_id"
    )
    events_df = versions_df.unionByName(salted_lookups_df, allowMissingColumns=True)

    version = F.col("version")
    event_window = Window.partitionBy("repo_id", SALT_COLUMN).orderBy(
        "as_of", F.asc_nulls_first("lookup_id")
    )
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    # A version that overlaps the next one can match again after that one ends, so its interval
    # is carried forward as a candidate. A valid history has no overlaps.
    next_start = F.expr("lead(version.dbt_valid_from) IGNORE NULLS").over(event_window)
    overlaps = next_start.isNotNull() & _ends_after(version["dbt_valid_to"], next_start)
    interval = F.when(
        version.isNotNull(), F.struct("as_of", version["dbt_valid_to"].alias("end"))
    )
    candidates = F.array_append(
        F.collect_list(F.when(F.col("overlaps"), interval)).over(running_window),
        F.last(interval, ignorenulls=True).over(running_window),
    )
    valid_intervals = F.filter(
        "candidates", lambda x: _ends_after(x["end"], F.col("as_of"))
    )
    start = F.coalesce(
        version["dbt_valid_from"], F.try_element_at(valid_intervals, F.lit(-1))["as_of"]
    )
    match_window = Window.partitionBy("repo_id", SALT_COLUMN, "start")
    joined_df = (
        events_df.withColumn("overlaps", overlaps)
        .withColumn("candidates", candidates)
        .withColumn("start", start)
        .withColumn("answer", F.first(version, ignorenulls=True).over(match_window))
        .filter(version.isNull())
    )
    return joined_df.select(
        *lookups_df.columns,
        F.col("answer").isNotNull().alias("found"),
        *[F.col("answer")[column].alias(column) for column in version_cols],
    )


def rank_growth_between(
    snapshot_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank the repositories that exist at `end` by the stars they gained since `start`."""

    def get_value_at(as_of: datetime, column: str) -> Column:
        return F.max_by(column, F.when(_is_valid_at(as_of), F.col("dbt_valid_from")))

    start_end_df = (
        snapshot_df.filter(_is_valid_at(start) | _is_valid_at(end))
        .groupBy("repo_id")
        .agg(
            get_value_at(end, "name").alias("name"),
            get_value_at(end, "topic").alias("topic"),
            get_value_at(start, "stars").alias("start_stars"),
            get_value_at(end, "stars").alias("end_stars"),
            F.bool_or(_is_valid_at(end)).alias("exists_at_end"),
        )
        .filter("exists_at_end")
        .drop("exists_at_end")
    )
    growth_df = start_end_df.select("*", *growth_columns("end_stars", "start_stars"))
    return with_global_row_number(
        growth_df, [F.desc_nulls_last("star_growth"), "repo_id"]
    )


def get_attribute_changes(history_df: DataFrame) -> DataFrame:
    """Return one row per version and attribute that changed from the previous version."""
    values = F.struct(*[F.col(name).cast("string").alias(name) for name in ATTRIBUTES])
    transitions_df = history_df.select(
        "repo_id",
        F.col("start_date").alias("changed_at"),
        F.lag(values).over(HISTORY_LAYOUT.timeline()).alias("old"),
        *ATTRIBUTES,
    ).filter(F.col("old").isNotNull())
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("old")[name].alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in ATTRIBUTES
    ]
    unpivoted_df = transitions_df.select(
        "repo_id", "changed_at", F.inline(F.array(*comparisons))
    )
    return unpivoted_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
