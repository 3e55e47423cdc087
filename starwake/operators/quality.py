"""Data quality checks for the stored tables, returning one row per finding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.fingerprint import fingerprint
from starwake.functions.numbers import total
from starwake.operators.classify import LABELS
from starwake.operators.scd2 import HISTORY_LAYOUT, SNAPSHOT_LAYOUT, Layout
from starwake.sources.schemas import TRACKED_COLUMNS


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array with the name of each failed check, and null for the others."""
    return F.array(*[F.when(has_failed, name) for name, has_failed in checks.items()])


def find_invalid_values(
    df: DataFrame, table_name: str, timestamp_col: str
) -> DataFrame:
    """Find values in staged or stored rows that would distort change detection or reports."""
    checks = {
        "missing_name": F.coalesce("name", F.lit("")) == "",
        "missing_stars": F.col("stars").isNull(),
        "negative_stars": F.col("stars") < 0,
        "unknown_topic": F.col("topic").isNull() | ~F.col("topic").isin(*LABELS),
        "wrong_fingerprint": ~F.col("fingerprint").eqNullSafe(fingerprint()),
    }
    return df.select(
        F.lit(table_name).alias("source_table"),
        "repo_id",
        F.col(timestamp_col).alias("row_ts"),
        F.explode(_failed_check_names(checks)).alias("problem"),
    ).filter(F.col("problem").isNotNull())


def find_scd2_violations(history_df: DataFrame) -> DataFrame:
    """Find versions that violate an SCD2 invariant."""
    version_window = HISTORY_LAYOUT.timeline()
    state = F.struct(*TRACKED_COLUMNS)
    versions_df = history_df.withColumns(
        {
            "next_start": F.lead("start_date").over(version_window),
            "repeated": state.eqNullSafe(F.lag(state).over(version_window)),
        }
    )
    end = F.col("end_date")
    next_start = F.col("next_start")
    checks = {
        "gap": end < next_start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "empty_interval": end <= F.col("start_date"),
        "not_open": next_start.isNull() & end.isNotNull(),
        "flag_mismatch": F.col("is_current") != end.isNull(),
        "redundant": F.col("repeated"),
    }
    results_df = versions_df.select(
        "repo_id", "start_date", F.explode(_failed_check_names(checks)).alias("fault")
    )
    return results_df.filter(F.col("fault").isNotNull())


def reconcile(history_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Compare each repository's current state and versions between history and snapshot."""

    def normalize_source(
        name: str, versions_df: DataFrame, layout: Layout, history_start_col: str
    ) -> DataFrame:
        version = F.struct(
            F.col(layout.start).alias("start"),
            F.struct(*TRACKED_COLUMNS).alias("state"),
        )
        return versions_df.select(
            "repo_id",
            F.col(history_start_col).alias("history_start"),
            F.lit(1).alias(f"{name}_versions"),
            F.when(layout.is_live(), version).alias(name),
        )

    combined_df = normalize_source(
        "history", history_df, HISTORY_LAYOUT, "start_date"
    ).unionByName(
        normalize_source("snapshot", snapshot_df, SNAPSHOT_LAYOUT, "loaded_at"),
        allowMissingColumns=True,
    )
    agg_exprs = [
        *[
            total(name).alias(name)
            for name in ("history_versions", "snapshot_versions")
        ],
        *[F.max(name).alias(name) for name in ("history", "snapshot")],
    ]
    # Repartition by repository so both aggregations share one shuffle.
    repos_df = (
        combined_df.repartition("repo_id")
        .groupBy("repo_id", "history_start")
        .agg(*agg_exprs)
        .groupBy("repo_id")
        .agg(
            F.count_if(F.col("snapshot_versions") == 0).alias("missed_versions"),
            *agg_exprs,
        )
    )
    in_history = F.col("history").isNotNull()
    in_snapshot = F.col("snapshot").isNotNull()
    status = (
        F.when(~in_history & ~in_snapshot, "neither")
        .when(~in_snapshot, "history_only")
        .when(~in_history, "snapshot_only")
        .when(F.col("history.state").eqNullSafe(F.col("snapshot.state")), "equal")
        .otherwise("differs")
    )
    return repos_df.withColumn("status", status).select(
        "repo_id", "status", "history_versions", "snapshot_versions", "missed_versions"
    )
