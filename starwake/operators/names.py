"""Handle repository renames and the name collisions caused by forks and name reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.numbers import total
from starwake.operators.components import connected_components
from starwake.operators.scd2 import HISTORY_LAYOUT, get_current_versions
from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize, materialize_with_count


def count_name_collisions(open_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Measure per-name fan-out and false matches of a join on name, without running the join."""
    combined = open_rows.select(
        "name", "repo_id", "stars", F.lit(1).alias("opened")
    ).unionByName(
        staged.select("name", "repo_id", F.lit(1).alias("staged")),
        allowMissingColumns=True,
    )
    name_stats = (
        combined.groupBy("name", "repo_id")
        .agg(*[total(column).alias(column) for column in ("opened", "staged", "stars")])
        .groupBy("name")
        .agg(
            F.sum("opened").alias("trend_rows"),
            F.sum("staged").alias("staged_repos"),
            F.sum(F.col("opened") * F.col("staged")).alias("own_rows"),
            F.sum("stars").alias("stars"),
        )
    )
    joined_row_count = F.col("trend_rows") * F.col("staged_repos")
    return name_stats.filter(joined_row_count > F.col("own_rows")).select(
        "name",
        "trend_rows",
        "staged_repos",
        joined_row_count.alias("board_rows"),
        (joined_row_count - F.col("own_rows")).alias("foreign_rows"),
        ((F.col("staged_repos") - 1) * F.col("stars")).alias("extra_stars"),
    )


def find_pending_renames(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Find repositories whose staged name is newer than and different from the stored name."""
    stored = get_current_versions(history, HISTORY_LAYOUT).select(
        "repo_id",
        F.col("name").alias("stored_name"),
        F.col("start_date").alias("stored_since"),
        F.col("fingerprint").alias("stored_fingerprint"),
    )
    is_renamed = ~F.col("name").eqNullSafe(F.col("stored_name"))
    return (
        staged.join(stored, "repo_id")
        .filter(is_renamed & (F.col("loaded_at") > F.col("stored_since")))
        .select(
            "repo_id",
            "stored_name",
            F.col("name").alias("staged_name"),
            "stored_since",
            (F.col("fingerprint") == F.col("stored_fingerprint")).alias(
                "stays_outdated"
            ),
        )
    )


def with_staged_names(current: DataFrame, ts_col: str, staged: DataFrame) -> DataFrame:
    """Update current versions with the staged name if it is non-empty and loaded after `ts_col`."""
    non_empty = staged.filter(F.col("name") != "")
    updates = non_empty.select("repo_id", "name", "loaded_at").toDF(
        "repo_id", "new_name", "named_at"
    )
    name = F.when(F.col("named_at") > F.col(ts_col), F.col("new_name")).otherwise(
        F.col("name")
    )
    return (
        current.join(updates, "repo_id", "left")
        .withColumn("name", name)
        .select(*current.columns)
    )


def build_lineage_groups(repo_names: DataFrame) -> DataFrame:
    """Group repositories transitively connected by shared names, given (repo_id, name) rows.

    Each repository is linked only to the lowest repo_id with the same name, so the edge count per
    name is linear rather than quadratic in the number of repositories.
    """
    distinct_pairs = materialize(repo_names.select("repo_id", "name").distinct())
    shared_names, name_count = materialize_with_count(
        distinct_pairs.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("repo_id").alias("hub"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    edges = lookup_join(distinct_pairs, shared_names, "name", "repo_id", name_count)
    members, member_count = connected_components(
        edges.select("repo_id", "hub").toDF("a", "b")
    )

    groups = members.groupBy("component").agg(
        F.min("vertex").alias("group_id"), F.count("*").alias("group_size")
    )
    connected_repos = lookup_join(members, groups, "component", "vertex", member_count)
    singleton_groups = distinct_pairs.select(
        "repo_id", F.col("repo_id").alias("group_id"), F.lit(1).alias("group_size")
    )
    return (
        singleton_groups.union(
            connected_repos.select("vertex", "group_id", "group_size")
        )
        .groupBy("repo_id")
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )
