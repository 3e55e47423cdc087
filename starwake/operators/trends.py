"""Star growth from one snapshot version to the next, and the most starred repositories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.numbers import growth_columns
from starwake.operators.scd2 import SNAPSHOT_LAYOUT


def get_open_versions(snapshot: DataFrame) -> DataFrame:
    """Return the open (current) snapshot versions."""
    return snapshot.filter(SNAPSHOT_LAYOUT.is_live())


def get_closed_versions(snapshot: DataFrame) -> DataFrame:
    """Return the closed (expired) snapshot versions."""
    return snapshot.filter(~SNAPSHOT_LAYOUT.is_live())


def get_previous_versions(snapshot: DataFrame) -> DataFrame:
    """Return the star count of each repository's latest closed version as prev_stars."""
    prev_stars = F.max_by("stars", "dbt_valid_from")
    return (
        get_closed_versions(snapshot)
        .groupBy("repo_id")
        .agg(prev_stars.alias("prev_stars"))
    )


def trend_columns(start_column: str) -> list[Column | str]:
    """Return the growth mart columns, with `start_column` as last_updated. Requires prev_stars."""
    return [
        "repo_id",
        "name",
        "topic",
        F.col("stars").alias("current_stars"),
        "prev_stars",
        *growth_columns("stars", "prev_stars"),
        F.col(start_column).alias("last_updated"),
    ]


def star_trends(
    snapshot: DataFrame, keeping: Sequence[str] = (), closed: DataFrame | None = None
) -> DataFrame:
    """Compute star growth between each open version and its repository's previous version.

    Growth is per version, not per day: an unchanged repository keeps its last growth. `keeping`
    lists extra columns of the open version to return. `closed` supplies the closed versions if
    they are stored separately from `snapshot`; only the latest per repository is needed.
    """
    previous = get_previous_versions(snapshot if closed is None else closed)
    joined = get_open_versions(snapshot).join(previous, "repo_id", "left")
    return joined.select(*trend_columns("dbt_valid_from"), *keeping)


def growth_sort_order() -> list[Column | str]:
    """Return the growth mart's sort order: growth descending, nulls last, then tie-breakers."""
    return [F.desc_nulls_last("star_growth"), "repo_id", "last_updated"]


def get_most_starred(snapshot: DataFrame, k: int) -> DataFrame:
    """Return the top `k` open versions by stars. Nulls sort first, as in PostgreSQL."""
    sort_order = [F.desc_nulls_first("stars"), "repo_id", "dbt_valid_from"]
    top_repos = get_open_versions(snapshot).orderBy(*sort_order).limit(k)
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_repos.select(rank.alias("place"), "repo_id", "name", "stars")


def get_most_starred_history(snapshot: DataFrame, k: int) -> DataFrame:
    """Return all versions matching the `k` most starred repositories by name, oldest first."""
    top_names = F.broadcast(get_most_starred(snapshot, k).select("name"))
    versions = snapshot.join(top_names, "name", "left_semi")
    return versions.select("repo_id", "name", "stars", "dbt_valid_from").orderBy(
        "dbt_valid_from", "repo_id"
    )
