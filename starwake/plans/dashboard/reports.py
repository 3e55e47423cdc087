"""Reports for individual dashboard panels. The category filters are ALL, DE, AI and OTHER."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.instants import format_to_minute
from starwake.operators import board, languages, trends
from starwake.plans.models.marts import Models, load_current_models
from starwake.plans.stored import read_versions
from starwake.sources.schemas import HISTORY, SNAPSHOT
from starwake.sources.warehouse import Warehouse, read_table

PANEL_ROWS = 10


def load_serving(spark: SparkSession, source: str) -> Models:
    """Load the trend and label models used by the panels."""
    return load_current_models(Warehouse(spark, source))


def attach_labels(spark: SparkSession, source: str, *, on: str = "name") -> DataFrame:
    """Build the dashboard rows by joining trends to labels and scores, on name by default.

    Duplicate names fan out the join. Use `on="repo_id"` to give each repository only its own label.
    """
    return board.board_rows(*load_serving(spark, source), on)


def filter_category(
    spark: SparkSession, source: str, *, category: str = "DE"
) -> DataFrame:
    """Return the dashboard rows that match a category filter."""
    return board.filter_by_category(attach_labels(spark, source), category)


def ranked_table(spark: SparkSession, source: str) -> DataFrame:
    """Rank all dashboard rows by star growth for each category filter."""
    return board.rank_by_star_growth(*load_serving(spark, source))


def top_growth_pct(
    spark: SparkSession, source: str, *, k: int = PANEL_ROWS
) -> DataFrame:
    """Return the top `k` repositories by percentage growth for each category filter."""
    return board.fastest_growers(*load_serving(spark, source), k)


def kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, total stars and mean growth for each category filter."""
    totals = board.summarise_by_filter(*load_serving(spark, source))
    return totals.select("category_filter", "repos", "total_stars", "avg_growth_pct")


def top_mover(spark: SparkSession, source: str) -> DataFrame:
    """Return the repository with the largest star gain for each non-empty category filter."""
    return board.top_movers(board.summarise_by_filter(*load_serving(spark, source)))


def dashboard_captions(spark: SparkSession, source: str) -> DataFrame:
    """Return the header metrics for each category filter, formatted for display."""
    return board.format_captions(
        board.summarise_by_filter(*load_serving(spark, source))
    )


def freshness(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest start timestamp among the open snapshot versions."""
    last_updated = F.max("dbt_valid_from")
    return read_versions(spark, source, SNAPSHOT).live.agg(
        last_updated.alias("last_updated"),
        format_to_minute(last_updated).alias("data_last_updated"),
    )


def topic_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the repository count, mean growth and total stars for each dashboard label."""
    return board.category_summary(
        board.summarise_by_filter(*load_serving(spark, source))
    )


def category_split(spark: SparkSession, source: str) -> DataFrame:
    """Return each label's share of the labelled repositories on the dashboard."""
    return board.category_shares(
        board.summarise_by_filter(*load_serving(spark, source))
    )


def language_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the current repositories by language and ingest topic."""
    return languages.count_current_by_language(
        read_versions(spark, source, HISTORY).live
    )


def top_languages(
    spark: SparkSession, source: str, *, k: int = PANEL_ROWS
) -> DataFrame:
    """Return the most used languages, overall and for each ingest topic."""
    return languages.get_top_languages(read_versions(spark, source, HISTORY).live, k)


def top_by_stars(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Return the top `k` open versions by stars."""
    return trends.get_most_starred(read_versions(spark, source, SNAPSHOT).live, k)


def top_history(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Return star counts over time for the most starred repository names, oldest first."""
    return trends.get_most_starred_history(read_table(spark, source, SNAPSHOT), k)
