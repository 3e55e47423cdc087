"""Language usage and migration metrics for tracked repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.numbers import total
from starwake.operators.board import ALL_CATEGORIES
from starwake.operators.classify import LABELS
from starwake.operators.ranking import get_top_k_per_group
from starwake.operators.scd2 import HISTORY_LAYOUT


def count_current_by_language(history: DataFrame) -> DataFrame:
    """Count current rows by language and ingest topic, excluding null languages."""
    current = history.filter(F.col("is_current") & F.col("language").isNotNull())
    return current.groupBy("language", "topic").agg(F.count("*").alias("repo_count"))


def get_top_languages(history: DataFrame, k: int) -> DataFrame:
    """Return the `k` most used languages per category filter, matched here on the ingest topic."""
    topic_category = F.when(F.col("topic").isin(*LABELS), F.col("topic"))
    categories = F.explode(
        F.array_compact(F.array(F.lit(ALL_CATEGORIES), topic_category))
    )
    counts = (
        count_current_by_language(history)
        .withColumn("category_filter", categories)
        .groupBy("category_filter", "language")
        .agg(F.sum("repo_count").alias("repo_count"))
    )
    top_k = get_top_k_per_group(
        counts, ["category_filter"], [F.desc("repo_count"), "language"], k
    )
    return top_k.select("category_filter", "place", "language", "repo_count")


def count_language_migrations(history: DataFrame) -> DataFrame:
    """Count migrations by source and target language, skipping versions with a null language."""
    migrations = (
        history.filter(F.col("language").isNotNull())
        .select(
            "repo_id",
            "stars",
            F.lag("language").over(HISTORY_LAYOUT.timeline()).alias("from_language"),
            F.col("language").alias("to_language"),
        )
        .filter(F.col("from_language") != F.col("to_language"))
    )
    pair_cols = ["from_language", "to_language"]
    pair_counts = migrations.groupBy(*pair_cols).agg(
        F.count("*").alias("moves"),
        F.count_distinct("repo_id").alias("repos"),
        total("stars").alias("stars_moved"),
    )
    two_way_total = F.sum("moves").over(
        Window.partitionBy(F.least(*pair_cols), F.greatest(*pair_cols))
    )
    return pair_counts.withColumn(
        "net_moves", F.col("moves") - (two_way_total - F.col("moves"))
    )
