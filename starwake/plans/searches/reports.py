"""Reports that help to choose which searches to keep running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import cover, searches
from starwake.plans.stored import read_hits


def search_yield(spark: SparkSession, source: str) -> DataFrame:
    """Measure each search's yield after deduplication."""
    return searches.compute_search_yields(read_hits(spark, source))


def search_cover(
    spark: SparkSession, source: str, *, target_pct: float = 90.0
) -> DataFrame:
    """Select a small set of searches that covers `target_pct` percent of all repositories."""
    return cover.select_covering_searches(read_hits(spark, source), target_pct)


def approx_distinct_repos(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct repository counts per search, per week and in total."""
    return searches.estimate_distinct_repos(read_hits(spark, source))


def approx_search_overlap(
    spark: SparkSession, source: str, *, min_similarity: float = 0.2
) -> DataFrame:
    """Find the pairs of searches that return largely the same repositories."""
    return searches.find_similar_searches(read_hits(spark, source), min_similarity)
