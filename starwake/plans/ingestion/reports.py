"""Reports on the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import hits, runs
from starwake.plans.stored import read_hits
from starwake.sources.datasets import repartition_small_scan
from starwake.sources.schemas import RAW
from starwake.sources.warehouse import read_table


def parse_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct parsed hits whose payload is a JSON object with an integer id."""
    return read_hits(spark, source).distinct()


def dedupe_observations(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate to one fingerprinted row per run and repository, keeping the first hit."""
    return hits.observations_with_hit_counts(read_hits(spark, source))


def run_change_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the new, changed, unchanged and missing repositories in each run."""
    return runs.summarize_changes(hits.extract_observations(read_hits(spark, source)))


def payload_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each run's payload fields and how often they are null, to detect schema drift."""
    return runs.profile_payload_fields(
        repartition_small_scan(read_table(spark, source, RAW))
    )


def owner_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank owners by the stars their repositories gained. Only the raw layer has owner data."""
    return runs.rank_owners_by_gain(
        repartition_small_scan(read_table(spark, source, RAW))
    )
