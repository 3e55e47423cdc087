"""Jobs that evaluate candidate keyword rules without modifying the current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import hits, rules
from starwake.operators.expansion import expand_labels
from starwake.sources.datasets import repartition_small_scan
from starwake.sources.schemas import KEYWORD_RULES, RAW, STAGING
from starwake.sources.warehouse import Warehouse, TableWrite


def reclassify_from_raw(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reclassify each repository's latest hit using keyword_rules and report label changes."""
    warehouse = Warehouse(spark, target, source)
    repos = hits.get_latest_observations(
        hits.valid_hits(repartition_small_scan(warehouse.input(RAW)))
    )
    relabelled = rules.relabel(repos, warehouse.input(KEYWORD_RULES))
    return warehouse.replace("revised_labels", relabelled)


def keyword_expansion(
    spark: SparkSession, source: str, target: str | None = None, *, min_repos: int = 5
) -> DataFrame:
    """Learn terms associated with each label and relabel the OTHER repositories that use them.

    The final set of associated terms is written to expansion_terms, as candidates for the
    keyword lists.
    """
    warehouse = Warehouse(spark, target, source)
    expansion = expand_labels(warehouse.input(STAGING), min_repos)
    warehouse.commit(
        TableWrite("expanded_labels", expansion.labels),
        TableWrite("expansion_terms", expansion.terms),
    )
    return warehouse.table("expanded_labels")
