"""Reports on labels, keywords and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import classify, labels, terms
from starwake.sources.datasets import repartition_small_scan
from starwake.sources.schemas import HISTORY, REVIEWS, SNAPSHOT, STAGING
from starwake.sources.warehouse import read_table


def label_history(spark: SparkSession, source: str) -> DataFrame:
    """Label every stored version and show when repositories moved between DE, AI and OTHER."""
    return labels.build_label_intervals(
        repartition_small_scan(read_table(spark, source, HISTORY))
    )


def category_weekly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare the weekly star gains of DE, AI and OTHER, labelling each version separately."""
    return labels.weekly_growth_by_label(
        repartition_small_scan(read_table(spark, source, HISTORY))
    )


def topic_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate ingest topic and keyword label, since dashboard panels filter by either."""
    return labels.crosstab_topic_and_label(read_table(spark, source, STAGING))


def classifier_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Measure precision, recall and accuracy of the keyword labels against manual reviews."""
    verdicts = labels.verdicts(read_table(spark, source, REVIEWS))
    eval_df = classify.classification(read_table(spark, source, STAGING)).join(
        verdicts, "repo_id"
    )
    return labels.compute_precision_recall(eval_df, "topic_reclassified")


def keyword_hit_audit(spark: SparkSession, source: str) -> DataFrame:
    """List words that match short keywords, to find false positives like "rag" in "storage"."""
    return terms.count_keyword_matches(read_table(spark, source, STAGING))


def rising_terms(spark: SparkSession, source: str, *, min_repos: int = 3) -> DataFrame:
    """Rank the most frequent and distinctive terms in repositories that gained stars."""
    return terms.rank_rising_terms(read_table(spark, source, SNAPSHOT), min_repos)


def approx_frequent_terms(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent description terms of each ingest topic, over all versions."""
    return terms.find_frequent_terms(
        repartition_small_scan(read_table(spark, source, HISTORY)), min_share, tolerance
    )
