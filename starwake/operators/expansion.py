"""Propagate DE and AI labels to OTHER repositories through shared terms."""

from __future__ import annotations

from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.text import distinct_terms
from starwake.operators.classify import with_label
from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize, materialize_with_count, release


class LabelExpansion(NamedTuple):
    """The initial and final label of each repository, and the final set of indicator terms."""

    labels: DataFrame
    terms: DataFrame


def expand_labels(
    staged: DataFrame, min_repos: int = 5, min_share: Fraction = Fraction(2, 3)
) -> LabelExpansion:
    """Relabel OTHER repositories by majority vote of their indicator terms until convergence.

    A term indicates DE or AI if it occurs in at least `min_repos` repositories and at least
    `min_share` of them have that label. Text is tokenized once. Each iteration reads the terms of
    the repositories initially labelled OTHER and writes only those relabelled so far.
    """
    if min_share <= Fraction(1, 2):
        raise ValueError(
            "min_share must exceed one half, or a term could point both ways"
        )
    repos = materialize(
        with_label(staged).select(
            "repo_id",
            F.col("topic_reclassified").alias("label"),
            distinct_terms("name", "description").alias("terms"),
        )
    )
    vocabulary, vocabulary_size = materialize_with_count(
        _count_labels_by_term(_explode_terms(repos, counted=True)).filter(
            F.col("repos") >= min_repos
        )
    )
    other_repos = repos.filter(F.col("label") == "OTHER")
    relabelled = other_repos.withColumn("changed_in_round", F.lit(0)).limit(0)

    for iteration in count(1):
        term_counts = _count_labels_by_term(
            vocabulary.unionByName(_explode_terms(relabelled, counted=False))
        )
        indicators = _select_indicator_terms(
            term_counts.filter(F.col("repos") >= min_repos), min_share
        )
        unlabelled = other_repos.drop("label").join(relabelled, "repo_id", "left_anti")
        updates = unlabelled.join(
            _compute_majority_labels(unlabelled, indicators, vocabulary_size), "repo_id"
        )
        previous_relabelled = relabelled
        relabelled, update_count = materialize_with_count(
            relabelled.unionByName(
                updates.withColumn("changed_in_round", F.lit(iteration))
            ),
            where=F.col("changed_in_round") == iteration,
        )
        if not update_count:
            break
        release(previous_relabelled)

    labels = (
        repos.select("repo_id", F.col("label").alias("initial_label"))
        .join(relabelled, "repo_id", "left")
        .withColumn("final_label", F.coalesce("label", "initial_label"))
        .select("repo_id", "initial_label", "final_label", "changed_in_round")
    )
    return LabelExpansion(labels, indicators)


def _explode_terms(repos: DataFrame, counted: bool) -> DataFrame:
    """Return one row per repository and term.

    Pass `counted=False` for relabelled repositories, which are already included in the totals.
    """
    return repos.select(
        F.explode("terms").alias("term"),
        F.lit(int(counted)).alias("repos"),
        (F.col("label") == "DE").cast("int").alias("de_repos"),
        (F.col("label") == "AI").cast("int").alias("ai_repos"),
    )


def _count_labels_by_term(repo_terms: DataFrame) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in ("repos", "de_repos", "ai_repos")]
    return repo_terms.groupBy("term").agg(*sums)


def _select_indicator_terms(term_counts: DataFrame, min_share: Fraction) -> DataFrame:
    def meets_min_share(column: str) -> Column:
        return (
            F.col(column) * min_share.denominator
            >= F.col("repos") * min_share.numerator
        )

    label = F.when(meets_min_share("de_repos"), "DE").when(
        meets_min_share("ai_repos"), "AI"
    )
    return term_counts.withColumn("label", label).filter(F.col("label").isNotNull())


def _compute_majority_labels(
    repos: DataFrame, indicators: DataFrame, max_terms: int
) -> DataFrame:
    repo_terms = repos.select("repo_id", F.explode("terms").alias("term"))
    votes = lookup_join(
        repo_terms, indicators.select("term", "label"), "term", "repo_id", max_terms
    )
    vote_margin = F.count_if(F.col("label") == "DE") - F.count_if(
        F.col("label") == "AI"
    )
    majority = F.when(vote_margin > 0, "DE").when(vote_margin < 0, "AI")
    return (
        votes.groupBy("repo_id")
        .agg(majority.alias("label"))
        .filter(F.col("label").isNotNull())
    )
