"""Score repositories by keyword rules that are kept in a table rather than in code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.text import search_text
from starwake.operators.classify import label, with_label

_SCORE_CATEGORIES = {"de_score": "DE", "ai_score": "AI"}


def relabel(repos: DataFrame, rules: DataFrame) -> DataFrame:
    """Label one row per repository under `rules`, beside the label that it has now."""
    current = with_label(repos).select(
        "repo_id", "name", "description", F.col("topic_reclassified").alias("old_label")
    )
    return with_rule_scores(current, rules).select(
        "repo_id",
        "name",
        *_SCORE_CATEGORIES,
        label().alias("new_label"),
        "old_label",
        (label() != F.col("old_label")).alias("changed"),
    )


def with_rule_scores(repos: DataFrame, rules: DataFrame) -> DataFrame:
    """Add de_score and ai_score: the weights of the rules that have a term in the text.

    The rules, which do not grow with the data, reach every task as one array. So nothing is
    shuffled, and each term costs one search through the text.
    """
    terms = F.transform(
        F.filter("terms", lambda term: term != ""), lambda term: F.lower(term)
    )
    rule = F.struct("category", "weight", F.array_distinct(terms).alias("terms"))

    def matches(rule: Column) -> Column:
        return F.exists(rule["terms"], lambda term: F.col("_text").contains(term))

    def score(category: str) -> Column:
        own = F.filter("_matched", lambda rule: rule["category"] == category)
        return F.aggregate(
            own, F.lit(0).cast("bigint"), lambda so_far, rule: so_far + rule["weight"]
        )

    # Behind generators, the text and the matches are computed once and not for each of their uses.
    searched = repos.withColumn("_text", F.explode_outer(F.array(search_text())))
    with_rules = searched.withColumn(
        "_rules", rules.select(F.collect_list(rule)).scalar()
    )
    matched = with_rules.withColumn(
        "_matched", F.explode_outer(F.array(F.filter("_rules", matches)))
    )
    return matched.select(
        *repos.columns,
        *(score(of).alias(name) for name, of in _SCORE_CATEGORIES.items()),
    )
