"""Frequent terms, rising terms and keyword matches in repository names and descriptions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.text import contains_any, distinct_terms, search_text
from starwake.operators.ranking import with_global_row_number
from starwake.operators.trends import star_trends

# Classifier keywords that are short enough to match as substrings of unrelated words.
SHORT_KEYWORDS = tuple(
    "dbt etl elt dag llm gpt rag spark llama agent codex webui mlops".split()
)
# Maximum number of items that Spark's frequent-items sketch can track.
_MAX_SKETCH_ITEMS = 1_000_000


def count_keyword_matches(
    staged: DataFrame, keywords: Sequence[str] = SHORT_KEYWORDS
) -> DataFrame:
    """For each keyword, count the repositories per word that contains it."""
    keywords = list(keywords)
    word, keyword = F.col("word"), F.col("keyword")
    return (
        # Filter by substring first: it is much cheaper than tokenizing and removes most rows.
        staged.withColumn("text", F.explode(F.array(search_text())))
        .filter(contains_any(F.col("text"), keywords))
        .select(distinct_terms("name", "description").alias("words"))
        .withColumn("whole_keywords", F.array_intersect(F.lit(keywords), "words"))
        .select(F.explode_outer("words").alias("word"), "whole_keywords")
        .withColumn("keyword", F.explode(F.lit(keywords)))
        .filter(word.contains(keyword))
        .groupBy(keyword, word)
        .agg(
            F.count("*").alias("repos"),
            F.count_if(~F.array_contains("whole_keywords", keyword)).alias(
                "only_inside_repos"
            ),
        )
    )


def rank_rising_terms(snapshot: DataFrame, min_repos: int) -> DataFrame:
    """Rank the terms found in at least `min_repos` open versions that gained stars.

    A lift above 1 means repositories with the term gain stars more often than repositories overall.
    """
    trends = star_trends(snapshot, keeping=["description"])
    is_rising = F.col("star_growth") > 0
    baseline_rate = trends.select(
        F.try_divide(F.count_if(is_rising), F.count("*"))
    ).scalar()
    counts = (
        trends.withColumn("term", F.explode(distinct_terms("name", "description")))
        .groupBy("term")
        .agg(
            F.count_if(is_rising).alias("rising_repos"), F.count("*").alias("all_repos")
        )
        .filter(F.col("rising_repos") >= min_repos)
        .withColumn(
            "lift",
            F.try_divide(F.col("rising_repos") / F.col("all_repos"), baseline_rate),
        )
    )
    return with_global_row_number(counts, [F.desc("rising_repos"), "term"])


def find_frequent_terms(
    history: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find each topic's terms with a relative frequency of at least `min_share`, within `tolerance`.

    No term at or above `min_share` is missed, none below `min_share - tolerance` is reported, and
    the count error is less than `tolerance` times the topic's total. Each task emits one
    fixed-size sketch per topic, so the vocabulary is never shuffled.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share")
    # An m-item sketch has an error of at most 3.5 / m of the total; size it for half the tolerance.
    max_items_tracked = math.ceil(7 / tolerance)
    if max_items_tracked > _MAX_SKETCH_ITEMS:
        raise ValueError(f"tolerance must be at least {7 / _MAX_SKETCH_ITEMS}")
    k = min(math.ceil(1 / (min_share - tolerance)), max_items_tracked)
    top_terms = F.call_function(
        "approx_top_k", "term", F.lit(k), F.lit(max_items_tracked)
    )
    return (
        history.select("topic", F.explode(distinct_terms("description")).alias("term"))
        .groupBy("topic")
        .agg(top_terms.alias("frequent"), F.count("*").alias("total_terms"))
        .select("topic", F.inline("frequent").alias("term", "versions"), "total_terms")
        .filter(F.col("versions") >= F.col("total_terms") * (min_share - tolerance / 2))
    )
