"""Classify repositories as DE (data engineering), AI or OTHER using weighted keyword signals."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.text import contains_any, search_text

LABELS = ("DE", "AI", "OTHER")
MIN_AI_SCORE = 1
MIN_DE_SCORE = 2


@dataclass(frozen=True)
class Signal:
    """A rule that adds `weight` to the `category` score once if any of its conditions match.

    Terms are lowercase substrings and also match inside words. `terms` are matched against name and
    description, `name_terms` against the name only; `languages` requires an exact match.
    """

    flag: str
    category: str
    weight: int
    terms: tuple[str, ...]
    name_terms: tuple[str, ...] = ()
    languages: tuple[str, ...] = ()


# Default keyword lists and weights for the classifier.
SIGNALS = (
    Signal("has_dbt", "DE", 3, ("dbt",)),
    Signal(
        "has_pipeline",
        "DE",
        2,
        (
            "pipeline",
            "etl",
            "elt",
            "ingestion",
            "data engineer",
            "orchestration",
            "data stack",
            "data quality",
            "warehousing",
            "analytics database",
            "workflow engine",
            "business intelligence",
            "compare tables",
        ),
        name_terms=("data-engineering",),
    ),
    Signal("has_orchestration", "DE", 2, ("airflow", "prefect", "dag")),
    Signal("has_sql", "DE", 1, ("spark", "bigquery", "warehouse"), languages=("SQL",)),
    Signal("has_llm", "AI", 3, ("llm", "gpt", "transformer")),
    Signal(
        "has_ai_frameworks",
        "AI",
        2,
        (
            "langchain",
            "llama",
            "huggingface",
            "autogpt",
            "ollama",
            "webui",
            "agent",
            "claude",
            "codex",
        ),
    ),
    Signal("has_embeddings", "AI", 2, ("embedding", "vector", "rag")),
    Signal(
        "has_ml_framework",
        "AI",
        2,
        (
            "machine learning",
            "deep learning",
            "neural",
            "tensorflow",
            "pytorch",
            "scikit",
            "automl",
            "mlops",
            "ai-driven",
            "scrape",
            "jupyterlab",
        ),
    ),
)
FLAGS = tuple(signal.flag for signal in SIGNALS)


@functools.lru_cache(maxsize=256)
def _signal_flag(signal: Signal) -> Column:
    is_match = contains_any(F.col("_text"), signal.terms)
    if signal.name_terms:
        is_match |= contains_any(F.lower("name"), signal.name_terms)
    if signal.languages:
        is_match |= F.col("language").isin(*signal.languages)
    return F.when(is_match, 1).otherwise(0)


def with_flags(repos: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Add one 0/1 column per signal. Requires name, description and language columns."""
    flags = {signal.flag: _signal_flag(signal) for signal in signals}
    return repos.withColumn("_text", search_text()).withColumns(flags).drop("_text")


def with_scores(flagged: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Add de_score and ai_score, the weighted sums of the flags."""

    def compute_score(category: str) -> Column:
        weighted_flags = (
            F.col(s.flag) * s.weight for s in signals if s.category == category
        )
        return sum(weighted_flags, F.lit(0))

    return flagged.withColumns(
        {"de_score": compute_score("DE"), "ai_score": compute_score("AI")}
    )


def label() -> Column:
    """Return the higher-scoring category if it meets its threshold, else OTHER. Ties go to DE."""
    de, ai = F.col("de_score"), F.col("ai_score")
    return (
        F.when((ai > de) & (ai >= MIN_AI_SCORE), "AI")
        .when((de >= ai) & (de >= MIN_DE_SCORE), "DE")
        .otherwise("OTHER")
    )


def with_label(repos: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Add de_score, ai_score and the label column topic_reclassified."""
    scored = with_scores(with_flags(repos, signals), signals)
    # The generator blocks predicate pushdown for label filters, which would otherwise lowercase the
    # text again for every keyword.
    scores = F.inline(F.array(F.struct("de_score", "ai_score")))
    return scored.select(*repos.columns, scores).withColumn(
        "topic_reclassified", label()
    )


def features(staged: DataFrame) -> DataFrame:
    """Build the feature model: the signal flags that explain each label."""
    return with_flags(
        staged.select("repo_id", "name", "description", "language", "topic")
    )


def score_repositories(staged: DataFrame) -> DataFrame:
    """Build the score model: DE and AI scores for each staged repository."""
    return with_scores(features(staged)).select(
        "repo_id", "name", "de_score", "ai_score"
    )


def classification(staged: DataFrame) -> DataFrame:
    """Build the label model: scores and label for each staged repository."""
    return with_label(staged).select(
        "repo_id", "name", "de_score", "ai_score", "topic_reclassified"
    )
