"""Track keyword labels over time and evaluate them against search topics and manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import week_start
from starwake.functions.numbers import percent, total
from starwake.operators.classify import LABELS, with_label
from starwake.operators.momentum import get_star_changes
from starwake.operators.reduce import get_last_per_key
from starwake.operators.scd2 import HISTORY_LAYOUT


def build_label_intervals(history: DataFrame) -> DataFrame:
    """Label every version and collapse each repository's consecutive equal labels into intervals."""
    window = HISTORY_LAYOUT.timeline()
    label = F.col("topic_reclassified")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Apply labels first to avoid shuffling descriptions.
    interval_starts = (
        with_label(history)
        .withColumns(
            {
                "previous_label": F.lag(label).over(window),
                "number": F.row_number().over(window),
                "after_last": F.count("*").over(full_window) + 1,
            }
        )
        .filter(~label.eqNullSafe(F.col("previous_label")))
    )
    next_row_number = F.coalesce(F.lead("number").over(window), "after_last")
    return interval_starts.select(
        "repo_id",
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(window).alias("valid_to"),
        label,
        "previous_label",
        (next_row_number - F.col("number")).alias("versions"),
    )


def weekly_growth_by_label(history: DataFrame) -> DataFrame:
    """Sum star changes by week and by the label in effect at the time of each change."""
    return (
        get_star_changes(with_label(history))
        .groupBy(
            "repo_id",
            week_start("start_date").alias("week_start"),
            "topic_reclassified",
        )
        .agg(F.sum("star_change").alias("gain"))
        .groupBy("week_start", "topic_reclassified")
        .agg(
            F.sum("gain").alias("star_gain"),
            F.count("*").alias("changed_repos"),
            F.count_if(F.col("gain") > 0).alias("growing_repos"),
        )
    )


def crosstab_topic_and_label(staged: DataFrame) -> DataFrame:
    """Cross-tabulate repositories by search topic and keyword label."""
    crosstab = (
        with_label(staged)
        .groupBy("topic", "topic_reclassified")
        .agg(F.count("*").alias("repos"), total("stars").alias("total_stars"))
    )
    repos_per_topic = F.sum("repos").over(Window.partitionBy("topic"))
    return crosstab.withColumns(
        {
            "topic_share_pct": percent(F.col("repos"), repos_per_topic),
            "agrees": F.col("topic").eqNullSafe(F.col("topic_reclassified")),
        }
    )


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return each repository's latest manual review with a valid label (verdict, reviewed_at)."""
    valid_reviews = reviews.filter(F.col("label").isin(*LABELS))
    latest = get_last_per_key(
        valid_reviews, ["repo_id"], F.struct("reviewed_at", "review_id")
    )
    return latest.select("repo_id", F.col("label").alias("verdict"), "reviewed_at")


def compute_precision_recall(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Evaluate `prediction_col` against the verdict column, returning one row per label."""
    actual = F.col("verdict")
    predicted = F.col(prediction_col)
    label_counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(actual == label).alias("reviewed"),
            F.count_if(predicted == label).alias("predicted"),
            F.count_if((actual == label) & (predicted == label)).alias("correct"),
        )
        for label in LABELS
    ]
    counts = predictions.agg(
        F.array(*label_counts).alias("labels"),
        percent(F.count_if(actual == predicted), F.count("*")).alias("accuracy_pct"),
    ).select(F.inline("labels"), "accuracy_pct")
    return counts.select(
        "label",
        "reviewed",
        "predicted",
        "correct",
        percent(F.col("correct"), F.col("predicted")).alias("precision_pct"),
        percent(F.col("correct"), F.col("reviewed")).alias("recall_pct"),
        "accuracy_pct",
    )
