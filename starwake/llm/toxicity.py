"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The network is trained on a bounded sample of the labelled documents. All documents are then scored
on the executors, and the thresholds are calibrated on the full labelled set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.arrays import iter_slices
from starwake.llm.batches import small_batches
from starwake.llm.folds import verdicts
from starwake.llm.rows import doc_id, row_key, text_or_empty, exclude_by_row_key
from starwake.llm.text_cnn import TextCnnConfig, TextCnn, train
from starwake.llm.words import TokenizedTexts
from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize, materialize_with_count

DEFAULT_THRESHOLD = 0.3
# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
_SKETCH_SIZE = 16


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Untruncated texts are sampled by hash, up to `max_rows` rows and `max_bytes` in total. If either
    class is missing, every text gets the same score: the smoothed positive rate.
    """
    doc_sizes = docs.select(
        row_key(), doc_id(), F.octet_length(text_or_empty()).alias("bytes")
    )
    labelled = doc_sizes.filter(F.col("bytes") <= max_bytes).join(
        verdicts(labels, "toxic"), "doc_id"
    )
    sample_keys = labelled.distinct().orderBy("row_key").limit(max_rows).toArrow()
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["bytes"].to_numpy()) <= max_bytes
    )

    sample_labels = F.broadcast(
        docs.sparkSession.createDataFrame(sample_keys.select(["row_key", "label"]))
    )
    sample = (
        docs.select(row_key(), text_or_empty())
        .join(sample_labels, "row_key")
        .distinct()
        .toArrow()
    )
    # Arrow's pool would otherwise retain each discarded copy's memory, which NumPy cannot reuse.
    pool = pa.default_memory_pool()
    sample = sample.sort_by("row_key")
    pool.release_unused()
    sample = _deduplicate_sample(sample)
    pool.release_unused()
    model = train(sample["text"], sample["label"].to_numpy(), config)
    del sample
    pool.release_unused()
    return model


def classify_toxicity(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Return (row_key, doc_id, score, threshold, rejected) for each row.

    The score depends only on the full text; null is scored as an empty string. Thresholds are
    calibrated per lang on `labels`, with a null or missing lang treated as its own language.
    Scores at or above the threshold are rejected. Duplicate rows get the same result, other
    columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(TextCnn(**broadcast_model.value).score(texts).round(6))

    language = F.xxhash64("lang" if "lang" in docs.columns else F.lit(None)).alias(
        "language"
    )
    with small_batches(docs.sparkSession):
        scores = materialize(
            docs.select(
                row_key(), doc_id(), language, score(text_or_empty()).alias("score")
            )
        )
    thresholds, num_thresholds = materialize_with_count(
        calibrate_thresholds(scores.join(verdicts(labels, "toxic"), "doc_id"))
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return lookup_join(
        scores, thresholds, "language", "row_key", num_thresholds, "left"
    ).select(
        "row_key",
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Drop the rows rejected by `classify_toxicity`, preserving all columns."""
    return exclude_by_row_key(
        docs, classify_toxicity(docs, model, labels).filter("rejected")
    )


def calibrate_thresholds(examples: DataFrame, min_positives: int = 20) -> DataFrame:
    """Compute (language, threshold) from (language, score, label) rows.

    Picks the threshold closest to the default whose F1 is within one standard error of the best,
    so it deviates only as far as the data supports. Languages with too few positives are omitted.
    """
    score_step = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("score_step")
    histogram = examples.groupBy("language", score_step).agg(
        F.count("*").alias("n"), F.sum("label").alias("ones")
    )
    is_flagged = F.col("score_step") >= F.col("step")
    metrics = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "step")
        .agg(
            F.sum("ones").alias("positives"),
            F.sum(F.when(is_flagged, F.col("ones")).otherwise(0)).alias("caught"),
            F.sum(F.when(is_flagged, F.col("n")).otherwise(0)).alias("flagged"),
        )
        .filter(F.col("positives") >= max(min_positives, 1))
        .withColumn("f1", 2 * F.col("caught") / (F.col("positives") + F.col("flagged")))
        .withColumn("best", F.max("f1").over(Window.partitionBy("language")))
    )
    candidates = metrics.filter(
        F.col("f1") >= F.col("best") - 0.5 / F.sqrt("positives")
    )
    threshold = F.col("step") / _THRESHOLD_STEPS
    distance_key = F.struct(F.abs(threshold - DEFAULT_THRESHOLD), "step")
    return candidates.groupBy("language").agg(
        F.min_by(threshold, distance_key).alias("threshold")
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates: texts with at least half of their bottom-k shingle sketch already seen.

    Otherwise, many copies of one toxic text would make all of its rare words look toxic.
    """
    seen: set[int] = set()
    is_new = []
    for chunk in iter_slices(sample):
        tokens = TokenizedTexts(chunk["text"])
        shingles, offsets = tokens.shingle_sets(
            tokens.bounds[:-1], np.diff(tokens.bounds), 5
        )
        for label, text_shingles in zip(
            chunk["label"].to_pylist(), np.split(shingles, offsets[1:-1])
        ):
            sketch = set((text_shingles[:_SKETCH_SIZE] ^ label).tolist())
            is_new.append(2 * len(sketch & seen) < max(len(sketch), 1))
            seen |= sketch
    return sample.filter(pa.array(is_new, pa.bool_()))
