"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents. Given the
class prior, the loss on negatives can be estimated by subtraction, and clamping it at zero prevents
overfitting. See Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017.

Each text is scanned once to extract a few surface features. Prior estimation and every training
step are then aggregations over all rows of that narrow feature table, with no sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    deduplicate_lists,
    parent_indices,
    run_start_mask,
    iter_slices,
    segment_sums,
)
from starwake.llm.rows import doc_id, text_or_empty
from starwake.llm.words import TokenizedTexts, to_newline_terminated_bytes
from starwake.sources.scratch import materialize

# Byte classes whose proportions are used as features. All other ASCII forms an extra symbol class.
# Non-ASCII bytes count as lower-case letters to avoid bias against any language.
BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t\r", "\n", ".,;:", "!?")
FEATURE_COUNT = len(BYTE_CLASSES) + 9

_SCORE_BINS = 200
_MAX_STEPS = 30


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for `text_features`, and the estimated positive class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        logit = sum(features[i] * weight for i, weight in enumerate(self.weights))
        return 0.5 + 0.5 * F.tanh(logit / 2)


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return (doc_id, score) for each row, training on the ids in `trusted` as positive examples.

    The score depends only on the full text, with null treated as empty. Duplicate rows get the same
    score and each counts in training. Null ids are never trusted, and other columns are ignored.
    With no trusted rows all scores are 0.5, and empty input gives empty output.
    """
    labels = trusted.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    doc_features = docs.select(
        doc_id(), text_features(text_or_empty()).alias("features")
    )
    examples = materialize(
        doc_features.join(labels, "doc_id", "left").fillna(False, "trusted")
    )
    model = fit_quality(examples, prior)
    return examples.select("doc_id", model.score(F.col("features")).alias("score"))


def text_features(text: Column) -> Column:
    """Build a feature vector: an intercept term, then character, word and repetition statistics."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_batches = [
            _compute_features(batch["text"]).ravel()
            for batch in iter_slices(pa.table({"text": texts}))
        ]
        flat = pa.array(np.concatenate([np.zeros(0), *feature_batches]))
        return pa.FixedSizeListArray.from_arrays(flat, FEATURE_COUNT).cast(
            pa.list_(pa.float64())
        )

    return extract_features(text)


def fit_quality(examples: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit a model to materialized (features, trusted) rows.

    All rows, including trusted ones, form the unlabelled set.
    """
    gram_matrix, trusted_gram_matrix = _sum_statistics(
        examples, lambda x, is_trusted: [x.T @ x, x[is_trusted].T @ x[is_trusted]]
    )
    total_count = gram_matrix[0, 0]
    trusted_count = trusted_gram_matrix[0, 0]
    if not trusted_count:
        return QualityModel((0.0,) * FEATURE_COUNT, 0.5)
    second_moments = gram_matrix / total_count
    trusted_mean = trusted_gram_matrix[0] / trusted_count
    variances = np.diag(second_moments) - second_moments[0] ** 2
    # The ridge penalty compensates for sampling error in the trusted mean, so it scales with it.
    ridge = np.diag(0.2 / np.sqrt(trusted_count) * np.maximum(variances, 1e-4))
    if prior is None:
        # Least squares on the latent labels needs no negatives; the prior only scales the solution.
        prior = _estimate_prior(
            examples, np.linalg.solve(second_moments + ridge, trusted_mean)
        )
    weights = _minimise_risk(
        examples, prior, total_count, trusted_count, trusted_mean, ridge
    )
    return QualityModel(tuple(weights.round(6).tolist()), prior)


def _compute_features(texts: pa.ChunkedArray) -> np.ndarray:
    byte_to_class = np.where(np.arange(256) < 128, len(BYTE_CLASSES), 0).astype(
        np.uint8
    )
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    data, byte_offsets = to_newline_terminated_bytes(texts)
    class_ids = byte_to_class[data]
    # Smooth with plain-text pseudocounts so one unusual character does not dominate a short text.
    byte_ratios = [
        segment_sums(class_ids == class_id, byte_offsets) / (np.diff(byte_offsets) + 40)
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]

    words = TokenizedTexts(texts)
    word_offsets = words.bounds
    word_lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    word_counts = [
        segment_sums(
            ~run_start_mask(words.hashes)
            & ~run_start_mask(parent_indices(word_offsets)),
            word_offsets,
        ),
        n_words - np.diff(deduplicate_lists(words.hashes, word_offsets)[1]),
        np.maximum(
            n_words - 2 - np.diff(words.shingle_sets(word_offsets[:-1], n_words, 3)[1]),
            0,
        ),
        segment_sums(class_ids[words.starts] > 2, word_offsets),
        segment_sums(word_lengths <= 2, word_offsets),
        segment_sums(word_lengths > 24, word_offsets),
    ]
    word_ratios = [counts / (n_words + 8) for counts in word_counts]
    log_mean_length = np.log(
        (segment_sums(word_lengths, word_offsets) + 40) / (n_words + 8)
    )
    columns = [
        np.ones(len(n_words)),
        *byte_ratios,
        *word_ratios,
        log_mean_length,
        np.log1p(n_words),
    ]
    # The square root places partly corrupted text closer to corrupted text than to clean text.
    return np.sqrt(np.column_stack(columns))


def _sum_statistics(
    examples: DataFrame, stats_fn: Callable[[np.ndarray, np.ndarray], list]
) -> np.ndarray:
    """Sum `stats_fn(features, trusted)`, a list of same-shaped arrays, over all rows."""
    total = np.array(stats_fn(np.zeros((0, FEATURE_COUNT)), np.zeros(0, bool)), float)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros_like(total)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, FEATURE_COUNT)
            acc += stats_fn(features, batch["trusted"].to_numpy(zero_copy_only=False))
        yield pa.record_batch([np.arange(acc.size), acc.ravel()], ["cell", "amount"])

    partial_sums = examples.select("features", "trusted").mapInArrow(
        aggregate_partition, "cell long, amount double"
    )
    for index, value in partial_sums.groupBy("cell").sum("amount").collect():
        total.flat[index] = value
    return total


def _estimate_prior(examples: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior as P(score >= threshold) / P(score >= threshold | trusted).

    The threshold minimises the ratio's upper confidence bound (Garg et al., "Mixture proportion
    estimation and PU learning", 2021). Overestimating the prior admits low-quality text, while
    underestimating it only lowers all scores slightly, so one standard error is subtracted.
    """

    def compute_histograms(features: np.ndarray, is_trusted: np.ndarray) -> list:
        bins = (
            (0.5 + np.arctan(features @ weights) / np.pi) * (_SCORE_BINS - 1)
        ).astype(int)
        return [
            np.bincount(bin_ids, minlength=_SCORE_BINS)
            for bin_ids in (bins, bins[is_trusted])
        ]

    web_counts, trusted_counts = _sum_statistics(examples, compute_histograms)[
        :, ::-1
    ].cumsum(axis=1)
    has_trusted = trusted_counts > 0
    web_fraction = web_counts[has_trusted] / web_counts[-1]
    trusted_fraction = trusted_counts[has_trusted] / trusted_counts[-1]
    ratio = web_fraction / trusted_fraction
    sampling_error = np.sqrt(1 / web_counts[-1] + 1 / trusted_counts[-1])
    best_index = np.argmin(ratio + 2 * sampling_error / trusted_fraction)
    return float(
        np.clip(
            ratio[best_index]
            * (1 - sampling_error / 2 / np.sqrt(trusted_fraction[best_index])),
            0.001,
            0.99,
        )
    )


def _minimise_risk(
    examples: DataFrame,
    prior: float,
    total_count: float,
    trusted_count: float,
    trusted_mean: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk using Newton's method.

    With logistic loss, this risk is the maximum of two convex functions: the positive-class risk
    and the unbiased risk. A single pass computes the value, gradient and Hessian of both.
    """

    def evaluate_risks(weights: np.ndarray) -> tuple[np.ndarray, ...]:
        def compute_loss_terms(x: np.ndarray, is_trusted: np.ndarray) -> list:
            return [
                _softplus_expansion(-x[is_trusted], weights),
                _softplus_expansion(x, weights),
            ]

        loss_terms = (
            _sum_statistics(examples, compute_loss_terms)
            * np.array([prior / trusted_count, 1 / total_count])[:, None, None]
        )
        linear = np.outer([0, -prior], trusted_mean)
        values = loss_terms[:, 0, 0] + linear @ weights + weights @ ridge @ weights / 2
        return (
            values,
            loss_terms[:, 1] + linear + ridge @ weights,
            loss_terms[:, 2:] + ridge,
        )

    weights = np.zeros(FEATURE_COUNT)
    current, step_size = evaluate_risks(weights), 1.0
    for _ in range(_MAX_STEPS):
        step, predicted_risk = _minimax_step(*current)
        if step_size * (current[0].max() - predicted_risk) < 1e-4:
            break
        candidate = evaluate_risks(weights + step_size * step)
        if candidate[0].max() < current[0].max():
            weights, current, step_size = weights + step_size * step, candidate, 1.0
        else:
            step_size /= 2
    return weights


def _softplus_expansion(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return sum(softplus(x @ weights)) in row 0, its gradient in row 1 and its Hessian below."""
    logits = x @ weights
    sigmoid = 0.5 + 0.5 * np.tanh(logits / 2)
    value = np.full(FEATURE_COUNT, np.logaddexp(0, logits).sum())
    return np.vstack([value, sigmoid @ x, (x.T * (sigmoid * (1 - sigmoid))) @ x])


def _minimax_step(
    values: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the maximum of two quadratics, bisecting for the dual weights that equalise them."""
    low, high = 0.0, 1.0
    for _ in range(40):
        dual_weights = np.array([1 - (low + high) / 2, (low + high) / 2])
        step = -np.linalg.solve(
            np.tensordot(dual_weights, hessians, 1), dual_weights @ gradients
        )
        first, second = values + gradients @ step + hessians @ step @ step / 2
        low, high = (
            (dual_weights[1], high) if second > first else (low, dual_weights[1])
        )
    return step, max(first, second)
