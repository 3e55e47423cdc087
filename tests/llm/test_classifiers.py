"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwake.llm.quality import fit_quality, score_quality, text_features
from starwake.llm.text_cnn import TextCnnConfig, train
from starwake.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
)
from starwake.sources.datasets import create_small_df
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    prose,
    make_sentence,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    """Generate text containing variants of a made-up insult."""
    rng, words = random.Random(seed), prose(seed, 60)
    for _ in range(3):
        words.insert(
            rng.randrange(60), f"Grumblik{rng.choice(['', 's', 'ish', str(seed)])}!"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, make_toxic_text(n) if n % 8 == 0 else make_sentence(n, 60))
        for n in range(600)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
    ]
    labels_df = with_conflicting_columns(
        create_small_df(spark, label_rows, LABELS_SCHEMA)
    )
    return (
        rows,
        labels_df,
        fit_toxicity(
            with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
            labels_df,
        ),
    )


def test_toxicity_on_held_out_documents(spark, toxicity):
    rows, labels_df, model = toxicity
    predictions = (
        classify_toxicity(documents(spark, rows), model, labels_df)
        .filter("doc_id >= 400")
        .collect()
    )
    assert len(predictions) == 200
    assert all(
        row.rejected == (row.doc_id % 8 == 0) == (row.score >= 0.3)
        for row in predictions
    )


def test_drop_toxic_scans_full_text_and_preserves_edge_case_rows(spark, toxicity):
    _, labels_df, model = toxicity
    text_with_toxic_suffix = f"{make_sentence('calm', 200_000)} {make_toxic_text(9999)}"
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (905, text_with_toxic_suffix),
                (None, make_toxic_text(8), None, None),
            ],
        )
    )
    expected_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert to_sorted_tuples(
        drop_toxic(docs_df, model, labels_df).collect()
    ) == to_sorted_tuples(expected_df.collect())


def test_score_is_independent_of_other_texts_in_batch(toxicity):
    texts = [make_toxic_text(1), None, "", "ka", make_toxic_text(2)]
    individual_scores = [
        toxicity[2].score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (
        toxicity[2].score(pa.array(texts)) == pytest.approx(individual_scores)
        and individual_scores[1] == individual_scores[2]
    )


def test_wider_filters_learn_word_order():
    phrases = ["aa bb", "bb aa", "", ""]
    texts = pa.array(
        f"{make_sentence(n, 8)} {phrases[n % 4]} {make_sentence(-n, 8)}"
        for n in range(500)
    )
    labels = (np.arange(500) % 4 == 0).astype(int)
    model = train(texts[:400], labels[:400], TextCnnConfig())
    assert ((model.score(texts[400:]) > 0.5) == labels[400:]).all()


def test_toxicity_handles_empty_labels_and_empty_corpus(spark):
    docs_df = documents(spark, [(1, "ka lo")])
    labels_df = create_small_df(spark, [], LABELS_SCHEMA)
    model = fit_toxicity(docs_df, labels_df)
    assert drop_toxic(docs_df, model, labels_df).count() == 1
    assert drop_toxic(docs_df.limit(0), model, labels_df).count() == 0


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_language = {
        "harsh": (0.555, 0.9),
        "mild": (0.02, 0.125),
        "plain": (0.1, 0.8),
    }
    rows = [
        (language, scores[n % 2], n % 2)
        for language, scores in scores_by_language.items()
        for n in range(100)
    ]
    examples_df = create_small_df(
        spark, [*rows, ("rare", 0.9, 1)], "language string, score double, label int"
    )
    assert dict(calibrate_thresholds(examples_df).collect()) == {
        "harsh": 0.56,
        "mild": 0.12,
        "plain": 0.3,
    }


def make_web_text(seed: int) -> str:
    """Generate clean text or, for 30% of seeds, one of three deliberately corrupted variants."""
    words = prose(seed, 40 + seed % 97)
    corrupted_variants = {
        0: "!! ".join(words).upper(),
        1: "### ".join(words),
        2: " ".join(sorted(words[:5] * 20)),
    }
    return corrupted_variants.get(seed % 10, " ".join(words) + ".")


def test_quality_is_learned_without_negative_labels(spark):
    rows = [(n, make_web_text(n)) for n in range(900)]
    trusted_df = create_small_df(
        spark,
        [(n,) for n in [None, 5, *range(400)] if n is None or n % 10 > 2],
        "doc_id long",
    )
    scores = score_quality(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        with_conflicting_columns(trusted_df),
    ).collect()

    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    score_by_id = dict(scores)
    assert all((score_by_id[n] >= 0.3) == (n % 10 > 2) for n in range(400, 900))
    assert score_by_id[901] == score_by_id[902]


def test_fit_quality_estimates_class_prior(spark):
    docs_df = documents(spark, [(n, make_web_text(n)) for n in range(2_000)])
    is_trusted = F.expr("doc_id < 1000 AND doc_id % 10 > 2").alias("trusted")
    examples_df = materialize(
        docs_df.select(text_features(F.col("text")).alias("features"), is_trusted)
    )
    assert fit_quality(examples_df).prior == pytest.approx(0.7, abs=0.03)


def test_quality_handles_empty_trusted_set_and_empty_corpus(spark):
    docs_df = documents(spark, [(1, "ka lo")])
    assert to_sorted_tuples(score_quality(docs_df, docs_df.limit(0)).collect()) == [
        (1, 0.5)
    ]
    assert score_quality(docs_df.limit(0), docs_df).collect() == []
