"""Tests that trained models outperform their baselines on held-out data without data leakage."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from starwake.learning import forecast, shapes
from starwake.learning.flag_weights import FEATURES, _fit_logistic_newton
from starwake.plans.learned import jobs
from starwake.plans.learned.reports import learned_flag_weights
from starwake.sources.schemas import HISTORY
from starwake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import (
    day,
    make_df,
    make_hit,
    make_snapshot_version,
    staged,
    make_star_history,
    write_tables,
)

PREDICTION_COLUMNS = ["repo_id", "predicted_label", "confidence"]


def make_review(repo_id: int, label: str, month: int) -> dict:
    reviewed_at = datetime(2024, month, 1)
    return {
        "review_id": repo_id,
        "repo_id": repo_id,
        "label": label,
        "reviewed_at": reviewed_at,
    }


def test_classifier_outperforms_keyword_baseline_and_is_reusable(
    spark, sample_data, target
):
    source = str(sample_data / "sf0.1")
    predictions_df = jobs.learned_topic_classifier(spark, source, target)
    rows = predictions_df.collect()
    baseline_rows = fetch_sql_rows(source, "repo_classification")
    baseline_labels = {
        row["repo_id"]: row["topic_reclassified"] for row in baseline_rows
    }
    test_rows = [row for row in rows if row.role == "test"]
    model_correct = sum(row.predicted_label == row.verdict for row in test_rows)
    baseline_correct = sum(
        baseline_labels[row.repo_id] == row.verdict for row in test_rows
    )

    assert len(rows) == len(baseline_rows) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert model_correct > baseline_correct
    expected = [
        (
            len(test_rows),
            100 * model_correct / len(test_rows),
            100 * baseline_correct / len(test_rows),
        )
    ]
    assert_same_rows(Warehouse(spark, target).table("topic_model_accuracy"), expected)

    inference_rows = jobs.apply_topic_model(spark, source, model=target).collect()
    assert len(inference_rows) == len(fetch_sql_rows(source, "refresh_staging"))
    saved_model_correct, baseline_correct = (
        sum(row[column] == row.test_verdict for row in inference_rows)
        for column in ("predicted_label", "keyword_label")
    )
    assert saved_model_correct > baseline_correct


def test_saved_model_reproduces_predictions_without_reviews(
    spark, awkward, awkward_source, tmp_path, target
):
    expected_df = jobs.learned_topic_classifier(spark, awkward_source, target)
    model_files = Warehouse(spark, target).table("topic_model").inputFiles()
    text_columns = ("name", "description", "language")
    raw_rows = [
        make_hit(
            day(200), seq, row["repo_id"], **{name: row[name] for name in text_columns}
        )
        for seq, row in enumerate(awkward["staging_cleaned"])
    ]
    source = write_tables(tmp_path, raw_repos=[*raw_rows, make_hit(day(199), 0, -5)])

    actual_df = jobs.apply_topic_model(spark.newSession(), source, target)

    assert_same_rows(
        actual_df.select(PREDICTION_COLUMNS), expected_df.select(PREDICTION_COLUMNS)
    )
    assert_same_rows(
        actual_df.select("loaded_at", "test_verdict").distinct(), [(day(200), None)]
    )
    assert Warehouse(spark, target).table("topic_model").inputFiles() == model_files
    with pytest.raises(LookupError):
        jobs.apply_topic_model(spark, source, model=source)


def test_classifier_ignores_test_labels_and_stored_topics(
    spark, awkward, awkward_source, tmp_path
):
    def is_held_out(row: dict) -> bool:
        return row["reviewed_at"] >= datetime(2024, 4, 15)

    label_permutation = {"DE": "AI", "AI": "OTHER", "OTHER": "DE"}
    modified_source = write_tables(
        tmp_path,
        staging_cleaned=[{**row, "topic": "AI"} for row in awkward["staging_cleaned"]],
        topic_reviews=[
            (
                {**row, "label": label_permutation.get(row["label"])}
                if is_held_out(row)
                else row
            )
            for row in awkward["topic_reviews"]
        ],
    )
    original_df = jobs.learned_topic_classifier(spark, awkward_source)
    assert_same_rows(
        jobs.learned_topic_classifier(spark, modified_source).select(
            PREDICTION_COLUMNS
        ),
        original_df.select(PREDICTION_COLUMNS),
    )
    expected_by_repo = {
        row["repo_id"]: (row["verdict"], "test" if is_held_out(row) else "train")
        for row in fetch_sql_rows(awkward_source, "verdicts")
    }
    for row in original_df.collect():
        assert (row.verdict, row.role) == expected_by_repo.get(
            row.repo_id, (None, "unreviewed")
        )


@pytest.mark.parametrize(("month", "expected"), [(5, "OTHER"), (3, "AI")])
def test_classifier_with_zero_or_one_training_example(spark, tmp_path, month, expected):
    rows = [
        staged(1, name="llm"),
        staged(2, name=None, language=None),
        staged(3, name="unseen"),
    ]
    source = write_tables(
        tmp_path, staging_cleaned=rows, topic_reviews=[make_review(1, "AI", month)]
    )
    predictions = jobs.learned_topic_classifier(spark, source).collect()
    assert [row.predicted_label for row in predictions] == [expected] * 3


def test_flag_weights_minimize_regularized_log_loss(spark, sample_data, awkward_source):
    for source in (str(sample_data / "sf0.01"), awkward_source):
        labels = {
            row["repo_id"]: row["verdict"] for row in fetch_sql_rows(source, "verdicts")
        }
        examples = [
            r
            for r in fetch_sql_rows(source, "keyword_features")
            if r["repo_id"] in labels
        ]
        features = np.array(
            [[row.get(name, 1) for name in FEATURES] for row in examples]
        )
        fitted = {row[:2]: row for row in learned_flag_weights(spark, source).collect()}
        assert len(fitted) == 18
        for category in ("DE", "AI"):
            y = np.array([labels[row["repo_id"]] == category for row in examples])
            weights, counts, positives = np.array(
                [fitted[category, f][2:] for f in FEATURES]
            ).T
            gradient = (
                features.T @ (1 / (1 + np.exp(-features @ weights)) - y) + weights
            )
            assert np.abs(gradient).max() < 1e-4
            assert (counts == features.sum(axis=0)).all() and (
                positives == y @ features
            ).all()


def test_flag_weights_converge_for_billions_of_separable_examples():
    features = np.array([[1, 1], [0, 1]])
    trials = np.array([10**11, 10**11])
    weights = _fit_logistic_newton(features, trials, successes=np.array([10**11, 0]))
    abs_residuals = trials / (1 + np.exp(np.abs(features @ weights)))
    assert np.abs(features.T @ (abs_residuals * [-1, 1]) + weights).max() < 0.01


def test_forecast_outperforms_prior_gain_baseline(spark, sample_data, target):
    rows = jobs.star_gain_forecast(spark, str(sample_data / "sf0.1"), target).collect()

    def asinh_mse(column: str) -> float:
        return np.mean(
            [(math.asinh(r[column]) - math.asinh(r.actual_gain)) ** 2 for r in rows]
        )

    assert asinh_mse("predicted_gain") < asinh_mse("prior_gain")
    expected = [(len(rows), asinh_mse("predicted_gain"), asinh_mse("prior_gain"))]
    assert_same_rows(Warehouse(spark, target).table("forecast_errors"), expected)


def test_forecast_uses_only_data_before_cutoff(
    spark, awkward, awkward_source, tmp_path
):
    cutoff = datetime(2024, 4, 17)
    horizon = timedelta(days=14)
    pre_cutoff = [row for row in awkward["repo_history"] if row["start_date"] < cutoff]
    full_df = jobs.star_gain_forecast(spark, awkward_source)
    pre_cutoff_df = jobs.star_gain_forecast(
        spark, write_tables(tmp_path, repo_history=pre_cutoff)
    )
    assert_same_rows(full_df.drop("actual_gain"), pre_cutoff_df.drop("actual_gain"))

    series = sorted(
        fetch_sql_rows(awkward_source, "star_series"), key=lambda row: row["start_date"]
    )

    def sum_gain(repo_id: int, start: datetime) -> int:
        repo_rows = (row for row in series if row["repo_id"] == repo_id)
        return sum(
            r["star_change"] or 0
            for r in repo_rows
            if start <= r["start_date"] < start + horizon
        )

    stars = {
        row["repo_id"]: row["stars"] for row in series if row["start_date"] < cutoff
    }
    expected = [
        (r, stars[r], sum_gain(r, cutoff - horizon), sum_gain(r, cutoff)) for r in stars
    ]
    assert_same_rows(full_df.drop("predicted_gain"), expected)


@pytest.mark.parametrize(("readings", "expected"), [({100: 1, 105: 8}, 7), ({1: 5}, 0)])
def test_forecast_without_training_examples_or_star_changes(
    spark, tmp_path, readings, expected
):
    source = write_tables(tmp_path, repo_history=make_star_history(1, readings))
    assert jobs.star_gain_forecast(
        spark, source
    ).first().predicted_gain == pytest.approx(expected)


def test_forecast_builds_examples_for_every_cutoff_in_history(spark):
    history_df = make_df(spark, HISTORY, make_star_history(1, {1: 0, 25: 5, 71: 7}))
    examples_df = forecast._build_examples(history_df, day(71), timedelta(days=10))
    expected = [(0, 2), (1, 0), (2, 0), (3, 0), (4, 0), (5, 5), (6, 0)]
    assert_same_rows(examples_df.select("horizons_back", "actual_gain"), expected)


def assert_clusters_match_reference(spark, source: str, target: str) -> None:
    series = fetch_sql_rows(source, "star_series")
    min_week, max_week = (
        agg(row["week_start"] for row in series) for agg in (min, max)
    )
    cum_gains = {
        row["repo_id"]: np.zeros((max_week - min_week).days // 7 + 1) for row in series
    }
    for row in series:
        week = (row["week_start"] - min_week).days // 7
        cum_gains[row["repo_id"]][week:] += max(row["star_change"] or 0, 0)

    rows = jobs.growth_shape_clusters(spark, source, target).collect()
    expected = [
        (repo_id, int(gain[-1]))
        for repo_id, gain in cum_gains.items()
        if gain[-1] >= 20
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    profiles = np.array([cum_gains[row.repo_id] / row.total_rise for row in rows])
    clusters = np.array([row.cluster_no - 1 for row in rows])
    distinct_count = len(np.unique(profiles, axis=0))
    assert sorted(set(clusters)) == list(range(min(5, distinct_count)))
    assert (
        len(np.unique(np.column_stack([profiles, clusters]), axis=0)) == distinct_count
    )

    centroids = np.array(
        [profiles[clusters == c].mean(axis=0) for c in sorted(set(clusters))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    stored_shapes = sorted(Warehouse(spark, target).table("growth_shapes").collect())
    assert np.allclose([row.mean_profile for row in stored_shapes], centroids)


def test_clusters_converge(spark, sample_data, awkward_source, tmp_path):
    assert_clusters_match_reference(
        spark, str(sample_data / "sf0.1"), str(tmp_path / "sample")
    )
    assert_clusters_match_reference(spark, awkward_source, str(tmp_path / "awkward"))


def test_empty_clusters_are_reseeded(spark, awkward_source, target, monkeypatch):
    monkeypatch.setattr(shapes, "_k_means", lambda df, k: [df.first().profile] * k)
    assert_clusters_match_reference(spark, awkward_source, target)


def test_few_distinct_profiles_get_one_cluster_each(spark, tmp_path, target):
    series = [{1: 0, 2: 20}, {1: 0, 3: 90}, {1: 0, 30: 50}, {1: 0, 2: 19}]
    history = [
        row
        for repo, stars in enumerate(series)
        for row in make_star_history(repo, stars)
    ]
    assert_clusters_match_reference(
        spark, write_tables(tmp_path, repo_history=history), target
    )


@pytest.mark.parametrize("topics", [["DE", "DE", "AI", "AI", "OTHER"], [None] * 5])
def test_topic_discovery_recovers_synthetic_themes(spark, tmp_path, target, topics):
    rng = random.Random(7)
    snapshot = []
    for repo in range(500):
        theme = repo % 5
        words = [f"theme{theme}word{n}" for n in rng.sample(range(6), 3)]
        text = " ".join(["a tool for", *words])
        attributes = {"name": f"r{repo}", "description": text, "topic": topics[theme]}
        snapshot.append(
            make_snapshot_version(repo, day(1), day(2), stars=10, **attributes)
        )
        snapshot.append(
            make_snapshot_version(repo, day(2), stars=10 + theme, **attributes)
        )
    snapshot.append(make_snapshot_version(-1, day(1), name=None, stars=None))
    source = write_tables(tmp_path, repo_history_snapshot=snapshot)

    unassigned, *themes = sorted(jobs.topic_discovery(spark, source, target).collect())

    assert (unassigned.theme_no, unassigned.repos, len(themes)) == (0, 1, 5)
    for row in themes:
        true_theme = row.star_growth // 100
        assert set(row.typical_terms.split(", ")) == {
            f"theme{true_theme}word{n}" for n in range(6)
        }
        assert (row.repos, row.total_stars) == (100, 100 * (10 + true_theme))


@pytest.mark.parametrize(("theme_count", "repo_count"), [(5, 600), (300, 6_000)])
def test_recovers_cross_topic_themes_despite_topic_specific_term(
    spark, tmp_path, target, theme_count, repo_count
):
    rng = random.Random(3)
    snapshot = []
    for repo in range(repo_count):
        words = [f"theme{repo % theme_count}word{n}" for n in rng.sample(range(6), 3)]
        topic = "DE" if repo < 4 else rng.choice(["DE", "AI", "OTHER"])
        text = " ".join(["a tool for", *words, "lakehouse" * (repo < 4)])
        snapshot.append(
            make_snapshot_version(
                repo, day(1), name=f"r{repo}", description=text, topic=topic
            )
        )
    jobs.topic_discovery(
        spark, write_tables(tmp_path, repo_history_snapshot=snapshot), target
    )

    members = Warehouse(spark, target).table("theme_members").collect()
    theme_pairs = {(row.repo_id % theme_count, row.theme_no) for row in members}
    assert sorted(predicted for _, predicted in theme_pairs) == list(
        range(1, theme_count + 1)
    )
    terms_df = (
        Warehouse(spark, target).table("theme_terms").filter("term LIKE 'theme%'")
    )
    assert terms_df.count() == 6 * theme_count
