"""Tests that materialized models are reused and stay fresh, and that reports prune partitions."""

from __future__ import annotations

import pytest

from starwake.catalog import entry_points
from starwake.plans.dashboard.reports import attach_labels, load_serving
from starwake.plans.history.adoption import adopt_tables
from starwake.plans.history.jobs import rollback_history
from starwake.plans.ingestion.jobs import land_raw, refresh_staging
from starwake.plans.models.jobs import export_bi_extract, publish_marts
from starwake.plans.models.views import publish_views
from starwake.sources import files, raw_store
from starwake.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import count_scans
from tests.rows import (
    day,
    make_hit,
    make_snapshot_version,
    staged,
    version,
    write_tables,
)


@pytest.fixture
def behind(tmp_path) -> str:
    """Write source tables as of day 1, with a new repo in staging and a pending day 3 run."""
    return write_tables(
        tmp_path,
        staging_cleaned=[staged(1, name="etl"), staged(2, name="gpt")],
        repo_history=[version(1, day(1), stars=4)],
        repo_history_snapshot=[make_snapshot_version(1, day(1), stars=4)],
        raw_repos=[make_hit(day(3), 1, 1, name="llm", stars=5)],
    )


def get_scanned_partitions(df, table: str) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles() if f"/{table}/" in path}


def test_publishes_two_releases_and_reuses_models_on_rerun(spark, behind, target):
    latest_row = (1, "llm", "DE", 5, 4, 1, 25.0, day(3), "llm", 0, 3, "AI")
    expected = [
        (1, 1, "repo", "DE", 4, None, None, None, day(1), "etl", 2, 0, "DE"),
        (1, 2, *[None] * 7, "gpt", 0, 3, "AI"),
        (2, *latest_row),
    ]
    assert_same_rows(publish_marts(spark, behind, target), expected)
    model_files = [model.inputFiles() for model in load_serving(spark, target)]

    assert_same_rows(
        publish_marts(spark, behind, target), [(1, *latest_row), (2, *latest_row)]
    )
    assert [model.inputFiles() for model in load_serving(spark, target)] == model_files


def test_publishing_scans_each_input_once(spark, behind, target, written):
    publish_marts(spark, behind, target)
    inputs = ("staging_cleaned", "repo_history", "repo_history_snapshot", "raw_repos")
    assert [count_scans(written, f"/{name}.parquet/") for name in inputs] == [
        1,
        1,
        1,
        1,
    ]


def test_interrupted_release_publishes_nothing(spark, behind, target, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    monkeypatch.setattr(files, "publish_text", fail_publish)
    with pytest.raises(InterruptedError):
        publish_marts(spark, behind, target)
    assert Warehouse(spark, target).tables() == []


def test_releases_preserve_null_and_duplicate_ids(spark, tmp_path, target):
    source = write_tables(
        tmp_path,
        staging_cleaned=[staged(None, name=None), *[staged(1, name="etl")] * 2],
        repo_history=[],
        repo_history_snapshot=[
            make_snapshot_version(1, day(1), day(2), stars=3),
            make_snapshot_version(1, day(2), day(3), stars=None),
            make_snapshot_version(1, day(3), name=None, stars=4),
            make_snapshot_version(2, day(1), day(2)),
            make_snapshot_version(None, day(1)),
        ],
        raw_repos=[],
    )
    release_rows = [
        *[(1, None, "DE", 4, None, None, None, day(3), "etl", 2, 0, "DE")] * 2,
        (None, "repo", "DE", 1, None, None, None, day(1), *[None] * 4),
        (*[None] * 9, 0, 0, "OTHER"),
    ]
    expected = [(release_no, *row) for release_no in (1, 2) for row in release_rows]
    assert_same_rows(publish_marts(spark, source, target), expected)


def test_new_session_reads_materialized_models(spark, behind, target):
    publish_marts(spark, behind, target)
    session = spark.newSession()
    publish_views(session, target)
    for name, model in zip(
        ("repo_trends", "repo_classification"), load_serving(session, target)
    ):
        paths = {*session.table(name).inputFiles(), *model.inputFiles()}
        assert paths and all(f"/{name}/" in path for path in paths)


def test_dashboard_reflects_snapshot_and_staging_changes(spark, behind, target):
    def read_dashboard():
        return attach_labels(spark, target, on="repo_id").select(
            "current_stars", "topic_reclassified"
        )

    publish_marts(spark, behind, target)
    assert_same_rows(read_dashboard(), [(5, "AI")])
    rollback_history(spark, behind, target, to=day(2))
    assert_same_rows(read_dashboard(), [(4, "AI")])
    refresh_staging(
        spark,
        write_tables(behind, raw_repos=[make_hit(day(4), 1, 1, name="dbt")]),
        target,
    )
    assert_same_rows(read_dashboard(), [(4, "DE")])


def test_bi_extract_versions_profile_on_descriptive_attribute_change(
    spark, tmp_path, target
):
    texts = [None, None, "", 'etl\n"é"', None]
    history = [
        version(1, day(n), description=text, stars=n or None)
        for n, text in enumerate(texts)
    ]
    extract_df = export_bi_extract(
        spark, write_tables(tmp_path, repo_history=history), target
    )

    assert_same_rows(
        extract_df.select("stars", "profile_no"),
        [(None, 1), (1, 1), (2, 2), (3, 3), (4, 4)],
    )
    dimension_df = Warehouse(spark, target).table("dim_repo_profile")
    assert_same_rows(
        dimension_df.select(
            "description", "topic_reclassified", "valid_from", "valid_to"
        ),
        [
            (None, "OTHER", day(0), day(2)),
            ("", "OTHER", day(2), day(3)),
            (texts[3], "DE", day(3), day(4)),
            (None, "OTHER", day(4), None),
        ],
    )


@pytest.fixture(scope="module")
def adopted(spark, sample_data, tmp_path_factory) -> tuple[str, str]:
    source = str(sample_data / "sf0.01")
    target = str(tmp_path_factory.mktemp("adopted"))
    adopt_tables(spark, source, target)
    return source, target


@pytest.mark.parametrize(
    ("name", "months"),
    [
        ("top_by_stars", ()),
        ("freshness", ()),
        ("versions", ()),
        ("name_collisions", ()),
        ("language_counts", ()),
        ("top_languages", ()),
        ("current_rows", ()),
        ("outdated_names", ()),
        ("as_of_instant", ("02", "03", "04")),
        ("period_growth", ("04",)),
    ],
)
def test_reports_scan_only_required_partitions(spark, adopted, written, name, months):
    source, target = adopted
    result_df = entry_points()[name](spark, target)
    assert_matches_sql(result_df, source, name)
    tables = ("repo_history", "repo_history_snapshot")
    scanned_partitions = set().union(
        *(
            get_scanned_partitions(df, table)
            for df in (result_df, *written)
            for table in tables
        )
    )
    assert scanned_partitions == {
        "_part=live",
        *(f"_part=closed-2024-{month}" for month in months),
    }


def test_land_raw_reads_only_incoming_and_interrupted_runs(
    spark, tmp_path, target, monkeypatch
):
    def land_batch(*rows: dict):
        return land_raw(
            spark,
            write_tables(tmp_path / str(rows[0]["seq"]), raw_repos=list(rows)),
            target,
        )

    def land_then_fail(*args, original_land=raw_store.land):
        original_land(*args)
        raise InterruptedError

    land_batch(make_hit(day(1), 1, 1), make_hit(day(2), 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(raw_store, "land", land_then_fail)
        land_batch(make_hit(day(2), 2, 1))
    # Corrupt the first run's file so that any attempt to read it fails.
    [first_run_file] = (tmp_path / "warehouse").glob(
        "raw_repos.parquet/run_ts=2024-01-01*/*.parquet"
    )
    first_run_file.write_bytes(b"not parquet")

    summary_df = land_batch(make_hit(day(3), 3, 1)).select("run_ts", "hits")
    assert_same_rows(summary_df, [(day(1), 1), (day(2), 2), (day(3), 1)])
