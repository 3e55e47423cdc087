"""Tests that SCD Type 2 jobs are idempotent, composable and reusable for other entities."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starwake.operators.scd2 import Layout, merge_versions
from starwake.plans.dashboard.reports import attach_labels
from starwake.plans.history import jobs
from starwake.plans.history.adoption import adopt_tables
from starwake.plans.ingestion.jobs import (
    daily_run,
    ingest_history,
    quarantine_raw,
    refresh_staging,
)
from starwake.plans.models.jobs import build_models
from starwake.plans.quality.jobs import history_integrity_audit
from starwake.sources.datasets import create_small_df
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING, SchemaError
from starwake.sources.warehouse import Warehouse
from tests import naive
from tests.awkward import RUNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    day,
    make_df,
    make_hit,
    make_snapshot_version,
    staged,
    version,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.scd2_merge,
        jobs.scd2_snapshot,
        jobs.sync_renames,
        jobs.repair_history,
        jobs.backfill_late_runs,
        jobs.rollback_history,
        jobs.retire_vanished_repos,
        quarantine_raw,
    ],
)
def test_job_is_idempotent(spark, awkward_source, target, job):
    job(spark, awkward_source, target)
    assert_matches_sql(job(spark, awkward_source, target), awkward_source, job.__name__)


def test_repaired_history_passes_integrity_audit(spark, awkward_source, target):
    assert not history_integrity_audit(spark, awkward_source, target).isEmpty()
    jobs.repair_history(spark, awkward_source, target)
    assert history_integrity_audit(spark, awkward_source, target).isEmpty()


def test_merge_into_empty_history_matches_full_replay(spark, awkward, tmp_path):
    source = write_tables(tmp_path, raw_repos=awkward["raw_repos"])
    assert_matches_sql(ingest_history(spark, source), source, "replay_history")


def test_chained_jobs_read_upstream_output_from_target(
    spark, awkward, awkward_source, target
):
    refresh_staging(spark, awkward_source, target)
    history = naive.merge(
        awkward["repo_history"], naive.stage(awkward["raw_repos"], RUNS[-1])
    )
    assert_same_rows(jobs.scd2_merge(spark, awkward_source, target), history)
    snapshot = naive.take_snapshot(awkward["repo_history_snapshot"], history, RUNS[-1])
    assert_same_rows(
        jobs.scd2_snapshot(spark, awkward_source, target, at=RUNS[-1]), snapshot
    )


def test_incremental_run_does_not_read_closed_versions(
    spark, tmp_path, target, monkeypatch
):
    source = write_tables(
        tmp_path, raw_repos=[make_hit(day(n), 1, 1, stars=n) for n in (1, 2, 3.5)]
    )
    daily_run(spark, source, target, until=day(2))
    original_table = Warehouse.table
    original_commit = Warehouse.commit
    input_files = []

    def table_spy(*args):
        df = original_table(*args)
        input_files.extend(df.inputFiles())
        return df

    def check_inputs_and_commit(*args):
        assert input_files and not [path for path in input_files if "=closed" in path]
        original_commit(*args)

    monkeypatch.setattr(Warehouse, "table", table_spy)
    monkeypatch.setattr(Warehouse, "commit", check_inputs_and_commit)
    daily_run(spark, source, target)
    assert Warehouse(spark, target).latest(HISTORY.name) == day(3.5)


def test_initial_snapshot_creates_table(spark, tmp_path):
    source = write_tables(tmp_path, repo_history=[version(1, day(1))])
    assert_same_rows(
        jobs.scd2_snapshot(spark, source, at=day(1)), [make_snapshot_version(1, day(1))]
    )


def test_backfill_does_not_reprocess_run_of_dropped_version(spark, tmp_path, target):
    history = [
        version(1, day(1), day(3)),
        version(1, day(3), stars=2),
        version(2, day(9)),
    ]
    raw_rows = [make_hit(day(2), 1, 1, stars=2), make_hit(day(3), 1, 1, stars=7)]
    source = write_tables(tmp_path, repo_history=history, raw_repos=raw_rows)
    expected = [
        version(1, day(1), day(2)),
        version(1, day(2), stars=2),
        version(2, day(9)),
    ]
    for _ in range(2):
        assert_same_rows(jobs.backfill_late_runs(spark, source, target), expected)


def test_sync_renames_restores_dashboard_label(spark, tmp_path, target):
    source = write_tables(
        tmp_path,
        raw_repos=[make_hit(day(2), 1, 1, name="new-etl")],
        repo_history=[version(1, day(1), name="old")],
        repo_history_snapshot=[make_snapshot_version(1, day(1), name="old")],
    )
    refresh_staging(spark, source, target)
    assert_same_rows(
        jobs.sync_renames(spark, source, target), [version(1, day(1), name="new-etl")]
    )
    assert attach_labels(spark, target).first().topic_reclassified == "DE"


def test_merge_into_unpartitioned_history(spark, awkward_source, target):
    warehouse = Warehouse(spark, target, awkward_source)
    warehouse.replace(HISTORY.name, warehouse.input(HISTORY))
    assert_matches_sql(
        jobs.scd2_merge(spark, awkward_source, target), awkward_source, "scd2_merge"
    )


def test_adopting_catalog_tables_allows_only_safe_casts(spark, target):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = {
        STAGING: staged(1, timestamp),
        HISTORY: version(1, timestamp),
        SNAPSHOT: make_snapshot_version(1, timestamp),
    }
    legacy_columns = {
        "stars": F.col("stars").cast("int"),
        "loaded_at": F.lit(f"{timestamp}Z").cast("timestamp"),
        "bookkeeping": F.lit("unused"),
    }
    for table, row in rows.items():
        legacy_df = make_df(spark, table, [row]).withColumns(legacy_columns)
        legacy_df.createOrReplaceTempView(f"old_{table.name}")
    views = dict(
        zip(["staging", "history", "snapshot"], (f"old_{table.name}" for table in rows))
    )

    adopt_tables(spark, target, target, **views)

    for table, row in rows.items():
        assert_same_rows(Warehouse(spark, target).input(table), [row])
    legacy_df.withColumn("stars", F.lit(1.5)).createOrReplaceTempView(views["snapshot"])
    with pytest.raises(SchemaError, match="stars should be bigint but is double"):
        adopt_tables(spark, target, target, **views)


def test_models_are_registered_as_views(spark, awkward_source):
    result_df = build_models(spark, awkward_source)
    query_names_by_view = {
        "stg_repos": "stage",
        "repo_features": "keyword_features",
        "repo_scoring": "weighted_scores",
        "repo_classification": "repo_classification",
    }
    for view, query_name in query_names_by_view.items():
        assert_matches_sql(spark.table(view), awkward_source, query_name)
    trends_df = spark.table("repo_trends")
    assert_same_rows(trends_df, result_df.select(*trends_df.columns))


def test_merge_supports_custom_scd2_layout(spark):
    layout = Layout(key="sku", start="since", end="until", compared=("price",))
    current_df = create_small_df(
        spark, [("a", 5, 0, None)], "sku STRING, price INT, since INT, until INT"
    )
    updates = [
        ("a", 9, 0),
        ("a", 5, 1),
        ("a", None, 2),
        ("a", None, 3),
        ("a", 5, 4),
        ("b", 1, 2),
    ]
    updates_df = create_small_df(spark, updates, "sku STRING, price INT, since INT")
    assert_same_rows(
        merge_versions(current_df, updates_df, layout),
        [("a", 5, 0, 2), ("a", None, 2, 4), ("a", 5, 4, None), ("b", 1, 2, None)],
    )
