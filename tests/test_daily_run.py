"""Tests that the daily pipeline matches sequential runs, even when interrupted, split or rerun."""

from __future__ import annotations

from datetime import datetime

import pytest

from starwake.plans.dashboard.jobs import dashboard_refresh
from starwake.plans.history.jobs import rollback_history
from starwake.plans.ingestion.jobs import daily_run, ingest_history, land_raw
from starwake.plans.momentum.reports import momentum_onset
from starwake.sources import files
from starwake.sources.warehouse import Warehouse
from tests import naive
from tests.awkward import RUNS, generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.plans import plan_of, count_scans
from tests.rows import (
    day,
    make_hit,
    make_raw_row,
    read_rows,
    make_snapshot_version,
    version,
    write_tables,
)

INPUTS = ("raw_repos", "repo_history", "repo_history_snapshot")
OUTPUTS = ("staging_cleaned", "repo_history", "repo_history_snapshot")


def assert_matches_naive_daily_run(spark, source: str, target: str) -> None:
    expected = naive.daily_run(*(read_rows(source, name) for name in INPUTS))
    for name, rows in zip(OUTPUTS, expected):
        assert_same_rows(Warehouse(spark, target).table(name), rows)


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_single_pass_matches_sequential_runs(spark, tmp_path, target, seed):
    source = write_tables(tmp_path, **generate_edge_case_tables(seed))
    daily_run(spark, source, target)
    assert_matches_naive_daily_run(spark, source, target)


def test_daily_run_is_idempotent_on_sample_data(spark, sample_data, target):
    source = str(sample_data / "sf0.01")
    first_result = daily_run(spark, source, target).collect()
    before = Warehouse(spark, target)

    assert_same_rows(daily_run(spark, source, target), first_result)
    assert_matches_naive_daily_run(spark, source, target)
    for name in ("quarantine", "finished_runs"):
        assert not before.table(name).isEmpty()
        assert_same_rows(Warehouse(spark, target).table(name), before.table(name))
    join_sql = "SELECT t.*, topic_reclassified FROM repo_trends t LEFT JOIN repo_classification c"
    assert_same_rows(spark.sql(f"{join_sql} ON t.repo_id = c.repo_id"), first_result)


def test_interrupted_run_commits_nothing_and_resumes(
    spark, awkward_source, target, monkeypatch
):
    daily_run(spark, awkward_source, target, until=RUNS[4])
    before = Warehouse(spark, target)

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        daily_run(spark, awkward_source, target)
    for name in before.tables():
        assert (
            Warehouse(spark, target).table(name).inputFiles()
            == before.table(name).inputFiles()
        )

    daily_run(spark, awkward_source, target)
    after = Warehouse(spark, target)
    assert_matches_naive_daily_run(spark, awkward_source, target)
    assert (
        sorted(row.run_ts for row in after.table("finished_runs").collect()) == RUNS[3:]
    )
    closed_partitions = [
        p for p in before.parts("repo_history") if p.startswith("closed")
    ]
    closed_files = set(before.table("repo_history", closed_partitions).inputFiles())
    assert closed_files and closed_files < set(after.table("repo_history").inputFiles())


def test_incremental_ingestion_matches_reference(
    spark, awkward, awkward_source, target
):
    ingest_history(spark, awkward_source, target, until=RUNS[3])
    _, history, _ = naive.daily_run(*(awkward[name] for name in INPUTS))
    assert_same_rows(ingest_history(spark, awkward_source, target), history)


def test_assigns_no_labels_without_pending_runs(spark, tmp_path):
    source = write_tables(
        tmp_path,
        raw_repos=[make_hit(day(2), 1, 1, stars=9)],
        repo_history=[version(1, day(2), stars=5)],
        repo_history_snapshot=[make_snapshot_version(1, day(1), stars=4)],
    )
    expected = [(1, "repo", "DE", 4, None, None, None, day(1), None)]
    assert_same_rows(daily_run(spark, source), expected)


def make_three_runs() -> list[dict]:
    stars_by_repo = {
        1: (100, 160, 183),
        2: (800, 801, 801),
        3: (0, 0, 5),
        4: (50,),
        5: (10, 10, 10),
        6: (2, 2, 4),
        7: (40, 30, 30),
        8: (20, 25, 25),
    }
    names = dict(
        enumerate("dbt-kit llm-app zero gone old twin twin docs".split(), start=1)
    )
    return [
        make_hit(
            day(run),
            repo_id,
            repo_id,
            name="new" if repo_id == 5 and run > 1 else names[repo_id],
            description={6: "etl", 7: "gpt", 8: "manual" if run == 3 else None}.get(
                repo_id
            ),
            stars=count,
        )
        for repo_id, counts in stars_by_repo.items()
        for run, count in enumerate(counts, start=1)
    ]


THREE_RUN_TRENDS = [
    (1, "dbt-kit", "DE", 183, 160, 23, 14.38, day(3), "DE"),
    (3, "zero", "DE", 5, 0, 5, None, day(3), "OTHER"),
    (6, "twin", "DE", 4, 2, 2, 100.0, day(3), "DE"),
    (2, "llm-app", "DE", 801, 800, 1, 0.13, day(2), "AI"),
    (8, "docs", "DE", 25, 25, 0, 0.0, day(3), "OTHER"),
    (7, "twin", "DE", 30, 40, -10, -25.0, day(2), "AI"),
    (4, "gone", "DE", 50, None, None, None, day(1), None),
    (5, "old", "DE", 10, None, None, None, day(1), "OTHER"),
]


def test_end_to_end_with_same_source_and_target(spark, tmp_path, target):
    land_raw(
        spark, write_tables(tmp_path / "delivery", raw_repos=make_three_runs()), target
    )

    assert_same_rows(daily_run(spark, target, target), THREE_RUN_TRENDS)
    ranked_ids = [row.repo_id for row in spark.table("repo_trends").collect()]
    assert ranked_ids == [row[0] for row in THREE_RUN_TRENDS]

    header_df = dashboard_refresh(spark, target, target).filter(
        "category_filter = 'ALL'"
    )
    top_repo = ("dbt-kit", 23, 14.38)
    assert_same_rows(
        header_df, [("ALL", 10, 1142, 164.51 / 7, *top_repo, "2024-01-03 00:00")]
    )
    streaks = [(1, 2, 2, 83), (2, 2, 1, 1), (3, 3, 1, 5), (6, 3, 1, 2), (8, 2, 1, 5)]
    assert_same_rows(
        momentum_onset(spark, target),
        [(repo, day(start), *rest) for repo, start, *rest in streaks],
    )


def test_rolled_back_runs_are_replayed(spark, tmp_path, target):
    source = write_tables(tmp_path, raw_repos=make_three_runs())
    daily_run(spark, source, target)
    before = Warehouse(spark, target)

    assert rollback_history(spark, source, target, to=datetime(2024, 1, 1)).count() == 8
    assert_same_rows(daily_run(spark, source, target), THREE_RUN_TRENDS)
    for name in before.tables():
        assert_same_rows(Warehouse(spark, target).table(name), before.table(name))


def test_skips_merge_without_pending_runs(spark, tmp_path, target, written):
    source = write_tables(tmp_path, raw_repos=make_three_runs())
    daily_run(spark, source, target)
    written.clear()

    assert_same_rows(daily_run(spark, source, target), THREE_RUN_TRENDS)
    assert not [
        df for df in written if "Window" in plan_of(df) or "is_current" in df.columns
    ]


def test_incremental_run_does_not_scan_closed_partitions(
    spark, tmp_path, target, written
):
    source = write_tables(tmp_path, raw_repos=make_three_runs())
    daily_run(spark, source, target, until=day(2))
    written.clear()

    assert_same_rows(daily_run(spark, source, target), THREE_RUN_TRENDS)
    assert not [
        path for df in written for path in df.inputFiles() if "_part=closed" in path
    ]


def test_each_input_is_scanned_once(spark, awkward_source, target, written):
    daily_run(spark, awkward_source, target)

    assert [count_scans(written, f"/{name}.parquet/") for name in INPUTS] == [1, 1, 1]
    trend_dfs = [df for df in written if "prev_stars" in df.columns]
    assert count_scans(trend_dfs, "/last_closed_versions/") == 1
    assert count_scans(trend_dfs, "/_part=closed") == 0
    label_dfs = [df for df in written if "topic_reclassified" in df.columns]
    assert count_scans(label_dfs, f"{target}/staging_cleaned/") == 1


def test_handles_nulls_duplicates_and_irregular_runs(spark, tmp_path, target):
    history = [
        version(1, day(1), stars=4),
        version(None, day(1), name=None),
        {**version(3, day(2)), "is_current": None},
    ]
    source = write_tables(
        tmp_path,
        raw_repos=[
            make_hit(day(2), 1, 1, stars=99),
            make_hit(day(3), 1, 1, stars=5),
            make_hit(day(3), 2, 2, name="gpt", stars=None),
            *[make_hit(day(3.5), 1, 1, name=None, stars=10)] * 2,
            make_raw_row(day(3.5), 2, None),
            # Intentionally malformed payload, so the latest run has no valid hit.
            make_raw_row(day(4), 1, "{"),
        ],
        repo_history=history,
        repo_history_snapshot=[
            make_snapshot_version(1, day(1), stars=4),
            make_snapshot_version(None, day(0), day(1)),
            make_snapshot_version(None, day(1), name=None),
            make_snapshot_version(4, day(0), day(1), stars=2),
            *[make_snapshot_version(4, day(1), stars=3)] * 2,
            make_snapshot_version(5, None, day(1)),
        ],
    )
    expected = [
        (1, None, "DE", 10, 5, 5, 100.0, day(3.5), "OTHER"),
        (2, "gpt", "DE", None, None, None, None, day(3), None),
        (None, None, "DE", 1, None, None, None, day(1), None),
        *[(4, "repo", "DE", 3, 2, 1, 50.0, day(1), None)] * 2,
    ]
    assert_same_rows(daily_run(spark, source, target), expected)

    warehouse = Warehouse(spark, target)
    assert_same_rows(
        warehouse.table("finished_runs"), [(day(3), 2, 0), (day(3.5), 1, 1)]
    )
    assert_same_rows(
        warehouse.table("quarantine").select("reason"), [("empty",), ("not_object",)]
    )
    assert_same_rows(
        warehouse.table("staging_cleaned").select("repo_id", "stars"), [(1, 10)]
    )
    assert_same_rows(
        warehouse.table("repo_history").select("repo_id", "stars", "is_current"),
        [(1, 4, False), (1, 5, False), (1, 10, True), (2, None, True), (None, 1, True)],
    )
