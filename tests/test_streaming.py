"""Streams end with the batch answer, whatever the arrival order, batch bounds and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starwake.plans.history.jobs import repair_history
from starwake.plans.ingestion.jobs import daily_run, land_raw
from starwake.plans.quality.reports import reconcile_history_snapshot
from starwake.sources import files
from starwake.sources.schemas import RAW
from starwake.sources.warehouse import Warehouse
from starwake.streaming import state
from starwake.streaming.history import incremental_history, stream_trends
from starwake.streaming.repositories import (
    stream_latest_state,
    stream_presence_spells,
    stream_surge_alerts,
)
from starwake.streaming.runner import HitStream, StreamStateError
from starwake.streaming.totals import stream_daily_category_totals, stream_run_monitor
from tests.compare import assert_matches_sql, assert_same_rows
from tests.parallel import run_checks_concurrently
from tests.plans import count_shuffled_rows, spy_on_writes
from tests.rows import (
    day,
    make_hit,
    make_raw_row,
    make_snapshot_version,
    make_star_history,
    version,
    write_tables,
)

STREAMS = [
    incremental_history,
    stream_trends,
    stream_latest_state,
    stream_surge_alerts,
    stream_presence_spells,
    stream_daily_category_totals,
    stream_run_monitor,
]


def deliveries(raw: list[dict], count: int) -> list[list[dict]]:
    """Cut the rows into deliveries that are roughly in run order, with many rows far too late."""
    rng = random.Random(5)
    arriving = sorted(
        raw, key=lambda row: row["run_ts"] + timedelta(rng.choice([0, 0, 0, 3, 70]))
    )
    size = len(raw) // count + 1
    return [arriving[start : start + size] for start in range(0, len(raw), size)]


def assert_incremental_matches_batch(
    spark, awkward: dict[str, list[dict]], folder: Path, stream
) -> None:
    source = write_tables(folder, repo_history=awkward["repo_history"])
    target = str(folder / "warehouse")
    for number, delivery in enumerate(deliveries(awkward["raw_repos"], 4)):
        write_tables(source, raw_repos=delivery)
        if number in (1, 3):
            result = stream(spark, source, target, files_per_batch=1)
            assert_matches_sql(result, source, stream.__name__)

    warehouse = Warehouse(spark, target)
    assert warehouse.note(stream.__name__)["batch"] == 3
    if stream is incremental_history:
        assert_matches_sql(
            warehouse.table("staging_cleaned"), source, "refresh_staging"
        )
        assert_matches_sql(warehouse.table("quarantine"), source, "quarantine_raw")
        statuses = reconcile_history_snapshot(spark, target).select("status").distinct()
        assert_same_rows(statuses, [("equal",)])


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    folders = {stream: tmp_path_factory.mktemp("stream") for stream in STREAMS}
    yield from run_checks_concurrently(
        request,
        lambda stream: assert_incremental_matches_batch(
            spark, awkward, folders[stream], stream
        ),
        "stream",
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_pieces_and_a_restart_give_the_batch_answer(outcomes, stream):
    outcomes[(stream,)].result()


@pytest.mark.parametrize("committed", [False, True])
def test_a_batch_cut_short_is_counted_once(
    spark, tmp_path, target, monkeypatch, committed
):
    source = write_tables(tmp_path, raw_repos=[make_hit(day(1), 1, 1)] * 2)
    publish = files.publish_text

    def stop(*arguments):
        if committed:
            publish(*arguments)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "publish_text", stop)
        stream_run_monitor(spark, source, target)
    assert [
        row.deliveries for row in stream_run_monitor(spark, source, target).collect()
    ] == [2]


def test_late_hits_split_and_cancel_versions_without_rewriting_old_days(
    spark, tmp_path, target
):
    def deliver(*raw: dict):
        return incremental_history(
            spark, write_tables(tmp_path, raw_repos=list(raw)), target
        )

    assert deliver(make_raw_row(day(1), 0, None)).isEmpty()
    readings = {1: 1, 2: 2, 6: 2, 8: 3}
    deliver(
        *[
            make_hit(day(number), 5, 1, stars=stars)
            for number, stars in readings.items()
        ]
    )
    old_day = (
        Warehouse(spark, target).table("repo_history", ["2024-01-02"]).inputFiles()
    )

    history = deliver(make_hit(day(4), 5, 1, stars=9), make_hit(day(8), 1, 1, stars=2))
    assert_same_rows(history, make_star_history(1, {1: 1, 2: 2, 4: 9, 6: 2}))
    assert old_day and set(old_day) < set(history.inputFiles())


def test_a_late_landing_joins_two_spells(spark, tmp_path, target):
    def land(*numbers: float):
        raw = [make_hit(day(number), 1, 1) for number in numbers]
        land_raw(spark, write_tables(tmp_path / str(numbers[0]), raw_repos=raw), target)
        return stream_presence_spells(spark, target, target)

    Path(target, "raw_repos.parquet").mkdir(parents=True)
    assert stream_presence_spells(spark, target, target).isEmpty()
    assert land(1, 6).count() == 2
    assert_same_rows(land(3.5, 6), [(1, day(1), day(6), 3)])


def test_a_stream_refuses_state_that_is_not_its_own(spark, target):
    def fold(warehouse, batch):
        warehouse.replace(RAW.name, batch)

    def apply(name="ours", query_id="first", **settings):
        stream = HitStream(name, RAW, fold, settings)
        stream.apply_once(Warehouse(spark, target), spark.range(1), query_id, 0)

    apply()
    for difference in ({"name": "theirs"}, {"query_id": "second"}, {"max_gap": 1}):
        with pytest.raises(StreamStateError):
            apply(**difference)


def test_a_stream_refuses_a_history_that_a_batch_job_rewrote(spark, tmp_path, target):
    source = write_tables(
        tmp_path, raw_repos=[make_hit(day(1), 1, 1), make_hit(day(3), 1, 1, stars=2)]
    )
    incremental_history(spark, source, target)
    repair_history(spark, source, target)
    write_tables(source, raw_repos=[make_hit(day(2), 1, 1, stars=5)])
    with pytest.raises(StreamingQueryException, match="A batch job has changed"):
        incremental_history(spark, source, target)


def test_a_missing_source_is_an_error_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_trends(spark, str(tmp_path))


@pytest.mark.parametrize("runs_per_batch", [10, 4, 1])
def test_whole_runs_give_the_daily_snapshot_however_batched(
    spark, tmp_path, runs_per_batch
):
    rng = random.Random(2)
    source, streamed, daily = (
        str(tmp_path / name) for name in ("source", "streamed", "daily")
    )
    for run in range(1, 11):
        found = [
            make_hit(day(run), n, n, stars=rng.choice([1, 1, 2]))
            for n in rng.sample(range(12), 8)
        ]
        write_tables(source, raw_repos=found)
        if run % runs_per_batch == 0 or run == 10:
            incremental_history(spark, source, streamed)
    daily_run(spark, source, daily)

    for name in ("staging_cleaned", "repo_history", "repo_history_snapshot"):
        assert_same_rows(
            Warehouse(spark, streamed).table(name), Warehouse(spark, daily).table(name)
        )


def test_a_late_piece_reaches_the_snapshot_only_through_current_rows(
    spark, tmp_path, target
):
    on_time = [make_hit(day(1), 1, 1), make_hit(day(1), 2, 2), make_hit(day(3), 1, 1)]
    for raw in (
        on_time,
        [make_hit(day(2), 1, 1, stars=7), make_hit(day(2), 2, 2, stars=7)],
    ):
        incremental_history(spark, write_tables(tmp_path, raw_repos=raw), target)

    corrected = day(3) + timedelta(microseconds=1)
    expected = [
        make_snapshot_version(1, day(1)),
        make_snapshot_version(2, day(1), corrected),
        {**make_snapshot_version(2, corrected, stars=7), "loaded_at": day(2)},
    ]
    assert_same_rows(Warehouse(spark, target).table("repo_history_snapshot"), expected)


@pytest.mark.parametrize("stream", STREAMS[:4])
def test_one_hit_neither_shuffles_nor_rewrites_the_state(
    spark, tmp_path, target, monkeypatch, stream
):
    monkeypatch.setattr(state, "FOLD_SHARE", 1)
    repos = range(3_000)
    source = write_tables(
        tmp_path,
        repo_history=[version(n, day(0)) for n in repos],
        raw_repos=[make_hit(day(1), 10 + n, n, stars=50) for n in repos],
    )
    stream(spark, source, target)

    moved = []

    def measure(rows):
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            moved.append(rows.count() + count_shuffled_rows(rows))

    spy_on_writes(monkeypatch, measure)
    for seq, stars in ((2, 60), (1, 70)):
        write_tables(source, raw_repos=[make_hit(day(1), seq, 7, stars=stars)])
        assert_matches_sql(stream(spark, source, target), source, stream.__name__)
    assert 0 < sum(moved) < 300


@pytest.mark.parametrize("stream", [stream_daily_category_totals, stream_run_monitor])
def test_a_batch_leaves_nothing_in_the_shared_folder(spark, tmp_path, target, stream):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.iterdir())
    stream(spark, write_tables(tmp_path, raw_repos=[make_hit(day(1), 1, 1)]), target)
    assert set(shared.iterdir()) == before
