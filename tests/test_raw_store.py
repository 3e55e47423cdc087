"""Raw ingestion stores every search hit exactly once, without modifying it."""

from __future__ import annotations

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.plans.ingestion.jobs import land_raw
from starwake.sources.raw_store import read_raw_store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import day, make_hit, make_raw_row, write_tables


def distinct(rows: list[dict]) -> list[tuple]:
    return list({tuple(row.values()) for row in rows})


def test_deduplicates_overlapping_batches(
    spark, awkward, awkward_source, tmp_path, target
):
    raw_rows = awkward["raw_repos"]
    for index, batch in enumerate([raw_rows[300:], raw_rows[:400], raw_rows]):
        summary_df = land_raw(
            spark, write_tables(tmp_path / str(index), raw_repos=batch), target
        )
    assert_same_rows(read_raw_store(spark, target), distinct(raw_rows))
    assert_matches_sql(summary_df, awkward_source, "land_raw")
    assert len(list(Path(target).glob("*/run_ts=*"))) == summary_df.count()


def test_json_lines_round_trip(spark, awkward, tmp_path, target):
    # Synthetic payloads with characters that line-delimited formats tend to corrupt.
    payloads = ['{\r\n "id": 1\n}', "\x00 \\n\t ", '"', "🚀"]
    raw_rows = awkward["raw_repos"] + [
        make_raw_row(day(1), seq, payload) for seq, payload in enumerate(payloads)
    ]
    jsonl_path = tmp_path / "delivery.jsonl"
    jsonl_path.write_text(
        "\n".join(json.dumps(row, default=datetime.isoformat) for row in raw_rows)
    )
    land_raw(spark, str(jsonl_path), target, json_lines=True)
    assert_same_rows(read_raw_store(spark, target), distinct(raw_rows))


def test_late_hits_append_only_to_their_partition_and_reads_are_pruned(
    spark, tmp_path, target
):
    initial_hits = [make_hit(day(1), 1, 1), make_hit(day(2), 1, 1)]
    land_raw(spark, write_tables(tmp_path / "early", raw_repos=initial_hits), target)
    files_before = set(Path(target, "raw_repos.parquet").rglob("part-*"))
    land_raw(
        spark,
        write_tables(tmp_path / "late", raw_repos=[make_hit(day(1), 0, 2)]),
        target,
    )
    files_after = set(Path(target, "raw_repos.parquet").rglob("part-*"))

    assert files_before < files_after
    assert all("2024-01-01" in path.parent.name for path in files_after - files_before)
    recent_df = read_raw_store(spark, target).filter(F.col("run_ts") > instant(day(1)))
    assert (
        "PartitionFilters: [isnotnull(run_ts"
        in recent_df._jdf.queryExecution().toString()
    )


def test_ignores_uncommitted_files_from_crashed_ingestion(spark, tmp_path, target):
    source = write_tables(tmp_path / "delivery", raw_repos=[make_hit(day(1), 1, 1)])
    land_raw(spark, source, str(tmp_path / "elsewhere"))
    orphaned_task_dir = Path(
        target, "raw_repos.parquet/_temporary/0/task_1_0000_m_000000"
    )
    shutil.copytree(tmp_path / "elsewhere/raw_repos.parquet", orphaned_task_dir)

    assert [row.hits for row in land_raw(spark, source, target).collect()] == [1]


def test_rejects_batch_with_null_seq(spark, tmp_path, target):
    source = write_tables(
        tmp_path, raw_repos=[make_hit(day(1), 1, 1), make_hit(day(1), None, 2)]
    )
    with pytest.raises(SparkRuntimeException, match="needs run_ts, seq"):
        land_raw(spark, source, target)
    assert read_raw_store(spark, target).isEmpty()
