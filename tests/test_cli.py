"""Tests that the CLI parses typed options and passes them to the entry points."""

from __future__ import annotations

from datetime import timedelta

import pytest

from starwake.cli import build_parser, main
from tests.compare import assert_same_rows
from tests.rows import day, make_snapshot_version, staged, version, write_tables


def test_sql_command_queries_job_output(spark, tmp_path, target, capsys):
    source = write_tables(tmp_path, repo_history=[version(1, day(1), name="lonely")])
    main(
        ["scd2_snapshot", source, "--target", target, "--at", "2024-01-02T03:00+01:00"]
    )
    capsys.readouterr()
    main(["sql", target, "--query", "SELECT name, last_updated FROM repo_trends"])
    assert "|lonely|2024-01-02 02:00:00|" in capsys.readouterr().out


def test_report_accepts_option_and_saves_output(spark, tmp_path):
    source = write_tables(
        tmp_path,
        repo_history_snapshot=[make_snapshot_version(1, day(1), name="twin")],
        staging_cleaned=[staged(1, name="renamed-etl"), staged(2, name="twin")],
    )
    main(
        ["attach_labels", source, "--on", "repo_id", "--save", str(tmp_path / "board")]
    )
    report_df = spark.read.parquet(str(tmp_path / "board"))
    assert_same_rows(
        report_df.select("label_repo_id", "topic_reclassified"), [(1, "DE")]
    )


def test_parses_duration_option():
    argv = ["stream_presence_spells", "in", "--target", "out", "--max-gap", "36h"]
    assert build_parser().parse_args(argv).max_gap == timedelta(hours=36)


@pytest.mark.parametrize("options", [["--target", "out"], ["--to", "2024-04-01"]])
def test_target_and_date_options_are_required(options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["rollback_history", "in", *options])
