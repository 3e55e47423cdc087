"""Test the jobs on sample tables against reference SQL and held-out labels."""

from __future__ import annotations

import re
from zlib import crc32

import duckdb
import pytest

from starwake.llm import jobs
from starwake.llm.__main__ import main
from starwake.llm.chat_template import Template
from starwake.plain_sql import load_sql
from tests.compare import assert_same_rows
from tests.plans import assert_scalable, plan_of
from tests.rows import read_rows


@pytest.fixture(scope="module")
def source(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, source, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        assert_same_rows(
            job(spark, source), connection.sql(load_sql(job.__name__)).fetchall()
        )


def test_decontamination_runs_no_python_on_executors(spark, source, written):
    for df in (jobs.benchmark_overlap(spark, source), *written):
        assert_scalable(df)
        assert not re.search("Python|Arrow|Pandas|RDD", plan_of(df))


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.toxicity_scores, "toxic", 2, 4), (jobs.quality_scores, "quality", 0, 5)],
)
def test_held_out_accuracy(spark, sample_data, job, label, fold, folds):
    source = str(sample_data / "sf0.1")
    true_labels = {row["doc_id"]: row[label] for row in read_rows(source, "labels")}
    rows = job(spark, source).collect()

    assert len(rows) == len(read_rows(source, "documents"))
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) > 0.9 * len(predictions)


def test_extracts_text_without_footer_from_every_page(spark, source):
    rows = jobs.page_texts(spark, source).collect()
    assert len(rows) == len(read_rows(source, "pages"))
    assert all(0 < len(row.text) == row.n_chars and "©" not in row.text for row in rows)


def test_conversations_saved_by_cli_round_trip(spark, source, tmp_path):
    main(["formatted_conversations", source, "--save", str(tmp_path / "chats")])
    chats = (
        spark.read.parquet(str(tmp_path / "chats")).orderBy("conv_id", "part").collect()
    )

    input_turns = sorted(
        tuple(row.values()) for row in read_rows(source, "conversations")
    )
    parsed_turns = [
        (row.conv_id, *turn)
        for row in chats
        for turn in Template().parse(row.formatted)
    ]
    assert parsed_turns == [
        (conv_id, role, text or "") for conv_id, _, role, text in input_turns
    ]


def test_fingerprints_match_iff_documents_have_same_lines(spark, source):
    rows = jobs.document_fingerprints(spark, source).collect()
    fingerprints = {doc_id: bytes(fingerprint) for doc_id, fingerprint in rows}
    pairs = {
        (
            tuple(sorted(filter(None, (row["text"] or "").split("\n")))),
            fingerprints[row["doc_id"]],
        )
        for row in read_rows(source, "documents")
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(fingerprints.values()))
        < len(fingerprints)
    )
