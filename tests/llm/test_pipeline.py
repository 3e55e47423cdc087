"""Test that each pipeline stage removes exactly the test data injected for that stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starwake.sources.datasets import create_small_df
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    make_sentence,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import LABELS_SCHEMA, make_toxic_text
from tests.plans import plan_of, spy_on_writes

CLEAN = {n: make_sentence(n, 150) for n in range(200) if n % 8}
PASSAGE = " ".join(prose(3, 150)[40:100])
PLANTED_DOCUMENTS = {
    300: make_toxic_text(300),
    301: CLEAN[1],
    302: replace_random_words(prose(2, 150), "near", 2),
    303: f"{make_sentence('before', 80)} {PASSAGE} {make_sentence('after', 80)}",
    304: f"{make_sentence('leak', 100)} {make_sentence('item', 20)}",
}


def write_source(spark, directory, rows: list[tuple]) -> str:
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": create_small_df(
            spark, [(n, int(n not in CLEAN)) for n in range(200)], LABELS_SCHEMA
        ),
        "benchmark": create_small_df(
            spark, [(1, make_sentence("item", 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.fixture
def source(spark, tmp_path) -> str:
    toxic_docs = {n: make_toxic_text(n) for n in range(0, 200, 8)}
    return write_source(
        spark,
        tmp_path,
        [*(CLEAN | toxic_docs | PLANTED_DOCUMENTS).items(), *make_edge_case_rows()],
    )


def test_each_stage_removes_only_targeted_content(spark, source):
    stage_dfs = [spark.read.parquet(f"{source}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    outputs = [{tuple(row[:2]) for row in df.collect()} for df in stage_dfs[1:]]

    clean_rows = {*CLEAN.items(), *(row[:2] for row in make_edge_case_rows())}
    deduplicated_row = (
        303,
        f"{make_sentence('before', 80)} {make_sentence('after', 80)}",
    )
    assert outputs[0] == clean_rows | {
        (n, PLANTED_DOCUMENTS[n]) for n in (301, 302, 303, 304)
    }
    assert outputs[1] == clean_rows | {(n, PLANTED_DOCUMENTS[n]) for n in (303, 304)}
    assert outputs[2] == clean_rows | {deduplicated_row, (304, PLANTED_DOCUMENTS[304])}
    assert outputs[3] == clean_rows | {deduplicated_row}
    assert outputs[4] and outputs[4] < outputs[3]


def test_python_stages_limit_arrow_batch_size(spark, source, monkeypatch):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limits = []
    original_limit = spark.conf.get(config_key)

    def record_batch_limit(df):
        if "Arrow" in plan_of(df):
            limits.append(int(spark.conf.get(config_key).rstrip("b")))

    spy_on_writes(monkeypatch, record_batch_limit)
    docs_df = spark.read.parquet(f"{source}/documents.parquet")
    for name in ("toxicity", "near_duplicates", "substring_dedup"):
        limits.clear()
        docs_df = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, source)
        )
        assert max(limits) <= 1 << 20, name
        assert spark.conf.get(config_key) == original_limit


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []


def test_failed_run_resumes_from_checkpoint(
    spark, tmp_path, target, monkeypatch, capsys
):
    source = write_source(spark, tmp_path, list(CLEAN.items())[:10])
    input_counts = []

    def flaky_stage(spark, docs_df, source):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise ConnectionError
        return docs_df.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", flaky_stage), ("two", flaky_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.main([source, target])
    corpus_pipeline.main([source, target])

    assert input_counts == [10, 9, 9]
    assert capsys.readouterr().out == "one: 9 rows\ntwo: 8 rows\n"
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_with_checkpoints(spark, f"{source}/other", target)
