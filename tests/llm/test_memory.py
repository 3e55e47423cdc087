"""Tests for the memory usage of the corpus operators. All texts are synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starwake.llm import batches
from starwake.llm.blocks import Blocks, count_array_keys
from starwake.llm.minhash import PassageRule, Signatures
from starwake.llm.text_cnn import TextCnnConfig, train
from starwake.llm.words import TokenizedTexts
from tests.llm.corpus import to_sorted_tuples, documents, make_sentence


def test_blocks_are_transferred_in_small_batches_without_data_loss(spark):
    text = make_sentence("filler", 2_000)
    rows = [(n, f"{n} {text}") for n in range(400)]
    blocks = Blocks(documents(spark, rows).select("doc_id", "text"))

    def count_tokens(block):
        return count_array_keys([TokenizedTexts(block["text"]).hashes])

    def add_max_batch_bytes(block, response):
        max_bytes = max(batch.nbytes for batch in block.to_batches())
        return block.drop_columns("block").append_column(
            "largest", [[max_bytes] * block.num_rows]
        )

    token_counts = blocks.combine(blocks.ask(count_tokens), np.add)
    with batches.small_batches(spark):
        actual = blocks.revisit(
            [token_counts],
            add_max_batch_bytes,
            "doc_id long, text string, largest long",
        ).collect()

    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(rows)
    assert max(row.largest for row in actual) < 1.1 * batches.BATCH_BYTES


def test_batch_size_is_restored_after_error(spark):
    original_limit = spark.conf.get(batches.BATCH_BYTES_SETTING)
    with pytest.raises(ConnectionError), batches.small_batches(
        spark
    ), batches.small_batches(spark):
        raise ConnectionError
    assert spark.conf.get(batches.BATCH_BYTES_SETTING) == original_limit


@pytest.mark.parametrize(
    ("count", "width", "sizes"), [(25, 96, [10, 10, 5]), (2, 5_000, [1, 1])]
)
def test_rebatch_splits_on_row_boundaries(monkeypatch, count, width, sizes):
    monkeypatch.setattr(batches, "BATCH_BYTES", 1_000)
    table = pa.table({"packed": [bytes([n]) * width for n in range(count)]})
    assert batches.rebatch(table) == table and batches.rebatch(table[:0]) == table[:0]
    assert [batch.num_rows for batch in batches.rebatch(table).to_batches()] == sizes


def test_signatures_retain_under_32_bytes_per_word():
    table = pa.table({"text": [make_sentence(n, 500) for n in range(200)]})
    Signatures(table[:1], PassageRule())
    tracemalloc.start()
    try:
        signatures = Signatures(table, PassageRule())
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(signatures.least) == 200 * 451
    assert retained_bytes < 4 * 8 * 200 * 500


def test_training_peak_memory_is_under_three_times_tokenized_sample_size():
    texts = pa.array([make_sentence(n, 4_000) for n in range(10)] * 100)
    tracemalloc.start()
    try:
        train(texts, np.arange(len(texts)) % 2, TextCnnConfig(steps=1, batch_size=4))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * 4 * 4_000 * len(texts)
