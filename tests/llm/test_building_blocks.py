"""Tests for word hashing, block exchange, connected components and joining results to documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm import blocks, components
from starwake.llm.rows import left_join_results, row_key, exclude_by_row_key
from starwake.llm.words import TokenizedTexts
from starwake.sources.datasets import create_small_df
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    find_components,
    make_sentence,
    make_shingles,
    with_conflicting_columns,
    split_into_words,
)
from tests.plans import count_shuffled_rows

TEXTS = st.lists(
    st.none() | st.text("aAbÉé😀\0 \t\n\x0b\x1c\xa0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_into_words(text)]
    assert np.diff(tokenized.bounds).tolist() == [
        len(split_into_words(text)) for text in texts
    ]
    word_hash_pairs = set(zip(expected, tokenized.hashes.tolist()))
    assert (
        len(word_hash_pairs)
        == len(set(expected))
        == len(set(tokenized.hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_match_reference(texts, width):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    shingle_hashes, offsets = tokenized.shingle_sets(
        tokenized.bounds[:-1], np.diff(tokenized.bounds), width
    )
    expected = [make_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(shingle_hashes.tolist())) == len(set().union(*expected))


def test_key_counts_are_correct_when_tasks_flush_early(spark, monkeypatch):
    monkeypatch.setattr(blocks, "KEYS_PER_TASK", 100)
    texts = [make_sentence(seed, 150_000) for seed in range(6)]
    counts_df = blocks.count_keys(
        documents(spark, enumerate(texts)),
        lambda batch: TokenizedTexts(batch["text"]).hashes,
    )
    expected = Counter(word for text in texts for word in text.split())
    assert sorted(row["count"] for row in counts_df.collect()) == sorted(
        expected.values()
    )


@pytest.mark.parametrize(
    "repeated_text", [make_sentence("hot", 20), ""], ids=["prose", "empty"]
)
def test_block_size_is_bounded_with_skewed_duplicate_rows(
    spark, monkeypatch, repeated_text
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(blocks, "MAX_TASKS", 4)
    rows = [(n, make_sentence(n, 20)) for n in range(600)] + [
        (None, repeated_text)
    ] * 300
    doc_blocks = blocks.Blocks(documents(spark, rows).select("doc_id", "text"))

    def count_words(block):
        return blocks.count_array_keys([TokenizedTexts(block["text"]).hashes])

    def summarize_block(block, response):
        counts = response.by_key(count_words(block)[0])(
            TokenizedTexts(block["text"]).hashes
        )
        return pa.table({"rows": [block.num_rows], "counts": [int(counts.sum())]})

    global_counts = doc_blocks.combine(doc_blocks.ask(count_words), np.add)
    result_df = doc_blocks.revisit(
        [global_counts], summarize_block, "rows long, counts long"
    )
    block_sizes, counts = zip(*result_df.collect())

    frequencies = Counter(word for _, text in rows for word in text.split())
    assert sum(counts) == sum(count**2 for count in frequencies.values())
    assert sum(block_sizes) == len(rows) and max(block_sizes) < 120
    assert len(block_sizes) > result_df.rdd.getNumPartitions() == 4


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(90)]
    labels_df = components.find_connected_components(
        create_small_df(spark, edges, "a long, b long"), len(edges)
    )

    label_by_node = dict(labels_df.collect())
    expected_components = find_components(500, edges)
    assert set(label_by_node) == {node for edge in edges for node in edge}
    for node, label in label_by_node.items():
        assert {
            other for other in label_by_node if label_by_node[other] == label
        } == expected_components[node]


@pytest.mark.parametrize("max_keys", [0, 1_000], ids=["plain join", "sieve"])
def test_bloom_filter_avoids_shuffling_unmatched_documents(
    spark, as_if_large, monkeypatch, max_keys
):
    monkeypatch.setattr("starwake.llm.rows.MAX_SIEVE_KEYS", max_keys)
    rows = [(n, make_sentence(n, 5)) for n in range(500)] + [
        (7, make_sentence(7, 5)),
        (None, None),
    ]
    docs_df = materialize(with_conflicting_columns(documents(spark, rows)))
    results_df = materialize(
        docs_df.filter("doc_id < 10").select(row_key(), "doc_id").distinct()
    )
    unmatched_df, (joined_df, result_column) = exclude_by_row_key(
        docs_df, results_df
    ), left_join_results(docs_df, results_df)

    assert unmatched_df.dtypes == joined_df.drop(result_column).dtypes == docs_df.dtypes
    assert to_sorted_tuples(unmatched_df.collect()) == to_sorted_tuples(
        docs_df.filter("doc_id >= 10 OR doc_id IS NULL").collect()
    )
    expected = [(n, n if n in range(10) else None) for n, _ in rows]
    assert to_sorted_tuples(
        joined_df.select("doc_id", f"{result_column}.doc_id").collect()
    ) == to_sorted_tuples(expected)
    for df in (unmatched_df, joined_df):
        assert (count_shuffled_rows(df) < 100) == (max_keys > 0)
