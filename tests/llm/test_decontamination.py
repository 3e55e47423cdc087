"""Test decontamination against a brute-force sliding-window reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from starwake.llm import decontamination
from starwake.llm.decontamination import measure_contamination, drop_contaminated
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    make_sentence,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    row: tuple, items: list[tuple], window_size: int
) -> tuple:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    words = tokenize(row[1])
    matched_positions = set()
    matched_item_ids = set()
    for item_id, text in items:
        item_words = tokenize(text)
        ngram_size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        row[0],
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids),
        0 < len(words) <= 20 * len(matched_positions),
    )


def test_matches_reference_for_short_items_boundaries_and_edge_cases(spark):
    item_words = prose("item", 30)
    ngram = " ".join(item_words[5:18])
    items = [
        (10, " ".join(item_words)),
        (9, ngram),
        (9, "Two words"),
        (None, "solo"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        f"{make_sentence(1, 247)} {ngram}",
        f"{ngram} {make_sentence(2, 248)}",
        ", ".join(item_words),
        " ".join(item_words[:12]),
        "TWO_words, two  words two",
        "É É",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(create_small_df(spark, items, ITEMS_SCHEMA))

    expected = [brute_force_contamination(row, items, 13) for row in rows]
    assert [row[-1] for row in expected[:6]] == [True, False, True, False, True, False]
    assert to_sorted_tuples(
        measure_contamination(docs_df, benchmark_df).collect()
    ) == to_sorted_tuples(expected)
    clean_df = with_conflicting_columns(
        documents(
            spark, [row for row, metrics in zip(rows, expected) if not metrics[-1]]
        )
    )
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df).collect()
    ) == to_sorted_tuples(clean_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [6_000, 1 << 20])
def test_small_vocabulary_matches_reference_with_one_or_multiple_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abcd", k=n))) for n in range(60)]
    items = [(n, " ".join(rng.choices("abcd", k=n))) for n in range(2, 16)]
    result_df = measure_contamination(
        documents(spark, rows), create_small_df(spark, items, ITEMS_SCHEMA), window=5
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_contamination(row, items, 5) for row in rows
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = create_small_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert to_sorted_tuples(
        measure_contamination(docs_df, benchmark_df.limit(0)).collect()
    ) == [(1, 2, 0, [], [], False)]
    assert measure_contamination(docs_df.limit(0), benchmark_df).collect() == []
