"""Test substring deduplication against a brute-force comparison of all windows and paragraphs."""

from __future__ import annotations

from itertools import accumulate, combinations

import pytest

from starwake.llm import substring_dedup
from starwake.llm.minhash import tune_bands
from starwake.llm.substring_dedup import cut_duplicate_passages, deduplicate_passages
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    replace_random_words,
    find_components,
    make_edge_case_rows,
    prose,
    make_sentence,
    make_shingles,
    is_similar,
    with_conflicting_columns,
    split_into_words,
)


def brute_force_removed_positions(texts: list[str]) -> list[set[int]]:
    """Return the positions of the words that should be removed from each text."""
    removed = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = []
    for doc_index, text in enumerate(texts):
        words, lines = split_into_words(text), text.split("\n")
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + 50]), doc_index
                )
                < doc_index
            ):
                removed[doc_index].update(range(start, start + 50))
        for line, end in zip(
            lines, accumulate(len(split_into_words(line)) for line in lines)
        ):
            if (length := len(split_into_words(line))) >= 50:
                paragraphs.append(
                    (doc_index, range(end - length, end), make_shingles(line))
                )
    pairs = combinations(range(len(paragraphs)), 2)
    components = find_components(
        len(paragraphs),
        [(a, b) for a, b in pairs if is_similar(paragraphs[a][2], paragraphs[b][2])],
    )
    for (doc_index, span, _), component in zip(paragraphs, components):
        if paragraphs[min(component)][0] < doc_index:
            removed[doc_index].update(span)
    return removed


@pytest.mark.parametrize("crowded_bucket", [3, 1_000])
def test_removes_duplicate_paragraphs_and_passages_at_any_offset(
    spark, monkeypatch, crowded_bucket
):
    monkeypatch.setattr(substring_dedup, "CROWDED_BUCKET", crowded_bucket)
    paragraph = prose("paragraph", 140)
    passage = prose("passage", 55)
    texts = [
        f"{make_sentence(n, 20)}\n{replace_random_words(paragraph, n, n % 6)}\n{make_sentence(-n - 1, 60)}"
        for n in range(24)
    ]
    texts += [
        f"{make_sentence((n, 1), 90 * n)} {' '.join(passage)} {make_sentence((n, 2), 70)}"
        for n in range(4)
    ]
    texts += [
        "\n".join(passage).upper().replace("É", "é").replace("SSE", "ße"),
        " ".join(passage[:49]),
    ]
    texts += [
        " ".join(passage[3:53]),
        f"{make_sentence('own', 60)}\n{make_sentence('own', 60)}",
    ]
    actual = (
        cut_duplicate_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    expected = brute_force_removed_positions(texts)
    assert [len(removed) for removed in expected[24:]] == [0, 55, 55, 55, 55, 0, 50, 0]
    for row, text, removed in zip(actual, texts, expected):
        assert {
            pos for start, end in row.removed for pos in range(start, end)
        } == removed
        assert row.n_removed == len(removed)
        assert split_into_words(row.text) == [
            word
            for pos, word in enumerate(split_into_words(text))
            if pos not in removed
        ]
        assert removed or row.text == text


def test_joins_remaining_text_and_preserves_schema_and_edge_case_rows(spark):
    passage = make_sentence("passage", 60)
    unique_text = make_sentence("own", 30)
    duplicate_rows = [
        (2, f"A  b {passage} {unique_text}"),
        (3, f"D\n{passage}\n\ne "),
        (None, f"f\n{passage}\n"),
    ]
    duplicate_rows += [(4, passage), (5, f"Nearly {passage}")]
    unchanged_rows = [(1, passage), (1, f"{passage} again"), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, unchanged_rows + duplicate_rows)
    )
    deduplicated_df = deduplicate_passages(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_df = with_conflicting_columns(
        documents(
            spark,
            [*unchanged_rows, (2, f"A  b {unique_text}"), (3, "D\ne "), (None, "f")],
        )
    )
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_handles_empty_input(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1])
def test_tuned_bands_meet_target_recall(threshold):
    bands, rows_per_band = tune_bands(threshold, 0.999)
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999
    )
