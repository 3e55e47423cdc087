"""Test the context tree against its recursive definition, and the baseline against token counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from starwake.llm.context_tree import fit_context_tree
from starwake.llm.lm_scoring import fit_language_model, score_documents
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_sentence,
    with_conflicting_columns,
    split_into_words,
)


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in split_into_words(text)).encode()
        + b"\xff"
    )
    return [
        (
            f"{data[pos]:08b}"[:bit],
            data[pos - depth : pos][::-1],
            data[pos] >> (7 - bit) & 1,
        )
        for pos in range(depth, len(data))
        for bit in range(8)
    ]


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimate
    children_log_prob = sum(map(log_weighted, children.values()))
    return max(log_estimate, children_log_prob) + math.log(
        (1 + math.exp(-abs(log_estimate - children_log_prob))) / 2
    )


@pytest.mark.parametrize("depth", [3, 5])
def test_scores_are_ratios_of_weighted_probabilities(spark, depth):
    train_texts = ["abra Cadabra  abra", "a" * 300, "é bra\ncad", None, "abra cadabra"]
    eval_texts = ["abra cad", "  ZEBRA é", "aaaaaaab", "", None]
    observations = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            observations[prefix].append((context, bit))

    model = fit_language_model(documents(spark, enumerate(train_texts)), depth)
    actual = (
        score_documents(documents(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(actual, eval_texts, strict=True):
        contexts = get_bit_contexts(text, depth)
        log_prob = sum(
            log_weighted([*observations[p], (c, b)]) - log_weighted(observations[p])
            for p, c, b in contexts
        )
        assert row.score == pytest.approx(log_prob / math.log(10), rel=1e-6)
        assert row.bits_per_byte == pytest.approx(
            -log_prob / math.log(2) / (len(contexts) / 8), rel=1e-6
        )


def test_next_byte_probabilities_sum_to_one(spark):
    tree = fit_context_tree(documents(spark, [(1, make_sentence(1, 2_000))]))
    for context in (b"ka lo", b"?????"):
        keys = [
            (int.from_bytes(bytes([byte]) + context, "little"),) for byte in range(256)
        ]
        rows = tree.log10_probabilities(
            create_small_df(spark, keys, "key long")
        ).collect()
        assert sum(10**row.value for row in rows) == pytest.approx(1)


def test_baseline_and_model_scores_on_edge_cases_and_held_out_text(spark):
    train_rows = [(n, make_sentence(n, 200)) for n in range(30)] + make_edge_case_rows()
    eval_rows = [
        (1, make_sentence("unseen", 100)),
        (2, make_sentence("unseen", 100)[::-1]),
        *make_edge_case_rows(),
    ]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_rows)))
    actual = score_documents(
        with_conflicting_columns(documents(spark, eval_rows)), model
    ).collect()

    counts = Counter(
        token for row in train_rows for token in [*split_into_words(row[1]), None]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    normaliser = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for row in eval_rows:
        token_counts = [counts[token] for token in [*split_into_words(row[1]), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / normaliser) for count in token_counts
        )
        expected.append(
            (
                row[0],
                len(token_counts),
                sum(map(bool, token_counts)),
                round(base_score, 4),
            )
        )
    assert Counter((*row[:3], round(row.base_score, 4)) for row in actual) == Counter(
        expected
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in actual}
    assert bits_per_byte[1] < 2 < 4 < bits_per_byte[2]


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(
        documents(spark, [(1, "ab")]), model
    ).first().bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), model).collect() == []
