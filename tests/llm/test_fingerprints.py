"""Tests for equality, incremental updates and similarity of multiset fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starwake.llm.fingerprints import (
    LANES,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
    with_fingerprints,
)
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_sentence,
    with_conflicting_columns,
)


def make_lines(seeds) -> str:
    return "\n".join(make_sentence(seed, 30) for seed in seeds)


def test_fingerprints_match_iff_paragraph_multisets_are_equal(spark):
    paragraphs = [str(number) for number in range(40_000)]
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "ab",
        "A\nb",
        "\n".join(paragraphs),
        "\n".join(paragraphs[::-1]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    rows = with_fingerprints(docs_df.withColumn("fingerprint", F.lit(1))).collect()

    multisets = [
        tuple(sorted(filter(None, (row.text or "").split("\n")))) for row in rows
    ]
    fingerprints = [bytes(row.fingerprint) for row in rows]
    assert (
        len(set(zip(multisets, fingerprints)))
        == len(set(multisets))
        == len(set(fingerprints))
    )
    assert fingerprints[multisets.index(())] == bytes(2 * LANES)
    assert with_fingerprints(docs_df.limit(0)).collect() == []


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        (
            make_lines([1, 2, 3]),
            make_lines([2]),
            make_lines([4, 4]),
            make_lines([1, 4, 3, 4]),
        ),
        (make_lines([1, 2]), make_lines([2, 1]), None, ""),
        (None, "", make_lines([5]), make_lines([5])),
    ]
    df = create_small_df(
        spark, edits, "before string, removed string, inserted string, after string"
    )
    updated_fingerprint = update_fingerprint(
        fingerprint(df.before), df.removed, df.inserted
    )
    assert all(
        is_equal
        for is_equal, in df.select(
            updated_fingerprint == fingerprint(df.after)
        ).collect()
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    pairs = [
        (make_lines(range(60)), make_lines(range(offset, offset + 60)))
        for offset in (0, 10, 30, 60)
    ]
    df = create_small_df(
        spark, [*pairs, (None, ""), ("", "a")], "one string, other string"
    )
    similarities = df.select(
        estimate_similarity(fingerprint(df.one), fingerprint(df.other))
    ).collect()
    assert [value for value, in similarities] == pytest.approx(
        [1, 5 / 7, 1 / 3, 0, 1, 0], abs=0.12
    )
