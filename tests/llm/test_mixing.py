"""Test token budgets against hand-computed values, and samples against each leaf's full ordering."""

from __future__ import annotations

from itertools import accumulate

import pytest

from starwake.llm.mixing import MixtureLevel, allocate_token_budgets, sample_mixture
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_sentence,
    with_conflicting_columns,
    split_into_words,
)

LEAVES = [
    (["web", "en", "a"], 1_000),
    (["web", "en", "b"], 10),
    (["web", "fr", "a"], 100),
    (["books", "en", "c"], 300),
    (["books", None, "c"], 40),
    (["spam", "en", "d"], 5_000),
]
TREE = [
    MixtureLevel("domain", {"web": 1, "books": 1}, 0),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(32, [6, 6, 4, 12, 4], id="no shortage"),
        pytest.param(400, [130, 20, 50, 150, 50], id="a sibling source fills in"),
        pytest.param(1_200, [430, 20, 150, 520, 80], id="then a sibling language"),
        pytest.param(2_000, [1_100, 20, 200, 600, 80], id="then another domain"),
        pytest.param(9_000, [2_000, 20, 200, 600, 80], id="until all is used up"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    leaves_df = create_small_df(spark, LEAVES, "path array<string>, tokens long")
    actual = {
        tuple(path): budget
        for path, budget in allocate_token_budgets(leaves_df, TREE, total, 2).collect()
    }
    assert actual == {
        tuple(path): budget for (path, _), budget in zip(LEAVES, expected)
    }


def test_each_leaf_samples_prefix_closest_to_budget(spark, as_if_large):
    rows = [
        (n, make_sentence(n, 1 + n % 17), "en", "hot" if n % 10 else "small")
        for n in range(500)
    ]
    docs_df = documents(spark, rows)
    levels = [MixtureLevel("source", {"hot": 3, "small": 2})]

    def sample_by_source(total_tokens: int, seed: int = 0) -> dict[str, list[tuple]]:
        sampled_rows = (
            sample_mixture(docs_df, levels, total_tokens, 3, seed)
            .orderBy("epoch", "draw")
            .collect()
        )
        sources = ("hot", "small")
        return {
            source: [
                (row.doc_id, row.epoch, row.n_tokens)
                for row in sampled_rows
                if row.source == source
            ]
            for source in sources
        }

    full_order = sample_by_source(10**9)
    sample = sample_by_source(2_750)
    for source, budget in (("hot", 1_650), ("small", 1_100)):
        running_totals = list(
            accumulate((tokens for *_, tokens in full_order[source]), initial=0)
        )
        prefix_length = min(
            range(len(running_totals)),
            key=lambda n: (abs(running_totals[n] - budget), -n),
        )
        assert sample[source] == full_order[source][:prefix_length]
    orders = [
        [doc_id for doc_id, epoch, _ in full_order["small"] if epoch == n]
        for n in range(3)
    ]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[2]) == [
        *range(0, 500, 10)
    ]
    assert sample_by_source(2_750, seed=1) != sample


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    levels = [MixtureLevel("lang"), MixtureLevel("source")]
    result_df = sample_mixture(
        docs_df.withColumn("epoch", docs_df.text), levels, max_epochs=1
    )
    expected_df = with_conflicting_columns(
        documents(
            spark, [row for row in make_edge_case_rows() if split_into_words(row[1])]
        )
    )
    assert to_sorted_tuples(
        result_df.drop("epoch", "n_tokens", "draw").collect()
    ) == to_sorted_tuples(expected_df.collect())
    assert dict(result_df.dtypes)["epoch"] == "int"
    assert sample_mixture(docs_df.limit(0), levels).collect() == []
