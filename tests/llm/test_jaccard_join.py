"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from starwake.llm import jaccard_join as join
from starwake.llm import linking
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
)


def brute_force_components(rows: list[tuple], width: int = 5) -> list[tuple]:
    shingle_sets = [make_shingles(row[1], width) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in find_components(len(rows), edges)
    ]
    return to_sorted_tuples(
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    )


def collect_components(result: join.NearDuplicates) -> list[tuple]:
    return to_sorted_tuples(
        result.members.select("doc_id", "n_shingles", "component_id").collect()
    )


def test_matches_brute_force_on_duplicates_chains_and_edge_cases(spark):
    base = prose("base", 120)
    chain = prose("chain", 400)
    boundary = prose("edge", 104)
    texts = [replace_random_words(base, n, n % 7) for n in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(boundary), " ".join(boundary[:79]), " ".join(boundary[26:])]
    texts += ["One two", "one\tTWO ", "one two three", "Été", "été"]
    texts += [
        f"{make_sentence('quote', 60)} {make_sentence(n, 5 + n)}" for n in range(20)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, texts[0])]
    result = join.jaccard_join(with_conflicting_columns(documents(spark, rows)))

    assert collect_components(result) == brute_force_components(rows)
    component_ids = {
        doc_id: component_id for doc_id, _, component_id in collect_components(result)
    }
    assert (component_ids[89], component_ids[91], component_ids[92]) == (60, 90, 92)
    for left_id, right_id, jaccard in result.links.collect():
        a = make_shingles(texts[left_id])
        b = make_shingles(texts[right_id])
        assert 0.75 <= jaccard == len(a & b) / len(a | b)


@pytest.mark.parametrize("orders", [1, 4])
def test_dense_sets_match_brute_force_over_multiple_rounds(
    spark, monkeypatch, as_if_large, orders
):
    monkeypatch.setattr(linking, "PIVOT_GROWTH", 8)
    rng = random.Random(orders)
    rows = [
        (n, " ".join(f"w{w}" for w in rng.sample(range(18), rng.randint(6, 11))))
        for n in range(150)
    ]
    result = join.jaccard_join(documents(spark, rows), width=1, orders=orders)
    assert collect_components(result) == brute_force_components(rows, width=1)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_similar_pairs = linking.similar_pairs

    def similar_pairs_spy(pairs, sets, ratio):
        pair_counts.append(pairs.count())
        return original_similar_pairs(pairs, sets, ratio)

    monkeypatch.setattr(linking, "similar_pairs", similar_pairs_spy)
    rows = [(n, replace_random_words(prose("hot", 150), n, 1)) for n in range(1_000)]
    assert {
        component_id
        for _, _, component_id in collect_components(
            join.jaccard_join(documents(spark, rows))
        )
    } == {0}
    assert sum(pair_counts) < 4 * len(rows)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    base = prose("base", 100)
    rows = [
        (3, " ".join(base)),
        (2, replace_random_words(base, 1, 1)),
        (None, " ".join(base)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples({row[:2] for row in [rows[1], *rows[3:]]})


def test_handles_empty_input(spark):
    assert join.drop_near_duplicates(documents(spark, [])).collect() == []
