"""Check search selection and sketch-based estimates against exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.operators import cover, searches
from starwake.operators.terms import find_frequent_terms
from starwake.plans.labels.reports import approx_frequent_terms
from starwake.plans.momentum.reports import approx_growth_quantiles
from starwake.plans.searches import reports
from starwake.sources.datasets import create_small_df
from tests import naive
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import day, read_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request, sample_data, awkward_source) -> str:
    return awkward_source if request.param == "awkward" else str(sample_data / "sf0.01")


def create_hits_df(spark, repos_by_search: dict[str, set[int]]):
    pairs = [
        (search, repo_id)
        for search, repo_ids in repos_by_search.items()
        for repo_id in repo_ids
    ]
    rows = [(seq, *pair) for seq, pair in enumerate(pairs)]
    hits_df = create_small_df(
        spark, rows, "seq LONG, search_query STRING, repo_id LONG"
    )
    return hits_df.withColumn("run_ts", instant(day(1)))


def test_search_cover_matches_greedy_set_cover(spark, source):
    repos_by_search = naive.group_repos_by_search(read_rows(source, "raw_repos"))
    assert_same_rows(
        reports.search_cover(spark, source), naive.greedy_cover(repos_by_search, 90)
    )


def test_search_cover_breaks_ties_consistently_within_and_across_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(cover, "CONTENDERS", 3)
    rng = random.Random(3)
    repos_by_search = {f"search {n}": set(rng.sample(range(30), 4)) for n in range(25)}
    selected_df = cover.select_covering_searches(
        create_hits_df(spark, repos_by_search), 100
    )
    assert_same_rows(selected_df, naive.greedy_cover(repos_by_search, 100))


def assert_overlap_estimates(result_df, repos_by_search: dict[str, set[int]]) -> None:
    estimates = {
        (row.search_a, row.search_b): row.similarity for row in result_df.collect()
    }
    exact_jaccard = {
        (a, b): len(repos_by_search[a] & repos_by_search[b])
        / len(repos_by_search[a] | repos_by_search[b])
        for a, b in combinations(sorted(repos_by_search), 2)
    }
    assert estimates and {
        pair for pair, value in exact_jaccard.items() if value >= 0.3
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_jaccard[pair] >= 0.1
        assert estimate == pytest.approx(exact_jaccard[pair], abs=0.1)


def test_overlap_estimates_are_within_tolerance(spark, source):
    repos_by_search = naive.group_repos_by_search(read_rows(source, "raw_repos"))
    assert_overlap_estimates(
        reports.approx_search_overlap(spark, source), repos_by_search
    )


def test_overlap_estimates_when_searches_exceed_signature_size(spark):
    repos_by_search = {
        f"s{n}": {-1, *range(n * 1_100, n * 1_100 + 6_000)} for n in range(7)
    }
    repos_by_search |= {
        "part": set(range(1_850)),
        "promoted": {-1},
        "promoted too": {-1},
    }
    assert_overlap_estimates(
        searches.find_similar_searches(create_hits_df(spark, repos_by_search), 0.2),
        repos_by_search,
    )


def test_approx_distinct_count_is_exact_for_small_groups(spark, source):
    repos_by_group = defaultdict(list)
    for hit in naive.hits(read_rows(source, "raw_repos")):
        search = hit["search_query"]
        week_start = hit["run_ts"].date()
        week_start -= timedelta(week_start.weekday())
        rollup_keys = [
            ("search", search, None),
            ("week", None, week_start),
            ("total", None, None),
        ]
        for group in [("search_week", search, week_start), *rollup_keys]:
            repos_by_group[group].append(hit["repo_id"])
    expected = [
        (*group, len(repo_ids), len(set(repo_ids)))
        for group, repo_ids in repos_by_group.items()
    ]
    assert_same_rows(reports.approx_distinct_repos(spark, source), expected)


def test_approx_distinct_count_of_large_groups_is_close_and_ignores_duplicates(spark):
    def estimate_repo_counts(copies: int) -> dict:
        repo_id = F.col("id") % 300_000
        hits_df = spark.range(300_000 * copies, numPartitions=3 + copies).select(
            instant(day(1)).alias("run_ts"),
            F.col("id").alias("seq"),
            (repo_id % 2).cast("string").alias("search_query"),
            repo_id.alias("repo_id"),
        )
        return {
            row[:2]: row.repos
            for row in searches.estimate_distinct_repos(hits_df).collect()
        }

    estimates = estimate_repo_counts(1)
    assert estimates == estimate_repo_counts(2)
    for (_, search), repo_count in estimates.items():
        assert repo_count == pytest.approx(150_000 if search else 300_000, rel=0.05)


def test_growth_quantiles_are_within_rank_tolerance(spark, source):
    growth_by_group = defaultdict(list)
    for row in fetch_sql_rows(source, "star_series"):
        change = row["star_change"]
        if change is not None and row["stars"] - change > 0:
            month = row["start_date"].date().replace(day=1)
            growth_by_group[month, row["topic"]].append(
                100 * change / (row["stars"] - change)
            )

    rows = approx_growth_quantiles(spark, source).collect()
    assert {row[:2] for row in rows} == set(growth_by_group)
    for row in rows:
        values = sorted(growth_by_group[row[:2]])
        assert row.changes == len(values)
        tolerance = 0.005 * len(values) + 1
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert estimate in values
            assert min_rank - tolerance <= q * len(values) <= max_rank + tolerance


def assert_frequent_terms(result_df, history: list[dict]) -> None:
    exact_counts = Counter(
        (r["topic"], term) for r in history for term in naive.terms(r["description"])
    )
    topic_totals = Counter(topic for topic, _ in exact_counts.elements())
    estimates = {row[:2]: row for row in result_df.collect()}
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * topic_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.total_terms == topic_totals[row.topic]
        assert exact_counts[key] >= 0.004 * row.total_terms
        assert abs(row.versions - exact_counts[key]) <= 0.001 * row.total_terms


def test_frequent_term_counts_are_within_tolerance(spark, source):
    assert_frequent_terms(
        approx_frequent_terms(spark, source), read_rows(source, "repo_history")
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_size(spark):
    rows = [(None, f"once{n} common{int(n**0.5) % 140}") for n in range(60_000)]
    history_df = create_small_df(
        spark, rows, "topic STRING, description STRING"
    ).repartition(3)
    history = [{"topic": topic, "description": text} for topic, text in rows]
    assert_frequent_terms(find_frequent_terms(history_df, 0.005, 0.001), history)
