"""Greedy set cover: select a small set of searches that covers nearly all repositories.

Scanning the data once per pick would take dozens of passes. Instead, each pass takes the searches
with the highest marginal gain as candidates and counts the uncovered repositories by which
candidates match them. The result has at most 2**CONTENDERS rows. Picks are made from it as long as
they outrank the best non-candidate, whose gain can only have decreased, so the output is identical
to that of the standard greedy algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.numbers import total
from starwake.operators.reduce import collect_scalar
from starwake.sources.datasets import create_small_df
from starwake.sources.scratch import materialize

CONTENDERS = 18
_SCHEMA = "pick_no INT, search_query STRING, new_repos BIGINT, covered_repos BIGINT, covered_pct DOUBLE"


class _MarginalGain(NamedTuple):
    search: str
    repos: int

    def precedence(self) -> tuple[int, str]:
        return -self.repos, self.search


def select_covering_searches(hits: DataFrame, target_pct: float) -> DataFrame:
    """Select searches by marginal gain until they cover `target_pct` percent of repositories."""
    if not 0 <= target_pct <= 100:
        raise ValueError("target_pct must lie between 0 and 100")
    # Repositories matching the same searches are equivalent, so group them into one weighted row.
    # Set size is bounded by the number of searches, regardless of a repository's hit count.
    search_sets = materialize(
        hits.groupBy("repo_id")
        .agg(F.sort_array(F.collect_set("search_query")).alias("searches"))
        .groupBy("searches")
        .agg(F.count("*").alias("repos"))
    )
    all_repos = collect_scalar(search_sets, total("repos"))
    repos_needed = Fraction(str(target_pct)) * all_repos / 100

    picks: list[_MarginalGain] = []
    while repos_needed > 0:
        selected = F.lit([pick.search for pick in picks]).cast("array<string>")
        for pick in _next_greedy_picks(
            search_sets.filter(~F.arrays_overlap("searches", selected))
        ):
            picks.append(pick)
            repos_needed -= pick.repos
            if repos_needed <= 0:
                break
    return _picks_to_dataframe(hits.sparkSession, picks, all_repos)


def _next_greedy_picks(uncovered: DataFrame) -> Iterator[_MarginalGain]:
    """Yield all greedy picks that can be determined in a single pass (at least one)."""
    top_gains = [
        _MarginalGain(*row)
        for row in uncovered.select(F.explode("searches").alias("search"), "repos")
        .groupBy("search")
        .agg(F.sum("repos").alias("repos"))
        .orderBy(F.desc("repos"), "search")
        .take(CONTENDERS + 1)
    ]
    candidates = [gain.search for gain in top_gains[:CONTENDERS]]
    best_non_candidate = top_gains[CONTENDERS:]

    # Bit i of the mask is set if candidate i covers the row's repositories.
    mask = sum(
        F.array_contains("searches", search).cast("int") * (1 << bit)
        for bit, search in enumerate(candidates)
    )
    masks, counts = np.array(
        uncovered.groupBy(mask).agg(F.sum("repos")).collect(), np.int64
    ).T
    coverage = {
        search: (masks >> bit) & 1 == 1 for bit, search in enumerate(candidates)
    }
    while coverage:
        gains = [
            _MarginalGain(search, int(counts[matches].sum()))
            for search, matches in coverage.items()
        ]
        best = min(gains + best_non_candidate, key=_MarginalGain.precedence)
        if best.search not in coverage:
            return
        yield best
        counts[coverage.pop(best.search)] = 0


def _picks_to_dataframe(
    spark: SparkSession, picks: list[_MarginalGain], all_repos: int
) -> DataFrame:
    running_totals = accumulate(pick.repos for pick in picks)
    rows = [
        (pick_no, *pick, covered_repos, 100 * covered_repos / all_repos)
        for pick_no, (pick, covered_repos) in enumerate(
            zip(picks, running_totals), start=1
        )
    ]
    return create_small_df(spark, rows, _SCHEMA)
