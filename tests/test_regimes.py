"""Growth regime periods and momentum start dates match hand-labelled time series."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from starwake.plans.momentum.reports import growth_regimes
from tests.compare import fetch_sql_rows
from tests.rows import day, make_star_history, write_tables

# Each case holds star gains by day and the expected (regime, first_day, momentum_since) periods.
CASES = {
    "idle": ({}, [("quiet", 1, None)]),
    "stray stars": ({10: 1, 30: 1, 31: -1, 50: 2}, [("quiet", 1, None)]),
    "steady despite dips": (
        {20: 2, 21: 1, 22: -1, 25: 2, 26: -1, 30: 3},
        [("quiet", 1, None), ("steady", 20, 20), ("quiet", 31, None)],
    ),
    "burst with a missed run and a tail": (
        {20: 40, 21: 30, 23: 25, 24: -2, 25: 12, 27: 2, 28: 2, 32: 1},
        [
            ("quiet", 1, None),
            ("breakout", 20, 20),
            ("steady", 26, 20),
            ("quiet", 33, None),
        ],
    ),
    "large but usual gains": (
        {**dict.fromkeys(range(2, 61), 100), 40: 2_000},
        [("quiet", 1, None), ("steady", 2, 2), ("breakout", 40, 2), ("steady", 41, 2)],
    ),
    "two bursts": (
        {10: 50, 60: 50},
        [
            ("quiet", 1, None),
            ("breakout", 10, 10),
            ("quiet", 11, None),
            ("breakout", 60, 60),
        ],
    ),
}


def group_periods_by_repo(regimes_df) -> dict[int, list]:
    periods_by_repo = defaultdict(list)
    for row in sorted(regimes_df.collect(), key=lambda row: row.period_no):
        periods_by_repo[row.repo_id].append(row)
    return periods_by_repo


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> dict[str, list]:
    history = []
    for repo_id, (gains, _) in enumerate(CASES.values()):
        stars = accumulate(gains.values(), initial=100)
        history += make_star_history(repo_id, dict(zip([1, *gains], stars)))
    source = write_tables(tmp_path_factory.mktemp("regimes"), repo_history=history)
    periods_by_repo = group_periods_by_repo(growth_regimes(spark, source))
    return {case: periods_by_repo[repo_id] for repo_id, case in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_detects_regimes_in_synthetic_series(planted, case):
    expected = [
        (regime, day(first_day).date(), momentum_since and day(momentum_since).date())
        for regime, first_day, momentum_since in CASES[case][1]
    ]
    assert [
        (p.regime, p.first_day, p.momentum_since) for p in planted[case]
    ] == expected


def test_periods_cover_series_contiguously_and_star_totals_reconcile(
    spark, sample_data, awkward_source
):
    for source in (str(sample_data / "sf0.01"), awkward_source):
        series = sorted(
            fetch_sql_rows(source, "star_series"), key=lambda row: row["start_date"]
        )
        earliest_by_repo = {row["repo_id"]: row for row in reversed(series)}
        latest_by_repo = {row["repo_id"]: row for row in series}
        periods_by_repo = group_periods_by_repo(growth_regimes(spark, source))

        assert set(periods_by_repo) == set(earliest_by_repo)
        for repo_id, periods in periods_by_repo.items():
            assert (
                periods[0].first_day == earliest_by_repo[repo_id]["start_date"].date()
            )
            assert periods[-1].last_day == series[-1]["start_date"].date()
            assert (
                periods[0].end_stars - periods[0].star_gain
                == earliest_by_repo[repo_id]["stars"]
            )
            assert periods[-1].end_stars == latest_by_repo[repo_id]["stars"]
            for previous, current in pairwise(periods):
                assert current.regime != previous.regime
                assert current.first_day == previous.last_day + timedelta(days=1)
                assert current.end_stars == previous.end_stars + current.star_gain
