"""Small test cases with hand-computed results, covering boundaries, ties and nulls."""

from __future__ import annotations

from hashlib import md5

import pytest

from starwake.catalog import entry_points
from tests.compare import assert_same_rows
from tests.parallel import run_checks_concurrently
from tests.rows import (
    day,
    make_hit,
    make_raw_row,
    make_snapshot_version,
    staged,
    make_star_history,
    version,
    write_tables,
)

CASES = {}


def case(build):
    """Register a builder of (input tables, expected rows) for the entry point of the same name."""
    CASES[build.__name__] = build
    return build


def date(day_number: int):
    return day(day_number).date()


def make_star_growth_versions(
    repo_id: int, old_stars: int | None, new_stars: int | None, **overrides
) -> list[dict]:
    return [
        make_snapshot_version(repo_id, day(1), day(2), stars=old_stars, **overrides),
        make_snapshot_version(repo_id, day(2), stars=new_stars, **overrides),
    ]


def board() -> dict:
    """Build dashboard inputs: two repos tie on growth, one declines, one has no stars or label."""
    snapshot = [
        *make_star_growth_versions(1, 1_000, 2_500, name="etl"),
        *make_star_growth_versions(2, 6_000, 7_500, name="dbt"),
    ]
    snapshot += [
        *make_star_growth_versions(3, 8, 7, name="gpt"),
        *make_star_growth_versions(4, 0, None, name="gone"),
    ]
    staging = [staged(1, name="etl"), staged(2, name="dbt"), staged(3, name="gpt")]
    return {"repo_history_snapshot": snapshot, "staging_cleaned": staging}


@case
def validate_sources():
    tables = {
        "staging_cleaned": [
            staged(1, name="", stars=-1),
            staged(2, name=" ", stars=0, language=None),
        ],
        "repo_history": [version(3, day(2), stars=None, topic="de")],
        "repo_history_snapshot": [
            {**make_snapshot_version(4, day(3), topic=None), "fingerprint": "old"}
        ],
    }
    return tables, [
        ("staging_cleaned", 1, day(1), "missing_name"),
        ("staging_cleaned", 1, day(1), "negative_stars"),
        ("repo_history", 3, day(2), "missing_stars"),
        ("repo_history", 3, day(2), "unknown_topic"),
        ("repo_history_snapshot", 4, day(3), "unknown_topic"),
        ("repo_history_snapshot", 4, day(3), "wrong_fingerprint"),
    ]


@case
def as_of_instant():
    validity_intervals = [
        (1, 1, 32),
        (1, 32, None),
        (2, 1, 32),
        (2, 33, None),
        (3, 1, None),
        (3, 5, 40),
        (4, 33, None),
    ]
    rows = [
        make_snapshot_version(n, day(start), end and day(end), stars=None)
        for n, start, end in validity_intervals
    ]
    attributes = ("repo", None, "Go", None, "DE")
    return {"repo_history_snapshot": rows}, [
        (1, *attributes, day(32), None),
        (3, *attributes, day(5), day(40)),
    ]


@case
def top_history():
    repos = [
        (1, None, None),
        (2, "b", 9),
        (3, "c", 5),
        (4, "d", 5),
        (5, "e", 5),
        (6, "f", 5),
        (7, "b", 0),
    ]
    rows = [
        make_snapshot_version(n, day(2), name=name, stars=stars)
        for n, name, stars in repos
    ]
    rows += [
        make_snapshot_version(2, day(1), day(2), name="old", stars=99),
        *make_star_growth_versions(3, 4, 5, name="c")[:1],
    ]
    expected = [(*repo, day(2)) for repo in repos if repo[0] not in (1, 6)]
    return {"repo_history_snapshot": rows}, [*expected, (3, "c", 4, day(1))]


@case
def previous_version():
    rows = [
        *make_star_growth_versions(1, 4, 5),
        make_snapshot_version(1, day(1.5), day(1.6), stars=None),
        *make_star_growth_versions(2, 7, 8)[1:],
    ]
    return {"repo_history_snapshot": rows}, [(1, None)]


@case
def owner_leaderboard():
    observations = [
        (1, 1, 10, 70),
        (2, 1, 15, 80),
        (3, 1, None, 99),
        (1, 2, 0, 80),
        (2, 2, 5, 80),
    ]
    observations += [
        (1, 3, 1, 60),
        (3, 3, 11, 60),
        (2, 4, 50, 90),
        (1, 5, 1, 90),
        (2, 5, 9, None),
    ]
    raw_rows = [
        make_hit(
            day(run_day),
            repo_id,
            repo_id,
            stars=stars,
            more={"owner": {"id": owner_id}},
        )
        for run_day, repo_id, stars, owner_id in observations
    ]
    return {"raw_repos": raw_rows}, [
        (60, 1, 11, 10, 3, 1),
        (80, 2, 20, 10, 1, 2),
        (90, 1, 50, 0, 4, 3),
    ]


@case
def payload_field_profile():
    payloads = [
        '{"id":1,"a":null,"o":{"b":1}}',
        '{"\\u0061":"null","id":2}',
        '{"a":1}',
        None,
    ]
    raw_rows = [
        make_raw_row(day(1), seq, payload) for seq, payload in enumerate(payloads)
    ]
    expected = [
        (day(1), "id", 2, 0, 100.0),
        (day(1), "a", 2, 1, 100.0),
        (day(1), "o", 1, 0, 50.0),
    ]
    return {"raw_repos": raw_rows + raw_rows[:1]}, expected


@case
def dedupe_observations():
    raw_rows = [
        make_hit(day(1), 9, 1, stars=3),
        *[make_hit(day(1), 4, 1, "first", stars=12)] * 2,
    ]
    fingerprint = md5(b"2:12~2:Go2:DE").hexdigest()
    return {"raw_repos": raw_rows}, [
        (day(1), 1, 4, "first", "repo", None, "Go", 12, "DE", fingerprint, 2)
    ]


@case
def staged_fingerprints():
    row = {
        **staged(1, stars=None, description="é~", language="", topic=None),
        "fingerprint": "old",
    }
    return {"staging_cleaned": [row]}, [
        (1, md5("~2:é~0:~".encode()).hexdigest(), "old")
    ]


@case
def star_spikes():
    history = make_star_history(
        1, {1: 100, 2: 120, 16: 100, 31: None, 32: 80}
    ) + make_star_history(2, {1: 0, 2: 19})
    expected = [
        (1, day(2), "repo", 120, 20, 0, "surge"),
        (1, day(32), "repo", 80, -20, 0, "plunge"),
    ]
    return {"repo_history": history}, expected


@case
def daily_star_growth():
    history = make_star_history(1, {1: 160, 3: 170, 3.5: 183}) + make_star_history(
        2, {2: 0, 3: 5, 4: None}
    )
    return {"repo_history": history}, [
        (1, date(1), 160, None, None),
        (1, date(2), 160, 0, 0.0),
        (1, date(3), 183, 23, 14.38),
        (1, date(4), 183, 0, 0.0),
        (2, date(2), 0, None, None),
        (2, date(3), 5, 5, None),
        (2, date(4), None, None, None),
    ]


@case
def cohort_growth():
    history = make_star_history(1, {1: 1, 7.9: 4, 15: 2}) + make_star_history(2, {7: 9})
    history += make_star_history(3, {2: None, 8: 5})
    return {"repo_history": history}, [
        (date(1), 0, 2, 1, 3, 3),
        (date(1), 1, 2, 0, 0, 3),
        (date(1), 2, 2, 0, -2, 1),
        (date(8), 0, 1, 0, 0, 0),
        (date(8), 1, 1, 0, 0, 0),
    ]


@case
def rising_terms():
    rows = [
        row
        for n in range(3)
        for row in make_star_growth_versions(n, 1, 2, name="Zed-zed", description="Été")
    ]
    rows += (
        make_star_growth_versions(3, 2, 2, name="zed")
        + make_star_growth_versions(4, None, 2, name=None)
        + make_star_growth_versions(5, 1, 2, name="rare")
    )
    return {"repo_history_snapshot": rows}, [
        ("zed", 3, 4, 1.125, 1),
        ("été", 3, 3, 1.5, 2),
    ]


@case
def keyword_hit_audit():
    rows = [
        staged(1, name="Storage", description="rag, storage"),
        staged(2, name="storage_MLOps"),
    ]
    expected = [
        ("rag", "storage", 2, 1),
        ("rag", "rag", 1, 0),
        ("mlops", "mlops", 1, 0),
    ]
    return {"staging_cleaned": rows}, expected


@case
def kpis():
    expected = [
        ("ALL", 4, 10_007, 162.5 / 3),
        ("DE", 2, 10_000, 87.5),
        ("AI", 1, 7, -12.5),
    ]
    return board(), [*expected, ("OTHER", 0, 0, None)]


@case
def top_mover():
    top_repo = (1, "etl", 1_500, 150.0)
    return board(), [("ALL", *top_repo), ("DE", *top_repo), ("AI", 3, "gpt", -1, -12.5)]


@case
def dashboard_captions():
    return board(), [
        ("ALL", "10,007", "54.17%", "etl", "+1,500", "150.00%"),
        ("DE", "10,000", "87.50%", "etl", "+1,500", "150.00%"),
        ("AI", "7", "-12.50%", "gpt", "-1", "-12.50%"),
        ("OTHER", "0", None, None, None, None),
    ]


@case
def attribute_change_log():
    history = [
        version(1, day(1)),
        version(1, day(2)),
        version(1, day(3), description="", stars=None),
    ]
    expected = [(1, day(3), "description", None, ""), (1, day(3), "stars", "1", None)]
    return {"repo_history": history}, expected


@case
def language_migrations():
    languages_by_repo = {1: ["Go", None, "Rust", "Go", "Rust"], 2: ["Go", None, "Go"]}
    history = [
        version(repo_id, day(n), language=language, stars=None if n == 3 else n)
        for repo_id, languages in languages_by_repo.items()
        for n, language in enumerate(languages)
    ]
    return {"repo_history": history}, [
        ("Go", "Rust", 2, 1, 6, 1),
        ("Rust", "Go", 1, 1, 0, -1),
    ]


@case
def decayed_momentum_score():
    history = make_star_history(
        1, {0: 0, 1: 40, 8: 30, 15: 33, 40: None}
    ) + make_star_history(2, {1: 9})
    return {"repo_history": history}, [
        (1, "repo", "DE", 33, 8.0),
        (2, "repo", "DE", 9, 0.0),
    ]


@case
def topic_daily_totals():
    history = [version(1, day(1), stars=5), version(1, day(3), stars=6, topic=None)]
    return {"repo_history": [*history, version(2, day(3.5), stars=None, topic=None)]}, [
        (date(1), "DE", 1, 5, 1),
        (date(2), "DE", 1, 5, 0),
        (date(3), None, 2, 6, 1),
    ]


@case
def language_share_by_month():
    history = [version(n, day(31.9)) for n in range(3)]
    history += [version(0, day(61), language="go"), version(1, day(61), language=None)]
    return {"repo_history": history}, [
        (date(1), "Go", 3, 100.0, None),
        (date(32), "Go", 3, 100.0, 0),
        (date(61), "Go", 1, 50.0, -2),
        (date(61), "go", 1, 50.0, 1),
    ]


@case
def weekly_top_growers():
    history = [
        row
        for n in range(11)
        for row in make_star_history(n, {1: 1, 7.9: 3, 8: 3 + (n == 10)})
    ]
    first_week = [(date(1), "DE", n + 1, n, "repo", 2, 3) for n in range(10)]
    return {"repo_history": history}, [
        *first_week,
        (date(8), "DE", 1, 10, "repo", 1, 4),
    ]


@case
def label_history():
    history = [
        version(1, day(n), name=name)
        for n, name in enumerate(["etl", "dbt", "gpt", "etl"])
    ]
    return {"repo_history": history}, [
        (1, day(0), day(2), "DE", None, 2),
        (1, day(2), day(3), "AI", "DE", 1),
        (1, day(3), None, "DE", "AI", 1),
    ]


@case
def category_weekly_growth():
    observations = [(1, "etl", 1), (2, "etl", 5), (3, "gpt", 5), (8, "gpt", 2)]
    history = [
        version(1, day(n), name=name, stars=stars) for n, name, stars in observations
    ]
    expected = [
        (date(1), "DE", 4, 1, 1),
        (date(1), "AI", 0, 1, 0),
        (date(8), "AI", -3, 1, 0),
    ]
    return {"repo_history": history}, expected


@case
def topic_agreement():
    rows = [
        staged(1, name="etl"),
        staged(2, name="gpt", stars=None),
        staged(3, topic=None),
    ]
    return {"staging_cleaned": rows}, [
        ("DE", "DE", 1, 1, 50.0, True),
        ("DE", "AI", 1, 0, 50.0, False),
        (None, "OTHER", 1, 1, 100.0, False),
    ]


@case
def classifier_accuracy():
    labels = [(1, "AI"), (1, "DE"), (1, "unsure"), (2, "AI"), (9, "AI")]
    reviews = [
        {"review_id": n, "repo_id": repo_id, "label": label, "reviewed_at": day(1)}
        for n, (repo_id, label) in enumerate(labels)
    ]
    staging = [staged(n, name="etl") for n in (1, 2, 3)]
    return {"staging_cleaned": staging, "topic_reviews": reviews}, [
        ("DE", 1, 2, 1, 50.0, 100.0, 50.0),
        ("AI", 1, 0, 0, None, 0.0, 50.0),
        ("OTHER", 0, 0, 0, None, None, 50.0),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    case_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def check_case(name: str) -> None:
        tables, expected = CASES[name]()
        assert_same_rows(
            entry_points()[name](spark, write_tables(case_dirs[name], **tables)),
            expected,
        )

    yield from run_checks_concurrently(request, check_case, "name")


@pytest.mark.parametrize("name", CASES)
def test_worked_example(outcomes, name):
    outcomes[(name,)].result()
