"""Generate small random tables with frequent invalid values, nulls, ties and boundary timestamps.

All values are synthetic, and the malformed payloads are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.rows import make_hit, make_raw_row, make_snapshot_version, staged, version

ONE_MICROSECOND = timedelta(microseconds=1)
NAMES = [
    None,
    "",
    "demo",
    "demo",
    "demo",
    "Demo",
    "demo ",
    "dbt-kit",
    "data-engineering",
    "rag",
]
WORDS = "etl LLM storage dag spark agent neural Café 练习 ÜBUNGEN a.i. 100% c++ 🚀 x_py v2".split()
LANGUAGES = [
    None,
    "",
    "SQL",
    "sql",
    "Go",
    "Go",
    "Rust",
    "C",
    "R",
    "Zig",
    "Lua",
    "Nim",
    "Élan",
    "D",
]
STARS = [None, -1, 0, 0, 1, 9, 10, 11, 30, 100, 110, 160, 183, 800, 801, 5_000, 200_000]
TOPICS = [None, "", "de", "ALL", "DE", "DE", "AI", "AI", "OTHER"]
SEARCHES = ["a", "A", "b", "b ", "", "it's", "é", "😀", "～", "back\\slash"]
BROKEN_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"id":7,"na',
    '{"id":"7"}',
    "<p>502</p>",
]
REPO_IDS = [-3, 0, *range(1, 70), 2**40, 2**63 - 1]

# Covers default report parameters, exact multiples of a week apart, and New York's DST gap.
STORED_TIMESTAMPS = sorted(
    {
        datetime(2023, 12, 31, 23),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 10),
    }
    | {
        datetime(2024, month, day) + offset
        for month, day in [
            (2, 1),
            (3, 4),
            (3, 18),
            (4, 1),
            (4, 3),
            (4, 15),
            (4, 17),
            (4, 22),
        ]
        for offset in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
    }
    | {datetime(2024, 4, 29)}
)
RUNS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 10, 6),
    datetime(2024, 4, 29),
    datetime(2024, 5, 1),
    datetime(2024, 5, 1, 12, 0, 0, 500),
    datetime(2024, 5, 4, 0, 0, 0, 500),
    datetime(2024, 5, 6, 12, 0, 0, 501),
    datetime(2024, 5, 8),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only key constraints are guaranteed to hold."""
    rng = random.Random(seed)
    states_by_repo = {repo_id: _generate_states(rng, repo_id) for repo_id in REPO_IDS}

    def sample_state(repo_id: int) -> dict:
        return rng.choice(states_by_repo[repo_id])

    def sample_repo_ids() -> list[int]:
        return rng.sample(REPO_IDS, 60)

    def maybe_use_legacy_fingerprint(row: dict) -> dict:
        return {**row, "fingerprint": "older encoding"} if rng.random() < 0.1 else row

    history = [
        {
            **maybe_use_legacy_fingerprint(
                version(repo_id, start, end, **sample_state(repo_id))
            ),
            "is_current": is_current,
        }
        for repo_id in sample_repo_ids()
        for start, end in _generate_intervals(rng, STORED_TIMESTAMPS)
        for is_current in [(end is None) != (rng.random() < 0.15)]
    ]
    snapshot = [
        maybe_use_legacy_fingerprint(
            make_snapshot_version(repo_id, start, end, **sample_state(repo_id))
        )
        for repo_id in sample_repo_ids()
        for start, end in _generate_intervals(
            rng, sorted({*STORED_TIMESTAMPS, *RUNS[3::2]})
        )
    ]
    staging = [
        maybe_use_legacy_fingerprint(
            staged(r, rng.choice(RUNS[:4] + RUNS[3:4]), **sample_state(r))
        )
        for r in sample_repo_ids()
    ]

    raw = [make_raw_row(RUNS[-1] + timedelta(days=1), 0, "{")]
    for run_ts in RUNS:
        for seq in rng.sample(range(-5, 200), 70):
            landed_at = run_ts + rng.choice(
                [
                    ONE_MICROSECOND,
                    timedelta(hours=1),
                    timedelta(hours=1) + ONE_MICROSECOND,
                ]
            )
            search_query = rng.choice(SEARCHES)
            repo_id = 1 if rng.random() < 0.3 else rng.choice(REPO_IDS)
            owner = rng.choice(
                [None, "null", {"id": "4"}, *({"id": n} for n in range(5))]
            )
            extra_fields = rng.choice(
                [{}, {"owner": owner}, {"owner": owner, "a.b é": None}]
            )
            if rng.random() < 0.1:
                raw.append(
                    make_raw_row(
                        run_ts,
                        seq,
                        rng.choice(BROKEN_PAYLOADS),
                        search_query,
                        None,
                        landed_at,
                    )
                )
            else:
                raw.append(
                    make_hit(
                        run_ts,
                        seq,
                        repo_id,
                        search_query,
                        landed_at,
                        extra_fields,
                        **sample_state(repo_id),
                    )
                )
    raw += rng.choices(raw, k=60)
    rng.shuffle(raw)

    return {
        "raw_repos": raw,
        "staging_cleaned": staging,
        "repo_history": history,
        "repo_history_snapshot": snapshot,
        "history_lookups": _generate_lookups(rng),
        "topic_reviews": _generate_reviews(rng),
        "keyword_rules": _rules(),
    }


def _generate_states(rng: random.Random, repo_id: int) -> list[dict]:
    """Generate a few similar states, so that a repository often repeats or reverts to one."""

    def generate_state() -> dict:
        description = " ".join(rng.sample(WORDS, rng.randrange(4)))
        return {
            "name": rng.choice(NAMES) if rng.random() < 0.4 else f"repo-{repo_id}",
            "description": None if rng.random() < 0.1 else description,
            "language": rng.choice(LANGUAGES),
            "stars": rng.choice(STARS),
            "topic": rng.choice(TOPICS),
        }

    base_state = generate_state()
    columns_to_vary = ["stars", "stars", *rng.sample(sorted(base_state), 2)]
    return [
        base_state,
        *(
            {**base_state, column: generate_state()[column]}
            for column in columns_to_vary
        ),
    ]


def _generate_intervals(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    starts = sorted(rng.sample(timestamps, rng.choice([1, 2, 3, 5, 12])))
    return [
        (
            start,
            (
                end
                if rng.random() < 0.7
                else rng.choice([None, start, rng.choice(timestamps)])
            ),
        )
        for start, end in zip(starts, [*starts[1:], None])
    ]


def _generate_lookups(rng: random.Random) -> list[dict]:
    return [
        {
            "lookup_id": lookup_id,
            "repo_id": rng.choice([None, 999, *[1] * 30, *REPO_IDS]),
            "as_of": rng.choice(
                [None, datetime(2000, 1, 1), *STORED_TIMESTAMPS, *RUNS]
            ),
        }
        for lookup_id in range(-5, 900)
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "repo_id": rng.choice(REPO_IDS),
            "label": rng.choice([None, "unsure", "de", "DE", "AI", "OTHER"]),
            "reviewed_at": datetime(2024, 4, rng.choice([13, 14, 15, 16])),
        }
        for review_id in range(200)
    ]


def _rules() -> list[dict]:
    rules = [
        ("moving", "DE", 2, ["ETL", " dag", "ETL", None, ""]),
        ("symbols", "DE", 3, ["100%", "_py", "[x]", "it's", "\\"]),
        ("hints", "AI", 2, ["a.i.", "练习", "übungen"]),
        ("models", "AI", 2**31 - 1, ["llm"]),
        ("more_models", "AI", 2**31 - 1, ["llm", "neural"]),
        ("pastimes", "AI", -2, ["c++", "demo "]),
        ("dislikes", "DE", -3, ["🚀"]),
        ("unknown", "de", 5, ["repo"]),
        ("retired", "DE", 3, []),
        ("drafted", "AI", 1, None),
    ]
    return [dict(zip(("flag", "category", "weight", "terms"), rule)) for rule in rules]
