"""Simple row-by-row reference implementations of the jobs, used to verify the Spark results."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

import regex

TRACKED_COLUMNS = ("stars", "description", "language", "topic")
VALUE_COLUMNS = (
    "repo_id",
    "name",
    "description",
    "language",
    "stars",
    "topic",
    "fingerprint",
)


def fingerprint(row: dict) -> str:
    values = (row[column] for column in TRACKED_COLUMNS)
    text = "".join(
        "~" if value is None else f"{len(str(value))}:{value}" for value in values
    )
    return hashlib.md5(text.encode()).hexdigest()


def terms(*texts: str | None) -> set[str]:
    return {
        word.lower()
        for text in texts
        for word in regex.findall(r"[\p{L}\p{Nd}]+", text or "")
    }


def _int64_or_none(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def decode(payload: str | None) -> dict | str:
    """Parse a JSON payload and return its typed fields, or the rejection reason if invalid."""
    if not payload:
        return "empty"
    try:
        body = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        return "not_object"
    if not isinstance(body, dict):
        return "not_object"
    if _int64_or_none(body.get("id")) is None:
        return "no_id"
    text_fields = {name: body.get(name) for name in ("name", "description", "language")}
    return {
        "repo_id": body["id"],
        **text_fields,
        "stars": _int64_or_none(body.get("stargazers_count")),
    }


def hits(raw_rows: list[dict]) -> list[dict]:
    """Return the valid search hits, deduplicated and sorted by (run_ts, seq)."""
    rows_by_key = {(row["run_ts"], row["seq"]): row for row in raw_rows}
    decoded = ((row, decode(row["payload"])) for _, row in sorted(rows_by_key.items()))
    return [{**row, **fields} for row, fields in decoded if isinstance(fields, dict)]


def stage(raw_rows: list[dict], run_ts) -> list[dict]:
    first_hit_by_repo = {}
    for hit in hits([row for row in raw_rows if row["run_ts"] == run_ts]):
        first_hit_by_repo.setdefault(
            hit["repo_id"], {**hit, "fingerprint": fingerprint(hit)}
        )
    return [
        {**{c: hit[c] for c in VALUE_COLUMNS}, "loaded_at": run_ts}
        for hit in first_hit_by_repo.values()
    ]


def merge(history: list[dict], staged: list[dict]) -> list[dict]:
    history = [dict(row) for row in history]
    for incoming in staged:
        versions = [row for row in history if row["repo_id"] == incoming["repo_id"]]
        if any(row["start_date"] >= incoming["loaded_at"] for row in versions):
            continue
        for row in versions:
            if row["is_current"] and row["fingerprint"] != incoming["fingerprint"]:
                row.update(end_date=incoming["loaded_at"], is_current=False)
        if not any(row["is_current"] for row in versions):
            validity = {
                "start_date": incoming["loaded_at"],
                "end_date": None,
                "is_current": True,
            }
            history.append({**{c: incoming[c] for c in VALUE_COLUMNS}, **validity})
    return history


def take_snapshot(snapshot: list[dict], history: list[dict], snapshot_ts) -> list[dict]:
    snapshot = [dict(row) for row in snapshot]
    sorted_history = sorted(history, key=lambda row: row["start_date"])
    for repo_id, source in {
        r["repo_id"]: r for r in sorted_history if r["is_current"]
    }.items():
        versions = [row for row in snapshot if row["repo_id"] == repo_id]
        if any(row["dbt_valid_from"] >= snapshot_ts for row in versions):
            continue
        for row in versions:
            if row["dbt_valid_to"] is None and any(
                row[c] != source[c] for c in TRACKED_COLUMNS
            ):
                row["dbt_valid_to"] = snapshot_ts
        if all(row["dbt_valid_to"] for row in versions):
            values = {
                **{c: source[c] for c in VALUE_COLUMNS},
                "loaded_at": source["start_date"],
            }
            snapshot.append(
                {**values, "dbt_valid_from": snapshot_ts, "dbt_valid_to": None}
            )
    return snapshot


def daily_run(raw_rows, history, snapshot) -> tuple[list[dict], list[dict], list[dict]]:
    """Apply the pending runs in order and return the staging, history and snapshot rows."""
    run_timestamps = sorted({hit["run_ts"] for hit in hits(raw_rows)})
    staged = []
    for run_ts in [
        ts for ts in run_timestamps if all(ts > row["start_date"] for row in history)
    ]:
        staged = stage(raw_rows, run_ts)
        history = merge(history, staged)
        snapshot = take_snapshot(snapshot, history, run_ts)
    return staged, history, snapshot


def group_repos_by_search(raw_rows: list[dict]) -> dict[str, set[int]]:
    repos_by_search = defaultdict(set)
    for hit in hits(raw_rows):
        repos_by_search[hit["search_query"]].add(hit["repo_id"])
    return repos_by_search


def greedy_cover(
    repos_by_search: dict[str, set[int]], target_pct: float
) -> list[tuple]:
    all_repos, covered, selected = set().union(*repos_by_search.values()), set(), []
    while 100 * len(covered) < target_pct * len(all_repos):
        best_search = min(
            repos_by_search,
            key=lambda search: (-len(repos_by_search[search] - covered), search),
        )
        gain = len(repos_by_search[best_search] - covered)
        covered |= repos_by_search[best_search]
        coverage_pct = 100 * len(covered) / len(all_repos)
        selected.append(
            (len(selected) + 1, best_search, gain, len(covered), coverage_pct)
        )
    return selected


def expand_keyword_labels(
    staged: list[dict], seed_labels: dict[int, str]
) -> tuple[list[tuple], dict[str, str]]:
    """Return each repo's seed label, final label and iteration changed, plus the final keyword map."""
    terms_by_repo = {
        row["repo_id"]: terms(row["name"], row["description"]) for row in staged
    }
    labels, change_iterations, iteration = dict(seed_labels), {}, 0
    while True:
        iteration += 1
        label_counts = defaultdict(Counter)
        for repo_id, repo_terms in terms_by_repo.items():
            for term in repo_terms:
                label_counts[term][labels[repo_id]] += 1
        keyword_labels = {
            term: label
            for term, counts in label_counts.items()
            for label in ("DE", "AI")
            if counts.total() >= 5 and 3 * counts[label] >= 2 * counts.total()
        }
        updates = {}
        for repo_id, repo_terms in terms_by_repo.items():
            votes = Counter(keyword_labels.get(term) for term in repo_terms)
            if labels[repo_id] == "OTHER" and votes["DE"] != votes["AI"]:
                updates[repo_id] = "DE" if votes["DE"] > votes["AI"] else "AI"
        if not updates:
            return [
                (r, seed_labels[r], labels[r], change_iterations.get(r))
                for r in terms_by_repo
            ], keyword_labels
        labels |= updates
        change_iterations |= dict.fromkeys(updates, iteration)
