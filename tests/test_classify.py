"""Tests for keyword classification, table-driven rules, and label expansion."""

from __future__ import annotations

import pytest

from starwake.functions.text import distinct_terms
from starwake.operators import classify
from starwake.plans.labels.jobs import keyword_expansion, reclassify_from_raw
from starwake.sources.schemas import STAGING
from starwake.sources.warehouse import Warehouse
from tests import naive
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.plans import plan_of
from tests.rows import day, make_df, make_hit, read_rows, staged, write_tables

# (name, description, language, expected de_score, expected ai_score, expected label)
CASES = [
    ("dbt-utils", None, "SQL", 4, 0, "DE"),
    ("AutoGPT", None, "Python", 0, 5, "AI"),
    ("etl-agent", None, "Go", 2, 2, "DE"),
    ("spark-notes", None, "Scala", 1, 0, "OTHER"),
    ("blob", "object storage", "Go", 0, 2, "AI"),
    ("delta", None, "Rust", 2, 0, "DE"),
    (None, None, None, 0, 0, "OTHER"),
    ("big-data", "stack notes", "C", 2, 0, "DE"),
    ("notes", "data  stack", "C", 0, 0, "OTHER"),
    ("data-engineering-101", None, None, 2, 0, "DE"),
    ("course", "data-engineering notes", None, 0, 0, "OTHER"),
    ("queries", "SQL tips", "sql", 0, 0, "OTHER"),
    ("conductor", "orchestration", "Java", 2, 0, "DE"),
    ("all", "dbt etl dag spark llm agent rag neural", "Python", 8, 9, "AI"),
    ("ollama", None, "Go", 0, 2, "AI"),
    ("web-scraper", None, "Ruby", 0, 2, "AI"),
    ("notes", "warehousing", None, 2, 0, "DE"),
    ("long", "x " * 50_000 + "DBT", None, 3, 0, "DE"),
]


def test_scores_and_labels(spark):
    rows = [
        staged(repo_id, name=name, description=description, language=language)
        for repo_id, (name, description, language, *_) in enumerate(CASES)
    ]
    expected = [(repo_id, case[0], *case[3:]) for repo_id, case in enumerate(CASES)]
    assert_same_rows(classify.classification(make_df(spark, STAGING, rows)), expected)


def test_tokenization_handles_unicode(spark):
    texts = ["İstanbul ΟΔΟΣ.ΣΑΣ", "a_b-c ½ x² ٣4 é", "🚀 练习项目 Ünï ünï", "", None]
    df = make_df(
        spark, STAGING, [staged(n, description=text) for n, text in enumerate(texts)]
    )
    for text, terms in df.select(
        "description", distinct_terms("description")
    ).collect():
        assert sorted(terms) == sorted(naive.terms(text))


def compute_expected_labels(source: str, rule_rows: list[dict]) -> list[tuple]:
    expected = []
    for repo in fetch_sql_rows(source, "stream_latest_state"):
        text = f"{repo['name'] or ''} {repo['description'] or ''}".lower()
        matched = [
            r
            for r in rule_rows
            if any(t and t.lower() in text for t in r["terms"] or [])
        ]
        de, ai = (
            sum(r["weight"] for r in matched if r["category"] == c)
            for c in ("DE", "AI")
        )
        new = "AI" if ai > de and ai >= 1 else "DE" if de >= max(ai, 2) else "OTHER"
        old = repo["topic_reclassified"]
        expected.append((repo["repo_id"], repo["name"], de, ai, new, old, new != old))
    return expected


def test_reclassify_applies_rules_from_table(spark, awkward_source, sample_data):
    for source in (awkward_source, str(sample_data / "sf0.01")):
        expected = compute_expected_labels(source, read_rows(source, "keyword_rules"))
        assert_same_rows(reclassify_from_raw(spark, source), expected)


@pytest.mark.parametrize("term_count", [300, 301, 1_000])
def test_many_terms_on_long_texts_use_single_plan(spark, tmp_path, written, term_count):
    rule_rows = [
        {
            "flag": f"r{n}",
            "category": ("DE", "AI")[n % 2],
            "weight": n % 7 - 2,
            "terms": [f"<{n}{'x' * (n % 9)}>"],
        }
        for n in range(term_count)
    ]
    texts = [
        "filler " * 2_850 + " ".join(r["terms"][0] for r in rule_rows[n::97])
        for n in range(20)
    ]
    raw_rows = [
        make_hit(day(1), n, n, description=text) for n, text in enumerate(texts)
    ]
    source = write_tables(tmp_path, raw_repos=raw_rows, keyword_rules=rule_rows)

    assert_same_rows(
        reclassify_from_raw(spark, source), compute_expected_labels(source, rule_rows)
    )
    [plan] = map(plan_of, written)
    assert "Join" not in plan and "sequence" not in plan


def check_expansion(spark, source: str, target: str) -> list[tuple]:
    labels = fetch_sql_rows(source, "repo_classification")
    seed_labels = {row["repo_id"]: row["topic_reclassified"] for row in labels}
    expected, term_labels = naive.expand_keyword_labels(
        read_rows(source, "staging_cleaned"), seed_labels
    )
    assert_same_rows(keyword_expansion(spark, source, target), expected)
    terms_df = Warehouse(spark, target).table("expansion_terms").select("term", "label")
    assert_same_rows(terms_df, list(term_labels.items()))
    return expected


def test_expansion_on_sample_data(spark, sample_data, target):
    check_expansion(spark, str(sample_data / "sf0.01"), target)


@pytest.mark.usefixtures("as_if_large")
def test_expansion_propagates_labels_iteratively_and_stops_on_tie(
    spark, tmp_path, target
):
    texts = (
        ["etl marts"] * 10
        + ["llm chat"] * 5
        + ["marts cubes"] * 4
        + ["cubes", "marts chat", None]
    )
    rows = [staged(n, name=None, description=text) for n, text in enumerate(texts)]
    labels = check_expansion(
        spark, write_tables(tmp_path, staging_cleaned=rows), target
    )
    assert [row[2:] for row in labels[-4:]] == [
        ("DE", 1),
        ("DE", 2),
        *[("OTHER", None)] * 2,
    ]
