"""Tests that a payload is accepted if and only if it is a JSON object with an integer id."""

from __future__ import annotations

import json

from starwake.operators import hits
from starwake.operators.runs import find_latest_valid_run
from starwake.sources.schemas import RAW
from tests import naive
from tests.compare import assert_same_rows
from tests.rows import day, make_df, make_hit, make_raw_row

# Synthetic payloads; many are intentionally malformed.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "{}",
    '[{"id":1}]',
    "<html>502</html>",
    ' \n{ "id" : 1 }\r\n\t',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1},null',
    '{"id":1},null]}',
    '{"id":1},null],"x":[1',
    '{"id":1}]}',
    '{"id":1}}',
    '{"id":1,}',
    "{'id':1}",
    "{id:1}",
    '{"id":01}',
    '{"id":+1}',
    '{"id":1 /* note */}',
    '{"id":1,"x":NaN}',
    '{"id":1,"x":[1,}',
    '{"id":1,"x":"\\q"}',
    '{"id":1,"name":"a\\qb","y":2}',
    '{"id":1,"x":"line\nbreak"}',
    '﻿{"id":1}',
    '{"id":1,"_seal":"x","stargazers_count":"1.2k"}',
    '{"id":null}',
    '{"id":"1"}',
    '{"id":""}',
    '{"id":1.0}',
    '{"id":1e3}',
    '{"id":true}',
    '{"id":[1]}',
    '{"id":{"id":1}}',
    '{"ID":1}',
    '{"owner":{"id":1}}',
    '{"id":-0}',
    '{"id":9223372036854775807}',
    '{"id":9223372036854775808}',
    '{"id":-9223372036854775808}',
    '{"\\u0069d":5,"name":"","description":" \\ud83d\\ude80\\t\\u0000\\/ "}',
    '{"license":{"id":9,"name":"inner"},"id":1,"name":null}',
    '{"id":1,"_seal":"x","_flawed":"x"}',
    '{"id":1,"_seal":0}{}',
    " { \n} ",
    '{"stargazers_count":"1.2k","id":1,"name":"after the bad field"}',
    '{"stargazers_count":"12","id":1}',
    '{"stargazers_count":"","id":1}',
    '{"stargazers_count":12.0,"id":1}',
    '{"stargazers_count":{"id":3},"id":1}',
    '{"stargazers_count":[1,[2]],"id":1}',
    '{"stargazers_count":99999999999999999999,"id":1}',
    '{"stargazers_count":"1.2k","id":1} trailing',
    '{"stargazers_count":"1.2k","id":1,}',
]


def test_parsing_matches_strict_json_parser(spark):
    valid_json = json.dumps(
        {"id": 7, "owner": {"id": 2}, "topics": ["a"], "name": 'é"}', "fork": False}
    )
    truncated = [valid_json[:length] for length in range(len(valid_json) + 1)]
    corrupted = [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    payloads = EDGE_CASE_PAYLOADS + truncated + corrupted
    raw_df = make_df(
        spark,
        RAW,
        [make_raw_row(day(1), seq, text) for seq, text in enumerate(payloads)],
    )

    valid = {row.seq: row for row in hits.valid_hits(raw_df).collect()}
    rejected = {row.seq: row for row in hits.rejected_hits(raw_df).collect()}

    assert sorted([*valid, *rejected]) == list(range(len(payloads)))
    for seq, payload in enumerate(payloads):
        expected = naive.decode(payload)
        if seq in rejected:
            assert (rejected[seq].payload, rejected[seq].reason) == (payload, expected)
        else:
            assert isinstance(expected, dict), payload
            assert {
                column: valid[seq][column] for column in expected
            } == expected, payload


def test_deduplication_keeps_entire_first_hit_and_counts_duplicates_once(spark):
    first_hit = make_hit(day(1), 2, 1, search="early", language=None, stars=None)
    raw_df = make_df(
        spark, RAW, [make_hit(day(1), 9, 1, description="later"), first_hit, first_hit]
    )
    [row] = hits.observations_with_hit_counts(hits.valid_hits(raw_df)).collect()
    assert (row.seq, row.search_query, row.hits) == (2, "early", 2)
    assert (row.description, row.language, row.stars) == (None, None, None)


def test_fingerprint_distinguishes_null_from_empty_and_counts_code_points(spark):
    texts = [
        (None, ""),
        ("", None),
        ("ab", "c"),
        ("a", "bc"),
        ("🚀é", "~"),
        ("🚀é", None),
    ]
    raw_rows = [
        make_hit(day(1), n, n, description=d, language=lang)
        for n, (d, lang) in enumerate(texts)
    ]
    staged_rows = hits.to_staging_schema(
        hits.valid_hits(make_df(spark, RAW, raw_rows))
    ).collect()
    assert len({row.fingerprint for row in staged_rows}) == len(texts)
    assert_same_rows(staged_rows, naive.stage(raw_rows, day(1)))


def test_latest_run_requires_valid_hit(spark):
    invalid_row = make_raw_row(day(3), 1, "")
    assert find_latest_valid_run(
        make_df(spark, RAW, [make_hit(day(2), 1, 1), invalid_row])
    ) == day(2)
    assert find_latest_valid_run(make_df(spark, RAW, [invalid_row])) is None
