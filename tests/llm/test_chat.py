"""Layouts and the template. All conversations here are made up for the test."""

from __future__ import annotations

import json
import re
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwake.llm.batches import SLICE_ROWS
from starwake.llm.chat_layouts import normalize_chats, group_turns
from starwake.llm.chat_template import (
    Template,
    format_chats,
    parse_formatted_chats,
    unescape_text,
)
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_sentence,
    with_conflicting_columns,
)

USER = {"role": "user", "content": "Hi"}
ASSISTANT = {"role": "assistant", "content": "Yes"}
CONTROL_TOKENS = ("<|turn|>", "<|text|>", "</s>", *Template().reserved)
ADVERSARIAL_TEXTS = st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<[/|s>\né"])).map(
    "".join
)


def make_records_df(spark, texts: list[str | None]):
    return create_small_df(spark, list(enumerate(texts)), "number long, record string")


def test_every_layout_gives_the_same_turns(spark):
    shapes = {
        "turns": {
            "turns": [
                {"role": "user", "text": "Hi"},
                {"role": "assistant", "text": "Yes"},
            ]
        },
        "messages": {
            "messages": [
                USER,
                {"role": "assistant", "content": [{"text": "Y"}, {"text": "es"}]},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        "request_log": {
            "request": {"messages": [USER]},
            "response": {"choices": [{"message": ASSISTANT}]},
        },
        "instruction": {
            "instruction": "Hi",
            "input": "",
            "output": "Yes",
            "system": None,
        },
        "prompt_messages": {"prompt": [USER], "completion": [ASSISTANT]},
        "prompt": {"prompt": "Hi", "completion": "Yes", "meta": {"messages": []}},
        "question": {"question": "Hi", "answer": "Yes"},
    }
    rows = (
        normalize_chats(make_records_df(spark, list(map(json.dumps, shapes.values()))))
        .orderBy("number")
        .collect()
    )
    assert [row.layout for row in rows] == list(shapes)
    assert all(
        list(map(tuple, row.turns)) == [("user", "Hi"), ("assistant", "Yes")]
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(shapes)


def test_fingerprints_ignore_values_order_and_length(spark):
    shapes = [
        {"id": 1, "messages": [USER]},
        {"messages": [ASSISTANT, USER], "id": "x"},
        {"messages": [USER]},
    ]
    rows = (
        normalize_chats(make_records_df(spark, list(map(json.dumps, shapes))))
        .orderBy("number")
        .collect()
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_any_turns_come_back_and_forge_nothing(turns):
    text, spans = Template().render(
        [{"role": role, "text": said} for role, said in turns]
    )
    assert Template().parse(text) == turns
    assert [unescape_text(text[a:b]) for a, b in spans] == [
        said for role, said in turns if role == "assistant"
    ]
    assert [text.count(each) for each in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0
    ] * len(CONTROL_TOKENS[3:])


@settings(deadline=None, database=None, max_examples=500)
@given(
    ADVERSARIAL_TEXTS,
    st.sampled_from([Template().reserved, ("[<s>", "<s>", "\n<", "éé")]),
)
def test_every_control_string_is_escaped_even_where_they_overlap(text, reserved):
    controls = (*CONTROL_TOKENS[:3], *reserved, "\\")
    escaped = "".join(
        char + "\\" * text.startswith(controls, at) for at, char in enumerate(text)
    )
    formatted, _ = Template(reserved=reserved).render([{"role": text, "text": text}])
    assert formatted == f"<|turn|>{escaped}<|text|>{escaped}</s>\n"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS[:3], "</s>\n", *"\\a\n"]), min_size=8
    ).map("".join)
)
def test_whole_turns_are_found_in_any_jumble_of_markers(text):
    found = re.findall(r"<\|turn\|>(.*?)<\|text\|>(.*?)</s>\n", text, re.DOTALL)
    assert Template().parse(text) == [
        (unescape_text(role), unescape_text(said)) for role, said in found
    ]


def test_plain_text_goes_through_no_regular_expression():
    template = Template()
    searches = []
    before = sys.getprofile()

    def watch(_, event, function):
        if event == "c_call" and isinstance(function.__self__, re.Pattern):
            searches.append(function.__name__)

    sys.setprofile(watch)
    try:
        turns = template.parse(template.render([{"role": "user", "text": "Hi"}])[0])
    finally:
        sys.setprofile(before)
    assert (turns, searches) == ([("user", "Hi")], [])


def test_null_texts_and_spans_in_a_long_batch(spark):
    cases = [
        (None, [{"start": 0, "end": 1}], None),
        ("abcd", None, ""),
        ("", [], ""),
        ("abcd", [{"start": None, "end": 1}, {"start": 3, "end": None}], "ad"),
        ("a😀cd", [{"start": 1, "end": 2**62 + 1}], "😀cd"),
    ] * SLICE_ROWS
    schema = "formatted string, loss_spans array<struct<start: long, end: long>>, masked string"
    rows = parse_formatted_chats(create_small_df(spark, cases, schema)).collect()

    assert len(rows) == len(cases)
    assert [row.loss_text for row in rows] == [row.masked for row in rows]


def test_odd_records_and_no_records(spark):
    long = make_sentence("long", 200_000)
    texts = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        '{"other": 1}',
        '{"messages": []}',
        '{"prompt": "\\ud800"}',
    ]
    texts += [json.dumps({"prompt": 7, "completion": long})] * 2
    given_rows = with_conflicting_columns(make_records_df(spark, texts)).withColumns(
        {"turns": F.lit(1), "formatted": F.lit(2)}
    )
    chats = parse_formatted_chats(format_chats(given_rows))
    rows = chats.orderBy("number").collect()

    assert set(CONFLICTING_COLUMNS) < set(chats.columns)
    assert [row.fingerprint is None for row in rows] == [True] * 4 + [False] * 5
    assert [row.formatted for row in rows[:7]] == [None] * 5 + [
        "",
        "<|turn|>user<|text|>?</s>\n",
    ]
    assert [row.loss_text for row in rows[4:]] == [None, "", "", long, long]
    assert format_chats(given_rows.limit(0)).collect() == []


def test_rows_are_gathered_in_parts_that_add_up(spark):
    turns = [
        (-3, "system", "a"),
        (0, "user", None),
        (1, None, "b"),
        (1, "user", "c"),
        (1, "user", "c"),
    ]
    turns += [(5, "assistant", "</s>"), (None, "user", "last")]
    rows = create_small_df(
        spark,
        [(None, *turn) for turn in turns[::-1]],
        "conv_id long, turn long, role string, text string",
    )
    parts = group_turns(with_conflicting_columns(rows), turns_per_part=2)
    chats = format_chats(parts.withColumn("record", F.struct("turns")))
    formatted = [row.formatted for row in chats.orderBy("part").collect()]

    assert [len(Template().parse(text)) for text in formatted] == [1, 2, 2, 1, 1]
    assert Template().parse("".join(formatted)) == [
        (role or "", text or "") for _, role, text in turns
    ]


def test_no_part_outgrows_its_bound_when_turn_numbers_repeat(spark):
    turns = [(7, number, "user", f"{n:02}") for number in (3, None) for n in range(25)]
    rows = create_small_df(
        spark, turns[::-1], "conv_id long, turn long, role string, text string"
    )
    parts = [
        row.turns
        for row in group_turns(rows, turns_per_part=10).orderBy("part").collect()
    ]

    assert list(map(len, parts)) == [10, 10, 5] * 2
    assert [turn.text for part in parts for turn in part] == [
        text for *_, text in turns
    ]
