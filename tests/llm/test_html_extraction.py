"""Tests for main text extraction from synthetic HTML pages."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm.html_extraction import extract_main_text, main_text
from starwake.sources.datasets import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_sorted_tuples,
    make_sentence,
    with_conflicting_columns,
)

ONE, TWO, THREE = (
    f"{make_sentence(n, 25)}, {make_sentence(-n, 20)}." for n in (1, 2, 3)
)
NOISE = f"<p>{', '.join(make_sentence(n, 9) for n in range(10, 20))}</p>"
LINKS = "".join(f'<li><a href="/{n}">{make_sentence(n, 8)}</a>' for n in range(9))
BOILERPLATE = (
    f"<header><h1>Site</h1>{NOISE}</header><nav><ul>{LINKS}</ul></nav>"
    f'<div class="cookie-notice">{NOISE}</div><aside>{NOISE}</aside><div id=sideBar>{NOISE}</div>'
    f'<form><label>Mail</label>{NOISE}</form><script>var t="</p><article>";</script>'
    f'<section id="comments"><article>{NOISE * 9}</article></section><footer>{NOISE}</footer>'
)
ARTICLE = f"<h1>Title</h1><p>{ONE}<p>Short.<h2>Part</h2><ul><li>Item<li>{TWO}</ul><p>{THREE}</p>"
EXPECTED = "\n".join(["Title", ONE, "Short.", "Part", "Item", TWO, THREE])


@pytest.mark.parametrize(
    "page",
    [
        f"{BOILERPLATE}<article>{ARTICLE}</article>{BOILERPLATE}",
        f"{BOILERPLATE}<div><div>{ARTICLE}</div></div>{BOILERPLATE}",
        "<body class='nav-open'><div class='layout sidebar-left'>"
        f"<main>{ARTICLE}</main>{BOILERPLATE}</div>",
        f"<form><div>{ARTICLE}</div></form>",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div>Buy now</div><p>&copy; Site</p>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Imprint</table>",
        f"<main><article>{ARTICLE}{BOILERPLATE.replace('h1', 'b')}<ul>{LINKS}</ul></article></main>",
        f"<div>{ARTICLE}<div class='adSlot'>{NOISE}</div>"
        "<p hidden>No<p style='display: none'>No</div>",
        f"<article>{ARTICLE}</article><div>{f'<div><b>Reader</b>{NOISE}</div>' * 20}</div>",
        f"<article><header><h1>Title</h1></header><div>{ARTICLE[14:]}</div></article>",
        f"<div><h1>Title</h1><div><p>{ONE}<p>Short.</div><div class=ad>{NOISE}</div>"
        f"<div><h2>Part</h2><ul><li>Item<li>{TWO}</ul></div><p>{THREE}</div>",
        f"<main><div>{ARTICLE}</div><div><h3>2 Comments</h3>{NOISE * 9}</div></main>",
        f"<article>{ARTICLE}<section><article>{NOISE * 9}</article></section></article>",
        f"<div>{ARTICLE}</div><div class=sidebar>{NOISE * 30}</div>",
        f"<div>{ARTICLE}</div><div>{f'<div class=x7><b>Reader, 2 May</b>{NOISE}</div>' * 20}</div>",
        f"<div><div>{ARTICLE}</div><ol>{f'<li><p>Reader wrote:</p>{NOISE}' * 5}</ol></div>",
    ],
    ids=range(16),
)
def test_extracts_article_across_layouts(page):
    assert (
        main_text(f"<!DOCTYPE html><html><head><title>T</title></head>{page}</html>")
        == EXPECTED
    )


@pytest.mark.parametrize(
    "step", ["<div><b>Step</b><p>{}</div>", "<li><b>Step</b><p>{}</li>"]
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_labelled_steps_are_not_classified_as_comments(tag, step):
    steps = "".join(step.format(text * 3) for text in (ONE, TWO, THREE))
    page = f"{BOILERPLATE}<{tag}><h1>Title</h1><ol>{steps}</ol></{tag}>"
    expected_lines = ["Title", "Step", ONE * 3, "Step", TWO * 3, "Step", THREE * 3]
    assert main_text(page) == "\n".join(expected_lines)


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<p> a \n\t b&nbsp;c </p>", "a b c"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch;", "<p> &amp; é😀 &nosuch;"),
        (
            "<p>un<b>bro<i>k</b>en</i> <a href='x>y'>link</a> text, and more",
            "unbroken link text, and more",
        ),
        ("<p><b>a<br><p>b</p><p><b>c<br>d", "a\nb\nc\nd"),
        ("1 < 2 <!-- <p>no --> and 3 > 2<STYLE>p{}</Style >", "1 < 2 and 3 > 2"),
        ("before<div>in</div>after", "before\nin\nafter"),
        ("<h2 id=social-life>A</h2><pre>b <i class=comment># c</i></pre>", "A\nb # c"),
        ("x", "x"),
    ],
)
def test_text_is_decoded_and_split_into_blocks(inside, expected):
    assert main_text(f"{BOILERPLATE}<article>{inside}</article>") == expected


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b><p>x", "</p>", "<a ", "<!--", '<a b="', "<li>", "&#1", "9"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 30_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div a li td article nav script = ' & x".split() + [" "]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [make_sentence(n, 40) for n in range(5_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀"),
        (None, "<p>é😀"),
        (3, BOILERPLATE),
        (4, "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, html string")
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))

    texts = ["", "", "é😀", "é😀", "", "\n".join(paragraphs)]
    expected = [
        (*row, *CONFLICTING_COLUMNS, text, len(text)) for row, text in zip(rows, texts)
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
