"""Extract the main text of web pages by scoring their element trees.

Boilerplate is filtered out by tag, ARIA role, and class or id. Each remaining paragraph is scored
by length and comma count, and its score propagates to its ancestors with decreasing weight.
Container scores are then discounted by link density. The highest-scoring container is selected,
along with any siblings that also score well or look like prose.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page, parse

# Tags and ARIA roles whose content is never article text.
BOILERPLATE_TAGS = frozenset(
    """nav aside footer menu dialog search button select label template svg canvas object video
    audio""".split()
)
BOILERPLATE_ROLES = frozenset(
    """navigation banner contentinfo complementary search form menu menubar dialog alert
    alertdialog""".split()
)
# Class or id tokens that indicate ads, notices, user comments and similar boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    banner cookie cookies consent gdpr notice notification alert disclaimer copyright popup modal
    comment comments commentlist reply replies respond responses discussion disqus newsletter
    subscribe subscription signup login share sharing social related recommended trending
    breadcrumb breadcrumbs pager pagination toolbar""".split()
)
# Tokens that indicate a layout region but can also appear on full-page wrappers.
LAYOUT_NAMES = frozenset(
    """nav navbar navigation menu header masthead topbar footer foot sidebar side aside rail
    widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# Blocks that contribute to an ancestor's score rather than being candidate containers.
_PARAGRAPH_TAGS = BLOCK_TAGS - {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "td",
}
_LIST_CONTAINER_TAGS = ("ul", "ol", "div", "section")
_POST_TAGS = ("article", "div", "li")
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MAX_BYLINE_CHARS = 60
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|is|tag|category)[-_]\S+")
_THREAD_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main text as `text` and its length in code points as `n_chars`.

    Blocks are output in document order, one per line, with whitespace collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Each page is processed independently and without
    truncation, and score ties go to the first container. Existing text and n_chars columns are
    replaced and all others are preserved. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (page.as_py() or b"").decode("utf-8-sig", "replace") for page in html_batch
        )
        return pa.array(list(map(main_text, decoded)), pa.string())

    with_text = pages.withColumn(
        "text", extract(F.col(html).cast("string").cast("binary"))
    )
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse(html)
    paragraphs = _extract_paragraphs(page, _flag_boilerplate(page))
    if not paragraphs:
        return ""
    char_counts = _sum_by_subtree(
        page, ((para.element, len(para.text)) for para in paragraphs)
    )
    link_char_counts = _sum_by_subtree(
        page, ((para.element, para.link_chars) for para in paragraphs)
    )
    link_density = [
        min(link_chars / max(total, 1), 1)
        for link_chars, total in zip(link_char_counts, char_counts)
    ]
    comment_posts = _find_comment_posts(page, paragraphs)
    scores = _score_containers(page, paragraphs, link_density, comment_posts)
    if _select_best_container(scores) in comment_posts:
        # If a post scores highest, the posts are really article content, such as a list of steps.
        comment_posts = set()
        scores = _score_containers(page, paragraphs, link_density, comment_posts)
    best = _expand_container(_select_best_container(scores), char_counts)
    if link_density[best.number] > 0.9 and not _is_article(best):
        return ""

    comment_char_counts = _sum_by_subtree(
        page, ((post, char_counts[post.number]) for post in comment_posts)
    )
    siblings = _find_content_siblings(page, best, scores, char_counts, link_density)
    content_elements = {
        best,
        *(
            sibling
            for sibling in siblings
            if 2 * comment_char_counts[sibling.number] <= char_counts[sibling.number]
        ),
    }
    for element in page.elements:
        is_link_list = (
            element.tag in _LIST_CONTAINER_TAGS and link_density[element.number] > 0.7
        )
        if element.parent in content_elements and not is_link_list:
            content_elements.add(element)
    return "\n".join(
        para.text for para in paragraphs if para.element in content_elements
    )


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "itemprop")
    )
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_STATE_CLASS.sub("", attribute_text))
    }


def _is_article(element: Element) -> bool:
    return not {element.tag, element.attributes.get("role")}.isdisjoint(
        ("article", "main")
    )


def _is_non_content(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _find_comment_threads(page: Page) -> set[Element]:
    """Find elements that start with a heading such as "3 comments"."""
    return {
        element.parent
        for (text, element), *_ in page.blocks
        if element.tag in HEADING_TAGS - {"h1"}
        and element.number == element.parent.number + 1
        and _THREAD_HEADING.fullmatch(text.strip())
    }


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return a mask of the elements that are boilerplate or are nested inside boilerplate."""
    fragments = (fragment for block in page.blocks for fragment in block)
    char_counts = _sum_by_subtree(
        page, ((element, len(text.strip())) for text, element in fragments)
    )
    article_counts = _sum_by_subtree(
        page, ((element, _is_article(element)) for element in page.elements)
    )
    headline_counts = _sum_by_subtree(
        page, ((element, element.tag == "h1") for element in page.elements)
    )
    comment_threads = _find_comment_threads(page)

    def is_boilerplate(element: Element, ancestor_tags: frozenset[str]) -> bool:
        tag, index = element.tag, element.number
        # Following the HTML standard, treat a nested article as a comment on the outer one.
        is_comment = (
            tag == "article"
            and "article" in ancestor_tags
            and not headline_counts[index]
        )
        if _is_non_content(element) or is_comment or element in comment_threads:
            return True
        # Ignore classes and ids on headings and code, as they are derived from the content.
        name_tokens = (
            set()
            if tag in HEADING_TAGS or "pre" in ancestor_tags
            else _extract_name_tokens(element)
        )
        wraps_articles = (
            article_counts[index] == article_counts[0]
            and 5 * char_counts[index] > char_counts[0]
        )
        wraps_most_text = wraps_articles and 5 * char_counts[index] > 4 * char_counts[0]
        wraps_page = wraps_articles if article_counts[0] else wraps_most_text
        if not name_tokens.isdisjoint(BOILERPLATE_NAMES):
            return not (wraps_page and headline_counts[index])
        if tag in ("header", "form") or not name_tokens.isdisjoint(LAYOUT_NAMES):
            is_article_header = headline_counts[index] and not ancestor_tags.isdisjoint(
                ("article", "main")
            )
            has_content = (
                article_counts[index] or headline_counts[index] or tag == "form"
            )
            return not (is_article_header or (wraps_page and has_content))
        return False

    boilerplate_mask = [False]
    tag_contexts = [frozenset()]
    for element in page.elements[1:]:
        ancestor_tags = tag_contexts[element.parent.number]
        boilerplate_mask.append(
            boilerplate_mask[element.parent.number]
            or is_boilerplate(element, ancestor_tags)
        )
        tag_contexts.append(ancestor_tags | {element.tag} & {"article", "main", "pre"})
    return boilerplate_mask


def _extract_paragraphs(page: Page, boilerplate_mask: list[bool]) -> list[_Paragraph]:
    in_link = [False]
    nearest_blocks = page.elements[:1]
    for element in page.elements[1:]:
        parent_index = element.parent.number
        in_link.append(
            in_link[parent_index]
            or (element.tag == "a" and "href" in element.attributes)
        )
        nearest_blocks.append(
            element if element.tag in BLOCK_TAGS else nearest_blocks[parent_index]
        )

    paragraphs = []
    for block in page.blocks:
        fragments = [
            (text, element.number)
            for text, element in block
            if not boilerplate_mask[element.number]
        ]
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(fragment.strip()) + 1
                for fragment, index in fragments
                if in_link[index]
            )
            paragraphs.append(
                _Paragraph(
                    nearest_blocks[fragments[0][1]], text, min(link_chars, len(text))
                )
            )
    return paragraphs


def _sum_by_subtree(page: Page, values: Iterable[tuple[Element, int]]) -> list[int]:
    """Sum (element, value) pairs over every element's subtree."""
    totals = [0] * len(page.elements)
    for element, value in values:
        totals[element.number] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent.number] += totals[element.number]
    return totals


def _find_comment_posts(page: Page, paragraphs: list[_Paragraph]) -> set[Element]:
    """Find unmarked user comments: siblings that share a tag and class and start with a byline."""
    paragraph_counts = _sum_by_subtree(page, ((para.element, 1) for para in paragraphs))
    heading_counts = _sum_by_subtree(
        page, ((para.element, para.element.tag in HEADING_TAGS) for para in paragraphs)
    )
    visited, byline_groups = set(), defaultdict(list)
    for element, text, _ in paragraphs:
        is_byline = len(text) <= _MAX_BYLINE_CHARS and not text.endswith(
            (".", "!", "?")
        )
        while element.parent and element not in visited:
            visited.add(element)
            if (
                is_byline
                and paragraph_counts[element.number] > 1
                and not heading_counts[element.number]
            ):
                byline_groups[element.parent, *_tag_and_class(element)].append(element)
            element = element.parent
    return {
        post
        for group in byline_groups.values()
        if len(group) > 1
        for post in group
        if post.tag in _POST_TAGS
    }


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _find_candidate_containers(
    page: Page, comment_posts: set[Element]
) -> list[Element]:
    """Map each element to its nearest candidate container, either itself or an ancestor."""
    block_counts = _sum_by_subtree(
        page, ((element, element.tag in BLOCK_TAGS) for element in page.elements)
    )
    nearest_containers = page.elements[:1]
    for element in page.elements[1:]:
        has_blocks = block_counts[element.number] > 1 or _is_article(element)
        is_container = element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
        has_content_name = is_container and not _extract_name_tokens(
            element
        ).isdisjoint(CONTENT_NAMES)
        is_candidate = (
            has_content_name
            or (is_container and has_blocks)
            or element in comment_posts
        )
        nearest_containers.append(
            element if is_candidate else nearest_containers[element.parent.number]
        )
    return nearest_containers


def _score_containers(
    page: Page,
    paragraphs: list[_Paragraph],
    link_density: list[float],
    comment_posts: set[Element],
) -> dict[Element, float]:
    """Score each candidate container.

    Propagation stops at comment posts so that a thread does not accumulate their scores.
    """
    nearest_containers = _find_candidate_containers(page, comment_posts)
    raw_scores: dict[Element, float] = defaultdict(float)
    for element, text, _ in paragraphs:
        comma_count = text.count(",") + text.count("，")
        paragraph_score = min(len(text) / 25, 1) + comma_count + min(len(text) / 100, 3)
        container = nearest_containers[element.number]
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            raw_scores[container] += paragraph_score * weight
            if not container.parent or container in comment_posts:
                break
            container = nearest_containers[container.parent.number]

    headlines = [para.element for para in paragraphs if para.element.tag == "h1"]
    headline_containers = {
        nearest_containers[headline.number] for headline in headlines
    }

    def get_score_multiplier(element: Element) -> float:
        if _is_article(element) or (element in headline_containers and element.parent):
            return 3
        return 1 if _extract_name_tokens(element).isdisjoint(CONTENT_NAMES) else 1.5

    # If any articles have a headline, consider only those, so a long thread cannot outscore them.
    headline_counts = _sum_by_subtree(page, ((headline, 1) for headline in headlines))
    candidates = [
        candidate
        for candidate in raw_scores
        if candidate.tag == "article" and headline_counts[candidate.number]
    ]
    candidates = [
        candidate for candidate in candidates if link_density[candidate.number] < 0.5
    ] or raw_scores
    return {
        candidate: raw_scores[candidate]
        * (1 - link_density[candidate.number])
        * get_score_multiplier(candidate)
        for candidate in candidates
    }


def _select_best_container(scores: dict[Element, float]) -> Element:
    return max(scores, key=lambda element: (scores[element], -element.number))


def _expand_container(best: Element, char_counts: list[int]) -> Element:
    """Expand `best` to its enclosing article, or else its outermost wrapper with no extra text."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while (
        best.parent
        and not _is_article(best)
        and char_counts[best.parent.number] == char_counts[best.number]
    ):
        best = best.parent
    return best


def _find_content_siblings(
    page: Page,
    best: Element,
    scores: dict[Element, float],
    char_counts: list[int],
    link_density: list[float],
) -> list[Element]:
    """Find the siblings of `best` that are also part of the main content.

    If `best` is marked up as an article, only high-scoring siblings with its tag and class qualify.
    """
    min_score = _SIBLING_SCORE_RATIO * max(scores.values())

    def is_content(sibling: Element) -> bool:
        same_tag_and_class = _tag_and_class(sibling) == _tag_and_class(best)
        meets_min_score = scores.get(sibling, 0) >= min_score
        if _is_article(best):
            return same_tag_and_class and meets_min_score
        is_title = sibling.tag in HEADING_TAGS and sibling.number < best.number
        is_section = same_tag_and_class and (
            sibling.tag == "section" or "class" in sibling.attributes
        )
        is_prose = sibling.tag in _PARAGRAPH_TAGS and (
            char_counts[sibling.number] > 80 or best.parent.number > 0
        )
        return link_density[sibling.number] < 0.33 and (
            meets_min_score or is_title or is_section or is_prose
        )

    siblings = (
        element
        for element in page.elements
        if element.parent is best.parent and element is not best
    )
    return list(filter(is_content, siblings))
