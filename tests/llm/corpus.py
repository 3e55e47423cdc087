"""Synthetic text generators and pure Python reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.sources.datasets import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key _key _KEY_ _found _place _whole _result _salt block size tokens node rank score doc "
    "leaf words features a.b"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sa é vor ni ße da pu".split()


def prose(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words. Outputs for different seeds have no long n-grams in common."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_sentence(seed: object, num_words: int) -> str:
    return " ".join(prose(seed, num_words))


def replace_random_words(
    words: Sequence[str], seed: object, num_replacements: int
) -> str:
    """Replace randomly chosen words with new ones and return the joined text."""
    words = list(words)
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) tuples, optionally with lang and source."""
    complete_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_small_df(spark, complete_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return null and empty texts, null and duplicate IDs, a duplicate row and a very long text."""
    return [
        (901, None, None, None),
        (902, "", "en", None),
        (903, " \t\n ", None, "web"),
        (None, make_sentence("no id", 30)),
        (904, make_sentence("twice", 30)),
        (904, make_sentence("twice", 30)),
        (905, make_sentence("same id", 30)),
        (905, make_sentence("other text", 30)),
        (-(2**63), "solo"),
        (906, make_sentence("long", 200_000)),
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def make_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_into_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left: set, right: set) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 4 * intersection_size >= 3 * (
        len(left) + len(right) - intersection_size
    )


def find_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
