"""Text normalization, tokenization and matching for repository names and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal sequence of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def search_text() -> Column:
    """Return the lowercased name and description joined by a space, treating nulls as empty."""
    name, description = (
        F.coalesce(column, F.lit("")) for column in ("name", "description")
    )
    return F.lower(F.concat(name, F.lit(" "), description))


def split_camel_case(column: str) -> Column:
    """Insert a space at each lowercase-to-uppercase boundary, e.g. VectorStore -> Vector Store."""
    return F.regexp_replace(column, r"(?<=\p{Ll})(?=\p{Lu})", " ")


def distinct_terms(*columns: Column | str) -> Column:
    """Tokenize the columns into a non-null array of distinct lowercase terms.

    Tokenization runs first because lowercasing can introduce combining marks, which are not
    letters and would split a word.
    """
    tokens = F.regexp_extract_all(F.concat_ws(" ", *columns), F.lit(TERM_PATTERN), 0)
    lowercase_tokens = F.split(F.lower(F.array_join(tokens, " ")), " ")
    return F.array_remove(F.array_distinct(lowercase_tokens), "")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether `text` contains any of the literal substrings.

    Predicates are combined in a balanced tree to limit expression depth for long lists.
    """
    if len(substrings) < 2:
        return text.contains(substrings[0]) if substrings else F.lit(False)
    middle = len(substrings) // 2
    return contains_any(text, substrings[:middle]) | contains_any(
        text, substrings[middle:]
    )
