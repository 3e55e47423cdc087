"""Prefix filtering for Jaccard similarity joins, with tokens sorted by ascending frequency.

Two sets with similarity t overlap in at least t times the size of either, so their first shared
token must appear while at least that many tokens remain. Tokens that occur only once sort first and
cannot be shared, so they count towards a set's size but are omitted from its token list.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import lengths_to_offsets, parent_indices, segment_sums


def min_required_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return the minimum overlap a set of each size needs to reach a similarity of `ratio`."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def sort_tokens_by_frequency(
    tokens: np.ndarray, offsets: np.ndarray, frequency: np.ndarray, ratio: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Reorder the shared tokens of each sorted set by ascending frequency.

    Sets with too few shared tokens to reach `ratio` get an empty list.
    """
    sizes, is_shared = np.diff(offsets), frequency > 1
    shared_counts = segment_sums(is_shared, offsets)
    can_match = shared_counts >= min_required_overlap(sizes, ratio)
    keep_mask = is_shared & np.repeat(can_match, sizes)
    offsets = lengths_to_offsets(shared_counts * can_match)
    order = np.argsort(
        parent_indices(offsets) << 32 | frequency[keep_mask], kind="stable"
    )
    return tokens[keep_mask][order], offsets


def extract_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Truncate sets (node, size, tokens) to their prefixes (node, size, listed, prefix).

    Expects token lists produced by `sort_tokens_by_frequency`.
    """
    token_count = F.size("tokens").cast("long")
    min_overlap = F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(token_count - min_overlap + 1, F.lit(0)).cast("int")
    )
    return sets.select(
        "node", "size", token_count.alias("listed"), prefix.alias("prefix")
    )


def prefix_postings(prefixes: DataFrame) -> DataFrame:
    """Build the postings for `linking.cluster`, using each prefix token as a bucket key."""
    position = F.col("position")
    return prefixes.select(
        "*", F.posexplode("prefix").alias("position", "bucket")
    ).select(
        "bucket",
        "node",
        "size",
        (F.col("listed") - position).alias("remaining"),
        F.get("prefix", position - 1).alias("previous"),
        # The set with the lowest fraction of unshared tokens is most likely to match all the others.
        (1 - F.col("listed") / F.col("size")).cast("float").alias("oddness"),
    )
