"""Detect benchmark text in training documents using a prefix-filtered containment join.

A benchmark window can occur in a document only if all of its shingles do, so the prefix filter
needs just one shingle per window, and the rarest in the corpus is the most selective. The first
corpus scan counts occurrences of the benchmark's shingles. The second joins the corpus to each
window's rarest shingle, checks that the window fits within the document, and compares the words.

The corpus is never shuffled. The benchmark is split into blocks by estimated size and broadcast,
with two corpus scans per block. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.rows import doc_id, row_key, text_or_empty, exclude_by_row_key
from starwake.sources.scratch import materialize, release

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java regexes check a character list in one step but ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
SHINGLE_WORDS = 3
BROADCAST_BYTES = 128 << 20
# Upper bound on the broadcast overhead per window word, excluding the word's own bytes.
_BYTES_PER_WORD = 32


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Measure each document's overlap with the `benchmark` rows (item_id, text).

    A window is `window` consecutive words of an item, or all words of a shorter item, with ASCII
    letters lowercased. A document word is a hit if it falls within an occurrence of a window.
    Returns one row per input row with doc_id, n_words, n_hit, hit_words (zero-based positions),
    item_ids (sorted strings) and contaminated, which is true if there is at least one hit and
    hits make up at least `min_share` of the words.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents get
    identical results. Items that share an id count as one item, and a null id is treated as the
    empty string. Other columns are ignored, and an empty benchmark produces no hits.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key(), doc_id(), n_words.alias("n_words"))
    joined = word_counts.join(
        _find_benchmark_matches(docs, benchmark, window).drop("n_words"),
        "row_key",
        "left",
    )
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )
    return joined.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        "hit_words",
        "item_ids",
        _is_contaminated(min_share).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated, preserving all columns."""
    return exclude_by_row_key(
        docs,
        _find_benchmark_matches(docs, benchmark, window).filter(
            _is_contaminated(min_share)
        ),
    )


def _is_contaminated(min_share: float) -> Column:
    threshold = Fraction(min_share).limit_denominator(10_000)
    n_hit = F.size("hit_words").cast("long")
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return (row_key, n_words, hit_words, item_ids) for documents containing any window."""
    windows = materialize(_windows(benchmark, window))
    payload_bytes = F.octet_length(F.concat_ws("", "item_id", "window"))
    estimated_bytes, widths = windows.agg(
        F.sum(payload_bytes + _BYTES_PER_WORD * (F.size("window") + 2)),
        F.collect_set("width"),
    ).first()
    block_count = math.ceil((estimated_bytes or 1) / BROADCAST_BYTES)
    doc_shingles = _explode_shingles(docs, sorted(widths) or [SHINGLE_WORDS])

    block_id = F.pmod(F.xxhash64("item_id", "window"), F.lit(block_count))
    block_matches = [
        _find_window_occurrences(doc_shingles, windows.filter(block_id == n))
        for n in range(block_count)
    ]
    release(windows)

    def collect_sorted_union(array_col: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))

    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("row_key", "n_words")
        .agg(
            collect_sorted_union(F.sequence("first", "last")).alias("hit_words"),
            collect_sorted_union("item_ids").alias("item_ids"),
        )
    )


def _tokenize() -> Column:
    lowered = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    starts = benchmark.select(item_id, _tokenize()).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    windows = starts.select(
        "item_id", F.slice("words", F.col("start"), window).alias("window")
    )
    width = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    return windows.filter(F.size("window") > 0).distinct().withColumn("width", width)


def _explode_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and shingle width. Codegen passes `words` by reference."""
    # An outer explode stops the optimizer from re-tokenizing each text just to filter empty arrays.
    word_positions = docs.select(row_key(), _tokenize()).select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    next_words = [
        F.get("words", F.col("position") + offset) for offset in range(1, SHINGLE_WORDS)
    ]
    shingles = [F.xxhash64("word", *next_words[: width - 1]) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else F.explode_outer(F.array(*shingles))
    return word_positions.withColumn("shingle", shingle)


def _rarest_shingles(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each distinct window's rarest shingle as (window, item_ids, shingle, offset).

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    offsets = F.sequence(F.lit(0), F.size("window") - F.col("width"))
    # Hashing an array equals hashing its elements in order, so this matches the document shingles.
    shingle = F.xxhash64(F.slice("window", F.col("offset") + 1, F.col("width")))
    window_shingles = windows.withColumn("offset", F.explode(offsets)).withColumn(
        "shingle", shingle
    )

    shingle_keys = F.broadcast(window_shingles.select("shingle").distinct())
    counts = (
        doc_shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    rarest = (
        window_shingles.join(F.broadcast(counts), "shingle", "left")
        .groupBy("window")
        .agg(
            F.collect_set("item_id").alias("item_ids"), F.min(sort_key).alias("rarest")
        )
    )
    candidates = rarest.filter(F.col("rarest")["count"] > 0)
    return candidates.select("window", "item_ids", "rarest.shingle", "rarest.offset")


def _find_window_occurrences(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    prefixes = materialize(_rarest_shingles(doc_shingles, windows))
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.size("words"))
    words_match = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col(
        "window"
    )
    verified = doc_shingles.join(F.broadcast(prefixes), "shingle").filter(
        in_bounds & words_match
    )
    occurrences = materialize(
        verified.select(
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            start.alias("first"),
            (start + length - 1).alias("last"),
            "item_ids",
        )
    )
    release(prefixes)
    return occurrences
