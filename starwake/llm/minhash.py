"""MinHash signatures for the paragraphs and word windows in a batch of documents.

Under a random permutation of all shingles, two sets have the same minimum with probability equal to
their Jaccard similarity. Each LSH band combines several MinHashes into one key to reduce false
positives, and using several bands makes a similar pair likely to collide in at least one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starwake.llm.arrays import (
    deduplicate_lists,
    lengths_to_offsets,
    consecutive_run_offsets,
    to_list_array,
    mix,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from starwake.llm.words import TokenizedTexts, hash_phrases


@dataclass(frozen=True)
class PassageRule:
    """Criteria for detecting duplicate passages.

    A duplicate is an exact match of `min_words` consecutive words, or a paragraph (a line) of at
    least that length whose `width`-word shingles have a Jaccard similarity of at least `threshold`
    with another paragraph's. LSH bands are tuned to find a pair at the threshold with probability
    `recall`.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.75
    recall: float = 0.999


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 128
) -> tuple[int, int]:
    """Return (bands, rows) that meet `recall`, maximising rows per band to limit false positives."""
    for rows in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows
        if miss_prob ** (max_hashes // rows) <= 1 - recall:
            return (
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


class Signatures:
    """LSH band keys for long paragraphs and MinHashes for word windows in a batch of documents.

    A task holds these in memory for a whole block, so words are stored only as hashes.
    """

    def __init__(self, rows: pa.Table, rule: PassageRule):
        self.rows, self.rule = rows, rule
        words = TokenizedTexts(rows["text"])
        self.word_hashes = words.hashes
        self.word_bounds = words.bounds

        line_ends = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        lengths = np.diff(line_ends, prepend=0)
        is_long = lengths >= rule.min_words
        self.first = (line_ends - lengths)[is_long]
        self.lengths = lengths[is_long]
        self.tokens, self.bounds = words.shingle_sets(
            self.first, self.lengths, rule.width
        )
        self.bands = _compute_band_keys(
            self.tokens, self.bounds, *tune_bands(rule.threshold, rule.recall)
        )

        window_counts = np.maximum(np.diff(words.bounds) - rule.min_words + 1, 0)
        self.window_bounds = lengths_to_offsets(window_counts)
        width = min(rule.width, rule.min_words)
        shingles = words.phrases(np.arange(len(words.hashes) - width + 1), width)
        self.least = _sliding_minimum(shingles, rule.min_words - width + 1)[
            self._windows()
        ]

    def keys(self) -> np.ndarray:
        """Return all band keys, followed by each document's distinct window MinHashes."""
        is_run_start = run_start_mask(self.least) | run_start_mask(
            parent_indices(self.window_bounds)
        )
        unique_hashes, _ = deduplicate_lists(
            self.least[is_run_start],
            lengths_to_offsets(segment_sums(is_run_start, self.window_bounds)),
        )
        return np.concatenate([self.bands.ravel(), unique_hashes])

    def colliding_paragraphs(
        self, counts: np.ndarray, max_bucket_size: int
    ) -> pa.Table:
        """Return paragraphs with a band key that occurs more than once, given each key's count.

        Keys shared by more than `max_bucket_size` paragraphs are omitted from the bands column,
        and those paragraphs are flagged as crowded.
        """
        counts = counts.reshape(self.bands.shape)
        band_offsets = np.arange(len(counts) + 1) * counts.shape[1]
        in_small_bucket = (counts > 1) & (counts <= max_bucket_size)
        columns = {
            **self._located(self.first, self.lengths),
            "digest": segment_sums(self.tokens, self.bounds),
            "tokens": to_list_array(self.tokens, self.bounds),
            "bands": to_list_array(
                self.bands.ravel(), band_offsets, in_small_bucket.ravel()
            ),
            "crowded": (counts > max_bucket_size).any(axis=1),
        }
        return pa.table(columns).filter((counts > 1).any(axis=1))

    def colliding_windows(self, counts: np.ndarray) -> pa.Table:
        """Return runs of windows that share a MinHash with another document, with full hashes."""
        window_starts = self._windows()[counts > 1]
        run_offsets = consecutive_run_offsets(window_starts)
        hashes = to_list_array(
            hash_phrases(self.word_hashes, window_starts, self.rule.min_words),
            run_offsets,
        )
        lengths = np.diff(run_offsets) + self.rule.min_words - 1
        return pa.table(
            {
                **self._located(window_starts[run_offsets[:-1]], lengths),
                "windows": hashes,
            }
        )

    def _windows(self) -> np.ndarray:
        return concat_ranges(self.word_bounds[:-1], np.diff(self.window_bounds))

    def _located(self, span_starts: np.ndarray, lengths: np.ndarray) -> dict:
        row_indices = np.searchsorted(self.word_bounds, span_starts, side="right") - 1
        relative_starts = span_starts - self.word_bounds[row_indices]
        doc_columns = {
            name: self.rows[name].take(row_indices) for name in ("row_key", "rank")
        }
        return {
            **doc_columns,
            "start": relative_starts,
            "end": relative_starts + lengths,
        }


def _compute_band_keys(
    tokens: np.ndarray, offsets: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute one LSH key per set and band.

    Tokens are already hashed, so multiplying by an odd factor is an adequate permutation.
    """
    tokens = tokens.astype(np.uint32)
    factors = (
        (mix(np.arange(1, bands * rows + 1)) | 1).astype(np.uint32).reshape(bands, rows)
    )
    keys = np.tile(mix(np.arange(1, bands + 1)), (len(offsets) - 1, 1))
    for row in range(rows):
        minhashes = [
            np.minimum.reduceat(tokens * factor, offsets[:-1])
            for factor in factors[:, row]
        ]
        keys = mix(keys + np.stack(minhashes, axis=1))
    return keys


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling minimum over `window_size` values by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
