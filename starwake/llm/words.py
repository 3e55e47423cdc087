"""Vectorized tokenization of texts into 64-bit word and word n-gram hashes.

Words are split on ASCII whitespace, and only A-Z is lowercased. A null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwake.llm.arrays import (
    deduplicate_lists,
    lengths_to_offsets,
    mix,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
)

WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

_HASH_BASE = 0x2545F4914F6CDD1D
_HASH_BASE_INVERSE = int(np.uint64(pow(_HASH_BASE, -1, 2**64)).view(np.int64))
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(np.int64)


def to_newline_terminated_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the UTF-8 bytes and offsets."""
    texts = texts.cast(pa.string()).fill_null("")
    return to_byte_buffer(pc.binary_join_element_wise(texts, "", "\n"))


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ASCII characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


class TokenizedTexts:
    """A text column tokenized into words.

    `data` and `offsets` are the lowercased output of `to_newline_terminated_bytes`. Word i is
    `data[starts[i]:ends[i]]`, and `bounds` holds the word offsets of the texts. If `bare` is set,
    ASCII punctuation also acts as a delimiter.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, bare: bool = False):
        self.data, self.offsets = data, _ = to_newline_terminated_bytes(
            pc.ascii_lower(texts)
        )
        if bare:
            is_word_byte = (
                in_range(data, "a", "z") | in_range(data, "0", "9") | (data > 127)
            )
        else:
            is_word_byte = ~is_whitespace(data)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = hash_ranges(data, self.starts, self.ends - self.starts)

    def phrases(self, start_idx: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the n-grams of `length` words starting at the word indices `start_idx`."""
        return hash_phrases(self.hashes, start_idx, length)

    def shingle_sets(
        self, start_idx: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct `width`-word shingles of each word span, and their offsets.

        A span shorter than `width` yields a single shingle, and an empty span yields none.
        """
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        widths = np.repeat(np.minimum(lengths, width), counts)
        return deduplicate_lists(
            self.phrases(concat_ranges(start_idx, counts), widths),
            lengths_to_offsets(counts),
        )


def hash_phrases(
    hashes: np.ndarray, start_idx: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """Compute rolling n-gram hashes from word hashes, as in `TokenizedTexts.phrases`."""
    prefix_sums = lengths_to_offsets(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE))
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _HASH_BASE_INVERSE))
    return mix(
        (prefix_sums[start_idx + length] - prefix_sums[start_idx])
        * inverse_powers[start_idx]
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, salting each chunk with the remaining length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data), "<i8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(int64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)]) + remaining
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
    hashes[long_idx] += segment_sums(
        hash_chunks(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        ),
        lengths_to_offsets(extra_chunks),
    )
    return hashes
