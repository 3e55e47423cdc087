"""Homomorphic fingerprints of documents as multisets of paragraphs.

Each paragraph is hashed to a vector of 16-bit lanes, and a fingerprint is their sum modulo 2^16, as
in Lewi et al., "Securing update propagation with homomorphic hashing", 2019. Fingerprints are
therefore independent of paragraph order and can be updated incrementally: inserting or deleting a
paragraph adds or subtracts its vector, without reading the rest of the text.

The leading lanes are uniformly distributed and determine equality. In the remaining signed lanes,
each paragraph adds or subtracts the square root of its length, so the dot product of two
fingerprints estimates the bytes in their shared paragraphs. A paragraph is a non-empty line; a null
text has none.
"""

from __future__ import annotations

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import to_byte_buffer, run_start_mask, iter_slices

UNIFORM_LANES = 64
SIGNED_LANES = 128
LANES = UNIFORM_LANES + SIGNED_LANES
_PARAGRAPH_BATCH_SIZE = 1 << 14


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the binary `fingerprint` column, computed from each document's full text.

    Null and empty texts get the zero vector, and duplicate texts get the same fingerprint.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of each value in a text column."""

    @F.arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(_sum_paragraph_vectors(texts))

    return compute_fingerprints(text.cast("string"))


def update_fingerprint(original: Column, removed: Column, inserted: Column) -> Column:
    """Subtract the paragraphs in `removed` from a fingerprint and add those in `inserted`."""

    @F.arrow_udf("binary")
    def update(
        fingerprints: pa.Array, removed_texts: pa.Array, inserted_texts: pa.Array
    ) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(fingerprints)
            - _sum_paragraph_vectors(removed_texts)
            + _sum_paragraph_vectors(inserted_texts)
        )

    return update(original, removed.cast("string"), inserted.cast("string"))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate length-weighted Jaccard similarity over paragraphs from two fingerprints.

    Equal fingerprints score 1, and the standard error is about 0.05. A null fingerprint is treated
    as that of an empty text.
    """

    @F.arrow_udf("double")
    def compare(left_fingerprints: pa.Array, right_fingerprints: pa.Array) -> pa.Array:
        left_lanes = _decode_fingerprints(left_fingerprints)
        right_lanes = _decode_fingerprints(right_fingerprints)
        a, b = (
            lanes[:, UNIFORM_LANES:].view("<i2").astype(float)
            for lanes in (left_lanes, right_lanes)
        )
        intersection = (a * b).sum(axis=1)
        union = (a * a).sum(axis=1) + (b * b).sum(axis=1) - intersection
        return pa.array(
            np.where(
                (left_lanes == right_lanes).all(axis=1),
                1,
                np.maximum(intersection, 0) / (union + 1),
            )
        )

    return compare(left, right)


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    totals = np.zeros((len(texts), LANES), "<u2")
    table = pa.table(
        {"text": texts.cast(pa.binary()).fill_null(b""), "row": np.arange(len(texts))}
    )
    for chunk in iter_slices(table):
        lines = pc.split_pattern(chunk["text"].combine_chunks(), b"\n")
        parent_rows = chunk["row"].take(pc.list_parent_indices(lines))
        paragraphs = pa.table({"line": lines.flatten(), "row": parent_rows}).filter(
            pc.field("line") != b""
        )
        for batch in paragraphs.to_batches(_PARAGRAPH_BATCH_SIZE):
            row_indices = batch["row"].to_numpy()
            run_starts = np.flatnonzero(run_start_mask(row_indices))
            totals[row_indices[run_starts]] += np.add.reduceat(
                _vectors(batch["line"]), run_starts, dtype=np.uint16
            )
    return totals


def _vectors(paragraphs: pa.Array) -> np.ndarray:
    digest_size = 2 * UNIFORM_LANES + SIGNED_LANES // 8
    digests = b"".join(
        shake_128(paragraph).digest(digest_size) for paragraph in paragraphs.to_pylist()
    )
    uniform, signs = np.split(
        np.frombuffer(digests, np.uint8).reshape(-1, digest_size),
        [2 * UNIFORM_LANES],
        1,
    )
    weight = (
        np.sqrt(pc.binary_length(paragraphs).to_numpy())
        .round()
        .astype(np.uint16)[:, None]
    )
    return np.hstack(
        [uniform.view("<u2"), np.where(np.unpackbits(signs, axis=1), weight, -weight)]
    )


def _encode_fingerprints(lanes: np.ndarray) -> pa.Array:
    fixed_size_array = pa.Array.from_buffers(
        pa.binary(2 * LANES), len(lanes), [None, pa.py_buffer(lanes.tobytes())]
    )
    return fixed_size_array.cast(pa.binary())


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data, _ = to_byte_buffer(fingerprints.cast(pa.binary()).fill_null(bytes(2 * LANES)))
    return data.view("<u2").reshape(len(fingerprints), LANES)
