"""Remove word spans from texts, leaving all other bytes unchanged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwake.llm.arrays import iter_slices
from starwake.llm.words import TokenizedTexts

_CUT_RESULT_SCHEMA = "text string, removed array<struct<start: long, end: long>>"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def cut_spans(text: Column, spans: Column) -> Column:
    """Remove the [start, end) word spans from `text` and return a (text, removed) struct.

    Input spans may overlap and be in any order; `removed` contains them merged and sorted.
    """
    # Mark as nondeterministic so that predicate pushdown does not duplicate the UDF call.
    return F.arrow_udf(_cut_spans_batch, _CUT_RESULT_SCHEMA).asNondeterministic()(
        text, spans
    )


def _cut_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    for chunk in iter_slices(pa.table({"text": texts, "spans": spans})):
        words = TokenizedTexts(chunk["text"])
        raw_texts = chunk["text"].cast(pa.binary()).to_pylist()
        for i, (raw, row_spans) in enumerate(
            zip(raw_texts, chunk["spans"].to_pylist())
        ):
            removed_spans.append(_merge_spans(row_spans or []))
            word_starts = (
                words.starts[words.bounds[i] : words.bounds[i + 1]] - words.offsets[i]
            )
            cleaned_texts.append(
                raw
                and _remove_spans(
                    raw, np.append(word_starts, len(raw)), removed_spans[-1]
                )
            )
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(removed_spans, _SPANS),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed"])


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    raw: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove word spans, replacing each interior gap with a newline if it had one, else a space."""
    segments, cursor = [], 0
    for start, end in spans:
        segment = raw[cursor : word_starts[start]].rstrip()
        gap = raw[cursor + len(segment) : word_starts[end]]
        cursor = word_starts[end]
        needs_separator = start > 0 and cursor < len(raw)
        segments += [
            segment,
            (b"\n" if b"\n" in gap else b" ") if needs_separator else b"",
        ]
    return b"".join([*segments, raw[cursor:]])
