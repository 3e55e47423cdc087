"""Score documents by code length under a context-tree language model, with a unigram baseline.

Neither model's table is broadcast, since both grow with the corpus. Instead, each block of
documents looks up the probabilities of its own distinct n-grams and words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import count_unique, iter_slices, segment_sums
from starwake.llm.blocks import Blocks, BlockResponse, KeyCounts, count_keys
from starwake.llm.context_tree import ContextTree, fit_context_tree, text_grams
from starwake.llm.rows import doc_id, text_or_empty
from starwake.llm.words import TokenizedTexts
from starwake.sources.scratch import materialize, short_lived_shuffles

# Key of the end-of-text token appended to every text.
_END_TOKEN = 0
_SCORE_COLUMNS = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "n_bytes": "long",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A context tree, a materialized (key, count) vocabulary of word hashes, and token totals."""

    tree: ContextTree
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(docs: DataFrame, depth: int = 5) -> LanguageModel:
    """Train on the full text of every row, treating null as empty and counting duplicates.

    If the input is empty, every byte gets probability 1/256.
    """
    texts = docs.select(text_or_empty())
    with short_lived_shuffles(docs.sparkSession):
        vocabulary = materialize(count_keys(texts, lambda rows: _tokenize(rows)[0]))
        total_tokens, vocab_size = vocabulary.agg(F.sum("count"), F.count("*")).first()
        return LanguageModel(
            fit_context_tree(texts, depth), vocabulary, total_tokens or 0, vocab_size
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, n_bytes, score, bits_per_byte) for each row.

    score is the context tree's log10 probability of the text, covering n_bytes bytes. base_score is
    the unigram log10 probability of its words and end token, with add-0.5 smoothing. n_known is the
    number of tokens seen in training.

    Null or empty text is scored as just the end token, and long text is not truncated. Duplicate
    rows get the same scores, ids may be null, other columns are ignored, and empty input gives
    empty output.
    """
    depth = model.tree.depth
    normaliser = model.train_tokens + 0.5 * (model.distinct_tokens + 1)

    def extract_ngram_keys(block: pa.Table) -> KeyCounts:
        return _build_lookup_keys(
            count_unique(text_grams(batch["text"], depth)[0])[0]
            for batch in iter_slices(block)
        )

    def extract_token_keys(block: pa.Table) -> KeyCounts:
        return _build_lookup_keys(
            count_unique(_tokenize(batch)[0])[0] for batch in iter_slices(block)
        )

    def score_unigrams(
        counts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        log_probs = np.log10((counts + 0.5) / normaliser)
        return (
            np.diff(offsets),
            segment_sums(counts > 0, offsets),
            segment_sums(log_probs, offsets),
        )

    def score_block(
        block: pa.Table, ngram_response: BlockResponse, token_response: BlockResponse
    ) -> pa.Table:
        log_probs = _resolve_lookups(
            ngram_response,
            (text_grams(batch["text"], depth) for batch in iter_slices(block)),
        )
        tree_scores = [
            (np.diff(offsets), segment_sums(values, offsets))
            for values, offsets in log_probs
        ]
        unigram_scores = [
            score_unigrams(*batch)
            for batch in _resolve_lookups(
                token_response, map(_tokenize, iter_slices(block))
            )
        ]
        columns = map(np.concatenate, [*zip(*unigram_scores), *zip(*tree_scores)])
        return pa.table([block["doc_id"], *columns], names=list(_SCORE_COLUMNS))

    blocks = Blocks(docs.select(doc_id(), text_or_empty()))
    ngram_requests = blocks.ask(
        extract_ngram_keys, key_bytes=depth + 1, value_type="uint8"
    )
    responses = [
        blocks.look_up(
            ngram_requests,
            model.tree.log10_probabilities(blocks.keys(ngram_requests)),
            "float32",
        ),
        blocks.look_up(
            blocks.ask(extract_token_keys, value_type="uint8"),
            model.vocabulary,
            "int64",
        ),
    ]
    scores = blocks.revisit(
        responses, score_block, ", ".join(map(" ".join, _SCORE_COLUMNS.items()))
    )
    return scores.withColumn(
        "bits_per_byte", -F.col("score") / math.log10(2) / F.col("n_bytes")
    )


def _tokenize(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(rows["text"])
    tokens = np.insert(words.hashes, words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _build_lookup_keys(key_batches: Iterable[np.ndarray]) -> KeyCounts:
    keys, _ = count_unique(np.concatenate(list(key_batches)))
    return keys, np.zeros(len(keys), np.uint8)


def _resolve_lookups(
    response: BlockResponse, batches: Iterable[tuple]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Map (keys, offsets) to (looked-up values, offsets) for all batches of a block."""
    encoded_batches = []
    for keys, offsets in batches:
        codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
        encoded_batches.append((codes.astype(np.int32), unique_keys, offsets))
    lookup = response.by_key(
        _build_lookup_keys(unique_keys for _, unique_keys, _ in encoded_batches)[0]
    )
    for codes, unique_keys, offsets in encoded_batches:
        yield lookup(unique_keys).take(codes), offsets
