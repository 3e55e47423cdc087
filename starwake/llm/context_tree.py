"""Byte-level context-tree weighting, trained from n-gram counts.

Each byte is modelled as eight binary decisions, each with its own tree over the preceding bytes.
Every node holds a Krichevsky-Trofimov (KT) estimate and weights it against its children by their
likelihood on the training data, giving an exact mixture over all depths and prunings of the tree.
See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties", 1995.

Estimates and weights depend only on counts, so the model is a table of n-gram counts. An n-gram is
packed into an integer with the predicted byte lowest and the context above it, most recent byte
highest. The deepest three levels of the trees form branches, which tasks rebuild from the counts;
a branch has at most 2^24 n-grams regardless of corpus size. The levels above form the trunk, which
is broadcast: it has fewer than 2^24 nodes per level, and usually a few hundred thousand.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starwake.llm.arrays import lengths_to_offsets, reduce_by_key, segment_sums
from starwake.llm.blocks import count_keys
from starwake.llm.words import to_newline_terminated_bytes, is_whitespace
from starwake.operators.skew import get_shuffle_partitions
from starwake.sources.scratch import materialize_with_count

BRANCH_DEPTH = 2
GRAMS_PER_TASK = 400_000
# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY = 0xFF

_LOG_GAMMA_OF_HALVES = np.array([math.lgamma(max(n, 1) / 2) for n in range(512)])


class Level(NamedTuple):
    """The nodes at one tree depth, sorted by key.

    A key's high bytes hold the context. Its low byte holds a sentinel 1 bit followed by the bits
    of the predicted byte seen so far.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def log_weighted(self) -> np.ndarray:
        """Return the log of each node's weighted probability of its training bits."""
        return np.logaddexp(
            _log_kt_estimate(self.zeros, self.ones), self.log_children
        ) - math.log(2)

    def prediction(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's KT probability of a 1 and its mixture weight against the child."""
        log_odds = _log_kt_estimate(self.zeros, self.ones) - self.log_children
        return (self.ones + 0.5) / (self.zeros + self.ones + 1), 0.5 + 0.5 * np.tanh(
            log_odds / 2
        )

    def parents(self) -> tuple[Level, np.ndarray]:
        """Return the parent level (oldest context byte dropped) and each node's parent index."""
        keys, parent_idx = np.unique(_parent_keys(self.keys), return_inverse=True)
        totals = (
            np.bincount(parent_idx, values)
            for values in (self.zeros, self.ones, self.log_weighted())
        )
        return Level(keys, *totals), parent_idx


@dataclass(frozen=True)
class ContextTree:
    """A trained model: materialized (key, count) n-gram rows and trunk levels, deepest first."""

    depth: int
    grams: DataFrame
    gram_count: int
    trunk: Broadcast

    def log10_probabilities(self, query_df: DataFrame) -> DataFrame:
        """Return (key, value) rows with the log10 probability of each query n-gram's last byte."""
        trunk = self.trunk

        def predict(table: pa.Table) -> pa.Table:
            keys = table["key"].to_numpy()
            counts = table["count"].to_numpy()
            grams, totals = reduce_by_key(keys, counts, np.add)
            query_idx = np.searchsorted(grams, np.sort(keys[counts == 0]))
            bit_probs = (
                _bit_probabilities(grams, totals, bit, query_idx, trunk.value)
                for bit in range(8)
            )
            return pa.table(
                {"key": grams[query_idx], "value": sum(map(np.log10, bit_probs))}
            )

        # N-grams that appear only in the query add zero-count nodes, which affect no probabilities.
        combined_df = self.grams.union(query_df.select("key", F.lit(0)))
        return _partition_by_branch(combined_df, self.gram_count).applyInArrow(
            predict, "key long, value double"
        )


def fit_context_tree(docs_df: DataFrame, depth: int = 5) -> ContextTree:
    """Fit a context tree on the `text` column, using `depth` bytes of context."""
    if not BRANCH_DEPTH < depth <= BRANCH_DEPTH + 3:
        raise ValueError(f"The depth must be 3, 4 or 5, not {depth}")
    counts_df = count_keys(
        docs_df.select("text"), lambda table: text_grams(table["text"], depth)[0]
    )
    grams_df, gram_count = materialize_with_count(counts_df)

    def build_deepest_trunk_level(table: pa.Table) -> pa.Table:
        build_levels = partial(
            _build_branch_levels,
            *reduce_by_key(table["key"].to_numpy(), table["count"].to_numpy(), np.add),
        )
        return pa.concat_tables(
            pa.table(build_levels(bit)[-1][0].parents()[0]._asdict())
            for bit in range(8)
        )

    schema = "keys long, zeros double, ones double, log_children double"
    partial_nodes_df = _partition_by_branch(grams_df, gram_count).applyInArrow(
        build_deepest_trunk_level, schema
    )
    nodes = (
        partial_nodes_df.groupBy("keys")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("keys")
    )
    level = Level(*(column.to_numpy() for column in nodes.columns))
    trunk = []
    for _ in range(depth - BRANCH_DEPTH):
        trunk.append((level.keys.astype(np.int32), *level.prediction()))
        level, _ = level.parents()
    return ContextTree(
        depth, grams_df, gram_count, docs_df.sparkSession.sparkContext.broadcast(trunk)
    )


def text_grams(texts: pa.ChunkedArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and the offsets of each text.

    Texts are normalized first: ASCII letters are lowercased, each word is followed by one space,
    and each text ends with `BOUNDARY`.
    """
    data, offsets = to_newline_terminated_bytes(pc.ascii_lower(texts))
    is_space = is_whitespace(data)
    keep_mask = ~(is_space & np.append(True, is_space[:-1]))
    normalized_offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    symbols = np.insert(
        np.where(is_space, np.uint8(ord(" ")), data)[keep_mask],
        normalized_offsets[1:],
        BOUNDARY,
    )
    gram_offsets = normalized_offsets + np.arange(len(normalized_offsets))

    padded = np.concatenate(
        [np.zeros(depth + 1, np.uint8), symbols, np.zeros(8, np.uint8)]
    )
    grams = np.ndarray(len(symbols), "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 256
    )
    grams |= symbols
    for context_len in range(depth):
        positions = gram_offsets[:-1] + context_len
        grams[positions[positions < gram_offsets[1:]]] |= (
            256 ** (depth - context_len + 1) - 256
        )
    return grams, gram_offsets


def _partition_by_branch(grams: DataFrame, gram_count: int) -> GroupedData:
    num_partitions = max(
        math.ceil(gram_count / GRAMS_PER_TASK),
        get_shuffle_partitions(grams.sparkSession),
    )
    partition_id = F.pmod(
        F.xxhash64(F.shiftright("key", 8 * (BRANCH_DEPTH + 1))), F.lit(num_partitions)
    )
    return (
        grams.withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task")
    )


def _build_branch_levels(
    grams: np.ndarray, counts: np.ndarray, bit: int
) -> list[tuple[Level, np.ndarray]]:
    """Build the branch levels for one bit, leaves first, each with every n-gram's node index."""
    keys, node_idx = np.unique(
        grams & -256 | (grams & 255 | 256) >> (8 - bit), return_inverse=True
    )
    ones = np.bincount(node_idx, counts * (grams >> (7 - bit) & 1))
    zeros = np.bincount(node_idx, counts) - ones
    levels = [(Level(keys, zeros, ones, _log_kt_estimate(zeros, ones)), node_idx)]
    for _ in range(BRANCH_DEPTH):
        level, parent_idx = levels[-1][0].parents()
        levels.append((level, parent_idx[levels[-1][1]]))
    return levels


def _bit_probabilities(
    grams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    query_idx: np.ndarray,
    trunk: list[tuple],
) -> np.ndarray:
    """Return the probability of the observed value of `bit` for the n-grams at `query_idx`."""
    prob_one = None
    for level, node_idx in _build_branch_levels(grams, counts, bit):
        kt_prob, weight = (values[node_idx[query_idx]] for values in level.prediction())
        prob_one = (
            kt_prob if prob_one is None else prob_one + weight * (kt_prob - prob_one)
        )
    keys = level.keys[node_idx[query_idx]]
    for trunk_keys, kt_prob, weight in trunk:
        keys = _parent_keys(keys).astype(np.int32)
        trunk_idx = np.searchsorted(trunk_keys, keys)
        matched = np.flatnonzero(np.append(trunk_keys, -1)[trunk_idx] == keys)
        prob_one[matched] += weight[trunk_idx[matched]] * (
            kt_prob[trunk_idx[matched]] - prob_one[matched]
        )
    return np.where(grams[query_idx] >> (7 - bit) & 1, prob_one, 1 - prob_one)


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 255


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for the given counts of zeros and ones."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of multiples of 0.5: by lookup if small, else by Stirling's series."""
    table_idx = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_OF_HALVES.take(table_idx, mode="clip")
    is_large = table_idx >= len(_LOG_GAMMA_OF_HALVES)
    x = values[is_large]
    result[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result
