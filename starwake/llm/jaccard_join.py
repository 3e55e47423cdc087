"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets that meet the threshold share a prefix token under any global token ordering. Candidate
pairs are generated from the document-frequency ordering, with length and positional filters. They
must also share a prefix token under additional independent orderings before their full sets are
compared. See Rong et al., "Efficient and scalable processing of string similarity join", 2013.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix,
    parent_indices,
    concat_ranges,
    iter_slices,
    segment_sums,
)
from starwake.llm.batches import small_batches
from starwake.llm.blocks import Blocks, BlockResponse, KeyCounts, count_array_keys
from starwake.llm.components import relabel_nodes
from starwake.llm.linking import as_fraction, cluster, join_pair_attributes
from starwake.llm.prefixes import (
    min_required_overlap,
    prefix_postings,
    extract_prefixes,
    sort_tokens_by_frequency,
)
from starwake.llm.rows import split_by_candidate_keys, doc_id, row_key, text_or_empty
from starwake.llm.words import TokenizedTexts
from starwake.sources.scratch import materialize, release, short_lived_shuffles

_RANK_MASK = 2**31 - 1
_PROFILE_SCHEMA = (
    "row_key binary, doc_id long, node long, size long, digest long, "
    "tokens array<long>, prefixes array<array<int>>"
)


class NearDuplicates(NamedTuple):
    """The result of `jaccard_join`.

    `members` has (row_key, doc_id, n_shingles, component_id, keep) for every input row.
    `links` has (doc_id, other_id, jaccard): verified edges that connect each component. Each
    distinct shingle set is represented by its smallest doc_id.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, orders: int = 3
) -> NearDuplicates:
    """Cluster documents into connected components of pairs with similarity at least `threshold`.

    Each document is represented by its set of `width`-word shingles, or by a single shingle if it
    has fewer words. component_id is the smallest doc_id in the component, and keep marks its
    representative text. Candidate pairs are filtered using `orders` global token orderings.

    Texts that are null or have no words match nothing, and long texts are not truncated. Rows with
    a duplicate id are separate documents. component_id is null only if every id in the component
    is null, and ties for keep are broken by row_key. Other columns are ignored, and empty input
    produces empty output.
    """
    min_similarity = as_fraction(threshold)
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        profiles = materialize(_build_profiles(docs, width, min_similarity, orders))
        candidates = profiles.filter(F.col("digest").isNotNull())
        distinct_sets = materialize(
            candidates.groupBy("size", "digest").agg(
                F.min("node").alias("first"), F.min("doc_id").alias("first_id")
            )
        )
        distinct_nodes = distinct_sets.select(F.col("first").alias("node"))
        prefixes = materialize(
            extract_prefixes(candidates, min_similarity).join(distinct_nodes, "node")
        )
        labels, edges = cluster(
            prefix_postings(prefixes),
            candidates,
            min_similarity,
            _filter_by_prefix_overlap,
        )
        members = materialize(_assign_components(profiles, distinct_sets, labels))
    release(profiles, prefixes, labels)
    doc_edges = join_pair_attributes(
        edges, distinct_sets.withColumnRenamed("first", "node"), "first_id"
    )
    doc_edges = doc_edges.join(edges, ["a", "b"]).select(
        "left.first_id", "right.first_id", "jaccard"
    )
    return NearDuplicates(members, doc_edges.toDF("doc_id", "other_id", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one document per `jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated. Texts with no words are never near-duplicates.
    """
    key_counts = (
        jaccard_join(docs, width, threshold).members.groupBy("row_key", "keep").count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT keep OR count > 1"))
    candidates, unaffected = split_by_candidate_keys(docs, duplicate_keys)
    key_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("doc").cast("string"))
    )
    deduplicated = candidates.withColumn(
        "place", F.row_number().over(key_window)
    ).filter("place = 1")
    representatives = deduplicated.drop("place").join(
        duplicate_keys.filter("NOT keep"), "row_key", "left_anti"
    )
    return representatives.union(unaffected).select("doc.*")


def _build_profiles(
    docs: DataFrame, width: int, min_similarity: Fraction, orders: int
) -> DataFrame:
    """Return one row per document with a unique node id and the `_build_set_profiles` columns."""
    blocks = Blocks(docs.select(row_key(), doc_id(), text_or_empty()))
    # Frequencies only rank tokens and identify unique ones, so collisions cost time but never
    # lose a match. Truncating hashes to this many bytes limits the collision rate to about 0.1%.
    key_bytes = min(8, 4 + (blocks.count.bit_length() + 7) // 8)
    frequency_requests = blocks.ask(
        partial(_count_shingles, width=width, key_bytes=key_bytes), key_bytes
    )

    def profile_block(block: pa.Table, response: BlockResponse) -> pa.Table:
        chunks = [(chunk, *_shingle_sets(chunk, width)) for chunk in iter_slices(block)]
        lookup_frequencies = response.by_key(
            count_array_keys(
                _truncate_hashes(tokens, key_bytes) for _, tokens, _ in chunks
            )[0]
        )
        table = pa.concat_tables(
            _build_set_profiles(
                chunk,
                tokens,
                offsets,
                lookup_frequencies(_truncate_hashes(tokens, key_bytes)),
                min_similarity,
                orders,
            )
            for chunk, tokens, offsets in chunks
        )
        first_node_id = block["block"][0].as_py() << 32
        return table.append_column("node", [first_node_id + np.arange(table.num_rows)])

    return blocks.revisit(
        [blocks.combine(frequency_requests, np.add)], profile_block, _PROFILE_SCHEMA
    )


def _shingle_sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(rows["text"])
    return words.shingle_sets(words.bounds[:-1], np.diff(words.bounds), width)


def _truncate_hashes(tokens: np.ndarray, key_bytes: int) -> np.ndarray:
    return tokens & (256**key_bytes - 1) if key_bytes < 8 else tokens


def _count_shingles(block: pa.Table, width: int, key_bytes: int) -> KeyCounts:
    return count_array_keys(
        _truncate_hashes(_shingle_sets(chunk, width)[0], key_bytes)
        for chunk in iter_slices(block)
    )


def _build_set_profiles(
    rows: pa.Table,
    tokens: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    min_similarity: Fraction,
    orders: int,
) -> pa.Table:
    """Compute each set's size and, if it can have a match, its digest, tokens and extra prefixes.

    The additional orderings also rank the tokens omitted from the token list first, then sort the
    rest by 31 bits of a new hash.
    """
    sizes = np.diff(offsets)
    digests = segment_sums(tokens, offsets)
    tokens, offsets = sort_tokens_by_frequency(
        tokens, offsets, frequencies, min_similarity
    )
    retained_counts = np.diff(offsets)
    prefix_lengths = np.where(
        retained_counts > 0,
        retained_counts - min_required_overlap(sizes, min_similarity) + 1,
        0,
    )
    prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
    row_indices = parent_indices(offsets)

    prefixes = np.zeros((orders - 1, len(prefix_indices)), np.int32)
    for seed, prefix in enumerate(prefixes):
        prefix[:] = (
            np.sort(row_indices << 31 | mix(tokens + seed) & _RANK_MASK)[prefix_indices]
            & _RANK_MASK
        )
    prefixes_by_order = to_list_array(
        prefixes.ravel(), lengths_to_offsets(np.tile(prefix_lengths, orders - 1))
    )
    prefixes_by_row = prefixes_by_order.take(
        np.arange(len(prefixes_by_order)).reshape(orders - 1, len(sizes)).T.ravel()
    )
    return pa.table(
        {
            "row_key": rows["row_key"],
            "doc_id": rows["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, mask=retained_counts == 0),
            "tokens": to_list_array(tokens, offsets),
            "prefixes": to_list_array(
                prefixes_by_row, np.arange(len(sizes) + 1) * (orders - 1)
            ),
        }
    )


def _filter_by_prefix_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose prefixes overlap under every additional ordering."""
    overlaps = F.zip_with("left.prefixes", "right.prefixes", F.arrays_overlap)
    return join_pair_attributes(pairs, sets, "prefixes").filter(
        F.forall(overlaps, lambda has_overlap: has_overlap)
    )


def _assign_components(
    profiles: DataFrame, distinct_sets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Assign each document to its set's component, identified by the representative's doc_id."""
    rows = profiles.select("row_key", "doc_id", "size", "digest")
    set_components = relabel_nodes(
        distinct_sets.withColumnRenamed("first", "component"), labels, "component"
    )
    members = materialize(rows.join(set_components, ["size", "digest"]))
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    representatives = materialize(
        members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    singletons = rows.filter(F.col("digest").isNull()).withColumn("leader", sort_key)
    return (
        members.join(representatives, "component")
        .select(*singletons.columns)
        .union(singletons)
        .select(
            "row_key",
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            (F.col("leader.row_key") == F.col("row_key")).alias("keep"),
        )
    )
