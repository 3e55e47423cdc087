"""MinHash-based removal of long passages that already appear in an earlier document.

Each paragraph gets a banded MinHash signature. Colliding paragraphs are joined, verified by exact
Jaccard similarity and clustered, and each cluster is kept only in its earliest document.

Paragraph signatures miss duplicates that start mid-paragraph or span several short paragraphs. To
catch these, every sliding window of the minimum passage length also gets a single-value MinHash,
which identical windows always share. Colliding windows are then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    consecutive_run_offsets,
    flatten_lists,
    to_list_array,
    parent_indices,
    reduce_by_key,
    iter_slices,
)
from starwake.llm.batches import small_batches
from starwake.llm.blocks import Blocks, BlockResponse, KeyCounts, count_array_keys
from starwake.llm.components import relabel_nodes
from starwake.llm.cutting import cut_spans
from starwake.llm.linking import as_fraction, cluster
from starwake.llm.minhash import PassageRule, Signatures
from starwake.llm.prefixes import (
    prefix_postings,
    extract_prefixes,
    sort_tokens_by_frequency,
)
from starwake.llm.rows import (
    split_by_candidate_keys,
    left_join_results,
    doc_id,
    row_key,
    unique_column_name,
    text_or_empty,
    row_as_struct,
)
from starwake.sources.scratch import materialize, release, short_lived_shuffles

# Paragraphs in LSH buckets larger than this are matched on their rarest shingles instead. This
# loses no matches and avoids pairing up all paragraphs that merely quote the same sentence.
CROWDED_BUCKET = 64

_PASSAGE_SCHEMA = (
    "row_key binary, rank long, start long, end long, node long, digest long, "
    "tokens array<long>, bands array<long>, crowded boolean, windows array<long>"
)


def cut_duplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove from each text the passages that also appear in a document with a smaller id.

    Returns every row with its remaining text, n_removed (word count) and removed (the [start, end)
    word ranges in the original). Existing columns with these names are replaced; all others are
    preserved. Texts with nothing to remove, including null and short ones, are unchanged.
    Duplicates within a document, or between rows with the same id, are kept. Null ids are treated
    as a single id that sorts last. Long texts are not truncated, and empty input returns no rows.
    """
    joined, result_col = left_join_results(docs, _cut_texts(docs, rule))
    removed = F.coalesce(F.col(result_col)["removed"], F.array())
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    text = F.coalesce(F.col(result_col)["text"], "text")
    return joined.withColumns(
        {"text": text, "n_removed": n_removed, "removed": removed}
    ).drop(result_col)


def deduplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Apply `cut_duplicate_passages` and drop documents whose words were all removed.

    The input columns are preserved. If present, n_chars is recomputed for modified texts.
    """
    original_col = unique_column_name(docs, "whole")
    deduped = cut_duplicate_passages(
        docs.select("doc_id", "text", row_as_struct(docs).alias(original_col)), rule
    )
    doc = F.col(original_col).withField("text", F.col("text"))
    is_unchanged = F.col("n_removed") == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(is_unchanged, doc["n_chars"]).otherwise(length)
        )
    return (
        deduped.filter(is_unchanged | (F.col("text") != ""))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def find_duplicate_spans(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return (row_key, spans) per text with duplicates: possibly overlapping word ranges to remove.

    The result is materialized so adaptive execution can split a hot key when joining it to texts.
    """
    rank = F.coalesce(doc_id(), F.lit(2**63 - 1)).alias("rank")
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        candidates = materialize(
            _find_candidate_passages(
                docs.select(row_key(), rank, text_or_empty()), rule
            )
        )
        windows = materialize(
            _find_duplicate_windows(candidates.filter("digest IS NULL"), rule.min_words)
        )
        paragraphs = _find_duplicate_paragraphs(
            candidates.filter("digest IS NOT NULL"), rule
        )
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        spans_by_text = materialize(
            paragraphs.union(windows).groupBy("row_key").agg(spans)
        )
    release(candidates, windows, paragraphs)
    return spans_by_text


def _cut_texts(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (row_key, text, removed) for each text with duplicate passages.

    The result is materialized so texts reach Python in small batches regardless of where it is used.
    """
    spans = find_duplicate_spans(docs, rule)
    candidates, _ = split_by_candidate_keys(
        docs.select(doc_id(), text_or_empty()), spans
    )
    texts = candidates.select("row_key", "doc.text").dropDuplicates(["row_key"])
    deduped = texts.join(spans, "row_key").withColumn(
        "cut", cut_spans(F.col("text"), F.col("spans"))
    )
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        result = materialize(deduped.select("row_key", "cut.*"))
    release(spans)
    return result


def _find_candidate_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the paragraphs (non-null digest) and window runs (null digest) with hash collisions."""

    def count_signature_keys(block: pa.Table) -> KeyCounts:
        return count_array_keys(
            Signatures(chunk, rule).keys() for chunk in iter_slices(block)
        )

    def select_candidates(block: pa.Table, response: BlockResponse) -> pa.Table:
        signatures = [Signatures(chunk, rule) for chunk in iter_slices(block)]
        get_counts = response.by_key(
            count_array_keys(sig.keys() for sig in signatures)[0]
        )
        paragraphs = [
            sig.colliding_paragraphs(get_counts(sig.bands.ravel()), CROWDED_BUCKET)
            for sig in signatures
        ]
        windows = [sig.colliding_windows(get_counts(sig.least)) for sig in signatures]
        table = pa.concat_tables(paragraphs + windows, promote_options="default")
        first_node = block["block"][0].as_py() << 32
        return table.append_column("node", [first_node + np.arange(table.num_rows)])

    blocks = Blocks(docs)
    return blocks.revisit(
        [blocks.combine(blocks.ask(count_signature_keys), np.add)],
        select_candidates,
        _PASSAGE_SCHEMA,
    )


def _find_duplicate_windows(runs: DataFrame, min_words: int) -> DataFrame:
    """Return (row_key, start, end) for runs of windows also found in a lower-ranked document."""

    def min_rank_by_hash(block: pa.Table) -> KeyCounts:
        hashes, offsets = flatten_lists(block["windows"])
        return reduce_by_key(
            hashes, block["rank"].to_numpy()[parent_indices(offsets)], np.minimum
        )

    def build_spans(block: pa.Table, response: BlockResponse) -> pa.Table:
        hashes, offsets = flatten_lists(block["windows"])
        run_ids = parent_indices(offsets)
        min_rank = response.by_key(count_array_keys([hashes])[0])(hashes)
        duplicate_idx = np.flatnonzero(min_rank < block["rank"].to_numpy()[run_ids])
        # Add the run index so the last window of one run is not merged with the first of the next.
        span_offsets = consecutive_run_offsets(duplicate_idx + run_ids[duplicate_idx])
        first_idx = duplicate_idx[span_offsets[:-1]]
        start = (
            block["start"].to_numpy()[run_ids[first_idx]]
            + first_idx
            - offsets[run_ids[first_idx]]
        )
        end = start + np.diff(span_offsets) + min_words - 1
        return pa.table(
            {
                "row_key": block["row_key"].take(run_ids[first_idx]),
                "start": start,
                "end": end,
            }
        )

    blocks = Blocks(
        runs.select("row_key", "rank", "start", "windows"), 8 * F.size("windows")
    )
    min_ranks = blocks.combine(
        blocks.ask(min_rank_by_hash, value_type="int64"), np.minimum
    )
    return blocks.revisit(
        [min_ranks], build_spans, "row_key binary, start long, end long"
    )


def _find_duplicate_paragraphs(paragraphs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (row_key, start, end) for paragraphs whose cluster includes a lower-ranked document.

    Paragraphs with identical shingle sets are deduplicated before the similarity join.
    """
    threshold = as_fraction(rule.threshold)
    representatives = materialize(
        paragraphs.groupBy("digest").agg(F.min("node").alias("node"))
    )
    shingle_sets = materialize(
        paragraphs.join(representatives, "node", "left_semi").select(
            "node",
            F.size("tokens").cast("long").alias("size"),
            "tokens",
            "bands",
            "crowded",
        )
    )
    band_postings = shingle_sets.select(
        "*", F.posexplode("bands").alias("position", "bucket")
    ).select(
        "bucket",
        "node",
        "size",
        F.col("size").alias("remaining"),
        F.get("bands", F.col("position") - 1).alias("previous"),
        (-F.size("bands")).cast("float").alias("oddness"),
    )
    shingle_postings = prefix_postings(
        extract_prefixes(
            _sort_set_tokens_by_frequency(shingle_sets.filter("crowded"), rule),
            threshold,
        )
    )
    postings = materialize(band_postings.union(shingle_postings))
    labels, _ = cluster(postings, shingle_sets, threshold)

    components = relabel_nodes(
        representatives.withColumnRenamed("node", "component"), labels, "component"
    )
    locations = paragraphs.select("digest", "row_key", "rank", "start", "end")
    members = materialize(locations.join(components, "digest"))
    min_ranks = materialize(
        members.groupBy("component").agg(F.min("rank").alias("first_rank"))
    )
    duplicates = members.join(min_ranks, "component").filter("rank > first_rank")
    spans = materialize(duplicates.select("row_key", "start", "end"))
    release(representatives, shingle_sets, postings, labels, members, min_ranks)
    return spans


def _sort_set_tokens_by_frequency(
    shingle_sets: DataFrame, rule: PassageRule
) -> DataFrame:
    """Apply `sort_tokens_by_frequency` to each set, using frequencies across the given sets."""
    threshold = as_fraction(rule.threshold)

    def count_tokens(block: pa.Table) -> KeyCounts:
        return count_array_keys([flatten_lists(block["tokens"])[0]])

    def sort_tokens(block: pa.Table, response: BlockResponse) -> pa.Table:
        tokens, offsets = flatten_lists(block["tokens"])
        sorted_sets = sort_tokens_by_frequency(
            tokens, offsets, response.by_key(count_tokens(block)[0])(tokens), threshold
        )
        return block.select(["node", "size"]).append_column(
            "tokens", [to_list_array(*sorted_sets)]
        )

    blocks = Blocks(shingle_sets.select("node", "size", "tokens"), 8 * F.col("size"))
    frequencies = blocks.combine(blocks.ask(count_tokens), np.add)
    return blocks.revisit(
        [frequencies], sort_tokens, "node long, size long, tokens array<long>"
    )
