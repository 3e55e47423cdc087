"""Corpus-wide statistics for every token of every document, without exploding to a row per token.

Documents are hash-partitioned into blocks of a few megabytes. Each block requests each of its
distinct keys once. Requests are sharded by key as packed arrays, each shard resolves them by
aggregating the blocks' values or reading a lookup table, and the responses are cogrouped with the
block's documents. A key that occurs in every document therefore costs one entry per block, and
block and shard sizes stay constant because their count scales with the corpus. The texts are
shuffled only once: Spark reuses that shuffle for both passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    count_unique,
    to_byte_buffer,
    reduce_by_key,
    run_start_mask,
    iter_slices,
)
from starwake.llm.batches import rebatch
from starwake.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 32
# If a stage has more blocks than this, each task processes several blocks sequentially.
MAX_TASKS = 100_000
# A task flushes its partial counts once they exceed this many keys.
KEYS_PER_TASK = 1 << 21

# Modulus and multiplier of the Lehmer generator, used to hash keys without overflow.
_PRIME, _MULTIPLIER = 2**31 - 1, 48271
_RESPONSE_SCHEMA = "block int, shard int, values binary"

KeyCounts = tuple[np.ndarray, np.ndarray]


class LookupRequests(NamedTuple):
    """Rows of (block, shard, keys, values) and the binary encoding of their arrays."""

    rows: DataFrame
    key_bytes: int
    value_type: str


class LookupResponses(NamedTuple):
    """Rows of (block, shard, values) with one value per requested key, in request order."""

    rows: DataFrame
    value_type: str


class BlockResponse:
    """The lookup results for one block."""

    def __init__(self, values: np.ndarray, num_shards: int):
        self._values, self._shards = values, num_shards

    def by_key(self, requested_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a key-to-value lookup function, given the sorted keys the block requested."""
        index = pd.Index(
            requested_keys[_partition_by_shard(requested_keys, self._shards)[0]]
        )
        return lambda keys: self._values[index.get_indexer(keys)]


class Blocks:
    """Rows hash-partitioned into blocks. `size` is the row size in bytes (default: text size).

    Duplicate rows share a block, unless the duplicates of any one row exceed the block size.
    """

    def __init__(self, rows: DataFrame, size: Column | None = None):
        row_bytes = (F.octet_length("text") if size is None else size) + ROW_BYTES
        row_hash = F.xxhash64(*rows.columns)
        group_sizes_df = rows.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("together"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
        )
        total_bytes, max_duplicate_bytes = (
            group_sizes_df.agg(F.sum("together"), F.max("repeats")).fillna(0).first()
        )
        if max_duplicate_bytes > BLOCK_BYTES:
            # Duplicates differ only by position. Sort first so positions are stable on task retry.
            rows = rows.sortWithinPartitions(row_hash)
            row_hash = F.xxhash64(F.monotonically_increasing_id())
        self.count = max(
            math.ceil(total_bytes / BLOCK_BYTES),
            get_shuffle_partitions(rows.sparkSession),
        )
        self._rows = rows.withColumn(
            "block", F.pmod(row_hash, F.lit(self.count)).cast("int")
        )

    def ask(
        self,
        aggregate_fn: Callable[[pa.Table], KeyCounts],
        key_bytes: int = 8,
        value_type: str = "uint32",
    ) -> LookupRequests:
        """Build lookup requests from each block's sorted distinct keys, with one value per key.

        Keys are 64-bit integers that use only their low `key_bytes` bytes.
        """
        num_shards = self.count

        def build_requests(block: pa.Table) -> pa.Table:
            keys, values = aggregate_fn(block)
            order, shard_ids = _partition_by_shard(keys, num_shards)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            offsets = np.append(starts, len(keys))
            low_bytes = keys[order].view(np.uint8).reshape(-1, 8)[:, :key_bytes]
            columns = {
                "block": pa.repeat(block["block"][0], len(starts)),
                "shard": shard_ids[starts].astype(np.int32),
                "keys": _pack_binary(low_bytes, offsets),
                "values": _pack_binary(values[order].astype(value_type), offsets),
            }
            return rebatch(pa.table(columns))

        schema = "block int, shard int, keys binary, values binary"
        requests_df = self._grouped(self._rows, "block").applyInArrow(
            build_requests, schema
        )
        return LookupRequests(requests_df, key_bytes, value_type)

    def combine(self, requests: LookupRequests, reducer: np.ufunc) -> LookupResponses:
        """Aggregate each requested key's values across all blocks using `reducer`.

        Results are clamped to the maximum of the value type.
        """
        _, key_bytes, value_type = requests

        def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
            keys, offsets = _unpack_keys(shard_requests, key_bytes)
            values = (
                to_byte_buffer(shard_requests["values"])[0]
                .view(value_type)
                .astype(np.int64)
            )
            unique_keys, totals = reduce_by_key(keys, values, reducer)
            totals = np.minimum(totals, np.iinfo(value_type).max).astype(value_type)
            return _build_responses(
                shard_requests, totals[pd.Index(unique_keys).get_indexer(keys)], offsets
            )

        responses_df = self._grouped(requests.rows, "shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )
        return LookupResponses(responses_df, value_type)

    def keys(self, requests: LookupRequests) -> DataFrame:
        """Return the distinct keys requested by any block, in the `key` column."""
        key_bytes = requests.key_bytes

        def deduplicate_keys(shard_requests: pa.Table) -> pa.Table:
            return pa.table(
                {"key": pd.unique(_unpack_keys(shard_requests, key_bytes)[0])}
            )

        return self._grouped(requests.rows, "shard").applyInArrow(
            deduplicate_keys, "key long"
        )

    def look_up(
        self, requests: LookupRequests, lookup_df: DataFrame, value_type: str
    ) -> LookupResponses:
        """Look up each requested key in the (key, value) rows of `lookup_df`, defaulting to 0."""
        key_bytes = requests.key_bytes

        def look_up_shard(shard_requests: pa.Table, shard_lookup: pa.Table) -> pa.Table:
            keys, offsets = _unpack_keys(shard_requests, key_bytes)
            indices = pd.Index(shard_lookup["key"].to_numpy()).get_indexer(keys)
            # Missing keys get index -1, which selects the appended zero.
            values = np.append(shard_lookup["value"].to_numpy(), 0).astype(value_type)
            return _build_responses(shard_requests, values[indices], offsets)

        shard_id = F.pmod("key", F.lit(_PRIME)) * _MULTIPLIER % _PRIME % self.count
        sharded_df = lookup_df.toDF("key", "value").withColumn(
            "shard", shard_id.cast("int")
        )
        cogrouped = self._grouped(requests.rows, "shard").cogroup(
            self._grouped(sharded_df, "shard")
        )
        return LookupResponses(
            cogrouped.applyInArrow(look_up_shard, _RESPONSE_SCHEMA), value_type
        )

    def revisit(
        self,
        responses: Sequence[LookupResponses],
        transform_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `transform_fn` with each block's rows and one `BlockResponse` per response set."""
        num_shards = self.count
        value_types = [response.value_type for response in responses]

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by("shard")
            lookup_ids = block_responses["topic"].to_numpy()
            packed = [
                block_responses["values"].filter(lookup_ids == i)
                for i in range(len(value_types))
            ]
            values = [
                to_byte_buffer(column)[0].view(dtype)
                for column, dtype in zip(packed, value_types)
            ]
            return rebatch(
                transform_fn(
                    block, *(BlockResponse(array, num_shards) for array in values)
                )
            )

        tagged_dfs = [
            response.rows.withColumn("topic", F.lit(i))
            for i, response in enumerate(responses)
        ]
        grouped_responses = self._grouped(reduce(DataFrame.union, tagged_dfs), "block")
        return (
            self._grouped(self._rows, "block")
            .cogroup(grouped_responses)
            .applyInArrow(process_block, schema)
        )

    def _grouped(self, rows: DataFrame, number: str) -> GroupedData:
        return rows.repartitionById(min(self.count, MAX_TASKS), number).groupBy(number)


def count_array_keys(arrays: Iterable[np.ndarray]) -> KeyCounts:
    """Return the sorted distinct keys across all arrays and their counts."""
    return _merge_counts([count_unique(array) for array in arrays])


def count_keys(
    rows: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count the keys that `extract_keys` produces across all texts, as (key, count) rows.

    Counts are pre-aggregated map-side, so a frequent key is shuffled about once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[KeyCounts] = []
        for batch in batches:
            for chunk in iter_slices(batch):
                pending.append(count_unique(extract_keys(chunk)))
                if sum(len(keys) for keys, _ in pending[1:]) > KEYS_PER_TASK // 2:
                    pending = [_merge_counts(pending)]
                if len(pending[0][0]) > KEYS_PER_TASK:
                    yield pa.record_batch(list(pending.pop(0)), ["key", "count"])
        yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])

    partial_counts_df = rows.mapInArrow(count_partition, "key long, count long")
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    empty = np.zeros(0, np.int64)
    keys, counts = map(np.concatenate, zip((empty, empty), *partial_counts))
    return reduce_by_key(keys, counts, np.add)


def _partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by shard, and the shard IDs in that order."""
    shard_ids = (keys % _PRIME * _MULTIPLIER % _PRIME % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    width = items.itemsize * math.prod(items.shape[1:])
    buffers = [
        None,
        pa.py_buffer((offsets * width).astype(np.int32)),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_keys(requests: pa.Table, key_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(requests["keys"])
    padded = np.zeros((len(data) // key_bytes, 8), np.uint8)
    padded[:, :key_bytes] = data.reshape(-1, key_bytes)
    return padded.view(np.int64).ravel(), offsets // key_bytes


def _build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    responses = requests.select(["block", "shard"]).append_column(
        "values", [_pack_binary(values, offsets)]
    )
    return rebatch(responses)
