"""Cluster similar sets from candidate buckets without an all-pairs join within each bucket.

The result is identical to comparing every pair in every bucket, but a pair is only compared
while its members are in different clusters:

1. Compare every member of a bucket with one pivot. This merges most near-duplicates in a group.
2. In each bucket that still has multiple clusters, sample pivots from outside the largest cluster,
   taking more in each iteration. Compare each pivot with all members of other clusters, then remove
   it from the bucket. Stop when no bucket has more than one cluster.

Pairs just below the threshold are the expensive case for any exact similarity join. Step 2 prunes
most of them inside the join using a bitmap of each set (Sandes et al., "Bitmap filter", 2020).
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.components import find_connected_components, relabel_nodes
from starwake.operators.sieve import KeyBloomFilter
from starwake.sources.scratch import materialize, materialize_with_count, release

# The number of pivots per bucket grows by this factor in each iteration.
PIVOT_GROWTH = 32
BITMAP_WORDS = 8

_POSTING_COLUMNS = ("oddness", "node", "size", "remaining", "previous")


class Clusters(NamedTuple):
    """`labels` (node, component) for linked nodes, and the `links` (a, b, jaccard) joining them."""

    labels: DataFrame
    links: DataFrame


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so comparisons avoid rounding errors."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def cluster(
    postings: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    prefilter: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> Clusters:
    """Cluster the sets that share a bucket and have a Jaccard similarity of at least `ratio`.

    `sets` has (node, size, tokens); tokens unique to one set may be omitted from the list.
    `postings` has (bucket, node, size) and three hint columns:

    - remaining: an upper bound on the overlap with any set for which this is the first shared bucket.
    - previous: the set's preceding bucket, if any.
    - oddness: the initial pivot ranking, where lower is better.

    `prefilter` receives the candidate pairs (a, b) and the sets, and may drop pairs before their
    tokens are compared.
    """
    edge_batches: list[tuple[DataFrame, int]] = []

    def union_edges() -> DataFrame:
        return reduce(DataFrame.union, (edges for edges, _ in edge_batches))

    def link_candidates(candidates: DataFrame, token_sets: DataFrame) -> DataFrame:
        endpoints = F.least("pivot.node", "node").alias("a"), F.greatest(
            "pivot.node", "node"
        ).alias("b")
        pairs = materialize(candidates.select(*endpoints).distinct())
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        candidate_sets = KeyBloomFilter(nodes, "node").passed(token_sets)
        filtered_pairs = prefilter(pairs, candidate_sets) if prefilter else pairs
        edge_batches.append(
            materialize_with_count(similar_pairs(filtered_pairs, candidate_sets, ratio))
        )
        release(pairs)
        return find_connected_components(
            union_edges(), sum(edge_count for _, edge_count in edge_batches)
        )

    pivots = materialize(_select_initial_pivots(postings))
    pending = materialize(postings.join(pivots, "bucket").filter("node != pivot.node"))
    labels = link_candidates(
        pending.filter(_can_reach_threshold(ratio, "remaining", "pivot.remaining")),
        sets,
    )
    release(pivots)

    non_pivots = pending
    for iteration in count(1):
        singletons = non_pivots.select(
            "bucket", *_POSTING_COLUMNS, F.col("node").alias("component")
        )
        labelled = materialize(relabel_nodes(singletons, labels, "component"))
        unresolved_buckets, unresolved_count = materialize_with_count(
            _find_multi_cluster_buckets(labelled)
        )
        release(pending)
        if not unresolved_count:
            break
        members = _with_pivots(labelled.join(unresolved_buckets, "bucket"), iteration)
        pending, unsampled_count = materialize_with_count(members, F.col("unchosen"))
        release(labels, labelled, unresolved_buckets)
        active_sets = materialize(KeyBloomFilter(pending, "node").passed(sets))
        labels = link_candidates(
            _generate_candidate_pairs(pending, active_sets, ratio), active_sets
        )
        release(active_sets)
        if not unsampled_count:
            break
        non_pivots = pending.filter("NOT chosen")
    release(pending, labelled, unresolved_buckets)
    return Clusters(labels, union_edges())


def join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` from both nodes onto each pair (a, b), as the structs left and right."""
    node_attributes = nodes.select("node", F.struct(*columns))
    with_left = pairs.select("a", "b").join(node_attributes.toDF("a", "left"), "a")
    return with_left.join(node_attributes.toDF("b", "right"), "b")


def similar_pairs(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return (a, b, jaccard) for pairs whose exact Jaccard similarity is at least `ratio`."""
    overlap = F.size(F.array_intersect("left.tokens", "right.tokens")).cast("long")
    pair_overlaps = join_pair_attributes(pairs, sets, "size", "tokens").select(
        "a",
        "b",
        (F.col("left.size") + F.col("right.size")).alias("sizes"),
        # Use explode to stop the optimizer from duplicating the intersection in the filter below.
        F.explode(F.array(overlap)).alias("overlap"),
    )
    intersection_size = F.col("overlap")
    union_size = F.col("sizes") - F.col("overlap")
    matches = pair_overlaps.filter(
        intersection_size * ratio.denominator >= union_size * ratio.numerator
    )
    return matches.select("a", "b", (intersection_size / union_size).alias("jaccard"))


def _can_reach_threshold(ratio: Fraction, *overlap_bounds: Column | str) -> Column:
    max_overlap = F.least(*overlap_bounds)
    min_union = F.col("size") + F.col("pivot.size") - max_overlap
    return max_overlap * ratio.denominator >= min_union * ratio.numerator


def _select_initial_pivots(postings: DataFrame) -> DataFrame:
    pivot = F.min(F.struct(*_POSTING_COLUMNS)).alias("pivot")
    return (
        postings.groupBy("bucket")
        .agg(pivot, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )


def _find_multi_cluster_buckets(labelled: DataFrame) -> DataFrame:
    """Return each multi-cluster bucket, its largest cluster and the count of members outside it."""
    cluster_sizes = labelled.groupBy("bucket", "component").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return buckets.filter("outsiders > 0")


def _with_pivots(members: DataFrame, iteration: int) -> DataFrame:
    """Sample pivots by node hash, so different buckets tend to yield the same pivots and pairs."""
    is_eligible = F.col("component") != F.col("largest")
    draw = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(2**40)) / 2**40
    is_sampled = draw * F.col("outsiders") < float(PIVOT_GROWTH**iteration)
    return members.withColumns(
        {"chosen": is_eligible & is_sampled, "unchosen": is_eligible & ~is_sampled}
    )


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the count of differing tokens."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    word_index = F.pmod(F.shiftright("token", 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, CAST(token & 63 AS INT))")
    words = [
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(BITMAP_WORDS)
    ]
    return tokens.groupBy("node").agg(
        F.count("*").alias("listed"), F.array(*words).alias("bitmap")
    )


def _generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair each member with same-bucket pivots from other clusters, if they could reach `ratio`."""
    members = members.join(_build_bitmaps(sets), "node")
    pivot_struct = F.struct(*_POSTING_COLUMNS, "component", "listed", "bitmap").alias(
        "pivot"
    )
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("pivot.bitmap")[i]))
        for i in range(BITMAP_WORDS)
    )
    max_overlap = F.shiftright(
        F.col("listed") + F.col("pivot.listed") - hamming_distance, 1
    )
    shares_previous_bucket = F.coalesce(
        F.col("previous") == F.col("pivot.previous"), F.lit(False)
    )
    return (
        members.join(members.filter("chosen").select("bucket", pivot_struct), "bucket")
        .filter("component != pivot.component AND (NOT chosen OR node < pivot.node)")
        .filter(
            ~shares_previous_bucket
            & _can_reach_threshold(ratio, "remaining", "pivot.remaining", max_overlap)
        )
    )
