"""Connected components of an edge list, for graphs of any size and topology.

While the graph is too large for one task, each node is contracted into the node with the minimum
hash in its neighbourhood. This removes a constant fraction of the nodes per iteration, even in a
path graph. The remaining graph has a known edge count and is solved in memory, which avoids a long
tail of small iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.sources.scratch import materialize, materialize_with_count, release

LINKS_PER_TASK = 500_000


def find_connected_components(
    edges_df: DataFrame, edge_count: int, seed: int = 0
) -> DataFrame:
    """Label each node with a representative node of its connected component.

    Takes at most `edge_count` materialized (a, b) edges and returns materialized (node, component)
    rows.
    """
    edges_df = edges_df.select("a", "b")
    if edge_count <= LINKS_PER_TASK:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _find_components_in_memory, "node long, component long"
            )
        )

    neighbour_labels_df = materialize(_label_by_min_neighbour(edges_df, seed))
    relabelled_df = relabel_nodes(
        relabel_nodes(edges_df, neighbour_labels_df, "a"), neighbour_labels_df, "b"
    ).filter("a != b")
    contracted_df, contracted_count = materialize_with_count(
        relabelled_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    contracted_labels_df = find_connected_components(
        contracted_df, contracted_count, seed + 1
    )
    labels_df = materialize(
        relabel_nodes(neighbour_labels_df, contracted_labels_df, "component")
    )
    release(neighbour_labels_df, contracted_df, contracted_labels_df)
    return labels_df


def relabel_nodes(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, if it has one.

    Both join sides come directly from a shuffle, so AQE can split partitions skewed by
    high-degree nodes.
    """
    joined_df = rows.join(labels.toDF(column, "new_label"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *rows.columns
    )


def _label_by_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_node("a") < hash_node("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _find_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find with path compression, linking larger roots to smaller ones."""
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *pairs]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch([nodes, nodes[parent]], ["node", "component"])
