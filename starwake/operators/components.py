"""Connected components by randomised contraction.

Each iteration merges every vertex into the neighbour with the lowest hash and rebuilds the graph
on the merged vertices. On average this removes a constant fraction of the vertices regardless of
topology, so even a long chain takes O(log n) iterations, each on a smaller graph. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize_with_count, release


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Label each vertex of the undirected edges (a, b) with its component's representative vertex.

    Return a (vertex, component) DataFrame and its row count. Self-loops are ignored, so vertices
    with no other edges are omitted.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    mappings: list[tuple[DataFrame, int]] = []
    while edge_count:
        mapping, vertex_count = materialize_with_count(
            _merge_into_neighbours(edges, seed=len(mappings))
        )
        mappings.append((mapping, vertex_count))
        contracted, edge_count = materialize_with_count(
            _contract_edges(edges, mapping, vertex_count)
        )
        release(edges)
        edges = contracted

    if not mappings:
        return edges.toDF("vertex", "component"), 0
    labels, label_count = mappings.pop()
    for mapping, vertex_count in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        resolved = lookup_join(
            mapping, final_labels, "component", "vertex", label_count, "left"
        )
        labels = resolved.select(
            "vertex", F.coalesce("final", "component").alias("component")
        )
        label_count = vertex_count
    return labels, label_count


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(vertex_col: str) -> Column:
        # Rank by id in the first iteration to collapse a star centred on its lowest id in one step.
        return F.xxhash64(F.lit(seed), vertex_col) if seed else F.col(vertex_col)

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"),
        F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, vertex_count: int
) -> DataFrame:
    edges = lookup_join(edges, mapping.toDF("a", "new_a"), "a", "b", vertex_count)
    edges = lookup_join(edges, mapping.toDF("b", "new_b"), "b", "a", vertex_count)
    return _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))
