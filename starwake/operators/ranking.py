"""Distributed ranking that avoids moving the whole table to a single partition.

A window without partition columns runs in a single task. Instead, rows are range-partitioned,
each partition is aggregated independently, and only one total per partition is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.operators.skew import get_shuffle_partitions
from starwake.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered in the `place` column.

    For a small `k`, Spark applies the limit in every task before the shuffle. For a larger `k`, it
    is first applied to hash buckets of each group. Either way, large groups stay distributed.
    """

    def keep_top_k(candidates_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("place", row_number).filter(F.col("place") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = keep_top_k(df, *group_cols, bucket)
    return keep_top_k(df, *group_cols)


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based global row number as `place`. `order_by` must not produce ties."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned_df = _materialize_range_partitions(
        df.orderBy(*order_by).withColumn("_position", row_index)
    )
    [partition_sizes] = _collect_partition_totals(partitioned_df, [F.lit(1)])
    row_number = _partition_offset(partition_sizes) + F.col("_position") + 1
    return partitioned_df.select(*df.columns, row_number.alias("place"))


def with_prefix_sums(
    df: DataFrame, order_by: Order, weights: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry of `weights`, ordered by `order_by`.

    This ranks pre-aggregated rows without exploding them. `order_by` must not produce ties, and
    weights must not be null.
    """
    partitioned_df = _materialize_range_partitions(df.repartitionByRange(*order_by))
    totals = _collect_partition_totals(partitioned_df, list(weights.values()))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = [
        (
            _partition_offset(partition_totals)
            + F.sum(weight).over(running_window)
            - weight
        ).alias(name)
        for (name, weight), partition_totals in zip(weights.items(), totals)
    ]
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    return partitioned_df.repartitionById(len(totals[0]), "_range").select(
        *df.columns, *prefix_sums
    )


def _materialize_range_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Materialize rows with their partition ID, as sampled range bounds can change on recompute."""
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))


def _collect_partition_totals(
    partitioned_df: DataFrame, weights: Sequence[Column]
) -> list[list[int]]:
    """Return each weight's per-partition sums, indexed by range partition ID."""
    sums = dict(
        partitioned_df.groupBy("_range").agg(F.array(*map(F.sum, weights))).collect()
    )
    partition_ids = range(max(sums, default=0) + 1)
    return [
        [sums[p][i] if p in sums else 0 for p in partition_ids]
        for i in range(len(weights))
    ]


def _partition_offset(totals: Sequence[int]) -> Column:
    offsets = ", ".join(f"{offset}L" for offset in accumulate(totals, initial=0))
    return F.expr(f"array({offsets})[_range]")
