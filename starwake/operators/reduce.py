"""Deduplicate rows to one per key.

These functions use aggregates, so Spark applies partial aggregation before the shuffle and even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately rather than as a struct so Spark can prune unused columns.
    agg_exprs = [
        agg_func(column, order_by).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)


def collect_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Compute one aggregate over all rows and return it as a Python value."""
    return df.agg(agg_expr).collect()[0][0]


def collect_distinct_values(df: DataFrame, time_col: Column | str) -> list[Any]:
    """Collect sorted distinct run timestamps or dates. Cardinality grows with time, not volume."""
    return sorted(row[0] for row in df.select(time_col).distinct().collect())
