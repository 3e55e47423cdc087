"""Fold assignment and label preparation for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.rows import doc_id


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32 of the id string modulo `num_folds` is `fold`. Null ids never match."""
    return F.coalesce(
        F.crc32(doc_id().cast("string")) % num_folds == fold, F.lit(False)
    )


def verdicts(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per id with a 0 or 1 in `label_col`. Conflicts resolve to 1."""
    cast_labels = labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
    valid_labels = cast_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
