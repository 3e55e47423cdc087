"""Spark configuration for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions to split tiny corpora into several blocks and shards."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
