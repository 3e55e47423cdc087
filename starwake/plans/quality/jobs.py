"""Data quality jobs that write their findings to a report table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import quality
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING
from starwake.sources.warehouse import Warehouse

# Tables to validate, each paired with its row timestamp column.
_CHECKED_TABLES = (
    (STAGING, "loaded_at"),
    (HISTORY, "start_date"),
    (SNAPSHOT, "dbt_valid_from"),
)


def validate_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the staged and stored rows with a missing or invalid value or a fingerprint mismatch.

    Raises SchemaError if a column is missing or has the wrong type.
    """
    warehouse = Warehouse(spark, target, source)
    violations = [
        quality.find_invalid_values(
            warehouse.input(table), table.name, timestamp_column
        )
        for table, timestamp_column in _CHECKED_TABLES
    ]
    return warehouse.replace(
        "source_problems", reduce(DataFrame.unionByName, violations)
    )


def history_integrity_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the versions with gaps, overlaps, empty intervals, wrong flags or unchanged values."""
    warehouse = Warehouse(spark, target, source)
    return warehouse.replace(
        "history_faults", quality.find_scd2_violations(warehouse.input(HISTORY))
    )
