"""Names and declared schemas of the tables that the jobs read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """A declared column is missing from a stored table or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table's name and required schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def check(self, actual_schema: StructType) -> None:
        """Raise SchemaError on missing columns or type mismatches. Extra columns are allowed."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()}"
            f" but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")


def declare_table(table_name: str, /, **columns: DataType) -> Table:
    """Declare a table with the given columns, in order."""
    return Table(
        table_name, StructType([StructField(*column) for column in columns.items()])
    )


# A change in any of these creates a new SCD2 version of a repository; a rename alone does not.
TRACKED_COLUMNS = ("stars", "description", "language", "topic")

REPOSITORY_COLUMNS = {
    "repo_id": BIGINT,
    "name": TEXT,
    "description": TEXT,
    "language": TEXT,
    "stars": BIGINT,
    "topic": TEXT,
}

RAW = declare_table(
    "raw_repos",
    run_ts=TIMESTAMP_NTZ,
    seq=BIGINT,
    search_query=TEXT,
    topic=TEXT,
    payload=TEXT,
    landed_at=TIMESTAMP_NTZ,
)
QUARANTINE = declare_table(
    "quarantine",
    run_ts=TIMESTAMP_NTZ,
    seq=BIGINT,
    search_query=TEXT,
    payload=TEXT,
    reason=TEXT,
)
STAGING = declare_table(
    "staging_cleaned", **REPOSITORY_COLUMNS, fingerprint=TEXT, loaded_at=TIMESTAMP_NTZ
)
HISTORY = declare_table(
    "repo_history",
    **REPOSITORY_COLUMNS,
    fingerprint=TEXT,
    start_date=TIMESTAMP_NTZ,
    end_date=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)
SNAPSHOT = declare_table(
    "repo_history_snapshot",
    **REPOSITORY_COLUMNS,
    fingerprint=TEXT,
    loaded_at=TIMESTAMP_NTZ,
    dbt_valid_from=TIMESTAMP_NTZ,
    dbt_valid_to=TIMESTAMP_NTZ,
)
FINISHED_RUNS = declare_table(
    "finished_runs", run_ts=TIMESTAMP_NTZ, repos=BIGINT, rejected_hits=BIGINT
)
LOOKUPS = declare_table(
    "history_lookups", lookup_id=BIGINT, repo_id=BIGINT, as_of=TIMESTAMP_NTZ
)
REVIEWS = declare_table(
    "topic_reviews",
    review_id=BIGINT,
    repo_id=BIGINT,
    label=TEXT,
    reviewed_at=TIMESTAMP_NTZ,
)
KEYWORD_RULES = declare_table(
    "keyword_rules",
    flag=TEXT,
    category=TEXT,
    weight=IntegerType(),
    terms=ArrayType(TEXT),
)

INPUT_TABLES = (RAW, STAGING, HISTORY, SNAPSHOT, LOOKUPS, REVIEWS, KEYWORD_RULES)
