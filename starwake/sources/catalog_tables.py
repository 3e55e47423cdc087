"""Tables in a Spark catalog, such as a metastore or a relational database attached over JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampType

from starwake.functions.instants import to_utc
from starwake.sources.schemas import BIGINT, TIMESTAMP_NTZ, Table


def read_catalog_table(spark: SparkSession, name: str, table: Table) -> DataFrame:
    """Read the catalog table `name` with the declared columns of `table`.

    Narrow integers are widened and timezone-aware timestamps are converted to UTC. Any other
    schema mismatch raises SchemaError, since a cast could be lossy.
    """
    df = spark.table(name)
    expected_types = {field.name: field.dataType for field in table.schema}

    def coerce_column(field: StructField) -> Column:
        column = F.col(field.name)
        expected_type = expected_types[field.name]
        if expected_type == BIGINT and isinstance(field.dataType, IntegralType):
            return column.cast(expected_type)
        if expected_type == TIMESTAMP_NTZ and field.dataType == TimestampType():
            return to_utc(column)
        return column

    df = df.withColumns(
        {f.name: coerce_column(f) for f in df.schema if f.name in expected_types}
    )
    table.check(df.schema)
    return df.select(*table.columns)
