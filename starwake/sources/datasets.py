"""Plain Parquet datasets. Table `t` is stored in the file or directory `<location>/t.parquet`."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.sources import files
from starwake.sources.schemas import Table

# Up to this many files are validated sequentially, which is faster than starting Python workers.
FEW_FILES = 16


def dataset_path(location: str, table: Table) -> str:
    """Return the path of `table` under `location`."""
    return f"{location}/{table.name}.parquet"


def read_dataset(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a dataset with its declared schema."""
    rows = spark.read.schema(table.schema).parquet(dataset_path(location, table))
    return rows.select(*table.columns)


def read_validated_dataset(
    spark: SparkSession, location: str, table: Table
) -> DataFrame:
    """Read a dataset, raising SchemaError if any file has a missing column or a type mismatch.

    A declared schema alone would read a missing column as nulls, which a merge would then store
    as a change to every repository.
    """
    rows = read_dataset(spark, location, table)
    for path in _pick_file_per_schema(spark, rows.inputFiles()):
        # Partition columns are encoded in directory names rather than in the files.
        relative_path = path.rpartition(f"/{table.name}.parquet")[2]
        partition_fields = [
            field for field in table.schema if f"/{field.name}=" in relative_path
        ]
        table.check(
            StructType(
                [*partition_fields, *spark.read.parquet(_escape_glob_path(path)).schema]
            )
        )
    return rows


def _pick_file_per_schema(spark: SparkSession, paths: list[str]) -> list[str]:
    """Pick one file per distinct schema by reading Parquet footers on the executors.

    Lists of up to FEW_FILES paths are returned unchanged.
    """
    if len(paths) <= FEW_FILES:
        return paths

    @F.arrow_udf("string")
    def read_schema_keys(batch: pa.Array) -> pa.Array:
        schema_keys = []
        for path in batch.to_pylist():
            try:
                filesystem, fs_path = FileSystem.from_uri(path)
                footer = pq.read_metadata(fs_path, filesystem=filesystem)
                schema_keys.append(" ".join(map(repr, footer.schema)))
            except (OSError, pa.ArrowException):
                # Spark may have access to storage that PyArrow does not, so key the file by its
                # path to validate it individually.
                schema_keys.append(path)
        return pa.array(schema_keys, pa.string())

    paths_df = create_small_df(spark, [(path,) for path in paths], "path STRING")
    return [
        path
        for _, path in paths_df.groupBy(read_schema_keys("path"))
        .agg(F.min("path"))
        .collect()
    ]


def _escape_glob_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark readers expect unencoded globs."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def stream_dataset(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a streaming file source."""
    path = dataset_path(location, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{location}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path).select(*table.columns)


def repartition_small_scan(df: DataFrame, nonempty_fraction: float = 1.0) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    This helps before expensive per-row work such as parsing; large tables are never shuffled.
    `nonempty_fraction` is the estimated fraction of splits that still have rows after filtering.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    nonempty_splits = df.rdd.getNumPartitions() * nonempty_fraction
    return df.repartition(cores) if nonempty_splits <= cores / 2 else df


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the schema of `table` that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    ]
    return spark.range(1).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model weights.

    Converting via Arrow embeds the rows in the plan, so reading them starts no Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
