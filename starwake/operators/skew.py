"""Joins on skewed keys, such as a promoted repository or a common name.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes aggregated inputs, and it never splits a window. Hot keys are therefore
salted explicitly. Salts are hash-based rather than random, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 200_000
# A hot key must exceed this fraction of the total load, which bounds the number of keys broadcast.
HOT_SHARE = 1 / 10_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add SALT_COLUMN to both DataFrames so that a join on (key, salt) splits up hot keys.

    The `rows` of a hot key are distributed across salts by hashing `salt_by`. The key's `lookup`
    rows, which should be few, are replicated for each salt.
    """
    key_loads = rows.groupBy(_hash_key(key)).agg(F.count("*").alias("load"))
    hot = _find_hot_keys(key_loads, _salts=_required_salt_count(rows.sparkSession))
    return (
        _marked(rows, hot, key).select(
            *rows.columns, _assign_salt("_salts", salt_by).alias(SALT_COLUMN)
        ),
        _marked(lookup, hot, key).select(
            *lookup.columns, _explode_salts("_salts").alias(SALT_COLUMN)
        ),
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted, null-safe inner or left join to a table with few rows per key."""
    rows, lookup = salt_hot_keys(rows, lookup, key, salt_by)
    lookup = lookup.select("*", _null_safe_key(key)).drop(key)
    return (
        rows.select("*", _null_safe_key(key))
        .join(lookup, ["_key", SALT_COLUMN], how)
        .drop("_key", SALT_COLUMN)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table of at most `max_lookup_rows` rows, with few per key and no null keys.

    Uses a broadcast join if the row count and total string size allow, and a salted join otherwise.
    """
    if (
        max_lookup_rows <= MAX_BROADCAST_ROWS
        and _count_text_bytes(lookup) <= MAX_BROADCAST_TEXT_BYTES
    ):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_by, how)


def grid_left_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a null-safe left join on a key that may be skewed on either or both sides.

    Each hot key is partitioned into a grid. A left record is replicated across one grid row and a
    right record across one grid column, so each pair joins in exactly one cell and no task holds
    an entire side.
    """
    left_count = F.col("lefts")
    right_count = F.col("rights")
    key_loads = (
        left.select(_hash_key(key), F.lit(True).alias("is_left"))
        .union(right.select(_hash_key(key), F.lit(False)))
        .groupBy("_key_hash")
        .agg(
            F.count_if("is_left").cast("double").alias("lefts"),
            F.greatest(F.count_if(~F.col("is_left")), F.lit(1)).alias("rights"),
        )
        .withColumn("load", left_count * right_count)
    )
    # Replication is lowest when each cell has the same number of rows from both sides.
    num_cells = _required_salt_count(left.sparkSession)
    height = F.least(F.ceil(F.sqrt(num_cells * left_count / right_count)), num_cells)
    hot = _find_hot_keys(key_loads, _height=height, _width=F.ceil(num_cells / height))

    join_keys = ["_key_hash", "_key", "_row", "_column"]
    right_columns = [column for column in right.columns if column != key]

    def assign_grid_cells(
        df: DataFrame, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        with_grid_size = _marked(df, hot, key)
        return with_grid_size.select(
            "*",
            _null_safe_key(key),
            grid_row.alias("_row"),
            grid_column.alias("_column"),
        )

    salted_right = assign_grid_cells(
        right, _explode_salts("_height"), _assign_salt("_width", right_id)
    )
    return (
        assign_grid_cells(
            left, _assign_salt("_height", left_id), _explode_salts("_width")
        )
        # An explicit count stops AQE from coalescing small partitions that produce large outputs.
        .repartition(get_shuffle_partitions(left.sparkSession), *join_keys)
        .join(
            salted_right.select(
                *join_keys, *right_columns, F.lit(True).alias("_matched")
            ),
            join_keys,
            "left",
        )
        # A key spanning several grid columns always has a match, so drop its unmatched replicas.
        .filter(F.col("_matched") | (F.coalesce("_width", F.lit(1)) == 1))
        .select(*left.columns, *right_columns)
    )


def _count_text_bytes(rows: DataFrame) -> int:
    byte_totals = [
        F.sum(F.octet_length(name)) for name, dtype in rows.dtypes if dtype == "string"
    ]
    return sum(filter(None, rows.agg(*byte_totals).first())) if byte_totals else 0


def _null_safe_key(key: str) -> Column:
    """Wrap the join key in an array so that nulls compare equal."""
    return F.array(key).alias("_key")


def _hash_key(key: str) -> Column:
    return F.xxhash64(key).alias("_key_hash")


def _required_salt_count(spark: SparkSession) -> Column:
    """Return the salt count for a key's load, capped at enough to fill all partitions evenly."""
    return F.least(
        F.ceil(F.col("load") / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(spark))
    )


def _find_hot_keys(key_loads: DataFrame, **columns: Column) -> DataFrame:
    """Return the hashes of keys whose load is too large for one task, with `columns` added."""
    threshold = key_loads.select(
        F.greatest(F.sum("load") * HOT_SHARE, F.lit(ROWS_PER_SALT))
    ).scalar()
    return (
        key_loads.filter(F.col("load") > threshold)
        .withColumns(columns)
        .select("_key_hash", *columns)
    )


def _marked(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    return df.select("*", _hash_key(key)).join(F.broadcast(hot), "_key_hash", "left")


def _assign_salt(salt_count_column: str, salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.coalesce(salt_count_column, F.lit(1)))


def _explode_salts(salt_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_column, F.lit(1)) - 1))
