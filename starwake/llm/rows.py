"""Schema conventions and helpers shared by all corpus operators.

A corpus has doc_id and text columns, and may have others. Ids can be null or duplicated, so results
are joined back on `row_key`. Each row is therefore evaluated on its own text, and rows with the
same id and text get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.words import WORD_PATTERN
from starwake.operators.sieve import KeyBloomFilter
from starwake.sources.scratch import materialize

# Above this many keys, the Bloom filter's false positive rate is too high to justify the scan.
MAX_SIEVE_KEYS = 50_000_000


def doc_id() -> Column:
    """Return doc_id cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def word_count() -> Column:
    """Return the number of words in the text."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a non-null 128-bit hash of doc_id and text."""
    id_str = F.coalesce(doc_id().cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(id_str, F.lit(":"), text_or_empty()))).alias(
        "row_key"
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct, escaping special characters in their names."""
    return F.struct(
        *(F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates whose row_key may be in `keys`, and definite non-matches.

    `keys` must be materialized. Both outputs have the schema (row_key, doc), with all original
    columns in the doc struct. Only candidates need a join, so the other texts avoid a shuffle.
    """
    keyed_docs = docs.select(row_key(), row_as_struct(docs).alias("doc"))
    if keys.count() > MAX_SIEVE_KEYS:
        return keyed_docs, keyed_docs.limit(0)
    bloom_filter = KeyBloomFilter(keys, "row_key")
    return bloom_filter.passed(keyed_docs), bloom_filter.rest(keyed_docs)


def left_join_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join `results` to documents on row_key, as one struct column that is null if unmatched.

    `results` must be materialized and have one row per key. Return the joined DataFrame and the
    name of the struct column.
    """
    result_col = unique_column_name(docs, "found")
    result_struct = F.struct(*(name for name in results.columns if name != "row_key"))
    candidates, unmatched = split_by_candidate_keys(docs, results)
    joined = candidates.join(
        results.select("row_key", result_struct.alias(result_col)), "row_key", "left"
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True).select(
            "doc.*", result_col
        ),
        result_col,
    )


def exclude_by_row_key(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose row_key is not in `exclusions`."""
    keys = materialize(exclusions.select("row_key"))
    candidates, unmatched = split_by_candidate_keys(docs, keys)
    return (
        candidates.join(keys, "row_key", "left_anti").union(unmatched).select("doc.*")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
