"""Ingestion run metrics computed from the raw layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import instant
from starwake.functions.numbers import percent, total
from starwake.operators.hits import (
    decode_payloads,
    deduplicate_hits,
    is_valid,
    extract_observations,
    valid_hits,
)
from starwake.operators.ranking import with_global_row_number
from starwake.operators.reduce import collect_scalar
from starwake.sources.schemas import TRACKED_COLUMNS


def find_latest_valid_run(raw_df: DataFrame) -> datetime | None:
    """Return the latest run timestamp with a valid hit. Usually parses only a few payloads."""
    latest_run_ts = collect_scalar(raw_df, F.max("run_ts"))
    if (
        latest_run_ts
        and valid_hits(
            raw_df.filter(F.col("run_ts") == instant(latest_run_ts))
        ).isEmpty()
    ):
        return collect_scalar(valid_hits(raw_df), F.max("run_ts"))
    return latest_run_ts


def summarize_landings(raw_df: DataFrame) -> DataFrame:
    """Summarize the data volume and landing times of each run."""
    return raw_df.groupBy("run_ts").agg(
        F.count("*").alias("hits"),
        F.count_distinct("search_query").alias("searches"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        total(F.octet_length("payload")).alias("payload_bytes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def summarize_changes(observations_df: DataFrame) -> DataFrame:
    """Count each run's new, changed, unchanged, renamed and missing repositories."""
    repo_window = Window.partitionBy("repo_id").orderBy("run_ts")
    state = F.struct(*TRACKED_COLUMNS)
    compared_df = observations_df.select(
        "run_ts",
        F.lag("run_ts").over(repo_window).alias("seen_before"),
        state.eqNullSafe(F.lag(state).over(repo_window)).alias("same_state"),
        F.col("name").eqNullSafe(F.lag("name").over(repo_window)).alias("same_name"),
    )
    runs_df = (
        compared_df.groupBy("run_ts", "seen_before")
        .agg(
            F.count("*").alias("repos"),
            F.count_if("same_state").alias("unchanged"),
            F.count_if(F.col("same_state") & ~F.col("same_name")).alias("renamed_only"),
        )
        .groupBy("run_ts")
        .agg(
            F.sum("repos").alias("observed"),
            total(F.when(F.col("seen_before").isNull(), F.col("repos"))).alias(
                "new_repos"
            ),
            F.sum("unchanged").alias("unchanged"),
            F.sum("renamed_only").alias("renamed_only"),
            F.max("seen_before").alias("nearest_run"),
            F.max_by("repos", "seen_before").alias("from_nearest_run"),
        )
    )
    # A repository is missing if it was in the previous run but not this one. An unpartitioned
    # window is safe here because there is only one row per run.
    run_window = Window.orderBy("run_ts")
    retained_count = F.when(
        F.col("nearest_run") == F.lag("run_ts").over(run_window),
        F.col("from_nearest_run"),
    ).otherwise(0)
    return runs_df.select(
        "run_ts",
        "observed",
        "new_repos",
        (F.col("observed") - F.col("new_repos") - F.col("unchanged")).alias("changed"),
        "unchanged",
        "renamed_only",
        (F.lag("observed", default=0).over(run_window) - retained_count).alias(
            "missing"
        ),
    )


def profile_payload_fields(raw_df: DataFrame) -> DataFrame:
    """Count occurrences and nulls of each top-level field in each run's valid payloads."""
    fields = F.explode(F.array(F.from_json("payload", "MAP<STRING, STRING>")))
    null_fields = F.map_filter("fields", lambda _, value: value.isNull())
    schemas_df = (
        decode_payloads(raw_df)
        .filter(is_valid())
        .select("run_ts", "seq", fields.alias("fields"))
        .withColumns(
            {"names": F.map_keys("fields"), "null_names": F.map_keys(null_fields)}
        )
    )
    # Payloads have few distinct schemas, so aggregate by schema before exploding into fields.
    is_null = F.array_contains("null_names", F.col("field_name"))
    field_counts_df = (
        deduplicate_hits(schemas_df, "names", "null_names")
        .groupBy("run_ts", "names", "null_names")
        .agg(F.count("*").alias("payloads"))
        .withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy("run_ts", "field_name")
        .agg(
            F.sum("payloads").alias("present"),
            total(F.when(is_null, F.col("payloads"))).alias("null_values"),
        )
    )
    # Every valid payload has an id, so the run's highest field count is its payload count.
    payload_count = F.max("present").over(Window.partitionBy("run_ts"))
    return field_counts_df.withColumn(
        "present_pct", percent(F.col("present"), payload_count)
    )


def rank_owners_by_gain(raw_df: DataFrame) -> DataFrame:
    """Rank owners by their repositories' star gain between first and last observation."""
    hits_df = (
        decode_payloads(raw_df, owner="STRUCT<id BIGINT>")
        .filter(is_valid())
        .select(
            "run_ts", "seq", "repo_id", "stars", F.col("owner.id").alias("owner_id")
        )
    )
    repos_df = (
        extract_observations(hits_df)
        .filter(F.col("stars").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.max_by("owner_id", "run_ts").alias("owner_id"),
            F.max_by("stars", "run_ts").alias("latest_stars"),
            (F.max_by("stars", "run_ts") - F.min_by("stars", "run_ts")).alias("gain"),
        )
    )
    owners_df = (
        repos_df.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("repos"),
            F.sum("latest_stars").alias("total_stars"),
            F.sum("gain").alias("star_gain"),
            F.max_by("repo_id", F.struct("gain", F.bitwise_not("repo_id"))).alias(
                "top_repo_id"
            ),
        )
    )
    return with_global_row_number(owners_df, [F.desc("star_gain"), "owner_id"])
