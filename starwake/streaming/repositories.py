"""Streaming jobs that track each repository's latest state, surge alert and presence sessions."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwake.functions.instants import epoch_micros, to_micros
from starwake.operators import hits
from starwake.operators.classify import with_label
from starwake.operators.reduce import get_first_per_key
from starwake.operators.scd2 import HISTORY_LAYOUT, get_current_versions
from starwake.operators.sieve import KeyBloomFilter
from starwake.operators.skew import salted_join
from starwake.plans.stored import read_versions
from starwake.sources.schemas import (
    BIGINT,
    HISTORY,
    TIMESTAMP_NTZ,
    REPOSITORY_COLUMNS,
    TEXT,
    declare_table,
)
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse
from starwake.streaming.runner import (
    HitStream,
    list_daily_partitions,
    list_partitions_from,
    write_by_day,
)
from starwake.streaming.state import LiveRows

LATEST_STATE = declare_table(
    "latest_state",
    **REPOSITORY_COLUMNS,
    topic_reclassified=TEXT,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    seq=BIGINT,
)
SURGE_ALERTS = declare_table(
    "surge_alerts",
    repo_id=BIGINT,
    run_ts=TIMESTAMP_NTZ,
    name=TEXT,
    base_stars=BIGINT,
    stars=BIGINT,
    star_gain=BIGINT,
    seq=BIGINT,
)
PRESENCE_SESSIONS = declare_table(
    "presence_spells",
    repo_id=BIGINT,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    runs=BIGINT,
)
PRESENCE_OBSERVATIONS = declare_table(
    "presence_sightings", repo_id=BIGINT, run_ts=TIMESTAMP_NTZ
)


def stream_latest_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest attributes and label of every observed repository, including renames."""
    stream = HitStream("stream_latest_state", LATEST_STATE, _process_latest_state_batch)
    return stream.run(spark, source, target, files_per_batch).drop("seq")


def _process_latest_state_batch(warehouse: Warehouse, raw: DataFrame) -> None:
    valid_df = hits.valid_hits(raw).withColumn("first_seen", F.col("run_ts"))
    # Aggregate first so that labelling runs once per repository instead of once per hit.
    batch_df = materialize(with_label(_get_latest_with_first_seen(valid_df)))
    state = LiveRows(warehouse, LATEST_STATE, KeyBloomFilter(batch_df, "repo_id"))
    existing_df = state.touched.withColumnRenamed("last_seen", "run_ts")
    latest_df = _get_latest_with_first_seen(
        existing_df.unionByName(batch_df.select(*existing_df.columns))
    )
    warehouse.commit(state.write(latest_df.withColumnRenamed("run_ts", "last_seen")))


def _get_latest_with_first_seen(df: DataFrame) -> DataFrame:
    latest_exprs = [
        F.max_by(column, hits.recency_sort_key()).alias(column)
        for column in df.columns
        if column not in ("repo_id", "first_seen")
    ]
    return df.groupBy("repo_id").agg(
        *latest_exprs, F.min("first_seen").alias("first_seen")
    )


def stream_surge_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_gain: int = 10,
    min_growth_pct: int = 10,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert per repository: its earliest hit that meets both star growth thresholds.

    Growth is measured against the repository's current version in the history.
    """
    current_df = get_current_versions(
        read_versions(spark, source, HISTORY).live, HISTORY_LAYOUT
    )
    baseline_df = materialize(
        current_df.select("repo_id", "start_date", F.col("stars").alias("base_stars"))
    )
    settings = {"min_gain": min_gain, "min_growth_pct": min_growth_pct}
    process_batch = partial(_process_surge_alerts_batch, base=baseline_df, **settings)
    stream = HitStream("stream_surge_alerts", SURGE_ALERTS, process_batch, settings)
    return stream.run(spark, source, target, files_per_batch).drop("seq")


def _process_surge_alerts_batch(
    warehouse: Warehouse,
    raw: DataFrame,
    base: DataFrame,
    min_gain: int,
    min_growth_pct: int,
) -> None:
    valid_df = hits.valid_hits(raw).select("repo_id", "run_ts", "stars", "seq", "name")
    gain = F.col("stars") - F.col("base_stars")
    gain_decimal, base_decimal = (
        count.cast("decimal(19,0)") for count in (gain, F.col("base_stars"))
    )
    # Hits with the same run and star count either all qualify or all fail, so keep only the first.
    deduplicated_df = materialize(
        get_first_per_key(valid_df, ["repo_id", "run_ts", "stars"], "seq")
    )
    bloom_filter = KeyBloomFilter(deduplicated_df, "repo_id")
    alerts_state = LiveRows(warehouse, SURGE_ALERTS, bloom_filter)
    surges_df = (
        salted_join(deduplicated_df, bloom_filter.passed(base), "repo_id", "seq")
        .filter(F.col("run_ts") > F.col("start_date"))
        .filter(
            (gain >= min_gain) & (gain_decimal * 100 >= base_decimal * min_growth_pct)
        )
        .withColumn("star_gain", gain)
        .select(*SURGE_ALERTS.columns)
        .unionByName(alerts_state.touched)
    )
    earliest_df = get_first_per_key(surges_df, ["repo_id"], F.struct("run_ts", "seq"))
    warehouse.commit(alerts_state.write(earliest_df))


def stream_presence_spells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_gap: timedelta = timedelta(hours=60),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each repository's observations, splitting on gaps longer than `max_gap`."""
    process_batch = partial(_process_presence_batch, max_gap=max_gap)
    stream = HitStream(
        "stream_presence_spells",
        PRESENCE_SESSIONS,
        process_batch,
        {"max_gap": to_micros(max_gap)},
    )
    return stream.run(spark, source, target, files_per_batch)


def _process_presence_batch(
    warehouse: Warehouse, raw: DataFrame, max_gap: timedelta
) -> None:
    observations_df = materialize(
        hits.valid_hits(raw).select(*PRESENCE_OBSERVATIONS.columns).distinct()
    )
    days = list_daily_partitions(observations_df, "run_ts")
    if not days:
        return
    existing_df = warehouse.table_or_empty(PRESENCE_OBSERVATIONS, days)
    new_df = observations_df.join(
        existing_df, PRESENCE_OBSERVATIONS.columns, "left_anti"
    )
    # A session that ended more than `max_gap` before the batch's first day cannot be extended.
    cutoff_day = (datetime.fromisoformat(days[0]) - max_gap).date().isoformat()
    partitions = list_partitions_from(warehouse, PRESENCE_SESSIONS, cutoff_day)
    sessions_df = warehouse.table_or_empty(PRESENCE_SESSIONS, partitions).union(
        new_df.select("repo_id", "run_ts", "run_ts", F.lit(1))
    )
    warehouse.commit(
        write_by_day(PRESENCE_OBSERVATIONS, new_df, "run_ts", replacing=()),
        write_by_day(
            PRESENCE_SESSIONS,
            _merge_sessions(sessions_df, max_gap),
            "last_seen",
            partitions,
        ),
    )


def _merge_sessions(sessions_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each repository's sessions that overlap or are at most `max_gap` apart."""
    repo_window = Window.partitionBy("repo_id").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = epoch_micros(F.col("first_seen")) - epoch_micros(F.col("seen_until"))
    return (
        sessions_df.withColumn("seen_until", max_previous_end)
        .withColumn(
            "spell", F.count_if(gap_micros > to_micros(max_gap)).over(repo_window)
        )
        .groupBy("repo_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("runs").alias("runs"),
        )
    )
