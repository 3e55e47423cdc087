"""Code paths for large or skewed inputs return the same results and distribute their work."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starwake.catalog import entry_points
from starwake.operators import board, classify, components, history, sieve, skew
from starwake.operators.ranking import get_top_k_per_group
from starwake.operators.trends import star_trends
from starwake.sources.datasets import create_small_df
from starwake.sources.schemas import HISTORY, SNAPSHOT, STAGING
from starwake.sources.warehouse import Warehouse, read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import plan_of
from tests.rows import day, make_df, make_snapshot_version, staged, version


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "attach_labels",
        "as_of_lookups",
        "period_growth",
        "star_rank_movement",
        "name_lineage_groups",
        "stream_surge_alerts",
    ],
)
def test_salted_and_range_partitioned_paths_match_sql(spark, awkward_source, name):
    assert_matches_sql(
        entry_points()[name](spark, awkward_source), awkward_source, name
    )


@pytest.mark.usefixtures("as_if_large")
def test_dashboard_refresh_writes_all_panels(spark, awkward_source, target):
    entry_points()["dashboard_refresh"](spark, awkward_source, target)
    warehouse = Warehouse(spark, target)
    panels = [
        "category_split",
        "ranked_table",
        "top_growth_pct",
        "top_languages",
        "topic_summary",
    ]
    for panel in panels:
        assert_matches_sql(warehouse.table(panel), awkward_source, panel)


def test_salts_null_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(3_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    salted_df, replicated_df = skew.salt_hot_keys(
        df, df.select("key").distinct(), "key", "id"
    )
    assert (
        salted_df.groupBy("key", skew.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    assert replicated_df.count() == 2_000 + 10


@pytest.mark.usefixtures("as_if_large")
def test_grid_join_matches_left_join_and_spreads_keys_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    row_counts = {
        None: (20, 30),
        "left": (90, 1),
        "right": (1, 90),
        "alone": (50, 0),
        "unused": (0, 50),
    }
    left_rows, right_rows = (
        [
            (key, row_id)
            for key, counts in row_counts.items()
            for row_id in range(counts[side])
        ]
        for side in (0, 1)
    )
    joined_df = skew.grid_left_join(
        create_small_df(spark, left_rows, "key STRING, a INT"),
        create_small_df(spark, right_rows, "key STRING, b INT"),
        "key",
        left_id="a",
        right_id="b",
    )
    expected = [
        (key, a, b) for key, a in left_rows for b in range(row_counts[key][1]) or [None]
    ]
    assert_same_rows(joined_df, expected)
    key_partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .select("key", "task")
        .distinct()
    )
    assert (
        min(row["count"] for row in key_partitions_df.groupBy("key").count().collect())
        > 3
    )


def test_panels_avoid_join_explosion_on_shared_name(spark):
    repo_count = 100_000

    def replicate_row(table, row):
        repo_ids = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(repo_count)))
        return make_df(spark, table, [row]).withColumn("repo_id", repo_ids)

    trends_df = star_trends(
        replicate_row(SNAPSHOT, make_snapshot_version(0, day(1), name="etl", stars=2))
    )
    labels_df = classify.classification(replicate_row(STAGING, staged(0, name="etl")))

    summary_df = board.category_summary(board.summarise_by_filter(trends_df, labels_df))
    assert_same_rows(summary_df, [("DE", repo_count**2, None, 2 * repo_count**2)])
    assert [
        row.repo_id for row in board.fastest_growers(trends_df, labels_df, 3).collect()
    ] == [1] * 6


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    chain_edges = [(n, n + 1) for n in range(1_000)]
    star_edges = [(5_000, n) for n in range(5_001, 5_500)]
    edges = chain_edges + star_edges + [(-1, -2), (-2, -1), (9_999, 9_999)]
    random.Random(1).shuffle(edges)
    merge_calls = []
    original_merge = components._merge_into_neighbours
    monkeypatch.setattr(
        components,
        "_merge_into_neighbours",
        lambda e, seed: merge_calls.append(seed) or original_merge(e, seed),
    )

    members_df, vertex_count = components.connected_components(
        create_small_df(spark, edges, "a LONG, b LONG")
    )

    components_df = (
        members_df.groupBy("component")
        .agg(F.min("vertex"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(components_df, [(-2, 2), (0, 1_001), (5_000, 500)])
    assert vertex_count == 1_503
    assert len(merge_calls) <= 15


@pytest.mark.parametrize(
    "name", ["parse_raw", "run_change_summary", "search_yield", "approx_distinct_repos"]
)
def test_payloads_are_scanned_and_parsed_once(spark, awkward_source, name):
    plan = plan_of(entry_points()[name](spark, awkward_source))
    assert plan.count("FileScan") == 1
    assert plan.count("Generate inline") == 1


def test_category_filter_does_not_repeat_text_normalisation(spark, awkward_source):
    labels_df = classify.classification(read_table(spark, awkward_source, STAGING))
    assert (
        plan_of(board.filter_by_category(labels_df, "AI")).count("lower(concat(") == 1
    )


@pytest.mark.parametrize(
    "name", ["momentum_onset", "rolling_momentum", "star_milestones", "star_trend_fit"]
)
def test_star_series_shuffle_once_and_prune_description_column(
    spark, awkward_source, name
):
    plan = plan_of(entry_points()[name](spark, awkward_source))
    assert plan.count("Exchange") == 1
    assert "description" not in plan


def test_detects_hot_keys_by_share_of_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.1)
    key = F.when(F.col("id") < 400, F.col("id") % 2).otherwise(2 + F.col("id") % 100)
    df = spark.range(1_000).withColumn("key", key)
    salted_df, _ = skew.salt_hot_keys(df, df.select("key").distinct(), "key", "id")
    assert_same_rows(
        salted_df.filter(F.col(skew.SALT_COLUMN) > 0).select("key").distinct(),
        [(0,), (1,)],
    )


def test_lookup_over_text_size_limit_is_not_broadcast(spark, monkeypatch):
    df = create_small_df(spark, [("x" * 100, 1)], "key STRING, id INT")
    for max_bytes, expect_salted in ((100, False), (99, True)):
        monkeypatch.setattr(skew, "MAX_BROADCAST_TEXT_BYTES", max_bytes)
        joined_df = skew.lookup_join(df, df.toDF("key", "value"), "key", "id", 1)
        assert (skew.SALT_COLUMN in plan_of(joined_df), joined_df.count()) == (
            expect_salted,
            1,
        )


def test_large_top_k_is_first_computed_per_hash_bucket(spark):
    top_k_df = get_top_k_per_group(
        spark.range(30_000).withColumn("g", F.lit(1)), ["g"], ["id"], 1_500
    )
    assert_same_rows(top_k_df, [(n, 1, n + 1) for n in range(1_500)])
    assert "xxhash64" in plan_of(top_k_df)


@pytest.mark.parametrize(
    ("words", "merged_rows"), [(2**21, range(2, 3)), (1, range(20, 100))]
)
def test_filters_out_unchanged_rows_before_merge(
    spark, monkeypatch, words, merged_rows
):
    monkeypatch.setattr(sieve, "WORDS", words)
    input_counts = []
    original_merge = history.merge_versions
    monkeypatch.setattr(
        history,
        "merge_versions",
        lambda current_df, *args: input_counts.append(current_df.count())
        or original_merge(current_df, *args),
    )
    current_rows = [version(n, day(1)) for n in range(1_000)]
    staged_rows = [staged(n, day(2), stars=1 + (n >= 998)) for n in range(500, 1_001)]

    merged_df = history.merge_staged(
        make_df(spark, HISTORY, current_rows), make_df(spark, STAGING, staged_rows)
    )

    expired_rows = [version(n, day(1), day(2)) for n in (998, 999)]
    inserted_rows = [version(n, day(2), stars=2) for n in (998, 999, 1_000)]
    assert_same_rows(merged_df, current_rows[:998] + expired_rows + inserted_rows)
    assert input_counts[0] in merged_rows
