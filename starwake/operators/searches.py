"""Per-search yield and overlap metrics, used to allocate a limited request quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import week_start
from starwake.functions.numbers import percent
from starwake.operators.hits import deduplicate_hits
from starwake.operators.ranking import get_top_k_per_group
from starwake.sources.scratch import materialize

# A theta sketch keeps the 2**14 smallest hashes: exact below that, and 0.8% standard error above.
HLL_LG_CONFIG_K = 14
# With the 1,000 smallest hashes, similarity is exact or has a standard error of at most 0.016.
SIGNATURE_SIZE = 1_000


def compute_search_yields(hits: DataFrame) -> DataFrame:
    """Count each search's hits, repositories, deduplicated hits and exclusive repositories."""
    # Aggregate to one row per repository, run and search, regardless of the number of hits.
    repo_hits = (
        deduplicate_hits(hits, "search_query", "repo_id")
        .groupBy("repo_id", "run_ts", "search_query")
        .agg(F.count("*").alias("hits"), F.min("seq").alias("seq"))
    )
    is_first_hit = F.col("seq") == F.min("seq").over(
        Window.partitionBy("repo_id", "run_ts")
    )
    counts = (
        repo_hits.repartition("repo_id")
        .withColumn("survives", is_first_hit)
        .groupBy("repo_id", "search_query")
        .agg(F.sum("hits").alias("hits"), F.count_if("survives").alias("kept_hits"))
        .withColumn("searches", F.count("*").over(Window.partitionBy("repo_id")))
        .groupBy("search_query")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("repos"),
            F.sum("kept_hits").alias("kept_hits"),
            F.count_if(F.col("searches") == 1).alias("exclusive_repos"),
        )
    )
    duplicate_count = F.col("hits") - F.col("kept_hits")
    return counts.withColumn("duplicate_pct", percent(duplicate_count, F.col("hits")))


def estimate_distinct_repos(hits: DataFrame) -> DataFrame:
    """Count hits and estimate distinct repositories by search and week, by either, and in total.

    One sketch is built per search and week; the coarser grains merge those sketches.
    """
    sketches = (
        deduplicate_hits(hits, "search_query", "repo_id")
        .groupBy("search_query", week_start("run_ts").alias("week_start"))
        .agg(
            F.count("*").alias("hits"),
            F.theta_sketch_agg("repo_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grain = F.lit(["search_week", "search", "week", "total"])[
        F.grouping_id().cast("int")
    ]
    merged_sketch = F.theta_union_agg("sketch", HLL_LG_CONFIG_K)
    return (
        sketches.cube("search_query", "week_start")
        .agg(
            grain.alias("grain"),
            F.sum("hits").alias("hits"),
            F.theta_sketch_estimate(merged_sketch).alias("repos"),
        )
        .select("grain", "search_query", "week_start", "hits", "repos")
    )


def find_similar_searches(hits: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of searches with an estimated Jaccard similarity of at least `min_similarity`.

    Uses bottom-k MinHash: a search's signature is the k smallest hashes of its repository IDs. The
    k smallest hashes across two signatures are a uniform sample of their union, and the fraction
    present in both estimates the similarity.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    hashes = hits.select("search_query", F.xxhash64("repo_id").alias("hash")).distinct()
    min_hashes = materialize(
        get_top_k_per_group(hashes, ["search_query"], ["hash"], SIGNATURE_SIZE)
    )
    signatures = min_hashes.groupBy("search_query").agg(F.collect_list("hash"))

    union_sample = F.slice(
        F.sort_array(F.array_union("hashes_a", "hashes_b")), 1, SIGNATURE_SIZE
    )
    intersection = F.array_intersect(
        union_sample, F.array_intersect("hashes_a", "hashes_b")
    )
    return (
        _generate_candidate_pairs(min_hashes, min_similarity)
        .join(signatures.toDF("search_a", "hashes_a"), "search_a")
        .join(signatures.toDF("search_b", "hashes_b"), "search_b")
        .select(
            "search_a",
            "search_b",
            (F.size(intersection) / F.size(union_sample)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def _generate_candidate_pairs(
    min_hashes: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate candidate search pairs by prefix filtering, with no false negatives.

    Similar signatures share at least `min_similarity` of their hashes, so they still overlap after
    each drops fewer than that many of its most frequent hashes. This avoids pairing searches only
    because of a repository that every search returns.
    """
    search_window = Window.partitionBy("search_query")
    frequency_rank = F.row_number().over(
        search_window.orderBy(F.desc("searches"), "hash")
    )
    prefix_hashes = (
        min_hashes.withColumn("searches", F.count("*").over(Window.partitionBy("hash")))
        .withColumn(
            "kept",
            frequency_rank
            >= F.floor(F.count("*").over(search_window) * min_similarity),
        )
        .filter(F.col("kept") & (F.col("searches") > 1))
        .select("hash", "search_query")
    )
    return (
        prefix_hashes.toDF("hash", "search_a")
        .join(prefix_hashes.toDF("hash", "search_b"), "hash")
        .filter(F.col("search_a") < F.col("search_b"))
        .drop("hash")
        .distinct()
    )
