"""Discover themes by clustering terms that frequently co-occur in repositories.

Descriptions are too short for topic models that estimate a per-document mixture, so terms are
clustered by label propagation instead. The model is a (term, theme, weight) table initialized with
one theme per term. In each iteration, a repository casts a vote for each of its terms, choosing the
theme best supported by its other terms. Each term is then reassigned to the theme whose vote count
most exceeds the count expected by chance.

Each iteration is linear in the number of term occurrences, and the number of themes is inferred
from the data. Frequent or uninformative terms are down-weighted rather than filtered out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.numbers import percent, total
from starwake.functions.text import distinct_terms, split_camel_case
from starwake.operators.classify import LABELS
from starwake.operators.ranking import get_top_k_per_group, with_global_row_number
from starwake.operators.skew import lookup_join
from starwake.operators.trends import star_trends
from starwake.sources.scratch import materialize, materialize_with_count, release

MAX_PASSES = 9
# Pseudocount added to a term's repository count to shrink its score toward zero.
SMOOTHING_REPOS = 20
# Stop words occur at similar rates in every ingest topic, so terms are weighted by how far their
# topic distribution deviates from expected. The effect size is the chi-square statistic in excess
# of this 5% critical value, per repository.
CHI_SQUARE_THRESHOLD = 6.0
LEAST_EFFECT, GREATEST_EFFECT = 0.02, 0.5
NUM_TOP_TERMS = 8
NUM_TOP_REPOS = 3
# Weights are fixed-point integers, so sums do not depend on aggregation order.
_SCALE = 1_000_000


class Themes(NamedTuple):
    """Weighted terms for each theme and the theme assignment of each current version."""

    terms: DataFrame
    members: DataFrame


def discover_themes(snapshot_df: DataFrame) -> Themes:
    """Discover themes in the current versions. Versions with no theme terms get theme 0."""
    terms = distinct_terms(split_camel_case("name"), "description")
    trends_df = star_trends(snapshot_df, keeping=["description"])
    tokenized_df = trends_df.withColumns(
        {"terms": terms, "version": F.monotonically_increasing_id()}
    )
    repos_df, repo_count = materialize_with_count(tokenized_df.drop("description"))
    occurrences_df = repos_df.select(
        "version", "topic", F.explode("terms").alias("term")
    )
    model_df, term_count = materialize_with_count(
        _initialize_themes(occurrences_df, repos_df, repo_count)
    )

    def join_term_weights(model_df: DataFrame) -> DataFrame:
        hashed_df = occurrences_df.select(
            "version", F.xxhash64("term").alias("term_id")
        )
        weights_df = model_df.select("term_id", "theme", "weight")
        return lookup_join(hashed_df, weights_df, "term_id", "version", term_count)

    for iteration in range(MAX_PASSES if term_count else 0):
        votes_df = materialize(_count_theme_votes(join_term_weights(model_df)))
        previous_model_df = model_df
        lower_ids_only = iteration % 2 == 1
        updated_df = _reassign_terms(model_df, votes_df, term_count, lower_ids_only)
        model_df, moved_count = materialize_with_count(updated_df, F.col("moved"))
        release(votes_df, previous_model_df)
        if not lower_ids_only and not moved_count:
            break

    model_df = model_df.filter("weight > 0")
    merged_df = materialize(
        _merge_overlapping_themes(model_df, join_term_weights(model_df), term_count)
    )
    renumbered_df = materialize(_renumber_themes(merged_df, term_count))
    ranked_df = _rank_themes(join_term_weights(renumbered_df))
    top_theme_df = ranked_df.select("version", F.col("themes")[0].alias("theme_no"))
    members_df = repos_df.join(top_theme_df, "version", "left").fillna(0, ["theme_no"])
    weight = (F.col("weight") / _SCALE).alias("weight")
    return Themes(
        renumbered_df.select(F.col("theme").alias("theme_no"), "term", weight),
        materialize(members_df.drop("terms", "version")),
    )


def _initialize_themes(
    occurrences_df: DataFrame, repos_df: DataFrame, repo_count: int
) -> DataFrame:
    """Build the initial model with one theme per term.

    Terms that occur in only one repository are dropped because they cannot link repositories.
    """
    topic_counts = [
        F.count_if(F.col("topic") == topic).alias(topic) for topic in LABELS
    ]
    topic_sizes = repos_df.agg(*topic_counts).collect()[0].asDict()
    labeled_count = sum(map(F.col, LABELS))
    expected = {
        t: labeled_count * (size / sum(topic_sizes.values()))
        for t, size in topic_sizes.items()
        if size
    }
    chi_square = sum(
        (F.try_divide((F.col(t) - e) ** 2, e) for t, e in expected.items()), F.lit(0)
    )
    effect_size = F.greatest(
        F.try_divide(chi_square - CHI_SQUARE_THRESHOLD, labeled_count), F.lit(0)
    )
    idf = F.log(repo_count / F.col("repos"))
    salience = idf**2 * (LEAST_EFFECT + F.least(effect_size, F.lit(GREATEST_EFFECT)))

    term_id = F.xxhash64("term")
    # Use one exponential sample per term so repositories with the same terms favor the same one.
    exp_sample = -F.log((F.pmod(term_id, F.lit(_SCALE)) + 0.5) / _SCALE)
    initial_weight = salience * (1 - 1 / F.col("repos")) ** 4 / exp_sample
    counts_df = occurrences_df.groupBy("term").agg(
        F.count("*").alias("repos"), *topic_counts
    )
    return counts_df.filter("repos > 1").select(
        term_id.alias("term_id"),
        "term",
        "repos",
        salience.alias("salience"),
        term_id.alias("theme"),
        F.ceil(initial_weight * _SCALE).alias("weight"),
    )


def _count_theme_votes(weighted_terms_df: DataFrame) -> DataFrame:
    """Count, per term and theme, the repositories whose other terms best support that theme."""
    repo_window = Window.partitionBy("version")
    theme_support = F.struct("support", "theme")
    is_top_theme = F.col("theme") == F.col("first.theme")
    leave_one_out = F.struct(
        (F.col("support") - F.col("weight")).alias("support"), "theme"
    )
    votes_df = (
        weighted_terms_df.repartition("version")
        .withColumn(
            "support", F.sum("weight").over(Window.partitionBy("version", "theme"))
        )
        .withColumn("first", F.max(theme_support).over(repo_window))
        .withColumn(
            "second", F.max(F.when(~is_top_theme, theme_support)).over(repo_window)
        )
        .withColumn(
            "vote",
            F.when(is_top_theme, F.greatest(leave_one_out, "second")).otherwise(
                F.col("first")
            ),
        )
    )
    valid_votes_df = votes_df.filter("vote.support > 0")
    return valid_votes_df.groupBy(
        "term_id", F.col("vote.theme").alias("choice")
    ).count()


def _reassign_terms(
    model_df: DataFrame, votes_df: DataFrame, term_count: int, lower_ids_only: bool
) -> DataFrame:
    """Reassign each term to its highest-scoring theme.

    `lower_ids_only` restricts moves to lower theme IDs, which prevents two terms from swapping
    themes indefinitely.
    """
    total_votes = votes_df.select(F.sum("count")).scalar()
    shares_df = votes_df.groupBy("choice").agg(
        (F.sum("count") / total_votes).alias("share")
    )
    votes_with_shares_df = lookup_join(
        votes_df, shares_df, "choice", "term_id", term_count
    )
    candidates_df = model_df.join(votes_with_shares_df, "term_id", "left")

    expected = F.col("repos") * F.col("share")
    score = (F.col("count") - expected - F.sqrt(expected) - 1) / (
        F.col("repos") + SMOOTHING_REPOS
    )
    is_allowed = F.col("choice") <= F.col("theme") if lower_ids_only else F.lit(True)
    candidate = F.struct(
        F.ceil(score * F.col("salience") * _SCALE).alias("weight"), "choice"
    )
    best_df = candidates_df.groupBy(
        "term_id", "term", "repos", "salience", "theme", "weight"
    ).agg(F.max(F.when(is_allowed & (score > 0), candidate)).alias("best"))
    updated_cols = {
        "moved": F.col("best.choice") != F.col("theme"),
        "theme": F.coalesce("best.choice", "theme"),
        "weight": F.coalesce(
            "best.weight", F.col("weight") if lower_ids_only else F.lit(0)
        ),
    }
    return best_df.withColumns(updated_cols).drop("best")


def _merge_overlapping_themes(
    model_df: DataFrame, weighted_terms_df: DataFrame, term_count: int
) -> DataFrame:
    """Merge a theme into a larger one that co-occurs in most of its repositories.

    Reassigning terms individually cannot do this when they reinforce each other, as in a phrase.
    """
    top_two_df = _rank_themes(weighted_terms_df).select(
        F.slice("themes", 1, 2).alias("two")
    )
    exploded_df = top_two_df.select("two", F.posexplode("two").alias("side", "theme"))
    pairs_df = materialize(
        exploded_df.groupBy(
            "theme", F.get("two", 1 - F.col("side")).alias("other")
        ).count()
    )
    sizes_df = pairs_df.groupBy("theme").agg(F.sum("count").alias("size"))
    overlap_df = lookup_join(
        pairs_df.join(sizes_df, "theme"),
        sizes_df.toDF("other", "other_size"),
        "other",
        "theme",
        term_count,
    )
    is_other_larger = F.array("other_size", "other") > F.array("size", "theme")
    targets_df = overlap_df.filter(
        is_other_larger & (2 * F.col("count") > F.col("size"))
    ).select("theme", "other")
    joined_df = lookup_join(
        model_df, targets_df, "theme", "term_id", term_count, "left"
    )
    return joined_df.withColumn("theme", F.coalesce("other", "theme"))


def _renumber_themes(model_df: DataFrame, term_count: int) -> DataFrame:
    """Drop single-term themes and number the rest from 1 by descending occurrence count."""
    sizes_df = model_df.groupBy("theme").agg(
        F.sum("repos").alias("uses"), F.count("*").alias("terms")
    )
    ranked_df = with_global_row_number(
        sizes_df.filter("terms > 1"), [F.desc("uses"), "theme"]
    )
    joined_df = lookup_join(
        model_df, ranked_df.select("theme", "place"), "theme", "term_id", term_count
    )
    return joined_df.select(
        "term_id", "term", F.col("place").cast("int").alias("theme"), "weight"
    )


def _rank_themes(weighted_terms_df: DataFrame) -> DataFrame:
    """Return each version's themes in descending order of total term weight."""
    support_df = weighted_terms_df.groupBy("version", "theme").agg(
        F.sum("weight").alias("support")
    )
    ranked_themes = F.sort_array(F.collect_list(F.struct(-F.col("support"), "theme")))[
        "theme"
    ]
    return support_df.groupBy("version").agg(ranked_themes.alias("themes"))


def describe_themes(themes: Themes) -> DataFrame:
    """Return one row per theme with its top terms, most-starred repositories and growth metrics."""
    growth_df = themes.members.groupBy("theme_no").agg(
        F.count("*").alias("repos"),
        total("current_stars").alias("total_stars"),
        total("star_growth").alias("star_growth"),
        percent(F.count_if(F.col("star_growth") > 0), F.count("*")).alias("rising_pct"),
    )
    top_terms_df = _concat_top_k(
        themes.terms, "term", [F.desc("weight"), "term"], NUM_TOP_TERMS
    )
    star_order = [F.desc("current_stars"), "repo_id", "last_updated"]
    top_repos_df = _concat_top_k(themes.members, "name", star_order, NUM_TOP_REPOS)
    return (
        growth_df.join(
            top_terms_df.toDF("theme_no", "typical_terms"), "theme_no", "left"
        )
        .join(top_repos_df.toDF("theme_no", "leading_repos"), "theme_no")
        .select("theme_no", "typical_terms", "leading_repos", *growth_df.columns[1:])
    )


def _concat_top_k(
    df: DataFrame, column: str, order_by: list[Column | str], k: int
) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list(F.struct("place", column)))[column]
    top_k_df = get_top_k_per_group(df, ["theme_no"], order_by, k)
    return top_k_df.groupBy("theme_no").agg(F.array_join(sorted_values, ", "))
