"""The dashboard's board (trends joined to labels on repository name) and its panels.

The join key is not unique: a name with m trend rows and n labels fans out to m * n board rows. The
panels avoid this many-to-many join by counting labels per name and weighting trend rows by those
counts, so their cost stays linear regardless of skew. Only `board_rows` and `rank_by_star_growth`
expand the rows, because the expanded rows are their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.instants import format_to_minute
from starwake.functions.numbers import percent, total
from starwake.operators import skew
from starwake.operators.classify import LABELS
from starwake.operators.ranking import get_top_k_per_group, with_prefix_sums
from starwake.operators.trends import growth_sort_order

ALL_CATEGORIES = "ALL"
CATEGORY_FILTERS = (ALL_CATEGORIES, *LABELS)


def board_rows(trends: DataFrame, labels: DataFrame, on: str = "name") -> DataFrame:
    """Left join each trend row to every label with the same name.

    The join is null-safe. With `on="repo_id"`, each repository gets only its own label.
    """
    repo_labels = labels.select(
        on,
        F.col("repo_id").alias("label_repo_id"),
        "topic_reclassified",
        "de_score",
        "ai_score",
    )
    return skew.grid_left_join(
        trends.drop("topic"), repo_labels, on, "repo_id", "label_repo_id"
    )


def filter_by_category(
    df: DataFrame, category: str, column: str = "topic_reclassified"
) -> DataFrame:
    """Apply one of the dashboard's category filters."""
    if category not in CATEGORY_FILTERS:
        raise ValueError(f"category must be one of {', '.join(CATEGORY_FILTERS)}")
    return df if category == ALL_CATEGORIES else df.filter(F.col(column) == category)


def _label_counts() -> list[Column]:
    """Return one count aggregate per label, aliased to that label, for rows grouped by name."""
    return [
        F.count_if(F.col("topic_reclassified") == label).alias(label)
        for label in LABELS
    ]


def _row_multiplicity(category_filter: str) -> Column:
    """Return how many times a trend row appears under a filter, given its name's label counts."""
    if category_filter == ALL_CATEGORIES:
        return F.greatest(sum(map(F.col, LABELS)), F.lit(1))
    return F.coalesce(category_filter, F.lit(0))


def _explode_by_filter(df: DataFrame) -> DataFrame:
    """Explode rows with label counts into one row per matching filter, with its multiplicity."""
    filters = [
        F.struct(
            F.lit(name).alias("category_filter"),
            _row_multiplicity(name).alias("copies"),
        )
        for name in CATEGORY_FILTERS
    ]
    return df.select("*", F.inline(F.array(*filters))).filter(F.col("copies") > 0)


def summarise_by_filter(trends: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the board to one row per category filter, including filters that match nothing.

    The header, captions, top movers and category panels are all derived from these four rows.
    """
    # The minimum of this struct is the first row in `growth_sort_order`.
    mover = F.struct(
        F.col("star_growth").isNull(),
        F.bitwise_not("star_growth"),
        "repo_id",
        "last_updated",
        "name",
        "star_growth",
        "growth_pct",
    )
    is_trend = F.col("topic_reclassified").isNull()
    stats_by_name = (
        trends.unionByName(
            labels.select("name", "topic_reclassified"), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            *_label_counts(),
            F.count_if(is_trend).alias("trend_rows"),
            F.sum("current_stars").alias("stars"),
            # Sum as decimal so the result does not depend on task completion order.
            F.sum(F.col("growth_pct").cast("decimal(24,2)")).alias("pct_sum"),
            F.count("growth_pct").alias("pct_rows"),
            F.min(F.when(is_trend, mover)).alias("mover"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    all_filters = trends.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CATEGORY_FILTERS))).alias("category_filter")
    )
    multiplicity = F.col("copies")
    row_count = F.col("trend_rows") * multiplicity
    mean_growth = F.try_divide(
        F.sum(F.col("pct_sum") * multiplicity).cast("double"),
        F.sum(F.col("pct_rows") * multiplicity),
    )
    return (
        _explode_by_filter(stats_by_name)
        .unionByName(all_filters, allowMissingColumns=True)
        .groupBy("category_filter")
        .agg(
            total(row_count).alias("repos"),
            total(F.when(F.col("name").isNotNull(), row_count)).alias("named_repos"),
            total(F.col("stars") * multiplicity).alias("total_stars"),
            mean_growth.alias("avg_growth_pct"),
            F.min("mover").alias("mover"),
            F.max("last_updated").alias("last_updated"),
        )
    )


def header(totals: DataFrame) -> DataFrame:
    """Return each filter's row count, stars, mean growth and top mover, plus the last update time."""
    # The unpartitioned window is safe because `totals` has only four rows.
    latest_update = F.max("last_updated").over(Window.partitionBy())
    return totals.select(
        "category_filter",
        "repos",
        "total_stars",
        "avg_growth_pct",
        F.col("mover.name").alias("top_name"),
        F.col("mover.star_growth").alias("top_star_growth"),
        F.col("mover.growth_pct").alias("top_growth_pct"),
        format_to_minute(latest_update).alias("data_last_updated"),
    )


def format_captions(totals: DataFrame) -> DataFrame:
    """Format the header metrics for display, e.g. 1,142 and 23.50%. Nulls stay null."""

    def format_percent(column: str) -> Column:
        return F.concat(
            F.call_function("format_number", column, F.lit("0.00")), F.lit("%")
        )

    growth = F.call_function(
        "format_number", "mover.star_growth", F.lit("+#,##0;-#,##0")
    )
    return totals.select(
        "category_filter",
        F.format_number("total_stars", 0).alias("total_stars"),
        format_percent("avg_growth_pct").alias("avg_growth_pct"),
        F.col("mover.name").alias("top_name"),
        growth.alias("top_star_growth"),
        format_percent("mover.growth_pct").alias("top_growth_pct"),
    )


def top_movers(totals: DataFrame) -> DataFrame:
    """Return the row with the highest star growth for each non-empty filter."""
    columns = [
        f"mover.{name}" for name in ("repo_id", "name", "star_growth", "growth_pct")
    ]
    return totals.filter(F.col("mover").isNotNull()).select("category_filter", *columns)


def category_summary(totals: DataFrame) -> DataFrame:
    """Return the named repository count, mean growth and total stars for each label on the board."""
    labelled = totals.filter(
        (F.col("category_filter") != ALL_CATEGORIES) & (F.col("repos") > 0)
    )
    return labelled.select(
        F.col("category_filter").alias("topic_reclassified"),
        F.col("named_repos").alias("repos"),
        "avg_growth_pct",
        "total_stars",
    )


def category_shares(totals: DataFrame) -> DataFrame:
    """Return each label's percentage of the board rows that have both a name and a label."""
    # The unpartitioned window is safe because it covers at most three rows.
    share = percent(F.col("repos"), F.sum("repos").over(Window.partitionBy()))
    return category_summary(totals).select(
        F.col("topic_reclassified").alias("category"), "repos", share.alias("share_pct")
    )


def fastest_growers(trends: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """Return the top `k` board rows by growth percentage for each filter."""
    sort_order = [F.desc_nulls_last("growth_pct"), "repo_id", "last_updated"]
    # Rows sharing a name match the same filters, so only the top k per name can qualify.
    candidates = get_top_k_per_group(trends, ["name"], sort_order, k)
    label_counts = labels.groupBy(F.col("name").alias("label_name")).agg(
        *_label_counts()
    )
    joined = candidates.join(
        label_counts, F.col("name").eqNullSafe(F.col("label_name")), "left"
    )
    exploded = _explode_by_filter(joined).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    return get_top_k_per_group(exploded, ["category_filter"], sort_order, k).select(
        "category_filter",
        "place",
        "repo_id",
        "name",
        "current_stars",
        "star_growth",
        "growth_pct",
    )


def rank_by_star_growth(trends: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank the board rows by star growth within each filter.

    Only trend rows are sorted. Prefix sums give the number of preceding board rows under each
    filter, and each trend row is then exploded into its range of ranks.
    """
    label_counts = labels.groupBy("name").agg(*_label_counts())
    trend_rows = trends.drop("topic", "prev_stars")
    joined = skew.salted_join(trend_rows, label_counts, "name", "repo_id", "left")
    with_offsets = with_prefix_sums(
        joined,
        growth_sort_order(),
        {f"ahead_{name}": _row_multiplicity(name) for name in CATEGORY_FILTERS},
    )
    # Split long rank ranges into chunks and repartition, since a few rows can explode into many.
    first_rank = F.col("ahead") + 1
    last_rank = F.col("ahead") + F.col("copies")
    chunks = (
        with_offsets.select("*", F.inline(F.array(*_rank_ranges())))
        .filter(F.col("copies") > 0)
        .withColumn(
            "piece",
            F.explode(F.sequence(first_rank, last_rank, F.lit(skew.ROWS_PER_SALT))),
        )
        .repartition(
            skew.get_shuffle_partitions(trends.sparkSession), "category_filter", "piece"
        )
    )
    ranks = F.sequence(
        "piece", F.least(F.col("piece") + skew.ROWS_PER_SALT - 1, last_rank)
    )
    return chunks.select(
        "category_filter",
        F.explode(ranks).alias("place"),
        "repo_id",
        F.col("name").alias("repo"),
        "category",
        F.col("current_stars").alias("stars"),
        "star_growth",
        "growth_pct",
        "last_updated",
    )


def _rank_ranges() -> list[Column]:
    """Return the ranges of consecutive ranks that a trend row occupies, by filter and label."""

    def build_range(
        category_filter: str, label: str | None, offset: Column, length: Column
    ) -> Column:
        return F.struct(
            F.lit(category_filter).alias("category_filter"),
            F.lit(label).cast("string").alias("category"),
            offset.alias("ahead"),
            length.alias("copies"),
        )

    offset = F.col(f"ahead_{ALL_CATEGORIES}")
    unlabelled_count = F.coalesce(*LABELS).isNull().cast("bigint")
    ranges = [build_range(ALL_CATEGORIES, None, offset, unlabelled_count)]
    for label in sorted(LABELS):
        ranges.append(
            build_range(ALL_CATEGORIES, label, offset, _row_multiplicity(label))
        )
        ranges.append(
            build_range(label, label, F.col(f"ahead_{label}"), _row_multiplicity(label))
        )
        offset += _row_multiplicity(label)
    return ranges
