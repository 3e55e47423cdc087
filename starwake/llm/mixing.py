"""Sample a training mixture using hierarchical weights, such as by domain, language and source.

A node's capacity is its token count times the epoch limit. Capacities are aggregated bottom-up and
the budget is allocated top-down: siblings split their parent's budget by weight, and any shortfall
is redistributed among them. It only moves to another branch once their own is exhausted.

Each leaf samples its documents over successive epochs, each with its own seeded order, and stops at
the document boundary nearest its budget. Only that cutoff is computed, using two levels of
cumulative sums over roughly sqrt(leaf size) rows each, so the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.rows import row_key, row_as_struct, word_count
from starwake.operators.skew import lookup_join
from starwake.sources.scratch import materialize, materialize_with_count, release


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the column assigning documents to nodes, and weights among siblings.

    Nodes missing from `weights`, including null, use `other_weight`. A zero weight excludes a node.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample approximately `total_tokens` tokens, defaulting to the corpus token count.

    Return one row per sampled copy of a document, with its original columns plus n_tokens, epoch
    (zero-based) and draw (its sort key within the epoch, from 0 to 1). Existing columns with those
    names are overwritten. Token counts come from `tokens`, defaulting to the word count. If the
    budget exceeds the total capacity, everything available is returned.

    Documents with no tokens, such as null or empty texts, are never sampled, and documents are never
    split. Rows with the same id and text get the same draws and are kept or dropped together.
    """
    n_tokens = F.coalesce(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "long"
    )
    nodes = [
        F.col(level.node) if isinstance(level.node, str) else level.node
        for level in levels
    ]
    path = F.array(*(node.cast("string") for node in nodes))
    metadata_cols = [
        row_key(),
        F.md5(F.to_json(path)).alias("leaf"),
        n_tokens.alias("n_tokens"),
    ]

    doc_sizes = materialize(docs.select(*metadata_cols, path.alias("path")))
    non_empty_docs = doc_sizes.filter("n_tokens > 0")
    leaves = materialize(
        non_empty_docs.groupBy("leaf", "path").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
        )
    )
    quotas, leaf_count = materialize_with_count(
        leaves.join(
            allocate_token_budgets(leaves, levels, total_tokens, max_epochs), "path"
        ).select(
            "leaf",
            F.expr("budget DIV tokens").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(F.sqrt("docs")).alias("bins"),
        )
    )
    sampling_plan = materialize(
        quotas.join(
            _compute_sampling_cutoffs(non_empty_docs, quotas, leaf_count, seed), "leaf"
        )
    )
    release(doc_sizes, leaves, quotas)

    docs_with_plan = lookup_join(
        docs.select(*metadata_cols, row_as_struct(docs).alias("doc")),
        sampling_plan,
        "leaf",
        "row_key",
        leaf_count,
    )
    in_last_epoch = _uniform_draw(seed, F.col("full_epochs")) <= F.col("last_draw")
    n_copies = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + in_last_epoch.cast("int")
    )
    sampled = docs_with_plan.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), n_copies)).alias("epoch", "nothing")
    )
    added_cols = {
        "n_tokens": F.col("n_tokens"),
        "epoch": F.col("epoch"),
        "draw": _uniform_draw(seed, F.col("epoch")),
    }
    doc = F.col("doc")
    for name, value in added_cols.items():
        doc = doc.withField(name, value)
    return sampled.select(doc.alias("doc")).select("doc.*")


def allocate_token_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Allocate the token budget across `leaves` (path, tokens) and return (path, budget)."""
    weights = F.array(
        *(
            _node_weight(level, F.col("path")[depth])
            for depth, level in enumerate(levels)
        )
    )
    weighted_leaves = leaves.withColumn("weights", weights).filter(
        F.array_min("weights") > 0
    )
    total_budget = F.sum("tokens") if total_tokens is None else F.lit(total_tokens)
    budgets = leaves.agg(F.array().cast("array<string>"), total_budget.cast("double"))

    sibling_window = Window.partitionBy("parent")
    saturation_order = [F.col("capacity") / F.col("weight"), F.col("path")]
    preceding_window = sibling_window.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(
        *map(F.desc, saturation_order)
    ).rowsBetween(Window.unboundedPreceding, 0)
    for depth in range(len(levels)):
        nodes = weighted_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth))
        # Water-filling: compute tokens per unit weight, assuming only the preceding siblings are at
        # capacity. A wrong assumption underestimates the rate, so the maximum is the true rate.
        remaining_budget = F.col("to_share") - F.coalesce(
            F.sum("capacity").over(preceding_window), F.lit(0)
        )
        node_rates = nodes.join(
            budgets.toDF("parent", "to_share"), "parent"
        ).withColumn("rate", remaining_budget / F.sum("weight").over(remaining_window))
        allocation = F.least(
            "capacity", F.max("rate").over(sibling_window) * F.col("weight")
        )
        budgets = node_rates.select("path", allocation.alias("budget"))
    return budgets.toDF("path", "budget").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _node_weight(level: MixtureLevel, node: Column) -> Column:
    if not level.weights:
        return F.lit(float(level.other_weight))
    weight_map = F.map_from_arrays(
        F.lit(list(level.weights)), F.lit([*map(float, level.weights.values())])
    )
    return F.coalesce(
        F.try_element_at(weight_map, node), F.lit(float(level.other_weight))
    )


def _uniform_draw(seed: int, epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "row_key"), 11) / 2**53


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, leaf_count: int, seed: int
) -> DataFrame:
    """Return (leaf, last_draw): the largest draw sampled in the partial epoch, or -1 if none."""
    draws = lookup_join(doc_sizes, quotas, "leaf", "row_key", leaf_count)
    draws = draws.withColumn("draw", _uniform_draw(seed, F.col("full_epochs")))
    draws = draws.withColumn("bin", F.floor(F.col("draw") * F.col("bins")))

    preceding_window = (
        Window.partitionBy("leaf")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = F.col("rest") - F.coalesce(
        F.sum("tokens").over(preceding_window), F.lit(0)
    )
    token_sum = F.sum("n_tokens").alias("tokens")
    bins = draws.groupBy("leaf", "rest", "bin").agg(
        token_sum, F.max("draw").alias("draw")
    )
    cutoff_bins = (
        bins.select(
            "leaf",
            "bin",
            "tokens",
            remaining_budget.alias("rest"),
            F.max("draw").over(preceding_window).alias("reached"),
        )
        .filter("rest >= 0 AND rest < tokens")
        .drop("tokens")
    )
    cutoff_bin_docs = draws.drop("rest").join(cutoff_bins, ["leaf", "bin"])
    draw_totals = (
        cutoff_bin_docs.groupBy("leaf", "rest", "reached", "draw")
        .agg(token_sum)
        .withColumn("room", remaining_budget)
    )
    accepted_draw = F.when(F.col("tokens") <= 2 * F.col("room"), F.col("draw"))
    return draw_totals.groupBy("leaf").agg(
        F.max(F.coalesce(accepted_draw, "reached", F.lit(-1.0))).alias("last_draw")
    )
