"""Refresh all dashboard panels atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import board, languages
from starwake.plans.dashboard.reports import PANEL_ROWS
from starwake.plans.models.marts import load_current_models
from starwake.plans.stored import load_history_table
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse, TableWrite

HEADER_TABLE = "dashboard_header"


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every panel for every category filter, and return the header.

    The models are evaluated once and all panels are overwritten in a single commit, so readers
    never see a mix of old and new data.
    """
    warehouse = Warehouse(spark, target, source)
    trends, labels = load_current_models(warehouse, computed=materialize)
    totals = materialize(board.summarise_by_filter(trends, labels))
    warehouse.commit(
        TableWrite(HEADER_TABLE, board.header(totals)),
        TableWrite("topic_summary", board.category_summary(totals)),
        TableWrite("category_split", board.category_shares(totals)),
        TableWrite("ranked_table", board.rank_by_star_growth(trends, labels)),
        TableWrite("top_growth_pct", board.fastest_growers(trends, labels, PANEL_ROWS)),
        TableWrite(
            "top_languages",
            languages.get_top_languages(load_history_table(warehouse).live, PANEL_ROWS),
        ),
    )
    return warehouse.table(HEADER_TABLE)
