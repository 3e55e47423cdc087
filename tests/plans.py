"""Helpers to inspect shuffle metrics and physical plans, including plans of writes inside a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    plan = plan_of(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def spy_on_writes(monkeypatch, callback: Callable[[DataFrame], None]) -> None:
    """Pass each DataFrame to `callback` before it is written as Parquet."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        callback(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)


def count_scans(dfs: list[DataFrame], directory: str) -> int:
    """Count the scans in the DataFrames' plans that read files with `directory` in their path."""
    count = 0
    for df in dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                count += any(directory in path for path in leaf.relation().inputFiles())
    return count


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the plan and return the total number of shuffle records written."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(execution.executedPlan())
