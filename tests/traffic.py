"""Helpers for inspecting executed query plans and their shuffle metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_plan_nodes(df: DataFrame) -> list:
    """Execute a DataFrame and return its final physical plan nodes, excluding cached subplans."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_walk_plan(execution.executedPlan()))


def get_plan_node_names(df: DataFrame) -> set[str]:
    return {node.nodeName() for node in get_plan_nodes(df)}


def shuffled(df: DataFrame, unit: str = "Bytes") -> list[int]:
    """Execute a DataFrame and return the ``Bytes`` or ``Records`` written by each shuffle."""
    exchanges = (node for node in get_plan_nodes(df) if node.nodeName() == "Exchange")
    return [node.metrics().apply(f"shuffle{unit}Written").value() for node in exchanges]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
