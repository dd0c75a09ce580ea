"""Helpers that read scan and shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its Parquet scans output after data skipping."""
    return sum(
        _get_metric(node, "numOutputRows")
        for node in _find_executed_nodes(df, "Scan parquet")
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and return the row count of the largest shuffle that includes the column."""
    exchanges = (
        node
        for node in _find_executed_nodes(df, "Exchange")
        if f"{column}#" in str(node.output())
    )
    return max(
        (_get_metric(node, "shuffleRecordsWritten") for node in exchanges), default=0
    )


def _find_executed_nodes(df: DataFrame, name_prefix: str) -> Iterator:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        children = node.children()
        if node_name.startswith(name_prefix):
            yield node
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node_name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
