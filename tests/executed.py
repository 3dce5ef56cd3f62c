"""Helpers for inspecting physical plans. Plans must be built with AQE disabled."""

from pyspark.sql import DataFrame


def find_operators(df: DataFrame, name_prefix: str) -> list:
    """Return the physical plan operators whose node name starts with the given prefix."""
    operators = [df._jdf.queryExecution().executedPlan()]
    for operator in operators:
        children = operator.children()
        operators.extend(children.apply(i) for i in range(children.size()))
    return [
        operator
        for operator in operators
        if operator.nodeName().startswith(name_prefix)
    ]


def sum_operator_metric(df: DataFrame, name_prefix: str, metric: str) -> int:
    """Sum a metric over the matching operators. The DataFrame must be collected first."""
    return sum(
        operator.metrics().apply(metric).value()
        for operator in find_operators(df, name_prefix)
    )
