"""Stratified association between two binary variables (Mantel and Haenszel, 1959)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_odds_ratio(stratum_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Mantel-Haenszel odds ratio by pooling per-stratum 2x2 contingency tables.

    Args:
        stratum_counts: One row per stratum, with its size ``n`` and the counts ``exposed``,
            ``cases`` and ``exposed_cases``.
        by: The grouping columns. Strata in the same group are pooled.

    Returns:
        The totals ``n_exposed``, ``n_unexposed``, ``exposed_cases`` and ``unexposed_cases``, and
        the ``odds_ratio``, which is null where it would be infinite or undefined.
    """
    cells = stratum_counts.selectExpr(
        *by,
        "n",
        "exposed_cases AS a",
        "exposed - exposed_cases AS b",
        "cases - exposed_cases AS c",
        "n - exposed - cases + exposed_cases AS d",
    )
    return cells.groupBy(*by).agg(
        F.expr("sum(a + b) AS n_exposed"),
        F.expr("sum(c + d) AS n_unexposed"),
        F.expr("sum(a) AS exposed_cases"),
        F.expr("sum(c) AS unexposed_cases"),
        F.expr("try_divide(sum(a / n * d), sum(b / n * c)) AS odds_ratio"),
    )
