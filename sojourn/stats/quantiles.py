"""Exact quantiles of low-cardinality columns, such as durations in days.

Rows are counted per distinct value before the shuffle, so a group's raw rows are never sorted or
held in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import all_not_null
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_sum, running_sum


def _compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative count ``_up_to`` and group total ``n`` per group and distinct value."""
    histogram = df.groupBy(*by, value_col).agg(
        F.count(value_col).alias("_rows"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    grouping = Grouping.bounded(*by)
    return grouping.scan(
        histogram, [value_col], _up_to=running_sum("_rows"), n=group_sum("_rows")
    )


def compute_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles (on a 0-100 scale) for each group.

    Returns:
        The ``by`` columns, ``pct``, the group's non-null count ``n``, and ``value_col``.
    """
    return (
        _compute_cumulative_counts(df.filter(all_not_null(value_col)), by, value_col)
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("_up_to * 100 >= n * pct")
        .groupBy(*by, "pct", "n")
        .agg(F.min(value_col).alias(value_col))
    )


def compute_median_and_sums(
    df: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's median and sums, averaging the middle two values for an even count.

    Returns:
        The ``by`` columns, the non-null count ``n``, the totals of ``sum_cols`` over all rows,
        and ``median``, which is null if all of the group's values are null.
    """
    lower = F.min(F.when(F.expr("2 * _up_to >= n"), F.col(value_col)))
    upper = F.min(F.when(F.expr("2 * _up_to > n"), F.col(value_col)))
    return (
        _compute_cumulative_counts(df, by, value_col, sum_cols)
        .groupBy(*by, "n")
        .agg(
            *(F.sum(col).alias(col) for col in sum_cols),
            (lower / 2 + upper / 2).alias("median")
        )
    )
