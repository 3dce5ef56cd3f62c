"""Counts, cross-tabulations and subtotals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName, as_column, row_sum


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, adding each table's name as a leading ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` per group, including groups with null keys."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def spread(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    pivot_col: str,
    aliases: Mapping[object, str],
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Pivot ``pivot_col`` into one column per key of ``aliases``, which may include None.

    Each column holds the row count, or the sum of ``weight``, and is 0 when no rows match. Pivot
    values are explicit rather than inferred, so the output schema does not depend on the data.
    """
    amount = F.lit(1) if weight is None else as_column(weight)
    agg_exprs = (
        F.zeroifnull(
            F.sum(F.when(F.equal_null(pivot_col, F.lit(value)), amount))
        ).alias(alias)
        for value, alias in aliases.items()
    )
    return df.groupBy(*by).agg(*agg_exprs)


def count_distinct_by_month(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    label_col: str,
    dates: Mapping[str, Column],
) -> DataFrame:
    """Count distinct values per month for multiple series in a single pass.

    Args:
        df: The input table.
        by: Additional grouping columns.
        value_col: The column whose distinct values are counted.
        label_col: Name of the output column that identifies the series.
        dates: Maps each series to its date column. A null date excludes the row from that series.

    Returns:
        The ``by`` columns, ``label_col``, ``annee``, ``mois`` and the count ``n``.
    """
    series = F.create_map(
        *(expr for name, date in dates.items() for expr in (F.lit(name), date))
    )
    return (
        df.select(*by, value_col, F.explode(series).alias(label_col, "_day"))
        .filter("_day IS NOT NULL")
        .groupBy(
            *by, label_col, F.year("_day").alias("annee"), F.month("_day").alias("mois")
        )
        .agg(F.count_distinct(value_col).alias("n"))
    )


def pivot_months(
    df: DataFrame,
    by: Sequence[str],
    count_col: ColumnOrName,
    months: Iterable[int] = range(1, 13),
) -> DataFrame:
    """Pivot counts by ``mois`` into columns ``m01``, ``m02``, ... and add their ``total``."""
    aliases = {month: f"m{month:02d}" for month in months}
    pivoted_df = spread(df, by, "mois", aliases, count_col)
    return pivoted_df.withColumn("total", row_sum(aliases.values()))


def with_subtotals(
    df: DataFrame, levels: Sequence[str], *measures: Column
) -> DataFrame:
    """Roll up ``measures`` over ``levels``, from the finest grain to the grand total.

    ``level_id`` is the grouping ID, with one bit set per rolled-up column (0 for detail rows, then
    1, 3, 7, ...). It distinguishes subtotal nulls from nulls in the data.
    """
    rollup_df = df.rollup(*levels).agg(
        F.grouping_id().cast("int").alias("level_id"), *measures
    )
    return rollup_df.select(
        "level_id", *(name for name in rollup_df.columns if name != "level_id")
    )
