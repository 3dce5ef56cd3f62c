"""Select one row per key by aggregation, or all rows that tie for a key's maximum."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_max


def nulls_last(value: ColumnOrName) -> Column:
    """Build an ascending, nulls-last sort key for ``first_per_key``."""
    return F.struct(F.isnull(value), value)


def latest_first(date_col: ColumnOrName) -> Column:
    """Build a descending, nulls-last date sort key for ``first_per_key``."""
    return nulls_last(F.negative(F.unix_date(date_col)))


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    agg_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_row"), *extra_aggs
    )
    return agg_df.select(
        *("_row.*" if name == "_row" else name for name in agg_df.columns)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column
) -> DataFrame:
    """Return each key's first row in ascending ``order``, with ``extra_aggs`` columns appended."""
    return _pick_row_per_key(df, keys, order, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row in ascending ``order``, with ``extra_aggs`` columns appended."""
    return _pick_row_per_key(df, keys, order, F.max_by, extra_aggs)


def rows_at_maximum(df: DataFrame, groups: Grouping, column: str) -> DataFrame:
    """Return all rows where ``column`` equals its maximum for the key, including ties."""
    with_maximum = groups.scan(df, _maximum=group_max(column))
    return with_maximum.filter(F.col(column) == F.col("_maximum")).drop("_maximum")
