"""Derive dated states from interval records, and runs and spells (gaps and islands) from states.

Each function takes a ``Grouping`` that defines the key, and an ``order`` of columns that sorts a
key's rows without ties.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.dates import end_date_or_null
from sojourn.functions.logic import ColumnOrName, is_true
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.scans import (
    Scan,
    lead,
    group_min,
    group_size,
    forward_fill,
    backward_fill,
    row_number,
    lag,
    running_sum,
)

DatingRule = Literal["previous_end", "next_end_or_own_start", "next_end_or_first_start"]

# Columns that each rule coalesces before falling back to the interval's own start date.
_DATE_SOURCES = {
    "previous_end": ("_previous_end",),
    "next_end_or_own_start": ("_next_end",),
    "next_end_or_first_start": ("_next_end", "_first_start"),
}


def with_state_dates(
    intervals: DataFrame,
    groups: Grouping,
    start: str,
    end: str,
    row_id: str,
    **rules: DatingRule,
) -> DataFrame:
    """Add the effective date of each interval's state.

    Each keyword names a new column and the rule that computes it:

    * ``previous_end``: the day the previous interval ended, or the interval's own start if that
      end is missing or open. The warehouse opens an interval the day after the change, so this
      is the day of the change itself.
    * ``next_end_or_own_start`` and ``next_end_or_first_start``: the next interval's end, or else
      the interval's own start or the key's first start. Earlier figures used these rules.
    """
    start_date = F.to_date(start)
    scans = {
        "_previous_end": lag(end_date_or_null(end)),
        "_next_end": lead(F.to_date(end)),
        "_first_start": group_min(start_date),
    }
    required = {
        source: scans[source]
        for rule in rules.values()
        for source in _DATE_SOURCES[rule]
    }
    dates = {
        name: F.coalesce(*_DATE_SOURCES[rule], start_date)
        for name, rule in rules.items()
    }
    return (
        groups.scan(intervals, [start, row_id], **required)
        .withColumns(dates)
        .drop(*required)
    )


def with_next_date(
    states: DataFrame,
    groups: Grouping,
    order: Sequence[str],
    date_col: str,
    *,
    name: str,
    otherwise: ColumnOrName,
) -> DataFrame:
    """Add column ``name`` with the next state's date, or ``otherwise`` on a key's last state."""
    scanned = groups.scan(states, order, **{name: lead(date_col)})
    return scanned.withColumn(name, F.coalesce(name, otherwise))


def fill_gaps(
    df: DataFrame,
    groups: Grouping,
    order: Sequence[str],
    column: str,
    **extra_scans: Scan,
) -> DataFrame:
    """Backward-fill nulls in ``column`` within each key, then forward-fill any that remain.

    ``extra_scans`` are computed in the same pass.
    """
    fill_scans = {"_later": backward_fill(column), "_earlier": forward_fill(column)}
    scanned = groups.scan(df, order, **fill_scans, **extra_scans)
    return scanned.withColumn(column, F.coalesce(*fill_scans)).drop(*fill_scans)


def _summarise_runs(
    df: DataFrame,
    groups: Grouping,
    order: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
) -> DataFrame:
    """Aggregate rows with the same key and ``_breaks`` count into one numbered row per run."""
    boundaries = {"first": (F.min_by, first), "last": (F.max_by, last)}
    boundary_aggs = {
        name: agg_func(F.struct(*columns), F.struct(*order)).alias(name)
        for name, (agg_func, columns) in boundaries.items()
        if columns
    }
    row_count = F.expr("count(*) AS n_rows")
    runs = df.groupBy(*groups.keys, "_breaks").agg(row_count, *boundary_aggs.values())
    return groups.scan(
        runs, ["_breaks"], _no=row_number(), _count=group_size()
    ).selectExpr(
        *groups.keys,
        "int(_no) AS run_no",
        "int(_count) AS run_count",
        "n_rows",
        *boundary_aggs,
    )


@key_by_key
def spells(
    states: DataFrame,
    groups: Grouping,
    order: Sequence[str],
    condition: Column | str,
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive states that meet the condition.

    A state for which the condition is false or null ends the run; a gap in time never does.

    Returns:
        The key columns; ``run_no``, starting at 1 per key; ``run_count``, the key's number of
        runs; ``n_rows``; and structs ``first`` and ``last`` with the requested columns of the
        run's first and last state.
    """
    required_cols = dict.fromkeys([*groups.keys, *order, *first, *last])
    flagged = states.select(*required_cols, is_true(condition).alias("_inside"))
    numbered = groups.scan(
        flagged, order, _breaks=running_sum(F.expr("int(NOT _inside)"))
    )
    return _summarise_runs(numbered.filter("_inside"), groups, order, first, last)


@key_by_key
def state_runs(
    states: DataFrame,
    groups: Grouping,
    order: Sequence[str],
    state: Sequence[str],
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of rows with equal ``state`` columns (null-safe).

    Returning to an earlier state starts a new run: A, B, A gives three. The result has the
    columns described in ``spells``, and ``first`` always includes the state.
    """
    current_state = F.struct(*state)
    with_previous = groups.scan(states, order, _earlier=lag(current_state))
    change_flag = F.when(F.equal_null(current_state, "_earlier"), 0).otherwise(1)
    numbered = groups.scan(with_previous, order, _breaks=running_sum(change_flag))
    return _summarise_runs(numbered, groups, order, [*state, *first], last)
