"""Window functions that stay exact when a skewed key is split into consecutive slices.

Scans are evaluated by ``Grouping.scan``. For a regular key, each scan is a single window function.
A key too large for one task is split into slices, so each scan also defines a partial aggregate per
slice, a carry value derived from those aggregates, and how to merge it with the slice-local result.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName, as_column


class WindowFrames:
    """Builds window specs that share the same partitioning and ordering."""

    def __init__(self, partition_cols: Sequence[str], order_cols: Sequence[str]):
        self._partition = Window.partitionBy(*partition_cols)
        self._order = order_cols

    @cached_property
    def ordered(self) -> WindowSpec:
        """The window spec in ascending order."""
        return self._partition.orderBy(*self._order)

    def whole(self) -> WindowSpec:
        """Return a frame covering the entire partition."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def so_far(self, reverse: bool, *, with_current: bool = True) -> WindowSpec:
        """Return a cumulative frame from the first row (last if ``reverse``) to the current row."""
        # Spark recomputes an unbounded-following frame for every row, so sort descending instead.
        window = (
            self._partition.orderBy(*map(F.desc, self._order))
            if reverse
            else self.ordered
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)


class Scan(ABC):
    """A window computation over the rows that share a key."""

    @abstractmethod
    def over(self, frames: WindowFrames) -> Column:
        """Return the result when ``frames`` covers all rows of the key."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Return the partial aggregate of one slice, used to compute carry values."""

    @abstractmethod
    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        """Return a slice's carry value from the partial aggregates of the key's slices."""

    @abstractmethod
    def over_slice(self, frames: WindowFrames, carry: Column) -> Column:
        """Return the result when ``frames`` covers one slice. A null carry has no effect."""


@dataclass(frozen=True, eq=False)
class _OffsetScan(Scan):
    value: Column
    shift: Callable[[Column], Column]
    at_edge: Callable[[Column, Column], Column]

    @property
    def _boxed(self) -> Column:
        """The value wrapped in an array, to distinguish a null from a missing adjacent row."""
        return F.array(self.value)

    def over(self, frames: WindowFrames) -> Column:
        return self.shift(self.value).over(frames.ordered)

    def summary(self, position: Column) -> Column:
        return self.at_edge(self._boxed, position)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return self.shift(summary).over(slice_frames.ordered)

    def over_slice(self, frames: WindowFrames, carry: Column) -> Column:
        return F.get(F.coalesce(self.shift(self._boxed).over(frames.ordered), carry), 0)


@dataclass(frozen=True, eq=False)
class _RunningScan(Scan):
    value: Column
    reverse: bool
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, frames: WindowFrames) -> Column:
        return self.aggregate(self.value).over(frames.so_far(self.reverse))

    def summary(self, position: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return self.aggregate(summary).over(
            slice_frames.so_far(self.reverse, with_current=False)
        )

    def over_slice(self, frames: WindowFrames, carry: Column) -> Column:
        return self.merge(self.over(frames), carry)


class _NearestNonNullScan(_RunningScan):
    def summary(self, position: Column) -> Column:
        boundary_agg = F.min_by if self.reverse else F.max_by
        return boundary_agg(self.value, F.when(F.isnotnull(self.value), position))


@dataclass(frozen=True, eq=False)
class _GroupAggregateScan(Scan):
    value: Column
    aggregate: Callable[[Column], Column]

    def over(self, frames: WindowFrames) -> Column:
        return self.aggregate(self.value).over(frames.whole())

    def summary(self, position: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return self.aggregate(summary).over(slice_frames.whole())

    def over_slice(self, frames: WindowFrames, carry: Column) -> Column:
        return F.coalesce(carry, self.over(frames))


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def lag(value: ColumnOrName) -> Scan:
    """Return the previous row's value, or null on a key's first row."""
    return _OffsetScan(as_column(value), F.lag, F.max_by)


def lead(value: ColumnOrName) -> Scan:
    """Return the next row's value, or null on a key's last row."""
    return _OffsetScan(as_column(value), F.lead, F.min_by)


def running_sum(value: ColumnOrName, *, reverse: bool = False) -> Scan:
    """Return the inclusive cumulative sum per key, from the last row if ``reverse``."""
    return _RunningScan(as_column(value), reverse, F.sum, _add_ignoring_nulls)


def running_min(value: ColumnOrName, *, reverse: bool = False) -> Scan:
    """Return the inclusive cumulative minimum per key, from the last row if ``reverse``."""
    return _RunningScan(as_column(value), reverse, F.min, F.least)


def row_number() -> Scan:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def forward_fill(value: ColumnOrName) -> Scan:
    """Return the last non-null value at or before the current row."""
    return _NearestNonNullScan(as_column(value), False, _last_non_null, F.coalesce)


def backward_fill(value: ColumnOrName) -> Scan:
    """Return the first non-null value at or after the current row."""
    return _NearestNonNullScan(as_column(value), True, _last_non_null, F.coalesce)


def group_min(value: ColumnOrName) -> Scan:
    """Return the minimum value per key."""
    return _GroupAggregateScan(as_column(value), F.min)


def group_max(value: ColumnOrName) -> Scan:
    """Return the maximum value per key; for a boolean, whether it is true on any row."""
    return _GroupAggregateScan(as_column(value), F.max)


def group_sum(value: ColumnOrName) -> Scan:
    """Return the sum per key."""
    return _GroupAggregateScan(as_column(value), F.sum)


def group_size() -> Scan:
    """Return the row count per key."""
    return group_sum(F.lit(1))
