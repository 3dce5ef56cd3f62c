"""Conditional and recoding expressions with explicit null handling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_condition(condition: Column | str) -> Column:
    """Parse a SQL predicate or return a ``Column`` unchanged, like ``DataFrame.where``."""
    return F.expr(condition) if isinstance(condition, str) else condition


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(as_condition(condition), F.lit(False))


def if_else_nullable(
    condition: Column | str, if_true: object, if_false: object
) -> Column:
    """Choose between ``if_true`` and ``if_false``, returning null if the condition is null."""
    condition = as_condition(condition)
    return F.when(condition, if_true).when(~condition, if_false)


def first_match(*rules: tuple[Column | str, object], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, otherwise ``default``."""
    (condition, value), *remaining_rules = rules
    result = F.when(as_condition(condition), value)
    for condition, value in remaining_rules:
        result = result.when(as_condition(condition), value)
    return result if default is None else result.otherwise(default)


def recode(column: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(lookup, as_column(column))


def null_if_in(column: ColumnOrName, values: Iterable[object]) -> Column:
    """Replace any of ``values`` in the column with null."""
    column = as_column(column)
    return F.when(~column.isin(*values), column)


def greatest_strict(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the greater of two values. Unlike ``greatest``, return null if either is null."""
    return F.when(all_not_null(left, right), F.greatest(left, right))


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this allows Parquet predicate pushdown."""
    return all_of(map(F.isnotnull, columns))
