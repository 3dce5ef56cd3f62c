"""Cleaning transformations applied to multiple columns, selected by name or by type."""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from sojourn.functions.text import without_placeholder


def snake_case(name: str) -> str:
    """Convert a header to ASCII snake case: ``Date d'écrou`` becomes ``date_d_ecrou``."""
    unaccented = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    underscored = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", unaccented)
    return re.sub(r"[^a-z0-9]+", "_", underscored.lower()).strip("_")


def normalise_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; fail if two columns would get the same name."""
    names = [snake_case(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def columns_starting_with(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``."""
    return [name for name in df.columns if name.startswith(prefix)]


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with ``transform(name)`` in a single projection."""
    return df.withColumns({name: transform(name) for name in names})


def clear_placeholders(df: DataFrame) -> DataFrame:
    """Replace the warehouse's placeholder values with null in every string column."""
    return map_columns(df, columns_of_type(df, StringType), without_placeholder)


def timestamps_to_dates(df: DataFrame) -> DataFrame:
    """Cast every timestamp column to a date."""
    return map_columns(
        df, columns_of_type(df, TimestampType, TimestampNTZType), F.to_date
    )
