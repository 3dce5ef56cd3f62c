"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import first_match


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots with the same columns and non-null keys, returning one row per key.

    Returns:
        The key, structs ``old`` and ``new`` with the other columns (null where the row is absent)
        and ``change_type``: ``insert``, ``delete``, ``same`` or ``update``. Nulls compare equal.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    before = old_df.select(*keys, values.alias("old"))
    after = new_df.select(*keys, values.alias("new"))
    change_type = first_match(
        ("old IS NULL", "insert"),
        ("new IS NULL", "delete"),
        ("old = new", "same"),
        default="update",
    )
    return before.join(after, list(keys), "full").withColumn("change_type", change_type)
