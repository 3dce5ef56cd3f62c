"""Table statistics for partition sizing and skew handling, collected in a single scan."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.operators.grouping import PROBED_ROWS_PER_HOT_KEY, hash_key, min_hot_rows
from sojourn.session import get_shuffle_partitions


class Statistics(NamedTuple):
    """JSON-serialisable table statistics.

    Attributes:
        n_rows: The exact row count.
        large_keys: Per key column, the hash and estimated row count of its most frequent values.
        figures: Exact results of the additional requested aggregates, cast to strings.
    """

    n_rows: int
    large_keys: dict[str, list[tuple[int, float]]]
    figures: dict[str, str | None]


def gather_statistics(
    df: DataFrame, keys: Mapping[str, Column], metrics: Mapping[str, Column]
) -> Statistics:
    """Count rows, detect potential hot keys and compute additional aggregates.

    Only the keys of a small sample are shuffled. All other rows fall into one group, which is
    aggregated map-side. Collected keys are capped at the maximum possible number of hot keys: one
    per shuffle partition for each key column.

    Args:
        df: The input table. It is scanned once, reading only the referenced columns.
        keys: Maps each key column to the condition a row must meet to count towards that key.
        metrics: Aggregate expressions over all rows, by name.
    """
    threshold = min_hot_rows(df.sparkSession)
    n_tasks = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, PROBED_ROWS_PER_HOT_KEY / threshold)
    hash_cols = {
        f"_of_{key}": F.when(F.col("_is_probed") & condition, hash_key([key]))
        for key, condition in keys.items()
    }
    metric_exprs = (value.cast("string").alias(name) for name, value in metrics.items())
    counts_df = (
        df.withColumn("_is_probed", F.rand(seed=0) < fraction)
        .withColumns(hash_cols)
        .groupingSets([[], *([col] for col in hash_cols)], *hash_cols)
        .agg(F.grouping_id().alias("_level"), F.count("*").alias("_n"), *metric_exprs)
        .withColumn("_is_total", F.col("_level") == 2 ** len(hash_cols) - 1)
    )
    is_large_key = F.coalesce(*hash_cols).isNotNull() & (
        F.col("_n") > threshold * fraction
    )
    top_rows = (
        counts_df.filter(F.col("_is_total") | is_large_key)
        .orderBy(F.desc("_is_total"), F.desc("_n"))
        .take(1 + len(hash_cols) * n_tasks)
    )
    totals = top_rows[0].asDict() if top_rows else {}
    key_sizes = {
        key: [
            (row[col], row["_n"] / fraction) for row in top_rows if row[col] is not None
        ]
        for key, col in zip(keys, hash_cols, strict=True)
    }
    return Statistics(
        totals.get("_n", 0), key_sizes, {name: totals.get(name) for name in metrics}
    )
