"""Persisted counts that are updated incrementally per micro-batch rather than fully recomputed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import row_sum
from sojourn.sources.keyed_table import KeyedTable
from sojourn.sources.scratch import checkpoint
from sojourn.streaming.runner import process_available_batches


class IncrementalCounts:
    """Per-group counts of the rows matching each condition. All-zero groups are omitted.

    Args:
        template_df: A DataFrame with the schema of the rows to count. Its data is not read.
        path: The storage location of the counts.
        by: The grouping columns.
        conditions: Maps each count column name to the condition a row must meet to be counted.
    """

    def __init__(
        self, template_df: DataFrame, path: str, by: Sequence[str], **conditions: Column
    ):
        self._by = by
        self._conditions = conditions
        self._table = KeyedTable(
            template_df.sparkSession,
            path,
            by,
            self._sum(self._mark(template_df, 1)).schema,
        )

    def adjust(
        self, version: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Apply added and removed rows to the counts, unless this version is already stored."""
        deltas = self._mark(added, 1).unionByName(self._table.read(before=version))
        if removed is not None:
            deltas = deltas.unionByName(self._mark(removed, -1))
        self._table.replace(
            self._sum(deltas).filter(row_sum(self._conditions) > 0), version
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()

    def _mark(self, df: DataFrame, sign: int) -> DataFrame:
        deltas = {
            name: F.when(cond, sign).otherwise(0)
            for name, cond in self._conditions.items()
        }
        return df.withColumns(deltas).select(*self._by, *deltas)

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._by).agg(
            *(F.sum(name).alias(name) for name in self._conditions)
        )


def upsert_and_update_counts(
    batch_df: DataFrame,
    version: int,
    deduplicate: Callable[[DataFrame], DataFrame],
    target_table: KeyedTable,
    counts: IncrementalCounts,
) -> None:
    """Deduplicate a batch against the stored rows, upsert the result and update the counts.

    Both tables are computed from their previous versions, so a batch that failed between the two
    writes can be replayed safely.

    Args:
        batch_df: The incoming rows, possibly several per key.
        version: The batch ID.
        deduplicate: Reduces a DataFrame to one row per key.
        target_table: The table holding the current row for each key.
        counts: The counts over ``target_table``.
    """
    incoming = checkpoint(deduplicate(batch_df))
    existing = checkpoint(target_table.rows_for(incoming, before=version))
    merged = deduplicate(incoming.unionByName(existing))
    counts.adjust(version, added=merged, removed=existing)
    target_table.merge(merged, version=version)


def count_distinct_rows(
    stream: DataFrame, folder: str, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Process available batches and return per-group counts of distinct rows.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    Spark logs that timestamp, so a replayed batch flags the same rows as new.
    """
    distinct_rows = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _new"))
    )
    counts = IncrementalCounts(stream, f"{folder}/table", by, **conditions)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.adjust(batch_id, added=checkpoint(batch_df.filter("_new")))

    process_available_batches(distinct_rows, folder, write_batch)
    return counts.read()
