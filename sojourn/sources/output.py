"""The output directory for a run's tables, reports and diagnostics."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn.concurrency import background, run_concurrently
from sojourn.functions.logic import ColumnOrName
from sojourn.operators.grouping import Grouping
from sojourn.operators.handover import Layout, hand_over, read_grouped, write_grouped
from sojourn.session import estimate_partition_count, get_shuffle_partitions
from sojourn.sources import files
from sojourn.sources.delimited import write_delimited
from sojourn.sources.literal import create_literal_table
from sojourn.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

# Commit marker, written to a table's directory after all its data. Parquet readers ignore it.
MANIFEST_FILE = "_FINISHED.json"


def _sort_globally(
    rows: DataFrame, sort_cols: Sequence[str], n_rows: int | None
) -> DataFrame:
    """Sort globally, using more partitions than the session default if ``n_rows`` requires it."""
    n_partitions = estimate_partition_count(rows.sparkSession, n_rows or 0)
    if n_partitions == get_shuffle_partitions(rows.sparkSession):
        return rows.orderBy(*sort_cols)
    return rows.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def write_data_files(
    rows: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> None:
    """Write zstd Parquet over any existing table. It is uncommitted until it has a manifest."""
    spark = rows.sparkSession
    files.check_replaceable(spark, path)
    if read_manifest(spark, path):
        # Overwriting a directory is not atomic, so invalidate the manifest before any file is lost.
        files.write_json(spark, f"{path}/{MANIFEST_FILE}", None)
    rows.write.mode("overwrite").options(**(options or {})).parquet(
        path, compression="zstd"
    )


def write_manifest(rows: DataFrame, path: str, **details: object) -> None:
    """Commit a table by writing a manifest with its schema and any extra ``details``."""
    manifest = {"schema": rows.schema.jsonValue(), **details}
    files.write_json(rows.sparkSession, f"{path}/{MANIFEST_FILE}", manifest)


def write_table(rows: DataFrame, path: str, **details: object) -> None:
    """Write a table's data files, then its manifest."""
    write_data_files(rows, path)
    write_manifest(rows, path, **details)


def write_bucketed_table(
    rows: DataFrame,
    grouping: Grouping,
    sort_cols: Sequence[str],
    path: str,
    **details: object,
) -> None:
    """Write a bucketed table with each file sorted, then a manifest that records the layout."""
    # An empty part file overwrites any existing table and preserves the schema if it has no rows.
    write_data_files(create_literal_table(rows.sparkSession, rows.schema), path)
    layout = write_grouped(rows, grouping, sort_cols, path)
    write_manifest(rows, path, layout=layout._asdict(), **details)


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Read a table's manifest, returning None if the table is missing or uncommitted."""
    return files.read_json(spark, f"{path}/{MANIFEST_FILE}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, preserving any bucketing. Raise if it is missing or uncommitted."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no finished table at {path}")
    schema = StructType.fromJson(manifest["schema"])
    if "layout" in manifest:
        return read_grouped(spark, path, schema, Layout(**manifest["layout"]))
    return spark.read.schema(schema).parquet(path)


class OutputFolder:
    """Publishes the results of one run and decides which existing tables can be reused.

    Args:
        spark: The session used for writes.
        path: The output directory; defaults to a new one under the shared checkpoint directory.
        stamp: Fingerprint of the run's inputs and settings.
        resume: Whether to reuse committed tables with the same fingerprint.
        keep: Names of tables to reuse if committed, regardless of their fingerprint.
        bucketed: Whether to write grouped tables bucketed instead of range-partitioned.

    Attributes:
        reused: For each table requested so far, whether the existing table was reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        stamp: str | None = None,
        resume: bool = False,
        keep: Collection[str] = (),
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")
        self.reused: dict[str, bool] = {}
        self._stamp = stamp
        self._resume = resume
        self._keep = keep
        self._bucketed = bucketed
        self._start: Callable[[Callable[[], None]], object] | None = None

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Sort and write tables in the background while downstream stages read staged copies.

        On exit, waits for pending writes and deletes the staged copies. Use ``read`` for any
        table that is needed after the block.
        """
        with scratch_scope(self.spark), background(self.spark) as self._start:
            try:
                yield
            finally:
                self._start = None

    def read(self, name: str) -> DataFrame:
        """Read a committed table from the output directory."""
        return read_table(self.spark, f"{self.path}/{name}")

    def has_table(self, name: str) -> bool:
        """Return whether the output directory contains a committed table with this name."""
        return read_manifest(self.spark, f"{self.path}/{name}") is not None

    def table(
        self,
        name: str,
        sort_cols: Sequence[str],
        build: Callable[[], DataFrame],
        get_grouping: Callable[[], Grouping] | None = None,
        *,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Return a table, reusing the existing one or else building it and writing it sorted.

        In bucketed mode, a table with ``get_grouping`` is written once in its existing
        partitioning. Without bucketing, it is sorted globally. Inside ``publishing``, such a table
        is first staged in a scratch copy, which is returned immediately and feeds the sort.
        Otherwise the sort recomputes the steps after the last shuffle to sample its range bounds,
        and the result is read back. ``n_rows``, if known, only sets the number of range partitions.
        For a staged table, it defaults to the row count measured by its grouping.
        """
        path = f"{self.path}/{name}"
        manifest = read_manifest(self.spark, path)
        is_current = bool(
            manifest and self._stamp and manifest.get("stamp") == self._stamp
        )
        reuse = bool(manifest) and (name in self._keep or (self._resume and is_current))
        if reuse and not is_current:
            logger.warning(
                "%s comes from other extracts or settings than this run's", path
            )
            # Downstream tables no longer derive from this run's inputs alone.
            self._stamp = None
        self.reused[name] = reuse
        if reuse:
            logger.info("kept table %s", path)
            return read_table(self.spark, path)

        # The build may reuse a stale table and clear the fingerprint, so read it afterwards.
        df, stamp = build(), self._stamp

        def write_sorted(source_df: DataFrame, row_count: int | None) -> None:
            write_table(
                _sort_globally(source_df, sort_cols, row_count), path, stamp=stamp
            )
            logger.info("wrote table %s", path)

        if get_grouping and self._bucketed:
            write_bucketed_table(df, get_grouping(), sort_cols, path, stamp=stamp)
            logger.info("wrote table %s in buckets", path)
            return read_table(self.spark, path)
        if get_grouping is None or self._start is None:
            write_sorted(df, n_rows)
            return read_table(self.spark, path)
        grouping = get_grouping()
        staged_df = hand_over(df, grouping)
        self._start(partial(write_sorted, staged_df, n_rows or grouping.n_rows))
        return staged_df

    def remember(self, name: str, stamp: str, value: object) -> None:
        """Cache a small JSON value for later runs; ``stamp`` fingerprints all its dependencies."""
        files.write_json(
            self.spark, self._note_path(name), {"stamp": stamp, "value": value}
        )

    def recall(self, name: str, stamp: str) -> object | None:
        """Return the cached value if ``stamp`` matches and reuse is enabled, otherwise None."""
        may_reuse = self._resume or self._keep
        cached = (
            files.read_json(self.spark, self._note_path(name)) if may_reuse else None
        )
        return cached["value"] if cached and cached["stamp"] == stamp else None

    def _note_path(self, name: str) -> str:
        return f"{self.path}/_statistics/{name}.json"

    def report(self, name: str, rows: DataFrame, *sort_cols: ColumnOrName) -> None:
        """Write a report as delimited text, sorted by ``sort_cols`` (all columns by default)."""
        path = f"{self.path}/reports/{name}"
        write_delimited(rows.orderBy(*(sort_cols or rows.columns)), path)
        logger.info("wrote report %s", path)

    def reports(self, **summaries: DataFrame) -> None:
        """Write several reports concurrently, each sorted by all its columns."""
        run_concurrently(
            self.spark, (partial(self.report, *item) for item in summaries.items())
        )

    def diagnostics(self, name: str, metrics: Mapping[str, object]) -> None:
        """Write a computation's diagnostic metrics as JSON and log them."""
        files.write_json(
            self.spark, f"{self.path}/diagnostics/{name}.json", dict(metrics)
        )
        logger.info("%s: %s", name, dict(metrics))
