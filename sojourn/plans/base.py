"""Run context shared by all plans: inputs, hot-key statistics and table materialisation."""

import hashlib
import logging
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.concurrency import background
from sojourn.domain.sentences import last_observed_day
from sojourn.domain.terms import CELL, FILE, is_known_cell
from sojourn.functions.logic import all_not_null
from sojourn.operators.grouping import Grouping, min_hot_rows
from sojourn.operators.handover import hand_over
from sojourn.operators.statistics import Statistics, gather_statistics
from sojourn.session import get_shuffle_partitions
from sojourn.settings import Settings
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder, read_manifest, read_table
from sojourn.sources.schemas import SCHEMAS
from sojourn.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

# Lookup tables up to this size on disk are broadcast.
MAX_BROADCAST_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class Table:
    """A published table's name in the output folder and its sort columns."""

    name: str
    order: tuple[str, ...]


def compute_run_fingerprint(extracts: Extracts, settings: Settings) -> str:
    """Hash the input signatures and settings so that stale tables are never reused."""
    signatures = [(name, extracts.signature(name)) for name in SCHEMAS]
    payload = repr((signatures, replace(settings, tables_from="", bucketed=False)))
    return hashlib.sha256(payload.encode()).hexdigest()


def get_sizing_config(spark: SparkSession) -> list[int]:
    """Return the session config values that extract statistics depend on."""
    return [min_hot_rows(spark), get_shuffle_partitions(spark)]


def measure_extract(
    extract: str, rows: DataFrame, stored_by: str | None = None
) -> Statistics:
    """Compute the extract statistics needed by downstream stages.

    Key counts include only the rows that stages group by that key. For the ``stored_by`` bucketing
    key, all rows are counted, since rows with a null key also take up space in a bucket.
    """
    keys = {
        FILE: all_not_null(FILE),
        CELL: all_not_null(CELL),
        "id_ugc_ref": is_known_cell("id_ugc_ref"),
    }
    extract_keys = {
        key: cond for key, cond in keys.items() if key in SCHEMAS[extract].names
    }
    if stored_by:
        extract_keys[stored_by] = F.lit(True)
    metrics = {"dt_max": last_observed_day()} if extract == "sentence_history" else {}
    return gather_statistics(rows, extract_keys, metrics)


@dataclass
class Run:
    """Context for one pipeline run over a set of extracts.

    Attributes:
        extracts: The raw input tables.
        settings: The study parameters.
        output: The output folder. If None, only checkpoints are written.
        only: The tables to publish. If None, all tables are published.
    """

    extracts: Extracts
    settings: Settings
    output: OutputFolder | None = None
    only: Collection[Table] | None = None

    def __post_init__(self) -> None:
        self._statistics: dict[str, Statistics] = {}
        self._groupings: dict[tuple[str, str], Grouping] = {}
        self._locks = {extract: threading.Lock() for extract in SCHEMAS}

    def publishes(self, table: Table) -> bool:
        """Return whether the table is written to, or read from, the output folder."""
        return self.output is not None and (self.only is None or table in self.only)

    def stage(
        self,
        table: Table,
        build: Callable[[], DataFrame],
        groups: Callable[[], Grouping] | None = None,
        *,
        shared: bool = False,
    ) -> DataFrame:
        """Return a table for downstream stages, calling ``build`` and ``groups`` only if needed.

        A published table is returned partitioned by ``groups`` to avoid a downstream shuffle.
        Otherwise it is read from a previous run if available, or else stays a lazy plan, which is
        checkpointed if it is ``shared`` by several stages.
        """
        if not self.publishes(table):
            return self._obtain(table, build, shared=shared)
        load_or_build = partial(self._obtain, table, build)
        return self.output.table(table.name, table.order, load_or_build, groups)

    def share(self, rows: DataFrame, groups: Grouping) -> DataFrame:
        """Materialise rows for reuse, preserving partitioning if the run has an output folder."""
        return hand_over(rows, groups) if self.output else checkpoint(rows)

    def statistics(self, extract: str) -> Statistics:
        """Return an extract's statistics, scanning it once unless a previous run cached them."""
        with self._locks[extract]:
            if extract not in self._statistics:
                self._statistics[extract] = self._recall_or_gather(extract)
        return self._statistics[extract]

    @contextmanager
    def gathering(self, *extracts: str) -> Iterator[None]:
        """Prefetch statistics for later stages in the background while the block runs."""
        with background(self.extracts.spark) as submit:
            for extract in extracts:
                submit(partial(self.statistics, extract))
            yield

    def files_of(self, extract: str) -> Grouping:
        """Return an extract's grouping by custody file."""
        return self._grouping(extract, FILE)

    def cells(self) -> Grouping:
        """Return the grouping of cell versions by cell."""
        return self._grouping("cells", CELL)

    def assigned_cells(self) -> Grouping:
        """Return the grouping of custody states by assigned cell, where the cell is known."""
        return self._grouping("custody_history", "id_ugc_ref")

    def lookup(self, rows: DataFrame, source_extract: str) -> DataFrame:
        """Add a broadcast hint if the source extract, which bounds the size, is small on disk.

        Otherwise the join strategy is left to Spark, which shuffles and splits skewed partitions.
        """
        signature = self.extracts.signature(source_extract)
        can_broadcast = (
            signature is not None and signature.n_bytes <= MAX_BROADCAST_BYTES
        )
        return F.broadcast(rows) if can_broadcast else rows

    @cached_property
    def _stamp(self) -> str:
        return compute_run_fingerprint(self.extracts, self.settings)

    def _obtain(
        self, table: Table, build: Callable[[], DataFrame], *, shared: bool = False
    ) -> DataFrame:
        if self.settings.tables_from:
            spark = self.extracts.spark
            path = f"{self.settings.tables_from}/{table.name}"
            manifest = read_manifest(spark, path)
            if manifest and manifest.get("stamp") == self._stamp:
                return read_table(spark, path)
            logger.warning("%s is missing or outdated and is worked out again", path)
        return checkpoint(build()) if shared else build()

    def _recall_or_gather(self, extract: str) -> Statistics:
        spark = self.extracts.spark
        signature = self.extracts.signature(extract)
        if signature is None:
            return measure_extract(extract, self.extracts[extract])
        if (manifest := self.extracts.receipt(extract)).get(
            "sizing"
        ) == get_sizing_config(spark):
            return Statistics(**manifest["statistics"])
        fingerprint = repr((*signature, *get_sizing_config(spark)))
        prev_path = self.settings.tables_from
        for folder in (
            self.output,
            prev_path and OutputFolder(spark, prev_path, resume=True),
        ):
            if folder and (cached_stats := folder.recall(extract, fingerprint)):
                return Statistics(**cached_stats)
        stats = measure_extract(extract, self.extracts[extract])
        if self.output:
            self.output.remember(extract, fingerprint, stats._asdict())
        return stats

    def _grouping(self, extract: str, key: str) -> Grouping:
        if (extract, key) not in self._groupings:
            n_rows, large_keys, _ = self.statistics(extract)
            grouping = Grouping.from_sizes(
                self.extracts.spark, [key], n_rows, large_keys[key]
            )
            layout = self.extracts.receipt(extract).get("layout")
            if layout and layout["key"] == key:
                grouping = grouping.stored_in(layout["n_buckets"])
            self._groupings.setdefault((extract, key), grouping)
        return self._groupings[extract, key]
