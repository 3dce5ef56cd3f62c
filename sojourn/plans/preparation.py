"""Preprocess a delivery once to avoid repeating the same shuffles and scans in every run.

Nearly every job and query starts by computing statistics for a history table and shuffling it by
custody file. A prepared folder stores the same rows bucketed, with their statistics, and replaces
the raw delivery as input. Extracts that share a key are bucketed identically, so joins between
them need no shuffle.
"""

import logging
from functools import partial

from pyspark.sql import SparkSession

from sojourn.concurrency import run_concurrently
from sojourn.domain.terms import CELL, CELL_ORDER, CUSTODY_ORDER, FILE
from sojourn.operators.grouping import Grouping
from sojourn.operators.statistics import Statistics
from sojourn.plans.base import measure_extract, get_sizing_config
from sojourn.sources import files
from sojourn.sources.buckets import estimate_bucket_count
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.prepared import PreparedExtractStore
from sojourn.sources.schemas import SCHEMAS, SchemaError

logger = logging.getLogger(__name__)

# For each extract processed by key: the bucket key, followed by the sort columns.
SORT_ORDERS = {
    "custody_history": (FILE, *CUSTODY_ORDER),
    "sentence_history": (FILE, "dt_debut_situ_penale", "id_situ_penale"),
    "movements": (FILE, "dt_mouvement_reel", "id_mouvement"),
    "custody_start": (FILE, "dt_ecrou_initial"),
    "leave_requests": (FILE, "dt_decision", "id_permission"),
    "cells": (CELL, *CELL_ORDER),
}


def _get_or_compute_statistics(
    extracts: Extracts, name: str, notes: OutputFolder
) -> Statistics:
    """Return an extract's cached statistics, or compute them in one scan and cache them."""
    fingerprint = repr((*extracts.signature(name), *get_sizing_config(extracts.spark)))
    if cached := notes.recall(name, fingerprint):
        return Statistics(**cached)
    stats = measure_extract(name, extracts[name], stored_by=SORT_ORDERS[name][0])
    notes.remember(name, fingerprint, stats._asdict())
    return stats


def _write_extract_if_missing(
    extracts: Extracts,
    name: str,
    measured: dict[str, Statistics],
    prepared: PreparedExtractStore,
) -> str:
    """Write an extract's table unless an up-to-date copy exists, and return its path."""
    spark = extracts.spark
    grouping = None
    metadata = {}
    if name in SORT_ORDERS:
        key, stats = SORT_ORDERS[name][0], measured[name]
        n_rows = max(
            s.n_rows
            for extract, s in measured.items()
            if SORT_ORDERS[extract][0] == key
        )
        key_grouping = Grouping.from_sizes(
            spark, [key], stats.n_rows, stats.large_keys[key]
        )
        grouping = key_grouping.stored_in(estimate_bucket_count(spark, n_rows))
        metadata = {"statistics": stats._asdict(), "sizing": get_sizing_config(spark)}
    fingerprint = repr(
        (
            *extracts.signature(name),
            metadata.get("sizing"),
            grouping and grouping.n_buckets,
        )
    )
    if path := prepared.find(name, fingerprint):
        logger.info("kept %s", path)
        return path
    sort_cols = SORT_ORDERS.get(name, ())
    path = prepared.store(
        name, extracts[name], grouping, sort_cols, stamp=fingerprint, **metadata
    )
    logger.info("wrote %s", path)
    return path


def prepare_delivery(spark: SparkSession, folder: str, output: str) -> dict[str, str]:
    """Write the extracts in ``folder`` to ``output``, which any job or query can use as input.

    No rows are changed or dropped. Hot keys, including the null key if it is as frequent, are
    stored outside the buckets in evenly sized files. Extracts that are already up to date in
    ``output`` are not read again, so the same call resumes an interrupted run or ingests a new
    delivery. Extracts missing from the delivery are no longer available from ``output``.

    Returns:
        A mapping from extract name to table path.

    Raises:
        SchemaError: If no extracts are found or one fails schema validation. Nothing is written
            in either case.
    """
    if files.qualify_path(spark, folder) == files.qualify_path(spark, output):
        raise ValueError("a delivery cannot be prepared in its own folder")
    extracts = Extracts(spark, folder)
    names = [name for name in SCHEMAS if extracts.signature(name) is not None]
    if not names:
        raise SchemaError(f"no extract in {folder}")
    extracts.check(names)

    bucketed_names = [name for name in names if name in SORT_ORDERS]
    cache = OutputFolder(spark, output, resume=True)
    store = PreparedExtractStore(spark, output)
    scans = (
        partial(_get_or_compute_statistics, extracts, name, cache)
        for name in bucketed_names
    )
    stats = dict(zip(bucketed_names, run_concurrently(spark, scans), strict=True))
    writes = (
        partial(_write_extract_if_missing, extracts, name, stats, store)
        for name in names
    )
    paths = dict(zip(names, run_concurrently(spark, writes), strict=True))
    store.make_current(paths)
    return paths
