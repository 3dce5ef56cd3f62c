"""Nearest-neighbour candidate lists, refined during both graph construction and graph search.

Each row holds an ``owner``, its candidate ``ids``, their ``distances`` and a ``fresh`` flag per id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sojourn.llm.tasks import (
    Batches,
    Columns,
    expand_ranges,
    lists_of,
    map_arrow_batches,
    run_bounds,
)
from sojourn.session import get_shuffle_partitions

SHORTLIST = "owner long, ids array<long>, distances array<double>, fresh array<boolean>"

# Approximate number of entries a file needs to justify the overhead of a separate task.
_ENTRIES_PER_FILE = 150_000


def pack_rows(
    owners: np.ndarray,
    ids: np.ndarray,
    distances: np.ndarray,
    fresh: np.ndarray | None = None,
) -> Columns:
    """Pack consecutive entries with the same owner into one row. ``fresh`` defaults to all true."""
    bounds = run_bounds(owners)
    return {
        "owner": owners[bounds[:-1]],
        "ids": lists_of(bounds, ids),
        "distances": lists_of(bounds, distances),
        "fresh": lists_of(bounds, np.ones(len(ids), bool) if fresh is None else fresh),
    }


def top_k_indices(
    owners: np.ndarray, ids: np.ndarray, distances: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of each owner's ``size`` nearest entries, ordered by distance, then id."""
    order = np.lexsort((ids, distances, owners))
    bounds = run_bounds(owners[order])
    return order[expand_ranges(bounds[:-1], np.diff(bounds).clip(max=size))[0]]


def _unpack_rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    owners = np.repeat(
        batch["owner"].to_numpy(), batch["ids"].value_lengths().to_numpy()
    )
    return [
        owners,
        *(np.asarray(batch[name].flatten()) for name in ("ids", "distances", "fresh")),
    ]


def merge(shortlists: DataFrame, size: int) -> DataFrame:
    """Merge shortlists into one row per owner with its ``size`` nearest distinct ids.

    An id stays fresh only if all its occurrences for that owner are fresh. An owner may have any
    number of rows, since only its top entries are carried over between batches.
    """

    def keep_top_k(batches: Batches) -> Iterator[Columns]:
        carryover = []
        for batch in batches:
            entries = [
                np.concatenate(parts) for parts in zip(*carryover, _unpack_rows(batch))
            ]
            owners, ids, distances, fresh = entries
            order = np.lexsort((fresh, ids, owners))
            deduped = order[
                np.union1d(run_bounds(ids[order]), run_bounds(owners[order]))[:-1]
            ]
            top_k = deduped[
                top_k_indices(owners[deduped], ids[deduped], distances[deduped], size)
            ]
            is_last_owner = owners[top_k] == owners[-1]
            yield pack_rows(*(values[top_k[~is_last_owner]] for values in entries))
            carryover = [[values[top_k[is_last_owner]] for values in entries]]
        yield from (pack_rows(*entries) for entries in carryover)

    sorted_df = (
        shortlists.filter("size(ids) > 0")
        .repartition("owner")
        .sortWithinPartitions("owner")
    )
    return map_arrow_batches(sorted_df, keep_top_k, SHORTLIST)


def compact(df: DataFrame, n_entries: int) -> DataFrame:
    """Coalesce a small DataFrame into fewer partitions to avoid small-file overhead."""
    n_files = n_entries // _ENTRIES_PER_FILE + 1
    return (
        df.coalesce(n_files)
        if n_files < get_shuffle_partitions(df.sparkSession)
        else df
    )
