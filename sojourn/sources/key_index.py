"""Parquet file layout for point lookups that read about one page per key.

Rows are shuffled by key and sorted by *position* (``_place``): partition ID, then key hash. Each
file covers one position range, recorded in the manifest, so a lookup prunes most files. Within
the remaining files, small pages let Parquet skip unneeded rows using page statistics.
A partition too large for one file is split, so its keys cost one page read in each of its files.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.session import get_shuffle_partitions
from sojourn.sources.output import (
    read_manifest,
    read_table,
    write_data_files,
    write_manifest,
)

# Above this many keys, a full scan costs no more than point lookups.
MAX_SOUGHT_KEYS = 2**16

_PAGE_ROWS = 200

# A scan checks every page against all its ranges, so split lookups into scans with few ranges each.
_RANGES_PER_SCAN = 128
_MAX_SCANS = 32


def write_by_hash(rows: DataFrame, path: str, key: str, **details: object) -> None:
    """Write a table for ``read_by_key_hashes``. Spark sizes the files and splits skewed keys."""
    spark = rows.sparkSession
    n_shards = get_shuffle_partitions(rows.sparkSession)
    balanced_df = rows.withColumn("_key", F.col(key).cast("string")).hint(
        "rebalance", "_key"
    )
    position = F.expr(f"(bigint(pmod(hash(_key), {n_shards})) << 32) + hash(_key)")
    sorted_df = (
        balanced_df.withColumn("_place", position)
        .drop("_key")
        .sortWithinPartitions("_place")
    )
    write_data_files(sorted_df, path, {"parquet.page.row.count.limit": _PAGE_ROWS})
    written_df = spark.read.schema(sorted_df.schema).parquet(path)
    file_stats = []
    if len(written_df.inputFiles()) > 1:
        per_file = written_df.groupBy("_metadata.file_name")
        file_stats = per_file.agg(
            F.min("_place"), F.max("_place"), F.count("*")
        ).collect()
    write_manifest(sorted_df, path, n_shards=n_shards, parts=file_stats, **details)


def collect_key_hashes(keys_df: DataFrame, key: str) -> list[int] | None:
    """Collect the distinct hashes of column ``key``, or return None above ``MAX_SOUGHT_KEYS``."""
    hashes_df = keys_df.select(
        F.hash(F.col(key).cast("string")).alias("hash")
    ).distinct()
    hash_rows = hashes_df.take(MAX_SOUGHT_KEYS + 1)
    return (
        [row.hash for row in hash_rows] if len(hash_rows) <= MAX_SOUGHT_KEYS else None
    )


def _build_range_predicate(positions: Sequence[int]) -> Column:
    """Build a predicate for Parquet page skipping, merging the closest positions into ranges."""
    gaps = sorted(pairwise(positions), key=lambda gap: gap[0] - gap[1])[
        : _RANGES_PER_SCAN - 1
    ]
    bounds = sorted(
        [*positions[:1], *positions[-1:], *(bound for gap in gaps for bound in gap)]
    )
    clauses = (
        f"_place BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(clauses) or "false")


def read_by_key_hashes(
    spark: SparkSession, path: str, hashes: list[int] | None
) -> DataFrame:
    """Read a superset of the rows whose key hash is in ``hashes``, or all rows if it is None."""
    table_df = read_table(spark, path)
    manifest = read_manifest(spark, path)
    if hashes is None or "parts" not in manifest:
        return table_df
    positions = sorted(
        (key_hash % manifest["n_shards"] << 32) + key_hash for key_hash in hashes
    )
    if not (file_stats := manifest["parts"]):
        return table_df.filter(_build_range_predicate(positions))
    if len(positions) * _PAGE_ROWS > sum(n_rows for *_, n_rows in file_stats):
        return table_df

    scans = [table_df.limit(0)]
    batch_size = max(_RANGES_PER_SCAN, len(positions) // _MAX_SCANS + 1)
    for offset in range(0, len(positions), batch_size):
        batch = positions[offset : offset + batch_size]
        paths = [
            f"{path}/{name}"
            for name, low, high, _ in file_stats
            if bisect_left(batch, low) < bisect_right(batch, high)
        ]
        if paths:
            scans.append(
                spark.read.schema(table_df.schema)
                .parquet(*paths)
                .filter(_build_range_predicate(batch))
            )
    return reduce(DataFrame.union, scans)
