"""Join strategy selection based on actual row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.bloom import build_bloom_predicate
from sojourn.operators.grouping import Grouping

# This many rows of a few code columns take tens of megabytes on an executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is small enough.

    A larger table is returned unchanged, for a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    n_facts: int | None = None,
) -> DataFrame:
    """Join a narrow, materialised lookup table: broadcast it if small, otherwise salt hot keys.

    ``lookup_df`` is counted unless its row count is given as ``n_facts``.
    """
    if (lookup_df.count() if n_facts is None else n_facts) <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), keys, how)
    return Grouping.measure(df, *keys).attach(df, lookup_df, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, groups: Grouping) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, shuffling almost no unmatched rows.

    ``keys_df`` must be narrow, cheap to re-read and have few rows per key; its other columns are
    added to the result. It is broadcast if small, unless the session disables broadcast joins.
    Otherwise a Bloom filter prunes rows on read, and an exact join removes the false positives.
    """
    if groups.only_hot:
        return groups.attach(df, keys_df)
    (key,), n_keys = groups.keys, keys_df.count()
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and n_keys <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(keys_df), key)
    cast_keys = keys_df.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    candidates = df.filter(build_bloom_predicate(key, cast_keys, n_keys))
    return groups.attach(groups.spread(candidates), keys_df)
