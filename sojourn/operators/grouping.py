"""Skew-aware per-key windows, joins and deduplication that split hot keys across tasks.

Almost every step of a longitudinal analysis runs per key. While groups are small, a whole chain of
such steps reuses one shuffle. Once a key is too large for one task, the same steps must split it.
A ``Grouping`` is measured once per source table and selects the strategy for each step. Both
strategies give the same result, and neither drops rows.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import wraps
from typing import Concatenate, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators.scans import WindowFrames, Scan
from sojourn.session import (
    fits_one_task,
    estimate_partition_count,
    get_shuffle_partitions,
)
from sojourn.sources.scratch import checkpoint

# Session config: a key with at most this many rows is never worth splitting.
MIN_HOT_ROWS_CONF = "spark.sojourn.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 250_000

# Expected number of sampled rows for a key at the hot key threshold.
PROBED_ROWS_PER_HOT_KEY = 400

# Slices are hash-partitioned across tasks, which only balances with several slices per task.
_SLICES_PER_TASK = 4

# Maximum slices for the smallest hot key, so that each is large enough to justify a task.
_SLICES_PER_SMALL_HOT_KEY = 10

# Maps each ``Grouping.rejoin`` result to the keys it was split by and its non-hot and hot parts.
_split_cache: WeakKeyDictionary = WeakKeyDictionary()

Arguments = ParamSpec("Arguments")


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split in this session."""
    return max(1, int(spark.conf.get(MIN_HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS))))


def hash_key(columns: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that the result does not depend on their types."""
    return F.xxhash64(*(F.col(name).cast("string") for name in columns))


def _hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    return max(min_hot_rows(spark), n_rows // get_shuffle_partitions(spark))


@dataclass(frozen=True)
class Grouping:
    """Key columns and their hot keys: the values with too many rows for one task.

    Attributes:
        measured: The key columns whose group sizes are known.
        hot: Hashes of the hot keys, from ``hash_key``.
        n_slices: Total number of slices that the rows of all hot keys are split into.
        finer: Additional key columns that subdivide the measured keys.
        only_hot: Whether the rows have already been filtered to hot keys.
        n_rows: Row count of the measured table, if any.
        n_buckets: Bucket count of that table, if it is bucketed by the key.
    """

    measured: tuple[str, ...]
    hot: frozenset[int] = frozenset()
    n_slices: int = 0
    finer: tuple[str, ...] = ()
    only_hot: bool = False
    n_rows: int | None = field(default=None, compare=False)
    n_buckets: int | None = field(default=None, compare=False)

    @classmethod
    def bounded(cls, *keys: str) -> "Grouping":
        """Create a grouping whose groups are always small, such as one row per day or per code."""
        return cls(keys)

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Grouping":
        """Detect the keys that hold more than one shuffle partition's share of ``df``.

        There cannot be more such keys than partitions, which bounds what the driver collects.
        Sizes are estimated from a sample of the key columns and affect only the plan, never the
        result. The grouping is also valid for any table derived from ``df`` without fan-out.
        """
        spark = df.sparkSession
        n_rows = df.count()
        sizes = []
        threshold = _hot_key_threshold(spark, n_rows)
        if n_rows > threshold:
            fraction = min(1.0, PROBED_ROWS_PER_HOT_KEY / threshold)
            sample = df.select(*keys).sample(fraction, seed=0)
            estimates = sample.groupBy(hash_key(keys)).agg(
                (F.count("*") / fraction).alias("size")
            )
            sizes = estimates.filter(F.col("size") > threshold).collect()
        return cls.from_sizes(spark, keys, n_rows, sizes)

    @classmethod
    def from_sizes(
        cls,
        spark: SparkSession,
        keys: Sequence[str],
        n_rows: int,
        sizes: Iterable[tuple[int, float]],
    ) -> "Grouping":
        """Create a grouping from the ``hash_key`` and row count of a table's largest keys."""
        threshold = _hot_key_threshold(spark, n_rows)
        hot_sizes = {key_hash: size for key_hash, size in sizes if size > threshold}
        max_slices = math.ceil(
            sum(hot_sizes.values()) / min_hot_rows(spark) * _SLICES_PER_SMALL_HOT_KEY
        )
        n_slices = min(max_slices, get_shuffle_partitions(spark) * _SLICES_PER_TASK)
        return cls(tuple(keys), frozenset(hot_sizes), n_slices, n_rows=n_rows)

    @property
    def keys(self) -> list[str]:
        """All key columns."""
        return [*self.measured, *self.finer]

    def and_by(self, *columns: str) -> "Grouping":
        """Return a copy with extra key columns; subgroups of a hot key are treated as hot."""
        return replace(self, finer=(*self.finer, *columns))

    def stored_in(self, n_buckets: int) -> "Grouping":
        """Return a copy that records the table's bucket count, which derived tables inherit."""
        return replace(self, n_buckets=n_buckets)

    def summarised(self) -> "Grouping":
        """Return a copy with no hot keys, for a table with only a few rows per key."""
        return replace(self, hot=frozenset())

    def including(self, other: "Grouping") -> "Grouping":
        """Merge the groupings of two tables; a key is hot if it is hot in either."""
        n_slices = max(self.n_slices, other.n_slices)
        return Grouping(self.measured, self.hot | other.hot, n_slices, self.finer)

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame, "Grouping"], DataFrame]
    ) -> DataFrame:
        """Apply a per-key ``transform`` to non-hot and hot keys separately and union the results.

        Non-hot keys keep their single shuffle, and only hot rows incur the cost of splitting.
        When a result is passed back in, its two parts are reused without filtering again.
        """
        if not self.hot or self.only_hot:
            return transform(df, self)
        non_hot_df, hot_df = self.split(df)
        non_hot_df = transform(non_hot_df, self.summarised())
        return self.rejoin(non_hot_df, transform(hot_df, replace(self, only_hot=True)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into non-hot and hot rows. The grouping must have at least one hot key."""
        split_by, parts = _split_cache.get(df, (None, None))
        if split_by == (self.measured, self.hot):
            return parts
        return df.filter(~self._is_hot()), df.filter(self._is_hot())

    def rejoin(self, non_hot_df: DataFrame, hot_df: DataFrame) -> DataFrame:
        """Union both parts, recording them so ``split`` can return them with their partitioning."""
        df = non_hot_df.unionByName(hot_df)
        _split_cache[df] = (self.measured, self.hot), (non_hot_df, hot_df)
        return df

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition a large table by key so that rows per task stay bounded as it grows.

        Spark coalesces partitions by compressed size, which can leave a task with millions of rows
        that it buffers once per sort. An explicit partition count is not coalesced, and
        downstream steps reuse this shuffle instead of adding their own. Tables that are small,
        unmeasured or bucketed, and those with hot keys, are returned unchanged.
        """
        if self.hot or self.n_buckets or fits_one_task(self.n_rows or 0):
            return df
        return df.repartition(
            estimate_partition_count(df.sparkSession, self.n_rows), *self.measured
        )

    def distinct(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Deduplicate rows, assuming that those with the same key and ``order`` are identical.

        Without hot keys, a window drops adjacent duplicates, using a sort that the next step needs
        anyway. With hot keys, duplicates are combined map-side before a shuffle on all columns.
        """
        if self.hot:
            return df.distinct()
        window = WindowFrames(self.keys, order).ordered
        is_first_copy = F.rank().over(window) == F.row_number().over(window)
        return (
            self.spread(df)
            .withColumn("_first", is_first_copy)
            .filter("_first")
            .drop("_first")
        )

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key, salting the hot keys.

        Args:
            df: The table whose keys may be hot.
            lookup_df: A table with the key columns and a bounded number of rows per key.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"facts cannot be attached with a {how} join")
        if self.finer:
            raise ValueError(
                "a hot key may have any number of subgroups; measure them instead"
            )
        if not self.hot:
            return df.join(lookup_df, self.keys, how)
        if self.only_hot:
            # Safe to broadcast: few rows per key, and at most one hot key per shuffle partition.
            return df.join(
                F.broadcast(lookup_df.filter(self._is_hot())), self.keys, how
            )
        n_salts = F.when(self._is_hot(), self.n_slices).otherwise(1)
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def scan(
        self, df: DataFrame, order: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """Add one column per scan, computed as a window function over each key's rows.

        Args:
            df: A table with the key and order columns.
            order: Columns that sort a key's rows, ascending with nulls first. They should leave
                no ties. Scans over the whole group need no order.
            scans: The new columns by name; see ``sojourn.operators.scans``.
        """
        if self.hot:
            return self._scan_in_slices(df, order, scans)
        frames = WindowFrames(self.keys, order)
        return df.withColumns({name: scan.over(frames) for name, scan in scans.items()})

    def _is_hot(self) -> Column:
        return hash_key(self.measured).isin(*sorted(self.hot))

    def _slice(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Range-partition hot keys into even slices, numbered in ``_slice``; other keys get -1."""
        is_hot = F.lit(True) if self.only_hot else self._is_hot()
        range_cols = order or [F.hash(*df.columns)]
        partitioned = df.filter(is_hot).repartitionByRange(
            self.n_slices, *self.keys, *range_cols
        )
        sliced = partitioned.withColumn("_slice", F.spark_partition_id())
        # Range bounds are non-deterministic, so checkpoint to give all readers the same slices.
        return checkpoint(
            sliced.unionByName(df.filter(~is_hot).withColumn("_slice", F.lit(-1)))
        )

    def _scan_in_slices(
        self, df: DataFrame, order: Sequence[str], scans: Mapping[str, Scan]
    ) -> DataFrame:
        sliced = self._slice(df, order)
        slice_key = [*self.keys, "_slice"]
        summaries = (
            sliced.filter("_slice >= 0")
            .groupBy(*slice_key)
            .agg(
                *(
                    s.summary(F.struct(*order)).alias(f"_of_{name}")
                    for name, s in scans.items()
                )
            )
        )
        key_frames = WindowFrames(self.keys, ["_slice"])
        carry_cols = [
            s.carry(F.col(f"_of_{name}"), key_frames).alias(name)
            for name, s in scans.items()
        ]
        carry_df = summaries.select(
            F.struct(*slice_key).alias("_carry_to"),
            F.struct(*carry_cols).alias("_carry"),
        )
        if not self.finer:
            # Safe to broadcast: one row per range, plus one per hot key that starts mid-range.
            carry_df = F.broadcast(carry_df)
        slice_frames = WindowFrames(slice_key, order)
        values = {
            name: s.over_slice(slice_frames, F.col("_carry")[name])
            for name, s in scans.items()
        }
        return (
            sliced.join(carry_df, F.struct(*slice_key) == F.col("_carry_to"), "left")
            .withColumns(values)
            .drop("_slice", "_carry_to", "_carry")
        )


def key_by_key(
    rule: Callable[Concatenate[DataFrame, Grouping, Arguments], DataFrame],
) -> Callable[Concatenate[DataFrame, Grouping, Arguments], DataFrame]:
    """Decorate a function of ``(df, grouping, ...)`` that processes each key independently.

    It is then applied to non-hot and hot keys separately through ``Grouping.apart``.
    """

    @wraps(rule)
    def wrapper(
        df: DataFrame,
        groups: Grouping,
        /,
        *args: Arguments.args,
        **kwargs: Arguments.kwargs,
    ) -> DataFrame:
        return groups.apart(
            df, lambda part, part_groups: rule(part, part_groups, *args, **kwargs)
        )

    return wrapper
