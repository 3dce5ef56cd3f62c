"""A sharded cuckoo filter for digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each digest is stored as a 16-bit fingerprint in one of two four-slot buckets. There are no false
negatives, and the false positive rate is about 1 in 10,000. Unlike a Bloom filter, it supports
deletion.

Shards have a fixed size, so task memory is independent of corpus size. Digests cannot be recovered
from fingerprints, so on overflow the filter is rebuilt with more shards from the stored digests.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.llm.tables import materialise
from sojourn.llm.tasks import lists_of, prepare_workers

SHARD_SCHEMA = "shard long, slots binary"
_RESULT_SCHEMA = f"{SHARD_SCHEMA}, n_keys long, digest array<binary>, row array<long>, is_hit array<boolean>"

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_KICKS = 500

# Leave headroom: inserts start to fail at a load factor of about 95%, and shards fill unevenly.
_MAX_LOAD = 0.85

_log = logging.getLogger(__name__)


class Shard:
    """A single fingerprint table. Operations take 64-bit hashes and return a boolean hit mask."""

    def __init__(self, n_buckets: int, packed: bytes | None = None):
        buffer = bytearray(packed or 2 * n_buckets * _SLOTS_PER_BUCKET)
        self.slots = np.frombuffer(buffer, "<u2").reshape(n_buckets, _SLOTS_PER_BUCKET)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership without modifying the shard."""
        fingerprints, buckets = self._locate(keys)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert a fingerprint for every key, evicting others to their alternate bucket as needed.

        Raises:
            OverflowError: If the eviction limit is reached. The shard is left in an invalid state.
        """
        is_hit, (fingerprints, buckets) = self.probe(keys), self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return is_hit
            target_buckets, key_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[target_buckets] == _EMPTY_SLOT
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets))
            slot_idx = target_buckets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), random_slots
            )
            fingerprints[key_idx], self.slots[slot_idx] = (
                self.slots[slot_idx],
                fingerprints[key_idx],
            )
            buckets[key_idx] = self._other(target_buckets, fingerprints[key_idx])
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                buckets[fingerprints != _EMPTY_SLOT],
            )
        raise OverflowError("no free slot within reach")

    def admit(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys if absent, as if sequentially: a key may match an earlier key's entry."""
        fingerprints, buckets = self._locate(keys)
        dedup_keys = (
            np.minimum(buckets, self._other(buckets, fingerprints)) << 16 | fingerprints
        )
        first_idx = np.unique(dedup_keys, return_index=True)[1]
        is_hit = np.ones(len(keys), bool)
        is_hit[first_idx] = self.probe(keys[first_idx])
        self.insert(keys[~is_hit])
        return is_hit

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Remove one fingerprint per key. Each key must have been inserted previously."""
        is_hit = self.probe(keys)
        while len(keys := keys[self.probe(keys)]):
            fingerprints, buckets = self._locate(keys)
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            offsets = (self.slots[buckets] == fingerprints[:, None]).argmax(axis=1)
            slot_idx, key_idx = np.unique(
                buckets * _SLOTS_PER_BUCKET + offsets, return_index=True
            )
            self.slots.flat[slot_idx] = _EMPTY_SLOT
            keys = np.delete(keys, key_idx)
        return is_hit

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(keys & 0xFFFF, _EMPTY_SLOT + 1), (keys >> 16) % len(
            self.slots
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket. The mapping is its own inverse."""
        return ((fingerprints * 0x5BD1E995 >> 12) - buckets) % len(self.slots)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == fingerprints[:, None]).any(axis=1)


Step = Callable[[Shard, np.ndarray], np.ndarray]


def _run_step(
    step: Step, n_buckets: int, layout: pa.Schema, stored: pa.Table, keys: pa.Table
) -> pa.Table:
    """Apply ``step`` to one shard with keys sorted by ``row``; ``slots`` is null on overflow."""
    shard, keys = Shard(n_buckets, *stored["slots"].to_pylist()), keys.sort_by("row")
    try:
        is_hit = step(shard, keys["hash"].to_numpy())
    except OverflowError:
        return pa.Table.from_pylist([{}], layout)
    per_key_arrays = (
        keys["digest"].combine_chunks(),
        keys["row"].combine_chunks(),
        is_hit,
    )
    columns = [
        (keys if len(keys) else stored)["shard"][:1],
        [shard.slots.tobytes()],
        [np.count_nonzero(shard.slots)],
        *(lists_of([0, len(keys)], values) for values in per_key_arrays),
    ]
    return pa.table(columns, layout.names).cast(layout)


@dataclass(frozen=True)
class CuckooFilter:
    """An immutable filter snapshot. Key DataFrames have a binary ``digest`` and a ``row`` number.

    Attributes:
        shards: The shards used so far, with schema ``SHARD_SCHEMA``.
        n_shards: The number of shards.
        n_buckets: The number of buckets per shard.
        n_keys: The total number of fingerprints across all shards.
    """

    shards: DataFrame
    n_shards: int
    n_buckets: int
    n_keys: int = 0

    def probe(self, keys: DataFrame) -> DataFrame:
        """Test the keys for membership and return them with an ``is_hit`` column."""
        return self._apply(Shard.probe, keys)[1]

    def admit(
        self, keys: DataFrame, stored: DataFrame
    ) -> tuple["CuckooFilter", DataFrame]:
        """Insert keys if absent, and return the updated filter and the keys with ``is_hit``.

        Among duplicate digests, only the one with the lowest ``row`` can miss. ``stored`` holds
        every ``digest`` currently in the filter, and is only read if the filter must be resized.
        """
        return self._with_room(Shard.admit, keys, stored)

    def insert(self, digests: DataFrame, stored: DataFrame) -> "CuckooFilter":
        """Return a filter with all digests added, even hits; they must be distinct and new."""
        return self._with_room(Shard.insert, _as_keys(digests), stored)[0]

    def delete(self, digests: DataFrame) -> "CuckooFilter":
        """Return a filter with the digests removed; they must be distinct and in the filter."""
        return self._apply(Shard.delete, _as_keys(digests))[0]

    def _with_room(
        self, step: Step, keys: DataFrame, stored: DataFrame
    ) -> tuple["CuckooFilter", DataFrame]:
        """Apply an insertion step, doubling the shard count on projected or actual overflow."""
        n_shards = self.n_shards
        projected_keys = self.n_keys + keys.count()
        while (
            projected_keys > _MAX_LOAD * n_shards * self.n_buckets * _SLOTS_PER_BUCKET
        ):
            n_shards *= 2
        while True:
            try:
                return self._resized(n_shards, stored)._apply(step, keys)
            except OverflowError:
                n_shards *= 2

    def _resized(self, n_shards: int, stored: DataFrame) -> "CuckooFilter":
        if n_shards == self.n_shards:
            return self
        _log.info(
            "rebuilding the filter of %d digests with %d shards", self.n_keys, n_shards
        )
        empty = CuckooFilter(self.shards.limit(0), n_shards, self.n_buckets)
        return empty._apply(Shard.insert, _as_keys(stored))[0] if self.n_keys else empty

    def _apply(self, step: Step, keys: DataFrame) -> tuple["CuckooFilter", DataFrame]:
        prepare_workers(keys.sparkSession)
        arrow_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
        run_step = partial(_run_step, step, self.n_buckets, arrow_schema)
        sharded_keys = keys.select(
            F.pmod(F.xxhash64("digest", F.lit("shard")), F.lit(self.n_shards)).alias(
                "shard"
            ),
            F.xxhash64("digest").alias("hash"),
            "digest",
            "row",
        )
        cogrouped = self.shards.groupBy("shard").cogroup(sharded_keys.groupBy("shard"))
        result = materialise(
            cogrouped.applyInArrow(
                lambda shard, batch: run_step(shard, batch), _RESULT_SCHEMA
            )
        )
        n_keys, n_overflowed = result.agg(
            F.sum("n_keys"), F.count_if(F.isnull("slots"))
        ).first()
        if n_overflowed:
            raise OverflowError(f"{n_overflowed} of {self.n_shards} shards are full")
        updated_filter = replace(
            self, shards=result.select("shard", "slots"), n_keys=n_keys or 0
        )
        return updated_filter, result.select(
            F.inline(F.arrays_zip("digest", "row", "is_hit"))
        )


def _as_keys(digests: DataFrame) -> DataFrame:
    return digests.selectExpr("digest", "0L AS row")
