"""Incremental index of long repeated substrings, stored as levels of sparse suffix arrays.

Each batch of documents gets a suffix array, which is merge-joined against the existing levels and
then added using the logarithmic method: two levels with the same number of batches merge into one
(Bentley and Saxe, 1980). There are therefore at most ``log2(batches) + 1`` levels, and a suffix is
rewritten at most that many times.

The arrays store only the suffixes needed to detect long repeats. Every window of ``min_length``
bytes has an *anchor*, the position of its ``depth``-byte substring with the minimum hash (Schleimer
et al., "Winnowing", 2003). Equal windows have equal anchors, so no repeat is missed, while only
about two in ``min_length - depth`` suffixes are kept. They are sorted by their first ``depth`` bytes.

Levels are Parquet tables with the same bucketing and sort order, so scans and merges need no shuffle.
"""

import uuid
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.tables import select_keyed_texts, materialise, temporary_table
from sojourn.llm.tasks import (
    Columns,
    binaries_of,
    rebatch_by_size,
    flatten_to_bytes,
    map_batches,
    run_bounds,
)
from sojourn.operators.grouping import Grouping
from sojourn.sources import files
from sojourn.sources.buckets import BucketLayout

DOC_KEY_SCHEMA = "doc struct<doc_id: long, version: long>"

# A segment is the byte range of consecutive windows that share an anchor, ``lead`` bytes into it.
SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, lead int"
_SEGMENT_COLUMNS = ("doc", "start", "end", "lead")

# Each level has one row per suffix. ``stretch`` holds its segment, or null if it has several,
# all of which have already been recorded as matches.
_LEVEL_SCHEMA = f"suffix binary, stretch struct<{SEGMENT_SCHEMA}>"

_POSITION_BITS = 24
_BLOCK_WINDOWS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    data: np.ndarray, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions in order, and the start of each anchor's first window."""
    anchors = [np.empty(0, np.int64)]
    run_starts = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - min_length + 1, _BLOCK_WINDOWS):
        block = ~(
            data[offset : offset + _BLOCK_WINDOWS + min_length - 1] * _HASH_MULTIPLIER
        )
        hashes = _reduce_sliding_windows(
            block, depth, lambda one, other: one * _HASH_MULTIPLIER ^ other
        )
        ranks = hashes.view(np.int64) & (-1 << _POSITION_BITS) | np.arange(len(hashes))
        min_ranks = _reduce_sliding_windows(ranks, min_length - depth + 1, np.minimum)
        changes = run_bounds(min_ranks)[:-1]
        anchors.append(offset + min_ranks[changes] % 2**_POSITION_BITS)
        run_starts.append(offset + changes)
    anchors = np.concatenate(anchors)
    run_starts = np.concatenate(run_starts)
    changes = run_bounds(anchors)[:-1]
    return anchors[changes], run_starts[changes]


def find_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, row, start and end in concatenated texts of unsigned symbols."""
    anchors, run_starts = _find_anchor_runs(data, min_length, depth)
    rows = np.searchsorted(offsets, anchors, "right") - 1
    starts = np.maximum(run_starts, offsets[rows])
    ends = np.minimum(
        np.append(run_starts, len(data))[1:] + min_length - 1, offsets[rows + 1]
    )
    is_valid = ends - starts >= min_length
    return anchors[is_valid], rows[is_valid], starts[is_valid], ends[is_valid]


def _sample_suffixes(piece: pa.RecordBatch, min_length: int, depth: int) -> Columns:
    """Return the segments of a batch of texts, each with the ``suffix`` at its anchor.

    Periodic text has an anchor in every period, so a segment that duplicates the previous one is
    not indexed. Each run of duplicates becomes one row with a null ``lead``, which marks the whole
    range as repeated.
    """
    data, offsets = flatten_to_bytes(piece["text"])
    anchors, rows, starts, ends = find_segments(data, offsets, min_length, depth)

    raw = data.tobytes()
    is_duplicate = np.zeros(len(rows) + 1, bool)
    is_candidate = (np.diff(rows) == 0) & (np.diff(starts) == np.diff(ends))
    for i in np.flatnonzero(is_candidate):
        is_duplicate[i + 1] = (
            raw[starts[i] : ends[i]] == raw[starts[i + 1] : ends[i + 1]]
        )
    run_starts, run_ends = (
        np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
    )
    indexed = np.flatnonzero(~is_duplicate[:-1])

    emitted = np.append(indexed, run_starts)
    suffixes = sliding_window_view(np.pad(data, (0, depth)), depth)[anchors[emitted]]
    return {
        "doc": piece["doc"].take(rows[emitted]),
        "start": starts[emitted] - offsets[rows[emitted]],
        "end": ends[np.append(indexed, run_ends)] - offsets[rows[emitted]],
        "lead": pa.array(
            (anchors - starts)[emitted], mask=np.arange(len(emitted)) >= len(indexed)
        ),
        "suffix": binaries_of(np.arange(len(emitted) + 1) * depth, suffixes.ravel()),
    }


def _merge_join(one: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two levels on ``suffix``, collecting their segments into ``stretches``."""
    left, right = (
        level.select("suffix", F.array("stretch").alias(name))
        for name, level in (("ours", one), ("theirs", other))
    )
    segments = F.concat(F.coalesce("ours", F.array()), F.coalesce("theirs", F.array()))
    joined = left.join(right.hint("merge"), "suffix", how)
    return joined.select("suffix", segments.alias("stretches"))


class SuffixIndex:
    """A suffix index in a shared directory, opened if it exists and created otherwise.

    A batch is committed when its numbered manifest is written, so an interrupted ``add`` is safe to
    retry. Levels superseded by a merge stay in the directory until the user deletes them.

    Args:
        spark: The Spark session.
        folder: Directory that stores the index.
        min_length: Minimum length in bytes of the repeats to find.
        depth: Number of bytes of each suffix to store and sort by.

    Raises:
        ValueError: If the parameters are out of range or do not match the existing index.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = 400, depth: int = 32
    ):
        if not 1 <= depth <= min_length <= 2**_POSITION_BITS - _BLOCK_WINDOWS:
            raise ValueError(
                "depth must be between 1 and min_length, which must be under 16 MB"
            )
        self._spark, self._folder = spark, folder
        self.min_length, self.depth = min_length, depth
        names = reversed(files.list_names(spark, f"{folder}/manifests"))
        manifests = (
            files.read_json(spark, f"{folder}/manifests/{name}") for name in names
        )
        self._state = next(filter(None, manifests), None) or {
            "parameters": [min_length, depth],
            "n_shards": int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }
        if self._state["parameters"] != [min_length, depth]:
            raise ValueError(
                f"{folder} has min_length and depth {self._state['parameters']}"
            )
        self._shards = BucketLayout(
            spark, _LEVEL_SCHEMA, "suffix", self._state["n_shards"]
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of new documents and record matches within it and with earlier batches."""
        sample = partial(_sample_suffixes, min_length=self.min_length, depth=self.depth)
        sampled = map_batches(
            select_keyed_texts(docs),
            sample,
            f"{SEGMENT_SCHEMA}, suffix binary",
            rebatch_by_size(),
        )
        matches_dir = f"matches-{uuid.uuid4().hex}"
        with temporary_table(sampled) as suffixes:
            unique_segment = F.when(
                F.count("*") == 1, F.first(F.struct(*_SEGMENT_COLUMNS))
            ).alias("stretch")
            entries = (
                suffixes.filter("lead IS NOT NULL")
                .groupBy("suffix")
                .agg(unique_segment)
            )
            name = self._write_level(self._shards.deal(entries))
            materialise(
                self._scan(suffixes, self._read_level(name)),
                f"{self._folder}/{matches_dir}",
            )

        levels, size = list(self._state["levels"]), 1
        while levels and levels[-1][0] == size:
            name = self._merge(levels.pop()[1], name)
            size = 2 * size
        state = self._state | {
            "levels": [*levels, [size, name]],
            "matches": [*self._state["matches"], matches_dir],
        }
        manifest_path = f"{self._folder}/manifests/{len(state['matches']):09d}.json"
        files.write_json(self._spark, manifest_path, state)
        self._state = state

    def matches(self) -> DataFrame:
        """Return every segment with a repeated suffix, as ``SEGMENT_SCHEMA`` rows.

        The result covers all repeated windows and may contain duplicates. A null ``lead`` means
        that the whole segment is repeated.
        """
        paths = [f"{self._folder}/{name}" for name in self._state["matches"]]
        return self._spark.read.schema(SEGMENT_SCHEMA).parquet(*paths)

    def _scan(self, suffixes: DataFrame, new: DataFrame) -> DataFrame:
        key = F.xxhash64("suffix").alias("key")
        indexed = suffixes.filter("lead IS NOT NULL").select(key, *_SEGMENT_COLUMNS)
        duplicate_keys = new.filter("stretch IS NULL").select(key)
        within_batch = Grouping.measure(indexed, "key").attach(
            indexed, duplicate_keys, "left_semi"
        )
        across_batches = (
            _merge_join(new, self._read_level(name), "inner").select(
                F.inline(F.array_compact("stretches"))
            )
            for _, name in self._state["levels"]
        )
        match_dfs = [suffixes.filter("lead IS NULL"), within_batch, *across_batches]
        return reduce(
            DataFrame.union, (df.select(*_SEGMENT_COLUMNS) for df in match_dfs)
        )

    def _merge(self, one: str, other: str) -> str:
        merged = _merge_join(self._read_level(one), self._read_level(other), "full")
        unique_segment = F.when(F.size("stretches") == 1, F.col("stretches")[0])
        return self._write_level(
            merged.select("suffix", unique_segment.alias("stretch"))
        )

    def _write_level(self, entries: DataFrame) -> str:
        name = f"level-{uuid.uuid4().hex}"
        self._shards.write(entries, f"{self._folder}/{name}")
        return name

    def _read_level(self, name: str) -> DataFrame:
        return self._shards.read(f"{self._folder}/{name}")
