"""Exact substring deduplication: remove all long repeats from a corpus. See ``suffix_index``.

The index returns segments with matching anchors. Two windows around such anchors are equal if the
texts match far enough to the right and to the left. Segments are therefore sorted in both
directions, and their longest common prefix (LCP) arrays resolve all windows at each anchor offset.

A passage may occur any number of times, so segments are compared in sorted batches of bounded size.
A group that may cross a batch boundary goes to the next pass under a more selective key: the digest
of all bytes shared by a band of its windows. In the final pass each band is a single window, so a
count identifies the duplicates.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.suffix_index import (
    DOC_KEY_SCHEMA,
    SEGMENT_SCHEMA,
    SuffixIndex,
    find_segments,
)
from sojourn.llm.tables import (
    total_span_length,
    select_keyed_texts,
    evaluate_once,
    materialise,
    merge_ranges,
    replace_byte_ranges,
    select_texts,
)
from sojourn.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_size,
    flatten_to_bytes,
    map_batches,
    map_arrow_batches,
)
from sojourn.llm.words import RangeHasher, combine_hashes
from sojourn.operators.grouping import Grouping
from sojourn.sources.buckets import BucketLayout
from sojourn.sources.scratch import new_scratch_path, temporary_folder

_DIGEST_BYTES = 16


@dataclass(frozen=True)
class _WindowLayout:
    """Window and key lengths for a segment's ``data``. Each window contains the key at ``lead``."""

    window: int
    key: int

    @property
    def n_offsets(self) -> int:
        """Number of possible key offsets within a window."""
        return self.window - self.key + 1


def _ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each row of bytes, and the LCP array indexed by rank."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return np.argsort(order), np.append(0, lcp)


def _find_repeated_windows(
    segments: list[bytes],
    leads: np.ndarray,
    has_duplicate: np.ndarray,
    layout: _WindowLayout,
) -> np.ndarray:
    """Align distinct segments on their keys and return a mask of repeated windows, left to right."""
    max_offset = layout.n_offsets - 1
    padded = (
        (bytes(max_offset - lead) + data).ljust(max_offset + layout.window, b"\0")
        for data, lead in zip(segments, leads.tolist())
    )
    aligned = np.frombuffer(b"".join(padded), np.uint8).reshape(len(segments), -1)
    right_rank, right_lcp = _ranks_and_lcp(aligned[:, max_offset:])
    left_rank, left_lcp = _ranks_and_lcp(aligned[:, max_offset::-1])
    min_offsets = leads + layout.window - np.array([len(data) for data in segments])

    is_repeated = np.zeros((len(segments), layout.n_offsets), bool)
    for offset in range(min_offsets.min(), leads.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= leads))
        right_groups = np.cumsum(right_lcp < layout.window - offset)[right_rank[rows]]
        left_groups = np.cumsum(left_lcp <= offset)[left_rank[rows]]
        is_shared = pd.Index(right_groups << 32 | left_groups).duplicated(keep=False)
        is_repeated[rows, max_offset - offset] = is_shared | has_duplicate[rows]
    return is_repeated


def _split_into_bands(
    data: bytes, lead: int, layout: _WindowLayout, width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Group a segment's windows by offset and yield each band's start, lead and re-keyed data."""
    last_start = len(data) - layout.window
    for band in range((lead - last_start) // width, lead // width + 1):
        core_start = lead - band * width
        core_end = core_start + layout.window - width + 1
        start = max(0, core_start - width + 1)
        digest = hashlib.blake2b(
            data[core_start:core_end], digest_size=_DIGEST_BYTES
        ).digest()
        tail = data[core_end : core_start + layout.window]
        yield start, core_start - start, data[start:core_start] + digest + tail


def _find_repeated_ranges(
    batches: Batches,
    layout: _WindowLayout,
    width: int,
    min_length: int,
    batch_bytes: int,
) -> Iterator[Columns]:
    """Yield repeated ranges (null ``data``) and bands of groups that may cross a batch boundary."""
    for batch in rebatch_by_size("data", batch_bytes)(batches):
        encoded = batch["data"].dictionary_encode()
        segments, segment_ids = (
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
        )
        _, first_rows, counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        starts, leads = batch["start"].to_numpy(), batch["lead"].to_numpy()

        is_repeated = _find_repeated_windows(
            segments, leads[first_rows], counts > 1, layout
        )[segment_ids]
        rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
        positions = (starts + leads)[rows] - (layout.n_offsets - 1) + edges
        yield {
            "doc": batch["doc"].take(rows[::2]),
            "start": positions[::2],
            "end": positions[1::2] - 1 + min_length,
            "lead": pa.nulls(len(rows) // 2),
            "data": pa.nulls(len(rows) // 2),
        }

        keys = [
            data[lead : lead + layout.key]
            for data, lead in zip(segments, leads[first_rows])
        ]
        boundary_keys = {keys[segment_ids[0]], keys[segment_ids[-1]]}
        deferred_bands = (
            (row, starts[row] + start, lead, data)
            for row, segment, key in zip(first_rows, segments, keys)
            if key in boundary_keys
            for start, lead, data in _split_into_bands(
                segment, int(leads[row]), layout, width
            )
        )
        rows, *values = zip(*deferred_bands)
        columns = {"doc": batch["doc"].take(list(rows)), "end": pa.nulls(len(rows))}
        yield columns | dict(zip(("start", "lead", "data"), values))


def _with_segment_data(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. A duplicate row gets each of its segments once."""

    def extract_segments(text: Column) -> Column:
        def with_data(span: Column) -> Column:
            return span.withField(
                "data",
                F.substring(text, span["start"] + 1, span["end"] - span["start"]),
            )

        return F.transform("own", with_data)

    doc_segments = segments.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end", "lead")).alias("own")
    )
    return texts.join(doc_segments, "doc").select(
        "doc", F.inline(evaluate_once(F.col("text").cast("binary"), extract_segments))
    )


def find_repeated_spans(
    index: SuffixIndex, texts: DataFrame, batch_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Return the maximal byte ``spans`` covered by repeated windows, for each ``doc`` that has any.

    Args:
        index: Suffix index of the corpus.
        texts: All indexed documents, as returned by ``select_keyed_texts``.
        batch_bytes: Bytes of segment data that a task compares at once.
    """
    matches = index.matches()
    ranges = matches.where("lead IS NULL").drop("lead")
    pending = _with_segment_data(matches.where("lead IS NOT NULL"), texts)
    layout = _WindowLayout(index.min_length, index.depth)
    with temporary_folder(texts.sparkSession, "repeats") as temp_dir:
        for step, width in enumerate((math.isqrt(layout.n_offsets), 1)):
            key = F.substring("data", F.col("lead") + 1, layout.key)
            sort_keys = [key, F.xxhash64("data"), F.xxhash64("doc", "start")]
            sorted_df = pending.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
            compare = partial(
                _find_repeated_ranges,
                layout=layout,
                width=width,
                min_length=index.min_length,
                batch_bytes=batch_bytes,
            )
            compared_df = map_arrow_batches(
                sorted_df, compare, f"{SEGMENT_SCHEMA}, data binary"
            )
            result_df = materialise(compared_df, f"{temp_dir}/{step}")
            ranges = ranges.union(
                result_df.where("lead IS NULL").select(*ranges.columns)
            )
            pending = result_df.where("lead IS NOT NULL")
            layout = _WindowLayout(_DIGEST_BYTES + width - 1, _DIGEST_BYTES)

        duplicate_keys = (
            pending.groupBy("data").count().where("count > 1").select("data")
        )
        windows = Grouping.measure(pending, "data").attach(
            pending, duplicate_keys, "left_semi"
        )
        remaining_ranges = windows.select(
            "doc", "start", F.col("start") + index.min_length
        )
        return materialise(merge_ranges(ranges.union(remaining_ranges)))


def remove_repeats(
    docs: DataFrame, min_length: int = 400, depth: int = 32, n_batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single text, and matches never cross document boundaries. Null text is treated as
    empty. Each input row is a document and produces one output row, so duplicate rows count as
    repeats, and ids may be null. Other columns are ignored. A very long text is never split: one
    task indexes it, using tens of times its size in memory.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_length: Minimum length of a repeat, in bytes.
        depth: Bytes stored per suffix. Larger values leave fewer segments to compare.
        n_batches: Number of batches used to index the corpus. Does not affect the result.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as byte offsets with exclusive
        ends, and the ``kept`` bytes, which may begin or end inside a multi-byte character.
    """
    spark = docs.sparkSession
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    # Bucket the texts so that both joins (with segments and with spans) share a single shuffle.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_buckets = BucketLayout(
        spark, f"{DOC_KEY_SCHEMA}, text string", "doc", n_buckets
    )
    texts = doc_buckets.write(
        doc_buckets.deal(select_keyed_texts(docs)), new_scratch_path(spark, "texts")
    )
    with temporary_folder(spark, "suffixes") as temp_dir:
        index = SuffixIndex(spark, temp_dir, min_length, min(depth, min_length))
        for batch_id in range(n_batches):
            index.add(docs.where(batch_col == batch_id))
        repeated_spans = find_repeated_spans(index, texts)
    spans = F.coalesce("spans", F.array())
    return texts.join(repeated_spans, "doc", "left").select(
        "doc.doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        replace_byte_ranges(
            F.col("text").cast("binary"), spans, lambda _: F.lit("")
        ).alias("kept"),
    )


def _hash_word_suffixes(piece: pa.RecordBatch, min_words: int, depth: int) -> Columns:
    """Hash the word suffix at each anchor, and add a sentinel row per text with its anchor count."""
    tokens = pc.ascii_split_whitespace(piece["text"])
    data, bounds = flatten_to_bytes(tokens.flatten())
    is_word = np.diff(bounds) > 0
    word_hashes = combine_hashes(
        RangeHasher(data)(bounds[:-1], bounds[1:])[is_word], 0
    ).view(np.uint64)
    offsets = np.searchsorted(
        np.asarray(tokens.value_parent_indices())[is_word], range(len(piece) + 1)
    )
    anchors, rows, _, _ = find_segments(word_hashes, offsets, min_words, depth)
    rows = np.append(rows, np.unique(rows))
    sentinel_keys = piece["doc_id"].to_numpy()[rows[len(anchors) :]]
    return {
        "doc_id": piece["doc_id"].take(rows),
        "suffix": np.append(
            RangeHasher(word_hashes)(anchors, anchors + depth), sentinel_keys
        ),
        "balance": np.append(
            np.full(len(anchors), -1), np.bincount(rows)[rows[len(anchors) :]] - 1
        ),
    }


def find_docs_with_shared_passages(
    docs: DataFrame, min_words: int = 51, depth: int = 40
) -> DataFrame:
    """Return each ``doc_id`` that shares a passage with another, even one too short to be removed.

    Suffixes are sampled as in the index, but over whitespace-separated words. This finds every
    shared passage of ``min_words`` words, and none shorter than ``depth``. Rows with the same id
    count as one document. Rows with a null id or text are ignored, as are other columns.
    """
    hash_suffixes = partial(_hash_word_suffixes, min_words=min_words, depth=depth)
    schema = "doc_id long, suffix long, balance int"
    # Subtract the suffixes unique to a document from its total suffix count. Counting these instead
    # of the shared ones avoids a join in which a common passage would be a hot key.
    return (
        map_batches(
            select_texts(docs).where("doc_id IS NOT NULL"),
            hash_suffixes,
            schema,
            rebatch_by_size(),
        )
        .groupBy("suffix")
        .agg(F.min("doc_id"), F.max("doc_id"), F.sum("balance"))
        .toDF("suffix", "doc_id", "last_id", "balance")
        .where("doc_id = last_id")
        .groupBy("doc_id")
        .agg(F.sum("balance").alias("n_shared"))
        .where("n_shared > 0")
        .select("doc_id")
    )
