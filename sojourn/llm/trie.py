"""Assign node ids in a trie that is too large for one machine.

Words that share a prefix are adjacent in sorted order. The words are therefore range-partitioned,
which avoids skew from common prefixes, and each node's id is derived from the position of its first
occurrence. Only prefixes of a partition's first word can be shared across partitions. These
*boundary paths*, one per partition, are assigned ids up front. Prefixes are never materialised, so
the work is linear in the number of characters.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.tasks import (
    Batches,
    Columns,
    expand_ranges,
    lists_of,
    map_arrow_batches,
    lengths_to_offsets,
)
from sojourn.sources.scratch import checkpoint

ROOT = 0

# Size of the id block reserved for each range partition. Boundary paths use the first block.
_NODE_IDS_PER_RANGE = 2**40


class _Path(NamedTuple):
    """A word and the id of the trie node reached by each of its characters."""

    word: str
    nodes: np.ndarray


def _find_first_occurrences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Find the first occurrence of every prefix in the concatenation of sorted ``words``.

    Returns:
        The position of the last character of each prefix's first occurrence, and the word offsets.
    """
    lengths = np.array([len(word) for word in words], np.int64)
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(lengths)
    depths, word_indices = expand_ranges(np.zeros_like(lengths), lengths)
    positions = np.arange(len(code_points))
    previous_length = np.append(0, lengths)[word_indices]
    cumulative_mismatches = lengths_to_offsets(
        (depths >= previous_length)
        | (code_points != code_points[positions - previous_length])
    )
    is_new_node = (
        cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_indices]]
    )

    by_depth = np.argsort(depths, kind="stable")
    first_positions = np.empty_like(positions)
    first_positions[by_depth] = by_depth[
        np.maximum.accumulate(np.where(is_new_node[by_depth], positions, 0))
    ]
    return first_positions, offsets


def _build_boundary_paths(
    first_words: dict[int, str],
) -> dict[int, tuple[_Path, _Path]]:
    """Map each partition id to the paths of its first word and the next partition's first word."""
    partition_ids = sorted(first_words)
    words = [*map(first_words.get, partition_ids), ""]
    first_positions, offsets = _find_first_occurrences(words)
    paths = map(_Path, words, np.split(ROOT + 1 + first_positions, offsets[1:-1]))
    return dict(zip(partition_ids, pairwise(paths)))


def _assign_node_ids(
    batches: Batches,
    input_col: str,
    output_col: str,
    boundary_paths: dict[int, tuple[_Path, _Path]],
) -> Iterator[Columns]:
    """Assign node ids per batch, reusing those of the previous word and the next boundary path."""
    previous_path = None
    for batch in batches:
        if previous_path is None:
            partition_id = batch["_range"][0].as_py()
            (previous_path, next_boundary), next_id = (
                boundary_paths[partition_id],
                (partition_id + 1) * _NODE_IDS_PER_RANGE,
            )
        words = [previous_path.word, *batch[input_col].to_pylist(), next_boundary.word]
        first_positions, offsets = _find_first_occurrences(words)
        start = offsets[1]
        last_word_start = offsets[-3]
        end = offsets[-2]
        ids_by_position = np.append(
            previous_path.nodes, next_id + np.arange(len(first_positions) - start)
        )
        ids_by_position[first_positions[end:]] = next_boundary.nodes
        node_ids = ids_by_position[first_positions]

        is_shared = np.bincount(first_positions)[first_positions] > 1
        # Keep the last word's full path: the next batch's first word may share any of its nodes.
        is_shared[last_word_start:end] = True
        paths = lists_of(lengths_to_offsets(is_shared)[offsets], node_ids[is_shared])[
            1:-1
        ]
        yield dict(zip(batch.column_names, batch.columns)) | {output_col: paths}
        previous_path = _Path(words[-2], node_ids[last_word_start:end])
        next_id = next_id + end - start


def with_trie_paths(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the trie path of the non-null string in ``input_col``.

    A path is a list of node ids, excluding ``ROOT``. Two prefixes have the same id if and only if
    they are equal. A path may be truncated once no other word shares it.
    """
    sorted_df = df.repartitionByRange(input_col).sortWithinPartitions(input_col)
    # Range bounds vary between runs, so checkpoint to keep boundary paths and partitions in sync.
    partitioned_df = checkpoint(sorted_df.withColumn("_range", F.spark_partition_id()))
    first_words = dict(partitioned_df.groupBy("_range").agg(F.min(input_col)).collect())
    boundary_paths_bc = df.sparkSession.sparkContext.broadcast(
        _build_boundary_paths(first_words)
    )
    return map_arrow_batches(
        partitioned_df,
        lambda batches: _assign_node_ids(
            batches, input_col, output_col, boundary_paths_bc.value
        ),
        f"{df.schema.toNullable().toDDL()}, {output_col} array<long>",
    )
