"""Near-duplicate detection with SimHash, using the anchor points of a covering code for blocking.

Anchors follow Afrati et al., "Anchor-points algorithms for Hamming and edit distances using
MapReduce" (2014). Every bit string is within the covering radius of a *home* anchor. Replicating it
to all anchors within that radius plus the threshold sends it to the home anchor of every match.

Covering all 64 bits would take about ten thousand replicas. However, two fingerprints within
distance ``d`` are within ``d // 2`` on one of their halves, so each half is covered separately,
with the Hamming code of length 31 and one free bit. This gives 2**27 anchors of radius 1, and at
most 34 replicas for ``d = 3``.
"""

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.shingles import build_shingles, extract_words
from sojourn.llm.tables import select_keyed_texts
from sojourn.llm.tasks import Columns, rebatch_by_group, map_batches, run_bounds
from sojourn.operators.components import connected_components
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import join_lookup
from sojourn.sources.scratch import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_HALF_BITS = 32
_CHECK_BITS = 5
_COVERING_RADIUS = 1

# Expected number of rows sampled from an anchor of exactly cell_size when detecting hot anchors.
_PROBED_PER_CELL = 64


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``simhash``, the strict bitwise majority of the shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has
    fingerprint zero. Rows with the same id and text are deduplicated.
    """
    words = F.col("words")
    n_shingles = F.greatest(
        F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
    )
    shingles = build_shingles(words, n_shingles, shingle_words, shingle_words)
    hashes = (
        select_keyed_texts(docs)
        .select("doc.*", extract_words(F.col("text"), _WORD).alias("words"))
        .withColumn("run", F.explode_outer(shingles))
        .withColumn(
            "h", F.expr("IF(run IS NULL, NULL, xxhash64(concat_ws(' ', run.*)))")
        )
    )
    # Each sum packs two bit counters: one in its lower half and one in its upper half.
    bits = range(_HALF_BITS)
    sums = [
        F.expr(f"sum(shiftright(h, {bit}) & {2**_HALF_BITS + 1}) AS n_{bit}")
        for bit in bits
    ]
    majority = " | ".join(
        f"if(2 * (shiftright(n_{bit}, {half}) & {2**_HALF_BITS - 1}) > n, 1L << {bit + half}, 0L)"
        for half in (0, _HALF_BITS)
        for bit in bits
    )
    bit_counts = hashes.groupBy("doc_id", "version").agg(F.count("h").alias("n"), *sums)
    return bit_counts.selectExpr("doc_id", f"{majority} AS simhash")


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the masks of up to ``radius`` bits that give a codeword, nearest first.

    The syndrome of a bit string is the XOR of the positions of its set bits.
    """
    flips = [[] for _ in range(2**_CHECK_BITS)]
    for n_bits in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), n_bits):
            flips[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return flips


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each row to every ``anchor`` in the search radius of either ``simhash`` half."""
    flips = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    flip_table = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in flips
    )
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = " | ".join(
        f"((bit_count(word & {mask}L) & 1) << {check})"
        for check, mask in enumerate(parity_masks)
    )
    # Tag the upper half with an extra high bit so the anchors of the two halves cannot collide.
    lower = f"simhash & {2**_HALF_BITS - 1}"
    upper = f"shiftrightunsigned(simhash, {_HALF_BITS}) | {2**_HALF_BITS}"
    return (
        fingerprints.selectExpr("*", f"explode(array({lower}, {upper})) AS word")
        .selectExpr("*", f"posexplode(array({flip_table})[{syndrome}]) AS (nth, flip)")
        .selectExpr(
            *fingerprints.columns, "word ^ flip AS anchor", "nth = 0 AS is_home"
        )
    )


def _build_blocking_masks(max_distance: int, n_matching_bands: int) -> Column:
    """Build masks such that any two halves within ``max_distance`` are equal under at least one."""
    n_bands = max_distance + n_matching_bands
    bands = [
        sum(1 << bit for bit in range(n, _HALF_BITS, n_bands)) for n in range(n_bands)
    ]
    masks = (f"{sum(selected)}L" for selected in combinations(bands, n_matching_bands))
    return F.expr(f"array({', '.join(masks)})")


def _split_hot_anchors(
    members: DataFrame, hot_anchors: DataFrame, max_distance: int
) -> DataFrame:
    """Split each hot anchor by blocking on the half of the fingerprint that it does not cover.

    At distance 3, four replicas per member make groups 256 times smaller, and twenty replicas make
    them 65,536 times smaller.
    """
    n_parts = F.col("n_parts")
    masks = (
        F.when(n_parts.isNull(), F.expr("array(0L)"))
        .when(
            n_parts < 2 ** (_HALF_BITS // (max_distance + 1)),
            _build_blocking_masks(max_distance, 1),
        )
        .otherwise(_build_blocking_masks(max_distance, 3))
    )
    other_half = f"IF(anchor >> {_HALF_BITS} = 1, simhash, simhash >> {_HALF_BITS})"
    return (
        join_lookup(members, hot_anchors, ["anchor"], "left")
        .withColumn("mask", F.explode(masks))
        .withColumn("anchor", F.expr(f"xxhash64(anchor, mask, {other_half} & mask)"))
        .drop("mask", "n_parts")
    )


def assign_comparison_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return one row per anchor member and ``cell`` in which it is compared.

    Hot anchors are split into sub-anchors. A sub-anchor that is still hot holds fingerprints that
    are similar in both halves, so it is salted and each pair of salts gets its own cell. Sizes are
    estimated from a sample, since any split produces the same links.
    """
    sample_modulus = max(1, cell_size // _PROBED_PER_CELL)
    estimated_parts = F.ceil(F.count("*") * sample_modulus / cell_size).alias("n_parts")

    def find_hot_anchors(sampled: DataFrame) -> DataFrame:
        return checkpoint(
            sampled.groupBy("anchor").agg(estimated_parts).filter("n_parts > 1")
        )

    members = replicate_to_anchors(fingerprints, max_distance)
    sample = members.filter(F.xxhash64("simhash") % sample_modulus == 0)
    hot_anchors = find_hot_anchors(sample)
    cell = F.col("anchor")
    if not hot_anchors.isEmpty():
        members, sample = (
            _split_hot_anchors(df, hot_anchors, max_distance)
            for df in (members, sample)
        )
        n_parts = F.coalesce("n_parts", F.lit(1))
        members = join_lookup(
            members, find_hot_anchors(sample), ["anchor"], "left"
        ).withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        salt = F.pmod(F.hash("simhash"), n_parts)
        other_salt = F.col("other_part")
        cell = F.xxhash64(
            "anchor", F.least(salt, other_salt), F.greatest(salt, other_salt)
        )
    return members.select(cell.alias("cell"), "node", "simhash", "is_home")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each linked pair in place. ``roots`` maps items to their set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _link_within_cells(cells: pa.RecordBatch, max_distance: int) -> Columns:
    """Compare each cell's home members with all its members, emitting at most one edge per node."""
    simhash = cells["simhash"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(cells["node"].to_numpy(), return_inverse=True)
    bounds = run_bounds(cells["cell"].to_numpy())
    home_rows = np.flatnonzero(np.asarray(cells["is_home"]))
    cell = np.searchsorted(bounds, home_rows, "right")
    candidates, ends = bounds[cell - 1], bounds[cell]
    roots = np.arange(len(nodes))
    while len(home_rows):
        is_match = (
            np.bitwise_count(simhash[home_rows] ^ simhash[candidates]) <= max_distance
        )
        _union_sets(
            roots, node_indices[home_rows[is_match]], node_indices[candidates[is_match]]
        )
        has_more = candidates + 1 < ends
        home_rows = home_rows[has_more]
        candidates = candidates[has_more] + 1
        ends = ends[has_more]
    is_linked = nodes != nodes[roots]
    return {"node": nodes[is_linked], "root": nodes[roots[is_linked]]}


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 2048
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` reachable through similar ``simhash`` values.

    Fingerprints are deduplicated before comparison, and cells emit spanning forests instead of all
    matching pairs. ``fingerprints`` is read several times.

    Args:
        fingerprints: DataFrame with ``doc_id`` and ``simhash``.
        max_distance: Maximum Hamming distance between linked fingerprints.
        cell_size: Approximate number of distinct fingerprints above which an anchor is split.
    """
    with_ids = fingerprints.filter(F.col("doc_id").isNotNull())
    distinct = checkpoint(
        with_ids.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    )
    cells = assign_comparison_cells(distinct, max_distance, cell_size).repartition(
        "cell"
    )
    edges = map_batches(
        cells.sortWithinPartitions("cell"),
        partial(_link_within_cells, max_distance=max_distance),
        "node long, root long",
        rebatch_by_group("cell"),
    )
    labels = checkpoint(connected_components(edges, "node", "root"))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = Grouping.measure(labels, "component").attach(labels, min_nodes)
    components = distinct.join(labelled, "node", "left").select(
        "simhash", F.coalesce("smallest", "node").alias("component_id")
    )
    return Grouping.measure(fingerprints, "simhash").attach(
        fingerprints, components, "left"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or transitively.

    Null and empty texts have fingerprint zero and are linked like any other. Rows with the same id
    and text are deduplicated; different texts that share an id may merge their groups. A row with a
    null id creates no links: it gets the group of an identical fingerprint, or null. Other columns
    are ignored. Long texts are not truncated: one task holds all of a text's words and emits one row.

    Returns:
        ``doc_id``, ``simhash`` and ``component_id``, the minimum id in the document's group.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    return link_fingerprints(fingerprints, max_distance).select(
        "doc_id", "simhash", "component_id"
    )
