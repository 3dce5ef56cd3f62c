"""Approximate k-nearest-neighbour graph construction by NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. The graph is initialised
from the leaves of random projection trees. Each pass joins neighbourhoods with their vectors,
compares each neighbourhood's new members with all its other members, and keeps each node's top k.

Shuffling vectors dominates the cost, so they are quantised to float16 and shuffled once per block of
nearby neighbourhoods, which share many members. Searches compute distances on the original vectors.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm import shortlists
from sojourn.llm.shortlists import SHORTLIST
from sojourn.llm.tables import materialise, successive_tables
from sojourn.llm.tasks import (
    Batches,
    Columns,
    binaries_of,
    rebatch_by_group,
    flatten_to_bytes,
    map_batches,
    map_arrow_batches,
    vectors_to_matrix,
    lengths_to_offsets,
    run_bounds,
)
from sojourn.operators.joins import join_lookup

# Maximum number of vector components per block and per comparison step.
_BLOCK_VALUES = 2**23
_STEP_VALUES = 2**18
_MIN_BLOCK_NODES = 1000

# Number of random hyperplanes in the locality-sensitive hash used to order nodes.
_ORDERING_PLANES = 32

_POINT_SCHEMA = "node long, scale double, sketch binary"

_log = logging.getLogger(__name__)


def _hyperplane_hash(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return (points @ planes > 0) @ (1 << np.arange(planes.shape[-1]))


def _sketch(nodes: pa.RecordBatch) -> Columns:
    points = vectors_to_matrix(nodes["vector"])
    scales = np.abs(points).max(axis=1)
    scaled = points / scales[:, None]
    offsets = np.arange(len(points) + 1) * points.shape[1]
    planes = np.random.default_rng(1).normal(size=(points.shape[1], _ORDERING_PLANES))
    return {
        "node": nodes["node"],
        "scale": scales,
        "sketch": binaries_of(offsets, scaled.astype(np.float16).ravel()),
        "place": _hyperplane_hash(scaled, planes),
    }


def _decode_sketches(points: pa.RecordBatch) -> np.ndarray:
    scaled = (
        flatten_to_bytes(points["sketch"])[0].view(np.float16).reshape(len(points), -1)
    )
    return scaled * points["scale"].to_numpy()[:, None]


def _squared_distances(groups: np.ndarray, n_queries: int) -> np.ndarray:
    """Return squared distances from each group's first ``n_queries`` points to all its points."""
    centred = groups - groups[..., :1, :]
    sq_norms = np.einsum("...i,...i->...", centred, centred)
    sq_dists = centred[..., :n_queries, :] @ (-2 * centred).swapaxes(-1, -2)
    sq_dists += sq_norms[..., :n_queries, None]
    sq_dists += sq_norms[..., None, :]
    return sq_dists.clip(min=0, out=sq_dists)


def _compare_in_leaves(batches: Batches, degree: int) -> Iterator[Columns]:
    for batch in rebatch_by_group("leaf")(batches):
        for start, end in pairwise(run_bounds(batch["leaf"].to_numpy())):
            nodes = batch["node"].to_numpy()[start:end]
            k = min(degree, end - start - 1)
            sq_dists = _squared_distances(
                _decode_sketches(batch[start:end]), len(nodes)
            )
            np.fill_diagonal(sq_dists, np.inf)
            nearest = np.argpartition(sq_dists, k, axis=1)[:, :k]
            distances = np.sqrt(np.take_along_axis(sq_dists, nearest, axis=1))
            yield shortlists.pack_rows(
                nodes.repeat(k), nodes[nearest].ravel(), distances.ravel()
            )


def _generate_leaf_candidates(
    points: DataFrame, n_nodes: int, degree: int, n_trees: int, leaf_size: int
) -> DataFrame:
    """Generate initial candidates by comparing nodes within each random projection tree leaf.

    Oversized cells are hash-split into several leaves. One extra tree puts all nodes in a single
    cell, so that even outliers get initial neighbours.
    """
    depth = round(math.log2(max(1, n_nodes / leaf_size)))

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        vectors = _decode_sketches(batch)
        planes = np.random.default_rng(0).normal(
            size=(n_trees + 1, vectors.shape[1], depth)
        )
        planes[-1] = 0
        cells = np.arange(len(planes))[:, None] << depth | _hyperplane_hash(
            vectors, planes
        )
        replicated = batch.take(np.tile(np.arange(len(batch)), len(planes)))
        return dict(zip(replicated.column_names, replicated.columns)) | {
            "cell": cells.ravel()
        }

    with_cells = map_batches(
        points.drop("block"), assign_cells, f"{_POINT_SCHEMA}, cell long"
    )
    cell_sizes = with_cells.groupBy("cell").count()
    n_cells = (n_trees + 1) << depth
    n_leaves = F.greatest(F.round(F.col("count") / leaf_size).cast("long"), F.lit(1))
    leaf = F.xxhash64("cell", F.pmod(F.xxhash64("cell", "node"), n_leaves))
    leaves = join_lookup(with_cells, cell_sizes, ["cell"], n_facts=n_cells).withColumn(
        "leaf", leaf
    )
    sorted_df = (
        leaves.drop("cell", "count")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "node")
    )
    return map_arrow_batches(
        sorted_df, partial(_compare_in_leaves, degree=degree), SHORTLIST
    )


def _build_neighbourhoods(knn_lists: DataFrame, degree: int) -> DataFrame:
    """Return each ``node`` with its ``nearest`` neighbours and its ``links``.

    Links cover the node's own neighbours and its closest reverse neighbours. The first ``n_new``
    links are new to the neighbourhood.
    """
    bidirectional_edges = (
        "stack(2, owner, ids, true, ids, owner, false) AS (node, link, is_own)"
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.desc("is_own"), "distances", "link"
    )
    return (
        knn_lists.select("owner", F.inline(F.arrays_zip("ids", "distances", "fresh")))
        .selectExpr(bidirectional_edges, "distances", "fresh")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2 * degree)
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(is_own, (distances, link), NULL))) AS nearest"
            ),
            F.expr("collect_list(IF(fresh, link, NULL)) AS new"),
            F.expr("collect_list(IF(fresh, NULL, link)) AS old"),
        )
        .selectExpr(
            "node",
            "nearest",
            "array_union(new, old) AS links",
            "size(array_distinct(new)) AS n_new",
        )
    )


def _local_join(neighbourhoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Run the NN-descent local join on each neighbourhood in a block.

    A pair is a candidate if it includes a new member and is closer than either node's radius (the
    distance to its current k-th neighbour).
    """
    (members,) = members.sort_by("node").combine_chunks().to_batches()
    (neighbourhoods,) = neighbourhoods.sort_by("n_new").combine_chunks().to_batches()
    nodes = members["node"].to_numpy()
    radii = members["radius"].to_numpy()
    points = _decode_sketches(members)
    link_indices = np.searchsorted(nodes, neighbourhoods["links"].flatten().to_numpy())
    sizes = neighbourhoods["links"].value_lengths().to_numpy()
    n_new = neighbourhoods["n_new"].to_numpy()
    # Smaller neighbourhoods are padded with their last member.
    slots = np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
    groups = link_indices[lengths_to_offsets(sizes)[:-1, None] + slots]
    candidates = []

    chunk_size = max(1, _STEP_VALUES // (groups.shape[1] * points.shape[1]))
    for start, end in pairwise(run_bounds(n_new + np.arange(len(n_new)) // chunk_size)):
        chunk, n_queries = groups[start:end], n_new[start]
        sq_dists = _squared_distances(points[chunk], n_queries)
        sq_radii = radii[chunk] ** 2
        group, new, other = np.nonzero(
            sq_dists < np.maximum(sq_radii[:, :n_queries, None], sq_radii[:, None])
        )
        candidates.append(
            (
                chunk[group, new],
                chunk[group, other],
                np.sqrt(sq_dists[group, new, other]),
            )
        )
    left, right, pair_dists = map(np.concatenate, zip(*candidates))

    src = np.append(left, right)
    dst = np.append(right, left)
    distances = np.tile(pair_dists, 2)
    updates = np.flatnonzero((src != dst) & (distances < radii[src]))
    updates = updates[
        np.unique(src[updates] * len(nodes) + dst[updates], return_index=True)[1]
    ]
    top_k = updates[
        shortlists.top_k_indices(src[updates], dst[updates], distances[updates], degree)
    ]
    return pa.table(
        shortlists.pack_rows(nodes[src[top_k]], nodes[dst[top_k]], distances[top_k])
    )


def _refine_neighbours(
    points: DataFrame, neighbourhoods: DataFrame, degree: int
) -> DataFrame:
    """Return the updated shortlists after one pass, skipping neighbourhoods with no new members."""
    changed = neighbourhoods.filter("n_new > 0").join(
        points.select("node", "block"), "node"
    )
    radius = F.coalesce(F.get("nearest", degree - 1)["distances"], F.lit(np.inf)).alias(
        "radius"
    )
    members = (
        changed.select(
            F.col("block").alias("needed_in"), F.explode("links").alias("node")
        )
        .distinct()
        .join(points.drop("block"), "node")
        .join(neighbourhoods.select("node", radius), "node")
    )
    blocks = changed.select("block", "links", "n_new").groupBy("block")
    candidates = blocks.cogroup(members.groupBy("needed_in")).applyInArrow(
        lambda block_links, block_members: _local_join(
            block_links, block_members, degree
        ),
        SHORTLIST,
    )
    existing = neighbourhoods.selectExpr(
        "node",
        "nearest.link",
        "nearest.distances",
        "array_repeat(false, size(nearest))",
    )
    return shortlists.merge(candidates.union(existing), degree)


def run_nn_descent(
    nodes: DataFrame,
    n_dimensions: int,
    degree: int,
    n_trees: int = 6,
    leaf_size: int = 1024,
    max_passes: int = 5,
    convergence_threshold: float = 0.05,
) -> DataFrame:
    """Build the neighbour graph as a scratch table with up to ``2 * degree`` ``links`` per ``node``.

    Args:
        nodes: Materialised DataFrame with ``node`` and ``vector`` columns.
        n_dimensions: Dimensionality of the vectors.
        degree: Number of neighbours to keep per node.
        n_trees: Number of random projection trees used to initialise the graph.
        leaf_size: Target number of nodes to compare in each leaf.
        max_passes: Maximum number of passes. A warning is logged if the graph has not converged by
            then; searches can compensate with a wider beam.
        convergence_threshold: Stop once a pass changes at most this fraction of the links.
    """
    spark, n_nodes = nodes.sparkSession, nodes.count()
    min_blocks = min(spark.sparkContext.defaultParallelism, n_nodes // _MIN_BLOCK_NODES)
    n_blocks = max(min_blocks, n_nodes * 2 * degree * n_dimensions // _BLOCK_VALUES + 1)
    sketches = map_batches(
        nodes.select("node", "vector"), _sketch, f"{_POINT_SCHEMA}, place long"
    )
    partitioned = sketches.repartitionByRange(n_blocks, "place", "node").drop("place")
    points = materialise(partitioned.withColumn("block", F.spark_partition_id()))

    knn_lists = shortlists.merge(
        _generate_leaf_candidates(points, n_nodes, degree, n_trees, leaf_size), degree
    )
    with successive_tables() as store:
        for n_passes in count():
            neighbourhoods = store(
                shortlists.compact(
                    _build_neighbourhoods(knn_lists, degree), 2 * n_nodes * degree
                )
            )
            update_rate = neighbourhoods.agg(
                F.expr("zeroifnull(sum(n_new) / sum(size(links)))")
            ).first()[0]
            _log.info(
                "%.1f%% of the links are new after %d passes",
                100 * update_rate,
                n_passes,
            )
            if update_rate <= convergence_threshold:
                break
            if n_passes == max_passes:
                _log.warning("the graph has not settled after %d passes", n_passes)
                break
            knn_lists = _refine_neighbours(points, neighbourhoods, degree)
        return materialise(neighbourhoods.select("node", "links"))
