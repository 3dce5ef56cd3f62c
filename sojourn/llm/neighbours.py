"""Approximate nearest neighbours by greedy beam search over a graph built by ``descent``.

Each query keeps a beam of the nearest nodes found so far and follows their links to unvisited nodes
until its top candidates stop changing. Larger tables need a wider beam for the same recall, so each
search first calibrates the width on a sample of probe queries: it computes their exact neighbours
in one full scan, then widens the beam until the recall target is met. All returned results come
from the graph search.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm import shortlists
from sojourn.llm.descent import run_nn_descent
from sojourn.llm.shortlists import SHORTLIST, compact
from sojourn.llm.tables import hash_sample, materialise, successive_tables
from sojourn.llm.tasks import Columns, map_batches, vectors_to_matrix
from sojourn.operators.grouping import Grouping
from sojourn.sources.buckets import BucketLayout, estimate_bucket_count
from sojourn.sources.scratch import new_scratch_path, scratch_scope

# Query and frontier tables up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 16 * 1024**2
_ROW_BYTES = 48

# Fail if recall is still too low at this width, before a query becomes too large for one task.
MAX_BEAM_WIDTH = 2**15

# Number of beam slots per random entry point.
_PLACES_PER_ENTRY = 8

# Early candidates are soon evicted, so the first hop expands few nodes and later hops expand more.
_INITIAL_EXPANSION_SIZE = 4
_EXPANSION_GROWTH = 8

# A query has converged when no new node enters the top 1/N of its beam, where N is this value.
_BEAM_SLOTS_PER_CHECKED_ENTRY = 8

# Number of queries used to estimate recall, and the margin over the target in standard errors.
_N_PROBES = 256
_STANDARD_ERRORS = 3

_log = logging.getLogger(__name__)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` per non-null ``vec_id``, dropping invalid rows."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    return (
        df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", is_finite))
        .where(F.exists("vector", lambda value: value != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _validate_dimension(
    vectors: DataFrame, expected: int | None = None
) -> tuple[int, int]:
    """Return the vector count and dimension, raising ValueError on a dimension mismatch."""
    dimension = F.size("vector")
    n_vectors, *observed = vectors.agg(
        F.count("*"), F.min(dimension), F.max(dimension)
    ).first()
    dimensions = sorted(set(filter(None, [expected, *observed])))
    if len(dimensions) > 1:
        raise ValueError(f"vectors of lengths {dimensions} cannot be compared")
    return n_vectors, sum(dimensions)


def _broadcast_if_fits(df: DataFrame, n_rows: int, payload_bytes: int = 0) -> DataFrame:
    """Broadcast a DataFrame of at most ``n_rows`` if it fits, to avoid shuffling the graph."""
    is_small = n_rows * (_ROW_BYTES + payload_bytes) <= MAX_BROADCAST_BYTES
    return F.broadcast(df) if is_small else df


def _score_candidate_pairs(pairs: pa.RecordBatch, beam_width: int) -> Columns:
    distances = np.linalg.norm(
        vectors_to_matrix(pairs["vector"]) - vectors_to_matrix(pairs["target"]), axis=1
    )
    candidates = pairs["owner"].to_numpy(), pairs["node"].to_numpy(), distances
    top_indices = shortlists.top_k_indices(*candidates, beam_width)
    return shortlists.pack_rows(*(values[top_indices] for values in candidates))


def _scan(
    nodes: pa.RecordBatch, owners: np.ndarray, targets: np.ndarray, size: int
) -> Columns:
    """Find each target's exact ``size`` nearest neighbours in a batch of nodes by brute force."""
    vectors = vectors_to_matrix(nodes["vector"])
    ids = nodes["node"].to_numpy()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    kth = min(size, len(ids)) - 1
    results = []
    for query_id, target in zip(owners, targets):
        # Dot products are fast but prone to rounding error, so only use them as a pre-filter.
        scale = sq_norms + target @ target
        sq_distances = scale - 2 * (vectors @ target)
        tolerance = 1e-9 * scale
        candidates = np.flatnonzero(
            ~(
                sq_distances - tolerance
                > np.partition(sq_distances + tolerance, kth)[kth]
            )
        )
        distances = np.linalg.norm(vectors[candidates] - target, axis=1)
        top_indices = np.lexsort((ids[candidates], distances))[:size]
        results.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                distances[top_indices],
            )
        )
    return shortlists.pack_rows(*map(np.concatenate, zip(*results)))


def _recall(results: pa.Table, ground_truth: pa.Table) -> tuple[float, float]:
    """Return the mean per-query recall and its standard error."""
    if not ground_truth.num_rows:
        return 1.0, 0.0
    join_keys = ["query_id", "vec_id"]
    joined = (
        ground_truth.select(join_keys)
        .join(results, join_keys, join_type="left outer")
        .to_pandas()
    )
    recalls = joined["rank"].notna().groupby(joined["query_id"]).mean()
    return recalls.mean(), recalls.sem(ddof=0)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index of all valid rows, in which duplicate vectors share a node.

    Attributes:
        nodes: DataFrame of ``node`` (the smallest id with that vector), ``vector``, ``vec_ids``
            (its smallest ids, as many as a search can return) and ``links`` to other nodes. Can be
            saved to storage.
        n_dimensions: The vector dimension.
        max_links: Maximum number of links per node.
        max_results: Maximum number of neighbours that a search can request.
    """

    nodes: DataFrame
    n_dimensions: int
    max_links: int
    max_results: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 256,
        min_recall: float = 0.92,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Queries that would be invalid for indexing are skipped. Ties go to the smaller ``vec_id``.
        The recall at each beam width is logged.

        Args:
            queries: DataFrame with ``vec_id`` and ``embedding``. Queries need not be in the index.
            k: Number of neighbours to return, or all rows if there are fewer.
            beam_width: Initial number of candidate nodes kept per query.
            min_recall: The beam width doubles until the mean recall on a sample of the queries is
                safely above this target. A wider beam also uses more entry points.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance.

        Raises:
            ValueError: If a query's dimension differs from the graph's.
            RuntimeError: If the recall target is not met within ``MAX_BEAM_WIDTH``.
        """
        if k > self.max_results:
            raise ValueError(
                f"the graph was built for at most {self.max_results} results"
            )
        spark = self.nodes.sparkSession
        path = new_scratch_path(spark, "neighbours")
        with scratch_scope(spark):
            valid_queries = materialise(
                compact(_filter_valid_vectors(queries), queries.count() * beam_width)
            )
            n_queries, _ = _validate_dimension(valid_queries, self.n_dimensions)
            prepared_queries = materialise(self._with_own_nodes(valid_queries))
            entry_pool = self._entry_pool()
            probes, n_probes = prepared_queries, min(n_queries, _N_PROBES)
            if n_probes < n_queries:
                probes = materialise(hash_sample(prepared_queries, n_probes, "owner"))
            ground_truth, width = self._true_neighbours(probes, k), max(
                beam_width, k + 1
            )
            while True:
                results = self._walk(probes, n_probes, entry_pool, width, k)
                recall, std_error = _recall(results.toArrow(), ground_truth)
                _log.info(
                    "recall %.3f (standard error %.3f) at beam %d",
                    recall,
                    std_error,
                    width,
                )
                if max(0, recall - _STANDARD_ERRORS * std_error) >= min_recall:
                    break
                if (width := 2 * width) > MAX_BEAM_WIDTH:
                    raise RuntimeError(
                        f"recall stays at {recall:.3f}: build with a higher degree"
                    )
            if n_probes < n_queries:
                remaining_queries = prepared_queries.join(
                    F.broadcast(probes.select("owner")), "owner", "left_anti"
                )
                results = results.union(
                    self._walk(
                        materialise(remaining_queries),
                        n_queries - n_probes,
                        entry_pool,
                        width,
                        k,
                    )
                )
            return materialise(results, path)

    def _ranked(self, candidate_lists: DataFrame, k: int) -> DataFrame:
        """Expand each query's candidate nodes to vector ids and return the ``k`` nearest."""
        top_nodes = F.inline(F.slice(F.arrays_zip("ids", "distances"), 1, k + 1))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            candidate_lists.select(
                F.col("owner").alias("query_id"), top_nodes.alias("node", "score")
            )
            .join(self.nodes.select("node", "vec_ids"), "node")
            .withColumn("vec_id", F.explode("vec_ids"))
            .where("vec_id <> query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k)
        )

    def _true_neighbours(self, probes: DataFrame, k: int) -> pa.Table:
        """Compute exact neighbours for up to ``_N_PROBES`` queries. Only used to measure recall."""
        sample = probes.collect()
        query_ids = [row.owner for row in sample]
        vectors = np.array([row.target for row in sample])
        scan = partial(
            _scan, owners=np.array(query_ids), targets=vectors.astype(float), size=k + 1
        )
        nodes = self.nodes.select("node", "vector").where(F.lit(bool(sample)))
        candidate_lists = shortlists.merge(map_batches(nodes, scan, SHORTLIST), k + 1)
        return self._ranked(F.broadcast(candidate_lists), k).toArrow()

    def _with_own_nodes(self, queries: DataFrame) -> DataFrame:
        """Return each query's id (``owner``), vector (``target``) and matching ``own`` node, if any."""
        digest = F.xxhash64(F.col("vector").cast("array<double>")).alias("digest")
        hashed_queries = queries.select("vec_id", "vector", digest).toDF(
            "owner", "target", "digest"
        )
        node_lookup = self.nodes.groupBy(digest).agg(F.min("node").alias("own"))
        return (
            Grouping.measure(hashed_queries, "digest")
            .attach(hashed_queries, node_lookup, "left")
            .drop("digest")
        )

    def _entry_pool(self) -> list[int]:
        """Sample enough entry points for the maximum beam width."""
        sample = hash_sample(
            self.nodes.select("node"), MAX_BEAM_WIDTH // _PLACES_PER_ENTRY, "node"
        )
        return [row.node for row in sample.collect()]

    def _walk(
        self,
        queries: DataFrame,
        n_queries: int,
        entry_pool: list[int],
        width: int,
        k: int,
    ) -> DataFrame:
        """Run beam search until expanding a query's full beam leaves its top candidates unchanged.

        The search state of a query holds its candidate list (unexpanded nodes are marked
        ``fresh``), its ``visited`` nodes, and the ``pending`` subset of those still to be scored.
        """
        targets = _broadcast_if_fits(
            queries.select("owner", "target"), n_queries, 8 * self.n_dimensions
        )
        n_entries = min(len(entry_pool), max(1, width // _PLACES_PER_ENTRY))
        state = _build_initial_frontier(queries, entry_pool, n_entries)
        n_pending = n_queries * (n_entries + 1)
        vectors, links = (
            self.nodes.select("node", name) for name in ("vector", "links")
        )
        n_expanded = 0
        n_top = max(k + 1, width // _BEAM_SLOTS_PER_CHECKED_ENTRY)
        with successive_tables() as store:
            for hop in count():
                frontier = _broadcast_if_fits(
                    state.selectExpr("owner", "explode(pending) AS node"), n_pending
                )
                pairs = vectors.join(frontier, "node").join(targets, "owner")
                scored = map_batches(
                    pairs, partial(_score_candidate_pairs, beam_width=width), SHORTLIST
                )
                beams = shortlists.merge(
                    scored.union(state.select(scored.columns)), width
                )

                n_checked = n_top if n_expanded == width else width
                n_expanded = min(
                    width, _INITIAL_EXPANSION_SIZE * _EXPANSION_GROWTH**hop
                )
                selected_nodes = _select_nodes_to_expand(beams, n_expanded, n_checked)
                expansions = _broadcast_if_fits(
                    selected_nodes, n_queries * (n_expanded + width)
                )
                next_state = _build_next_frontier(links.join(expansions, "node"), state)
                state = store(
                    compact(next_state, n_queries * width * self.max_links // 4)
                )
                progress = state.agg(F.sum(F.size("pending")), F.count_if("goes_on"))
                n_pending, n_active = progress.first()
                _log.debug(
                    "%d queries go on to %s nodes after hop %d",
                    n_active,
                    n_pending,
                    hop,
                )
                if not n_active:
                    return materialise(compact(self._ranked(state, k), n_queries * k))


def _build_initial_frontier(
    queries: DataFrame, entry_pool: list[int], n_entries: int
) -> DataFrame:
    """Seed each query with its own node and a slice of the entry pool chosen by hashing its id."""
    circular_pool = F.from_json(
        F.lit(str(entry_pool + entry_pool[:n_entries])), "array<long>"
    )
    pool_slice = F.slice(
        circular_pool,
        F.pmod(F.hash("owner"), F.lit(max(1, len(entry_pool)))) + 1,
        n_entries,
    )
    entry_points = F.array_compact(F.array_union(pool_slice, F.array("own")))
    return queries.withColumn("pending", entry_points).selectExpr(
        "owner",
        "array() AS ids",
        "array() AS distances",
        "array() AS fresh",
        "pending",
        "pending AS visited",
    )


def _select_nodes_to_expand(
    beams: DataFrame, n_expanded: int, n_checked: int
) -> DataFrame:
    """Return one row per query and ``node`` selected for expansion.

    ``expands`` is true only if one of the query's top ``n_checked`` candidates is unexpanded. Every
    query gets at least one row, and its first row holds the ``beam``.
    """
    selected_ids = F.expr(f"slice(filter(ids, (id, at) -> fresh[at]), 1, {n_expanded})")
    last_selected_position = F.expr(
        "int(zeroifnull(array_position(ids, try_element_at(chosen, -1))))"
    )
    fresh_expr = "concat(array_repeat(false, n_passed), slice(fresh, n_passed + 1, size(ids))) AS fresh"
    return (
        beams.withColumn("chosen", selected_ids)
        .withColumn("n_passed", last_selected_position)
        .selectExpr(
            "*", "posexplode(IF(n_passed > 0, chosen, slice(ids, 1, 1))) AS (nth, node)"
        )
        .selectExpr(
            "owner",
            "node",
            f"array_contains(slice(fresh, 1, {n_checked}), true) AS expands",
            f"IF(nth = 0, struct(ids, distances, {fresh_expr}), NULL) AS beam",
        )
    )


def _build_next_frontier(expanded_nodes: DataFrame, state: DataFrame) -> DataFrame:
    """Follow the ``links`` of the expanded nodes, skipping nodes the query has already visited."""
    return (
        expanded_nodes.unionByName(
            state.select("owner", "visited"), allowMissingColumns=True
        )
        .groupBy("owner")
        .agg(
            F.expr("get(collect_list(beam), 0) AS beam"),
            F.expr("flatten(collect_list(visited)) AS visited"),
            F.expr("flatten(collect_list(IF(expands, links, NULL))) AS links"),
        )
        .selectExpr(
            "owner", "beam.*", "visited", "array_except(links, visited) AS pending"
        )
        .withColumn(
            "goes_on", F.expr("size(pending) > 0 OR array_contains(fresh, true)")
        )
        .withColumn("visited", F.expr("IF(goes_on, concat(visited, pending), array())"))
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    *,
    max_results: int = 10,
    **descent_kwargs: float,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph from the valid rows of ``vec_id`` and ``embedding``.

    A row is dropped if its id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Duplicate ids keep the vector that sorts first. Other columns are ignored.
    Empty input gives a graph that returns no results.

    Args:
        embeddings: The vectors to index.
        degree: Number of neighbours kept per node.
        max_results: Maximum number of neighbours that searches will request.
        descent_kwargs: Additional arguments passed to ``descent.run_nn_descent``.

    Raises:
        ValueError: If the vectors differ in dimension. Use ``nearest_neighbours`` for such input.
    """
    spark = embeddings.sparkSession
    n_entries = embeddings.count() * degree
    path = new_scratch_path(spark, "graph")
    with scratch_scope(spark):
        # Ties between duplicate vectors go to the smaller id, so later ids can never be returned.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        distinct_vectors = (
            _filter_valid_vectors(embeddings)
            .withColumn("place", duplicate_rank)
            .where(F.col("place") <= max_results + 1)
            .groupBy("vector")
            .agg(
                F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("vec_ids")
            )
        )
        nodes = materialise(compact(distinct_vectors, n_entries))
        n_nodes, n_dimensions = _validate_dimension(nodes)
        linked_nodes = nodes.join(
            run_nn_descent(nodes, n_dimensions, degree, **descent_kwargs),
            "node",
            "left",
        )
        # Bucket by node so that each hop shuffles only the frontier, not the graph.
        schema_ddl = linked_nodes.schema.toNullable().toDDL()
        layout = BucketLayout(
            spark, schema_ddl, "node", estimate_bucket_count(spark, n_nodes)
        )
        bucketed_nodes = layout.write(layout.deal(linked_nodes), path)
    return NeighbourGraph(bucketed_nodes, n_dimensions, 2 * degree, max_results)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Build and ``search`` one graph for each vector dimension found in the queries.

    Distance is undefined across dimensions, so a query only matches rows of the same dimension.
    """
    dimensions = (
        _filter_valid_vectors(queries).select(F.size("vector")).distinct().collect()
    )
    predicates = (
        F.size("embedding") == dimension for (dimension,) in dimensions or [(0,)]
    )
    graphs = (
        (build_graph(embeddings.where(predicate), max_results=k), predicate)
        for predicate in predicates
    )
    return reduce(
        DataFrame.union,
        (graph.search(queries.where(predicate), k) for graph, predicate in graphs),
    )
