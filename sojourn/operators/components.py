"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.joins import join_lookup
from sojourn.sources.scratch import checkpoint


def _normalise_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct undirected edges as ``low`` and ``high``, dropping self-loops."""
    endpoints = F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    return checkpoint(
        edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-hashing node among itself and its neighbours.

    Rehashing on each iteration shrinks every component by a constant factor, regardless of node
    IDs. The minimum is aggregated map-side, so even a high-degree node shuffles one row per task.
    """
    ranked = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in edges.columns
    )
    candidates = edges.select(F.explode(F.array(*edges.columns)), F.least(*ranked))
    leaders = (
        candidates.toDF("node", "offer")
        .groupBy("node")
        .agg(F.min_by("offer.name", "offer.rank"))
    )
    return checkpoint(leaders.toDF("node", "leader"))


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each node with its connected component, treating rows of ``df`` as undirected edges.

    The number of iterations is logarithmic in the size of the largest component, and each one
    processes only the remaining edges. A high-degree node's edges are never shuffled to a single
    task: leaders are broadcast when there are few, and otherwise joined with salting.

    Returns:
        ``node`` and ``component`` (a representative node), for each node with an edge to another.
    """
    edges = _normalise_edges(df, src, dst)
    contractions = []
    while not (contractions and edges.isEmpty()):
        leaders = _select_leaders(edges, seed=len(contractions))
        n_nodes = leaders.count()
        contractions.append((leaders, n_nodes))
        for end in ("low", "high"):
            edges = join_lookup(
                edges, leaders.toDF(end, f"{end}_leader"), [end], n_facts=n_nodes
            )
        edges = _normalise_edges(edges, "low_leader", "high_leader")

    labels, n_labels = contractions.pop()
    for leaders, n_nodes in reversed(contractions):
        leader_labels = labels.toDF("leader", "component")
        joined = join_lookup(
            leaders, leader_labels, ["leader"], "left", n_facts=n_labels
        )
        labels = joined.select("node", F.coalesce("component", "leader"))
        n_labels = n_nodes
    return labels.toDF("node", "component")
