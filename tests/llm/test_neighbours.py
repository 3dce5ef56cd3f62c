"""Test graph-based approximate nearest neighbour search against brute-force search."""

import re

import numpy as np
import pytest

from sojourn.llm import neighbours, queries
from sojourn.llm.neighbours import build_graph, nearest_neighbours
from tests.build import session_conf, table
from tests.compare import assert_rows_equal
from tests.llm.corpus import get_physical_plan, read_sample_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, vector string, node string"


def make_vectors_df(spark, rows):
    return table(
        spark, VECTORS_SCHEMA, [(*row, "in the way", "in the way") for row in rows]
    )


def reference_nearest_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int = 10
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    result = []
    for query_id, query_vector in query_rows:
        distances = np.linalg.norm(vectors - query_vector, axis=1)
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        result += [
            (query_id, rank + 1, ids[i], distances[i]) for rank, i in enumerate(top_k)
        ]
    return result


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    distances = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (row[3], distances[row[0], row[2]])
        for row in actual
        if (row[0], row[2]) in distances
    ]
    assert len(actual) == len(expected)
    assert all(score == pytest.approx(distance, rel=1e-12) for score, distance in hits)
    return len(hits) / len(expected)


def test_nn_descent_improves_graph_and_unseen_queries_have_high_recall(
    spark, monkeypatch, caplog
):
    vectors = np.random.default_rng(0).normal(size=(3040, 8)).tolist()
    rows = list(enumerate(vectors))[:3000]
    query_rows = list(enumerate(vectors))[3000:]
    exact_edges = {
        (row[0], row[2]) for row in reference_nearest_neighbours(rows, rows[:200])
    }

    def compute_edge_recall(graph) -> float:
        edges = graph.nodes.selectExpr("node", "explode(links)").collect()
        return len(exact_edges & set(map(tuple, edges))) / len(exact_edges)

    graph_options = {"degree": 12, "n_trees": 2, "leaf_size": 16}
    assert (
        compute_edge_recall(
            build_graph(make_vectors_df(spark, rows), max_passes=0, **graph_options)
        )
        < 0.5
    )
    assert "has not settled after 0 passes" in caplog.text
    # A small batch size splits neighbourhoods and candidate lists across Arrow batches.
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        graph = build_graph(make_vectors_df(spark, rows), **graph_options)
    assert compute_edge_recall(graph) > 0.95
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BYTES", 0)
    actual = graph.search(make_vectors_df(spark, query_rows), beam_width=32).collect()
    assert recall(actual, reference_nearest_neighbours(rows, query_rows)) > 0.95


def test_increases_beam_width_when_recall_is_low(spark, caplog):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(6000, 24)).tolist()))
    graph = build_graph(make_vectors_df(spark, rows), degree=8, max_passes=1)
    with caplog.at_level("INFO", neighbours.__name__):
        actual = graph.search(
            make_vectors_df(spark, rows[:400]), beam_width=16
        ).collect()
    assert recall(actual, reference_nearest_neighbours(rows, rows[:400])) > 0.92
    assert "at beam 32" in caplog.text


def test_search_avoids_repeated_distance_computations_and_full_scans(
    spark, monkeypatch
):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(2000, 6)).tolist()))
    graph = build_graph(make_vectors_df(spark, rows), 8)
    visited = []
    map_batches = neighbours.map_batches

    def spy_map_batches(pairs_df, *args):
        assert not re.search("Cartesian|NestedLoop", get_physical_plan(pairs_df))
        if "owner" in pairs_df.columns:
            visited.extend(pairs_df.select("owner", "node").collect())
        return map_batches(pairs_df, *args)

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    actual = graph.search(make_vectors_df(spark, rows[:20]), beam_width=32).collect()
    assert recall(actual, reference_nearest_neighbours(rows, rows[:20])) > 0.95
    assert len(visited) == len(set(visited)) < 20 * 2000 / 5


def test_search_on_disconnected_graph_finds_neighbours_or_raises(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(300, 4)).tolist()))
    schema = "node long, vector array<double>, vec_ids array<long>, links array<long>"
    disconnected_df = table(
        spark, schema, [(n, vector, [n], [n ^ 1]) for n, vector in rows]
    )
    graph = neighbours.NeighbourGraph(
        disconnected_df, n_dimensions=4, max_links=1, max_results=10
    )
    result_df = graph.search(
        make_vectors_df(spark, rows), beam_width=1024, min_recall=1
    )
    assert_rows_equal(result_df, reference_nearest_neighbours(rows, rows))
    monkeypatch.setattr(neighbours, "MAX_BEAM_WIDTH", 256)
    with pytest.raises(RuntimeError, match="recall stays at"):
        graph.search(make_vectors_df(spark, rows[:5]))


def test_handles_ties_duplicates_and_invalid_rows(spark):
    valid_rows = [(n, [1.0, 1.0]) for n in range(100, 130)] + [
        (n, [float(n), 0.0]) for n in range(1, 8)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, start=50),
        (None, [1.0, 0.5]),
        (1, [1.0, 0.0]),
        (2, [9.0, 9.0]),
    ]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert_rows_equal(
        nearest_neighbours(df, df), reference_nearest_neighbours(valid_rows, valid_rows)
    )


def test_searches_each_dimensionality_separately(spark):
    rows_2d = [(n, [1.0, float(n)]) for n in range(5)]
    rows_3d = [(7, [1.0] * 3), (8, [2.0] * 3)]
    df = make_vectors_df(spark, rows_2d + rows_3d)
    expected = reference_nearest_neighbours(
        rows_2d, rows_2d
    ) + reference_nearest_neighbours(rows_3d, rows_3d)
    assert_rows_equal(nearest_neighbours(df, df), expected)
    with pytest.raises(ValueError, match=r"lengths \[2, 3\]"):
        build_graph(df)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_rows(spark, n_rows):
    rows = [(n, [1.0, float(n)]) for n in range(n_rows)]
    graph = build_graph(make_vectors_df(spark, rows))
    assert_rows_equal(
        graph.search(make_vectors_df(spark, rows)),
        reference_nearest_neighbours(rows, rows),
    )
    with pytest.raises(ValueError, match="at most 10"):
        graph.search(make_vectors_df(spark, rows), k=11)


def test_nearest_embeddings_query_has_high_recall(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding")
    expected = reference_nearest_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0]
    )
    assert recall(queries.nearest_embeddings(spark, sample).collect(), expected) >= 0.99
