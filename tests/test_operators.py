"""Tests for miscellaneous operators against brute-force references or hand-computed results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sojourn.operators import columns, picking, tabulate
from sojourn.operators.changes import diff_snapshots
from sojourn.operators.components import connected_components
from sojourn.operators.grouping import Grouping
from sojourn.operators.intervals import sum_active_over_time
from sojourn.operators.nearest import join_nearest_neighbour
from tests.build import day, table
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_column_names_are_normalised_to_snake_case(spark):
    raw_df = table(spark, "`NM_ECROU` INT, `Date d'écrou ` INT, placesSL INT", [])
    assert columns.normalise_names(raw_df).columns == [
        "nm_ecrou",
        "date_d_ecrou",
        "places_sl",
    ]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalise_names(table(spark, "`a b` INT, `A-B` INT", []))


def test_cleaning_selects_columns_by_data_type(spark):
    raw_df = table(
        spark, "code STRING, n INT, at TIMESTAMP_NTZ", [("(NR)", 1, "2020-01-01 23:59")]
    )
    cleaned_df = columns.timestamps_to_dates(columns.clear_placeholders(raw_df))
    assert_rows_equal(cleaned_df, [(None, 1, day("2020-01-01"))])


def test_row_selection_sorts_nulls_last_in_both_directions(spark):
    df = table(
        spark,
        "key INT, closed DATE, name STRING",
        [
            (1, None, "a"),
            (1, "2019-01-01", "b"),
            (1, "2020-01-01", None),
            (1, "2020-01-01", "c"),
            (2, None, None),
        ],
    )
    order_by = [picking.latest_first("closed"), picking.nulls_last("name")]
    first_df = picking.first_per_key(df, ["key"], order_by, F.count("*").alias("n"))
    assert_rows_equal(first_df, [(1, day("2020-01-01"), "c", 4), (2, None, None, 1)])
    tied_df = picking.rows_at_maximum(df, Grouping.bounded("key"), "closed")
    assert_rows_equal(tied_df.select("name"), [("c",), (None,)])


def test_subtotals_are_distinguished_from_null_group_keys(spark):
    df = table(spark, "a STRING, b STRING, n INT", [("p", "q", 1), ("p", None, 2)])
    total = F.sum("n").alias("n")
    assert_rows_equal(
        tabulate.with_subtotals(df, ["a", "b"], total),
        [(0, "p", "q", 1), (0, "p", None, 2), (1, "p", None, 3), (3, None, None, 3)],
    )
    assert_rows_equal(
        tabulate.with_subtotals(df.filter("n > 5"), ["a", "b"], total), []
    )


def test_monthly_series_count_distinct_people_and_pivot_by_month(spark):
    visits = [
        (1, "2023-01-05"),
        (1, "2023-01-20"),
        (2, "2023-01-31"),
        (2, "2023-03-01"),
        (3, None),
    ]
    df = table(spark, "person INT, on DATE", visits)
    series = {
        "all": F.col("on"),
        "first person": F.when(F.col("person") == 1, F.col("on")),
    }
    counts_df = tabulate.count_distinct_by_month(df, [], "person", "series", series)
    assert_rows_equal(
        tabulate.pivot_months(counts_df, ["series", "annee"], "n", [1, 2, 3]),
        [("all", 2023, 2, 0, 1, 3), ("first person", 2023, 1, 0, 0, 1)],
    )


def test_snapshot_diff_uses_null_safe_equality(spark):
    old_df = table(spark, "key INT, value INT", [(1, None), (2, None), (3, 3)])
    new_df = table(spark, "key INT, value INT", [(1, None), (2, 2), (4, None)])
    changes_df = diff_snapshots(old_df, new_df, ["key"]).select("key", "change_type")
    assert_rows_equal(
        changes_df, [(1, "same"), (2, "update"), (3, "delete"), (4, "insert")]
    )


@pytest.mark.parametrize("every", ["day", "month"])
def test_active_interval_sums_match_brute_force(spark, every):
    rng = random.Random(3)
    rows = []
    for _ in range(40):
        start = day("2023-11-01") + timedelta(rng.randrange(400))
        end = start + timedelta(rng.randrange(-5, 70))
        rows.append((rng.choice(["a", "b", None]), start, end, rng.randrange(3)))
    expected = Counter()
    for site, start, end, amount in rows:
        for active_date in (
            start + timedelta(offset) for offset in range((end - start).days)
        ):
            if every == "day" or active_date.day == 1:
                expected[site, active_date] += amount
    intervals_df = table(spark, "site STRING, start DATE, until DATE, amount INT", rows)
    totals_df = sum_active_over_time(
        intervals_df, ["site"], "start", "until", ["amount"], every=every
    )
    assert_rows_equal(totals_df, [(*key, amount) for key, amount in expected.items()])


def test_connected_components_of_long_path_star_and_cycle(spark, either_plan):
    path = [(n, n + 1) for n in range(60)]
    star = [(1000 + n, 5000) for n in range(200)]
    cycle = [(100, 101), (101, 102), (102, 100), (101, 100)]
    ignored_edges = [(7000, 7000), (7001, None)]
    edges_df = table(spark, "a INT, b INT", path + star + cycle + ignored_edges)
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(edges_df, "a", "b")
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        sorted({endpoint for edge in graph for endpoint in edge})
        for graph in (path, cycle, star)
    ]
    assert sorted(nodes_by_component.values()) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert_rows_equal(
        connected_components(table(spark, "a INT, b INT", []), "a", "b"), []
    )


@pytest.mark.parametrize("width", [1, 6, 900])
def test_nearest_neighbour_join_matches_brute_force(spark, either_plan, width):
    rng = random.Random(width)

    def make_points(count, blocks):
        ids = rng.sample(range(1000), count)
        return [
            (
                point_id,
                rng.choice(blocks),
                rng.randrange(width) - 3,
                rng.randrange(-9, width),
            )
            for point_id in ids
        ]

    query_points = make_points(80, ["a", "a", "b", "empty", None]) + [
        (1000, "a", None, 1)
    ]
    candidates = make_points(70, ["a", "a", "b", None])
    expected = []
    for query_id, block, x, y in query_points:
        block_candidates = [
            c for c in candidates if c[1] == block and None not in (block, x)
        ]
        distances = [
            (abs(x - other_x) + abs(y - other_y), other_id)
            for other_id, _, other_x, other_y in block_candidates
        ]
        expected.append((query_id, *min(distances, default=(None, None))))
    schema = "id INT, block STRING, x INT, y INT"
    matched_df = join_nearest_neighbour(
        table(spark, schema, query_points),
        table(spark, schema, candidates),
        ["block"],
        "x",
        "y",
    )
    assert_rows_equal(matched_df.select("id", "distance", "neighbour.id"), expected)
