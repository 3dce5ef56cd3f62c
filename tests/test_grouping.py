"""Test that per-key operations return the same rows with and without hot-key splitting."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sojourn.operators import scans
from sojourn.operators.grouping import MIN_HOT_ROWS_CONF, Grouping, key_by_key
from tests.build import session_conf, table
from tests.compare import assert_rows_equal, collect_sorted_rows

SCHEMA = "key STRING, at INT, id INT, value INT"


def make_skewed_rows() -> list[tuple]:
    """Build rows with a hot key, a hot null key, small keys, tied and null times, and long null runs."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 100 + [f"small {n % 30}" for n in range(80)]
    return [
        (key, rng.choice([None, *range(6)]), n, rng.choice([None] * 8 + [n % 17 - 5]))
        for n, key in enumerate(keys)
    ]


def reference_scan(rows: list[tuple]) -> list[tuple]:
    def aggregate(func, values):
        non_null = [value for value in values if value is not None]
        return func(non_null) if non_null else None

    result = []
    sorted_rows = sorted(
        rows, key=lambda r: (r[0] or "", -1 if r[1] is None else r[1], r[2])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group)
        values = [row[3] for row in group_rows]
        for n, row in enumerate(group_rows):
            prefix, suffix = values[: n + 1], values[n:]
            lag_lead = [None, *values][n], [*values, None][n + 1]
            running = (
                aggregate(sum, prefix),
                aggregate(sum, suffix),
                aggregate(min, prefix),
                aggregate(min, suffix),
            )
            filled = aggregate(lambda v: v[-1], prefix), aggregate(
                lambda v: v[0], suffix
            )
            group_stats = (
                aggregate(min, values),
                aggregate(max, values),
                aggregate(sum, values),
                len(values),
            )
            result.append((*row, n + 1, *lag_lead, *running, *filled, *group_stats))
    return result


def every_scan(rows, groups):
    return groups.scan(
        rows,
        ["at", "id"],
        position=scans.row_number(),
        previous=scans.lag("value"),
        following=scans.lead("value"),
        sum_so_far=scans.running_sum("value"),
        sum_to_come=scans.running_sum("value", reverse=True),
        min_so_far=scans.running_min("value"),
        min_to_come=scans.running_min("value", reverse=True),
        last_known=scans.forward_fill("value"),
        next_known=scans.backward_fill("value"),
        least=scans.group_min("value"),
        greatest=scans.group_max("value"),
        total=scans.group_sum("value"),
        size=scans.group_size(),
    )


@pytest.mark.parametrize(
    "run", [every_scan, key_by_key(every_scan)], ids=["together", "apart"]
)
def test_scans_match_reference_implementation(spark, either_plan, run):
    df = table(spark, SCHEMA, make_skewed_rows()).repartition(3)
    assert_rows_equal(
        run(df, Grouping.measure(df, "key")), reference_scan(make_skewed_rows())
    )


def test_hot_keys_must_exceed_min_rows_and_per_task_share(spark):
    df = table(spark, SCHEMA, make_skewed_rows())
    assert not Grouping.measure(df, "key").hot
    for min_rows, n_hot in (("1", 2), ("120", 1)):
        with session_conf(spark, {MIN_HOT_ROWS_CONF: min_rows}):
            assert len(Grouping.measure(df, "key").hot) == n_hot


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(60_000).selectExpr("IF(id < 50000, 0, id) AS key", "0 AS at", "id")
    conf = {
        MIN_HOT_ROWS_CONF: "1000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        groups = Grouping.measure(df, "key")
        numbered = groups.scan(df, ["at", "id"], position=scans.row_number())
        joined = groups.attach(df, df.select("key").distinct())
        for result in (numbered.filter("position > 0"), joined):
            partition_counts = (
                result.withColumn("task", F.spark_partition_id())
                .groupBy("task")
                .count()
            )
            sizes = [size for _, size in collect_sorted_rows(partition_counts)]
            assert sum(sizes) == 60_000 and max(sizes) < 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_matches_plain_join(spark, either_plan, how):
    df = table(spark, SCHEMA, make_skewed_rows())
    lookup_df = table(
        spark,
        "key STRING, fact INT",
        [("hot", 1), ("hot", 2), ("small 3", 3), (None, 4)],
    )
    grouping = Grouping.measure(df, "key")
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert_rows_equal(grouping.attach(df, lookup_df, how), expected)
    assert_rows_equal(
        grouping.apart(df, lambda part, groups: groups.attach(part, lookup_df, how)),
        expected,
    )


def test_attach_rejects_joins_that_would_duplicate_salted_rows(spark):
    df = table(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="full"):
        Grouping.bounded("key").attach(df, df, "full")
    with pytest.raises(ValueError, match="subgroups"):
        Grouping.bounded("key").and_by("at").attach(df, df)


def test_distinct_removes_duplicates(spark, either_plan):
    df = table(spark, SCHEMA, make_skewed_rows() * 2 + make_skewed_rows()[:1] * 300)
    assert_rows_equal(
        Grouping.measure(df, "key").distinct(df, ["at", "id"]), make_skewed_rows()
    )


def test_subgroup_scan_overwrites_existing_column(spark, either_plan):
    df = table(spark, SCHEMA, make_skewed_rows())
    subgroups = Grouping.measure(df, "key").and_by("at")
    total = F.expr("sum(value) OVER (PARTITION BY key, at)")
    expected = collect_sorted_rows(df.withColumn("value", total))
    assert_rows_equal(subgroups.scan(df, value=scans.group_sum("value")), expected)


def test_key_by_key_transforms_can_be_chained(spark, either_plan):
    @key_by_key
    def lag_value(rows, groups):
        return groups.scan(rows, ["at", "id"], value=scans.lag("value"))

    df = table(spark, SCHEMA, make_skewed_rows())
    grouping = Grouping.measure(df, "key")
    lag_two = F.expr("lag(value, 2) OVER (PARTITION BY key ORDER BY at, id)")
    assert_rows_equal(
        lag_value(lag_value(df, grouping), grouping),
        collect_sorted_rows(df.withColumn("value", lag_two)),
    )
