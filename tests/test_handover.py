"""Test the reads and shuffles between pipeline stages."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sojourn.domain import unit_views
from sojourn.operators import bloom, joins
from sojourn.operators.asof import asof_join, forward_asof_join_with_ties
from sojourn.operators.components import connected_components
from sojourn.operators.grouping import MIN_HOT_ROWS_CONF, Grouping
from sojourn.operators.handover import hand_over
from sojourn.operators.statistics import gather_statistics
from sojourn.plans import base, eligibility, jobs, topography
from sojourn.plans.study import Study
from sojourn.queries.statements import SqlCatalog
from sojourn.settings import Settings
from sojourn.sources.buckets import BucketLayout
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint
from tests.build import session_conf, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    open_extracts,
    collect_sorted_rows,
)
from tests.executed import sum_operator_metric, find_operators

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STATIC_PLAN_CONF = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}


def make_skewed_df(spark, n_rows: int = 90_000):
    """Build a DataFrame where a third of the rows have key ``hot`` and half have cell 7."""
    return spark.range(0, n_rows, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id div 10)) AS key",
        "IF(id % 2 = 0, 7, id) AS cell",
        "id",
    )


def test_stages_do_not_reshuffle_upstream_tables(
    spark, small_sample, tmp_path, monkeypatch
):
    n_shuffles = []
    original_write = BucketLayout.write

    def count_shuffles_and_write(layout, df, path):
        n_shuffles.append(len(find_operators(df, "Exchange")))
        return original_write(layout, df, path)

    def count_shuffles_and_checkpoint(df):
        n_shuffles.append(len(find_operators(df, "Exchange")))
        return checkpoint(df)

    monkeypatch.setattr(BucketLayout, "write", count_shuffles_and_write)
    monkeypatch.setattr(base, "checkpoint", count_shuffles_and_checkpoint)
    out = OutputFolder(spark, str(tmp_path))
    with session_conf(
        spark, STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": "2"}
    ), out.publishing():
        study = Study(Extracts(spark, small_sample), output=out)
        study.publish([*eligibility.TABLES, *topography.CELL_TABLES])
    # Shuffled inputs: three extracts for the first table, one for the third, then the cell versions.
    assert n_shuffles == [3, 0, 1, 0, 0, 0, 1, 0]


def test_stage_runs_once_and_staging_files_are_deleted_after_publish(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    df = spark.range(1000).selectExpr(
        "id", "reflect('java.util.UUID', 'randomUUID') AS drawn"
    )
    with out.publishing():
        staged_df = out.table(
            "t", ["drawn"], lambda: df, lambda: Grouping.bounded("id")
        )
        staged_rows = collect_sorted_rows(staged_df)
        staged_files = staged_df.inputFiles()
    assert collect_sorted_rows(out.read("t")) == staged_rows
    assert staged_files and not any(
        Path(file.removeprefix("file:")).exists() for file in staged_files
    )


def test_background_sort_failure_fails_the_run(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/notes.txt").write_text("keep me")
    out = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), out.publishing():
        out.table("t", ["id"], lambda: spark.range(3), lambda: Grouping.bounded("id"))


def test_hand_over_splits_hot_key_across_files(spark):
    df = make_skewed_df(spark)
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "1000"}):
        staged_df = hand_over(df, Grouping.measure(df, "key"))
    rows_per_file = [
        spark.read.parquet(file).count() for file in staged_df.inputFiles()
    ]
    assert max(rows_per_file) < df.count() / 8
    assert_rows_equal(staged_df, df.collect())


def test_single_scan_computes_row_count_hot_keys_and_aggregates(spark, monkeypatch):
    df, executed_queries = make_skewed_df(spark), []
    original_take = type(df).take
    monkeypatch.setattr(
        type(df),
        "take",
        lambda self, n: executed_queries.append(self) or original_take(self, n),
    )
    key_filters = {"key": F.lit(True), "cell": F.col("id") % 4 == 0, "id": F.lit(True)}
    with session_conf(spark, STATIC_PLAN_CONF | {MIN_HOT_ROWS_CONF: "4000"}):
        n_rows, large_keys, aggregates = gather_statistics(
            df, key_filters, {"last": F.max("id")}
        )
        assert [len(find_operators(query, "Range")) for query in executed_queries] == [
            1
        ]
    sizes = {
        key: [size for _, size in key_counts] for key, key_counts in large_keys.items()
    }
    assert (n_rows, aggregates) == (90_000, {"last": "89999"})
    assert sizes == {
        "key": [pytest.approx(30_000, 0.1)],
        "cell": [pytest.approx(22_500, 0.1)],
        "id": [],
    }
    empty_stats = gather_statistics(
        df.filter("id < 0"), {"key": F.lit(True)}, {"last": F.max("id")}
    )
    assert empty_stats == (0, {"key": []}, {"last": None})


def test_statistics_are_computed_once_and_reused_on_resume(
    spark, sample, small_sample, tmp_path, monkeypatch
):
    scanned = []
    original_measure = base.measure_extract
    output = str(tmp_path)
    monkeypatch.setattr(
        base,
        "measure_extract",
        lambda name, df: scanned.append(name) or original_measure(name, df),
    )
    jobs.whole_study_job(spark, small_sample, output, stop_after="h_situ_penale")
    jobs.whole_study_job(spark, small_sample, output, stop_after="eligible_ap")
    same_input_study = Study.open(spark, small_sample, Settings(tables_from=output))
    same_input_study.eligibility.sentence_states.count()
    assert scanned == ["sentence_history"]
    other_input_run = Study.open(spark, sample, Settings(tables_from=output)).run
    for _ in range(2):
        other_input_run.files_of("sentence_history")
        other_input_run.files_of("custody_history")
        other_input_run.assigned_cells()
    assert scanned == ["sentence_history", "sentence_history", "custody_history"]


def test_filter_by_keys_drops_most_unmatched_rows_before_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id > 0, string(id div 2), NULL) AS key", "id"
    )
    keys_df = spark.range(10, 100_000, 20).selectExpr(
        "string(id) AS key", "-id AS lent"
    )
    with session_conf(spark, STATIC_PLAN_CONF):
        filtered_df = joins.filter_by_keys(df, keys_df, Grouping.bounded("key"))
        assert_rows_equal(filtered_df, df.join(keys_df, "key").collect())
    min_shuffled = filtered_df.count() + keys_df.count()
    assert (
        min_shuffled
        <= sum_operator_metric(filtered_df, "Exchange", "shuffleRecordsWritten")
        < min_shuffled + 2000
    )


@pytest.mark.parametrize("looked_up", ["exits", "origins"])
def test_states_of_cases_without_unit_stay_are_not_shuffled(
    spark, sample, monkeypatch, looked_up
):
    def collect_with_shuffle_count() -> tuple[list, int]:
        study = Study.open(spark, sample)
        history = study.extracts["custody_history"]
        groups = study.run.files_of("custody_history")
        if looked_up == "exits":
            result = study.units.exits
        else:
            result = unit_views.entry_origins(study.units.presence, history, groups)
        return result.collect(), sum_operator_metric(
            result, "Exchange", "shuffleRecordsWritten"
        )

    with session_conf(spark, STATIC_PLAN_CONF):
        rows, n_shuffled = collect_with_shuffle_count()
        monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 0)
        expected, n_unfiltered = collect_with_shuffle_count()
    assert rows and Counter(rows) == Counter(expected)
    assert n_shuffled < n_unfiltered / 4


@pytest.mark.parametrize(
    "conf", [NO_BROADCAST_CONF, STATIC_PLAN_CONF], ids=["adaptive", "fixed"]
)
def test_stay_outcomes_match_reference_sql_with_bloom_filters(spark, sample, conf):
    with session_conf(spark, conf):
        outcomes = Study.open(spark, sample).units.outcomes
    statement = SqlCatalog().standalone("unit_stay_outcomes")
    assert_matches_sql(outcomes, open_extracts(sample), statement)


@pytest.mark.parametrize(
    "max_bytes", [1, 100, 10**6], ids=["no filter", "crowded", "roomy"]
)
def test_filter_by_keys_is_exact_for_any_bloom_filter_size(
    spark, either_plan, monkeypatch, max_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    df = make_skewed_df(spark, 6000)
    keys_df = table(
        spark, "key STRING", [("hot",), (None,), *((str(n),) for n in range(0, 900, 3))]
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        filtered_df = joins.filter_by_keys(df, keys_df, Grouping.measure(df, "key"))
        assert_rows_equal(filtered_df, df.join(keys_df, "key").collect())


def test_forward_join_with_ties_matches_asof_join_for_one_event_per_key(spark):
    events = table(
        spark, "key INT, at INT", [(1, 5), (2, 5), (3, None), (4, 9), (None, 1), (5, 0)]
    )
    state_rows = [
        (1, 4, "a"),
        (1, 5, "b"),
        (1, 5, "c"),
        (1, 6, "d"),
        (2, 7, "e"),
        (2, None, "f"),
    ]
    states = table(
        spark,
        "key INT, since INT, name STRING",
        [*state_rows, (3, 1, "g"), (4, 1, "h")],
    )
    args = events, states, Grouping.bounded("key"), "at", "since"
    assert_rows_equal(
        forward_asof_join_with_ties(*args),
        asof_join(*args, direction="forward").collect(),
    )


def test_connected_components_handles_hub_node_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    edges = [(0, n) for n in range(1, 300)] + [(1000, 1001), (1002, 1001)]
    with session_conf(spark, NO_BROADCAST_CONF | {MIN_HOT_ROWS_CONF: "20"}):
        components = connected_components(
            table(spark, "a LONG, b LONG", edges), "a", "b"
        )
        summary = (
            components.groupBy("component")
            .agg(F.min("node"), F.count("*"))
            .drop("component")
        )
        assert_rows_equal(summary, [(0, 300), (1000, 3)])
