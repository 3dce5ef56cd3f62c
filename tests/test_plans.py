"""Tests for physical plan properties that affect performance on large extracts."""

import re

import pytest

from sojourn.operators.grouping import MIN_HOT_ROWS_CONF
from sojourn.plans import base
from sojourn.plans.study import Study
from sojourn.queries import population
from tests.build import make_custody_state, session_conf
from tests.cases import make_study


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning the physical plan, with auto-broadcast off to mimic large inputs."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_conf(spark, large_input_conf):
        yield explain


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_building_spells_shuffles_each_extract_once(spark, small_sample, plan_of):
    eligibility = Study.open(spark, small_sample).eligibility
    assert (
        get_shuffle_keys(plan_of(eligibility.eligibility_spells))
        == ["nm_ecrou_init"] * 3
    )
    assert (
        get_shuffle_keys(plan_of(eligibility.custody_states)) == ["nm_ecrou_init"] * 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_sample, plan_of):
    plan = plan_of(Study.open(spark, small_sample).eligibility.final_releases)
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "EqualTo(tp_source,GENESIS)" in pushed_filters
        and "IsNotNull(dt_mouvement_reel)" in pushed_filters
    )
    assert "dt_modification" not in plan


def test_as_of_join_plan_has_no_join_operator(spark, small_sample, plan_of):
    assert "Join" not in plan_of(population.movement_custody_state(spark, small_sample))


def test_long_pipelines_avoid_python_udfs_and_cartesian_joins(
    spark, small_sample, plan_of
):
    study = Study.open(spark, small_sample)
    for df in (study.wards.cohort, study.units.presence, study.units.report):
        assert not re.search("Python|Cartesian|NestedLoop", plan_of(df))


def test_lookup_tables_are_broadcast_only_within_size_limit(
    spark, small_sample, plan_of, monkeypatch
):
    assert "Broadcast" in plan_of(
        Study.open(spark, small_sample).topography.cell_states
    )
    monkeypatch.setattr(base, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(
        Study.open(spark, small_sample).topography.cell_states
    )


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    duplicates_df = spark.range(3_000_000).selectExpr(
        "'0042' AS nm_ecrou_init", "TIMESTAMP_NTZ '2020-01-01' AS dt_ecrou_initial"
    )
    duplicates_df.write.parquet(str(tmp_path / "custody_start.parquet"))
    study = Study.open(spark, str(tmp_path))
    assert study.extracts.signature("custody_start").n_bytes < 1024**2
    assert len(study.run.files_of("custody_start").hot) == 1


def test_history_is_filtered_to_eligible_files_before_window_functions(
    spark, small_sample, plan_of
):
    plan = plan_of(Study.open(spark, small_sample).eligibility.custody_states)
    assert plan.count("Join") == 1
    assert "Window" not in plan.partition("Join")[2]


def test_unit_presence_scans_history_once_with_skewed_cell_keys(spark, sample, plan_of):
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "2000"}):
        plan = plan_of(Study.open(spark, sample).units.presence)
    assert plan.count("custody_history.parquet") == 1
    assert "id_ugc_ref" not in get_shuffle_keys(plan)


@pytest.mark.parametrize(("cell_id", "n_hot"), [(-3, 0), (-2, 1)])
def test_unknown_cell_id_is_excluded_from_hot_keys(spark, cell_id, n_hot):
    states = [
        make_custody_state(n, str(n), "2020-01-01", id_ugc_ref=cell_id)
        for n in range(50)
    ]
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "10"}):
        assert (
            len(make_study(spark, custody_history=states).run.assigned_cells().hot)
            == n_hot
        )
