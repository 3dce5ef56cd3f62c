"""Tests for batch job outputs and restart behaviour."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sojourn.plans import eligibility, evaluation, jobs, topography, units, wards
from sojourn.plans.study import Study
from sojourn.queries.statements import SqlCatalog
from sojourn.settings import Settings
from sojourn.sources.output import MANIFEST_FILE, read_table
from sojourn.sources.schemas import SCHEMAS, SchemaError
from tests.build import day, read_csv_rows
from tests.compare import assert_matches_sql, open_extracts

STATEMENT_BY_TABLE = {
    eligibility.LINKED_STATES: "sentence_states_linked",
    eligibility.ELIGIBLE_FILES: "eligible_files",
    eligibility.CUSTODY_STATES: "custody_states",
    eligibility.ADJUSTMENT_SPELLS: "adjustment_spells",
    eligibility.FOLLOWUP: "eligibility_followup_job",
    topography.FACILITIES: "facility_reference",
    topography.UNIT_LIST: "unit_list",
    topography.CATEGORISED_CELLS: "cell_categories",
    topography.CELL_STATES: "cell_topography_job",
    wards.CELL_ASSIGNMENTS: "followed_cell_states",
    wards.WARD_EPISODES: "ward_link_job",
    units.FLOW_REPORT: "unit_flow_report_job",
}


def assert_matches_reference_sql(df, table, input_dir):
    assert_matches_sql(
        df, open_extracts(input_dir), SqlCatalog().standalone(STATEMENT_BY_TABLE[table])
    )


def copy_extracts(source_dir: str, target_dir: Path, names) -> str:
    target_dir.mkdir()
    for name in names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def restarted(spark, sample, tmp_path_factory):
    """Restart a study after a partial write of its third table; return the output path and table listing."""
    output_dir = tmp_path_factory.mktemp("study")
    jobs.whole_study_job(spark, sample, str(output_dir), stop_after="eligible_ap")
    ignore_manifest = shutil.ignore_patterns(f"*{MANIFEST_FILE}*")
    shutil.copytree(
        output_dir / "eligible_ap", output_dir / "h_situ_penit", ignore=ignore_manifest
    )
    return output_dir, jobs.whole_study_job(spark, sample, str(output_dir)).collect()


def test_restart_reuses_only_completed_tables(restarted):
    output_dir, listing = restarted
    assert [row.table_name for row in listing] == [
        table.name for table in STATEMENT_BY_TABLE
    ]
    assert [row.table_name for row in listing if row.reused] == [
        "h_situ_penale",
        "eligible_ap",
    ]
    assert all(
        row.n_rows == pq.read_table(output_dir / row.table_name).num_rows
        for row in listing
    )


@pytest.mark.parametrize("table", STATEMENT_BY_TABLE, ids=lambda table: table.name)
def test_published_tables_are_correct_sorted_and_compressed(
    spark, sample, restarted, table
):
    table_dir = restarted[0] / table.name
    assert_matches_reference_sql(read_table(spark, str(table_dir)), table, sample)
    part_files = [pq.ParquetFile(path) for path in sorted(table_dir.glob("*.parquet"))]
    sort_keys = [
        tuple(row.values())
        for part in part_files
        for row in part.read(table.order).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert {
        part.metadata.row_group(0).column(0).compression for part in part_files
    } == {"ZSTD"}


def test_reports_are_written_in_sort_order(restarted):
    reports = {
        report_dir.name: read_csv_rows(report_dir)
        for report_dir in (restarted[0] / "reports").iterdir()
    }
    assert len(reports) == 12 and all(reports.values())
    for name, count_col in (
        ("cell_category_changes", "n"),
        ("category_duplicates", "n_alike"),
    ):
        counts = [int(row[count_col]) for row in reports[name]]
        assert counts == sorted(counts, reverse=True)


def test_flow_report_has_per_unit_and_national_sheets(restarted):
    output_dir, _ = restarted
    sheets = [
        read_csv_rows(sheet_dir)
        for sheet_dir in (output_dir / "SAS_202310").glob("sheet=*")
    ]
    report = pq.read_table(output_dir / "flux_mensuel").to_pydict()
    assert sorted(sheet[0]["lc_sas"] for sheet in sheets) == sorted(
        set(report["lc_sas"])
    )
    labels = sorted(set(report["effectifs"]))
    assert all([row["effectifs"] for row in sheet] == labels for sheet in sheets)


def test_ward_job_requires_only_its_extracts_and_upstream_tables(
    spark, sample, restarted, tmp_path
):
    for name in ("suivi_ap", "cellule_etab"):
        shutil.copytree(restarted[0] / name, tmp_path / "out" / name)
    input_dir = copy_extracts(sample, tmp_path / "in", wards.INPUTS)
    episodes_df = jobs.ward_link_job(spark, input_dir, str(tmp_path / "out"))
    assert_matches_reference_sql(episodes_df, wards.WARD_EPISODES, sample)


def test_evaluation_job_reads_published_upstream_tables(
    spark, sample, restarted, tmp_path
):
    for name in ("suivi_ap", "eligible_quartier_ap"):
        shutil.copytree(restarted[0] / name, tmp_path / "out" / name)
    input_dir = copy_extracts(sample, tmp_path / "in", evaluation.INPUTS)
    result_df = jobs.unit_evaluation_job(spark, input_dir, str(tmp_path / "out"))
    reference_sql = SqlCatalog().standalone("unit_evaluation_job")
    assert_matches_sql(result_df, open_extracts(sample), reference_sql)
    assert (
        sum(
            bool(read_csv_rows(report_dir))
            for report_dir in (tmp_path / "out/reports").iterdir()
        )
        == 5
    )


def test_exit_matching_overwrites_control_reports_on_rerun(spark, sample, tmp_path):
    for _ in range(2):
        matched_df = jobs.unit_exit_matching_job(spark, sample, str(tmp_path))
    reference_sql = SqlCatalog().standalone("unit_exit_matching_job")
    assert_matches_sql(matched_df, open_extracts(sample), reference_sql)
    counts_by_type = read_csv_rows(tmp_path / "reports/matched_stays_by_exit_type")
    assert sum(int(row["n"]) for row in counts_by_type) == matched_df.count()
    measures = read_csv_rows(tmp_path / "reports/exits_granted_against_in_force")
    n_exits = sum(
        int(row[name]) for row in measures for name in row if name.startswith("n_")
    )
    assert n_exits == matched_df.filter("exit_id IS NOT NULL").count()


def test_downstream_stage_can_start_from_published_table(
    spark, sample, small_sample, restarted, tmp_path
):
    for name in ("ref_etab_fl", "h_cellule_red"):
        shutil.copytree(restarted[0] / name, tmp_path / name)
    upstream_files = sorted(tmp_path.glob("*/*"))
    states_df = jobs.cell_topography_job(
        spark, small_sample, str(tmp_path), start_from=["h_cellule_red"]
    )
    assert_matches_reference_sql(states_df, topography.CELL_STATES, sample)
    assert all(file.exists() for file in upstream_files)


def test_queries_reuse_published_tables_unless_stale(spark, sample, restarted):
    settings = Settings(tables_from=str(restarted[0]))
    episodes_df = Study.open(spark, sample, settings).wards.episodes
    assert {Path(file).parent.name for file in episodes_df.inputFiles()} == {
        "eligible_quartier_ap"
    }
    reconfigured_study = Study.open(
        spark, sample, replace(settings, hospital_facilities=())
    )
    assert any(
        "cells.parquet" in file
        for file in reconfigured_study.topography.cell_states.inputFiles()
    )


def test_resume_overwrites_tables_built_from_different_inputs(
    spark, small_sample, restarted, tmp_path
):
    output_dir = shutil.copytree(restarted[0], tmp_path / "out")
    followup_df = jobs.eligibility_followup_job(
        spark, small_sample, str(output_dir), resume=True
    )
    assert_matches_reference_sql(followup_df, eligibility.FOLLOWUP, small_sample)


def test_flow_report_respects_settings(spark, small_sample, tmp_path):
    settings = Settings(
        extraction_date=day("2023-01-01"), report_year=2022, report_months=(11, 12)
    )
    report_df = jobs.unit_flow_report_job(spark, small_sample, str(tmp_path), settings)
    assert report_df.columns == [
        "is_total",
        "lc_sas",
        "effectifs",
        "m11",
        "m12",
        "total",
    ]
    assert len(read_csv_rows(tmp_path / "SAS_202301" / "sheet=national")) == 6


def test_nothing_is_written_if_any_input_schema_is_invalid(
    spark, small_sample, tmp_path
):
    input_dir = copy_extracts(small_sample, tmp_path / "in", SCHEMAS)
    register_path = f"{input_dir}/lscpd_register.parquet"
    pq.write_table(pq.read_table(register_path).drop_columns("regime"), register_path)
    with pytest.raises(SchemaError, match="column regime is missing"):
        jobs.whole_study_job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
