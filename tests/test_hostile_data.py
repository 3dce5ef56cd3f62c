"""Tests for the main tables on corrupted, heavily skewed extracts and on empty extracts."""

from operator import attrgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sojourn.domain.terms import CELL, FILE
from sojourn.operators.grouping import MIN_HOT_ROWS_CONF
from sojourn.plans.study import Study
from sojourn.queries.catalogue import QUERIES
from sojourn.queries.statements import SqlCatalog
from sojourn.sources.schemas import SCHEMAS
from tests.build import session_conf
from tests.compare import assert_matches_sql, open_extracts
from tests.mangle import write_corrupted_extracts

SQL_CATALOG = SqlCatalog()

STUDY_TABLES = {
    "sentence_states_linked": "eligibility.linked_states",
    "eligible_files": "eligibility.eligible_files",
    "custody_states": "eligibility.custody_states",
    "adjustment_spells": "eligibility.adjustment_spells",
    "eligibility_followup_job": "eligibility.followup",
    "cell_topography_job": "topography.cell_states",
    "ward_at_date": "wards.located",
    "study_cohort": "wards.cohort",
    "unit_stay_outcomes": "units.outcomes",
    "unit_flow_report_job": "units.report",
    "unit_exit_matching_job": "units.matched_exits",
    "facility_quarter_panel": "evaluation.panel",
    "leave_rate_unit_vs_other": "evaluation.leave_rates",
    "unit_evaluation_job": "evaluation.answers",
    "return_to_custody_job": "inquiries.return_rates",
    "unit_merit_job": "inquiries.merit",
    "early_release_reconciliation_job": "inquiries.early_releases",
}


@pytest.fixture(scope="module", params=["mangled", "empty"])
def folder(request, spark, sample, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        for name in SCHEMAS:
            schema = pq.read_schema(f"{sample}/{name}.parquet")
            pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    else:
        write_skewed_extracts(sample, target_dir)
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "100"}):
        yield str(target_dir)


def values(folder, statement: str, column: str, condition: str = "true") -> list:
    relation = (
        open_extracts(folder).sql(SQL_CATALOG.standalone(statement)).filter(condition)
    )
    return sorted({value for (value,) in relation.select(column).fetchall()})


def write_skewed_extracts(sample: str, target_dir: Path) -> None:
    """Write a corrupted copy of the sample, with hot keys that exercise skew handling in every step."""
    file_ids = values(sample, "study_cohort", FILE)
    cell_id = values(sample, "unit_cells", CELL)[0]
    hot_keys = {
        ("custody_history", FILE): file_ids[0],
        ("custody_history", "id_ugc_ref"): cell_id,
        ("sentence_history", FILE): file_ids[1],
        ("movements", FILE): file_ids[2],
        ("cells", CELL): cell_id,
    }
    # A first pass is needed to find which custody files remain eligible after corruption.
    write_corrupted_extracts(sample, target_dir, hot_keys, seed=0)
    delayed_eligibility_filter = (
        "dt_dbt_elig > dt_ecrou_initial + 7 AND year(dt_fin_elig) = 2022"
    )
    eligible_ids = values(
        target_dir, "eligible_files", FILE, delayed_eligibility_filter
    )
    hot_keys["custody_history", FILE], hot_keys["sentence_history", FILE] = (
        eligible_ids[:2]
    )
    write_corrupted_extracts(sample, target_dir, hot_keys, seed=0)

    assert hot_keys["custody_history", FILE] in values(target_dir, "study_cohort", FILE)
    assert hot_keys["sentence_history", FILE] in values(
        target_dir, "eligibility_spells", FILE
    )
    assert cell_id in values(target_dir, "ward_at_date", "id_ugc_ref")


@pytest.fixture(scope="module")
def study(spark, folder):
    return Study.open(spark, folder)


@pytest.mark.parametrize("name", STUDY_TABLES)
def test_study_table_matches_reference_sql(study, folder, name):
    df = attrgetter(STUDY_TABLES[name])(study)
    assert_matches_sql(df, open_extracts(folder), SQL_CATALOG.standalone(name))


@pytest.mark.parametrize(
    "name",
    [
        "cell_place_use",
        "cell_state_runs",
        "extract_profile",
        "facility_transfers",
        "followup_resumed_from_buckets",
        "join_loss_audit",
        "last_release",
        "monthly_occupancy",
        "movement_custody_state",
        "movement_gaps",
        "planned_release_audit",
        "sentence_dates_next_end",
        "unit_admission_pool",
        "unit_pathways",
        "ward_before_unit",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    df = QUERIES[name](spark, folder)
    assert_matches_sql(df, open_extracts(folder), SQL_CATALOG.standalone(name))
