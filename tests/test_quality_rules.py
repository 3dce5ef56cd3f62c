"""Tests for the data quality audits, using a small delivery with synthetic defects."""

import pyarrow.parquet as pq
import pytest

from sojourn.domain.terms import FACILITY, FILE
from sojourn.queries import quality
from sojourn.sources.schemas import SCHEMAS
from tests.build import make_custody_state, day, make_extract, make_release
from tests.cases import OPEN_END_DATE, SITE, make_cell, cell_location, make_sentence
from tests.compare import assert_rows_equal

VALID_STATE = make_custody_state(1, "A", "2020-01-01", "2020-01-09", **cell_location(1))

RECORDS = {
    "custody_history": [
        VALID_STATE,
        VALID_STATE,
        make_custody_state(2, "A", "2020-01-10", "2020-01-18", **cell_location(2)),
        make_custody_state(3, "A", "2020-01-20", "2020-02-01", **cell_location(-3)),
        make_custody_state(
            4, "A", "2020-02-01", OPEN_END_DATE, cd_etablissement="(ND)"
        ),
        make_custody_state(5, "A", "2020-03-01", "2020-03-01", cd_etablissement=""),
        make_custody_state(
            6, "A", "2020-03-01 12:00", "2020-02-01", cd_etablissement=f"{SITE} "
        ),
        make_custody_state(7, "A", "2020-04-01", cd_amenagement_peine="PE"),
    ],
    "sentence_history": [
        *[make_sentence(1, "A", "2020-01-01", "2020-02-01", 1)] * 2,
        make_sentence(2, "too long", "2020-01-01", "2020-12-21", 10),
        make_sentence(3, "no entry", "2020-01-01", OPEN_END_DATE, 1),
        make_sentence(4, "stale", "2020-01-01", "2019-12-31", 1),
        make_sentence(5, "latest", "2020-12-31", None, 1),
    ],
    "movements": [
        make_release(1, "A", "2020-02-01"),
        make_release(2, "too long", "2020-12-01"),
        make_release(3, "too long", "2020-12-01 09:00"),
    ],
    "custody_start": [
        *(
            {FILE: "A", "dt_ecrou_initial": start}
            for start in ("2020-01-01", "2020-01-04", None)
        ),
        *(
            {FILE: "too long", "dt_ecrou_initial": f"2020-01-01 {hour}:00"}
            for hour in (10, 11)
        ),
    ],
    "cells": [make_cell(1, 1, date_fin=OPEN_END_DATE)],
    "facility_history": [{FACILITY: SITE}],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("faulty")
    for name in SCHEMAS:
        df = make_extract(spark, name, *RECORDS.get(name, ()))
        pq.write_table(df.toArrow(), input_dir / f"{name}.parquet")
    return str(input_dir)


def test_profile_distinguishes_missing_value_types(spark, folder):
    profile_df = quality.extract_profile(spark, folder).filter(
        f"column_name = '{FACILITY}'"
    )
    assert_rows_equal(
        profile_df.drop("column_name"),
        [("custody_history", 8, 1, 1, 1, 1, 3), ("cells", 1, 0, 0, 0, 0, 1)],
    )


def test_interval_audit_counts_at_most_one_defect_per_interval(spark, folder):
    audit_df = quality.history_interval_audit(spark, folder).filter(
        "table_name = 'custody_history'"
    )
    assert_rows_equal(audit_df, [("custody_history", 2020, 7, 1, 1, 1, 1, 1, 1)])


def test_join_loss_audit_separates_unknown_keys_from_orphans(spark, folder):
    assert_rows_equal(
        quality.join_loss_audit(spark, folder),
        [
            ("sentence_start", 6, 0, 3, 3),
            ("movement_custody", 3, 0, 2, 1),
            ("custody_cell", 8, 5, 1, 1),
            ("custody_facility", 8, 2, 2, 2),
            ("cell_facility", 1, 0, 0, 0),
            ("custody_court", 8, 2, 6, 3),
        ],
    )


def test_reports_cell_id_coverage_and_custody_start_conflicts(spark, folder):
    assert_rows_equal(
        quality.cell_id_coverage(spark, folder),
        [
            ("id_ugc_ref", 2, day("2020-01-01"), day("2020-01-18")),
            ("id_ugc_ref_histo", 0, None, None),
        ],
    )
    assert_rows_equal(
        quality.custody_start_conflicts(spark, folder),
        [("A", 3, 2, day("2020-01-01"), day("2020-01-04"), 3)],
    )


def test_cohort_attrition_counts_files_dropped_by_each_filter(spark, folder):
    assert_rows_equal(
        quality.cohort_attrition(spark, folder).drop("stage"),
        [(1, 5, 0), (2, 3, 2), (3, 2, 1), (4, 1, 1), (5, 1, 0), (6, 1, 0), (7, 1, 0)],
    )


def test_adjustment_rules_disagree_before_measure_starts(spark, folder):
    assert_rows_equal(
        quality.adjustment_rule_agreement(spark, folder),
        [(2020, "NONE", "NONE", 6, 1, 6 / 7), (2020, "PE_HEB", "NONE", 1, 1, 1 / 7)],
    )


def test_planned_release_audit_compares_only_usable_dates(spark, folder):
    assert_rows_equal(
        quality.planned_release_audit(spark, folder),
        [("GENESIS", 2020, "CO", 5, 5, 1, 1, 1, 2, -10.0, -10.0)],
    )
