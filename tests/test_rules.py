"""Tests for the business rules, using cases small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from sojourn import Settings
from sojourn.domain import adjustments, effects, openings
from sojourn.domain.terms import FILE
from sojourn.operators.grouping import Grouping
from tests.build import make_custody_state, day, make_extract, make_release, table
from tests.cases import (
    OPEN_END_DATE,
    SITE,
    UNIT_RECORDS,
    make_cell,
    make_followup_study,
    cell_location,
    make_study,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_followup_includes_parole_and_excludes_interrupted_eligibility(spark):
    plan = make_followup_study(spark).eligibility
    assert_rows_equal(
        plan.followup.select(FILE, "amenagement", "dt_dbt_ap", "dt_fin_elig"),
        [
            ("tagged", "DDSE", day("2020-12-30"), day("2020-12-30")),
            ("paroled", "LC", day("2020-09-15"), day("2020-12-30")),
            ("served", "Non_AP", None, day("2020-11-01")),
        ],
    )
    thresholds_df = plan.followup.select(
        "dt_dbt_elig_lsc", "dt_dbt_elig_lscd"
    ).distinct()
    assert_rows_equal(thresholds_df, [(day("2020-08-30"), day("2020-09-30"))])


@pytest.mark.parametrize(
    ("legacy_dates", "expected"),
    [
        (
            False,
            [
                ("MA/QMA", "2020-01-01", "2020-05-01"),
                ("SAS", "2020-05-01", "2020-11-01"),
            ],
        ),
        (
            True,
            [
                ("MA/QMA", "2020-11-01", "2020-05-02"),
                ("SAS", "2020-05-02", "2020-11-01"),
            ],
        ),
    ],
)
def test_ward_episodes_with_current_and_legacy_dates(spark, legacy_dates, expected):
    study = make_followup_study(
        spark,
        Settings(legacy_dates=legacy_dates),
        cells=[
            make_cell(1, 1, lc_code="MA-1"),
            make_cell(2, 2, "2022-01-01", cd_type_quartier="SAS"),
        ],
        facility_history=[{"cd_etablissement": SITE, "type_etab": "CP"}],
        court_map=[{"n_calc": SITE.lstrip("0")}],
    )
    episodes_df = study.wards.episodes.select(
        "cd_quartier_simple", "date_situ_ugc", "date_next_situ_ugc"
    )
    assert_rows_equal(
        episodes_df, [(ward, day(start), day(end)) for ward, start, end in expected]
    )


def test_conflicting_adjustment_codes_resolve_by_precedence(spark):
    cases = [
        ({"cd_motif_hebergement": "PSE", "cd_amenagement_peine": "PE"}, False, "DDSE"),
        ({"cd_motif_hebergement": "PE"}, False, "PE_nheb"),
        ({"cd_amenagement_peine": "PE", "cd_type_amenagement": "SL"}, True, "PE_heb"),
        ({"cd_type_amenagement": "SL", "cd_categ_admin": "QCSLH"}, True, "SL"),
        ({"cd_amenagement_peine": "SL"}, True, None),
        ({"cd_type_amenagement": "DDSE", "cd_motif_hebergement": "pse"}, True, None),
    ]
    states = (
        make_custody_state(n, "A", "2020-01-01", **case[0])
        for n, case in enumerate(cases)
    )
    classified_df = adjustments.classify_by_codes(
        make_extract(spark, "custody_history", *states)
    )
    assert_rows_equal(
        classified_df, [(n, "A", *case[1:]) for n, case in enumerate(cases)]
    )


@pytest.mark.parametrize(
    ("settings", "begun", "suspended_in_spell"),
    [
        (Settings(), (None, False), True),
        (Settings(keep_adjustment_after_start=True), ("PE_heb", True), True),
        (Settings(suspension_ends_spell=True), (None, False), False),
    ],
)
def test_custody_states_shift_to_execution_and_suspension_dates(
    spark, settings, begun, suspended_in_spell
):
    placement_fields = {"cd_amenagement_peine": "PE", "dt_debut_exec": "2020-01-10"}
    history_df = make_extract(
        spark,
        "custody_history",
        make_custody_state(
            1,
            "A",
            "2020-01-01",
            "2020-02-01",
            **placement_fields,
            dt_suspsl="1900-01-01",
        ),
        make_custody_state(
            2,
            "A",
            "2020-02-02",
            OPEN_END_DATE,
            **placement_fields,
            dt_suspsl="2020-03-01",
        ),
    )
    eligible_df = table(spark, f"{FILE} STRING, dt_leveecr DATE", [("A", "2020-06-01")])
    states_df = adjustments.custody_states(
        history_df, Grouping.bounded(FILE), eligible_df, settings
    )
    assert_rows_equal(
        states_df.select(
            "dt_situ_penit", "dt_next_situ_penit", "amenagement", "indic_amenagement"
        ),
        [
            (day("2020-01-10"), day("2020-03-01"), *begun),
            (day("2020-03-01"), day("2020-06-01"), None, suspended_in_spell),
        ],
    )


def test_cell_categories_are_derived_from_facility_label_and_flags(spark):
    study = make_study(
        spark,
        Settings(hospital_facilities=(SITE,)),
        facility_history=[
            {
                "cd_etablissement": SITE,
                "type_etab": "CP",
                "dt_fermeture": OPEN_END_DATE,
            },
            {
                "cd_etablissement": "remand",
                "type_etab": "MA",
                "dt_fermeture": OPEN_END_DATE,
            },
        ],
        capacity_history=[
            {"cd_etablissement": SITE, "dt_mois": 45000, "places_theo_f": 5}
        ],
        cells=[
            make_cell(1, 1, cd_type_quartier="MA/QMA", fl_sl=2),
            make_cell(2, 2, cd_type_quartier="CSL/QSL", lc_code="QF-1"),
            make_cell(3, 3, lc_code="CD-DISC"),
            make_cell(4, 4, cd_type_hebergement="EPSN"),
            make_cell(5, 5, cd_etablissement="remand", lc_code="SAS-QF", fl_femme=1),
            make_cell(6, 6, lc_code="(ND)"),
        ],
    )
    expected = ["QMA_NORM_H", "QSL_SL_F", "QCD_DISC_H", "QMA_EPSN_H", "MA_NORM_H", None]
    categorised_df = study.topography.categorised_cells
    assert_rows_equal(
        categorised_df.select("id_ugc", "cd_categ_admin_red"),
        enumerate(expected, start=1),
    )


def test_unit_exits_are_classified_by_precedence_and_exclude_escapes(spark):
    file_ids = ["automatic", "supervised", "adjusted", "escaped"]
    stays = [
        make_custody_state(n, file_id, "2023-02-01", "2023-04-30", **cell_location(1))
        for n, file_id in enumerate(file_ids)
    ]
    exits = [
        make_custody_state(
            10 + n,
            file_id,
            "2023-05-01",
            cd_motif_hebergement="DDSE",
            top_evade=escape_flag,
        )
        for n, (file_id, escape_flag) in enumerate(zip(file_ids, "0001", strict=True))
    ]
    granted_fields = {
        "nom_fichier": "LSCPD_Détenus_2023-10.xlsx",
        "prononce": "Accordé",
    }
    plan = make_study(
        spark,
        **UNIT_RECORDS,
        custody_history=stays + exits,
        movements=[
            make_release(n, file_id, "2023-04-30", top_lsc="1")
            for n, file_id in enumerate(file_ids[:2])
        ],
        lscpd_register=[
            granted_fields | {FILE: "automatic"},
            granted_fields | {FILE: "escaped"},
        ]
        * 2,
    ).units
    expected_types = ["c_lscpd", "b_lsc", "a_ap", None]
    assert_rows_equal(
        plan.outcomes.select(FILE, "sortie_det"),
        zip(file_ids, expected_types, strict=True),
    )
    national_totals = collect_sorted_rows(
        plan.report.filter("is_total"), "effectifs", "m01", "m04"
    )
    assert [row[1:] for row in national_totals] == [
        (4, 0),
        (0, 4),
        (0, 3),
        (0, 1),
        (0, 1),
        (0, 1),
    ]


def test_transfer_to_new_unit_reduces_remand_crowding(spark):
    def make_arrival(row_id, file_id, start, facility, category):
        location = {"cd_etablissement": facility, "cd_categ_admin": category}
        return make_custody_state(row_id, file_id, start, OPEN_END_DATE, **location)

    remand_fields = {"cd_type_quartier": "MA/QMA", "capa_ope": 2}
    study = make_study(
        spark,
        structures=UNIT_RECORDS["structures"],
        cells=[
            make_cell(1, 1, **remand_fields),
            make_cell(2, 2, **remand_fields, cd_etablissement="control"),
            make_cell(3, 3, "2022-01-01", cd_type_quartier="SAS", capa_ope=9),
        ],
        custody_history=[
            make_arrival(1, "stays", "2014-01-01", SITE, "QMAH"),
            make_arrival(2, "moves", "2014-01-01", SITE, "QMAH"),
            make_arrival(3, "moves", "2022-01-01", SITE, "SASH"),
            # Both facilities gain one person; this common trend must not be attributed to the unit.
            make_arrival(4, "late", "2022-07-01", SITE, "QMAH"),
            make_arrival(5, "late elsewhere", "2022-07-01", "control", "MAH"),
        ],
    )
    occupancy_df = openings.remand_occupancy(
        study.extracts["custody_history"],
        Grouping.bounded(FILE),
        study.topography.categorised_cells,
        Grouping.bounded("id_ugc"),
        day("2023-10-01"),
    )
    effect_df = openings.estimate_crowding_effect(
        occupancy_df, study.evaluation.openings
    )
    summary_df = effect_df.filter("estimate <> 'by_period'").select(
        "estimate", "effect"
    )
    assert_rows_equal(summary_df, [("overall", -0.5), ("placebo", 0.0)])


def test_treated_outcomes_do_not_affect_propensity_scores(spark):
    cohort_df = spark.range(300).selectExpr(
        f"string(id) AS {FILE}",
        "int(id * 5 + 1) AS qtm_ferme_tacc",
        "int(id % 4 + 1) AS quantum_band",
        "int(id % 50) AS wait_days",
        "IF(id % 3 = 0, 'MA/QMA', 'none') AS first_ward",
        "id % 5 = 0 AS in_unit",
        "hash(id) > 0 AS ap",
    )
    flipped_df = cohort_df.withColumn("ap", F.expr("ap <> in_unit"))
    expected = collect_sorted_rows(effects.propensity_scores(cohort_df), FILE, "score")
    assert_rows_equal(
        effects.propensity_scores(flipped_df).select(FILE, "score"), expected
    )


def test_shrinkage_keeps_brier_score_low_when_sentence_band_determines_outcome(spark):
    cohort_df = spark.range(200).selectExpr(
        f"string(id) AS {FILE}",
        "100 AS qtm_ferme_tacc",
        "CASE WHEN id < 2 THEN 1 WHEN id < 90 THEN 2 WHEN id < 197 THEN 3 ELSE 4 END quantum_band",
        "0 AS wait_days",
        "'none' AS first_ward",
        "false AS in_unit",
    )
    scored_df = effects.propensity_scores(
        cohort_df.withColumn("ap", F.expr("quantum_band IN (1, 3)"))
    )
    assert scored_df.agg(F.expr("avg(pow(score - int(ap), 2))")).first()[0] < 0.002
