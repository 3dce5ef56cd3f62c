"""Test pre-release unit business rules against hand-calculated values."""

import pytest

from sojourn import Settings
from sojourn.domain import (
    adjustments,
    controls,
    flows,
    presence,
    register,
    stays,
    unit_use,
    unit_views,
)
from sojourn.domain.terms import FACILITY, FILE
from sojourn.operators.grouping import Grouping
from tests.build import make_custody_state, day, make_extract, make_release, table
from tests.cases import (
    OPEN_END_DATE,
    SITE,
    UNIT_RECORDS,
    make_cell,
    cell_location,
    make_study,
    make_unit,
)
from tests.compare import assert_rows_equal

OTHER_SITE = "07900002"
FILE_GROUPING = Grouping.bounded(FILE)
GRANT = {"nom_fichier": "LSCPD_Détenus_2023-10.xlsx", "prononce": "Accordé"}


def make_semi_liberty_fields(start: str, **overrides: object) -> dict:
    return {"cd_amenagement_peine": "SL", "dt_debut_exec": start} | overrides


def test_adjustment_is_in_force_from_start_until_suspension(spark):
    cases = [
        (make_semi_liberty_fields("2023-10-01", top_lsc="1"), "SL", True),
        (make_semi_liberty_fields("2023-10-02", top_lsc="1"), None, False),
        (make_semi_liberty_fields("2023-01-01", dt_suspsl="2023-10-01"), None, False),
        (make_semi_liberty_fields("2023-01-01", dt_suspsl="2023-10-02"), "SL", False),
        (make_semi_liberty_fields("2023-01-01", dt_suspsl="1990-01-01"), "SL", False),
        (make_semi_liberty_fields("2023-01-01", dt_suspsl="1900-01-01"), None, False),
        (
            make_semi_liberty_fields("2023-01-01", cd_amenagement_peine="PE"),
            "PE_HEB",
            False,
        ),
        (
            make_semi_liberty_fields("2023-01-01", cd_motif_hebergement="PE"),
            "PE_NHEB",
            False,
        ),
        ({"cd_motif_hebergement": "SEFIP"}, "DDSE", False),
    ]
    states = (
        make_custody_state(n, "A", "2023-01-01", **case[0])
        for n, case in enumerate(cases)
    )
    history = make_extract(spark, "custody_history", *states)
    classified = adjustments.with_adjustment_in_force(history, day("2023-10-01"))
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        classified.select("id_situ_penit", "amenagement", "lsc"), expected
    )


def test_misclassified_ward_counts_as_unit_only_at_configured_facility(spark):
    settings = Settings(misfiled_unit_facilities=(SITE,))
    study = make_study(
        spark,
        settings,
        structures=UNIT_RECORDS["structures"],
        facility_history=[
            {FACILITY: SITE, "lc_etab": "Here", "dt_fermeture": OPEN_END_DATE}
        ],
        cells=[
            *[make_cell(1, 1, type_quartier="SAS", capa_ope=1)] * 2,
            make_cell(2, 2, type_quartier="QCSL", capa_ope=2, cd_type_hebergement="SL"),
            make_cell(
                3, 3, type_quartier="QCSL", capa_ope=4, cd_etablissement=OTHER_SITE
            ),
            make_cell(
                4, 4, type_quartier="SAS", capa_ope=8, cd_etablissement=OTHER_SITE
            ),
            make_cell(5, 5, type_quartier="SAS", capa_ope=16, flag_validite="N"),
        ],
    )
    assert_rows_equal(
        study.units.cells.select("id_ugc", "sas_sl", "lc_sas"),
        [(1, False, "SAS TEST"), (2, True, "SAS TEST"), (4, False, None)],
    )
    capacity = presence.unit_capacity(
        study.extracts["cells"], study.topography.facilities, settings
    )
    assert_rows_equal(capacity, [("Here", 1, 3, 2), (None, 8, 8, 0)])


def test_category_matches_unit_only_after_earliest_start_date(spark):
    cases = [
        (SITE, "SASH", "2022-01-01"),
        (SITE, "SASH", "2022-01-01 00:00:01"),
        (SITE, "SASSLF", "2022-02-01"),
        (SITE, "QCPAH", "2022-02-01"),
        (OTHER_SITE, "QCPASLH", "2022-02-01"),
        ("07900003", "SASH", "2022-02-01"),
    ]
    states = [
        make_custody_state(
            n, str(n), start, cd_etablissement=site, cd_categ_admin=category
        )
        for n, (site, category, start) in enumerate(cases)
    ]
    # The cell type (not semi-liberty) takes precedence over the category.
    conflicting_state = make_custody_state(
        6, "6", "2022-02-01", cd_categ_admin="SASSLH", **cell_location(1)
    )
    unit_presence = make_study(
        spark,
        Settings(
            converted_unit_facilities=(OTHER_SITE,),
            no_semi_liberty_facilities=(OTHER_SITE,),
        ),
        structures=[
            make_unit("first", SITE, "2022-01-01"),
            make_unit("second", OTHER_SITE, "2023-01-01"),
        ],
        cells=UNIT_RECORDS["cells"],
        custody_history=[*states, conflicting_state, conflicting_state],
    ).units.presence
    assert_rows_equal(
        unit_presence.select("id_situ_penit", "lc_sas", "by_cell", "sas_sl"),
        [
            (1, "first", 0, 0),
            (2, "first", 0, 1),
            (4, "second", 0, 0),
            (6, "first", 1, 0),
        ],
    )
    agreement = unit_views.rule_agreement(unit_presence).filter(
        "lc_sas = 'first' AND month(month_start) = 2"
    )
    assert_rows_equal(agreement, [("first", day("2022-02-01"), 1, 0, 1, 0.5, 2, 1)])


@pytest.fixture(scope="module")
def spring(spark):
    """Build a study of four stays (1 February to 30 April) with varying semi-liberty starts."""
    semi_liberty_starts = {
        "on entry": "2023-01-01",
        "during": "2023-04-29",
        "at end": "2023-04-30",
        "never": None,
    }
    states = [
        make_custody_state(
            99, "during", "2023-01-01", "2023-01-31", cd_categ_admin="QMAH"
        )
    ]
    for n, (file_id, start) in enumerate(semi_liberty_starts.items()):
        adjustment = make_semi_liberty_fields(start) if start else {}
        initial_adjustment = adjustment if file_id == "on entry" else {}
        states += [
            make_custody_state(
                n,
                file_id,
                "2023-02-01",
                "2023-02-28",
                **cell_location(1),
                **initial_adjustment,
            ),
            make_custody_state(
                10 + n,
                file_id,
                "2023-03-01",
                "2023-04-30",
                **cell_location(1),
                **adjustment,
            ),
            make_custody_state(
                20 + n, file_id, "2023-05-01", top_evade="0", **adjustment
            ),
        ]
    return make_study(spark, **UNIT_RECORDS, custody_history=states)


def test_stay_flags_and_corrected_end_dates(spring):
    last_day = day("2023-04-30")
    assert_rows_equal(
        spring.units.outcomes.select(
            FILE, "ap_in", "ap_while", "ap_out", "dt_fin_red", "in_scope"
        ),
        [
            ("on entry", True, False, False, last_day, False),
            ("during", False, True, False, day("2023-04-29"), True),
            ("at end", False, False, True, last_day, True),
            ("never", False, False, False, last_day, True),
        ],
    )
    unadjusted_stay = spring.units.stays.filter(f"{FILE} = 'never'").select(
        "dt_deb_sas", "dt_mex_ap"
    )
    assert_rows_equal(unadjusted_stay, [(day("2023-01-31"), day("1900-01-01"))])


@pytest.mark.parametrize(
    ("on", "expected"),
    [("2023-04-29", [(4, 0, 2)]), ("2023-04-30", [(4, 0, 3)]), ("2023-05-01", [])],
)
def test_occupant_count_includes_stay_end_date(spring, on, expected):
    assert_rows_equal(
        unit_views.count_unit_occupants(spring.units.presence, day(on)).drop("lc_sas"),
        expected,
    )


def test_entry_origins_and_control_counts(spring):
    plan = spring.units
    origins = unit_views.entry_origins(
        plan.presence, spring.extracts["custody_history"], FILE_GROUPING
    )
    assert_rows_equal(origins.drop("lc_sas"), [("MA", 1, 0.25), ("none", 3, 0.75)])
    states = controls.states_by_status(plan.classified_presence)
    assert_rows_equal(states, [(True, 1, "SL", 4), (True, 1, None, 4)])
    exits = controls.exits_by_status(plan.exits).select(
        "amenagement", "sortie_def_sas", "n"
    )
    assert_rows_equal(exits, [("SL", True, 3), (None, False, 1)])
    march_adjustments = adjustments.with_adjustment_in_force(
        plan.presence, day("2023-03-01")
    )
    crosstab = unit_views.crosstab_granted_in_force(march_adjustments)
    assert_rows_equal(
        crosstab.select("cd_amenagement_peine", "n_sl", "n_none"),
        [("SL", 2, 2), (None, 0, 4)],
    )


def test_remaining_sentence_uses_planned_release_as_of_entry_date(spark, spring):
    planned_releases = table(
        spark,
        f"{FILE} STRING, dt_situ_penale DATE, id_situ_penale BIGINT, dt_libe_prev DATE",
        [
            ("on entry", "2022-01-01", 1, "2023-04-30"),
            ("during", "2023-01-31", 2, "2025-01-31"),
            ("at end", "2022-01-01", 3, "2025-02-01"),
            ("never", "2023-02-01", 4, "2023-06-01"),
        ],
    )
    remaining_sentence = unit_use.sentence_left_at_entry(
        spring.units.stays, planned_releases, FILE_GROUPING
    )
    assert_rows_equal(remaining_sentence, [("SAS TEST", 2023, 4, 1, 1, 1, 1)])


@pytest.fixture(scope="module")
def outcomes(spark):
    """Build January-to-March stays, using power-of-two group sizes to distinguish flow metrics."""
    outcome_groups = [
        (1, False, False, False, False, None),
        (2, False, True, False, True, "a_ap"),
        (4, False, False, True, True, "b_lsc"),
        (8, False, False, False, True, "c_lscpd"),
        (16, True, False, True, True, "a_ap"),
        (32, True, False, False, True, "b_lsc"),
        (64, True, False, False, True, "c_lscpd"),
    ]
    outcome_schema = "ap_in BOOLEAN, ap_while BOOLEAN, ap_out BOOLEAN, sdef_sas BOOLEAN, sortie_det STRING"
    rows = [
        (f"{size}/{n}", *outcome)
        for size, *outcome in outcome_groups
        for n in range(size)
    ]
    return table(spark, f"{FILE} STRING, {outcome_schema}", rows).selectExpr(
        "*",
        f"'{SITE}' AS {FACILITY}",
        "'SAS TEST' AS lc_sas",
        "DATE '2023-01-31' AS dt_deb_sas",
        "DATE '2023-02-01' AS dt_mex_ap",
        "DATE '2023-03-31' AS dt_fin_red",
        "NOT ap_in AS in_scope",
    )


def test_all_fourteen_flow_metrics(outcomes):
    expected_by_month = {
        1: {"a1": 127, "a2": 112, "a3": 15},
        2: {"e1": 2, "e2": 4},
        3: {
            "b1": 127,
            "b2": 126,
            "b3": 14,
            "c1": 2,
            "c2": 4,
            "c3": 8,
            "d1": 18,
            "d2": 36,
            "d3": 72,
        },
    }
    counts = flows.monthly_flows(outcomes.union(outcomes))
    assert_rows_equal(
        counts.filter("scope = 'all'").select("mois", "metric", "n_files"),
        [
            (month, *count)
            for month, metrics in expected_by_month.items()
            for count in metrics.items()
        ],
    )
    assert_rows_equal(
        counts.filter("scope = 'published' AND metric = 'd3'").select("n_files"), [(8,)]
    )


def test_releases_by_facility_and_exits_by_construction_type(spark, outcomes):
    release_rows = [("1/0", "2023-01-31"), ("2/0", "2023-01-30"), ("4/0", "2023-12-31")]
    releases = table(
        spark, f"{FILE} STRING, dt_leveecr DATE", [*release_rows, ("8/0", "2024-01-01")]
    )
    assert_rows_equal(
        stays.released_files_by_facility(outcomes, releases),
        [(SITE, 2023, 2, 1, 1, 0, 0.5), (SITE, 2024, 1, 1, 0, 1, 1.0)],
    )
    construction_types = table(
        spark, "lc_sas STRING, neuve BOOLEAN", [("SAS TEST", True), ("SAS TEST", False)]
    )
    assert_rows_equal(
        unit_use.exits_by_construction_type(outcomes, construction_types),
        [(True, 2023, 1, 14, 14, 1.0)],
    )


def test_exits_are_matched_by_stay_and_grants_by_facility(spark):
    other_site_fields = {FACILITY: OTHER_SITE, "cd_categ_admin": "SASH"}
    release_fields = {"top_sortie_def": "1", "top_ecroue": 0}
    matched = make_study(
        spark,
        structures=[
            *UNIT_RECORDS["structures"],
            make_unit("second", OTHER_SITE, "2022-01-01"),
        ],
        cells=UNIT_RECORDS["cells"],
        custody_history=[
            make_custody_state(
                1, "moved", "2023-01-01", "2023-01-31", **cell_location(1)
            ),
            make_custody_state(
                2, "moved", "2023-02-01", "2023-02-28", **other_site_fields
            ),
            make_custody_state(3, "moved", "2023-03-01", **release_fields),
            make_custody_state(
                4, "heard elsewhere", "2023-01-01", "2023-01-31", **cell_location(1)
            ),
            make_custody_state(5, "heard elsewhere", "2023-02-01", **release_fields),
            make_custody_state(
                6, "still there", "2023-01-01", OPEN_END_DATE, **cell_location(1)
            ),
        ],
        movements=[make_release(1, "still there", "2023-06-01", top_lsc="1")],
        lscpd_register=[
            GRANT | {FILE: file_id, "prononce_code_etab": OTHER_SITE}
            for file_id in ("moved", "heard elsewhere")
        ],
    ).units.matched_exits
    assert_rows_equal(
        matched.select(FILE, FACILITY, "exit_id", "sdef_sas", "sortie_det", "changed"),
        [
            ("moved", SITE, 2, False, None, False),
            ("moved", OTHER_SITE, 3, True, "c_lscpd", True),
            ("heard elsewhere", SITE, 5, True, None, True),
            ("still there", SITE, None, False, "b_lsc", False),
        ],
    )


def test_occupancy_rates_cover_every_month_since_site_opening(spark):
    study = make_study(
        spark,
        structures=[
            make_unit("main", SITE, "2022-01-01", "1"),
            make_unit("annexe", SITE, "2023-04-01", "2"),
        ],
        unit_followup=[
            {
                "cd_etab_sas": "100001",
                "dt_ouverture": "2023-01-20",
                "places_prevues": 4,
            },
            {"cd_etab_sas": "100002", "places_prevues": 6},
        ],
        cells=UNIT_RECORDS["cells"],
        custody_history=[
            make_custody_state(
                1, "early", "2022-11-01", OPEN_END_DATE, **cell_location(1)
            ),
            make_custody_state(
                2, "early", "2023-03-01", OPEN_END_DATE, **cell_location(9)
            ),
            make_custody_state(
                3, "late", "2023-03-02", "2023-04-01", **cell_location(1)
            ),
        ],
    )
    rates = unit_use.unit_occupancy_rates(
        study.units.marked_history,
        FILE_GROUPING,
        study.topography.unit_list,
        day("2023-04-30"),
    )
    assert_rows_equal(
        rates.selectExpr("month(on_date)", "units", "n_files", "fill_rate"),
        [(2, "main", 1, 0.25), (3, "main", 0, 0.0), (4, "annexe + main", 1, 0.1)],
    )


def test_admission_candidate_counts_at_date_boundaries(spark):
    cases = {
        "admitted": ("2025-01-01", "CO", {"cd_categ_admin": "QMAH"}),
        "a day late": ("2023-01-01", "CP", {"cd_categ_admin": "CDH"}),
        "too long": ("2025-01-02", "CO", {}),
        "on remand": ("2024-01-01", "PR", {}),
        "inside": ("2024-01-01", "CO", {"cd_categ_admin": "SASH"}),
        "adjusted": ("2024-01-01", "CO", {"cd_amenagement_peine": "PE"}),
    }
    states = [
        make_custody_state(
            n, file_id, "2022-12-15", "2023-01-20", **cell_location(9), **codes
        )
        for n, (file_id, (_, _, codes)) in enumerate(cases.items())
    ]
    entries = [
        make_custody_state(10, "admitted", "2023-02-01", **cell_location(1)),
        make_custody_state(11, "a day late", "2023-02-02", **cell_location(1)),
    ]
    sentences = table(
        spark,
        f"{FILE} STRING, dt_libe_prev DATE, cd_cp_redr STRING",
        [(file_id, *case[:2]) for file_id, case in cases.items()],
    ).selectExpr("*", "DATE '2023-01-01' AS dt_situ_penale", "1 AS id_situ_penale")
    history = make_study(
        spark, **UNIT_RECORDS, custody_history=states + entries
    ).units.marked_history
    candidates = unit_use.monthly_candidates(
        history, sentences, FILE_GROUPING, day("2023-01-31")
    )
    candidate_counts = unit_use.count_admission_candidates(candidates)
    assert_rows_equal(candidate_counts, [(SITE, day("2023-01-01"), 6, 2, 1, 1, 0.5)])


def test_hearings_are_counted_up_to_first_grant(spark):
    decisions = [
        ("A", "2023-01-01", "Rejeté"),
        ("A", "2023-01-11", "Rejeté"),
        ("A", "2023-01-11", "Accordé"),
        ("A", "2023-03-01", "Accordé"),
        ("B", "2023-01-01", "accordé"),
    ]
    rows = [
        GRANT | dict(zip((FILE, "prononce_date", "prononce"), row, strict=True))
        for row in decisions
    ]
    older_snapshot_row = rows[0] | {
        FILE: "C",
        "nom_fichier": "LSCPD_Détenus_2023-09.xlsx",
    }
    hearings = register.hearings_before_grant(
        make_extract(spark, "lscpd_register", *rows, older_snapshot_row)
    )
    assert_rows_equal(hearings, [(True, 2, 1, 10.0), (False, 1, 1, 0.0)])
