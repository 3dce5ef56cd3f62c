"""Hand-computed test cases for facility, cell and occupancy rules."""

from sojourn.domain import cells, population
from sojourn.domain.terms import FACILITY, FILE
from sojourn.operators.grouping import Grouping
from tests.build import make_custody_state, day, make_extract, table
from tests.cases import OPEN_END_DATE, SITE, make_cell, make_study
from tests.compare import assert_rows_equal


def test_facility_flags_are_null_if_closed_before_capacity_history_starts(spark):
    closure_dates = {
        "open": OPEN_END_DATE,
        "just in time": "2016-01-01",
        "before": "2015-12-31",
        "unknown": None,
    }
    facilities_df = make_study(
        spark,
        facility_history=[
            *(
                {FACILITY: code, "dt_fermeture": closure_date}
                for code, closure_date in closure_dates.items()
            ),
            {FACILITY: "open", "dt_fermeture": "2010-01-01"},
        ],
        # Excel serial date 42522 is 1 June 2016.
        capacity_history=[
            {FACILITY: "open", "dt_mois": 42522, "places_theo_f": 1, "places_sl": 0},
            {FACILITY: "before", "places_sl": 5},
        ],
    ).topography.facilities
    assert_rows_equal(
        facilities_df.select(FACILITY, "fl_qf", "fl_qm", "fl_qsl"),
        [
            ("open", True, False, False),
            ("just in time", False, False, False),
            ("before", None, None, None),
            ("unknown", None, None, None),
        ],
    )


def test_flags_are_derived_from_category_codes(spark):
    codes = [
        ("QMAMF", "MA"),
        ("SASSLH", "SAS"),
        ("MAH", "MA"),
        ("MACPROUH", "MA"),
        ("QSL", "AUT"),
    ]
    codes += [("MACNO", "MA"), ("EPSNH", "MA"), ("(ND)", "MA"), (None, "MA")]
    category_rows = [
        {"cd_categ_admin": code, "cd_type_quartier": ward} for code, ward in codes
    ]
    flags_df = make_study(
        spark, category_parameters=category_rows
    ).topography.category_flags
    assert_rows_equal(
        flags_df.select(
            "cd_categ_admin_red", "fl_sl", "fl_femme", "fl_mineur", "fl_cp", "n_alike"
        ),
        [
            ("QMAMF", False, True, True, True, 1),
            ("SASSLH", True, False, False, True, 1),
            ("MAH", False, False, False, False, 2),
            ("MACPROUH", False, False, False, False, 2),
            ("QSL", None, False, False, None, 1),
        ],
    )


def test_recurring_cell_state_is_deduplicated(spark):
    states_df = make_study(
        spark,
        facility_history=[{FACILITY: SITE, "type_etab": "MA"}],
        cells=[
            make_cell(3, 1, "2020-01-01", date_fin="2020-05-31", capa_ope=1),
            make_cell(2, 1, "2020-06-01", date_fin="2020-08-31", capa_ope=2),
            make_cell(1, 1, "2020-09-01", capa_ope=1),
        ],
    ).topography.cell_states
    assert_rows_equal(
        states_df.select("id_ugc_histo", "date_situ_ugc", "capa_ope", "n"),
        [(1, day("2020-01-01"), 1, 2), (2, day("2020-05-31"), 2, 2)],
    )


def test_capacities_roll_up_at_every_level(spark):
    schema = "cd_categ_admin_red STRING, capa_ope INT, flag_validite STRING, fl_indisp BOOLEAN"
    rows = [
        ("MA_NORM_H", 1, "Y", False),
        ("MA_NORM_F", 2, "Y", False),
        ("MA_NORM_F", 4, "Y", False),
    ]
    rows += [("MA_SL_H", 8, "N", False), ("MA_SL_H", 16, "Y", True)]
    states_df = table(spark, schema, rows).selectExpr(
        "*",
        f"'a' AS {FACILITY}",
        "'A' AS lc_etab",
        "string(NULL) AS lc_disp",
        "9 AS capa_theo",
    )
    grand_totals = (3, 27, 7)
    assert_rows_equal(
        cells.capacity_by_facility(states_df),
        [
            (0, "a", "A", "MA_NORM_H", 1, 9, 1),
            (0, "a", "A", "MA_NORM_F", 2, 18, 6),
            (1, "a", "A", None, *grand_totals),
            (3, "a", None, None, *grand_totals),
            (7, None, None, None, *grand_totals),
        ],
    )
    levels = [
        (0, None, "MA", "NORM"),
        (1, None, "MA", None),
        (3, *[None] * 3),
        (7, *[None] * 3),
    ]
    assert_rows_equal(
        cells.capacity_by_region(states_df),
        [(*level, *grand_totals) for level in levels],
    )


def test_transfer_ends_continuous_facility_stay(spark):
    placements = [
        ("01", "north"),
        ("03", "(ND)"),
        ("05", "north"),
        ("11", "south"),
        ("12", "north"),
    ]
    states = (
        make_custody_state(state_id, "A", f"2022-01-{start}", cd_etablissement=facility)
        for state_id, (start, facility) in enumerate([*placements, ("16", "south")])
    )
    history_df = make_extract(spark, "custody_history", *states)
    assert_rows_equal(
        population.facility_transfers(history_df, Grouping.bounded(FILE)),
        [("north", "south", 2022, 2, 1, 7.0), ("south", "north", 2022, 1, 1, 1.0)],
    )


def test_capacity_utilisation_counts_daily_vacancy_and_overcrowding(spark):
    versions_df = table(
        spark,
        "id_ugc_histo INT, date_debut DATE, cd_categ_admin_place STRING, capa_ope INT",
        [
            (1, "2022-12-30", "SL", 2),
            (2, "2023-01-03", "SL", 9),
            (3, "2023-01-03", "NORM", 1),
        ],
    ).selectExpr(
        "*", "7L AS id_ugc", f"'a' AS {FACILITY}", "'MA' AS cd_categ_admin_quartier"
    )
    periods_df = table(
        spark,
        "id_ugc_ref BIGINT, since DATE, until DATE, amenagement STRING",
        [
            (7, "2022-12-01", "2023-01-04", "SL"),
            (7, "2023-01-02", "2023-01-05", None),
            (8, "2023-01-01", "2023-01-05", None),
        ],
    )
    assert_rows_equal(
        population.cell_place_use(periods_df, versions_df, day("2023-01-05")),
        [
            ("a", "MA", True, 2022, 4, 2, 2, 2, 0),
            ("a", "MA", True, 2023, 4, 3, 2, 1, 0),
            ("a", "MA", False, 2023, 3, 3, 1, 1, 1),
        ],
    )
