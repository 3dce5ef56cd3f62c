"""Test the cohort and evaluation metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from sojourn.domain import cohort, curves, findings, followup, openings, wards
from sojourn.domain.terms import FACILITY, FILE
from sojourn.operators.grouping import Grouping
from tests.build import make_custody_state, day, make_release, table
from tests.cases import (
    SITE,
    UNIT_RECORDS,
    make_cell,
    cell_location,
    make_study,
    make_unit,
)
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def followed(spark):
    """Return five case files eligible from 1 January 2022 and one that exited before that date."""
    rows = [
        ("A", 180, "2022-12-31", "2022-07-11", "1"),
        ("B", 721, "2022-12-31", None, None),
        ("C", 100, "2022-12-31", "2022-07-01", None),
        ("D", 180, "2022-01-01", None, None),
        ("E", 181, "2022-12-31", "2022-06-30", None),
        ("gone", 180, "2021-12-31", None, None),
    ]
    schema = f"{FILE} STRING, qtm_ferme_tacc INT, dt_fin_elig DATE, dt_dbt_ap DATE, top_lsc STRING"
    return table(spark, schema, rows).selectExpr(
        "*",
        "1 AS spell_no",
        "dt_dbt_ap IS NOT NULL AS ap",
        "false AS amenagement_mse",
        "DATE '2021-12-22' AS dt_ecrou_initial",
        "DATE '2022-01-01' AS dt_dbt_elig",
        "IF(dt_fin_elig > '2022-07-01', DATE '2022-07-01', NULL) AS dt_dbt_elig_lsc",
        "date(NULL) AS dt_dbt_elig_lscd",
    )


@pytest.fixture(scope="module")
def episodes(spark, followed):
    rows = [
        ("A", 1, "north", "MA/QMA", "2021-12-22"),
        ("A", 2, "north", "SAS", "2022-03-01"),
        ("A", 3, "south", "SAS", "2022-07-01"),
        ("B", 1, "south", "SAS", "2022-08-01"),
        ("C", 1, "north", "MA/QMA", "2021-12-22"),
        ("D", 1, "north", "MA/QMA", "2021-12-22"),
    ]
    location_schema = (
        f"{FACILITY} STRING, cd_quartier_simple STRING, date_situ_ugc DATE"
    )
    locations = table(spark, f"{FILE} STRING, episode_no INT, {location_schema}", rows)
    outcomes = followed.select(FILE, "dt_fin_elig", "dt_dbt_ap", "ap")
    return locations.join(outcomes, FILE).withColumn("cd_tgi", F.upper(FACILITY))


@pytest.fixture(scope="module")
def files(followed, episodes):
    return cohort.study_cohort(episodes, followup.with_waiting_times(followed), 2022)


@pytest.fixture(scope="module")
def opened(spark):
    rows = [("north", "2022-06-30", True), ("west", None, None)]
    return table(spark, f"{FACILITY} STRING, dt_opening DATE, neuve BOOLEAN", rows)


def test_cohort_rows_rates_and_coverage(files, episodes):
    assert_rows_equal(
        files.select(FILE, "quantum_band", "wait_days", "first_ward", "t_unit"),
        [
            ("A", 1, 10, "MA/QMA", 2.0),
            ("B", 4, 10, "none", 7.0),
            ("C", 1, 10, "MA/QMA", None),
            ("D", 1, 10, "MA/QMA", None),
            ("E", 2, 10, "none", None),
        ],
    )
    assert_rows_equal(cohort.rates_by_year(files), [(2022, 2, 3, 0.5, 2 / 3, 1, 0.5)])
    assert_rows_equal(
        cohort.coverage_by_profile(files),
        [
            (1, "MA/QMA", 1, 2, 0.5, 0.5, 2 / 3, True),
            (2, "none", 0, 1, 1.0, 0.0, 1 / 3, False),
            (4, "none", 1, 0, None, 0.5, 0.0, None),
        ],
    )
    assert_rows_equal(
        cohort.rates_by_court(episodes.filter(f"{FILE} <> 'D'")),
        [("NORTH", 2022, 1, 0, 1, 1.0, 0.5), ("SOUTH", 2022, 2, 2, 1, 0.5, 1.0)],
    )


def test_early_release_counts_cases_still_waiting_on_eligibility_date(
    followed, episodes
):
    assert_rows_equal(
        followup.early_release_uptake(followed), [("lsc", 2022, 3, 2, 2 / 3, 5.0)]
    )
    assert_rows_equal(
        wards.early_release_by_ward(episodes, followed).drop("kind", "annee"),
        [
            ("SAS", 1, 1, 1, 1.0, 0.5, 10.0),
            ("MA/QMA", 1, 1, 0, 1.0, 0.5, 0.0),
            ("none", 1, 0, 0, 0.0, 1.0, None),
        ],
    )


def test_panel_counts_cases_by_facility_and_quarter_at_end_of_wait(episodes, opened):
    assert_rows_equal(
        openings.build_quarterly_panel(episodes, opened),
        [
            ("north", day("2022-01-01"), 1, 0, 0.0, day("2022-04-01"), -1),
            ("north", day("2022-07-01"), 1, 1, 1.0, day("2022-04-01"), 1),
            ("south", day("2022-07-01"), 1, 1, 1.0, None, None),
            ("south", day("2022-10-01"), 1, 0, 0.0, None, None),
        ],
    )


def test_answers_at_facility_and_national_level(files, episodes, opened):
    answers = findings.answers(
        findings.aggregate_cohort_counts(files, episodes), opened, F.lit(False)
    )
    assert_rows_equal(
        answers.drop("dt_opening", "neuve"),
        [
            ("north", 1, 1, 1.0, 2 / 3, True),
            ("north", 2, 1, 1.0, 2 / 3, True),
            ("west", 1, 0, None, 2 / 3, None),
            ("west", 2, 0, None, 2 / 3, None),
            (None, 1, 2, 0.5, 2 / 3, False),
            (None, 2, 2, 0.5, 2 / 3, False),
            *((site, 3, 0, None, None, None) for site in ("north", "west", None)),
        ],
    )


def test_unregistered_unit_in_use_is_excluded_from_controls(spark):
    opening_dates = make_study(
        spark,
        structures=[make_unit("SAS TEST", SITE, "2021-01-01", "1")],
        unit_followup=[
            {
                "cd_etab_sas": "100001",
                "dt_ouverture": "2022-01-01",
                "operation": "Neuve",
            }
        ],
        cells=[
            make_cell(n, n, type_quartier="SAS", cd_etablissement=site)
            for n, site in enumerate(["hidden", "undated", "(ND)"])
        ],
        custody_history=[
            make_custody_state(
                n, "A", "2022-02-03 10:00", cd_etablissement=site, cd_categ_admin="SASH"
            )
            for n, site in enumerate(["hidden", "control"])
        ],
    ).evaluation.openings
    assert_rows_equal(
        opening_dates,
        [
            (SITE, True, day("2022-01-01"), None, day("2022-01-01"), True),
            ("hidden", False, None, day("2022-02-03"), day("2022-02-03"), None),
            ("undated", False, None, None, None, None),
        ],
    )

    def estimate_overall_effect(densities: dict[str, tuple]) -> object:
        days = ("2020-01-01", "2021-10-01", "2022-04-01")
        rows = [
            (site, *pair)
            for site in densities
            for pair in zip(days, densities[site], strict=True)
        ]
        occupancy = table(
            spark, f"{FACILITY} STRING, on_date DATE, density DOUBLE", rows
        )
        effects = openings.estimate_crowding_effect(occupancy, opening_dates).filter(
            "estimate = 'overall'"
        )
        return effects.select("n_facilities", "effect", "placebo_fails")

    treated = dict.fromkeys([SITE, "hidden", "undated"], (2.0, 2.0, 1.0))
    assert_rows_equal(
        estimate_overall_effect(treated | {"control": (2.0, 2.0, 2.0)}),
        [(2, -1.0, False)],
    )
    assert_rows_equal(
        estimate_overall_effect(treated | {"control": (1.0, 2.0, 2.0)}),
        [(2, -1.0, True)],
    )


def test_leave_is_counted_by_housing_location_only_when_recorded(spark):
    def make_request(row_id, decision_date, decision="ACCORD"):
        return {
            "id_permission": row_id,
            FILE: "A",
            "cd_decision": decision,
            "dt_decision": decision_date,
        }

    plan = make_study(
        spark,
        **UNIT_RECORDS,
        custody_history=[
            make_custody_state(1, "A", "2023-01-01", "2023-01-20", **cell_location(9)),
            make_custody_state(2, "A", "2023-01-21", "2023-01-30", **cell_location(1)),
        ],
        leave_requests=[
            make_request(1, "2023-01-20") | {"dt_sortie": "2023-01-31 08:00"},
            *[make_request(2, "2023-01-21")] * 2,
            make_request(3, "2023-01-22", "ACCORD_RETIRE"),
            make_request(4, "2023-01-31"),
        ],
        movements=[make_release(1, "A", "2023-01-30 23:00", cd_type_mouvement="TMP")],
    ).evaluation
    assert_rows_equal(
        plan.leave_rates.select(
            "kind", "n_unit", "n_other", "recorded", "rate_unit", "rate_ratio"
        ),
        [
            ("granted", 1, 1, True, 36.525, 2.0),
            ("escort", 1, 0, True, 36.525, None),
            ("taken", 0, 0, True, 0.0, None),
            ("requested", 0, 0, False, None, None),
            ("refused", 0, 0, False, None, None),
        ],
    )
    leave_answers = plan.answers.filter("question = 3").drop(
        "question", "dt_opening", "neuve"
    )
    assert_rows_equal(
        leave_answers, [(site, 10, 36.525, 18.2625, True) for site in (SITE, None)]
    )


def test_adjustments_are_classified_as_completed_resumed_or_failed(spark):
    spells = table(
        spark,
        "spell_no INT, spell_count INT, dt_fin_ap DATE, amenagement STRING",
        [
            (1, 1, "2022-01-31", "SL"),
            (1, 2, "2022-01-30", "SL"),
            (2, 2, "2022-01-05", None),
        ],
    ).selectExpr("*", f"'A' AS {FILE}", "DATE '2022-01-01' AS dt_dbt_ap")
    eligible = table(spark, f"{FILE} STRING, dt_leveecr DATE", [("A", "2022-01-31")])
    assert_rows_equal(
        followup.adjustment_completion(spells, eligible, Grouping.bounded(FILE)),
        [("SL", 2022, 2, 1, 1, 0, 29.5), ("suspended", 2022, 1, 0, 0, 1, 4.0)],
    )


def test_incidence_risk_table_finds_levels_reached_after_horizon(spark):
    rows = [(-1.0, "SL"), (3.0, "Non_AP"), (3.0, "LC"), (4.0, "LC"), (30.0, "LC")]
    waiting_times = table(spark, "t_months DOUBLE, amenagement STRING", rows)
    risk_table = curves.adjustment_incidence_risk_table(
        waiting_times, levels=(0.2, 0.6)
    )
    assert risk_table.count() == 2 * 9
    assert_rows_equal(
        risk_table.filter("at_month = 3"),
        [("SL", 3, 4, 1, 1, 1, -1.0, None), ("LC", 3, 4, 1, 1, 1, 3.0, 30.0)],
    )


def test_jittered_curves_provide_confidence_bands_and_risk_tables(spark):
    rows = [(1, True, 0.0), (2, True, 4.0), (3, False, 6.0), (4, False, 6.0)]
    sample = table(spark, "id INT, ap BOOLEAN, t_months DOUBLE", rows).withColumn(
        "ward", F.lit("x")
    )
    jittered = curves.JitteredCurves(sample, ["id"], "ward", seed=0)
    first, second, *_ = sorted(jittered.observations(with_band=True).collect())
    assert first[-4:] == pytest.approx((4, 0.75, 0.425932, 1.0), abs=1e-6)
    assert_rows_equal(
        jittered.risk_table(6).drop("ward"),
        [(0, 4, 0, 0, 1.0), (3, 3, 1, 0, 0.75), (6, 2, 2, 2, 0.5)],
    )
    assert_rows_equal(
        jittered.times_to_comparison_level(), [("x", 4, 2, second.t_jittered)]
    )
