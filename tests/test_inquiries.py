"""Hand-computed test cases for returns to custody, conduct, early releases and pathways."""

import pytest

from sojourn.domain import conduct, pathways
from sojourn.domain.terms import FILE
from sojourn.plans import inquiries, jobs
from sojourn.queries.statements import SqlCatalog
from sojourn.sources.output import read_table
from sojourn.stats.stratified import common_odds_ratio
from tests.build import make_custody_state, day, make_release, table, read_csv_rows
from tests.cases import (
    OPEN_END_DATE,
    SITE,
    UNIT_RECORDS,
    make_cell,
    cell_location,
    make_study,
)
from tests.compare import assert_matches_sql, assert_rows_equal, open_extracts


def test_return_to_custody_is_start_of_next_file_for_same_person(spark, either_plan):
    start_dates = {
        "a": "2019-01-01",
        "b": "2020-03-01",
        "c": "2021-06-01",
        "d": "2023-12-01",
    }
    study = make_study(
        spark,
        custody_history=[
            make_custody_state(
                1, "a", "2019-06-01", nm_ecrou_courant="b", cd_categ_admin="SASH"
            ),
            make_custody_state(
                2, "b", "2020-03-01", nm_ecrou_courant="c", cd_categ_admin="SASH"
            ),
            make_custody_state(3, "d", "2023-12-01", nm_ecrou_courant="c"),
        ],
        custody_start=[
            {FILE: file_id, "dt_ecrou_initial": start}
            for file_id, start in start_dates.items()
        ],
        movements=[
            make_release(1, "a", "2020-01-01"),
            make_release(2, "b", "2020-02-01"),
            make_release(3, "c", "2023-07-01"),
            make_release(4, "unchained", "2020-10-01"),
            make_release(5, "d", "2024-01-01"),
        ],
    )
    assert_rows_equal(
        study.inquiries.releases,
        [
            ("a", day("2020-01-01"), "a", True, day("2020-03-01")),
            # The start date and unit state of file "b" are both later than its release.
            ("b", day("2020-02-01"), "a", False, day("2021-06-01")),
            ("c", day("2023-07-01"), "a", False, None),
            ("unchained", day("2020-10-01"), None, False, None),
        ],
    )
    assert_rows_equal(
        study.inquiries.return_rates.filter("at_month IN (1, 24)"),
        [
            (2020, True, 1, 1, 1, 0, 0.0),
            (2020, True, 24, 1, 0, 1, None),
            (2020, False, 1, 2, 2, 0, 0.0),
            (2020, False, 24, 2, 1, 1, 0.5),
            (2023, False, 1, 1, 1, 0, 0.0),
            (2023, False, 24, 1, 0, 0, None),
        ],
    )


def test_incidents_include_disciplinary_cell_days_escapes_and_absences(spark):
    confined_state = make_custody_state(
        1, "f", "2020-01-01", "2020-01-20", **cell_location(1)
    )
    study = make_study(
        spark,
        cells=[
            make_cell(1, 1, "2019-01-01", cd_type_hebergement="NORM"),
            make_cell(2, 1, "2020-01-10", cd_type_hebergement="DISC"),
            make_cell(3, 1, "2020-01-12", cd_type_hebergement="DISC"),
            make_cell(4, 1, "2020-01-12", cd_type_hebergement="NORM"),
            make_cell(5, 1, "2020-01-20", cd_type_hebergement="DISC"),
        ],
        custody_history=[
            confined_state,
            confined_state,
            make_custody_state(2, "f", "2020-02-01", top_evade="1"),
        ],
        leave_requests=[
            {FILE: "g", "dt_sortie": "2020-05-05 09:00"},
            {
                FILE: "g",
                "dt_sortie": "2020-06-06 09:00",
                "dt_retour": "2020-06-07 09:00",
            },
            {FILE: "g"},
            {"dt_sortie": "2020-05-05 09:00"},
        ],
    )
    expected = [("f", "discipline", day(f"2020-01-{n}")) for n in (10, 11, 20)]
    expected += [
        ("f", "escape", day("2020-02-01")),
        ("g", "no_return", day("2020-05-05")),
    ]
    assert_rows_equal(study.inquiries.conduct, expected)


def test_incident_counts_from_next_day_until_outside_lookback_window(spark):
    incident_dates = {
        "today": "2021-03-01",
        "last": "2021-02-19",
        "old": "2021-02-18",
        "new": "2021-02-28",
    }
    incidents = [
        (file_id, "escape", incident_date)
        for file_id, incident_date in incident_dates.items()
    ]
    incidents.append(("last", "no_return", "2021-02-25"))
    residents = [
        (file_id, SITE, "2021-03-01", True, file_id in ("today", "last"))
        for file_id in incident_dates
    ]
    residents += [
        ("clear", SITE, "2021-03-01", True, False),
        ("out", SITE, "2021-03-01", False, True),
    ]
    columns_ddl = (
        "cd_etablissement STRING, on_date DATE, candidate BOOLEAN, admitted BOOLEAN"
    )
    admissions_df = conduct.admission_by_merit(
        table(spark, f"{FILE} STRING, {columns_ddl}", residents),
        table(spark, f"{FILE} STRING, kind STRING, dt_marque DATE", incidents),
        memory_days=10,
    )
    assert_rows_equal(
        admissions_df,
        [
            ("escape", 2021, 2, 3, 1, 1, 2.0),
            ("any", 2021, 2, 3, 1, 1, 2.0),
            ("no_return", 2021, 1, 4, 1, 1, None),
            ("discipline", 2021, 0, 5, 0, 2, None),
        ],
    )


def test_common_odds_ratio_adjusts_for_confounding_by_stratum(spark):
    strata = [(1, 100, 80, 50, 40), (1, 100, 20, 10, 2)]
    schema = "pool INT, n LONG, exposed LONG, cases LONG, exposed_cases LONG"
    pooled_df = common_odds_ratio(table(spark, schema, strata), ["pool"])
    assert_rows_equal(pooled_df, [(1, 100, 100, 42, 18, 1.0)])


def test_early_release_reconciliation_merges_sources_and_validates_regimes(spark):
    def make_grant(file_id, regime, export_month="2023-09", **overrides):
        base_record = {
            "nom_fichier": f"LSCPD_Détenus_{export_month}.xlsx",
            FILE: file_id,
        }
        return base_record | {"prononce": "Accordé", "regime": regime} | overrides

    early_release_fields = {
        "top_lsc": "1",
        "cd_motif_hebergement": "PSE",
        "dt_debut_exec": "2023-03-05",
    }
    study = make_study(
        spark,
        custody_history=[
            make_custody_state(1, "all", "2023-03-01", **early_release_fields)
        ],
        movements=[
            make_release(1, "all", "2023-03-10", top_lsc="1"),
            make_release(2, "parole", "2023-04-01 08:00"),
            make_release(3, "parole", "2023-04-01 07:00", "LC"),
            make_release(4, "revoked", "2023-01-01", "LC"),
            make_release(5, "revoked", "2023-05-01"),
            {FILE: "undated", "top_lsc": "1"},
        ],
        lscpd_register=[
            make_grant("all", "DDSE", prononce_date="2023-02-28"),
            make_grant("parole", "Libération conditionnelle", date_debut="2023-04-01"),
            make_grant("revoked", "Libération conditionnelle"),
            make_grant("outdated", "DDSE", export_month="2023-06"),
            make_grant(None, "DDSE"),
        ],
    )
    dates = [day(text) for text in ("2023-03-05", "2023-03-10", "2023-02-28")]
    assert_rows_equal(
        study.inquiries.early_releases,
        [
            ("all", "lscd", True, True, True, *dates, 10, True),
            (
                "parole",
                "lscd",
                False,
                False,
                True,
                None,
                None,
                day("2023-04-01"),
                None,
                True,
            ),
            ("revoked", "lscd", False, False, True, None, None, None, None, False),
            ("undated", "lsc", False, True, False, None, None, None, None, None),
        ],
    )


def test_pathways_follow_calendar_months_until_observation_ends(spark, either_plan):
    history = [
        make_custody_state(1, "early", "2023-01-31", "2023-02-27", **cell_location(1)),
        make_custody_state(
            2, "early", "2023-02-28 18:00", "2023-03-05", cd_motif_hebergement="PSE"
        ),
        make_custody_state(4, "early", "2023-04-30", OPEN_END_DATE, top_sortie_def="1"),
        make_custody_state(3, "early", "2023-04-30", OPEN_END_DATE, top_evade="1"),
        make_custody_state(5, "late", "2023-08-15", OPEN_END_DATE, **cell_location(1)),
        make_custody_state(6, "never", "2023-01-01", OPEN_END_DATE, **cell_location(2)),
    ]
    study = make_study(spark, custody_history=history, **UNIT_RECORDS)
    file_grouping = study.run.files_of("custody_history")
    extraction_date = study.settings.extraction_date
    monthly_states_df = pathways.build_monthly_states(
        study.units.marked_history, file_grouping, extraction_date, n_months=3
    )
    assert_rows_equal(
        pathways.count_monthly_transitions(monthly_states_df),
        [
            (SITE, 1, "unit", "adjusted", 1, 0.5),
            (SITE, 1, "unit", "unit", 1, 0.5),
            (SITE, 2, "adjusted", "adjusted", 1, 1.0),
            (SITE, 3, "adjusted", "released", 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "detail", "statement", "report"),
    [
        (
            jobs.return_to_custody_job,
            inquiries.RELEASES,
            "released_files",
            "return_rates",
        ),
        (jobs.unit_merit_job, inquiries.CONDUCT, "conduct_marks", "admission_by_merit"),
    ],
)
def test_inquiry_job_writes_detail_table_and_report(
    spark, sample, tmp_path, job, detail, statement, report
):
    result_df = job(spark, sample, str(tmp_path))
    extracts = open_extracts(sample)
    assert_matches_sql(result_df, extracts, SqlCatalog().standalone(job.__name__))
    details_df = read_table(spark, str(tmp_path / detail.name))
    assert_matches_sql(details_df, extracts, SqlCatalog().standalone(statement))
    assert len(read_csv_rows(tmp_path / "reports" / report)) == result_df.count() > 0


def test_rerun_overwrites_early_releases_and_control_totals(
    spark, sample, small_sample, tmp_path
):
    for input_dir in (small_sample, sample):
        releases_df = jobs.early_release_reconciliation_job(
            spark, input_dir, str(tmp_path)
        )
    reference_sql = SqlCatalog().standalone("early_release_reconciliation_job")
    assert_matches_sql(releases_df, open_extracts(sample), reference_sql)
    control_totals = read_csv_rows(tmp_path / "reports/early_release_sources")
    assert sum(int(row["n"]) for row in control_totals) == releases_df.count() > 0
