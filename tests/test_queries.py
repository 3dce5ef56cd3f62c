"""Check each query on the sample extracts against reference SQL or, failing that, its definition."""

import json
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import DataFrame

from sojourn.queries import evaluation, population, survival
from sojourn.queries.catalogue import QUERIES
from sojourn.queries.statements import SqlCatalog
from sojourn.sources.scratch import checkpoint
from tests import by_hand
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    open_extracts,
    fetch_records,
    collect_sorted_rows,
)

SQL_CATALOG = SqlCatalog()


@pytest.fixture(scope="module")
def stated(sample):
    """Return a function that fetches selected columns of a reference SQL query as named tuples."""
    connection = open_extracts(sample)

    def fetch_reference_rows(name: str, columns: str = "*") -> list:
        return fetch_records(
            connection.sql(f"SELECT {columns} FROM ({SQL_CATALOG.standalone(name)})")
        )

    return fetch_reference_rows


@pytest.fixture(scope="module")
def results(request, spark, sample):
    """Yield futures for the selected queries, by name. Running them concurrently is much faster."""

    def run_query(name: str) -> DataFrame:
        return checkpoint(QUERIES[name](spark, sample))

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    query_names = [
        spec.params["query_name"]
        for spec in callspecs
        if spec and "query_name" in spec.params
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query_name", [name for name in QUERIES if name in SQL_CATALOG]
)
def test_query_matches_reference_sql(results, sample, query_name):
    result_df = results[query_name].result()
    assert_matches_sql(
        result_df, open_extracts(sample), SQL_CATALOG.standalone(query_name)
    )


@pytest.mark.parametrize(
    ("query", "stratum", "analysis"),
    [
        (survival.survival_jittered, "annee", "year"),
        (survival.survival_by_ward_jittered, "ward", "ward"),
        (survival.survival_unit_jittered, "stratum", "unit"),
    ],
)
def test_jitter_shifts_only_events_and_curves_match_reference(
    spark, sample, stated, query, stratum, analysis
):
    result_df = query(spark, sample)
    observations = [
        row[1:] for row in stated("survival_samples") if row.analysis == analysis
    ]
    assert_rows_equal(
        result_df.selectExpr(f"string({stratum})", "t_months", "ap"), observations
    )

    rows = result_df.collect()
    observations_by_stratum = defaultdict(list)
    for row in rows:
        jitter = row.t_jittered - row.t_months
        assert 0 < jitter < 1 if row.ap else jitter == 0
        observations_by_stratum[row[stratum]].append((row.t_jittered, row.ap))
    for row in rows[::25]:
        stratum_observations = observations_by_stratum[row[stratum]]
        assert row.n_risk == sum(
            time >= row.t_jittered for time, _ in stratum_observations
        )
        assert row.survival == pytest.approx(
            by_hand.reference_survival_at(row.t_jittered, stratum_observations)
        )


def test_incidence_band_matches_derivative_based_reference(spark, sample, stated):
    durations = stated(
        "followup_durations", "t_months, nullif(amenagement, 'Non_AP') AS cause"
    )
    expected = [
        (cause, month, *by_hand.reference_incidence_with_error(month, cause, durations))
        for cause in {row.cause for row in durations} - {None}
        for month in range(25)
    ]
    band_df = survival.adjustment_incidence_band(spark, sample)
    assert_rows_equal(
        band_df.select("cause", "at_month", "incidence", "std_err"), expected
    )


def test_approximate_file_counts_are_close_to_exact_counts(spark, sample):
    exact_counts = open_extracts(sample).sql(
        """SELECT cd_etablissement, year(dt_debut_situ_penit) y, month(dt_debut_situ_penit) m,
                  count(DISTINCT nm_ecrou_init)
           FROM custody_history
           WHERE top_ecroue = 1 AND nm_ecrou_init IS NOT NULL AND cd_etablissement IS NOT NULL
           GROUP BY ROLLUP (cd_etablissement, y, m)"""
    )
    result_df = population.monthly_files_approx(spark, sample)
    approx_counts = {row[1:4]: row[4] for row in collect_sorted_rows(result_df)}
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_counts.fetchall()}, rel=0.03
    )


def test_comparison_weights_match_row_level_raking(spark, sample, stated, tmp_path):
    cohort = stated(
        "study_cohort", "quantum_band, exit_year, first_ward, nm_ecrou_init, in_unit"
    )
    controls = [row for row in cohort if not row.in_unit]
    treated_covariates = [row[:3] for row in cohort if row.in_unit]
    weights = by_hand.reference_raked_weights(
        [row[:3] for row in controls], treated_covariates, sweeps=25
    )
    result_df = evaluation.comparison_weights_raked(spark, sample, str(tmp_path))
    assert_rows_equal(
        result_df.drop("ap"),
        zip((row.nm_ecrou_init for row in controls), weights, strict=True),
    )
    assert "largest_gap" in diagnostics(tmp_path, "comparison_weights")


def test_cox_gradient_is_zero_at_fitted_hazard_ratios(spark, sample, stated, tmp_path):
    cohort = stated("study_cohort")
    rows = evaluation.adjustment_hazard_model(spark, sample, str(tmp_path)).collect()
    hazard_ratios = {row.term: row.hazard_ratio for row in rows}
    coefficients = [
        math.log(hazard_ratios[term]) for term in ("unit", "quantum", "wait")
    ]
    assert np.abs(by_hand.reference_cox_gradient(coefficients, cohort)).max() < 1e-7
    assert {row[2:] for row in rows} == {
        (len(cohort), sum(record.ap for record in cohort))
    }
    assert diagnostics(tmp_path, "adjustment_hazard")["converged"]


def test_propensity_scores_are_calibrated_and_beat_band_rate_baseline(
    spark, sample, stated, tmp_path
):
    result_df = evaluation.adjustment_propensity_model(spark, sample, str(tmp_path))
    scores = dict(collect_sorted_rows(result_df, "nm_ecrou_init", "score"))
    band_rate_sql = (
        "avg(ap::INT) OVER (PARTITION BY in_unit, quantum_band) AS band_rate"
    )
    cohort = stated("study_cohort", f"nm_ecrou_init, in_unit, ap, {band_rate_sql}")
    assert scores.keys() == {row.nm_ecrou_init for row in cohort}
    training_rows = [row for row in cohort if not row.in_unit]
    errors = [scores[row.nm_ecrou_init] - row.ap for row in training_rows]
    assert abs(fmean(errors)) < 1e-6
    assert fmean(error**2 for error in errors) < fmean(
        (row.band_rate - row.ap) ** 2 for row in training_rows
    )
    assert diagnostics(tmp_path, "adjustment_propensity")["n_held_out"] > 0


def diagnostics(output_dir, name: str) -> dict:
    return json.loads((output_dir / "diagnostics" / f"{name}.json").read_text())
