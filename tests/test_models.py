"""Tests for regression, weighting, quantiles and the event study on samples with known results."""

import math
import random
import statistics

import numpy as np
import pytest

from sojourn.domain.effects import fit_adjustment_hazard
from sojourn.stats import quantiles, raking
from sojourn.stats.cox import fit_cox
from sojourn.stats.logistic import fit_logistic
from sojourn.stats.staggered import estimate_event_study
from tests import by_hand
from tests.build import table
from tests.compare import assert_rows_equal, collect_sorted_rows

COHORT_SCHEMA = (
    "t_months DOUBLE, t_unit DOUBLE, ap BOOLEAN, qtm_ferme_tacc INT, wait_days INT"
)
PANEL_SCHEMA = "site INT, period INT, outcome DOUBLE, first_treated INT"


def test_hazard_model_converges_with_ties_and_outlier(spark):
    rng = random.Random(2)
    rows = [
        (
            float(rng.randrange(-1, 9)),
            rng.choice([None, None, float(rng.randrange(-2, 10))]),
            rng.random() < 0.6,
            rng.randrange(1, 1800),
            rng.randrange(900),
        )
        for _ in range(150)
    ]
    cohort_df = table(spark, COHORT_SCHEMA, [*rows, (-2.0, None, True, 100, 40_000)])
    fit = fit_adjustment_hazard(cohort_df)
    assert fit.converged
    gradient = by_hand.reference_cox_gradient(
        list(fit.coefficients.values()), cohort_df.collect()
    )
    assert np.abs(gradient).max() < 1e-7


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 0.5, False, 100, 10)]], ids=["empty", "censored"]
)
def test_hazard_coefficients_are_zero_without_events(spark, rows):
    fit = fit_adjustment_hazard(table(spark, COHORT_SCHEMA, rows))
    assert fit.converged and fit.coefficients == {"unit": 0, "quantum": 0, "wait": 0}


def test_cox_fit_reports_non_convergence_at_max_evaluations(spark):
    rows = [(None, float(n), True, float(n)) for n in range(9)]
    episodes_df = table(
        spark, "start DOUBLE, stop DOUBLE, event BOOLEAN, x DOUBLE", rows
    )
    assert not fit_cox(
        episodes_df, ["x"], "start", "stop", "event", max_evaluations=2
    ).converged


def test_raking_matches_row_by_row_reference(spark):
    rng = random.Random(4)
    sample = [(rng.choice("abc"), rng.choice([1, 2, None])) for _ in range(60)]
    target = [(rng.choice("abd"), rng.choice([1, 1, 2, None])) for _ in range(25)]
    rows = [(i, *row, i >= len(sample)) for i, row in enumerate(sample + target)]
    combined_df = table(spark, "id INT, letter STRING, digit INT, target BOOLEAN", rows)
    result = raking.rake(combined_df, "target", ["letter", "digit"], sweeps=7)
    expected = enumerate(by_hand.reference_raked_weights(sample, target, sweeps=7))
    assert_rows_equal(result.weighted.select("id", "weight"), expected)
    assert result.largest_gap == pytest.approx(
        sum(letter == "d" for letter, _ in target)
    )
    assert_rows_equal(
        raking.rake(combined_df.limit(0), "target", ["letter"], sweeps=7).weighted, []
    )


def test_raking_handles_high_cardinality_margins(spark):
    # Each of the 600,000 raking cells has one sample row; even-numbered cells also have two target rows.
    df = spark.range(1_800_000).selectExpr(
        "id div 3 AS n", "0 AS same", "id % 3 > 0 AS target"
    )
    result = raking.rake(
        df.filter("NOT target OR n % 2 = 0"), "target", ["same", "n"], sweeps=1
    )
    weight_counts_df = (
        result.weighted.selectExpr("n % 2 AS odd", "weight")
        .groupBy("odd", "weight")
        .count()
    )
    assert_rows_equal(weight_counts_df, [(0, 2.0, 300_000), (1, 0.0, 300_000)])
    assert result.largest_gap == 0


def test_logistic_regression_predicts_held_out_rows(spark):
    rng = random.Random(6)
    xs = [rng.uniform(-2, 2) for _ in range(5000)]
    true_probs = [1 / (1 + math.exp(0.5 - 1.5 * x)) for x in xs]
    rows = [
        (x, 2 * x, 1.0, p, rng.random() < p)
        for x, p in zip(xs, true_probs, strict=True)
    ]
    schema = "x DOUBLE, twice DOUBLE, constant DOUBLE, truth DOUBLE, label BOOLEAN"
    model = fit_logistic(
        table(spark, schema, rows[:4000]), ["x", "twice", "constant"], "label"
    )
    held_out_df = table(spark, schema, rows[4000:]).select("truth", model.probability())
    assert (
        max(
            abs(true_prob - score)
            for true_prob, score in collect_sorted_rows(held_out_df)
        )
        < 0.03
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0.5),
        ([(1.0, True), (2.0, True)], 1.0),
        ([(1.0, False), (2.0, False)], 0.0),
        ([(1.0, True)] + [(1.0, False)] * 3, 0.25),
    ],
)
def test_logistic_regression_predicts_base_rate_on_degenerate_data(spark, rows, score):
    model = fit_logistic(table(spark, "x DOUBLE, label BOOLEAN", rows), ["x"], "label")
    assert_rows_equal(
        table(spark, "x DOUBLE", [(5.0,)]).select(model.probability()), [(score,)]
    )


def test_logistic_regression_handles_perfect_separation(spark):
    df = table(spark, "x DOUBLE, label BOOLEAN", [(float(n), n > 4) for n in range(10)])
    scores = collect_sorted_rows(
        df.select("label", fit_logistic(df, ["x"], "label").probability())
    )
    assert all(0 <= score <= 1 and (score > 0.5) == label for label, score in scores)


def test_quantiles_match_sort_based_reference(spark):
    rng = random.Random(7)
    groups = {
        size: [rng.randrange(-3, 9) for _ in range(size)] for size in (1, 2, 7, 100)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, "size INT, value INT", rows)
    assert_rows_equal(
        quantiles.compute_percentiles(df, ["size"], "value", [10, 50, 99]),
        [
            (size, pct, size, sorted(values)[math.ceil(size * pct / 100) - 1])
            for size, values in groups.items()
            for pct in (10, 50, 99)
        ],
    )
    assert_rows_equal(
        quantiles.compute_median_and_sums(df, ["size"], "value"),
        [
            (size, size, float(statistics.median(values)))
            for size, values in groups.items()
        ],
    )


@pytest.mark.parametrize("baseline", [1, 2])
def test_event_study_recovers_increasing_treatment_effect(spark, baseline):
    def true_effect(event_time):
        return max(0.0, 0.1 * (event_time + 1))

    def simulate_outcome(site, period, first_treated):
        return (
            site / 10
            + math.sin(period)
            + (0 if first_treated is None else true_effect(period - first_treated))
        )

    treatment_starts = [3, 3, 5, 5, 6, None, None, 0]
    rows = [
        (site, period, simulate_outcome(site, period, first_treated), first_treated)
        for site, first_treated in enumerate(treatment_starts)
        for period in range(8)
        if (site, period) != (5, 7)
    ]
    overall = statistics.fmean(
        true_effect(e)
        for first_treated in treatment_starts[:5]
        for e in range(8 - first_treated)
    )
    by_period = [
        ("by_period", e, true_effect(e)) for e in range(-6, 5) if not -baseline <= e < 0
    ]
    assert_rows_equal(
        estimate_event_study(table(spark, PANEL_SCHEMA, rows), baseline).select(
            "estimate", "event_time", "effect"
        ),
        [("overall", None, overall), ("placebo", None, 0.0), *by_period],
    )


def test_single_cohort_standard_error_matches_difference_in_means(spark):
    treated = [0.3, 0.5, 0.1]
    controls = [0.0, 0.2, -0.1, 0.1]
    sites = [(change, 1) for change in treated] + [
        (change, None) for change in controls
    ]
    rows = [
        (site, t, t * change, first_treated)
        for site, (change, first_treated) in enumerate(sites)
        for t in (0, 1)
    ]
    std_error = math.sqrt(
        sum(statistics.pvariance(group) / len(group) for group in (treated, controls))
    )
    effects_df = estimate_event_study(table(spark, PANEL_SCHEMA, rows)).drop(
        "ci_low", "ci_high"
    )
    assert_rows_equal(
        effects_df.filter("estimate = 'overall'"),
        [("overall", None, 1, 3, 0.25, std_error)],
    )
