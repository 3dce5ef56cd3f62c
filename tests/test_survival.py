"""Test survival and incidence estimators against worked examples and reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sojourn.operators.grouping import Grouping
from sojourn.stats import incidence, survival
from tests import by_hand
from tests.build import table
from tests.compare import assert_rows_equal, collect_sorted_rows

POOLED = Grouping.bounded()


@pytest.fixture
def curve(spark):
    rows = [(1.0, True), (2.0, False), (3.0, True), (3.0, True), (5.0, False)]
    sample = table(spark, "t DOUBLE, event BOOLEAN", [*rows, (None, True), (4.0, None)])
    return survival.kaplan_meier(sample, POOLED, "t", "event")


def test_kaplan_meier_curve_and_confidence_intervals_match_worked_example(curve):
    assert_rows_equal(
        curve,
        [
            (1, 1.0, 5, 1, 0, 0.8, 0.516126, 1.0),
            (2, 2.0, 4, 0, 1, 0.8, 0.516126, 1.0),
            (3, 3.0, 3, 2, 0, 0.266667, 0.050743, 1.0),
            (4, 5.0, 1, 0, 1, 0.266667, 0.050743, 1.0),
        ],
        tolerance=1e-6,
    )


def test_risk_table_quantiles_and_restricted_mean(curve):
    assert_rows_equal(
        survival.risk_table(curve, [], "t", [0, 3, 6]),
        [(0, 5, 0, 0, 1.0), (3, 3, 3, 1, 4 / 15), (6, 0, 3, 2, 4 / 15)],
    )
    for level, time in ((0.8, 1.0), (0.6, 3.0), (0.1, None)):
        assert_rows_equal(survival.time_to_level(curve, [], "t", level), [(5, 3, time)])
    areas = survival.with_restricted_mean(curve, POOLED, "t", "area").select(
        "step", "area"
    )
    assert_rows_equal(areas, [(1, 1.0), (2, 1.8), (3, 2.6), (4, 2.6 + 8 / 15)])


def test_survival_is_zero_with_null_ci_when_events_exhaust_risk_set(spark):
    sample = table(spark, "t DOUBLE, event BOOLEAN", [(-1.0, False), (2.0, True)])
    last_step = survival.kaplan_meier(sample, POOLED, "t", "event").filter("step = 2")
    assert collect_sorted_rows(last_step, "survival", "ci_low", "ci_high") == [
        (0.0, None, None)
    ]


def test_continuous_time_curves_match_product_limit_reference(spark, either_plan):
    rng = random.Random(5)
    rows = [(stratum, rng.uniform(-1, 9), rng.random() < 0.6) for stratum in "aab" * 70]
    sample = table(spark, "stratum STRING, t DOUBLE, event BOOLEAN", rows)
    curves = survival.kaplan_meier(
        sample, Grouping.measure(sample, "stratum"), "t", "event"
    )
    expected = [
        (
            stratum,
            t,
            by_hand.reference_survival_at(
                t, [row[1:] for row in rows if row[0] == stratum]
            ),
        )
        for stratum, t, _ in rows
    ]
    assert_rows_equal(curves.select("stratum", "t", "survival"), expected)


def test_noise_is_uniform_and_depends_only_on_key_and_seed(spark):
    def collect_noise(df, seed):
        return collect_sorted_rows(
            df.withColumn("noise", survival.uniform_noise(["id"], seed))
        )

    keys = spark.range(10_000)
    baseline = collect_noise(keys, 1)
    assert baseline == collect_noise(keys.repartition(3), 1) != collect_noise(keys, 2)
    sorted_noise = sorted(noise for _, noise in baseline)
    assert 0 <= sorted_noise[0] and sorted_noise[-1] < 1
    assert max(abs(noise - n / 10_000) for n, noise in enumerate(sorted_noise)) < 0.02


def test_log_rank_matches_worked_example(spark):
    rows = [
        (True, 1.0, True),
        (True, 2.0, True),
        (False, 2.0, True),
        (False, 3.0, True),
    ]
    sample = table(spark, "unit BOOLEAN, t DOUBLE, event BOOLEAN", rows)
    expected, variance = 1 / 2 + 2 / 3, 1 / 4 + 2 / 9
    assert_rows_equal(
        survival.log_rank_test(sample, F.col("unit"), "t", "event"),
        [(2, 2, 2, expected, variance, (2 - expected) ** 2 / variance)],
    )
    empty_input_result = survival.log_rank_test(
        sample.limit(0), F.col("unit"), "t", "event"
    )
    assert_rows_equal(empty_input_result, [(0, 0, 0, 0.0, 0.0, None)])


def test_competing_risks_incidence_matches_worked_example(spark):
    rows = [(1.0, "A"), (2.0, None), (3.0, "A"), (3.0, "B"), (5.0, None), (None, "C")]
    curves = incidence.cumulative_incidence(
        table(spark, "t DOUBLE, why STRING", rows), "t", "why"
    )
    assert_rows_equal(
        curves.filter("t IN (1, 3)").select("why", "step", "n_event", "incidence"),
        [("A", 1, 1, 0.2), ("A", 3, 1, 7 / 15), ("B", 1, 0, 0.0), ("B", 3, 1, 4 / 15)],
    )


def test_incidence_standard_errors_match_infinitesimal_jackknife(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(1, 12) / 2, rng.choice(["A", "B", None])) for _ in range(60)]
    rows += [(7.0, "A"), (7.0, "B")]
    curves = incidence.cumulative_incidence(
        table(spark, "t DOUBLE, why STRING", rows), "t", "why"
    )
    expected = []
    for cause in "AB":
        for time in range(9):
            estimate, std_err = by_hand.reference_incidence_with_error(
                time, cause, rows
            )
            factor = math.exp(survival.Z_95 * std_err / estimate) if estimate else None
            ci_bounds = (
                (estimate / factor, min(1.0, estimate * factor))
                if estimate
                else (None, None)
            )
            expected.append(
                (
                    cause,
                    time,
                    sum(t >= time for t, _ in rows),
                    estimate,
                    std_err,
                    *ci_bounds,
                )
            )
    assert_rows_equal(incidence.incidence_band(curves, "t", "why", range(9)), expected)


def test_standard_error_is_zero_when_incidence_is_one(spark):
    sample = table(spark, "t DOUBLE, why STRING", [(n / 7, "A") for n in range(7)])
    curves = incidence.cumulative_incidence(sample, "t", "why")
    assert collect_sorted_rows(
        incidence.incidence_band(curves, "t", "why", [1]), "std_err"
    ) == [(0.0,)]
