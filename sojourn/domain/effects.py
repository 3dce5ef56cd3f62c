"""Estimates of the effect of pre-release units on adjustments, controlling for selection bias.

People are selected for units, so raw rates are biased. Each method here corrects for that
differently. None can correct for confounders missing from the extracts, such as conduct or
motivation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.cohort import SENTENCE_BAND_LIMITS
from sojourn.domain.terms import FILE, UNIT_WARD
from sojourn.domain.wards import WARD_TYPES
from sojourn.operators.nearest import join_nearest_neighbour
from sojourn.stats.cox import CoxFit, fit_cox
from sojourn.stats.logistic import fit_logistic
from sojourn.stats.raking import RakingResult, rake
from sojourn.stats.survival import uniform_noise

# Covariates that a file must share with its comparison group.
PROFILE_COLUMNS = ("quantum_band", "exit_year", "first_ward")

HOLDOUT_FRACTION = 0.2


def comparison_weights(cohort: DataFrame, iterations: int) -> RakingResult:
    """Fit raking weights so that files outside units match the marginals of the unit files."""
    return rake(cohort, "in_unit", PROFILE_COLUMNS, iterations)


def match_controls(cohort: DataFrame) -> DataFrame:
    """Match each unit file to the same-profile control nearest in sentence and time served."""
    covariates = cohort.select(
        FILE, "ap", *PROFILE_COLUMNS, "qtm_ferme_tacc", "wait_days", "in_unit"
    )
    matched = join_nearest_neighbour(
        covariates.filter("in_unit"),
        covariates.filter("NOT in_unit"),
        PROFILE_COLUMNS,
        "qtm_ferme_tacc",
        "wait_days",
    )
    return matched.select(
        FILE,
        "ap",
        F.col("neighbour")[FILE].alias("control_file"),
        F.col("distance").cast("int"),
        F.col("neighbour.ap").alias("control_ap"),
    )


def fit_adjustment_hazard(cohort: DataFrame) -> CoxFit:
    """Fit a Cox model of the time to adjustment on unit entry, sentence length and time served.

    Unit entry is a time-varying covariate, which avoids immortal time bias. Counting a file as in a
    unit from the start would credit units with the wait before the transfer, during which no
    adjustment can have happened.
    """
    episodes = F.expr(
        """IF(t_unit < t_months,
              array(struct(NULL AS start, t_unit AS stop, false AS event, 0 AS unit),
                    struct(t_unit AS start, t_months AS stop, ap AS event, 1 AS unit)),
              array(struct(NULL AS start, t_months AS stop, ap AS event, 0 AS unit)))"""
    )
    covariates_in_years = F.expr("qtm_ferme_tacc / 360 AS quantum"), F.expr(
        "wait_days / 360 AS wait"
    )
    intervals = cohort.select(F.inline(episodes), *covariates_in_years)
    return fit_cox(intervals, ["unit", "quantum", "wait"], "start", "stop", "event")


def hazard_ratios(cohort: DataFrame, fit: CoxFit) -> DataFrame:
    """Return the hazard ratio of each model term, with the cohort's file and event counts."""
    ratios = ((term, math.exp(coef)) for term, coef in fit.coefficients.items())
    ratio_map = F.create_map(*(F.lit(item) for pair in ratios for item in pair))
    counts = cohort.selectExpr("count(*) AS n_files", "count_if(ap) AS n_events")
    return counts.select(
        F.explode(ratio_map).alias("term", "hazard_ratio"), "n_files", "n_events"
    )


def _propensity_features() -> dict[str, Column]:
    wards = {code: ward for code, ward in WARD_TYPES.items() if ward != UNIT_WARD}
    bands = range(1, len(SENTENCE_BAND_LIMITS) + 1)
    indicators = {f"in_band_{band}": F.col("quantum_band") == band for band in bands}
    indicators |= {
        f"from_{code}": F.col("first_ward") == ward for code, ward in wards.items()
    }
    return {
        "sentence_years": F.expr("qtm_ferme_tacc / 360"),
        "log_days_served": F.log1p("wait_days"),
        **{name: indicator.cast("double") for name, indicator in indicators.items()},
    }


def propensity_scores(cohort: DataFrame) -> DataFrame:
    """Predict every file's probability of an adjustment, training only on files outside units."""
    features = _propensity_features()
    with_features = cohort.withColumns(features)
    model = fit_logistic(with_features.filter("NOT in_unit"), list(features), "ap")
    return with_features.select(
        FILE, "in_unit", "ap", model.probability().alias("score")
    )


def evaluate_propensity_model(cohort: DataFrame, seed: int) -> dict[str, float | None]:
    """Fit on a training split of the files outside units and measure holdout mean squared error.

    ``baseline_error`` is the error of always predicting the holdout set's own adjustment rate.
    """
    features = _propensity_features()
    controls = cohort.filter("NOT in_unit").withColumns(features)
    is_holdout = uniform_noise([FILE], seed) < HOLDOUT_FRACTION
    model = fit_logistic(controls.filter(~is_holdout), list(features), "ap")
    label = F.col("ap").cast("double")
    metrics = controls.filter(is_holdout).agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.pow(model.probability() - label, 2)).alias("mean_squared_error"),
        F.var_pop(label).alias("baseline_error"),
    )
    return metrics.first().asDict()
