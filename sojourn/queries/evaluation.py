"""Queries that evaluate whether pre-release units increase sentence adjustments, and for whom."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.concurrency import run_concurrently
from sojourn.domain import cohort, effects, followup, openings, unit_use, wards
from sojourn.domain.terms import FILE
from sojourn.plans.study import Study
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint


def study_cohort(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per custody file for comparing people with and without a unit stay."""
    return Study.open(spark, folder, settings).wards.cohort


def adjustment_rate_unit_vs_other(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare yearly unit and non-unit adjustment rates, also controlling for sentence length."""
    return cohort.rates_by_year(study_cohort(spark, folder, settings))


def unit_reach_by_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure whether units admit the profiles that rarely receive an adjustment elsewhere."""
    return cohort.coverage_by_profile(study_cohort(spark, folder, settings))


def adjustment_rate_by_court(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each court's yearly adjustment rate with that of the other courts."""
    return cohort.rates_by_court(Study.open(spark, folder, settings).wards.episodes)


def comparison_weights_raked(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit raking weights that balance controls with unit files and record the residual gap."""
    cohort_df = checkpoint(study_cohort(spark, folder, settings))
    raking = effects.comparison_weights(cohort_df, settings.raking_sweeps)
    metrics = {"sweeps": settings.raking_sweeps, "largest_gap": raking.largest_gap}
    OutputFolder(spark, output).diagnostics("comparison_weights", metrics)
    return raking.weighted.select(FILE, "ap", "weight")


def unit_matched_controls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each unit custody file to its nearest non-unit control and return both outcomes."""
    return effects.match_controls(checkpoint(study_cohort(spark, folder, settings)))


def adjustment_hazard_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit hazard ratios for unit entry, sentence length and time served, and record convergence."""
    cohort_df = checkpoint(study_cohort(spark, folder, settings))
    fit = effects.fit_adjustment_hazard(cohort_df)
    metrics = {"converged": fit.converged, "evaluations": fit.evaluations}
    OutputFolder(spark, output).diagnostics("adjustment_hazard", metrics)
    return effects.hazard_ratios(cohort_df, fit)


def adjustment_propensity_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each custody file's baseline adjustment propensity and record the holdout error."""
    cohort_df = checkpoint(study_cohort(spark, folder, settings))
    tasks = (
        lambda: effects.evaluate_propensity_model(cohort_df, settings.seed),
        lambda: effects.propensity_scores(cohort_df),
    )
    holdout_metrics, scores_df = run_concurrently(spark, tasks)
    OutputFolder(spark, output).diagnostics("adjustment_propensity", holdout_metrics)
    return scores_df


def unit_opening_dates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the opening date of each facility's first unit, declared or inferred from use."""
    return Study.open(spark, folder, settings).evaluation.openings


def facility_quarter_panel(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return adjustment rates per facility and quarter, with time relative to the unit opening."""
    return Study.open(spark, folder, settings).evaluation.panel


def staggered_opening_effect(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a unit's effect on its facility's adjustment rate, by quarters since opening."""
    plan = Study.open(spark, folder, settings).evaluation
    return openings.estimate_adjustment_effect(plan.panel, plan.openings)


def remand_relief(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the effect of opening a unit on crowding in its facility's remand wards."""
    study = Study.open(spark, folder, settings)
    occupancy_df = openings.remand_occupancy(
        study.extracts["custody_history"],
        study.run.files_of("custody_history"),
        study.topography.categorised_cells,
        study.run.cells(),
        settings.extraction_date,
    )
    return openings.estimate_crowding_effect(occupancy_df, study.evaluation.openings)


def leave_rate_unit_vs_other(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return leave requested, granted, refused and taken per person-year, in and outside units."""
    return Study.open(spark, folder, settings).evaluation.leave_rates


def early_release_uptake(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count files that receive an adjustment once eligible for supervised or automatic release."""
    return followup.early_release_uptake(
        Study.open(spark, folder, settings).eligibility.followup
    )


def early_release_by_ward(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return adjustment uptake and waiting time after early release eligibility, by ward."""
    study = Study.open(spark, folder, settings)
    return wards.early_release_by_ward(study.wards.episodes, study.eligibility.followup)


def unit_fill_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly unit occupancy per facility, relative to planned capacity."""
    study = Study.open(spark, folder, settings)
    return unit_use.unit_occupancy_rates(
        study.units.marked_history,
        study.run.files_of("custody_history"),
        study.topography.unit_list,
        settings.extraction_date,
    )


def unit_admission_pool(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    months_left: int = unit_use.MAX_MONTHS_LEFT,
) -> DataFrame:
    """Count unit admission candidates, and those admitted, per facility and month."""
    candidates_df = Study.open(spark, folder, settings).inquiries.candidates(
        months_left
    )
    return unit_use.count_admission_candidates(candidates_df)


def unit_entry_sentence_left(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether units admit people with at most two years left to serve, as intended."""
    study = Study.open(spark, folder, settings)
    return unit_use.sentence_left_at_entry(
        study.units.stays,
        study.eligibility.sentence_states,
        study.run.files_of("sentence_history"),
    )


def unit_exits_by_build(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare adjustment outcomes of newly built units and units converted from older wards."""
    study = Study.open(spark, folder, settings)
    return unit_use.exits_by_construction_type(
        study.units.outcomes, study.topography.unit_list
    )
