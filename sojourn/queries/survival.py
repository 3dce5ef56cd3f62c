"""Survival analysis of the time to sentence adjustment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import curves
from sojourn.domain.followup import FOLLOWUP_KEY
from sojourn.domain.terms import FILE
from sojourn.plans.study import Study
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint


def survival_by_year(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit 24-month Kaplan-Meier curves by first eligibility year, with 95% confidence bands."""
    return curves.survival_by_year(
        Study.open(spark, folder, settings).eligibility.waits
    )


def survival_unit_vs_other(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit 12-month Kaplan-Meier curves from entry into a pre-release unit or another ward."""
    return curves.survival_unit_vs_other(
        Study.open(spark, folder, settings).wards.waits
    )


def survival_by_ward(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit 12-month Kaplan-Meier curves by ward type, with the mean wait up to each time point."""
    return curves.survival_by_ward(Study.open(spark, folder, settings).wards.waits)


def survival_risk_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each curve's numbers at risk, cumulative events and survival every three months."""
    return curves.build_risk_tables(
        Study.open(spark, folder, settings).wards.all_curves
    )


def survival_quantile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time at which each curve's adjustment-free survival falls to 60%."""
    return curves.times_to_comparison_level(
        Study.open(spark, folder, settings).wards.all_curves
    )


def survival_jittered(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate survival per case file, stratified by year, breaking ties with seeded jitter."""
    waits = Study.open(spark, folder, settings).eligibility.waits
    return curves.JitteredCurves(
        waits, FOLLOWUP_KEY, "annee", settings.seed
    ).observations()


def survival_by_ward_jittered(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate survival per episode, stratified by ward type, breaking ties with seeded jitter."""
    waits = checkpoint(Study.open(spark, folder, settings).wards.waits)
    return curves.JitteredCurves(
        waits, [FILE, "episode_no"], "ward", settings.seed
    ).observations()


def survival_unit_jittered(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit jittered survival curves for units and other wards, with 95% confidence bands.

    Also reports their risk table and quantile.
    """
    waits = Study.open(spark, folder, settings).wards.waits.withColumnRenamed(
        "unit", "stratum"
    )
    jittered = curves.JitteredCurves(
        checkpoint(waits), [FILE, "episode_no"], "stratum", settings.seed
    )
    OutputFolder(spark, output).reports(
        unit_jittered_risk_table=jittered.risk_table(curves.WARD_HORIZON),
        unit_jittered_quantile=jittered.times_to_comparison_level(),
    )
    return jittered.observations(with_band=True)


def adjustment_incidence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate 24-month cumulative incidence, treating adjustment types as competing risks."""
    return curves.adjustment_incidence(
        Study.open(spark, folder, settings).eligibility.waits
    )


def adjustment_incidence_band(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly cumulative incidence, with standard errors and 95% confidence bands."""
    return curves.adjustment_incidence_band(
        Study.open(spark, folder, settings).eligibility.waits
    )


def adjustment_incidence_risk_table(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    levels: Sequence[float] = (0.1, curves.COMPARISON_LEVEL),
) -> DataFrame:
    """Return numbers at risk, cumulative events and times to ``levels`` per adjustment type."""
    waits = Study.open(spark, folder, settings).eligibility.waits
    return curves.adjustment_incidence_risk_table(waits, levels)


def logrank_unit_vs_other(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a log-rank test comparing time to adjustment between units and other wards."""
    return curves.unit_log_rank(Study.open(spark, folder, settings).wards.waits)
