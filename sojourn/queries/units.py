"""Queries on pre-release units: cells, stays, outcomes and monthly flows."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import (
    adjustments,
    controls,
    flows,
    pathways,
    presence,
    register,
    stays,
    unit_views,
)
from sojourn.domain.terms import FACILITY, FILE, UNIT
from sojourn.plans.study import Study
from sojourn.settings import (
    DEFAULTS,
    EXTRACTION_MONTH,
    Settings,
    parse_extraction_month,
)
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint


def unit_cells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cells currently in a pre-release unit, with the unit's name and start date."""
    return Study.open(spark, folder, settings).units.cells


def unit_capacity_check(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute operational unit capacity per facility, before and after the site correction."""
    study = Study.open(spark, folder, settings)
    facilities = study.topography.facility_names
    return presence.unit_capacity(study.extracts["cells"], facilities, settings)


def unit_presence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the custody states matched to a unit by cell or category, ranked per case file."""
    return Study.open(spark, folder, settings).units.presence.select(
        "id_situ_penit",
        UNIT,
        FILE,
        FACILITY,
        "by_cell",
        "by_category",
        "sas_sl",
        "rang_sas",
        "rang_sas_inv",
        "min_dt",
        "max_dt",
    )


def adjustments_in_force(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each custody state's adjustment as of the extraction date.

    Also reports a crosstab of detention status against housing status.
    """
    history = Extracts(spark, folder)["custody_history"]
    derived_columns = ["cd_amenagement_peine_2", "top_detention", "amenagement", "lsc"]
    classified = adjustments.with_adjustment_in_force(history, settings.extraction_date)
    columns = ["id_situ_penit", FILE, *derived_columns, "top_heberge"]
    states = checkpoint(classified.select(*columns).distinct())
    counts = controls.crosstab_detention_housing(states)
    OutputFolder(spark, output).report("detention_against_housing", counts)
    return states.drop("top_heberge")


def unit_stays(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one stay per case file, facility and unit; report counts by adjustment timing."""
    stays_df = Study.open(spark, folder, settings).units.stays
    counts = controls.stays_by_adjustment_timing(stays_df)
    OutputFolder(spark, output).report("stays_by_adjustment_timing", counts)
    return stays_df


def unit_exits(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case file's first custody state after a unit, flagging exits from detention."""
    return Study.open(spark, folder, settings).units.exits.select(
        FILE,
        "dt_fin_sas",
        "id_situ_penit",
        "amenagement",
        "lsc",
        "sortie_def_sas",
        "ap_sortie_sas",
    )


def unit_exit_controls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count exits by recorded and derived status, showing escapes and pending adjustments."""
    return controls.exits_by_status(Study.open(spark, folder, settings).units.exits)


def unit_state_controls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count custody states in units by detention, housing and the adjustment in force."""
    return controls.states_by_status(
        Study.open(spark, folder, settings).units.classified_presence
    )


def unit_lsc_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find case files with a supervised-release movement in a unit stay or on its execution day."""
    return Study.open(spark, folder, settings).units.supervised_releases


def automatic_release_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the automatic early releases granted in the latest register export."""
    return Study.open(spark, folder).units.grants


def reviews_before_grant(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hearings held before automatic early release is granted."""
    return register.hearings_before_grant(Extracts(spark, folder)["lscpd_register"])


def unit_stay_outcomes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stay's exit type and corrected end date.

    Also reports stay counts by exit type and grant counts by unit.
    """
    plan = Study.open(spark, folder, settings).units
    OutputFolder(spark, output).reports(
        stays_by_exit_type=controls.stays_by_exit_type(plan.outcomes),
        granted_stays_by_unit=controls.granted_stays_by_unit(plan.stays, plan.grants),
    )
    return plan.outcomes


def unit_monthly_flows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct case files per unit and month for 14 entry, exit and adjustment metrics."""
    return Study.open(spark, folder, settings).units.flows


def unit_report_labels(
    spark: SparkSession, folder: str, extraction_month: str = EXTRACTION_MONTH
) -> DataFrame:
    """Build the display names and French date labels of unit table headers, for a YYMM month."""
    units = Study.open(spark, folder).units.registered
    return flows.build_report_labels(units, parse_extraction_month(extraction_month))


def unit_presence_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct case files by state change, entry and exit.

    Counts are grouped by unit and year, and pivoted by month.
    """
    return unit_views.presence_by_month(
        Study.open(spark, folder, settings).units.presence
    )


def unit_census(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each unit's occupants on the observation day."""
    states = Study.open(spark, folder, settings).units.presence
    return unit_views.count_unit_occupants(states, settings.observation_day)


def ward_before_unit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each unit's entries by previous ward type."""
    study = Study.open(spark, folder, settings)
    history = study.extracts["custody_history"]
    files = study.run.files_of("custody_history")
    return unit_views.entry_origins(study.units.presence, history, files)


def unit_leavers_by_facility(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count people released after a unit stay, by facility, year and exit type."""
    study = Study.open(spark, folder, settings)
    return stays.released_files_by_facility(
        study.units.outcomes, study.eligibility.final_releases
    )


def unit_pathways(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    n_months: int = pathways.FOLLOWUP_MONTHS,
) -> DataFrame:
    """Count the monthly state transitions of unit entrants.

    The states are unit, ordinary detention, adjustment, escape and release.
    """
    study = Study.open(spark, folder, settings)
    history = study.units.marked_history
    files = study.run.files_of("custody_history")
    states = pathways.build_monthly_states(
        history, files, settings.extraction_date, n_months
    )
    return pathways.count_monthly_transitions(states)
