"""Headcounts, occupancy, transfers and movements of the whole prison population."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import movements, population
from sojourn.domain.adjustments import adjustment_by_codes
from sojourn.plans.study import Study
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.extracts import Extracts


def daily_headcount(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the people housed per facility and day, up to the extraction date."""
    return population.daily_headcount(
        Study.open(spark, folder, settings).housed_periods
    )


def monthly_occupancy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each facility's headcount with its operational capacity at each month start."""
    study = Study.open(spark, folder, settings)
    return population.monthly_occupancy(
        study.housed_periods,
        study.topography.repaired_cells,
        study.run.cells(),
        settings.extraction_date,
    )


def cell_place_use(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute vacancies, overcrowding and use of semi-liberty places per ward and year."""
    study = Study.open(spark, folder, settings)
    periods = population.housed_periods(
        study.extracts["custody_history"].withColumn(
            "amenagement", adjustment_by_codes()
        ),
        study.run.files_of("custody_history"),
        settings.extraction_date,
        "id_ugc_ref",
        "amenagement",
    )
    cells = study.topography.categorised_cells
    return population.cell_place_use(periods, cells, settings.extraction_date)


def facility_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count transfers between facilities per year."""
    study = Study.open(spark, folder)
    return population.facility_transfers(
        study.extracts["custody_history"], study.run.files_of("custody_history")
    )


def monthly_files_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct case files per facility and month, with deduplicated totals."""
    return population.estimate_distinct_files(
        Extracts(spark, folder)["custody_history"]
    )


def custody_number_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Link each person's custody numbers, to show where case file counts overcount people."""
    return population.link_custody_numbers(Extracts(spark, folder)["custody_history"])


def custody_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of custody duration by release year."""
    plan = Study.open(spark, folder).eligibility
    return movements.custody_length_quantiles(plan.final_releases, plan.custody_starts)


def movement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days between consecutive movements of each case file."""
    study = Study.open(spark, folder)
    return movements.movement_gaps(
        study.extracts["movements"],
        study.run.files_of("movements"),
        study.eligibility.custody_starts,
    )


def movement_custody_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movement with its preceding and following custody states."""
    study = Study.open(spark, folder)
    files = study.run.files_of("movements").including(
        study.run.files_of("custody_history")
    )
    return movements.states_around_movements(
        study.extracts["movements"], study.extracts["custody_history"], files
    )
