"""Facilities, cells, their categories and capacities, and the ward assignments of case files."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import categories, cells
from sojourn.plans import deliveries, topography, wards
from sojourn.plans.study import Study, publish_table
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint


def facility_reference(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ``ref_etab_fl``: each facility's latest name and type, and its special places."""
    return publish_table(spark, folder, topography.FACILITIES, output)


def unit_list(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish ``liste_sas``: the registered pre-release units with their opening details."""
    return publish_table(spark, folder, topography.UNIT_LIST, output)


def category_flags(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the flags parsed from each category code, and which codes are similar."""
    flags = checkpoint(Study.open(spark, folder).topography.category_flags)
    deliveries.report_category_flags(flags, OutputFolder(spark, output))
    return flags


def cell_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return cell versions with flags, availability, capacities and missing wards repaired."""
    return Study.open(spark, folder).topography.repaired_cells


def cell_wards(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cell version's corrected ward and the columns it was derived from."""
    plan = Study.open(spark, folder, settings).topography
    cells_with_wards = categories.with_wards(
        plan.repaired_cells, plan.facility_names, settings.hospital_facilities
    )
    source_columns = [
        "type_etab",
        "ward_facility",
        "ward_label",
        "fl_hors_capa",
        "fl_epsn",
    ]
    return cells_with_wards.select(
        "id_ugc_histo", *source_columns, "cd_type_quartier_red"
    )


def cell_places(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cell version's place type and permitted detainee category."""
    return Study.open(spark, folder, settings).topography.placed_cells.select(
        "id_ugc_histo",
        "cd_categ_admin_place",
        "for_women",
        "for_minors",
        "cd_categ_admin_detenu",
    )


def cell_categories(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``h_cellule_red``: the cell versions with their derived category."""
    return publish_table(spark, folder, topography.CATEGORISED_CELLS, output, settings)


def cell_category_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the mapping from recorded to derived categories."""
    changes = checkpoint(
        Study.open(spark, folder, settings).topography.category_changes
    )
    deliveries.report_category_changes(changes, OutputFolder(spark, output))
    return changes


def cell_state_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell's periods of unchanged state; a recurring state starts a new period."""
    study = Study.open(spark, folder)
    return cells.cell_state_runs(study.topography.repaired_cells, study.run.cells())


def capacity_rollup_facility(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up currently available cells and capacities by facility and category."""
    return cells.capacity_by_facility(
        Study.open(spark, folder, settings).topography.cell_states
    )


def capacity_rollup_region(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up currently available cells and capacities by region, ward and place type."""
    return cells.capacity_by_region(
        Study.open(spark, folder, settings).topography.cell_states
    )


def followed_cell_states(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``eligible_ugc_penit``: dated cell assignments of case files unadjusted on entry."""
    return publish_table(spark, folder, wards.CELL_ASSIGNMENTS, output, settings)


def ward_at_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``eligible_ugc_penit`` with the cell category and ward type as of each assignment."""
    return Study.open(spark, folder, settings).wards.located
