"""Identify pre-release unit cells and the custody states spent in a unit.

A state counts if either its cell or its category indicates a unit. Neither indicator is sufficient
alone: cell ids are missing from older states, and categories are wrong in some facilities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CELL, CUSTODY_ORDER, FACILITY, FILE, UNIT
from sojourn.functions.logic import is_true, all_not_null
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.joins import join_lookup
from sojourn.operators.scans import group_max, group_min, group_size, row_number
from sojourn.settings import Settings
from sojourn.sources.scratch import checkpoint

# Unit state columns required by downstream steps.
_STATE_COLUMNS = (
    "dt_fin_situ_penit",
    "cd_motif_hebergement",
    "cd_amenagement_peine",
    "dt_debut_exec",
    "dt_suspsl",
    "top_lsc",
    "top_heberge",
)


def _current_unit_versions(cell_versions: DataFrame, settings: Settings) -> DataFrame:
    """Return the current versions of unit cells; older versions predate the data clean-up."""
    in_misfiled_facility = F.col(FACILITY).isin(*settings.misfiled_unit_facilities)
    is_misfiled = in_misfiled_facility & F.expr("type_quartier = 'QCSL'")
    current_versions = cell_versions.filter("flag_validite = 'Y'")
    return current_versions.filter(F.expr("type_quartier = 'SAS'") | is_misfiled)


def unit_cells(
    cell_versions: DataFrame, units: DataFrame, settings: Settings
) -> DataFrame:
    """Join current unit cells to each unit of their facility, with a null unit if it has none."""
    cells = _current_unit_versions(cell_versions, settings).select(
        CELL, FACILITY, is_true("cd_type_hebergement = 'SL'").alias("sas_sl")
    )
    facility_units = units.select(F.col("cd_etab_rat").alias(FACILITY), UNIT, "d_app")
    joined = cells.join(facility_units, FACILITY, "left")
    return joined.select(*cells.columns, UNIT, "d_app").distinct()


def unit_capacity(
    cell_versions: DataFrame, facilities: DataFrame, settings: Settings
) -> DataFrame:
    """Sum the recorded, corrected and semi-liberty operational unit capacity per open facility."""
    cells = _current_unit_versions(cell_versions, settings).select(
        "id_ugc_histo", FACILITY, "type_quartier", "cd_type_hebergement", "capa_ope"
    )
    return (
        cells.distinct()
        .fillna(0, subset=["capa_ope"])
        .join(facilities.filter("year(dt_fermeture) = 9999"), FACILITY, "left")
        .groupBy("lc_etab")
        .agg(
            F.expr("sum(IF(type_quartier = 'SAS', capa_ope, 0)) AS capa_recorded"),
            F.expr("sum(capa_ope) AS capa_corrected"),
            F.expr("sum(IF(cd_type_hebergement = 'SL', capa_ope, 0)) AS capa_sl"),
        )
    )


def first_unit_start(units: DataFrame) -> Column:
    """Return the earliest official start of any unit; unit categories are not valid before it."""
    return units.agg(F.min("d_app")).scalar()


def _category_indicates_unit(earliest_unit_start: Column, settings: Settings) -> Column:
    in_converted_facility = F.col(FACILITY).isin(*settings.converted_unit_facilities)
    is_converted = in_converted_facility & F.expr("cd_categ_admin LIKE 'QCPA%'")
    units_exist = F.col("dt_debut_situ_penit") > earliest_unit_start
    return is_true((F.expr("cd_categ_admin LIKE 'SAS%'") | is_converted) & units_exist)


def flag_unit_states(
    custody_history: DataFrame,
    cell_list: DataFrame,
    units: DataFrame,
    earliest_unit_start: Column,
    settings: Settings,
) -> DataFrame:
    """Flag the custody states spent in a unit, in a single pass over the history.

    ``by_cell`` and ``by_category`` show which indicator matches the facility's registered
    ``units``, and ``sas_sl`` flags semi-liberty places. ``in_unit`` is true if either indicator
    matches, or if the state has a unit category where no unit is registered or open yet.
    """
    has_unit = F.isnotnull(UNIT)
    # The sets only contain facilities with a registered unit, so the register bounds their size.
    cell_lookup = cell_list.groupBy(F.col(CELL).alias("id_ugc_ref")).agg(
        F.collect_set(F.when(has_unit, F.col(FACILITY))).alias("unit_cell_in"),
        F.collect_set(F.when(has_unit & F.col("sas_sl"), F.col(FACILITY))).alias(
            "sl_cell_in"
        ),
        F.bool_or("sas_sl").alias("sl_cell"),
    )
    facility_lookup = (
        units.filter(has_unit)
        .groupBy(F.col("cd_etab_rat").alias(FACILITY))
        .agg(F.collect_set(UNIT).alias("units"))
    )

    by_cell = is_true(F.array_contains("unit_cell_in", F.col(FACILITY)))
    by_category = F.isnotnull("units") & _category_indicates_unit(
        earliest_unit_start, settings
    )
    has_sl_indicator = F.expr("cd_categ_admin RLIKE '^SASSL|QCPASL' OR sl_cell")
    facility_has_sl = ~F.col(FACILITY).isin(*settings.no_semi_liberty_facilities)
    is_sl_place = F.when(
        by_cell, F.array_contains("sl_cell_in", F.col(FACILITY))
    ).otherwise(is_true(has_sl_indicator & facility_has_sl))
    return (
        join_lookup(custody_history, checkpoint(cell_lookup), ["id_ugc_ref"], "left")
        .join(facility_lookup, FACILITY, "left")
        .withColumns(
            {"by_cell": by_cell, "by_category": by_category, "sas_sl": is_sl_place}
        )
        .withColumn(
            "in_unit", is_true("by_cell OR by_category OR cd_categ_admin LIKE 'SAS%'")
        )
        .drop("unit_cell_in", "sl_cell_in", "sl_cell")
    )


@key_by_key
def _rank_within_units(found: DataFrame, files: Grouping) -> DataFrame:
    with_date_range = files.scan(
        files.distinct(found, [UNIT, *CUSTODY_ORDER]),
        min_dt=group_min(F.to_date("dt_debut_situ_penit")),
        max_dt=group_max(F.to_date("dt_fin_situ_penit")),
    )
    ranked = files.and_by(UNIT).scan(
        with_date_range, CUSTODY_ORDER, rank=row_number(), size=group_size()
    )
    return ranked.withColumns(
        {
            "rang_sas": F.expr("int(rank)"),
            "rang_sas_inv": F.expr("int(size - rank + 1)"),
        }
    ).drop("rank", "size")


def build_unit_presence(flagged_history: DataFrame, files: Grouping) -> DataFrame:
    """Return one row per state from ``flag_unit_states`` and registered unit it was spent in.

    ``rang_sas`` and ``rang_sas_inv`` rank the file's states in that unit in ascending and
    descending order. ``min_dt`` and ``max_dt`` give the date range of its states across all units.
    """
    flag_cols = ("by_cell", "by_category", "sas_sl")
    unit_states = (
        flagged_history.filter(all_not_null(FILE, "units"))
        .filter("by_cell OR by_category")
        .withColumn(UNIT, F.explode("units"))
        .select(FILE, *CUSTODY_ORDER, FACILITY, UNIT, *flag_cols, *_STATE_COLUMNS)
    )
    # Hot keys are ranked separately, so checkpoint to avoid scanning the history twice.
    return _rank_within_units(
        checkpoint(unit_states) if files.hot else unit_states, files
    )
