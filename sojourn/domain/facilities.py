"""Reference tables: facilities, pre-release units, courts and categories of places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FACILITY, UNIT
from sojourn.functions.dates import from_spreadsheet_serial
from sojourn.functions.logic import is_true, null_if_in
from sojourn.functions.text import decimal_comma_number, parse_unsigned_int, zero_pad
from sojourn.operators.columns import columns_starting_with, map_columns
from sojourn.operators.grouping import Grouping
from sojourn.operators.picking import first_per_key, latest_first, nulls_last
from sojourn.operators.scans import group_size

# The register's type number for a pre-release unit.
UNIT_STRUCTURE_TYPE = 3729

FACILITY_CODE_WIDTH = 8

# Maps each facility flag (women, minors, semi-liberty) to its source capacity column.
_SPECIAL_PLACES = {
    "fl_qf": "places_theo_f",
    "fl_qm": "places_ope_min",
    "fl_qsl": "places_sl",
}


def get_current_facilities(facility_history: DataFrame) -> DataFrame:
    """Return one row per facility, with its latest type, name and region."""
    tie_breakers = map(nulls_last, ("lc_etab", "type_etab", "lc_disp"))
    order_by = [latest_first("dt_fermeture"), latest_first("dt_disp"), *tie_breakers]
    latest = first_per_key(facility_history, [FACILITY], order_by)
    return latest.select(FACILITY, "type_etab", "lc_etab", "lc_disp", "dt_fermeture")


def facility_reference(
    facility_history: DataFrame, capacity_history: DataFrame
) -> DataFrame:
    """List facilities and flag whether each ever had places for women, minors or semi-liberty.

    The flags are null for a facility that may have closed before capacities were first recorded.
    """
    capacity_flags = capacity_history.groupBy(FACILITY).agg(
        *(
            (F.max(capacity_col) > 0).alias(flag)
            for flag, capacity_col in _SPECIAL_PLACES.items()
        )
    )
    first_year = capacity_history.agg(
        F.year(from_spreadsheet_serial(F.min("dt_mois")))
    ).scalar()
    is_covered = F.isnotnull("dt_fermeture") & ~is_true(
        F.year("dt_fermeture") < first_year
    )
    facilities = get_current_facilities(facility_history).join(
        capacity_flags, FACILITY, "left"
    )
    return map_columns(
        facilities, _SPECIAL_PLACES, lambda flag: F.when(is_covered, is_true(flag))
    )


def _register_code(origin_col: str, number_col: str) -> Column:
    return F.concat(zero_pad(origin_col, 3), zero_pad(number_col, 5))


def get_registered_units(structures: DataFrame) -> DataFrame:
    """Return each pre-release unit's code, name, official start date and parent facility."""
    return structures.filter(F.col("nm_type_structure") == UNIT_STRUCTURE_TYPE).select(
        _register_code("cd_orig_structure", "nm_structure").alias("cd_etab_sas"),
        F.col("lc_structure").alias(UNIT),
        F.col("dt_application").alias("d_app"),
        _register_code("cd_orig_structure_rattach", "nm_structure_rattach").alias(
            "cd_etab_rat"
        ),
    )


def unit_list(units: DataFrame, unit_followup: DataFrame) -> DataFrame:
    """Left join the registered units to all their rows in the manually maintained opening sheet."""
    opening_sheet = unit_followup.select(
        zero_pad("cd_etab_sas", FACILITY_CODE_WIDTH).alias("cd_etab_sas"),
        "dt_ouverture",
        "places_prevues",
        parse_unsigned_int("places_prevues_sas").alias("places_prevues_sas"),
        "qsl",
        F.expr("operation = 'Neuve' AS neuve"),
    )
    return units.join(opening_sheet, "cd_etab_sas", "left")


def clean_court_map(court_map: DataFrame) -> DataFrame:
    """Clean the facility-to-court mapping: zero-pad codes and parse distances as numbers."""
    return map_columns(
        court_map, court_map.columns, lambda name: null_if_in(name, [""])
    ).select(
        zero_pad("n_calc", FACILITY_CODE_WIDTH).alias(FACILITY),
        zero_pad("n_calc_tgi", FACILITY_CODE_WIDTH).alias("cd_tgi"),
        "lb_tgi",
        decimal_comma_number("distance_km").alias("distance_km"),
    )


def build_court_lookup(court_map: DataFrame) -> DataFrame:
    """Return one court per mapped facility, keeping the smallest code if there are several."""
    return (
        clean_court_map(court_map)
        .groupBy(FACILITY)
        .agg(F.min("cd_tgi").alias("cd_tgi"))
    )


def category_flags(category_parameters: DataFrame) -> DataFrame:
    """Return the category codes still in use, with the flags parsed from each code.

    ``n_alike`` is above 1 for codes that cannot be distinguished by their ward and flags.
    """
    code = F.col("cd_categ_admin")
    is_obsolete = (
        code.contains("CNO")
        | code.startswith("EPSN")
        | code.isin("(ND)", "(NF)", "(NR)")
    )
    in_ward = F.expr("cd_type_quartier <> 'AUT'")
    in_mixed_facility = code.startswith("Q") | F.expr("cd_type_quartier = 'SAS'")
    services = ("EPSN", "UHSI", "UHSA", "CNE", "CPROU")
    flagged = category_parameters.filter(~is_obsolete).select(
        "id_categ_admin",
        code.alias("cd_categ_admin_red"),
        F.col("cd_type_quartier").alias("cd_type_quartier_red"),
        "fl_smpr",
        *(
            code.contains(service).alias(f"fl_{service.lower()}")
            for service in services
        ),
        F.when(in_ward, code.contains("SL")).alias("fl_sl"),
        code.endswith("F").alias("fl_femme"),
        code.rlike(r"MF\z|MH\z|UHSAM|UHSIM|EPM").alias("fl_mineur"),
        F.when(in_ward, in_mixed_facility).alias("fl_cp"),
    )
    key_flags = [
        flag for flag in columns_starting_with(flagged, "fl_") if flag != "fl_cprou"
    ]
    return Grouping.bounded("cd_type_quartier_red", *key_flags).scan(
        flagged, n_alike=group_size()
    )
