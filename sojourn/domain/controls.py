"""Control counts that an analyst reviews before the unit flow report is published."""

from pyspark.sql import DataFrame

from sojourn.domain.terms import FILE, UNIT
from sojourn.operators.tabulate import count_by


def crosstab_detention_housing(classified_states: DataFrame) -> DataFrame:
    """Count states by detention flag (from the reason code) and the warehouse's housing flag."""
    return count_by(classified_states, "top_detention", "top_heberge")


def states_by_status(classified_states: DataFrame) -> DataFrame:
    """Count states by detention flag, housing flag and the adjustment in force."""
    return count_by(classified_states, "top_detention", "top_heberge", "amenagement")


def stays_by_adjustment_timing(stays: DataFrame) -> DataFrame:
    """Count stays by whether an adjustment was active on entry, began mid-stay or began at exit."""
    return count_by(stays, "ap_in", "ap_while", "ap_out")


def stays_by_exit_type(outcomes: DataFrame) -> DataFrame:
    """Count stays by automatic release, supervised release and adjustment at exit."""
    return count_by(outcomes, "top_lscpd_red", "top_lsc_red", "ap_sortie_sas")


def granted_stays_by_unit(stays: DataFrame, grants: DataFrame) -> DataFrame:
    """Count stays per unit for files that were granted an automatic release at any time."""
    return count_by(stays.join(grants.select(FILE).distinct(), FILE, "left_semi"), UNIT)


def exits_by_status(exits: DataFrame) -> DataFrame:
    """Count exit states by their recorded status and the status derived by the exit rule.

    ``pending`` flags an adjustment that was granted but had not started, which the rule ignores.
    """
    pending_expr = """amenagement IS NULL AND cd_amenagement_peine_2 IS NOT NULL
        AND dt_debut_situ_penit < dt_debut_exec AS pending"""
    recorded_cols = ("top_ecroue", "top_sortie_def", "top_evade")
    derived_cols = ("amenagement", "pending", "sortie_def_sas", "ap_sortie_sas")
    return count_by(exits.selectExpr("*", pending_expr), *recorded_cols, *derived_cols)
