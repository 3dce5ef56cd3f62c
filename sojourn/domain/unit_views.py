"""Aggregate views of the pre-release unit population by date and ward of origin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import GRANTED_MEASURES, with_adjustment_in_force
from sojourn.domain.terms import CUSTODY_ORDER, FILE, UNIT
from sojourn.functions.dates import end_date_or_null
from sojourn.functions.logic import first_match
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.joins import filter_by_keys
from sojourn.operators.picking import last_per_key
from sojourn.operators.scans import group_sum
from sojourn.operators.tabulate import count_distinct_by_month, pivot_months, spread
from sojourn.sources.scratch import checkpoint

# Captures the ward code at the start of a category, skipping the Q prefix of mixed facilities.
_CATEGORY_WARD_PATTERN = r"\AQ?(MA|CD|MC|CSL|CPA|EPM|SAS)"


def presence_by_month(presence: DataFrame) -> DataFrame:
    """Count distinct files per unit and year by state change, entry and exit, pivoted by month."""
    change_date = F.to_date("dt_debut_situ_penit")
    dates_by_basis = {
        "state": change_date,
        "state_no_sl": F.when(~F.col("sas_sl"), change_date),
        "entry": F.col("min_dt"),
        "exit": end_date_or_null("max_dt"),
    }
    counts = count_distinct_by_month(presence, [UNIT], FILE, "basis", dates_by_basis)
    return pivot_months(counts, ["basis", UNIT, "annee"], "n")


def count_unit_occupants(presence: DataFrame, as_of_date: date) -> DataFrame:
    """Count files per unit on ``as_of_date``, with semi-liberty place and adjustment subtotals."""
    is_active = F.lit(as_of_date).between(
        F.to_date("dt_debut_situ_penit"), F.to_date("dt_fin_situ_penit")
    )
    active_states = with_adjustment_in_force(
        presence.filter(is_active), as_of_date
    ).select(FILE, UNIT, "rang_sas", "sas_sl", "amenagement")
    return (
        last_per_key(active_states, [FILE, UNIT], ["rang_sas"])
        .groupBy(UNIT)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("sas_sl").alias("n_on_sl_place"),
            F.count("amenagement").alias("n_adjusted"),
        )
    )


@key_by_key
def _state_before_entry(
    custody_history: DataFrame, files: Grouping, entries: DataFrame
) -> DataFrame:
    """Return the file's state preceding each entry as ``before``, or null if there is none."""
    states = custody_history.select(
        FILE, F.struct(*CUSTODY_ORDER).alias("at"), "cd_categ_admin"
    )
    # Each entry matches its own state, so it is retained even when there is no earlier state.
    states_up_to_entry = filter_by_keys(states, entries, files).filter("at <= entry")
    previous_state = F.expr(
        "max(IF(at < entry, struct(at, cd_categ_admin), NULL)) AS before"
    )
    return states_up_to_entry.groupBy(FILE, UNIT).agg(previous_state)


def entry_origins(
    presence: DataFrame, custody_history: DataFrame, files: Grouping
) -> DataFrame:
    """Count entries into each unit by the ward type of the file's previous state."""
    entries = presence.groupBy(FILE, UNIT).agg(
        F.min(F.struct(*CUSTODY_ORDER)).alias("entry")
    )
    ward = F.regexp_extract("before.cd_categ_admin", _CATEGORY_WARD_PATTERN, 1)
    origin = first_match(
        ("before IS NULL", "none"), (ward != "", ward), default="other"
    )
    counts = (
        _state_before_entry(custody_history, files, checkpoint(entries))
        .groupBy(UNIT, origin.alias("origin"))
        .agg(F.count("*").alias("n_files"))
    )
    with_totals = Grouping.bounded(UNIT).scan(counts, n_entries=group_sum("n_files"))
    return with_totals.selectExpr(*counts.columns, "n_files / n_entries AS share")


def rule_agreement(presence: DataFrame) -> DataFrame:
    """Measure agreement between the cell and category presence rules per unit and month."""
    month = F.trunc("dt_debut_situ_penit", "month").alias("month_start")
    matches_both = F.expr("by_cell AND by_category")
    return presence.groupBy(UNIT, month).agg(
        F.count_if(matches_both).alias("n_both"),
        F.expr("count_if(NOT by_category) AS n_cell_only"),
        F.expr("count_if(NOT by_cell) AS n_category_only"),
        F.avg(matches_both.cast("int")).alias("agreement"),
        F.count_distinct(FILE).alias("n_files"),
        F.count_distinct(F.when(matches_both, F.col(FILE))).alias("n_files_confirmed"),
    )


def crosstab_granted_in_force(classified_states: DataFrame) -> DataFrame:
    """Cross-tabulate the granted measure of classified states against the one in force."""
    granted_measure = F.expr(
        "nullif(cd_amenagement_peine, 'NA') AS cd_amenagement_peine"
    )
    pivot_columns = {code: f"n_{code.lower()}" for code in GRANTED_MEASURES} | {
        None: "n_none"
    }
    return spread(
        classified_states, [granted_measure], "cd_amenagement_peine_2", pivot_columns
    )
