"""Monthly states and state transitions after entry into a pre-release unit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import adjustment_by_codes
from sojourn.domain.population import housed_periods
from sojourn.domain.terms import CUSTODY_ORDER, FACILITY, FILE
from sojourn.functions.logic import first_match
from sojourn.operators.asof import asof_join
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import filter_by_keys
from sojourn.operators.picking import first_per_key
from sojourn.operators.scans import group_sum, lag
from sojourn.sources.scratch import checkpoint

FOLLOWUP_MONTHS = 24


def _pathway_state() -> Column:
    return first_match(
        ("top_sortie_def = '1'", "released"),
        ("top_evade = '1'", "escaped"),
        (F.expr("top_ecroue = 1") & adjustment_by_codes().isNotNull(), "adjusted"),
        ("in_unit", "unit"),
        default="ordinary",
    )


def build_monthly_states(
    flagged_history: DataFrame,
    files: Grouping,
    last_day: date,
    n_months: int = FOLLOWUP_MONTHS,
) -> DataFrame:
    """Return each entrant's ``state`` at first unit entry and ``at_month`` calendar months later.

    The state comes from the latest row started by that date, regardless of its facility or end
    date. The output facility is the entry facility. Dates after ``last_day`` are excluded.
    """
    entrant_keys = checkpoint(flagged_history.filter("in_unit").select(FILE).distinct())
    housing_cols = (
        FACILITY,
        "dt_fin_situ_penit",
        "top_ecroue",
        "top_heberge",
        "in_unit",
    )
    projected = flagged_history.select(
        FILE, *CUSTODY_ORDER, *housing_cols, _pathway_state().alias("state")
    )
    history = checkpoint(filter_by_keys(projected, entrant_keys, files))

    unit_periods = housed_periods(history, files, last_day, "in_unit").filter("in_unit")
    followup_dates = (
        first_per_key(unit_periods.select(FILE, FACILITY, "since"), [FILE], ["since"])
        .withColumn("at_month", F.explode(F.sequence(F.lit(0), F.lit(n_months))))
        .withColumn("on_date", F.add_months("since", F.col("at_month")))
        .filter(F.col("on_date") <= last_day)
    )
    start_date = F.to_date("dt_debut_situ_penit").alias("begun")
    states = history.select(FILE, *CUSTODY_ORDER, start_date, "state")
    # The join first deduplicates to one state per file and day, which removes the skew.
    joined = asof_join(
        followup_dates,
        states,
        files.summarised(),
        "on_date",
        "begun",
        tie_break=CUSTODY_ORDER,
    )
    return joined.select(FILE, FACILITY, "at_month", "on_date", "state")


def count_monthly_transitions(monthly_states: DataFrame) -> DataFrame:
    """Count files per state transition, facility and month since entry."""
    transitions = Grouping.bounded(FILE).scan(
        monthly_states, ["at_month"], from_state=lag("state")
    )
    counts = (
        transitions.filter("at_month > 0")
        .groupBy(FACILITY, "at_month", "from_state", F.col("state").alias("to_state"))
        .agg(F.count("*").alias("n_files"))
    )
    with_totals = Grouping.bounded(FACILITY, "at_month").scan(
        counts, observed=group_sum("n_files")
    )
    return with_totals.selectExpr(*counts.columns, "n_files / observed AS share")
