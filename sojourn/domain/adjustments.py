"""Derive sentence adjustments from the custody history.

Three codes describe an adjustment and often conflict: the non-housing reason, the active measure
and the granted measure. Two rules reconcile them. ``adjustment_by_codes`` relies on the codes
alone and is used for the follow-up; ``with_adjustment_in_force`` also checks the dates of the
granted measure and is used for the unit report.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CUSTODY_ORDER, FILE
from sojourn.functions.logic import ColumnOrName, first_match, is_true, all_not_null
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.history import (
    DatingRule,
    spells,
    with_next_date,
    with_state_dates,
)
from sojourn.operators.joins import filter_by_keys
from sojourn.operators.scans import lead, row_number
from sojourn.settings import Settings

# Non-housing reason codes: types of electronic monitoring, and outside placement.
ELECTRONIC_MONITORING_REASONS = ("PSE", "PSEM", "SEFIP", "DDSE")
NON_HOUSED_REASONS = ("PE", *ELECTRONIC_MONITORING_REASONS)

# Granted measures that count as sentence adjustments.
GRANTED_MEASURES = ("SL", "PE", "PSE", "SEFIP", "PSEM", "DDSE", "DDSEAM")


def is_serving_outside() -> Column:
    """Return whether the person is in custody but not housed in a facility."""
    return is_true(F.col("cd_motif_hebergement").isin(*NON_HOUSED_REASONS))


def filter_in_custody(custody_history: DataFrame) -> DataFrame:
    """Filter to in-custody states with a non-null file id."""
    return custody_history.filter("top_ecroue = 1").filter(all_not_null(FILE))


def adjustment_by_codes() -> Column:
    """Derive the adjustment type from a state's codes.

    Semi-liberty also requires a semi-liberty status or place category.
    """
    return first_match(
        (F.col("cd_motif_hebergement").isin(*ELECTRONIC_MONITORING_REASONS), "DDSE"),
        ("cd_motif_hebergement = 'PE'", "PE_nheb"),
        ("cd_amenagement_peine = 'PE'", "PE_heb"),
        (
            """'SL' IN (cd_amenagement_peine, cd_type_amenagement)
               AND (cd_statut_semi_liberte = 'O' OR contains(cd_categ_admin, 'SL'))""",
            "SL",
        ),
    )


def classify_by_codes(custody_history: DataFrame) -> DataFrame:
    """Return one row per in-custody state with its detention flag and adjustment type."""
    return (
        filter_in_custody(custody_history)
        .select(
            "id_situ_penit",
            FILE,
            (~is_serving_outside()).alias("top_detention"),
            adjustment_by_codes().alias("amenagement"),
        )
        .distinct()
    )


def with_adjustment_in_force(states: DataFrame, as_of: date) -> DataFrame:
    """Classify custody states, counting a granted measure only if it is active on ``as_of``.

    Adds ``cd_amenagement_peine_2`` (the granted measure if it has started and is not suspended;
    a 1990 suspension date is a sentinel for no suspension), ``top_detention``, ``amenagement``,
    and ``lsc``, which flags the adjustment as a supervised early release.
    """
    never_suspended = F.expr("dt_suspsl IS NULL OR year(dt_suspsl) = 1990")
    not_suspended = never_suspended | (F.col("dt_suspsl") > as_of)
    measure = F.col("cd_amenagement_peine")
    is_active = (
        measure.isin(*GRANTED_MEASURES)
        & (F.col("dt_debut_exec") <= as_of)
        & not_suspended
    )
    adjustment = first_match(
        ("cd_motif_hebergement = 'PE'", "PE_NHEB"),
        ("NOT top_detention", "DDSE"),
        ("cd_amenagement_peine_2 = 'PE'", "PE_HEB"),
        ("cd_amenagement_peine_2 = 'SL'", "SL"),
    )
    return (
        states.withColumns(
            {
                "cd_amenagement_peine_2": F.when(is_active, measure),
                "top_detention": ~is_serving_outside(),
            }
        )
        .withColumn("amenagement", adjustment)
        .withColumn("lsc", is_true("top_lsc = '1' AND amenagement IS NOT NULL"))
    )


def build_dated_states(
    custody_history: DataFrame,
    files: Grouping,
    selected_files: DataFrame,
    *extra_cols: ColumnOrName,
    rule: DatingRule = "previous_end",
) -> DataFrame:
    """Return deduplicated in-custody states with ``extra_cols`` and a ``recorded`` start date.

    Keeps only the files in ``selected_files``, which must have one row per file and whose columns
    are added to the result. Other files are filtered out at read time, before any shuffle.
    """
    start, row_id = CUSTODY_ORDER
    interval_cols = (start, "dt_fin_situ_penit", row_id)
    states = filter_by_keys(
        filter_in_custody(custody_history).select(FILE, *interval_cols, *extra_cols),
        selected_files,
        files,
    )
    return with_state_dates(
        files.distinct(states, CUSTODY_ORDER), files, *interval_cols, recorded=rule
    )


def _distinct_dated_states(
    custody_history: DataFrame, files: Grouping, eligible: DataFrame
) -> DataFrame:
    """Return dated states for eligible files, deduplicating identical states on the same day."""
    extra_cols = ["top_lsc", "dt_debut_exec", "dt_suspsl", "id_ugc_ref"]
    adjustment = adjustment_by_codes().alias("amenagement")
    releases = eligible.select(FILE, "dt_leveecr")
    dated = build_dated_states(
        custody_history, files, releases, adjustment, *extra_cols
    )
    grouped = dated.groupBy(FILE, "recorded", "amenagement", *extra_cols, "dt_leveecr")
    return grouped.agg(F.min("id_situ_penit").alias("id_situ_penit"))


def _is_before_next_state(date_col: str) -> Column:
    """Return whether the state has an adjustment with ``date_col`` on or before any next state."""
    on_or_before_next = F.col(date_col) <= F.coalesce("next_date", date_col)
    return F.isnotnull("amenagement") & on_or_before_next


@key_by_key
def custody_states(
    custody_history: DataFrame, files: Grouping, eligible: DataFrame, settings: Settings
) -> DataFrame:
    """Convert the custody intervals of eligible files to dated states.

    A state's date is shifted to its adjustment's execution date, and then to the suspension date,
    when that date falls within the state. ``indic_amenagement`` flags the states that belong to
    adjustment spells; see ``Settings`` for the two options that control it.
    """
    order_by = ["recorded", "id_situ_penit"]
    states = files.scan(
        _distinct_dated_states(custody_history, files, eligible),
        order_by,
        state_no=row_number(),
        next_date=lead("recorded"),
    )

    adjustment = F.col("amenagement")
    starts_in_state = is_true(
        _is_before_next_state("dt_debut_exec") & F.expr("dt_debut_exec > recorded")
    )
    with_execution = states.withColumns(
        {
            "executed": F.when(starts_in_state, F.col("dt_debut_exec")).otherwise(
                F.col("recorded")
            ),
            "amenagement": F.when(
                ~starts_in_state | settings.keep_adjustment_after_start, adjustment
            ),
        }
    )

    is_valid_suspension = F.expr("dt_suspsl >= executed AND year(dt_suspsl) > 1900")
    is_suspended = is_true(_is_before_next_state("dt_suspsl") & is_valid_suspension)
    ends_spell = is_suspended & settings.suspension_ends_spell
    with_suspension = files.scan(
        with_execution, order_by, next_date=lead("executed")
    ).withColumns(
        {
            "dt_situ_penit": F.when(is_suspended, F.col("dt_suspsl")).otherwise(
                F.col("executed")
            ),
            "amenagement": F.when(~is_suspended, adjustment),
            "indic_amenagement": F.isnotnull(adjustment) & ~ends_spell,
        }
    )

    return with_next_date(
        with_suspension,
        files,
        order_by,
        "dt_situ_penit",
        name="dt_next_situ_penit",
        otherwise="dt_leveecr",
    ).selectExpr(
        FILE,
        "CAST(state_no AS INT) AS state_no",
        "id_situ_penit",
        "dt_situ_penit",
        "dt_next_situ_penit",
        "amenagement",
        "indic_amenagement",
        "top_lsc",
        "id_ugc_ref",
    )


@key_by_key
def adjustment_spells(states: DataFrame, files: Grouping, first_year: int) -> DataFrame:
    """Merge consecutive adjusted states into spells, using the first state's adjustment type.

    Spells that started before ``first_year`` are filtered out but still count in the numbering.
    """
    runs = spells(
        states,
        files,
        ["state_no"],
        "indic_amenagement",
        first=["dt_situ_penit", "amenagement", "top_lsc"],
        last=["dt_next_situ_penit"],
    )
    return runs.selectExpr(
        FILE,
        "run_no AS spell_no",
        "run_count AS spell_count",
        "first.dt_situ_penit AS dt_dbt_ap",
        "last.dt_next_situ_penit AS dt_fin_ap",
        "first.amenagement",
        "first.top_lsc",
    ).filter(F.year("dt_dbt_ap") >= first_year)
