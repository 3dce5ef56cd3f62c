"""Reconcile three incomplete sources into one national list of supervised early releases.

Rows from each source are mapped to evidence columns, unioned and aggregated once by file. The
sources are never joined, so files with very many rows do not cause task skew.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import with_adjustment_in_force
from sojourn.domain.movements import is_release, is_parole_release
from sojourn.domain.terms import FILE
from sojourn.functions.logic import is_true, all_not_null, recode, row_sum

# Per-source columns: whether the source reports a file, and its earliest reported date.
SOURCE_FLAGS = ("in_states", "in_movements", "in_register")
_DATE_COLUMNS = ("dt_state", "dt_movement", "dt_register")

_ACTIVE_REGIMES = ("DDSE", "PE_NHEB", "PE_HEB", "SL")


def _regime_bit() -> Column:
    """Encode ``amenagement`` as a bit flag, so that a set of regimes fits in a bitmask."""
    return recode(
        "amenagement", {regime: 1 << n for n, regime in enumerate(_ACTIVE_REGIMES)}
    )


def _evidence_from_states(custody_history: DataFrame, as_of_date: date) -> DataFrame:
    is_reported = F.col("top_lsc") == "1"
    start_date = F.coalesce("dt_debut_exec", F.to_date("dt_debut_situ_penit"))
    return (
        with_adjustment_in_force(custody_history, as_of_date)
        .filter(is_reported | all_not_null("amenagement"))
        .select(FILE, is_reported, F.when(is_reported, start_date), _regime_bit())
        .toDF(FILE, "in_states", "dt_state", "in_force")
    )


def _evidence_from_movements(movements: DataFrame) -> DataFrame:
    is_reported = F.col("top_lsc") == "1"
    movement_date = F.to_date("dt_mouvement_reel")
    date_cols = (
        F.when(condition, movement_date)
        for condition in (is_reported, is_release(), is_release() & is_parole_release())
    )
    return (
        movements.filter(is_reported | is_release())
        .select(FILE, is_reported, *date_cols)
        .toDF(FILE, "in_movements", "dt_movement", "released", "paroled")
    )


def _evidence_from_register(grants: DataFrame) -> DataFrame:
    start_date = F.coalesce("date_debut", "prononce_date")
    is_parole = F.col("amenagement") == "LC"
    evidence = grants.select(FILE, F.lit(True), start_date, _regime_bit(), is_parole)
    return evidence.toDF(
        FILE, "in_register", "dt_register", "granted", "granted_parole"
    )


def reconcile_early_releases(
    custody_history: DataFrame,
    movements: DataFrame,
    grants: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return one row per file reported by the custody states, movements or register grants.

    Returns:
        The file number; ``kind`` (``lscd`` if in the register, otherwise ``lsc``); a flag and
        earliest date per source; ``spread_days`` between those dates, if there are several; and,
        for registered files, ``regime_confirmed``: whether a granted regime is in force in some
        state on ``as_of_date``, or parole was granted and the latest release was on parole.
    """
    sources = (
        _evidence_from_states(custody_history, as_of_date),
        _evidence_from_movements(movements),
        _evidence_from_register(grants),
    )
    evidence = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    is_confirmed = is_true("""bit_or(granted) & bit_or(in_force) <> 0
           OR bool_or(granted_parole) AND max(paroled) = max(released)""")
    per_file = (
        evidence.filter(all_not_null(FILE))
        .groupBy(FILE)
        .agg(
            *(is_true(F.bool_or(name)).alias(name) for name in SOURCE_FLAGS),
            *(F.min(name).alias(name) for name in _DATE_COLUMNS),
            is_confirmed.alias("confirmed"),
        )
    )
    n_dates = row_sum(F.isnotnull(name).cast("int") for name in _DATE_COLUMNS)
    return per_file.filter(F.greatest(*SOURCE_FLAGS)).select(
        FILE,
        F.expr("IF(in_register, 'lscd', 'lsc') AS kind"),
        *SOURCE_FLAGS,
        *_DATE_COLUMNS,
        F.when(
            n_dates > 1, F.datediff(F.greatest(*_DATE_COLUMNS), F.least(*_DATE_COLUMNS))
        ).alias("spread_days"),
        F.expr("IF(in_register, confirmed, NULL) AS regime_confirmed"),
    )
