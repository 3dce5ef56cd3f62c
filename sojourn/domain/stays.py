"""Pre-release unit stays: entries, exits and sentence adjustment outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import with_adjustment_in_force
from sojourn.domain.movements import filter_dated_movements
from sojourn.domain.terms import CUSTODY_ORDER, FACILITY, FILE, UNIT
from sojourn.functions.dates import end_date_or_null
from sojourn.functions.logic import first_match, is_true
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import filter_by_keys
from sojourn.operators.picking import first_per_key, latest_first
from sojourn.operators.scans import group_max

STAY_KEY = (FILE, FACILITY, UNIT)

# Sentinel execution date published for stays with no adjustment.
NO_EXECUTION_DATE = date(1900, 1, 1)

# Maps each stay flag to a predicate that at least one of the stay's states must satisfy.
_STAY_FLAGS = {
    "lsc": "lsc",
    "entree_place_sl": "rang_sas = 1 AND sas_sl",
    "entree_ap_sl": "rang_sas = 1 AND amenagement = 'SL'",
    "ap_in": "rang_sas = 1 AND amenagement IS NOT NULL",
    "ap_while": """cd_amenagement_peine_2 IS NOT NULL
        AND min_dt <= dt_debut_exec AND dt_debut_exec < max_dt""",
    "ap_out": "max_dt <= dt_debut_exec",
}


def build_unit_stays(classified_presence: DataFrame) -> DataFrame:
    """Aggregate states into one stay per custody file, facility and unit, ignoring gaps.

    A stay starts the day before its first state, because states start the day after the move. An
    adjustment may be in force on entry (``ap_in``, propagated to all of the file's stays), start
    during the stay (``ap_while``) or start at or after its end (``ap_out``).
    """
    stays = classified_presence.groupBy(*STAY_KEY).agg(
        F.expr("date_sub(date(min(dt_debut_situ_penit)), 1) AS dt_deb_sas"),
        F.expr("date(max(dt_fin_situ_penit)) AS dt_fin_sas"),
        F.coalesce(F.max("dt_debut_exec"), F.lit(NO_EXECUTION_DATE)).alias("dt_mex_ap"),
        *(
            F.bool_or(is_true(predicate)).alias(flag)
            for flag, predicate in _STAY_FLAGS.items()
        ),
    )
    # Group size is bounded: a file has at most one stay per registered unit.
    flagged_stays = Grouping.bounded(FILE).scan(stays, ap_in=group_max("ap_in"))
    return flagged_stays.withColumn("ap_while", F.expr("ap_while AND NOT ap_in"))


def _first_states_after(
    custody_history: DataFrame,
    files: Grouping,
    stay_ends: DataFrame,
    extraction_date: date,
) -> DataFrame:
    """Return the file's first state dated after ``dt_fin_sas`` for each row of ``stay_ends``.

    Few custody files have a unit stay, so the states of all other files are filtered out on read.
    """
    states = with_adjustment_in_force(custody_history, extraction_date).select(
        FILE,
        *CUSTODY_ORDER,
        "top_ecroue",
        "top_sortie_def",
        "top_evade",
        "cd_amenagement_peine",
        "cd_amenagement_peine_2",
        "dt_debut_exec",
        "amenagement",
        "lsc",
    )
    later_states = filter_by_keys(states, stay_ends, files).filter(
        "date(dt_debut_situ_penit) > dt_fin_sas"
    )
    is_detention_exit = is_true(
        "top_sortie_def = '1' OR (amenagement IS NOT NULL AND top_evade = '0')"
    )
    return first_per_key(later_states, stay_ends.columns, CUSTODY_ORDER).withColumns(
        {
            "sortie_def_sas": is_detention_exit,
            "ap_sortie_sas": is_detention_exit & F.isnotnull("amenagement"),
        }
    )


def unit_exits(
    custody_history: DataFrame, files: Grouping, stays: DataFrame, extraction_date: date
) -> DataFrame:
    """Return each file's first custody state dated after its earliest unit exit.

    The exit counts as an exit from detention (``sortie_def_sas``) if the person was released, or
    is under an adjustment and has not escaped.
    """
    first_ends = (
        stays.groupBy(FILE)
        .agg(F.min(end_date_or_null("dt_fin_sas")).alias("dt_fin_sas"))
        .dropna()
    )
    return _first_states_after(custody_history, files, first_ends, extraction_date)


def stay_exits(
    custody_history: DataFrame, files: Grouping, stays: DataFrame, extraction_date: date
) -> DataFrame:
    """Return exits as in ``unit_exits``, but per completed stay instead of per file."""
    stay_ends = stays.select(
        *STAY_KEY, end_date_or_null("dt_fin_sas").alias("dt_fin_sas")
    ).dropna()
    return _first_states_after(custody_history, files, stay_ends, extraction_date)


def _is_during_stay(date_col: str) -> Column:
    return F.col(date_col).between(
        F.col("dt_deb_sas"), F.coalesce("dt_fin_sas", date_col)
    )


def _supervised_movements(
    movements: DataFrame, files: Grouping, stays: DataFrame
) -> DataFrame:
    releases = (
        filter_dated_movements(movements)
        .filter("top_lsc = '1'")
        .select(FILE, "id_mouvement", F.to_date("dt_mouvement_reel").alias("day"))
    )
    stay_intervals = stays.select(*STAY_KEY, "dt_deb_sas", "dt_fin_sas", "dt_mex_ap")
    # Deduplicate when there are hot keys, since identical rows would all get the same salt.
    joined = filter_by_keys(
        releases.distinct() if files.hot else releases, stay_intervals, files
    )
    return joined.filter(_is_during_stay("day") | F.expr("day = dt_mex_ap"))


def supervised_release_files(
    movements: DataFrame, files: Grouping, stays: DataFrame
) -> DataFrame:
    """Return files with a supervised-release movement during a stay or on its execution date.

    The custody history misses many supervised releases, so they are inferred from movements.
    """
    per_file = _supervised_movements(movements, files, stays).groupBy(FILE)
    return per_file.agg(
        F.count_distinct("id_mouvement").alias("n_movements"),
        F.min("day").alias("first_date"),
    )


def supervised_release_stays(
    movements: DataFrame, files: Grouping, stays: DataFrame
) -> DataFrame:
    """Return the distinct keys of stays with a matching supervised-release movement."""
    return _supervised_movements(movements, files, stays).select(*STAY_KEY).distinct()


def stay_outcomes(
    stays: DataFrame,
    exits: DataFrame,
    grants: DataFrame,
    supervised_releases: DataFrame,
    join_keys: Sequence[str] = (FILE,),
) -> DataFrame:
    """Derive each stay's exit type ``sortie_det`` and corrected end date ``dt_fin_red``.

    The order of precedence is automatic release, supervised release, then ordinary adjustment.
    A stay with one of these exits is treated as ending on the execution date. Published figures
    cover ``in_scope`` stays: those that began neither on a semi-liberty place nor already adjusted.

    Exits, grants and movements are joined on ``join_keys``: the file alone, or more of the stay
    key. Grants have no unit column, so they are joined on file and facility at most.
    """
    keys = list(join_keys)
    grant_keys = [name for name in join_keys if name != UNIT]
    exit_flags = exits.selectExpr(
        *keys, "sortie_def_sas", "ap_sortie_sas", "lsc AS lsc_at_exit"
    )
    grant_flags = (
        grants.select(*grant_keys).distinct().withColumn("granted", F.lit(True))
    )
    enriched_stays = (
        stays.join(exit_flags, keys, "left")
        .join(
            supervised_releases.select(*keys).withColumn("lsc_movement", F.lit(True)),
            keys,
            "left",
        )
        .join(grant_flags, grant_keys, "left")
    )
    is_automatic_release = is_true("sortie_def_sas AND granted")
    flags = {
        "sdef_sas": is_true("sortie_def_sas"),
        "ap_sortie_sas": is_true("ap_sortie_sas"),
        "top_lscpd_red": is_automatic_release,
        "top_lsc_red": ~is_automatic_release
        & is_true("lsc OR lsc_at_exit OR lsc_movement"),
    }
    exit_type = first_match(
        ("top_lscpd_red", "c_lscpd"),
        ("top_lsc_red", "b_lsc"),
        ("ap_sortie_sas", "a_ap"),
    )
    ends_on_execution = F.expr("sdef_sas AND sortie_det IS NOT NULL") & _is_during_stay(
        "dt_mex_ap"
    )
    corrected_end = F.when(ends_on_execution, F.col("dt_mex_ap")).otherwise(
        F.col("dt_fin_sas")
    )
    return (
        enriched_stays.withColumns(flags)
        .withColumn("sortie_det", exit_type)
        .select(
            *STAY_KEY,
            "dt_deb_sas",
            "dt_fin_sas",
            corrected_end.alias("dt_fin_red"),
            "dt_mex_ap",
            "ap_in",
            "ap_while",
            "ap_out",
            *flags,
            "sortie_det",
            F.expr("NOT (entree_place_sl OR ap_in) AS in_scope"),
        )
    )


def outcomes_per_stay(
    stays: DataFrame,
    exits: DataFrame,
    grants: DataFrame,
    supervised_releases: DataFrame,
) -> DataFrame:
    """Derive outcomes from stay-level exits, grants and movements.

    ``changed`` flags stays whose outcome is wrong when joined on the file alone. This mostly
    affects people who stayed in units at several facilities.
    """
    file_level_outcomes = stay_outcomes(
        stays,
        first_per_key(exits, [FILE], ["dt_fin_sas"]),
        grants,
        supervised_releases.select(FILE).distinct(),
    )
    outcome_sql = "struct(sdef_sas, sortie_det, dt_fin_red)"
    return (
        stay_outcomes(stays, exits, grants, supervised_releases, STAY_KEY)
        .join(
            exits.selectExpr(*STAY_KEY, "id_situ_penit AS exit_id"),
            list(STAY_KEY),
            "left",
        )
        .join(
            file_level_outcomes.selectExpr(*STAY_KEY, f"{outcome_sql} AS by_file"),
            list(STAY_KEY),
        )
        .selectExpr(
            *STAY_KEY,
            "dt_deb_sas",
            "dt_fin_sas",
            "exit_id",
            "sdef_sas",
            "ap_sortie_sas",
            "top_lscpd_red",
            "top_lsc_red",
            "sortie_det",
            "dt_fin_red",
            "in_scope",
            f"{outcome_sql} <> by_file AS changed",
        )
    )


def released_files_by_facility(
    outcomes: DataFrame, final_releases: DataFrame
) -> DataFrame:
    """Count released files per facility and year, using each file's latest stay as of release."""
    prior_stays = outcomes.join(final_releases, FILE).filter("dt_deb_sas <= dt_leveecr")
    latest_stays = first_per_key(
        prior_stays.select(*STAY_KEY, "dt_deb_sas", "dt_leveecr", "sortie_det"),
        [FILE],
        [latest_first("dt_deb_sas"), FACILITY, UNIT],
    )
    counts = latest_stays.groupBy(FACILITY, F.year("dt_leveecr").alias("annee")).agg(
        F.expr("count(*) AS n_leavers"),
        F.expr("count(sortie_det) AS n_adjusted"),
        F.expr("count_if(sortie_det = 'b_lsc') AS n_lsc"),
        F.expr("count_if(sortie_det = 'c_lscpd') AS n_lscpd"),
    )
    return counts.withColumn("share_adjusted", F.expr("n_adjusted / n_leavers"))
