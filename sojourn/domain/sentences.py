"""Sentence history: each custody file's sentence states and their effective dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE, from_live_source
from sojourn.functions.dates import OPEN_END_YEAR, end_date_or_null, duration_days_360
from sojourn.functions.logic import is_true, all_not_null
from sojourn.functions.text import parse_unsigned_int, without_placeholder
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.history import with_state_dates
from sojourn.operators.scans import group_min
from sojourn.stats.quantiles import compute_median_and_sums

# Detailed penal categories of people who are awaiting trial.
REMAND_CATEGORIES = ("PR", "PRE", "PRV", "APP", "DAP", "DPO", "OPP", "POU")

_ORDER_COLUMNS = ("dt_debut_situ_penale", "id_situ_penale")
_INTERVAL_COLUMNS = ("dt_debut_situ_penale", "dt_fin_situ_penale", "id_situ_penale")


def filter_live_sentences(sentence_history: DataFrame) -> DataFrame:
    """Keep rows from the live source system with a non-null file number."""
    return sentence_history.filter(from_live_source()).filter(all_not_null(FILE))


def last_observed_day() -> Column:
    """Return an aggregate for the observation cutoff: the latest start of a live-source state."""
    return F.max(
        F.when(from_live_source() & all_not_null(FILE), F.col("dt_debut_situ_penale"))
    )


def _sentence_length() -> Column:
    """Return the sentence length in days; null unless years, months, weeks and days all parse."""
    parts = (
        parse_unsigned_int(f"qtm_ferme_tacc_{unit}", max_digits=4) for unit in "amsj"
    )
    return duration_days_360(*parts)


def _penal_category() -> Column:
    """Coalesce the computed category, the manual one and the one inferred from the detail code."""
    inferred = F.when(F.col("cd_cp_detail").isin(*REMAND_CATEGORIES), "PR").otherwise(
        "CO"
    )
    recorded = map(without_placeholder, ("cd_cp_globale", "cd_cp_glo_man"))
    return F.coalesce(*recorded, inferred)


@key_by_key
def sentence_states(
    sentence_history: DataFrame,
    files: Grouping,
    dt_max: Column,
    *,
    legacy_dates: bool = False,
) -> DataFrame:
    """Assign an effective date to each sentence state and keep the valid states.

    A state is valid if it took effect before the observation cutoff ``dt_max`` and no later than
    its planned release. Dates are assigned first, so invalid states still affect later ones.
    """
    intervals = filter_live_sentences(sentence_history).select(
        FILE,
        *_INTERVAL_COLUMNS,
        "dt_libe_prev",
        _sentence_length().alias("qtm_ferme_tacc"),
        _penal_category().alias("cd_cp_redr"),
    )
    rule = "next_end_or_first_start" if legacy_dates else "previous_end"
    dated_states = with_state_dates(
        files.distinct(intervals, _ORDER_COLUMNS),
        files,
        *_INTERVAL_COLUMNS,
        dt_situ_penale=rule,
    )
    return (
        dated_states.select(
            "id_situ_penale",
            FILE,
            "dt_situ_penale",
            "dt_libe_prev",
            "qtm_ferme_tacc",
            "cd_cp_redr",
        )
        .withColumn("dt_max", dt_max)
        .filter("dt_situ_penale <= dt_libe_prev AND dt_situ_penale < dt_max")
    )


@key_by_key
def link_sentence_states(
    states: DataFrame, files: Grouping, releases: DataFrame, starts: DataFrame
) -> DataFrame:
    """Join states to ``releases`` and ``starts``, which must both have one row per file.

    Files missing from either, or released after the observation cutoff, are dropped.
    """
    joined = files.attach(files.attach(states, releases), starts)
    return joined.filter("dt_leveecr <= dt_max").select(
        *(name for name in states.columns if name != "dt_max"),
        "dt_leveecr",
        "cd_motif_mouvement",
        "leveecr_lc",
        "dt_ecrou_initial",
    )


@key_by_key
def compare_dating_rules(sentence_history: DataFrame, files: Grouping) -> DataFrame:
    """Derive effective dates from the next row's end (legacy rules) and the previous row's end."""
    rules = {
        "next_end_or_first": "next_end_or_first_start",
        "next_end_or_own": "next_end_or_own_start",
        "prev_end": "previous_end",
    }
    intervals = files.distinct(
        filter_live_sentences(sentence_history).select(FILE, *_INTERVAL_COLUMNS),
        _ORDER_COLUMNS,
    )
    dated_states = with_state_dates(intervals, files, *_INTERVAL_COLUMNS, **rules)
    return dated_states.select("id_situ_penale", FILE, *rules)


def planned_release_audit(
    sentence_history: DataFrame, files: Grouping, releases: DataFrame
) -> DataFrame:
    """Compute data quality metrics for planned release dates by source, year and penal category.

    Dates are flagged as missing, open-ended or stale (before their state's start). The rest are
    compared with the file's final release, unless it precedes the state. A negative error means
    the release was earlier than planned.
    """
    group_key = F.struct(
        "tp_source",
        F.year("dt_debut_situ_penale").alias("annee"),
        _penal_category().alias("cd_cp_redr"),
    )
    planned_releases = sentence_history.filter(all_not_null(FILE)).select(
        FILE, *_ORDER_COLUMNS, "dt_libe_prev", group_key.alias("group")
    )
    states = files.attach(
        files.distinct(planned_releases, _ORDER_COLUMNS), releases, "left"
    )
    is_comparable = F.expr("least(dt_libe_prev, dt_leveecr) >= dt_debut_situ_penale")
    error_days = F.datediff("dt_leveecr", end_date_or_null("dt_libe_prev"))
    count_conditions = {
        "n_states": F.lit(True),
        "n_files": F.col("id_situ_penale") == F.col("first_id"),
        "n_missing": F.isnull("dt_libe_prev"),
        "n_open": F.year("dt_libe_prev") >= OPEN_END_YEAR,
        "n_stale": F.expr("dt_libe_prev < dt_debut_situ_penale"),
    }
    flagged_states = (
        files.and_by("group")
        .scan(states, first_id=group_min("id_situ_penale"))
        .withColumns(
            {
                name: is_true(condition).cast("int")
                for name, condition in count_conditions.items()
            }
        )
        .withColumn("error", F.when(is_comparable, error_days))
        .withColumn("total_error", F.col("error"))
    )
    return compute_median_and_sums(
        flagged_states, ["group"], "error", [*count_conditions, "total_error"]
    ).selectExpr(
        "group.*",
        *count_conditions,
        "n AS n_compared",
        "try_divide(total_error, n) AS mean_error_days",
        "median AS median_error_days",
    )
