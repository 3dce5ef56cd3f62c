"""When a custody file became eligible for a sentence adjustment or an early release.

* An adjustment is open to sentences of up to five years, from two years before their end.
* Supervised early release (LSC) is open to the same sentences once two thirds are served.
* Its automatic form (LSC-D) applies to sentences of up to two years, three months before the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE
from sojourn.functions.dates import interpolate_date, add_months_strict
from sojourn.functions.logic import if_else_nullable, greatest_strict, is_true
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.history import spells, with_next_date

# Longest sentences that qualify, in days of a 360-day year.
MAX_DAYS_FOR_ADJUSTMENT = 5 * 360
MAX_DAYS_FOR_AUTOMATIC_RELEASE = 2 * 360

_ORDER_COLUMNS = ("dt_situ_penale", "id_situ_penale")
_SENTENCE_COLUMNS = (
    "qtm_ferme_tacc",
    "cd_cp_redr",
    "dt_ecrou_initial",
    "dt_libe_prev",
    "dt_fin_peine",
    "dt_leveecr",
    "leveecr_lc",
)
_EARLY_RELEASE_COLUMNS = ("dt_deuxtiersdepeine", "dt_trois_mois_avt", "eligible_lscd")


def _is_eligible(max_days: int, threshold_col: str) -> Column:
    """Check that the sentence is short enough and the threshold is reached by the state's end."""
    within_limit = F.col("qtm_ferme_tacc").between(1, max_days)
    return is_true(
        within_limit & (F.col(threshold_col) <= F.col("dt_next_situ_penale"))
    )


@key_by_key
def flag_eligibility(linked_states: DataFrame, files: Grouping) -> DataFrame:
    """Add the legal threshold dates, each state's end date and the two eligibility flags.

    A sentence served on parole ends on its planned end date; any other ends on the release date.
    Later state dates are capped at the sentence end.
    """
    sentence_end = if_else_nullable(
        "leveecr_lc", F.col("dt_libe_prev"), F.col("dt_leveecr")
    )
    with_thresholds = linked_states.withColumns(
        {
            "dt_deuxtiersdepeine": interpolate_date(
                "dt_ecrou_initial", "dt_libe_prev", 2, 3
            ),
            "dt_deux_ans_avt": add_months_strict("dt_libe_prev", -24),
            "dt_trois_mois_avt": add_months_strict("dt_libe_prev", -3),
            "dt_fin_peine": sentence_end,
            "dt_situ_penale": F.least("dt_situ_penale", sentence_end),
        }
    )
    state_intervals = with_next_date(
        with_thresholds,
        files,
        _ORDER_COLUMNS,
        "dt_situ_penale",
        name="dt_next_situ_penale",
        otherwise="dt_fin_peine",
    )
    return state_intervals.withColumns(
        {
            "eligible_ap": _is_eligible(MAX_DAYS_FOR_ADJUSTMENT, "dt_deux_ans_avt"),
            "eligible_lscd": _is_eligible(
                MAX_DAYS_FOR_AUTOMATIC_RELEASE, "dt_trois_mois_avt"
            ),
        }
    )


def eligibility_spells(flagged_states: DataFrame, files: Grouping) -> DataFrame:
    """Merge consecutive eligible states into numbered spells; ``first`` is the initial state."""
    runs = spells(
        flagged_states,
        files,
        _ORDER_COLUMNS,
        "eligible_ap",
        first=[*_ORDER_COLUMNS, *_SENTENCE_COLUMNS, *_EARLY_RELEASE_COLUMNS],
        last=["dt_next_situ_penale"],
    )
    return runs.selectExpr(
        FILE,
        "run_no AS spell_no",
        "run_count AS spell_count",
        "first.dt_situ_penale AS dt_dbt_elig",
        "last.dt_next_situ_penale AS dt_fin_elig",
        "first.id_situ_penale AS first_id",
        "n_rows AS n_states",
        "first",
    )


def _start_within_spell(threshold_col: str) -> Column:
    """Return the later of the threshold date and spell start, or null if the spell ends first."""
    is_reached = F.col(threshold_col) <= F.col("dt_fin_elig")
    return F.when(is_reached, greatest_strict(threshold_col, "dt_dbt_elig"))


def eligible_files(
    spells_df: DataFrame, observation_end: Column, first_year: int
) -> DataFrame:
    """Select the study population: files with exactly one eligibility spell.

    The spell must start in ``first_year`` or later and end before ``observation_end``.
    """
    automatic_release_start = _start_within_spell("first.dt_trois_mois_avt")
    return (
        spells_df.filter("spell_count = 1")
        .filter(F.year("dt_dbt_elig") >= first_year)
        .filter(F.col("dt_fin_elig") < observation_end)
        .select(
            FILE,
            "dt_dbt_elig",
            "dt_fin_elig",
            _start_within_spell("first.dt_deuxtiersdepeine").alias("dt_dbt_elig_lsc"),
            F.when(F.col("first.eligible_lscd"), automatic_release_start).alias(
                "dt_dbt_elig_lscd"
            ),
            *(f"first.{name}" for name in _SENTENCE_COLUMNS),
        )
    )
