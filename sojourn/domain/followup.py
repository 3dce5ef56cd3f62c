"""Follow-up: the outcome of each eligible file and the time to that outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE
from sojourn.functions.dates import elapsed_months
from sojourn.functions.logic import is_true
from sojourn.operators.asof import forward_asof_join_with_ties
from sojourn.operators.grouping import Grouping
from sojourn.operators.tabulate import union_with_label
from sojourn.stats.quantiles import compute_median_and_sums

FOLLOWUP_KEY = (FILE, "spell_no")

# The label for a file with no adjustment.
NO_ADJUSTMENT = "Non_AP"

# An adjustment that begins within this many days of entry was decided before custody.
ON_ENTRY_DAYS = 7


def link_next_adjustment(
    eligible: DataFrame, spells_df: DataFrame, files: Grouping
) -> DataFrame:
    """Join each file to its first adjustment spell begun since it became eligible, keeping ties."""
    return forward_asof_join_with_ties(
        eligible, spells_df, files, "dt_dbt_elig", "dt_dbt_ap"
    )


def resolve_outcomes(linked: DataFrame, observation_end: Column) -> DataFrame:
    """Build the follow-up table of linked files and their outcomes. ``linked`` is read twice.

    Only rows within the observation window of both histories are kept. A release on parole counts
    as an adjustment although the custody history does not show it. ``amenagement_mse`` flags the
    files that were adjusted on entry.
    """
    cutoff_date = F.least(observation_end, linked.agg(F.max("dt_dbt_ap")).scalar())
    is_paroled = is_true("amenagement IS NULL AND leveecr_lc")
    label = F.coalesce("amenagement", F.when(is_paroled, "LC"), F.lit(NO_ADJUSTMENT))
    adjusted_on_entry = F.col("dt_dbt_ap") <= F.date_add(
        "dt_ecrou_initial", ON_ENTRY_DAYS
    )
    outcomes = linked.filter(
        F.greatest("dt_fin_elig", "dt_dbt_ap") <= cutoff_date
    ).select(
        FILE,
        F.zeroifnull("spell_no").alias("spell_no"),
        "qtm_ferme_tacc",
        "cd_cp_redr",
        "dt_ecrou_initial",
        "dt_fin_peine",
        "dt_dbt_elig",
        "dt_fin_elig",
        "dt_dbt_elig_lsc",
        "dt_dbt_elig_lscd",
        label.alias("amenagement"),
        "top_lsc",
        F.when(is_paroled, F.col("dt_leveecr"))
        .otherwise(F.col("dt_dbt_ap"))
        .alias("dt_dbt_ap"),
        F.when(is_paroled, F.col("dt_fin_peine"))
        .otherwise(F.col("dt_fin_ap"))
        .alias("dt_fin_ap"),
    )
    return outcomes.withColumns(
        {
            "ap": F.col("amenagement") != NO_ADJUSTMENT,
            "amenagement_mse": F.isnotnull("dt_dbt_ap") & adjusted_on_entry,
        }
    )


def filter_waiting_files(followup: DataFrame) -> DataFrame:
    """Keep the follow-up rows that are known not to have been adjusted on entry."""
    return followup.filter("NOT amenagement_mse")


def with_waiting_times(followup: DataFrame) -> DataFrame:
    """Return the waiting files with ``t_months``, from eligibility to adjustment or censoring."""
    with_durations = filter_waiting_files(followup).withColumns(
        {
            "annee": F.year("dt_dbt_elig"),
            "duree_observation": elapsed_months("dt_dbt_elig", "dt_fin_elig"),
            "duree_ap": elapsed_months("dt_dbt_elig", "dt_dbt_ap"),
        }
    )
    return with_durations.withColumn(
        "t_months", F.expr("IF(ap, duree_ap, duree_observation)")
    )


def spell_rank_counts(**spells_by_kind: DataFrame) -> DataFrame:
    """Count spells by kind and rank within their file, and how many are the file's last."""
    ranks = {
        kind: df.select("spell_no", "spell_count")
        for kind, df in spells_by_kind.items()
    }
    return (
        union_with_label(ranks, "kind")
        .groupBy("kind", "spell_no")
        .agg(
            F.expr("count(*) AS n_spells"),
            F.expr("count_if(spell_no = spell_count) AS n_last"),
        )
    )


def adjustment_completion(
    spells_df: DataFrame, eligible: DataFrame, files: Grouping
) -> DataFrame:
    """Count spells that lasted until release, were resumed later or failed, by type and year."""
    outcomes = files.attach(spells_df, eligible.select(FILE, "dt_leveecr")).selectExpr(
        "coalesce(amenagement, 'suspended') AS amenagement",
        "year(dt_dbt_ap) AS annee",
        "datediff(dt_fin_ap, dt_dbt_ap) AS days",
        "int(dt_fin_ap >= dt_leveecr) AS n_completed",
        "int(dt_fin_ap < dt_leveecr AND spell_no < spell_count) AS n_resumed",
        "int(dt_fin_ap < dt_leveecr AND spell_no = spell_count) AS n_failed",
    )
    outcome_cols = ["n_completed", "n_resumed", "n_failed"]
    with_duration = outcomes.dropna(subset="days")
    summary = compute_median_and_sums(
        with_duration, ["amenagement", "annee"], "days", outcome_cols
    )
    return summary.withColumnsRenamed({"n": "n_spells", "median": "median_days"})


def early_release_uptake(followup: DataFrame) -> DataFrame:
    """Summarise outcomes of files not yet adjusted on qualifying for an early release ``scheme``.

    Returns one row per scheme (``lsc`` or ``lscd``) and year in which the threshold was reached.
    """
    file_dates = followup.groupBy(
        FILE, F.expr("dt_dbt_elig_lsc AS lsc"), F.expr("dt_dbt_elig_lscd AS lscd")
    ).agg(F.expr("min(IF(ap, dt_dbt_ap, NULL)) AS adjusted"))
    return (
        file_dates.unpivot("adjusted", ["lsc", "lscd"], "scheme", "reached")
        .filter("reached IS NOT NULL AND (adjusted IS NULL OR adjusted >= reached)")
        .groupBy("scheme", F.year("reached").alias("annee"))
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("count(adjusted) AS n_adjusted"),
            F.expr("count(adjusted) / count(*) AS rate"),
            F.expr("avg(datediff(adjusted, reached)) AS mean_days"),
        )
    )
