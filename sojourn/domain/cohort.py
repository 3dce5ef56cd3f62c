"""Build the cohort used to compare people with and without a stay in a pre-release unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE, UNIT_WARD
from sojourn.functions.dates import elapsed_months
from sojourn.functions.logic import first_match
from sojourn.operators.grouping import Grouping
from sojourn.operators.picking import first_per_key, last_per_key
from sojourn.operators.scans import group_sum

# Inclusive upper bounds of the sentence length bands, in days; the final band is unbounded.
SENTENCE_BAND_LIMITS = (180, 360, 720)


def _is_unit_episode() -> Column:
    return F.col("cd_quartier_simple") == UNIT_WARD


def _sentence_band() -> Column:
    length = F.col("qtm_ferme_tacc")
    bands = (
        (length <= limit, band)
        for band, limit in enumerate(SENTENCE_BAND_LIMITS, start=1)
    )
    return first_match(*bands, default=len(SENTENCE_BAND_LIMITS) + 1)


def study_cohort(
    episodes: DataFrame, waits: DataFrame, first_exit_year: int
) -> DataFrame:
    """Return one row per file in ``waits`` whose eligibility ended in or after ``first_exit_year``.

    The cutoff limits the cohort to the period since units were introduced. ``wait_days`` is the
    time served before eligibility, ``first_ward`` is the first non-unit ward, and ``t_unit`` is
    the number of months from eligibility to the first unit entry.
    """
    in_unit = _is_unit_episode()
    episode_summary = episodes.groupBy(FILE).agg(
        F.min(F.when(in_unit, F.col("date_situ_ugc"))).alias("entered_unit"),
        F.min_by("cd_quartier_simple", F.when(~in_unit, F.col("episode_no"))).alias(
            "first_ward"
        ),
    )
    wait_features = waits.selectExpr(
        FILE,
        "spell_no",
        "dt_dbt_elig",
        "annee",
        "year(dt_fin_elig) AS exit_year",
        "qtm_ferme_tacc",
        "greatest(datediff(dt_dbt_elig, dt_ecrou_initial), 0) AS wait_days",
        "t_months",
        "ap",
    )
    recent_waits = wait_features.filter(F.col("exit_year") >= first_exit_year)
    return (
        first_per_key(recent_waits, [FILE], ["spell_no"])
        .join(episode_summary, FILE, "left")
        .select(
            FILE,
            "annee",
            "exit_year",
            "qtm_ferme_tacc",
            _sentence_band().alias("quantum_band"),
            "wait_days",
            F.coalesce("first_ward", F.lit("none")).alias("first_ward"),
            F.isnotnull("entered_unit").alias("in_unit"),
            elapsed_months("dt_dbt_elig", "entered_unit").alias("t_unit"),
            "t_months",
            "ap",
        )
    )


def _count_groups(cohort: DataFrame, *group_cols: str) -> DataFrame:
    """Count unit and non-unit files per group, and how many of each received an adjustment."""
    return cohort.groupBy(*group_cols).agg(
        F.expr("count_if(in_unit) AS n_unit"),
        F.expr("count_if(NOT in_unit) AS n_other"),
        F.expr("count_if(in_unit AND ap) AS adjusted_unit"),
        F.expr("count_if(NOT in_unit AND ap) AS adjusted_other"),
    )


def rates_by_year(cohort: DataFrame) -> DataFrame:
    """Compute yearly adjustment rates for unit and non-unit files, and the expected unit rate.

    ``rate_expected`` applies the non-unit rates to unit files, standardised by sentence length.
    It covers the ``n_compared`` unit files whose band also contains non-unit files.
    """
    band_counts = _count_groups(cohort, "exit_year", "quantum_band").withColumns(
        {
            "compared": F.expr("IF(n_other > 0, n_unit, 0)"),
            "expected": F.expr("n_unit * try_divide(adjusted_other, n_other)"),
        }
    )
    return band_counts.groupBy("exit_year").agg(
        F.expr("sum(n_unit) AS n_unit"),
        F.expr("sum(n_other) AS n_other"),
        F.expr("try_divide(sum(adjusted_unit), sum(n_unit)) AS rate_unit"),
        F.expr("try_divide(sum(adjusted_other), sum(n_other)) AS rate_other"),
        F.expr("sum(compared) AS n_compared"),
        F.expr("try_divide(sum(expected), sum(compared)) AS rate_expected"),
    )


def coverage_by_profile(cohort: DataFrame) -> DataFrame:
    """Compute each profile's share of unit and non-unit files.

    A profile is ``underserved`` if its non-unit adjustment rate is below the overall non-unit rate.
    """
    profile_counts = Grouping.bounded().scan(
        _count_groups(cohort, "quantum_band", "first_ward"),
        all_unit=group_sum("n_unit"),
        all_other=group_sum("n_other"),
        all_adjusted=group_sum("adjusted_other"),
    )
    return profile_counts.selectExpr(
        "quantum_band",
        "first_ward",
        "n_unit",
        "n_other",
        "try_divide(adjusted_other, n_other) AS usual_rate",
        "try_divide(n_unit, all_unit) AS share_unit",
        "try_divide(n_other, all_other) AS share_other",
        # Cross-multiply as decimals to keep the comparison exact and avoid 64-bit overflow.
        """CAST(adjusted_other AS DECIMAL(18, 0)) * all_other
           < CAST(all_adjusted AS DECIMAL(18, 0)) * nullif(n_other, 0) AS underserved""",
    )


def get_last_episodes(episodes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each file's last known ward episode before any adjustment."""
    return last_per_key(
        episodes.select(FILE, "episode_no", *columns), [FILE], ["episode_no"]
    )


def rates_by_court(episodes: DataFrame) -> DataFrame:
    """Compute each court's yearly adjustment rate and the pooled rate of all other courts."""
    counts = (
        get_last_episodes(episodes, "cd_tgi", "cd_quartier_simple", "dt_fin_elig", "ap")
        .groupBy("cd_tgi", F.year("dt_fin_elig").alias("exit_year"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(_is_unit_episode()).alias("n_from_unit"),
            F.count_if("ap").alias("n_adjusted"),
        )
    )
    with_totals = Grouping.bounded("exit_year").scan(
        counts, all_files=group_sum("n_files"), all_adjusted=group_sum("n_adjusted")
    )
    return with_totals.selectExpr(
        *counts.columns,
        "n_adjusted / n_files AS rate",
        "try_divide(all_adjusted - n_adjusted, all_files - n_files) AS rate_elsewhere",
    )
