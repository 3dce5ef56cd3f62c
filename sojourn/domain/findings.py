"""The three evaluation questions, answered for each facility with a unit and nationally.

1. Do people in units get more adjustments?
2. Do units admit the kinds of people who rarely get one elsewhere?
3. Is leave granted more often in units?

Each answer is a ratio, so each question is first aggregated to a numerator ``hits`` and a
denominator ``n`` (files or days), per facility and ``in_unit``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.cohort import coverage_by_profile
from sojourn.domain.leave import DAYS_PER_YEAR
from sojourn.domain.terms import FACILITY, FILE, UNIT_WARD

ADJUSTMENTS, NEW_PUBLICS, LEAVE = QUESTIONS = (1, 2, 3)

_PROFILE_COLUMNS = ["quantum_band", "first_ward"]


def aggregate_cohort_counts(cohort: DataFrame, episodes: DataFrame) -> DataFrame:
    """Aggregate the counts for the first two questions.

    A unit file is attributed to the facility of its first unit episode.
    """
    first_units = (
        episodes.filter(F.col("cd_quartier_simple") == UNIT_WARD)
        .groupBy(FILE)
        .agg(F.min_by(FACILITY, "episode_no").alias(FACILITY))
    )
    counts = (
        cohort.join(first_units, FILE, "left")
        .groupBy(FACILITY, "in_unit", *_PROFILE_COLUMNS)
        .agg(F.count("*").alias("n"), F.count_if("ap").alias("n_adjusted"))
    )
    hits_expr = (
        f"stack(2, {ADJUSTMENTS}, n_adjusted, {NEW_PUBLICS}, IF(underserved, n, 0))"
    )
    with_coverage = counts.join(coverage_by_profile(cohort), _PROFILE_COLUMNS)
    return with_coverage.selectExpr(
        FACILITY, "in_unit", "n", f"{hits_expr} AS (question, hits)"
    )


def aggregate_leave_counts(
    person_days: DataFrame, counts: DataFrame, first_year: int
) -> DataFrame:
    """Combine ``days_housed`` and ``count_events`` since ``first_year`` for the third question."""
    key_exprs = (FACILITY, "in_unit", "annee", f"{LEAVE} AS question")
    grants = counts.filter("kind = 'granted'").selectExpr(
        *key_exprs, "0 AS n", "n AS hits"
    )
    combined = person_days.selectExpr(*key_exprs, "days AS n", "0 AS hits").unionByName(
        grants
    )
    return combined.filter(F.col("annee") >= first_year).drop("annee")


def _sum_counts(counts: DataFrame, suffix: str, *group_cols: str) -> DataFrame:
    sums = (F.sum(name).alias(f"{name}_{suffix}") for name in ("n", "hits"))
    return counts.groupBy(*group_cols, "question").agg(*sums)


def answers(
    counts: DataFrame, openings: DataFrame, leave_is_recorded: Column
) -> DataFrame:
    """Compare each facility's in-unit value with the national value outside units.

    Rows with a null facility cover all units. A value is null if its denominator is zero or
    missing, and ``higher`` compares the exact fractions.
    """
    national_row = openings.sparkSession.range(0, 1, numPartitions=1).drop("id")
    site_questions = (
        openings.select(FACILITY, "dt_opening", "neuve")
        .unionByName(national_row, allowMissingColumns=True)
        .withColumns(
            {"site": F.array(FACILITY), "question": F.explode(F.lit(list(QUESTIONS)))}
        )
    )
    # Wrapping the join key in an array makes it null-safe, so the national row also matches.
    sites = F.explode(F.expr(f"array_distinct(array(array({FACILITY}), array(NULL)))"))
    unit_totals = _sum_counts(
        counts.filter("in_unit").withColumn("site", sites), "unit", "site"
    )
    other_totals = _sum_counts(counts.filter("NOT in_unit"), "other")

    scale = F.when(F.col("question") != LEAVE, 1.0).when(
        leave_is_recorded, DAYS_PER_YEAR
    )
    is_higher = """CAST(hits_unit AS DECIMAL(18, 0)) * n_other
        > CAST(hits_other AS DECIMAL(18, 0)) * n_unit"""
    return (
        site_questions.join(unit_totals, ["site", "question"], "left")
        .join(other_totals, "question", "left")
        .withColumn("scale", scale)
        .selectExpr(
            FACILITY,
            "question",
            "dt_opening",
            "neuve",
            "zeroifnull(n_unit) AS n_unit",
            "try_divide(hits_unit, n_unit) * scale AS value_unit",
            "try_divide(hits_other, n_other) * scale AS value_other",
            f"IF(value_unit + value_other IS NULL, NULL, {is_higher}) AS higher",
        )
    )
