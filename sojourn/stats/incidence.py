"""Cumulative incidence of competing events (Aalen and Johansen, 1978)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import all_not_null
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_max, lag, running_sum
from sojourn.stats.survival import (
    LEVEL_TOLERANCE,
    log_confidence_interval,
    product_limit,
)

# Standard errors below this are floating-point noise and are treated as zero.
_STD_ERROR_TOLERANCE = 1e-7


def cumulative_incidence(sample_df: DataFrame, time: str, cause: str) -> DataFrame:
    """Estimate the cumulative incidence function of each cause.

    Args:
        sample_df: One row per observation, with calendar durations and few distinct causes.
        time: The event or censoring time column; rows where it is null are excluded.
        cause: The event type column; null for censored observations.

    Returns:
        One row per cause and distinct time of the pooled sample: ``step``, ``n_risk``, the
        cause's ``n_event`` and ``incidence``, and the all-cause ``n_any_event``,
        ``n_censor``, ``survival`` and ``survival_before`` (survival at the previous step).
    """
    counts_df = sample_df.filter(all_not_null(time)).groupBy(time, cause).count()
    is_event = F.isnotnull(cause)
    pooled_df = counts_df.groupBy(time).agg(
        F.sum(F.when(is_event, F.col("count")).otherwise(0)).alias("n_event"),
        F.sum(F.when(is_event, 0).otherwise(F.col("count"))).alias("n_censor"),
        F.map_from_entries(
            F.collect_list(F.when(is_event, F.struct(cause, "count")))
        ).alias("events_by_cause"),
    )
    with_causes_df = pooled_df.withColumn(
        "causes", counts_df.agg(F.collect_set(cause)).scalar()
    )
    by_cause = Grouping.bounded(cause)
    survival_df = product_limit(
        with_causes_df.withColumn(cause, F.explode("causes")), by_cause, time
    )
    steps_df = by_cause.scan(survival_df, [time], before=lag("survival")).select(
        cause,
        "step",
        time,
        "n_risk",
        F.zeroifnull(F.try_element_at("events_by_cause", cause)).alias("n_event"),
        F.col("n_event").alias("n_any_event"),
        "n_censor",
        F.coalesce("before", F.lit(1.0)).alias("survival_before"),
        "survival",
    )
    increment = F.expr("survival_before * n_event / n_risk")
    return by_cause.scan(steps_df, [time], incidence=running_sum(increment))


def incidence_band(
    curve_df: DataFrame, time: str, cause: str, grid: Sequence[int]
) -> DataFrame:
    """Evaluate complete incidence curves at fixed times, with standard errors and 95% intervals.

    Standard errors use the infinitesimal jackknife. An observation's contributions at different
    steps are orthogonal, so the sum of squares over observations equals a sum over steps and
    needs no second pass over the sample.

    Returns:
        One row per cause and ``grid`` time (``at``): ``n_risk``, ``incidence``,
        ``std_err``, ``ci_low`` and ``ci_high``.
    """
    within_horizon = F.col(time) <= F.col("at")
    still_at_risk = F.col(time) >= F.col("at")
    steps_df = Grouping.bounded(cause, "at").scan(
        curve_df.withColumn("at", F.explode(F.lit(list(grid)))),
        final=group_max(F.when(within_horizon, F.col("incidence")).otherwise(0.0)),
    )
    cause_var = F.expr(
        "pow(survival_before / n_risk, 2) * n_event * (1 - n_event / n_risk)"
    )
    survival_var = F.expr(
        "pow(final - incidence, 2) * try_divide(n_any_event / n_risk, n_risk - n_any_event)"
    )
    covariance = F.expr(
        "(final - incidence) * survival_before * n_event / pow(n_risk, 2)"
    )
    std_err = F.sqrt(
        F.abs(
            F.sum(
                F.when(
                    within_horizon,
                    cause_var + F.zeroifnull(survival_var) - 2 * covariance,
                )
            )
        )
    )
    return (
        steps_df.groupBy(cause, "at")
        .agg(
            F.zeroifnull(F.max(F.when(still_at_risk, F.col("n_risk")))).alias("n_risk"),
            F.max("final").alias("incidence"),
            F.when(std_err >= _STD_ERROR_TOLERANCE, std_err)
            .otherwise(0.0)
            .alias("std_err"),
        )
        .withColumns(
            log_confidence_interval("incidence", F.try_divide("std_err", "incidence"))
        )
    )


def incidence_risk_table(
    curve_df: DataFrame,
    time: str,
    cause: str,
    grid: Sequence[int],
    levels: Mapping[str, float],
) -> DataFrame:
    """Build a risk table from complete incidence curves and find when they reach given levels.

    Returns:
        One row per cause and ``grid`` time (``at``): ``n_risk``, the cumulative counts
        ``cum_events``, ``cum_competing`` and ``cum_censored``, and one column per entry in
        ``levels`` with the first time the full curve reaches that level, or null if it never does.
    """
    count_exprs = {
        "cum_events": "n_event",
        "cum_competing": "n_any_event - n_event",
        "cum_censored": "n_censor",
    }
    reaches_level = {
        name: F.col("incidence") >= levels[name] - LEVEL_TOLERANCE for name in levels
    }
    return (
        curve_df.withColumn("at", F.explode(F.lit(list(grid))))
        .groupBy(cause, "at")
        .agg(
            F.expr(f"max(IF({time} >= at, n_risk, 0)) AS n_risk"),
            *(
                F.expr(f"sum(IF({time} <= at, {n}, 0)) AS {name}")
                for name, n in count_exprs.items()
            ),
            *(
                F.min(F.when(cond, F.col(time))).alias(name)
                for name, cond in reaches_level.items()
            ),
        )
    )
