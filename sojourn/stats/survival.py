"""Kaplan-Meier curves and the summary tables derived from them.

Every estimator first aggregates the sample to counts per distinct time, before the shuffle. The
cardinality of durations between two dates is bounded by the calendar, so the subsequent running
sums cover few rows regardless of the sample size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName, as_column, all_not_null
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import row_number, lag, running_sum

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Tolerance for comparing survival with a level, since floating-point products are inexact.
LEVEL_TOLERANCE = 1e-9


def uniform_noise(row_key: Sequence[str], seed: int) -> Column:
    """Return a uniform pseudorandom value in [0, 1) determined by the row's key and the seed.

    Unlike ``rand``, it gives the same values after a repartition or a task retry.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_key), 24) / float(2**40)


def log_confidence_interval(
    estimate: ColumnOrName, relative_error: Column
) -> dict[str, Column]:
    """Return ``ci_low`` and ``ci_high``, a probability's 95% interval computed on the log scale.

    The upper limit is capped at 1, and both limits are null where the estimate is 0.
    """
    estimate = as_column(estimate)
    factor = F.exp(relative_error * Z_95)
    return {
        "ci_low": F.when(estimate > 0, estimate / factor),
        "ci_high": F.when(estimate > 0, F.least(estimate * factor, F.lit(1.0))),
    }


def product_limit(counts: DataFrame, strata: Grouping, time: str) -> DataFrame:
    """Compute survival curves from ``n_event`` and ``n_censor`` per stratum and time.

    Returns:
        ``counts`` with ``step``, ``n_risk``, ``survival`` and Greenwood's sum ``greenwood``.
    """
    n_removed = F.expr("n_event + n_censor")
    at_risk = strata.scan(counts, [time], n_risk=running_sum(n_removed, reverse=True))
    cumulative = strata.scan(
        at_risk,
        [time],
        step=row_number(),
        log_survival=running_sum(F.expr("log1p(-n_event / n_risk)")),
        greenwood=running_sum(F.expr("try_divide(n_event / n_risk, n_risk - n_event)")),
    )
    survival = F.expr("IF(n_event = n_risk, 0, exp(log_survival))")
    curve = cumulative.withColumns(
        {"step": F.col("step").cast("int"), "survival": survival}
    )
    return curve.drop("log_survival")


def kaplan_meier(
    sample: DataFrame, strata: Grouping, time: str, event: str
) -> DataFrame:
    """Estimate one survival curve per stratum, with Greenwood's 95% confidence interval.

    Args:
        sample: One row per observation. Rows with a null time or event are dropped.
        strata: The grouping that defines the curves. Use ``Grouping.bounded`` for calendar
            durations, and ``Grouping.measure`` for continuous times, where a curve has as many
            rows as its sample.
        time: The event or censoring time column. On ties, events precede censorings.
        event: A boolean column: true for an event, false for a censored observation.

    Returns:
        One row per stratum and distinct time, with ``step``, ``n_risk``, ``n_event``,
        ``n_censor``, ``survival``, ``ci_low`` and ``ci_high``.
    """
    counts = (
        sample.filter(all_not_null(time, event))
        .groupBy(*strata.keys, time)
        .agg(
            F.count_if(event).alias("n_event"),
            F.count_if(~F.col(event)).alias("n_censor"),
        )
    )
    ci_cols = log_confidence_interval("survival", F.sqrt("greenwood"))
    return (
        product_limit(counts, strata, time)
        .withColumns(ci_cols)
        .select(
            *strata.keys,
            "step",
            time,
            "n_risk",
            "n_event",
            "n_censor",
            "survival",
            *ci_cols
        )
    )


def with_restricted_mean(
    curve: DataFrame, strata: Grouping, time: str, name: str
) -> DataFrame:
    """Add column ``name``: the area under the survival curve from time 0 to each step."""
    elapsed = F.greatest(time, F.lit(0.0))
    steps = strata.scan(curve, [time], _from=lag(elapsed), _height=lag("survival"))
    area = (elapsed - F.zeroifnull("_from")) * F.coalesce("_height", F.lit(1.0))
    return strata.scan(steps, [time], **{name: running_sum(area)}).drop(
        "_from", "_height"
    )


def risk_table(
    curve: DataFrame, strata: Sequence[str], time: str, grid: Sequence[int]
) -> DataFrame:
    """Compute the number at risk, cumulative events and censorings, and survival at fixed times.

    ``curve`` must contain every step of each curve.

    Returns:
        One row per stratum and ``grid`` time, with the time in column ``at``.
    """
    has_occurred = F.col(time) <= F.col("at")
    return (
        curve.withColumn("at", F.explode(F.lit(list(grid))))
        .groupBy(*strata, "at")
        .agg(
            F.zeroifnull(
                F.max(F.when(F.col(time) >= F.col("at"), F.col("n_risk")))
            ).alias("n_risk"),
            F.zeroifnull(F.sum(F.when(has_occurred, F.col("n_event")))).alias(
                "cum_events"
            ),
            F.zeroifnull(F.sum(F.when(has_occurred, F.col("n_censor")))).alias(
                "cum_censored"
            ),
            F.min(F.when(has_occurred, F.col("survival")).otherwise(1.0)).alias(
                "survival"
            ),
        )
    )


def time_to_level(
    curve: DataFrame, strata: Sequence[str], time: str, level: float
) -> DataFrame:
    """Return the first time each curve is at or below ``level``, or null if it never is.

    ``curve`` must contain every step of each curve.
    """
    reached_level = F.col("survival") <= level + LEVEL_TOLERANCE
    return curve.groupBy(*strata).agg(
        F.max("n_risk").alias("n_obs"),
        F.sum("n_event").alias("n_events"),
        F.min(F.when(reached_level, F.col(time))).alias(time),
    )


def log_rank_test(
    sample: DataFrame, in_group: Column, time: str, event: str
) -> DataFrame:
    """Test whether the hazard of the observations ``in_group`` differs from that of the rest.

    Returns:
        One row: ``n_group``, ``n_other``, the group's ``observed`` and ``expected`` events,
        ``var_observed``, and ``chi_square`` with one degree of freedom (null if the variance is 0).
    """
    counts = (
        sample.filter(all_not_null(time, event))
        .groupBy(time)
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(in_group).alias("group_leaving"),
            F.count_if(event).alias("events"),
            F.count_if(in_group & F.col(event)).alias("group_events"),
        )
    )
    risk_sets = Grouping.bounded().scan(
        counts,
        [time],
        at_risk=running_sum("leaving", reverse=True),
        group_at_risk=running_sum("group_leaving", reverse=True),
    )
    return (
        risk_sets.withColumn("share", F.expr("group_at_risk / at_risk"))
        .withColumn("tie_factor", F.expr("try_divide(at_risk - events, at_risk - 1)"))
        .selectExpr(
            "zeroifnull(sum(group_leaving)) AS n_group",
            "zeroifnull(sum(leaving - group_leaving)) AS n_other",
            "zeroifnull(sum(group_events)) AS observed",
            "zeroifnull(sum(events * share)) AS expected",
            "zeroifnull(sum(events * share * (1 - share) * tie_factor)) AS var_observed",
        )
        .withColumn(
            "chi_square",
            F.expr("try_divide(pow(observed - expected, 2), var_observed)"),
        )
    )
