"""Difference-in-differences with staggered treatment adoption.

This is the estimator of Callaway and Sant'Anna (2021) with not-yet-treated controls. It never uses
an already treated site as a control, which is what biases a two-way fixed effects regression.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_sum
from sojourn.sources.scratch import checkpoint
from sojourn.stats.survival import Z_95


def _compute_changes_from_baseline(
    panel: DataFrame, baseline_periods: int
) -> DataFrame:
    """Compute the change from the pre-treatment baseline for each cohort's sites and controls."""
    in_baseline = F.col("event_time").between(-baseline_periods, -1)
    per_cohort = (
        panel.withColumn("cohorts", panel.agg(F.collect_set("first_treated")).scalar())
        .withColumn("cohort", F.explode("cohorts"))
        .selectExpr(
            "*", "first_treated <=> cohort AS treated", "period - cohort AS event_time"
        )
        .filter(
            "treated OR first_treated IS NULL OR first_treated > greatest(period, cohort)"
        )
    )
    with_baseline = Grouping.bounded("site", "cohort").scan(
        per_cohort,
        baseline_sum=group_sum(F.when(in_baseline, F.col("outcome"))),
        baseline_count=group_sum(F.when(in_baseline, 1)),
    )
    change_expr = "outcome - baseline_sum / baseline_count AS change"
    return (
        with_baseline.filter(~in_baseline)
        .filter("baseline_count IS NOT NULL")
        .selectExpr("site", "cohort", "event_time", "treated", change_expr)
    )


def _compute_site_effects(changes: DataFrame) -> DataFrame:
    """Compute each treated site's ``effect`` versus its controls and every site's ``influence``."""
    cohort_stats = (
        changes.groupBy("cohort", "event_time")
        .agg(
            F.expr("count_if(treated) AS n_treated"),
            F.expr("count_if(NOT treated) AS n_control"),
            F.expr("avg(IF(treated, change, NULL)) AS mean_treated"),
            F.expr("avg(IF(treated, NULL, change)) AS mean_control"),
        )
        .filter("n_treated > 0 AND n_control > 0")
    )
    return changes.join(cohort_stats, ["cohort", "event_time"]).selectExpr(
        "site",
        "event_time",
        "IF(treated, cohort, NULL) AS own_cohort",
        "IF(treated, change - mean_control, NULL) AS effect",
        """IF(treated, change - mean_treated, (mean_control - change) * n_treated / n_control)
           AS influence""",
    )


def estimate_event_study(panel: DataFrame, baseline_periods: int = 1) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT), overall and by event time.

    Sites first treated in the same period form a cohort. A cohort's change from baseline is
    compared with that of the not-yet-treated sites, and cohorts are weighted by site count.
    The number of periods and cohorts is bounded by the calendar, and that of sites by the register.

    Args:
        panel: One row per ``site`` and integer ``period``, with ``outcome`` and the site's
            ``first_treated`` period, null if it is never treated. Periods may be missing.
        baseline_periods: The number of pre-treatment periods averaged as the baseline. Baseline
            noise shifts all estimates equally, so use several periods for noisy outcomes.

    Returns:
        Rows whose ``estimate`` is ``overall`` (all periods under treatment), ``placebo`` (all
        periods before the baseline; near zero under parallel trends) or ``by_period``, with its
        ``event_time``. Each has ``n_cohorts``, ``n_treated`` sites, ``effect``, its ``std_err``
        clustered by site, ``ci_low`` and ``ci_high``. The standard error only captures
        within-cohort variance: it is underestimated if many cohorts have a single site, and null
        if all do.
    """
    changes = checkpoint(
        _compute_changes_from_baseline(checkpoint(panel), baseline_periods)
    )
    estimate_types = F.expr(
        "array('by_period', IF(event_time < 0, 'placebo', 'overall'))"
    )
    per_site = (
        _compute_site_effects(changes)
        .withColumn("estimate", F.explode(estimate_types))
        .withColumn(
            "event_time", F.expr("IF(estimate = 'by_period', event_time, NULL)")
        )
        .groupBy("estimate", "event_time", "site")
        .agg(
            F.max("own_cohort").alias("own_cohort"),
            F.count("effect").alias("n_periods"),
            F.sum("effect").alias("effects"),
            F.sum("influence").alias("influence"),
        )
    )
    avg_effects = per_site.groupBy("estimate", "event_time").agg(
        F.count_distinct("own_cohort").alias("n_cohorts"),
        F.count("own_cohort").alias("n_treated"),
        F.expr("sum(effects) / sum(n_periods) AS effect"),
        F.expr("sqrt(sum(influence * influence)) / sum(n_periods) AS std_err"),
    )
    margin = F.col("std_err") * Z_95
    ci_cols = {"ci_low": F.col("effect") - margin, "ci_high": F.col("effect") + margin}
    std_err_or_null = F.expr("IF(n_treated > n_cohorts, std_err, NULL)")
    return avg_effects.withColumn("std_err", std_err_or_null).withColumns(ci_cols)
