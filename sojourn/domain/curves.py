"""The study's time-to-adjustment curves: by year of eligibility, by ward and by type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.followup import NO_ADJUSTMENT
from sojourn.domain.terms import FILE, UNIT_WARD
from sojourn.functions.dates import elapsed_months
from sojourn.operators.grouping import Grouping
from sojourn.sources.scratch import checkpoint
from sojourn.stats import incidence, survival

# Curves are published up to these months; later observations still count as at risk.
FOLLOWUP_HORIZON = 24
WARD_HORIZON = 12

RISK_TABLE_STEP = 3

# The survival probability (share still without an adjustment) at which curves are compared.
COMPARISON_LEVEL = 0.6

TIME = "t_months"
JITTERED = "t_jittered"
EVENT = "ap"


def compute_ward_waiting_times(episodes: DataFrame) -> DataFrame:
    """Compute the months from entry to the adjustment or the next ward, for each ward episode."""
    end_date = F.expr("IF(ap, dt_dbt_ap, date_next_situ_ugc)")
    in_unit = F.col("cd_quartier_simple") == UNIT_WARD
    return episodes.select(
        FILE,
        "episode_no",
        F.when(in_unit, "SAS").otherwise("hors SAS").alias("unit"),
        F.col("cd_quartier_simple").alias("ward"),
        EVENT,
        elapsed_months("date_situ_ugc", end_date).alias(TIME),
    )


def _fit_survival_curves(sample: DataFrame, *strata: str) -> DataFrame:
    return survival.kaplan_meier(sample, Grouping.bounded(*strata), TIME, EVENT)


def survival_by_year(wait_times: DataFrame) -> DataFrame:
    """Estimate the share still without an adjustment, by year of first eligibility."""
    return _fit_survival_curves(wait_times, "annee").filter(
        F.col(TIME) <= FOLLOWUP_HORIZON
    )


def survival_unit_vs_other(ward_wait_times: DataFrame) -> DataFrame:
    """Estimate the share still without an adjustment after entering a unit versus other wards."""
    curves = _fit_survival_curves(
        ward_wait_times.withColumnRenamed("unit", "stratum"), "stratum"
    )
    return curves.filter(F.col(TIME) <= WARD_HORIZON)


def survival_by_ward(ward_wait_times: DataFrame) -> DataFrame:
    """Fit a survival curve per ward type, with the restricted mean wait up to each step."""
    curves = _fit_survival_curves(
        ward_wait_times.withColumnRenamed("ward", "stratum"), "stratum"
    )
    truncated = curves.filter(F.col(TIME) <= WARD_HORIZON)
    return survival.with_restricted_mean(
        truncated, Grouping.bounded("stratum"), TIME, "mean_wait"
    )


def unit_log_rank(ward_wait_times: DataFrame) -> DataFrame:
    """Run the log-rank test of units against other wards, over the whole follow-up."""
    result = survival.log_rank_test(
        ward_wait_times, F.col("ward") == UNIT_WARD, TIME, EVENT
    )
    return result.withColumnRenamed("n_group", "n_unit")


def all_curves(ward_wait_times: DataFrame, wait_times: DataFrame) -> DataFrame:
    """Fit every curve of the ``year``, ``unit`` and ``ward`` analyses, without a horizon."""
    by_year = wait_times.selectExpr(
        TIME, EVENT, "'year' AS analysis", "string(annee) AS stratum"
    )
    by_location = ward_wait_times.unpivot(
        [TIME, EVENT], ["unit", "ward"], "analysis", "stratum"
    )
    return _fit_survival_curves(by_year.unionByName(by_location), "analysis", "stratum")


def build_risk_tables(curves: DataFrame) -> DataFrame:
    """Evaluate ``all_curves`` every three months, up to the horizon of each analysis."""
    grid = range(0, FOLLOWUP_HORIZON + 1, RISK_TABLE_STEP)
    return (
        survival.risk_table(curves, ["analysis", "stratum"], TIME, grid)
        .filter((F.col("analysis") == "year") | (F.col("at") <= WARD_HORIZON))
        .withColumnRenamed("at", "at_month")
    )


def times_to_comparison_level(curves: DataFrame) -> DataFrame:
    """Return the time at which each of ``all_curves`` falls to 60% without an adjustment."""
    return survival.time_to_level(
        curves, ["analysis", "stratum"], TIME, COMPARISON_LEVEL
    )


def _with_jitter(
    sample: DataFrame, row_key: Sequence[str], stratum: str, seed: int
) -> DataFrame:
    noise = F.when(F.col(EVENT), survival.uniform_noise(row_key, seed)).otherwise(0.0)
    return sample.select(
        *row_key, stratum, EVENT, TIME, (F.col(TIME) + noise).alias(JITTERED)
    )


class JitteredCurves:
    """Survival curves fitted on event times jittered by up to a month of seeded noise.

    Nearly every event time is then distinct, so a curve has about as many rows as its sample and
    may have to be split across partitions. ``sample`` is read more than once.
    """

    def __init__(
        self, sample: DataFrame, row_key: Sequence[str], stratum: str, seed: int
    ):
        self._stratum = stratum
        self._sample = _with_jitter(sample, row_key, stratum, seed)
        strata = Grouping.measure(sample, stratum)
        self._steps = checkpoint(
            survival.kaplan_meier(self._sample, strata, JITTERED, EVENT)
        )

    def observations(self, *, with_band: bool = False) -> DataFrame:
        """Return each observation with the number at risk and survival estimate at its time."""
        ties = Grouping.measure(self._sample, self._stratum, JITTERED)
        band_cols = ["ci_low", "ci_high"] if with_band else []
        joined = ties.attach(self._sample, self._steps, "left")
        return joined.select(*self._sample.columns, "n_risk", "survival", *band_cols)

    def risk_table(self, horizon: int) -> DataFrame:
        """Evaluate the curves every three months up to ``horizon``."""
        grid = range(0, horizon + 1, RISK_TABLE_STEP)
        table = survival.risk_table(self._steps, [self._stratum], JITTERED, grid)
        return table.withColumnRenamed("at", "at_month")

    def times_to_comparison_level(self) -> DataFrame:
        """Return the time at which each curve falls to 60% without an adjustment."""
        return survival.time_to_level(
            self._steps, [self._stratum], JITTERED, COMPARISON_LEVEL
        )


def _incidence_curves(wait_times: DataFrame) -> DataFrame:
    causes = wait_times.select(
        TIME, F.nullif("amenagement", F.lit(NO_ADJUSTMENT)).alias("cause")
    )
    return incidence.cumulative_incidence(causes, TIME, "cause")


def adjustment_incidence(wait_times: DataFrame) -> DataFrame:
    """Estimate the cumulative incidence of each adjustment type, with types as competing risks."""
    truncated = _incidence_curves(wait_times).filter(F.col(TIME) <= FOLLOWUP_HORIZON)
    return truncated.select(
        "cause", "step", TIME, "n_risk", "n_event", "survival", "incidence"
    )


def adjustment_incidence_band(wait_times: DataFrame) -> DataFrame:
    """Return the cumulative incidence by month, with standard errors and 95% confidence bands."""
    months = range(FOLLOWUP_HORIZON + 1)
    band = incidence.incidence_band(
        _incidence_curves(wait_times), TIME, "cause", months
    )
    return band.withColumnRenamed("at", "at_month")


def adjustment_incidence_risk_table(
    wait_times: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Build the quarterly incidence risk table, with the times each curve reaches ``levels``."""
    grid = range(0, FOLLOWUP_HORIZON + 1, RISK_TABLE_STEP)
    named_levels = {f"t_q{round(100 * level)}": level for level in levels}
    table = incidence.incidence_risk_table(
        _incidence_curves(wait_times), TIME, "cause", grid, named_levels
    )
    return table.withColumnRenamed("at", "at_month")
