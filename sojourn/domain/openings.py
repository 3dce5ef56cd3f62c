"""Event study of the effect on a facility of opening a pre-release unit.

Openings are staggered, so never-treated and not-yet-treated facilities serve as controls.
See ``sojourn.stats.staggered`` for the estimator and its columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.cohort import get_last_episodes
from sojourn.domain.population import housed_periods, monthly_occupancy
from sojourn.domain.terms import FACILITY, REMAND_CATEGORY
from sojourn.domain.unit_use import declared_opening
from sojourn.functions.logic import ColumnOrName, all_not_null
from sojourn.functions.text import without_placeholder
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_max
from sojourn.stats.staggered import estimate_event_study

# The pre-opening baseline covers a full year to average out seasonality.
BASELINE_QUARTERS = 4


def get_opening_dates(
    unit_list: DataFrame, unit_cells: DataFrame, custody_history: DataFrame
) -> DataFrame:
    """Return the first unit opening date of each facility with a registered unit or unit cells.

    ``dt_opening`` is the earliest declared date, even if it is in the future. Without one (e.g. the
    unit was never ``registered``), it falls back to the first date a state had a unit category.
    """
    declared_openings = unit_list.select(
        F.col("cd_etab_rat").alias(FACILITY),
        F.lit(True).alias("registered"),
        declared_opening().alias("declared"),
        "neuve",
    )
    cell_facilities = unit_cells.selectExpr(FACILITY, "false AS registered")
    unit_states = custody_history.filter("cd_categ_admin LIKE 'SAS%'")
    return (
        declared_openings.unionByName(cell_facilities, allowMissingColumns=True)
        .unionByName(
            unit_states.select(FACILITY, "dt_debut_situ_penit"),
            allowMissingColumns=True,
        )
        .groupBy(FACILITY)
        .agg(
            F.expr("bool_or(registered) AS registered"),
            F.expr("min(declared) AS dt_declared"),
            F.expr("date(min(dt_debut_situ_penit)) AS dt_first_seen"),
            F.expr(
                "coalesce(min(declared), date(min(dt_debut_situ_penit))) AS dt_opening"
            ),
            F.expr("bool_or(neuve) AS neuve"),
        )
        .filter(all_not_null("registered", without_placeholder(FACILITY)))
    )


def _quarter_number(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col)


def build_quarterly_panel(episodes: DataFrame, openings: DataFrame) -> DataFrame:
    """Compute adjustment rates per facility and quarter, with the quarters since its unit opened.

    Each file is attributed to its last known facility and to the quarter in which it was adjusted
    or, failing that, its eligibility ended.
    """
    end_quarter = F.expr(
        "trunc(IF(ap, dt_dbt_ap, dt_fin_elig), 'quarter') AS quarter_start"
    )
    rates = (
        get_last_episodes(episodes, FACILITY, "dt_dbt_ap", "dt_fin_elig", "ap")
        .groupBy(FACILITY, end_quarter)
        .agg(F.count("*").alias("n_files"), F.count_if("ap").alias("n_adjusted"))
        .withColumn("rate", F.expr("n_adjusted / n_files"))
    )
    opening_quarters = openings.select(
        FACILITY, F.trunc("dt_opening", "quarter").alias("opening_quarter")
    )
    event_time = _quarter_number("quarter_start") - _quarter_number("opening_quarter")
    return rates.join(opening_quarters, FACILITY, "left").withColumn(
        "event_time", event_time
    )


def _estimate_opening_effect(
    df: DataFrame, date_col: str, value_col: str, openings: DataFrame
) -> DataFrame:
    """Estimate the effect of an opening on each facility's quarterly mean of ``value_col``.

    Facilities whose unit has no opening date are excluded from both treatment and control groups.
    ``placebo_fails`` is true on every row if pre-trends differ, so the estimate is not causal.
    """
    site = F.col(FACILITY).alias("site")
    period = _quarter_number(date_col).alias("period")
    means = (
        df.filter(all_not_null(value_col))
        .groupBy(site, period)
        .agg(F.avg(value_col).alias("outcome"))
    )
    panel = (
        means.join(openings.select(site, "registered", "dt_opening"), "site", "left")
        .filter("registered IS NULL OR dt_opening IS NOT NULL")
        .withColumn("first_treated", _quarter_number("dt_opening"))
    )
    has_pretrend = F.expr(
        "IF(estimate = 'placebo', 0 NOT BETWEEN ci_low AND ci_high, NULL)"
    )
    effects = estimate_event_study(panel, BASELINE_QUARTERS).withColumnsRenamed(
        {"event_time": "quarters_since_opening", "n_treated": "n_facilities"}
    )
    return Grouping.bounded().scan(effects, placebo_fails=group_max(has_pretrend))


def estimate_adjustment_effect(panel: DataFrame, openings: DataFrame) -> DataFrame:
    """Estimate the effect on adjustment rates, overall and by quarter since opening.

    ``panel`` is the output of ``build_quarterly_panel``.
    """
    return _estimate_opening_effect(panel, "quarter_start", "rate", openings)


def _mask_non_remand_facility(df: DataFrame, category_col: str) -> DataFrame:
    """Null out the facility on non-remand rows, which are kept to close the previous interval."""
    in_remand_ward = F.col(category_col).rlike(REMAND_CATEGORY)
    return df.withColumn(FACILITY, F.when(in_remand_ward, F.col(FACILITY)))


def remand_occupancy(
    custody_history: DataFrame,
    files: Grouping,
    categorised_cells: DataFrame,
    cells: Grouping,
    last_day: date,
) -> DataFrame:
    """Compute ``monthly_occupancy`` for each facility's remand wards only."""
    states = _mask_non_remand_facility(custody_history, "cd_categ_admin")
    versions = _mask_non_remand_facility(categorised_cells, "cd_categ_admin_quartier")
    return monthly_occupancy(
        housed_periods(states, files, last_day), versions, cells, last_day
    )


def estimate_crowding_effect(occupancy: DataFrame, openings: DataFrame) -> DataFrame:
    """Estimate the effect on people per operational place, overall and by quarter since opening."""
    return _estimate_opening_effect(occupancy, "on_date", "density", openings)
