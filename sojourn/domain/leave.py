"""Temporary leave and escorted exits, inside and outside pre-release units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FACILITY, FILE, from_live_source
from sojourn.functions.logic import all_not_null
from sojourn.operators.asof import attach_adjacent_states
from sojourn.operators.grouping import Grouping
from sojourn.operators.intervals import split_intervals_by_year
from sojourn.stats.survival import Z_95

# The movement type of an exit under guard, such as to a court or a hospital. It is not leave.
ESCORT = "TMP"

# Maps each stage of a leave request to its date expression. Revoked grants do not count as granted.
_STAGES = {
    "requested": "dt_demande",
    "granted": "IF(cd_decision = 'ACCORD', dt_decision, NULL)",
    "refused": "IF(cd_decision = 'REJET', dt_decision, NULL)",
    "taken": "date(dt_sortie)",
}
KINDS = (*_STAGES, "escort")

DAYS_PER_YEAR = 365.25


def build_leave_events(leave_requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the file, ``kind`` and ``day`` of each dated event, deduplicating the source rows."""
    date_exprs = (f"{date_expr} AS {kind}" for kind, date_expr in _STAGES.items())
    requests = leave_requests.selectExpr(FILE, "id_permission", *date_exprs).distinct()
    escorts = (
        movements.filter(
            from_live_source() & (F.upper(F.trim("cd_type_mouvement")) == ESCORT)
        )
        .selectExpr(
            FILE, "id_mouvement", "'escort' AS kind", "date(dt_mouvement_reel) AS day"
        )
        .distinct()
        .drop("id_mouvement")
    )
    events = requests.unpivot(FILE, list(_STAGES), "kind", "day").unionByName(escorts)
    return events.filter(all_not_null(FILE, "day"))


def days_housed(periods: DataFrame) -> DataFrame:
    """Sum person-days as ``days`` per facility, year and ``in_unit``."""
    yearly_periods = split_intervals_by_year(periods, "since", "until")
    return yearly_periods.groupBy(FACILITY, "annee", "in_unit").agg(
        F.sum("days").alias("days")
    )


def count_events(events: DataFrame, periods: DataFrame, files: Grouping) -> DataFrame:
    """Count events as ``n`` per kind and year, by where the person was housed that day.

    The facility and ``in_unit`` are null for people who were not housed.
    """
    with_housing = attach_adjacent_states(
        events, periods, files, "day", "since"
    ).selectExpr(
        "kind", "year(day) AS annee", "IF(day < before.until, before, NULL) AS place"
    )
    event_keys = with_housing.select(
        "kind", "annee", f"place.{FACILITY}", "place.in_unit"
    )
    return event_keys.groupBy(*event_keys.columns).agg(F.count("*").alias("n"))


def leave_rates(person_days: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute event rates per person-year housed, in units and elsewhere, by year and kind.

    A kind that occurs nowhere in the extracts is not ``recorded``, and has null rates rather than
    zeros. ``rate_ratio`` is the unit rate divided by the non-unit rate, with a 95% Poisson
    confidence interval; it is null unless both groups had an event.

    Args:
        person_days: The result of ``days_housed``.
        counts: The result of ``count_events``; it is read twice.
    """
    exposure = person_days.groupBy("annee").agg(
        F.expr("sum(IF(in_unit, days, 0)) AS days_unit"),
        F.expr("sum(IF(in_unit, 0, days)) AS days_other"),
    )
    event_totals = counts.groupBy("annee", "kind").agg(
        F.expr("sum(IF(in_unit, n, 0)) AS n_unit"),
        F.expr("sum(IF(NOT in_unit, n, 0)) AS n_other"),
    )
    rates = {
        f"rate_{suffix}": F.when(
            F.col("recorded"), F.try_divide(f"n_{suffix}", f"days_{suffix}")
        )
        * DAYS_PER_YEAR
        for suffix in ("unit", "other")
    }
    ratio = F.expr("IF(n_unit > 0, try_divide(rate_unit, rate_other), NULL)")
    margin = F.exp(
        F.expr("sqrt(try_divide(1, n_unit) + try_divide(1, n_other))") * Z_95
    )
    recorded_kinds = counts.agg(F.collect_set("kind")).scalar()
    return (
        exposure.withColumn("kind", F.explode(F.lit(list(KINDS))))
        .join(event_totals, ["annee", "kind"], "left")
        .fillna(0, subset=["n_unit", "n_other"])
        .withColumn("recorded", F.array_contains(recorded_kinds, F.col("kind")))
        .withColumns(rates)
        .withColumns(
            {"rate_ratio": ratio, "ci_low": ratio / margin, "ci_high": ratio * margin}
        )
    )
