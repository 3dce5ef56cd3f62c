"""Daily totals over active intervals, without exploding each interval into days."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.dates import month_start_on_or_after
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import lead, running_sum


def sum_active_over_time(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    value_cols: Sequence[str],
    *,
    every: Literal["day", "month"] = "day",
) -> DataFrame:
    """Sum ``value_cols`` over the intervals active on each day, or on the first of each month.

    An interval adds its values on ``start`` and subtracts them on ``end``, which is exclusive;
    both must be non-null. These deltas are summed per day before the shuffle, so a group's
    running sum has at most one row per calendar day, however many intervals it has.

    Returns:
        ``group_cols``, ``on_date`` and the summed ``value_cols``, for each covered date.
    """
    align_date = {"day": F.col, "month": month_start_on_or_after}[every]
    boundaries = F.array(
        F.struct(align_date(start).alias("_day"), F.lit(1).alias("_sign")),
        F.struct(align_date(end).alias("_day"), F.lit(-1).alias("_sign")),
    )
    deltas = (
        intervals.filter(align_date(start) < align_date(end))
        .select(*group_cols, *value_cols, F.inline(boundaries))
        .groupBy(*group_cols, "_day")
        .agg(
            F.sum("_sign").alias("_open"),
            *(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in value_cols),
        )
    )
    totals = Grouping.bounded(*group_cols).scan(
        deltas,
        ["_day"],
        _next_change=lead("_day"),
        **{name: running_sum(name) for name in ["_open", *value_cols]},
    )
    dates = F.sequence(
        "_day", F.date_sub("_next_change", 1), F.expr(f"INTERVAL 1 {every}")
    )
    return totals.filter("_open > 0").select(
        *group_cols, F.explode(dates).alias("on_date"), *value_cols
    )


def split_intervals_by_year(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per year ``annee``, with its ``days`` in that year.

    ``end`` is exclusive.
    """
    clipped_start = F.greatest(start, F.expr("make_date(annee, 1, 1)"))
    clipped_end = F.least(end, F.expr("make_date(annee + 1, 1, 1)"))
    return (
        intervals.filter(F.col(start) < F.col(end))
        .withColumn(
            "annee", F.explode(F.sequence(F.year(start), F.year(F.date_sub(end, 1))))
        )
        .withColumn("days", F.datediff(clipped_end, clipped_start).cast("long"))
    )
