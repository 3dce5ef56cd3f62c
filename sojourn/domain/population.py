"""Prison population metrics: headcounts, occupancy, transfers and record linkage across files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import filter_in_custody
from sojourn.domain.terms import CELL, CELL_ORDER, CUSTODY_ORDER, FACILITY, FILE
from sojourn.functions.logic import is_true, null_if_in, all_not_null
from sojourn.functions.text import PLACEHOLDERS, without_placeholder
from sojourn.operators.components import connected_components
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.intervals import split_intervals_by_year, sum_active_over_time
from sojourn.operators.scans import (
    Scan,
    lead,
    group_min,
    group_size,
    group_sum,
    forward_fill,
    lag,
    running_sum,
)
from sojourn.operators.tabulate import with_subtotals
from sojourn.sources.scratch import checkpoint

# 2^14 registers per sketch give a relative standard error of 0.8%.
_SKETCH_BITS = 14


@key_by_key
def housed_periods(
    custody_history: DataFrame,
    files: Grouping,
    last_day: date,
    *details: str,
    **scans: Scan,
) -> DataFrame:
    """Return the half-open date interval ``[since, until)`` of each housed custody state.

    Each state is truncated at the start of the file's next state, so periods never overlap.
    Columns in ``details`` are kept, and ``scans`` run over all the file's states, housed or not.
    """
    housing_facility = F.when(
        F.expr("top_ecroue = 1 AND top_heberge = 1"), without_placeholder(FACILITY)
    )
    states = custody_history.filter(all_not_null(FILE)).select(
        FILE,
        *CUSTODY_ORDER,
        F.date_add(F.to_date("dt_fin_situ_penit"), 1).alias("after_end"),
        housing_facility.alias(FACILITY),
        *details,
    )
    since = F.to_date("dt_debut_situ_penit")
    until = F.least("after_end", "next_start", F.lit(last_day + timedelta(days=1)))
    deduped_states = files.distinct(states, CUSTODY_ORDER)
    return (
        files.scan(deduped_states, CUSTODY_ORDER, next_start=lead(since), **scans)
        .select(
            FILE, FACILITY, since.alias("since"), until.alias("until"), *details, *scans
        )
        .filter(all_not_null(FACILITY))
        .filter("since < until")
    )


def daily_headcount(periods: DataFrame) -> DataFrame:
    """Count housed files per facility and day, omitting days with none."""
    weighted_periods = periods.withColumn("n_files", F.lit(1))
    return sum_active_over_time(
        weighted_periods, [FACILITY], "since", "until", ["n_files"]
    )


def monthly_occupancy(
    periods: DataFrame, repaired_cells: DataFrame, cells: Grouping, last_day: date
) -> DataFrame:
    """Compute headcount, cell count and operational capacity per facility at each month start."""
    until = F.least("next_version", F.lit(last_day + timedelta(days=1)))
    capacity_periods = (
        cells.scan(repaired_cells, CELL_ORDER, next_version=lead("date_debut"))
        .filter(all_not_null(FACILITY))
        .withColumns(
            {"since": F.col("date_debut"), "until": until, "n_cells": F.lit(1)}
        )
        .selectExpr(
            FACILITY,
            "since",
            "until",
            "0 AS n_files",
            "n_cells",
            "capa_ope AS capacity",
        )
    )
    headcount_periods = periods.selectExpr(
        FACILITY, "since", "until", "1 AS n_files", "0 AS n_cells", "0 AS capacity"
    )
    metric_cols = ["n_files", "n_cells", "capacity"]
    monthly_totals = sum_active_over_time(
        headcount_periods.unionByName(capacity_periods),
        [FACILITY],
        "since",
        "until",
        metric_cols,
        every="month",
    )
    return monthly_totals.withColumn(
        "density", F.expr("IF(capacity > 0, n_files / capacity, NULL)")
    )


def cell_place_use(
    periods: DataFrame, categorised_cells: DataFrame, last_day: date
) -> DataFrame:
    """Sum available, occupied, vacant and excess place-days by facility, ward, place type and year.

    Each cell's timeline is split at every version or occupancy change. Deltas are aggregated per
    day before the shuffle, so even a transit cell has at most one row per calendar day.

    Args:
        periods: Output of ``housed_periods`` with ``id_ugc_ref`` and ``amenagement``.
        categorised_cells: Cell versions, each valid until the cell's next version starts.
        last_day: The last day to count.
    """
    occupancy_deltas = periods.filter(all_not_null("id_ugc_ref")).selectExpr(
        f"id_ugc_ref AS {CELL}",
        "amenagement",
        "stack(2, since, 1, until, -1) AS (day, change)",
    )
    group_cols = [FACILITY, "cd_categ_admin_quartier", "sl_place"]
    is_sl_place = is_true("cd_categ_admin_place = 'SL'")
    versions = categorised_cells.withColumn("sl_place", is_sl_place).select(
        CELL,
        F.col("date_debut").alias("day"),
        F.struct("id_ugc_histo", *group_cols, "capa_ope").alias("version"),
    )
    daily_changes = (
        occupancy_deltas.unionByName(versions, allowMissingColumns=True)
        .groupBy(CELL, "day")
        .agg(
            F.expr("zeroifnull(sum(change)) AS people"),
            F.expr("sum(IF(amenagement = 'SL', change, 0)) AS sl_people"),
            F.max("version").alias("version"),
        )
    )
    cell_states = Grouping.bounded(CELL).scan(
        daily_changes,
        ["day"],
        people=running_sum("people"),
        sl_people=running_sum("sl_people"),
        version=forward_fill("version"),
        until=lead("day"),
    )
    until = F.least("until", F.lit(last_day + timedelta(days=1))).alias("until")
    versioned_states = cell_states.filter(all_not_null("version"))
    intervals = versioned_states.select(
        "version.*", "people", "sl_people", "day", until
    )
    return (
        split_intervals_by_year(intervals, "day", "until")
        .groupBy(*group_cols, "annee")
        .agg(
            F.expr("sum(days * capa_ope) AS place_days"),
            F.expr("sum(days * people) AS person_days"),
            F.expr("sum(days * sl_people) AS sl_person_days"),
            F.expr("sum(days * greatest(capa_ope - people, 0)) AS vacant_days"),
            F.expr("sum(days * greatest(people - capa_ope, 0)) AS excess_days"),
        )
    )


@key_by_key
def _get_arrivals(custody_history: DataFrame, files: Grouping) -> DataFrame:
    """Return the first state of each facility stay, with the previous facility and arrival date."""
    states = (
        filter_in_custody(custody_history)
        .select(
            FILE, *CUSTODY_ORDER, without_placeholder(FACILITY).alias("to_facility")
        )
        .filter(all_not_null("to_facility"))
    )
    deduped_states = files.distinct(states, CUSTODY_ORDER)
    arrivals = (
        files.scan(deduped_states, CUSTODY_ORDER, from_facility=lag("to_facility"))
        .filter("from_facility IS DISTINCT FROM to_facility")
        .withColumn("arrived", F.to_date("dt_debut_situ_penit"))
    )
    return files.scan(arrivals, CUSTODY_ORDER, arrived_before=lag("arrived"))


def facility_transfers(custody_history: DataFrame, files: Grouping) -> DataFrame:
    """Count yearly transfers between facilities, with the mean length of stay at the origin."""
    return (
        _get_arrivals(custody_history, files)
        .filter(all_not_null("from_facility"))
        .groupBy("from_facility", "to_facility", F.year("arrived").alias("annee"))
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct(FILE).alias("n_files"),
            F.avg(F.datediff("arrived", "arrived_before")).alias("mean_prior_days"),
        )
    )


def estimate_distinct_files(custody_history: DataFrame) -> DataFrame:
    """Estimate distinct files per facility and month, with subtotals that avoid double counting.

    HyperLogLog sketches are built once at the finest grain, then merged for each rollup level.
    """
    rollup_cols = [FACILITY, "annee", "mois"]
    sketches = (
        filter_in_custody(custody_history)
        .filter(all_not_null(FACILITY))
        .withColumns(
            {
                "annee": F.year("dt_debut_situ_penit"),
                "mois": F.month("dt_debut_situ_penit"),
            }
        )
        .groupBy(*rollup_cols)
        .agg(F.hll_sketch_agg(FILE, _SKETCH_BITS).alias("files"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("files"))
    return with_subtotals(sketches, rollup_cols, estimate.alias("n_files"))


def link_custody_numbers(custody_history: DataFrame) -> DataFrame:
    """Link each person's custody numbers into a chain using connected components.

    Each state is an edge between its initial and current number. ``chain_id`` is the smallest
    number in the chain. If ``n_files`` exceeds one, file counts include that person more than once.
    """
    null_values = ("", *PLACEHOLDERS)
    edges = checkpoint(
        custody_history.select(
            null_if_in(FILE, null_values).alias("initial"),
            null_if_in("nm_ecrou_courant", null_values).alias("later"),
        ).distinct()
    )
    nodes = (
        edges.unpivot([], ["initial", "later"], "role", "node")
        .dropna()
        .groupBy("node")
        .agg(F.expr("max(int(role = 'initial')) AS is_file"))
    )
    members = checkpoint(
        nodes.join(
            connected_components(edges, "initial", "later"), "node", "left"
        ).selectExpr(
            "node AS nm_ecrou", "is_file", "coalesce(component, node) AS component"
        )
    )
    chains = Grouping.measure(members, "component").scan(
        members,
        chain_id=group_min("nm_ecrou"),
        n_numbers=group_size(),
        n_files=group_sum("is_file"),
    )
    return chains.drop("is_file", "component")
