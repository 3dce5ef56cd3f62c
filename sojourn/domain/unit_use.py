"""Pre-release unit utilisation metrics: occupancy, admissions and exit outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import adjustment_by_codes
from sojourn.domain.population import housed_periods
from sojourn.domain.terms import FACILITY, FILE, REMAND_CATEGORY, UNIT
from sojourn.functions.dates import end_date_or_null, month_starts
from sojourn.functions.logic import is_true, all_not_null
from sojourn.operators.asof import asof_join
from sojourn.operators.grouping import Grouping
from sojourn.operators.intervals import sum_active_over_time
from sojourn.operators.joins import join_lookup
from sojourn.operators.scans import backward_fill
from sojourn.sources.scratch import checkpoint

# Units are intended for people with at most this many months left to serve.
MAX_MONTHS_LEFT = 24

# With this many months left or fewer, automatic early release may occur before a unit has any effect.
FINAL_MONTHS = 3


def declared_opening() -> Column:
    """Return a unit's opening date from the manual sheet, falling back to its official start."""
    return F.coalesce("dt_ouverture", "d_app")


def _get_open_sites(unit_list: DataFrame, end_date: date) -> DataFrame:
    """Return the open ``units`` and their planned capacity per facility and month start."""
    units = (
        unit_list.filter(all_not_null("cd_etab_rat", UNIT))
        .groupBy(F.col("cd_etab_rat").alias(FACILITY), UNIT)
        .agg(
            F.min(declared_opening()).alias("opened"),
            F.max("places_prevues").alias("places"),
        )
    )
    unit_names = F.array_join(F.sort_array(F.collect_list(UNIT)), " + ")
    return (
        units.withColumn("on_date", F.explode(month_starts("opened", F.lit(end_date))))
        .groupBy(FACILITY, "on_date")
        .agg(unit_names.alias("units"), F.sum("places").alias("places_prevues"))
    )


def unit_occupancy_rates(
    flagged_history: DataFrame, files: Grouping, unit_list: DataFrame, end_date: date
) -> DataFrame:
    """Compute unit occupancy against planned capacity on the first day of each month.

    Units in the same facility share cells, so they are aggregated into one site. A site has a row
    for every month since it first opened, even when empty. Each unit uses its largest listed capacity.
    """
    history = flagged_history.withColumn("in_site", F.expr("by_cell OR by_category"))
    site_file_ids = checkpoint(history.filter("in_site").select(FILE).distinct())
    states = join_lookup(history, site_file_ids, [FILE], "left_semi")
    metrics = {"n_files": F.lit(1), "n_on_sl_place": F.col("sas_sl").cast("int")}
    site_periods = housed_periods(states, files, end_date, "in_site", "sas_sl").filter(
        "in_site"
    )
    headcounts = sum_active_over_time(
        site_periods.withColumns(metrics),
        [FACILITY],
        "since",
        "until",
        list(metrics),
        every="month",
    )
    return (
        _get_open_sites(unit_list, end_date)
        .join(headcounts, [FACILITY, "on_date"], "left")
        .fillna(0, subset=list(metrics))
        .withColumn(
            "fill_rate",
            F.expr("IF(places_prevues > 0, n_files / places_prevues, NULL)"),
        )
    )


def monthly_candidates(
    flagged_history: DataFrame,
    sentence_states: DataFrame,
    files: Grouping,
    end_date: date,
    max_months_left: int = MAX_MONTHS_LEFT,
) -> DataFrame:
    """Flag unit eligibility for each custody file housed at each month start (``on_date``).

    A ``candidate`` is convicted, due for release within ``max_months_left``, and neither in a unit
    nor adjusted. Those in remand wards have ``priority``. A candidate is ``admitted`` if they enter
    any unit by the first of the next month. The ``files`` grouping must cover both histories.
    """
    periods = housed_periods(
        flagged_history.withColumn("amenagement", adjustment_by_codes()),
        files,
        end_date,
        "in_unit",
        "amenagement",
        "cd_categ_admin",
        next_entry=backward_fill(
            F.expr("IF(in_unit, date(dt_debut_situ_penit), NULL)")
        ),
    )
    snapshots = periods.withColumn(
        "on_date", F.explode(month_starts("since", F.date_sub("until", 1)))
    )
    sentences = sentence_states.drop("qtm_ferme_tacc", "dt_max")
    enriched_snapshots = asof_join(
        snapshots,
        sentences,
        files,
        "on_date",
        "dt_situ_penale",
        tie_break=["id_situ_penale"],
    )
    in_release_window = F.expr(
        f"dt_libe_prev BETWEEN on_date AND add_months(on_date, {max_months_left:d})"
    )
    has_priority = F.col("cd_categ_admin").rlike(REMAND_CATEGORY)
    has_eligible_status = F.expr(
        "cd_cp_redr IN ('CO', 'CP') AND NOT in_unit AND amenagement IS NULL"
    )
    is_candidate = in_release_window & has_eligible_status
    return enriched_snapshots.select(
        FILE,
        FACILITY,
        "on_date",
        is_true(is_candidate).alias("candidate"),
        is_true(is_candidate & has_priority).alias("priority"),
        is_true(is_candidate & F.expr("next_entry <= add_months(on_date, 1)")).alias(
            "admitted"
        ),
    )


def count_admission_candidates(snapshots: DataFrame) -> DataFrame:
    """Aggregate the output of ``monthly_candidates`` into counts per facility and month."""
    counts = snapshots.groupBy(FACILITY, "on_date").agg(
        F.count("*").alias("n_housed"),
        F.count_if("candidate").alias("n_candidates"),
        F.count_if("priority").alias("n_priority"),
        F.count_if("admitted").alias("n_admitted"),
    )
    return counts.withColumn(
        "admission_rate", F.try_divide("n_admitted", "n_candidates")
    )


def sentence_left_at_entry(
    stays: DataFrame, sentence_states: DataFrame, files: Grouping
) -> DataFrame:
    """Count entries per unit and year, bucketed by remaining sentence as of the entry date.

    The four buckets sum to ``n_entries``. ``n_too_early`` counts entries that violate the
    two-year rule.
    """
    entries = stays.select(FILE, UNIT, "dt_deb_sas")
    planned_releases = sentence_states.select(
        FILE, "dt_situ_penale", "id_situ_penale", "dt_libe_prev"
    )
    enriched_entries = asof_join(
        entries,
        planned_releases,
        files,
        "dt_deb_sas",
        "dt_situ_penale",
        tie_break=["id_situ_penale"],
    )
    in_final_months, within_limit = (
        F.col("dt_libe_prev") <= F.add_months("dt_deb_sas", months)
        for months in (FINAL_MONTHS, MAX_MONTHS_LEFT)
    )
    return enriched_entries.groupBy(UNIT, F.year("dt_deb_sas").alias("annee")).agg(
        F.count("*").alias("n_entries"),
        F.count_if(in_final_months).alias("n_final_months"),
        F.count_if(within_limit & ~in_final_months).alias("n_in_time"),
        F.count_if(~within_limit).alias("n_too_early"),
        F.count_if(F.isnull("dt_libe_prev")).alias("n_unknown"),
    )


def exits_by_construction_type(outcomes: DataFrame, unit_list: DataFrame) -> DataFrame:
    """Compute yearly detention exits and the share adjusted for newly built and converted units.

    Only stays in scope for the flow report are counted. ``neuve`` is null for units that the
    opening sheet does not describe.
    """
    construction_types = unit_list.groupBy(UNIT).agg(F.bool_or("neuve").alias("neuve"))
    exits_per_unit = (
        outcomes.filter("in_scope AND sdef_sas")
        .groupBy(UNIT, F.year(end_date_or_null("dt_fin_red")).alias("annee"))
        .agg(F.count("*").alias("exits"), F.count("sortie_det").alias("adjusted"))
        .filter(all_not_null("annee"))
    )
    return (
        exits_per_unit.join(construction_types, UNIT, "left")
        .groupBy("neuve", "annee")
        .agg(
            F.expr("count(*) AS n_units"),
            F.expr("sum(exits) AS n_exits"),
            F.expr("sum(adjusted) AS n_adjusted"),
            F.expr("sum(adjusted) / sum(exits) AS share_adjusted"),
        )
    )
