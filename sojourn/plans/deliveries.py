"""Publish each job's outputs: tables, curves, data quality checks and report sheets."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.concurrency import background, run_concurrently
from sojourn.domain import cells, cohort, controls, curves, flows, openings, unit_views
from sojourn.domain.reconciliation import SOURCE_FLAGS
from sojourn.domain.terms import UNIT
from sojourn.functions.text import safe_folder_name
from sojourn.operators.columns import columns_starting_with
from sojourn.operators.tabulate import count_by
from sojourn.plans import eligibility, evaluation, topography, wards
from sojourn.plans.study import Study
from sojourn.sources.delimited import write_delimited
from sojourn.sources.output import OutputFolder


def deliver_followup(study: Study, out: OutputFolder) -> None:
    """Publish the eligibility tables and their survival and incidence curves."""
    with study.run.gathering("custody_history"):
        study.publish(eligibility.TABLES)
    out.reports(
        survival_by_year=curves.survival_by_year(study.eligibility.waits),
        adjustment_incidence=curves.adjustment_incidence(study.eligibility.waits),
    )


def report_category_flags(flags_df: DataFrame, out: OutputFolder) -> None:
    """Write the category flags and a duplicate-category report, largest group first."""
    out.report("category_flags", flags_df)
    sort_cols = [
        F.desc("n_alike"),
        "cd_type_quartier_red",
        *columns_starting_with(flags_df, "fl_"),
    ]
    out.report("category_duplicates", flags_df, *sort_cols, "id_categ_admin")


def report_category_changes(changes: DataFrame, out: OutputFolder) -> None:
    """Write the counts by recorded and derived category, in descending order."""
    out.report("cell_category_changes", changes, F.desc("n"), *changes.columns)


def _deliver_cells(study: Study, out: OutputFolder) -> None:
    study.publish(topography.CELL_TABLES)
    states_df = study.topography.cell_states
    with background(out.spark) as submit:
        submit(partial(report_category_changes, study.topography.category_changes, out))
        out.reports(
            capacity_rollup_facility=cells.capacity_by_facility(states_df),
            capacity_rollup_region=cells.capacity_by_region(states_df),
        )


def _deliver_code_lists(study: Study, out: OutputFolder) -> None:
    study.publish([topography.UNIT_LIST])
    report_category_flags(study.topography.category_flags, out)


def deliver_topography(study: Study, out: OutputFolder) -> None:
    """Publish the cell tables, the lookup tables and their data quality checks."""
    jobs = (_deliver_cells, _deliver_code_lists)
    run_concurrently(out.spark, (partial(job, study, out) for job in jobs))


def deliver_wards(study: Study, out: OutputFolder) -> None:
    """Publish the ward tables and their survival curves."""
    upstream = (
        lambda: study.eligibility.followup,
        lambda: study.topography.cell_states,
    )
    with study.run.gathering("custody_history"):
        run_concurrently(out.spark, upstream)
    study.publish(wards.TABLES)
    out.reports(
        survival_unit_vs_other=curves.survival_unit_vs_other(study.wards.waits),
        survival_by_ward=curves.survival_by_ward(study.wards.waits),
    )


def _write_unit_sheets(report_df: DataFrame, path: str) -> None:
    """Write the report partitioned by sheet: one folder per unit and one for national totals."""
    sheet_name = F.when(F.col("is_total"), "national").otherwise(safe_folder_name(UNIT))
    sheets_df = (
        report_df.withColumn("sheet", sheet_name).drop("is_total").repartition("sheet")
    )
    write_delimited(
        sheets_df.sortWithinPartitions("sheet", "effectifs"), path, folder_per="sheet"
    )


def deliver_flows(study: Study, out: OutputFolder) -> None:
    """Publish the flow report with its sheets, labels and control totals."""
    plan = study.units
    extraction_date = study.settings.extraction_date
    with study.run.gathering("custody_history", "movements"):
        outcomes_df = plan.outcomes
    with background(out.spark) as submit:
        submit(
            lambda: _write_unit_sheets(
                plan.report, f"{out.path}/SAS_{extraction_date:%Y%m}"
            )
        )
        out.reports(
            unit_labels=flows.build_report_labels(plan.registered, extraction_date),
            stays_by_adjustment_timing=controls.stays_by_adjustment_timing(plan.stays),
            stays_by_exit_type=controls.stays_by_exit_type(outcomes_df),
        )


def deliver_matched_exits(study: Study, out: OutputFolder) -> None:
    """Publish the stays matched to their exits and the related data quality checks."""
    plan = study.units
    out.reports(
        matched_stays_by_exit_type=controls.stays_by_exit_type(plan.matched_exits),
        exits_granted_against_in_force=unit_views.crosstab_granted_in_force(
            plan.stay_exits
        ),
    )


def deliver_evaluation(study: Study, out: OutputFolder) -> None:
    """Publish the evaluation results and their supporting tables."""
    plan = study.evaluation
    cohort_df, leave_rates_df = run_concurrently(
        out.spark, [lambda: plan.cohort, lambda: plan.leave_rates]
    )
    out.reports(
        adjustment_rate_unit_vs_other=cohort.rates_by_year(cohort_df),
        unit_reach_by_profile=cohort.coverage_by_profile(cohort_df),
        leave_rate_unit_vs_other=leave_rates_df,
        facility_quarter_panel=plan.panel,
        staggered_opening_effect=openings.estimate_adjustment_effect(
            plan.panel, plan.openings
        ),
    )
    study.publish([evaluation.ANSWERS])


def deliver_returns(study: Study, out: OutputFolder) -> None:
    """Publish the releases linked to returns to custody, and the return rates."""
    out.report("return_rates", study.inquiries.return_rates)


def deliver_merit(study: Study, out: OutputFolder) -> None:
    """Publish the conduct incidents and the unit admissions by conduct."""
    out.report("admission_by_merit", study.inquiries.merit)


def deliver_early_releases(study: Study, out: OutputFolder) -> None:
    """Publish the national list of early releases and its source reconciliation counts."""
    counts_df = count_by(
        study.inquiries.early_releases, *SOURCE_FLAGS, "regime_confirmed"
    )
    out.report("early_release_sources", counts_df)


def deliver_everything(study: Study, out: OutputFolder) -> None:
    """Run the follow-up, topography and flow jobs concurrently, then the downstream ward job."""
    independent_jobs = (deliver_followup, deliver_topography, deliver_flows)
    run_concurrently(out.spark, (partial(job, study, out) for job in independent_jobs))
    deliver_wards(study, out)
