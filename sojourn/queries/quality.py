"""Data quality audits of the extracts and of the rows dropped by the study's filters and joins."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import audits, facilities, sentences, unit_views
from sojourn.domain.terms import CELL, FACILITY, FILE
from sojourn.functions.logic import all_not_null
from sojourn.operators.tabulate import union_with_label
from sojourn.plans.study import Study
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the large extracts' string columns for nulls, placeholders and stray whitespace."""
    extracts = Extracts(spark, folder)
    names = ("custody_history", "sentence_history", "movements", "cells")
    return audits.profile_text({name: extracts[name] for name in names})


def history_interval_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count invalid intervals per table and year; publish their ids as ``interval_faults``."""
    study = Study.open(spark, folder)
    custody = audits.interval_faults(
        study.extracts["custody_history"],
        study.run.files_of("custody_history"),
        start="dt_debut_situ_penit",
        end="dt_fin_situ_penit",
        row_id="id_situ_penit",
    )
    sentence = audits.interval_faults(
        sentences.filter_live_sentences(study.extracts["sentence_history"]),
        study.run.files_of("sentence_history"),
        start="dt_debut_situ_penale",
        end="dt_fin_situ_penale",
        row_id="id_situ_penale",
    )
    cells = audits.interval_faults(
        study.extracts["cells"],
        study.run.cells(),
        start="date_debut",
        end="date_fin",
        row_id="id_ugc_histo",
    )
    histories = {
        "custody_history": custody,
        "sentence_history": sentence,
        "cells": cells,
    }
    intervals = checkpoint(union_with_label(histories, "table_name"))
    OutputFolder(spark, output).table(
        "interval_faults",
        ["table_name", "row_id"],
        lambda: intervals.filter(all_not_null("fault")),
    )
    return audits.count_faults(intervals)


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unmatched rows and join keys that each pipeline join would silently drop."""
    extracts = Extracts(spark, folder)
    custody = extracts["custody_history"]
    cells = extracts["cells"]
    joins = {
        "sentence_start": (
            extracts["sentence_history"],
            FILE,
            extracts["custody_start"],
            FILE,
        ),
        "movement_custody": (extracts["movements"], FILE, custody, FILE),
        "custody_cell": (custody, "id_ugc_ref", cells, CELL),
        "custody_facility": (custody, FACILITY, extracts["facility_history"], FACILITY),
        "cell_facility": (cells, FACILITY, extracts["facility_history"], FACILITY),
        "custody_court": (
            custody,
            FACILITY,
            facilities.clean_court_map(extracts["court_map"]),
            FACILITY,
        ),
    }
    return union_with_label(
        {name: audits.count_unmatched_rows(*spec) for name, spec in joins.items()},
        "link",
    )


def cell_id_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period in which custody states have a usable cell id or cell version id."""
    return audits.cell_id_coverage(Extracts(spark, folder)["custody_history"])


def custody_start_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find case files whose duplicate custody start records have conflicting dates."""
    return audits.find_custody_start_conflicts(Extracts(spark, folder)["custody_start"])


def cohort_attrition(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the case files dropped by each filter used to build the survival sample."""
    study = Study.open(spark, folder, settings)
    plan = study.eligibility
    return audits.compute_attrition(
        {
            "source": sentences.filter_live_sentences(
                study.extracts["sentence_history"]
            ),
            "usable": plan.sentence_states,
            "linked": plan.linked_states,
            "eligible": plan.eligibility_spells,
            "selected": plan.eligible_files,
            "followed": plan.followup,
            "sample": plan.waits,
        }
    )


def unit_rule_agreement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cell-based and category-based unit identification, per unit and month."""
    return unit_views.rule_agreement(Study.open(spark, folder, settings).units.presence)


def adjustment_rule_agreement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the two adjustment classification rules, per year."""
    history = Extracts(spark, folder)["custody_history"]
    return audits.adjustment_rule_agreement(history, settings.extraction_date)


def adjustment_guard_crosstab(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate measures granted in units against the execution and suspension check."""
    states = Study.open(spark, folder, settings).units.classified_presence
    return unit_views.crosstab_granted_in_force(states)


def planned_release_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit planned release dates for missing or stale values and deviation from actual dates."""
    study = Study.open(spark, folder)
    return sentences.planned_release_audit(
        study.extracts["sentence_history"],
        study.run.files_of("sentence_history"),
        study.eligibility.final_releases,
    )
