"""Batch jobs that validate their inputs and publish tables and reports to an output folder.

All jobs take the same arguments:

* ``folder`` is the input folder of extracts and ``output`` is the output folder. ``output``
  defaults to a new folder under the shared checkpoint folder.
* A run overwrites the job's previous output. With ``resume``, completed tables built from the same
  extracts and settings are reused instead, so an interrupted job continues where it stopped.
* ``start_from`` lists existing tables to reuse as is, so that only downstream stages run.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.logic import recode
from sojourn.operators.tabulate import union_with_label
from sojourn.plans import (
    deliveries,
    eligibility,
    evaluation,
    inquiries,
    topography,
    units,
    wards,
)
from sojourn.plans.base import compute_run_fingerprint
from sojourn.plans.study import Study
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder

# Sequences of tables within each job, in dependency order.
_JOB_TABLE_SEQUENCES = (
    eligibility.TABLES,
    topography.CELL_TABLES,
    (topography.UNIT_LIST,),
    wards.TABLES,
    (units.FLOW_REPORT,),
    (units.MATCHED_EXITS,),
    (evaluation.ANSWERS,),
    (inquiries.RELEASES, inquiries.RETURN_RATES),
    (inquiries.CONDUCT, inquiries.MERIT),
    (inquiries.EARLY_RELEASES,),
)


def _get_tables_up_to(table_name: str) -> list[str]:
    """Return the table names in a job's sequence, up to and including ``table_name``."""
    for sequence in _JOB_TABLE_SEQUENCES:
        names = [table.name for table in sequence]
        if table_name in names:
            return names[: names.index(table_name) + 1]
    raise ValueError(f"not a published table: {table_name}")


def _open_for_publishing(
    spark: SparkSession,
    folder: str,
    output: str | None,
    settings: Settings,
    inputs: Iterable[str],
    resume: bool,
    start_from: Collection[str],
    upstream: Mapping[str, Iterable[str]] | None = None,
) -> tuple[Study, OutputFolder]:
    """Validate ``inputs`` and create a study that publishes every table it builds.

    ``upstream`` maps tables from other jobs to the inputs required to build them if missing.
    """
    upstream = upstream or {}
    keep = {
        *upstream,
        *(table for name in start_from for table in _get_tables_up_to(name)),
    }
    extracts = Extracts(spark, folder)
    fingerprint = compute_run_fingerprint(extracts, settings)
    bucketed = settings.bucketed
    out = OutputFolder(
        spark, output, stamp=fingerprint, resume=resume, keep=keep, bucketed=bucketed
    )
    extra_inputs = (
        names for table, names in upstream.items() if not out.has_table(table)
    )
    extracts.check(sorted(set(inputs).union(*extra_inputs)))
    return Study(extracts, settings, out), out


def eligibility_followup_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Link each eligible custody file to its next sentence adjustment.

    Publishes ``h_situ_penale``, ``eligible_ap``, ``h_situ_penit``, ``situ_penit_ap``, the survival
    curves by year and by adjustment type, and ``suivi_ap``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, eligibility.INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_followup(study, out)
    return out.read(eligibility.FOLLOWUP.name)


def cell_topography_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Build a compact history of classified cell states from raw cell versions.

    Publishes ``ref_etab_fl``, ``liste_sas``, ``h_cellule_red``, the category and capacity checks,
    and ``cellule_etab``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, topography.INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_topography(study, out)
    return out.read(topography.CELL_STATES.name)


def ward_link_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Link custody files in the follow-up to the wards they were housed in before any adjustment.

    Reads ``suivi_ap`` and ``cellule_etab`` from the output folder, building them first if they
    are missing. Publishes ``eligible_ugc_penit``, the survival curves by ward, and
    ``eligible_quartier_ap``, which it returns.
    """
    upstream = {
        eligibility.FOLLOWUP.name: eligibility.INPUTS,
        topography.CELL_STATES.name: topography.CELL_INPUTS,
    }
    study, out = _open_for_publishing(
        spark, folder, output, settings, wards.INPUTS, resume, start_from, upstream
    )
    with out.publishing():
        deliveries.deliver_wards(study, out)
    return out.read(wards.WARD_EPISODES.name)


def unit_flow_report_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Count monthly entries and exits per pre-release unit and nationally.

    ``settings`` provides the extraction date, the period and the facilities to correct. Publishes
    ``SAS_YYYYMM`` with one table per unit, their headings, the control counts, and
    ``flux_mensuel``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, units.INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_flows(study, out)
    return out.read(units.FLOW_REPORT.name)


def unit_exit_matching_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Match exits and early release grants per unit stay rather than per custody file.

    Publishes the stays' control counts, the cross-tabulation of granted against active measures
    at exit, and ``sorties_par_sejour``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, units.INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_matched_exits(study, out)
    return out.read(units.MATCHED_EXITS.name)


def unit_evaluation_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Evaluate whether units increase adjustments, reach new populations and grant more leave.

    Reads ``suivi_ap`` and ``eligible_quartier_ap`` from the output folder, building them first if
    they are missing. Publishes the national table for each question, the comparison before and
    after unit openings, and ``evaluation_sas``, which it returns.
    """
    upstream = {
        eligibility.FOLLOWUP.name: eligibility.INPUTS,
        wards.WARD_EPISODES.name: (*wards.INPUTS, *topography.CELL_INPUTS),
    }
    study, out = _open_for_publishing(
        spark, folder, output, settings, evaluation.INPUTS, resume, start_from, upstream
    )
    with out.publishing():
        deliveries.deliver_evaluation(study, out)
    return out.read(evaluation.ANSWERS.name)


def return_to_custody_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Compare the rate and timing of returns to custody with and without a unit stay.

    Publishes ``retours_ecrou`` with one row per release, and the rates as a report and as
    ``taux_retour``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, inquiries.RETURN_INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_returns(study, out)
    return out.read(inquiries.RETURN_RATES.name)


def unit_merit_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Test whether admission to a pre-release unit depends on conduct.

    Publishes ``h_cellule_red``, the conduct record ``conduite`` of every custody file, and the
    comparison as a report and as ``merite_sas``, which it returns.
    """
    study, out = _open_for_publishing(
        spark, folder, output, settings, inquiries.MERIT_INPUTS, resume, start_from
    )
    with out.publishing():
        deliveries.deliver_merit(study, out)
    return out.read(inquiries.MERIT.name)


def early_release_reconciliation_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
    start_from: Collection[str] = (),
) -> DataFrame:
    """Reconcile the three incomplete sources of supervised early releases into one national list.

    Publishes custody file counts by reporting sources, and ``lsc_national``, which it returns.
    """
    study, out = _open_for_publishing(
        spark,
        folder,
        output,
        settings,
        inquiries.EARLY_RELEASE_INPUTS,
        resume,
        start_from,
    )
    with out.publishing():
        deliveries.deliver_early_releases(study, out)
    return out.read(inquiries.EARLY_RELEASES.name)


def whole_study_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = True,
    start_from: Collection[str] = (),
    stop_after: str | None = None,
) -> DataFrame:
    """Run the first four jobs in dependency order, resuming any previous run by default.

    With ``stop_after``, the run ends once that table is written and generates no reports.

    Returns:
        One row per published table: ``table_name``, ``n_rows`` as read back, and whether it was
        ``reused`` from a previous run.
    """
    inputs = (*eligibility.INPUTS, *topography.INPUTS, *wards.INPUTS, *units.INPUTS)
    study, out = _open_for_publishing(
        spark, folder, output, settings, inputs, resume, start_from
    )
    tables = list(study.stages())
    names = [table.name for table in tables]
    with out.publishing():
        if stop_after is None:
            deliveries.deliver_everything(study, out)
        elif stop_after in names:
            names = names[: names.index(stop_after) + 1]
            study.publish(tables[: len(names)])
        else:
            raise ValueError(f"not a published table: {stop_after}")
    row_counts = {
        name: out.read(name).agg(F.count("*").alias("n_rows")) for name in names
    }
    return union_with_label(row_counts, "table_name").withColumn(
        "reused", recode("table_name", out.reused)
    )
