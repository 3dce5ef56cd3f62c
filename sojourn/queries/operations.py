"""Operational checks that jobs can safely restart and run from bucketed or prepared data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sojourn.plans.eligibility import CUSTODY_STATES, ELIGIBLE_FILES
from sojourn.plans.jobs import eligibility_followup_job, whole_study_job
from sojourn.plans.preparation import prepare_delivery
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.scratch import new_scratch_path


def study_run_with_restart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop the full study after ``eligible_ap``, resume it, and list the published tables."""
    output = new_scratch_path(spark, "study")
    whole_study_job(spark, folder, output, settings, stop_after=ELIGIBLE_FILES.name)
    return whole_study_job(spark, folder, output, settings)


def followup_resumed_from_buckets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop a run after ``h_situ_penit`` and resume the follow-up job from its bucketed tables."""
    output = new_scratch_path(spark, "study")
    settings = replace(settings, bucketed=True)
    whole_study_job(spark, folder, output, settings, stop_after=CUSTODY_STATES.name)
    return eligibility_followup_job(spark, folder, output, settings, resume=True)


def followup_from_prepared_delivery(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket the extracts and build the follow-up without shuffling any history table."""
    prepared_path = new_scratch_path(spark, "prepared")
    prepare_delivery(spark, folder, prepared_path)
    return eligibility_followup_job(
        spark, prepared_path, settings=replace(settings, bucketed=True)
    )
