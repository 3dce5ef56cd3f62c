"""Queries on sentences, eligibility, adjustments and the follow-up of eligible custody files."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import adjustments, followup, movements, sentences
from sojourn.domain.terms import FILE
from sojourn.plans import eligibility
from sojourn.plans.study import Study, publish_table
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.extracts import Extracts


def sentence_states(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid sentence states with their dates, sentence length and penal category."""
    return Study.open(spark, folder, settings).eligibility.sentence_states


def sentence_dates_next_end(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sentence state dates under the legacy and current rules, for reconciliation."""
    study = Study.open(spark, folder)
    return sentences.compare_dating_rules(
        study.extracts["sentence_history"], study.run.files_of("sentence_history")
    )


def last_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the releases on each custody file's latest release date, with a parole flag."""
    study = Study.open(spark, folder)
    return movements.releases_on_last_day(
        study.extracts["movements"], study.run.files_of("movements")
    )


def sentence_states_linked(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``h_situ_penale``: sentence states with their file's release and custody start."""
    return publish_table(spark, folder, eligibility.LINKED_STATES, output, settings)


def eligibility_flags(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legal threshold dates and eligibility flags for each sentence state."""
    return Study.open(spark, folder, settings).eligibility.flagged_states.select(
        "id_situ_penale",
        FILE,
        "dt_situ_penale",
        "dt_next_situ_penale",
        "dt_deuxtiersdepeine",
        "dt_deux_ans_avt",
        "dt_trois_mois_avt",
        "dt_fin_peine",
        "eligible_ap",
        "eligible_lscd",
    )


def eligibility_spells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each custody file's numbered spells of eligibility for an adjustment."""
    return Study.open(spark, folder, settings).eligibility.eligibility_spells.drop(
        "first"
    )


def eligible_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``eligible_ap``: custody files with a single, completed eligibility spell."""
    return publish_table(spark, folder, eligibility.ELIGIBLE_FILES, output, settings)


def custody_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each custody state's adjustment type from its codes."""
    return adjustments.classify_by_codes(Extracts(spark, folder)["custody_history"])


def custody_states(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``h_situ_penit``: custody states of eligible files, dated by their adjustments."""
    return publish_table(spark, folder, eligibility.CUSTODY_STATES, output, settings)


def adjustment_spells(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``situ_penit_ap``: numbered adjustment spells of eligible custody files."""
    return publish_table(spark, folder, eligibility.ADJUSTMENT_SPELLS, output, settings)


def spell_rank_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often custody files have a second or later eligibility or adjustment spell."""
    plan = Study.open(spark, folder, settings).eligibility
    return followup.spell_rank_counts(
        eligibility=plan.eligibility_spells, adjustment=plan.adjustment_spells
    )


def followup_durations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the survival sample: months from eligibility to adjustment or censoring."""
    return Study.open(spark, folder, settings).eligibility.waits.select(
        FILE,
        "spell_no",
        "annee",
        "amenagement",
        "ap",
        "duree_observation",
        "duree_ap",
        "t_months",
    )


def adjustment_completion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count adjustments that last until release, resume or end early, with median durations."""
    study = Study.open(spark, folder, settings)
    return followup.adjustment_completion(
        study.eligibility.adjustment_spells,
        study.eligibility.eligible_files,
        study.run.files_of("custody_history"),
    )
