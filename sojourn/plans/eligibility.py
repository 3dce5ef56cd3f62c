"""Build the follow-up of eligible custody files from sentence, custody and movement extracts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain import adjustments, eligibility, followup, movements, sentences
from sojourn.domain.terms import FILE
from sojourn.operators.grouping import Grouping
from sojourn.plans.base import Run, Table

INPUTS = ("sentence_history", "movements", "custody_start", "custody_history")

LINKED_STATES = Table("h_situ_penale", (FILE, "dt_situ_penale", "id_situ_penale"))
ELIGIBLE_FILES = Table("eligible_ap", (FILE,))
CUSTODY_STATES = Table("h_situ_penit", (FILE, "dt_situ_penit", "state_no"))
ADJUSTMENT_SPELLS = Table("situ_penit_ap", (FILE, "dt_dbt_ap", "spell_no"))
FOLLOWUP = Table("suivi_ap", followup.FOLLOWUP_KEY)
TABLES = (LINKED_STATES, ELIGIBLE_FILES, CUSTODY_STATES, ADJUSTMENT_SPELLS, FOLLOWUP)


class EligibilityPlan:
    """Lazily builds the tables of the eligibility job."""

    def __init__(self, run: Run):
        self._run = run

    @property
    def _sentence_files(self) -> Grouping:
        return self._run.files_of("sentence_history")

    @property
    def _custody_files(self) -> Grouping:
        return self._run.files_of("custody_history")

    @cached_property
    def observation_end(self) -> Column:
        """The last date covered by the sentence history."""
        return F.lit(self._run.statistics("sentence_history").figures["dt_max"]).cast(
            "date"
        )

    @cached_property
    def final_releases(self) -> DataFrame:
        """One row per released custody file."""
        return movements.final_releases(self._run.extracts["movements"])

    @cached_property
    def custody_starts(self) -> DataFrame:
        """One row per custody file with a recorded start of custody."""
        return movements.custody_starts(self._run.extracts["custody_start"])

    @cached_property
    def sentence_states(self) -> DataFrame:
        """The valid sentence states."""
        return sentences.sentence_states(
            self._run.extracts["sentence_history"],
            self._sentence_files,
            self.observation_end,
            legacy_dates=self._run.settings.legacy_dates,
        )

    @cached_property
    def linked_states(self) -> DataFrame:
        """The sentence states of custody files with a known start and release."""
        return self._run.stage(
            LINKED_STATES,
            lambda: sentences.link_sentence_states(
                self.sentence_states,
                self._sentence_files,
                self.final_releases,
                self.custody_starts,
            ),
            lambda: self._sentence_files,
        )

    @cached_property
    def flagged_states(self) -> DataFrame:
        """The linked states with their threshold dates and eligibility flags."""
        return eligibility.flag_eligibility(self.linked_states, self._sentence_files)

    @cached_property
    def eligibility_spells(self) -> DataFrame:
        """All eligibility spells."""
        return eligibility.eligibility_spells(self.flagged_states, self._sentence_files)

    @cached_property
    def eligible_files(self) -> DataFrame:
        """The eligible custody files that form the study population."""
        return self._run.stage(
            ELIGIBLE_FILES,
            lambda: eligibility.eligible_files(
                self.eligibility_spells,
                self.observation_end,
                self._run.settings.first_study_year,
            ),
            lambda: self._sentence_files.summarised(),
            shared=True,
        )

    @cached_property
    def custody_states(self) -> DataFrame:
        """The dated custody states of the study population."""
        return self._run.stage(
            CUSTODY_STATES,
            lambda: adjustments.custody_states(
                self._run.extracts["custody_history"],
                self._custody_files,
                self.eligible_files,
                self._run.settings,
            ),
            lambda: self._custody_files,
        )

    @cached_property
    def adjustment_spells(self) -> DataFrame:
        """The sentence adjustment spells of the study population."""
        return self._run.stage(
            ADJUSTMENT_SPELLS,
            lambda: adjustments.adjustment_spells(
                self.custody_states,
                self._custody_files,
                self._run.settings.first_study_year,
            ),
            lambda: self._custody_files,
            shared=True,
        )

    @cached_property
    def followup(self) -> DataFrame:
        """The eligible custody files with their outcomes."""
        return self._run.stage(
            FOLLOWUP, self._build_followup, lambda: self._custody_files
        )

    @cached_property
    def waits(self) -> DataFrame:
        """The survival analysis sample: custody files with a waiting period, and its duration."""
        return followup.with_waiting_times(self.followup)

    def _build_followup(self) -> DataFrame:
        linked_df = followup.link_next_adjustment(
            self.eligible_files, self.adjustment_spells, self._custody_files
        )
        materialised_df = self._run.share(linked_df, self._custody_files)
        return followup.resolve_outcomes(materialised_df, self.observation_end)
