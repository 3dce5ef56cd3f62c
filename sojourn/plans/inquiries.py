"""Supplementary analyses: returns to custody, admissions by conduct, and early release records."""

from functools import cached_property

from pyspark.sql import DataFrame

from sojourn.domain import conduct, population, reconciliation, returns, unit_use
from sojourn.domain.terms import FILE
from sojourn.operators.grouping import Grouping
from sojourn.plans import topography
from sojourn.plans.base import Run, Table
from sojourn.plans.eligibility import EligibilityPlan
from sojourn.plans.topography import TopographyPlan
from sojourn.plans.units import UnitPlan
from sojourn.sources.scratch import checkpoint

RETURN_INPUTS = ("custody_history", "custody_start", "movements", "cells", "structures")
MERIT_INPUTS = (
    "custody_history",
    "sentence_history",
    "structures",
    "leave_requests",
    *topography.CELL_INPUTS,
)
EARLY_RELEASE_INPUTS = ("custody_history", "movements", "lscpd_register")

RELEASES = Table("retours_ecrou", (FILE,))
RETURN_RATES = Table("taux_retour", ("annee", "from_unit", "at_month"))
CONDUCT = Table("conduite", (FILE, "dt_marque", "kind"))
MERIT = Table("merite_sas", ("kind", "annee"))
EARLY_RELEASES = Table("lsc_national", (FILE,))


class InquiryPlan:
    """Lazily builds the tables of the three supplementary analyses."""

    def __init__(
        self,
        run: Run,
        eligibility: EligibilityPlan,
        topography: TopographyPlan,
        units: UnitPlan,
    ):
        self._run = run
        self._eligibility = eligibility
        self._topography = topography
        self._units = units
        self._last_day = run.settings.extraction_date

    @cached_property
    def releases(self) -> DataFrame:
        """The released custody files with the linked person and their return-to-custody date."""
        return self._run.stage(RELEASES, self._link_releases, self._few_rows_per_file)

    @cached_property
    def return_rates(self) -> DataFrame:
        """Return-to-custody rates by release year and whether the person stayed in a unit."""
        return self._run.stage(
            RETURN_RATES, lambda: returns.return_rates(self.releases, self._last_day)
        )

    @cached_property
    def conduct(self) -> DataFrame:
        """The dated conduct incidents of each custody file."""
        return self._run.stage(CONDUCT, self._collect_marks, self._few_rows_per_file)

    @cached_property
    def merit(self) -> DataFrame:
        """Unit admissions with and without a recent conduct incident."""
        lookback_days = self._run.settings.conduct_memory_days
        return self._run.stage(
            MERIT,
            lambda: conduct.admission_by_merit(
                self.candidates(), self.conduct, lookback_days
            ),
        )

    @cached_property
    def early_releases(self) -> DataFrame:
        """The custody files with a supervised early release recorded in any source."""
        extracts = self._run.extracts
        return self._run.stage(
            EARLY_RELEASES,
            lambda: reconciliation.reconcile_early_releases(
                extracts["custody_history"],
                extracts["movements"],
                self._units.grants,
                self._last_day,
            ),
        )

    def candidates(self, max_months_left: int = unit_use.MAX_MONTHS_LEFT) -> DataFrame:
        """Return custody files housed on the first of each month, flagged for unit eligibility."""
        run = self._run
        return unit_use.monthly_candidates(
            self._units.marked_history,
            self._eligibility.sentence_states,
            run.files_of("custody_history").including(run.files_of("sentence_history")),
            self._last_day,
            max_months_left,
        )

    def _few_rows_per_file(self) -> Grouping:
        return self._run.files_of("custody_history").summarised()

    def _link_releases(self) -> DataFrame:
        return returns.releases_with_returns(
            self._eligibility.final_releases,
            self._eligibility.custody_starts,
            checkpoint(
                population.link_custody_numbers(self._run.extracts["custody_history"])
            ),
            self._units.marked_history,
            self._last_day,
        )

    def _collect_marks(self) -> DataFrame:
        run = self._run
        history_df = run.extracts["custody_history"]
        grouping = run.files_of("custody_history")
        return conduct.conduct_marks(
            population.housed_periods(
                history_df, grouping, self._last_day, "id_ugc_ref"
            ),
            self._topography.categorised_cells,
            history_df,
            run.extracts["leave_requests"],
        )
