"""Build ward episodes for custody files from the follow-up table and the cell states."""

from functools import cached_property

from pyspark.sql import DataFrame

from sojourn.concurrency import run_concurrently
from sojourn.domain import cohort, curves, facilities, wards
from sojourn.domain.terms import FILE
from sojourn.operators.grouping import Grouping
from sojourn.plans.base import Run, Table
from sojourn.plans.eligibility import EligibilityPlan
from sojourn.plans.topography import TopographyPlan
from sojourn.sources.scratch import checkpoint

INPUTS = ("custody_history", "court_map")

CELL_ASSIGNMENTS = Table("eligible_ugc_penit", (FILE, "date_situ_ugc", "id_situ_penit"))
WARD_EPISODES = Table("eligible_quartier_ap", (FILE, "date_situ_ugc", "episode_no"))
TABLES = (CELL_ASSIGNMENTS, WARD_EPISODES)


class WardPlan:
    """Lazily built tables for the ward link job."""

    def __init__(
        self, run: Run, eligibility: EligibilityPlan, topography: TopographyPlan
    ):
        self._run = run
        self._eligibility = eligibility
        self._topography = topography

    @cached_property
    def assignments(self) -> DataFrame:
        """Dated cell assignments for the custody files that had to wait for an adjustment."""
        return self._run.stage(
            CELL_ASSIGNMENTS,
            lambda: wards.cell_assignments(
                self._run.extracts["custody_history"],
                self._files(),
                self._eligibility.followup,
                legacy_dates=self._run.settings.legacy_dates,
            ),
            self._files,
        )

    @cached_property
    def located(self) -> DataFrame:
        """The assignments with their cell's category and ward type as of the assignment date."""
        assignments_df, ward_history_df = run_concurrently(
            self._run.extracts.spark,
            [
                lambda: self.assignments,
                lambda: checkpoint(
                    wards.build_ward_history(self._topography.cell_states)
                ),
            ],
        )
        cell_grouping = self._run.assigned_cells().including(
            self._topography.states_by_cell
        )
        if cell_grouping.hot and not self._run.publishes(CELL_ASSIGNMENTS):
            # Checkpoint because the join reads its input twice: for hot keys and for the rest.
            assignments_df = checkpoint(assignments_df)
        return wards.ward_at_date(assignments_df, ward_history_df, cell_grouping)

    @cached_property
    def episodes(self) -> DataFrame:
        """Each custody file's ward episodes before any adjustment."""
        return self._run.stage(
            WARD_EPISODES, self._build_episodes, lambda: self._files().summarised()
        )

    @cached_property
    def waits(self) -> DataFrame:
        """Waiting times derived from the ward episodes, for survival analysis."""
        return curves.compute_ward_waiting_times(self.episodes)

    @cached_property
    def all_curves(self) -> DataFrame:
        """The full survival curves by ward, inside and outside units, and by eligibility year."""
        return curves.all_curves(self.waits, self._eligibility.waits)

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort for comparing units with other wards, with one row per custody file."""
        first_year = self._run.settings.first_cohort_year
        return cohort.study_cohort(self.episodes, self._eligibility.waits, first_year)

    def _files(self) -> Grouping:
        return self._run.files_of("custody_history")

    def _build_episodes(self) -> DataFrame:
        courts_df = facilities.build_court_lookup(self._run.extracts["court_map"])
        return wards.build_ward_episodes(
            self.located,
            self._eligibility.followup,
            self._run.lookup(courts_df, "court_map"),
            legacy_dates=self._run.settings.legacy_dates,
        )
