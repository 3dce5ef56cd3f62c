"""Build the evaluation results from the cohort, unit opening dates and leave requests."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain import findings, leave, openings, population
from sojourn.plans.base import Run, Table
from sojourn.plans.topography import TopographyPlan
from sojourn.plans.units import UnitPlan
from sojourn.plans.wards import WardPlan
from sojourn.sources.scratch import checkpoint

INPUTS = (
    "custody_history",
    "cells",
    "structures",
    "unit_followup",
    "leave_requests",
    "movements",
)

ANSWERS = Table("evaluation_sas", ("cd_etablissement", "question"))


class EvaluationPlan:
    """Lazily builds the tables of the evaluation job."""

    def __init__(
        self, run: Run, topography: TopographyPlan, wards: WardPlan, units: UnitPlan
    ):
        self._run = run
        self._topography = topography
        self._wards = wards
        self._units = units

    @cached_property
    def openings(self) -> DataFrame:
        """The opening date of each facility's first unit."""
        history_df = self._run.extracts["custody_history"]
        return checkpoint(
            openings.get_opening_dates(
                self._topography.unit_list, self._units.cells, history_df
            )
        )

    @cached_property
    def panel(self) -> DataFrame:
        """Sentence adjustment rates per facility and quarter."""
        return checkpoint(
            openings.build_quarterly_panel(self._wards.episodes, self.openings)
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort, checkpointed because several downstream tables read it."""
        return checkpoint(self._wards.cohort)

    @cached_property
    def leave_rates(self) -> DataFrame:
        """Leave rates per person-year, inside and outside units."""
        return leave.leave_rates(*self._leave_days_and_counts)

    @cached_property
    def answers(self) -> DataFrame:
        """Results of the three evaluation questions, per facility with a unit and nationally."""
        return self._run.stage(ANSWERS, self._build_answers)

    @cached_property
    def _leave_days_and_counts(self) -> tuple[DataFrame, DataFrame]:
        run = self._run
        grouping = run.files_of("custody_history")
        periods = checkpoint(
            population.housed_periods(
                self._units.marked_history,
                grouping,
                run.settings.extraction_date,
                "in_unit",
            )
        )
        events = leave.build_leave_events(
            run.extracts["leave_requests"], run.extracts["movements"]
        )
        for extract in ("leave_requests", "movements"):
            grouping = grouping.including(run.files_of(extract))
        return leave.days_housed(periods), checkpoint(
            leave.count_events(events, periods, grouping)
        )

    def _build_answers(self) -> DataFrame:
        days_df, counts_df = self._leave_days_and_counts
        totals_df = findings.aggregate_cohort_counts(
            self.cohort, self._wards.episodes
        ).unionByName(
            findings.aggregate_leave_counts(
                days_df, counts_df, self._run.settings.first_cohort_year
            )
        )
        has_granted_leave = counts_df.agg(F.expr("bool_or(kind = 'granted')")).scalar()
        return findings.answers(totals_df, self.openings, has_granted_leave)
