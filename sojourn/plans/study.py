"""Entry point that exposes all of the study's tables as attributes of one object."""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sojourn.domain import population
from sojourn.plans import eligibility, evaluation, inquiries, topography, units, wards
from sojourn.plans.base import Run, Table
from sojourn.settings import DEFAULTS, Settings
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder


class Study:
    """The study's tables, built lazily and shared by downstream stages.

    Example:
        >>> study = Study.open(spark, "/data/extracts")
        >>> study.eligibility.followup.groupBy("amenagement").count().show()

    Args:
        extracts: The raw input tables.
        settings: The study's parameters.
        output: The destination for published tables. By default, no tables are written.
        only: The subset of tables to publish. Defaults to all tables.
    """

    def __init__(
        self,
        extracts: Extracts,
        settings: Settings = DEFAULTS,
        output: OutputFolder | None = None,
        only: Collection[Table] | None = None,
    ):
        self.extracts = extracts
        self.settings = settings
        self.run = Run(extracts, settings, output, only)
        self.eligibility = eligibility.EligibilityPlan(self.run)
        self.topography = topography.TopographyPlan(self.run)
        self.wards = wards.WardPlan(self.run, self.eligibility, self.topography)
        self.units = units.UnitPlan(self.run)
        self.evaluation = evaluation.EvaluationPlan(
            self.run, self.topography, self.wards, self.units
        )
        self.inquiries = inquiries.InquiryPlan(
            self.run, self.eligibility, self.topography, self.units
        )

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "Study":
        """Create a study that reads the extracts in ``folder`` and publishes no tables."""
        return cls(Extracts(spark, folder), settings)

    @cached_property
    def housed_periods(self) -> DataFrame:
        """Housing periods per custody file, at day granularity, up to the extraction date."""
        return population.housed_periods(
            self.extracts["custody_history"],
            self.run.files_of("custody_history"),
            self.settings.extraction_date,
        )

    def publish(self, tables: Sequence[Table]) -> None:
        """Build the given tables in order."""
        stages = self.stages() | {evaluation.ANSWERS: lambda: self.evaluation.answers}
        for table in tables:
            stages[table]()

    def stages(self) -> dict[Table, Callable[[], DataFrame]]:
        """Map the twelve published tables to their builder functions, in dependency order."""
        return {
            eligibility.LINKED_STATES: lambda: self.eligibility.linked_states,
            eligibility.ELIGIBLE_FILES: lambda: self.eligibility.eligible_files,
            eligibility.CUSTODY_STATES: lambda: self.eligibility.custody_states,
            eligibility.ADJUSTMENT_SPELLS: lambda: self.eligibility.adjustment_spells,
            eligibility.FOLLOWUP: lambda: self.eligibility.followup,
            topography.FACILITIES: lambda: self.topography.facilities,
            topography.UNIT_LIST: lambda: self.topography.unit_list,
            topography.CATEGORISED_CELLS: lambda: self.topography.categorised_cells,
            topography.CELL_STATES: lambda: self.topography.cell_states,
            wards.CELL_ASSIGNMENTS: lambda: self.wards.assignments,
            wards.WARD_EPISODES: lambda: self.wards.episodes,
            units.FLOW_REPORT: lambda: self.units.report,
        }


def publish_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write one table without publishing its upstream tables, then read it back."""
    out = OutputFolder(spark, output, bucketed=settings.bucketed)
    with out.publishing():
        Study(Extracts(spark, folder), settings, out, only=[table]).publish([table])
    return out.read(table.name)
