"""Build unit stays and monthly flows from custody states, cells and the release register."""

from functools import cached_property

from pyspark.sql import DataFrame

from sojourn.domain import adjustments, facilities, flows, presence, register, stays
from sojourn.domain.terms import UNIT
from sojourn.plans.base import Run, Table
from sojourn.sources.scratch import checkpoint

INPUTS = ("custody_history", "cells", "structures", "movements", "lscpd_register")

FLOW_REPORT = Table("flux_mensuel", ("is_total", UNIT, "effectifs"))
MATCHED_EXITS = Table("sorties_par_sejour", stays.STAY_KEY)


class UnitPlan:
    """Lazily built tables for the unit flow and exit matching jobs."""

    def __init__(self, run: Run):
        self._run = run

    @cached_property
    def registered(self) -> DataFrame:
        """The registered units."""
        return facilities.get_registered_units(self._run.extracts["structures"])

    @cached_property
    def _unit_lookup(self) -> DataFrame:
        return self._run.lookup(self.registered, "structures")

    @cached_property
    def cells(self) -> DataFrame:
        """The cells that currently belong to a unit."""
        cell_versions_df = self._run.extracts["cells"]
        return presence.unit_cells(
            cell_versions_df, self._unit_lookup, self._run.settings
        )

    @cached_property
    def marked_history(self) -> DataFrame:
        """All custody states, with a flag for those spent in a unit."""
        return presence.flag_unit_states(
            self._run.extracts["custody_history"],
            self.cells,
            self._unit_lookup,
            presence.first_unit_start(self.registered),
            self._run.settings,
        )

    @cached_property
    def presence(self) -> DataFrame:
        """The custody states spent in a registered unit."""
        return presence.build_unit_presence(
            self.marked_history, self._run.files_of("custody_history")
        )

    @cached_property
    def classified_presence(self) -> DataFrame:
        """The ``presence`` states with the adjustment in force on the extraction date."""
        extraction_date = self._run.settings.extraction_date
        return adjustments.with_adjustment_in_force(self.presence, extraction_date)

    @cached_property
    def stays(self) -> DataFrame:
        """Unit stays, with one row per custody file, facility and unit."""
        return checkpoint(stays.build_unit_stays(self.classified_presence))

    @cached_property
    def exits(self) -> DataFrame:
        """Each custody file's first custody state after leaving a unit."""
        return stays.unit_exits(
            self._run.extracts["custody_history"],
            self._run.files_of("custody_history"),
            self.stays,
            self._run.settings.extraction_date,
        )

    @cached_property
    def supervised_releases(self) -> DataFrame:
        """The custody files whose movements show a supervised release from a unit."""
        return stays.supervised_release_files(
            self._run.extracts["movements"], self._run.files_of("movements"), self.stays
        )

    @cached_property
    def grants(self) -> DataFrame:
        """The automatic releases granted in the latest register export."""
        return register.automatic_release_grants(self._run.extracts["lscpd_register"])

    @cached_property
    def outcomes(self) -> DataFrame:
        """The stays with their exit type."""
        df = stays.stay_outcomes(
            self.stays, self.exits, self.grants, self.supervised_releases
        )
        return checkpoint(df)

    @cached_property
    def flows(self) -> DataFrame:
        """Distinct custody file counts per unit, metric and month."""
        return flows.monthly_flows(self.outcomes)

    @cached_property
    def report(self) -> DataFrame:
        """The published monthly flow report."""
        settings = self._run.settings
        return self._run.stage(
            FLOW_REPORT, lambda: flows.build_flow_report(self.flows, settings)
        )

    @cached_property
    def stay_exits(self) -> DataFrame:
        """The first custody state after each stay."""
        exits_df = stays.stay_exits(
            self._run.extracts["custody_history"],
            self._run.files_of("custody_history"),
            self.stays,
            self._run.settings.extraction_date,
        )
        return checkpoint(exits_df)

    @cached_property
    def matched_exits(self) -> DataFrame:
        """The stays with exits, grants and movements matched per stay."""
        return self._run.stage(MATCHED_EXITS, self._match_exits)

    def _match_exits(self) -> DataFrame:
        movements = self._run.extracts["movements"]
        grouping = self._run.files_of("movements")
        supervised_df = checkpoint(
            stays.supervised_release_stays(movements, grouping, self.stays)
        )
        return stays.outcomes_per_stay(
            self.stays, self.stay_exits, self.grants, supervised_df
        )
