"""Build the history of classified cell states from cell versions and code lists."""

from functools import cached_property

from pyspark.sql import DataFrame

from sojourn.domain import categories, cells, facilities
from sojourn.domain.terms import CELL, CELL_ORDER, FACILITY
from sojourn.operators.grouping import Grouping
from sojourn.operators.tabulate import count_by
from sojourn.plans.base import Run, Table

CELL_INPUTS = ("cells", "facility_history", "capacity_history")
INPUTS = (*CELL_INPUTS, "structures", "unit_followup", "category_parameters")

FACILITIES = Table("ref_etab_fl", (FACILITY,))
UNIT_LIST = Table("liste_sas", ("cd_etab_sas",))
CATEGORISED_CELLS = Table("h_cellule_red", (CELL, *CELL_ORDER))
CELL_STATES = Table("cellule_etab", (CELL, "date_situ_ugc", "id_ugc_histo"))
CELL_TABLES = (FACILITIES, CATEGORISED_CELLS, CELL_STATES)


class TopographyPlan:
    """Lazily built tables for the cell topography job."""

    def __init__(self, run: Run):
        self._run = run

    @cached_property
    def facilities(self) -> DataFrame:
        """The facility dimension."""
        extracts = self._run.extracts
        return self._run.stage(
            FACILITIES,
            lambda: facilities.facility_reference(
                extracts["facility_history"], extracts["capacity_history"]
            ),
        )

    @cached_property
    def _facility_lookup(self) -> DataFrame:
        return self._run.lookup(self.facilities, "facility_history")

    @cached_property
    def facility_names(self) -> DataFrame:
        """The facility dimension without its capacity flags, as a lookup table."""
        current_df = facilities.get_current_facilities(
            self._run.extracts["facility_history"]
        )
        return self._run.lookup(current_df, "facility_history")

    @cached_property
    def unit_list(self) -> DataFrame:
        """The registered units with their opening details."""
        extracts = self._run.extracts
        return self._run.stage(
            UNIT_LIST,
            lambda: facilities.unit_list(
                facilities.get_registered_units(extracts["structures"]),
                extracts["unit_followup"],
            ),
        )

    @cached_property
    def category_flags(self) -> DataFrame:
        """The category code list with derived flags."""
        return facilities.category_flags(self._run.extracts["category_parameters"])

    @cached_property
    def repaired_cells(self) -> DataFrame:
        """The cleaned cell versions."""
        return cells.repair_cells(self._run.extracts["cells"], self._run.cells())

    @cached_property
    def placed_cells(self) -> DataFrame:
        """The cell versions enriched with ward, place type and occupants."""
        hospitals = self._run.settings.hospital_facilities
        with_wards_df = categories.with_wards(
            self.repaired_cells, self._facility_lookup, hospitals
        )
        return categories.with_place_types(with_wards_df)

    @cached_property
    def categorised_cells(self) -> DataFrame:
        """The cell versions with their derived category."""
        return self._run.stage(
            CATEGORISED_CELLS,
            lambda: categories.categorise(self.placed_cells),
            self._run.cells,
        )

    @cached_property
    def category_changes(self) -> DataFrame:
        """Cell version counts by recorded and derived category."""
        return count_by(self.categorised_cells, "cd_categ_admin", "cd_categ_admin_red")

    @cached_property
    def cell_states(self) -> DataFrame:
        """Each cell's distinct states."""
        return self._run.stage(
            CELL_STATES,
            lambda: cells.cell_states(
                self.categorised_cells,
                self._run.cells(),
                self._facility_lookup,
                legacy_dates=self._run.settings.legacy_dates,
            ),
            self._run.cells,
        )

    @cached_property
    def states_by_cell(self) -> Grouping:
        """The grouping of ``cell_states`` by cell.

        A reused table is measured directly, since its source extract may no longer be available.
        """
        states_df = self.cell_states
        if (
            self._run.publishes(CELL_STATES)
            and self._run.output.reused[CELL_STATES.name]
        ):
            return Grouping.measure(states_df, CELL)
        return self._run.cells()
