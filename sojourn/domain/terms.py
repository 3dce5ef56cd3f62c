"""Warehouse column names and codes shared across domain modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifies a custody file: one person's record from entry to release.
FILE = "nm_ecrou_init"
FACILITY = "cd_etablissement"
CELL = "id_ugc"
# Pre-release unit name.
UNIT = "lc_sas"

# Row ids do not follow event order, so histories sort by start with the id as a tie-breaker.
CUSTODY_ORDER = ("dt_debut_situ_penit", "id_situ_penit")
CELL_ORDER = ("date_debut", "id_ugc_histo")

# Current source system. Legacy systems hold conflicting copies of the same events.
LIVE_SOURCE = "GENESIS"
# Ward code for pre-release units.
UNIT_WARD = "SAS"
# Matches the category prefix of a remand ward, in a dedicated or mixed facility.
REMAND_CATEGORY = "^Q?MA"
# Cell ids at or below this value are sentinels for an unknown cell.
UNKNOWN_CELL = -3


def from_live_source() -> Column:
    """Check whether a sentence state or movement comes from the current source system."""
    return F.col("tp_source") == LIVE_SOURCE


def is_known_cell(cell_id_col: str) -> Column:
    """Check whether the column holds a real cell id rather than a sentinel."""
    return F.col(cell_id_col) > UNKNOWN_CELL
