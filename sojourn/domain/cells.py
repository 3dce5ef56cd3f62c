"""Clean cell versions and collapse them into a state history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CELL, CELL_ORDER, FACILITY
from sojourn.functions.logic import is_true, null_if_in, all_not_null
from sojourn.functions.text import get_split_part
from sojourn.operators.columns import clear_placeholders, map_columns
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.history import fill_gaps, state_runs, with_state_dates
from sojourn.operators.scans import lead, group_max, group_size
from sojourn.operators.tabulate import with_subtotals

# Sentinel value for a cell flag that was never set.
UNKNOWN_FLAG = 2

_FLAGS = ("fl_sl", "fl_femme", "fl_mineur")
_DESCRIPTION_COLUMNS = (
    "id_ugc_histo",
    CELL,
    FACILITY,
    "date_debut",
    "date_fin",
    "lc_code",
    "cd_type_hebergement",
    "cd_type_quartier",
    "cd_categ_admin",
    "flag_validite",
    "capa_theo",
    "capa_ope",
)
_STATE_COLUMNS = (
    "lc_code",
    "capa_theo",
    "capa_ope",
    "fl_indisp",
    "fl_hors_capa",
    "cd_categ_admin_red",
    "cd_categ_admin_quartier",
    "cd_categ_admin_place",
    "cd_categ_admin_detenu",
    FACILITY,
    "flag_validite",
)


@key_by_key
def repair_cells(versions: DataFrame, cells: Grouping) -> DataFrame:
    """Clean each cell version and make it consistent with the cell's other versions.

    Design capacity is raised to at least the cell's maximum operational capacity, and unavailable
    cells (``fl_indisp``) get an operational capacity of zero. A missing ward is filled from the
    nearest version, preferring a later one because data quality improved over time.
    """
    cleaned = clear_placeholders(
        versions.select(*_DESCRIPTION_COLUMNS, *_FLAGS, "statut_ugc")
    )
    is_unavailable = is_true("statut_ugc IN ('AI', 'I') OR endswith(lc_code, '_F')")
    flagged = (
        map_columns(cleaned, _FLAGS, lambda flag: null_if_in(flag, [UNKNOWN_FLAG]))
        .fillna(0, subset=["capa_theo", "capa_ope"])
        .select(*_DESCRIPTION_COLUMNS, is_unavailable.alias("fl_indisp"), *_FLAGS)
    )
    deduped = cells.distinct(flagged, CELL_ORDER)
    filled = fill_gaps(
        deduped, cells, CELL_ORDER, "cd_type_quartier", peak=group_max("capa_ope")
    )
    capacity_cols = {
        "capa_theo": F.greatest("capa_theo", "peak"),
        "capa_ope": F.expr("IF(fl_indisp, 0, capa_ope)"),
    }
    return filled.withColumns(capacity_cols).drop("peak")


@key_by_key
def cell_states(
    categorised: DataFrame,
    cells: Grouping,
    facilities: DataFrame,
    *,
    legacy_dates: bool = False,
) -> DataFrame:
    """Collapse each cell's categorised versions into distinct states and join facility columns.

    Each state is dated by its first occurrence, so a recurring state adds no row; ``n`` is the
    cell's state count. Versions with no category or no matching facility are dropped.
    """
    start, row_id = CELL_ORDER
    rule = "next_end_or_own_start" if legacy_dates else "previous_end"
    dated = with_state_dates(categorised, cells, start, "date_fin", row_id, since=rule)
    distinct_states = (
        dated.filter(all_not_null("cd_categ_admin_red"))
        .groupBy(CELL, *_STATE_COLUMNS)
        .agg(F.min(row_id).alias(row_id), F.min("since").alias("date_situ_ugc"))
    )
    return (
        cells.scan(distinct_states, n=group_size())
        .join(facilities, FACILITY)
        .select(
            row_id,
            CELL,
            "date_situ_ugc",
            *_STATE_COLUMNS,
            "n",
            "lc_etab",
            "lc_disp",
            "dt_fermeture",
        )
    )


@key_by_key
def cell_state_runs(repaired: DataFrame, cells: Grouping) -> DataFrame:
    """Return each cell's periods of unchanged ward, operational capacity and availability."""
    state_cols = ["cd_type_quartier", "capa_ope", "fl_indisp"]
    runs = state_runs(repaired, cells, CELL_ORDER, state_cols, first=["date_debut"])
    return cells.scan(
        runs, ["run_no"], valid_until=lead("first.date_debut")
    ).selectExpr(
        CELL,
        "run_no",
        *(f"first.{name}" for name in state_cols),
        "first.date_debut AS valid_from",
        "valid_until",
        "n_rows AS n_versions",
    )


def _capacity_by(states: DataFrame, *group_cols: str) -> DataFrame:
    return with_subtotals(
        states.filter("flag_validite = 'Y' AND NOT fl_indisp"),
        group_cols,
        F.count("*").alias("n_cells"),
        F.sum("capa_theo").alias("capa_theo"),
        F.sum("capa_ope").alias("capa_ope"),
    )


def capacity_by_facility(states: DataFrame) -> DataFrame:
    """Roll up the count and capacity of current available cells by facility and category."""
    return _capacity_by(states, FACILITY, "lc_etab", "cd_categ_admin_red")


def capacity_by_region(states: DataFrame) -> DataFrame:
    """Roll up the count and capacity of current available cells by region, ward and place type."""
    category_cols = {
        "type_quartier": get_split_part("cd_categ_admin_red", 1),
        "type_cellule": get_split_part("cd_categ_admin_red", 2),
    }
    return _capacity_by(states.withColumns(category_cols), "lc_disp", *category_cols)
