"""Tables updated incrementally from the stream of custody states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.domain.adjustments import (
    adjustment_by_codes,
    filter_in_custody,
    is_serving_outside,
)
from sojourn.domain.terms import CELL, CUSTODY_ORDER, FACILITY, FILE, UNIT
from sojourn.functions.dates import end_date_or_null
from sojourn.functions.logic import all_not_null
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.history import spells
from sojourn.operators.joins import join_lookup
from sojourn.operators.picking import last_per_key
from sojourn.sources.keyed_table import KeyedTable
from sojourn.sources.scratch import checkpoint
from sojourn.streaming.counts import IncrementalCounts, upsert_and_update_counts
from sojourn.streaming.runner import process_available_batches

_RUN_KEY = [FILE, "run_no"]
_RUN_SCHEMA = """nm_ecrou_init STRING, run_no INT, amenagement STRING,
    start_date DATE, end_date DATE, n_states BIGINT"""


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, [FILE], CUSTODY_ORDER)


def track_headcount(states: DataFrame, folder: str) -> DataFrame:
    """Process available batches and return the current custody headcount per facility."""
    in_custody = F.expr("top_ecroue = 1")
    updates = states.filter(all_not_null(FILE)).select(
        FILE,
        *CUSTODY_ORDER,
        FACILITY,
        in_custody.alias("held"),
        (in_custody & F.expr("top_heberge = 1")).alias("housed"),
        (in_custody & is_serving_outside()).alias("outside"),
    )
    latest_states = KeyedTable(
        states.sparkSession, f"{folder}/rows", [FILE], updates.schema
    )
    counts = IncrementalCounts(
        updates,
        f"{folder}/table",
        [FACILITY],
        n_files=F.col("held"),
        n_housed=F.col("housed"),
        n_outside=F.col("outside"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_and_update_counts(
            batch_df, batch_id, _get_latest_states, latest_states, counts
        )

    process_available_batches(updates, folder, write_batch)
    return counts.read()


def _get_first_entries(stays: DataFrame) -> DataFrame:
    return stays.groupBy(FILE, UNIT).agg(F.min("month_start").alias("month_start"))


def track_unit_entries(
    states: DataFrame, folder: str, unit_cells: DataFrame
) -> DataFrame:
    """Process available batches and return the number of first entries per unit and month.

    ``unit_cells`` must not change between runs that use the same folder.
    """
    join_keys = ["id_ugc_ref", FACILITY]
    renamed_cells = unit_cells.select(CELL, FACILITY, UNIT).toDF(*join_keys, UNIT)
    cell_lookup = checkpoint(renamed_cells.dropna().distinct())
    month = F.trunc("dt_debut_situ_penit", "month").alias("month_start")
    updates = states.filter(all_not_null(FILE)).select(FILE, *join_keys, month)
    template_df = _get_first_entries(updates.join(cell_lookup, join_keys))
    entries = KeyedTable(
        states.sparkSession, f"{folder}/rows", [FILE, UNIT], template_df.schema
    )
    counts = IncrementalCounts(
        template_df, f"{folder}/table", [UNIT, "month_start"], n_files=F.lit(True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_and_update_counts(
            join_lookup(batch_df, cell_lookup, join_keys),
            batch_id,
            _get_first_entries,
            entries,
            counts,
        )

    process_available_batches(updates, folder, write_batch)
    return counts.read()


@key_by_key
def _build_adjustment_runs(states: DataFrame, files: Grouping) -> DataFrame:
    runs = spells(
        states,
        files,
        CUSTODY_ORDER,
        "amenagement IS NOT NULL",
        first=["amenagement", "dt_debut_situ_penit"],
        last=["end_date"],
    )
    return runs.selectExpr(
        *_RUN_KEY,
        "first.amenagement",
        "date(first.dt_debut_situ_penit) AS start_date",
        "last.end_date",
        "n_rows AS n_states",
    )


def track_adjustment_runs(states: DataFrame, folder: str) -> DataFrame:
    """Process available batches and return the sentence adjustment runs of each custody file.

    A late-arriving state can split a run or renumber later ones, so the state history is stored
    too. Each batch looks up the history of the affected custody files and recomputes their runs.
    """
    classified = filter_in_custody(states).select(
        FILE,
        *CUSTODY_ORDER,
        end_date_or_null("dt_fin_situ_penit").alias("end_date"),
        adjustment_by_codes().alias("amenagement"),
    )
    spark = states.sparkSession
    runs = KeyedTable(
        spark, f"{folder}/table", _RUN_KEY, StructType.fromDDL(_RUN_SCHEMA)
    )
    history = KeyedTable(
        spark, f"{folder}/rows", [FILE, "id_situ_penit"], classified.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(batch_df.distinct())
        history.merge(incoming, version=batch_id)
        affected_keys = checkpoint(incoming.select(FILE).distinct())
        affected_states = checkpoint(history.rows_for(affected_keys))
        new_runs = checkpoint(
            _build_adjustment_runs(
                affected_states, Grouping.measure(affected_states, FILE)
            )
        )
        old_runs = runs.rows_for(affected_keys, before=batch_id)
        runs.merge(
            new_runs,
            deletes=old_runs.join(new_runs, _RUN_KEY, "left_anti"),
            version=batch_id,
        )

    process_available_batches(classified, folder, write_batch)
    return runs.read()
