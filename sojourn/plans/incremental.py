"""Incrementally update stored tables from new extracts and batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sojourn.domain.followup import FOLLOWUP_KEY
from sojourn.domain.terms import CELL, CELL_ORDER, FACILITY
from sojourn.operators.changes import diff_snapshots
from sojourn.operators.picking import last_per_key
from sojourn.plans.study import Study
from sojourn.sources.keyed_table import KeyedTable
from sojourn.sources.schemas import SCHEMAS
from sojourn.sources.scratch import checkpoint

_FOLLOWUP_SCHEMA = """
    nm_ecrou_init STRING, spell_no INT, qtm_ferme_tacc INT, cd_cp_redr STRING,
    dt_ecrou_initial DATE, dt_fin_peine DATE, dt_dbt_elig DATE, dt_fin_elig DATE,
    dt_dbt_elig_lsc DATE, dt_dbt_elig_lscd DATE, amenagement STRING, top_lsc STRING,
    dt_dbt_ap DATE, dt_fin_ap DATE, ap BOOLEAN, amenagement_mse BOOLEAN"""

_CELL_VERSION_COLUMNS = (
    CELL,
    "id_ugc_histo",
    "date_debut",
    FACILITY,
    "type_quartier",
    "statut_ugc",
    "flag_validite",
    "capa_ope",
)


def open_followup_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the follow-up table that ``refresh_followup`` maintains at ``path``."""
    return KeyedTable(spark, path, FOLLOWUP_KEY, StructType.fromDDL(_FOLLOWUP_SCHEMA))


def open_cells_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of latest cell versions that ``upsert_cell_loads`` maintains at ``path``."""
    schema = StructType([SCHEMAS["cells"][name] for name in _CELL_VERSION_COLUMNS])
    return KeyedTable(spark, path, [CELL], schema.add("first_date", DateType()))


def refresh_followup(study: Study, path: str) -> DataFrame:
    """Sync the stored follow-up table with the study's extracts, creating it if missing.

    A newer extract moves the observation end date, which can affect custody files with no new rows,
    so the follow-up is fully recomputed. Only changed rows are written, as a single table version.

    Returns:
        One row per key in either snapshot, with its ``change_type`` and the old and new values of
        its sentence adjustment and start date.
    """
    table = open_followup_table(study.extracts.spark, path)
    changes_df = checkpoint(
        diff_snapshots(table.read(), study.eligibility.followup, FOLLOWUP_KEY)
    )
    table.merge(
        changes_df.filter("change_type IN ('insert', 'update')").select(
            *FOLLOWUP_KEY, "new.*"
        ),
        deletes=changes_df.filter("change_type = 'delete'"),
    )
    return changes_df.selectExpr(
        *FOLLOWUP_KEY,
        "change_type",
        "old.amenagement AS old_amenagement",
        "new.amenagement AS new_amenagement",
        "old.dt_dbt_ap AS old_dt_dbt_ap",
        "new.dt_dbt_ap AS new_dt_dbt_ap",
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    min_first_date = F.min("first_date").alias("earliest")
    latest_df = last_per_key(versions_df, [CELL], CELL_ORDER, min_first_date)
    return latest_df.select(
        *_CELL_VERSION_COLUMNS, F.col("earliest").alias("first_date")
    )


def upsert_cell_loads(
    spark: SparkSession, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert each cell's latest version into the table at ``path``, one batch at a time.

    Each batch is compared with the stored rows for the same cells and committed atomically.
    Upserts are idempotent and independent of batch order, so an interrupted run can safely resume
    from any earlier batch.

    Returns:
        The table after the last batch, with the earliest start date seen in ``first_date``.
    """
    table = open_cells_table(spark, path)
    for batch in batches:
        versions_df = batch.select(
            *_CELL_VERSION_COLUMNS, F.col("date_debut").alias("first_date")
        )
        incoming_df = checkpoint(_get_latest_versions(versions_df))
        table.merge(
            _get_latest_versions(incoming_df.unionByName(table.rows_for(incoming_df)))
        )
    return table.read()
