"""Ingest a raw custody extract: clean and deduplicate rows, and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.domain.terms import CUSTODY_ORDER, FILE, is_known_cell
from sojourn.functions.logic import first_match, recode
from sojourn.operators.columns import clear_placeholders, timestamps_to_dates
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.sources.extracts import read_parquet_extract
from sojourn.sources.output import OutputFolder
from sojourn.sources.scratch import checkpoint

CLEAN_TABLE = "custody_clean"
QUARANTINE_TABLE = "custody_quarantine"

# Sentinel years in the suspension date that mean "no suspension".
NO_SUSPENSION_YEARS = (1900, 1990)


@key_by_key
def _deduplicate_with_counts(rows: DataFrame, states: Grouping) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``n_copies``.

    Nearly all rows are unique, so map-side aggregation would only make each task buffer its entire
    input. Rows are counted after the shuffle, except for states with too many rows for one task.
    """
    return (
        states.spread(rows).groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
    )


def clean_custody(history_df: DataFrame) -> DataFrame:
    """Clean and deduplicate custody states, adding ``n_copies`` and ``reject_reason``."""
    is_suspension = ~F.year("dt_suspsl").isin(*NO_SUSPENSION_YEARS)
    cleaned_df = timestamps_to_dates(clear_placeholders(history_df)).withColumns(
        {
            "top_lsc": recode("top_lsc", {"0": 0, "1": 1}),
            "id_ugc_ref": F.when(is_known_cell("id_ugc_ref"), F.col("id_ugc_ref")),
            "dt_suspsl": F.when(is_suspension, F.col("dt_suspsl")),
        }
    )
    reject_reason = first_match(
        (F.isnull(FILE), "no_file"),
        ("dt_fin_situ_penit IS NULL", "no_end"),
        ("dt_fin_situ_penit < dt_debut_situ_penit", "reversed"),
    )
    deduped_df = _deduplicate_with_counts(
        cleaned_df, Grouping.measure(history_df, "id_situ_penit")
    )
    return deduped_df.withColumn("reject_reason", reject_reason)


def ingest_custody(
    spark: SparkSession, input_path: str, output_path: str | None = None
) -> DataFrame:
    """Load raw Parquet files into a clean table and a quarantine table, overwriting both.

    Returns:
        The union of both tables as written; ``reject_reason`` is null for valid rows.

    Raises:
        SchemaError: If a column is missing or has the wrong type. Raised before any write.
    """
    df = checkpoint(
        clean_custody(read_parquet_extract(spark, input_path, "custody_history"))
    )
    valid_df = df.filter("reject_reason IS NULL").drop("reject_reason")
    rejected_df = df.filter("reject_reason IS NOT NULL")
    n_states, n_rejected = df.agg(F.count("*"), F.count("reject_reason")).first()

    out = OutputFolder(spark, output_path)
    clean_df = out.table(
        CLEAN_TABLE,
        [FILE, *CUSTODY_ORDER],
        lambda: valid_df,
        n_rows=n_states - n_rejected,
    )
    quarantine_df = out.table(
        QUARANTINE_TABLE,
        ["reject_reason", "id_situ_penit"],
        lambda: rejected_df,
        n_rows=n_rejected,
    )
    return clean_df.unionByName(quarantine_df, allowMissingColumns=True)
