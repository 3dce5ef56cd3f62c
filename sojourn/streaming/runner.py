"""Helpers for reading streams and writing them to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sojourn.sources.keyed_table import KeyedTable
from sojourn.sources.schemas import SCHEMAS
from sojourn.sources.scratch import checkpoint

# Per-type sentinels that never occur in an extract. The reader returns them for missing columns.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column>'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "date": "DATE '8888-02-29'",
    "timestamp_ntz": "TIMESTAMP_NTZ '8888-02-29 08:08:08'",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    extract: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with the extract's schema.

    A file that is missing a schema column fails its batch before anything is written. The stream
    can resume once that file has been replaced with a valid one.
    """
    schema = SCHEMAS[extract]
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in schema
    }
    with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in schema
    ]
    reader = spark.readStream.schema(StructType(with_defaults)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    missing = F.coalesce(
        *(F.when(F.expr(f"{name} = {sentinels[name]}"), name) for name in sentinels)
    )
    error_msg = F.format_string(
        "%s: column %s is missing", F.col("_metadata.file_path"), missing
    )
    # Wrapping each column in a function call strips the default from its metadata.
    row = F.struct(*(F.coalesce(name).alias(name) for name in sentinels))
    validated_row = F.when(missing.isNull(), row).otherwise(F.raise_error(error_msg))
    # Unlike a filter, a generator is not merged with later filters that could preempt the check.
    return reader.parquet(input_dir).select(F.inline(F.array(validated_row)))


def process_available_batches(
    updates: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` with each available micro-batch of new or changed rows and its ID.

    If ``updates`` is an aggregation, ``write_batch`` must fully consume every batch, even a replay
    that it discards. Otherwise Spark does not commit the batch's state.
    """
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates: DataFrame, folder: str, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table and return its contents."""
    table = KeyedTable(
        updates.sparkSession, f"{folder}/table", key_cols, updates.schema
    )
    process_available_batches(
        updates,
        folder,
        lambda batch_df, batch_id: table.merge(checkpoint(batch_df), version=batch_id),
    )
    return table.read()
