"""Read and write semicolon-delimited UTF-8 CSV, the study's spreadsheet exchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sojourn.operators.columns import normalise_names
from sojourn.sources import files
from sojourn.sources.schemas import validate_schema

# Quoted fields may contain delimiters, doubled quotes and newlines; whitespace is significant.
_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read a file or folder of delimited text with ``schema``; empty fields become null.

    Columns are matched by their snake-cased header, so column order and extra columns are
    ignored. A value that cannot be parsed as its declared type fails the job.

    Args:
        spark: The session to read with.
        path: The file or folder.
        schema: The columns to read.
        multi_line: Whether fields may contain line breaks, in which case one task reads each file.
            Otherwise large files are split, and a line break inside a row fails the job.

    Raises:
        SchemaError: If a declared column is missing.
    """
    options = _CSV_OPTIONS | {"multiLine": multi_line}
    header = normalise_names(spark.read.options(**options).csv(path)).columns
    dtypes = {field.name: field.dataType for field in schema}
    csv_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    validate_schema(path, schema, csv_schema)
    reader = spark.read.schema(csv_schema).options(
        mode="FAILFAST", columnPruning=False, **options
    )
    # The generator blocks filter pushdown, which would skip malformed rows before they can fail.
    return reader.csv(path).select(F.inline(F.array(F.struct(*schema.names))))


def write_delimited(
    rows: DataFrame, path: str, *, folder_per: str | None = None
) -> None:
    """Write rows as delimited text, overwriting existing output and preserving row order.

    Args:
        rows: The DataFrame to write.
        path: The output folder, used only by this table.
        folder_per: A column to partition the output by, with one subfolder per value.
    """
    files.check_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)
