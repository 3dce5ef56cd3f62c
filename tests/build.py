"""Helpers for building small test DataFrames."""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType

from sojourn.sources.schemas import SCHEMAS

day = date.fromisoformat


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(value, str) and isinstance(data_type, DateType):
        return day(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def _from_records(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    typed = [
        {name: _coerce_value(r[name], schema[name].dataType) for name in r}
        for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples. Dates and timestamps may be ISO strings."""
    schema = StructType.fromDDL(schema_ddl)
    return _from_records(
        spark, schema, (dict(zip(schema.names, r, strict=True)) for r in rows)
    )


def make_extract(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    """Build an extract from partial records. Omitted columns are null."""
    return _from_records(spark, SCHEMAS[name], records)


def make_custody_state(
    row_id: int,
    file_id: str | None,
    start: str,
    end: str | None = None,
    **overrides: object
) -> dict:
    """Build a custody history record, in custody and housed by default."""
    base_fields = {
        "id_situ_penit": row_id,
        "nm_ecrou_init": file_id,
        "dt_modification": start,
    }
    dates = {"dt_debut_situ_penit": start, "dt_fin_situ_penit": end}
    return base_fields | dates | {"top_ecroue": 1, "top_heberge": 1} | overrides


def make_release(
    row_id: int,
    file_id: str | None,
    time: str,
    reason: str | None = "FPEINE",
    **overrides: object
) -> dict:
    """Build a movement record, a release by default."""
    base_fields = {
        "id_mouvement": row_id,
        "nm_ecrou_init": file_id,
        "tp_source": "GENESIS",
    }
    type_codes = {"cd_type_mouvement": "LIB", "cd_nature_mouvement": "LEVECR"}
    details = {
        "cd_motif_mouvement": reason,
        "dt_mouvement_reel": time,
        "dt_modification": time,
    }
    return base_fields | type_codes | details | overrides


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of a report from its semicolon-delimited CSV part files."""
    parts = (
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("*.csv"))
    )
    return [row for lines in parts for row in csv.DictReader(lines, delimiter=";")]


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
