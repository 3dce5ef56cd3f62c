"""Locate, validate and read the study's raw input extracts."""

import logging
from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sojourn.concurrency import run_concurrently
from sojourn.sources import files
from sojourn.sources.delimited import read_delimited
from sojourn.sources.literal import create_literal_table
from sojourn.sources.output import read_manifest, read_table
from sojourn.sources.prepared import PreparedExtractStore, matches_manifest
from sojourn.sources.schemas import CODES_ONLY, SCHEMAS, SchemaError, validate_schema

logger = logging.getLogger(__name__)

# Exports of the automatic release register are named with this prefix followed by their month.
REGISTER_EXPORT_PREFIX = "LSCPD_Détenus_"


def read_parquet_extract(
    spark: SparkSession, path: str, extract_name: str
) -> DataFrame:
    """Read Parquet data with an extract's declared schema, matching columns case-insensitively.

    Raises:
        SchemaError: If a column has the wrong type or is missing (Spark would return nulls).
    """
    expected = SCHEMAS[extract_name]
    actual = spark.read.parquet(path).schema
    validate_schema(path, expected, actual)
    name_map = {name.lower(): name for name in actual.names}
    schema = StructType(
        [StructField(name_map[field.name], field.dataType) for field in expected]
    )
    return spark.read.schema(schema).parquet(path).toDF(*expected.names)


def read_latest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest register export in a folder, adding its file name as ``nom_fichier``."""
    schema = SCHEMAS["lscpd_register"]
    exports = [
        n
        for n in files.list_names(spark, folder)
        if n.startswith(REGISTER_EXPORT_PREFIX)
    ]
    if not exports:
        return create_literal_table(spark, schema)
    latest_export = max(exports)
    hearings = read_delimited(spark, f"{folder}/{latest_export}", schema[1:])
    return hearings.select(F.lit(latest_export).alias("nom_fichier"), "*")


class Extracts:
    """The extracts of one delivery, each lazily validated and read with its declared schema.

    An extract is ``NAME.parquet`` or ``NAME.csv`` in the folder, as a file or a folder of files.
    The register may also be a folder ``lscpd_register`` of monthly exports. If none exists, reads
    fall back to the table that ``prepare_delivery`` last stored there, preserving its bucketing.

    Args:
        spark: The session to read with.
        folder: The input folder; optional if every extract used is in ``overrides``.
        overrides: DataFrames to use instead of the extracts of the same name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown := sorted(set(overrides) - set(SCHEMAS)):
            raise ValueError(f"unknown extracts: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}
        self._signatures: dict[str, files.FileSignature | None] = {}
        self._receipts: dict[str, dict] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def check(self, names: Iterable[str]) -> None:
        """Validate the named extracts, raising a single ``SchemaError`` that lists all failures."""
        errors = run_concurrently(
            self.spark, (partial(self._fault, name) for name in names)
        )
        if any(errors):
            raise SchemaError("\n".join(filter(None, errors)))

    def signature(self, name: str) -> files.FileSignature | None:
        """Return an extract's file signature, cached on first use; None if overridden or absent."""
        if name not in self._signatures:
            path = None if name in self._given else self._find(name)
            self._signatures[name] = files.signature(self.spark, path) if path else None
        return self._signatures[name]

    def receipt(self, name: str) -> dict:
        """Return a prepared extract's manifest; empty if it was not prepared or has changed."""
        if name not in self._receipts:
            self._receipts[name] = self._valid_receipt(name)
        return self._receipts[name]

    def _valid_receipt(self, name: str) -> dict:
        if (
            name in self._given
            or self._find_delivered(name)
            or name not in self._prepared
        ):
            return {}
        manifest = read_manifest(self.spark, self._prepared[name])
        if matches_manifest(manifest, self.signature(name)):
            return manifest
        logger.warning(
            "%s was moved or changed, and is read as plain files", self._prepared[name]
        )
        return {}

    @cached_property
    def _prepared(self) -> dict[str, str]:
        paths = (
            PreparedExtractStore(self.spark, self._folder).current()
            if self._folder
            else {}
        )
        return {
            name: path for name, path in paths.items() if files.exists(self.spark, path)
        }

    def _find(self, name: str) -> str | None:
        return self._find_delivered(name) or self._prepared.get(name)

    def _find_delivered(self, name: str) -> str | None:
        suffixes = (
            (".parquet", ".csv", "")
            if name == "lscpd_register"
            else (".parquet", ".csv")
        )
        paths = (
            f"{self._folder}/{name}{suffix}" for suffix in suffixes if self._folder
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            validate_schema(name, SCHEMAS[name], self._given[name].schema)
            return self._given[name]
        path = self._find(name)
        if path is None:
            raise SchemaError(
                f"{name}: no such extract in {self._folder or 'the given tables'}"
            )
        if self.receipt(name):
            return read_table(self.spark, path)
        if path.endswith(".parquet"):
            return read_parquet_extract(self.spark, path, name)
        if path.endswith(".csv"):
            has_free_text = name not in CODES_ONLY
            return read_delimited(
                self.spark, path, SCHEMAS[name], multi_line=has_free_text
            )
        return read_latest_export(self.spark, path)

    def _fault(self, name: str) -> str | None:
        try:
            self._opened[name] = self._open(name)
        except SchemaError as error:
            return str(error)
        return None
