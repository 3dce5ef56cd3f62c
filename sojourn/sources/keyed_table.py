"""A merge-on-read table that applies each batch of upserts and deletes atomically.

Parquet files cannot be updated in place, so each batch is written as a new numbered version and
committed by writing its manifest. Reads merge these delta layers over the latest full snapshot.
Write cost scales with the size of the changes rather than the table, and lookup cost roughly with
the number of requested keys; see ``key_index``. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.functions.logic import all_of
from sojourn.operators.joins import broadcast_if_small
from sojourn.operators.picking import last_per_key
from sojourn.sources import files, key_index
from sojourn.sources.literal import create_literal_table
from sojourn.sources.output import read_manifest


def _folder(path: str, version: int) -> str:
    return f"{path}/{version:010d}"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name) for name in files.list_names(spark, path) if name.isdigit()]


def _layers(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Return the layer versions that make up the latest committed version, oldest first."""
    for version in reversed(_list_versions(spark, path)):
        is_eligible = before is None or version < before
        if is_eligible and (manifest := read_manifest(spark, _folder(path, version))):
            return manifest["layers"]
    return []


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the old version directories that neither of the last two versions references.

    This module never deletes them: retention is up to the table's owner.
    """
    layers = _layers(spark, path)
    latest = max(layers, default=0)
    in_use = {*layers, *_layers(spark, path, before=latest)}
    return [
        _folder(path, v)
        for v in _list_versions(spark, path)
        if v < latest and v not in in_use
    ]


class KeyedTable:
    """An initially empty table with one row per key. Key comparison is null-safe.

    Writes take an optional ``version``, which must increase with each write. It makes writes
    idempotent: writing the table's current version again is a no-op.

    Args:
        spark: The session used for reads.
        path: The table's dedicated directory.
        key: The primary key columns.
        schema: The full table schema.
        max_layers: Maximum number of layers a read may merge; further writes trigger compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        max_layers: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._schema = schema
        self._max_layers = max_layers

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one preceding version ``before``."""
        return self._overlay([self._layer(version) for version in self._layers(before)])

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows matching ``keys_df``, a checkpointed table of the first or all key columns.

        Files and pages that cannot contain the keys are skipped. Small lookups avoid a shuffle.
        """
        lookup_df = keys_df.select(
            *(name for name in self._key if name in keys_df.columns)
        )
        hashes, lookup_df = key_index.collect_key_hashes(
            lookup_df, self._key[0]
        ), broadcast_if_small(lookup_df)
        layers = (self._layer(version, hashes) for version in self._layers(before))
        return self._overlay(
            [self._match(layer, lookup_df, "left_semi") for layer in layers]
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. A key must not appear in both."""
        changes_df = upserts.select(*self._schema.names, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones_df = deletes.select(*self._key, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        layers = self._layers()
        if len(layers) < self._max_layers:
            self._write(changes_df, version, on_top_of=layers)
            return
        # Retain a layer while it spans more batches than follow it, to rarely rewrite large layers.
        spans = enumerate(pairwise([-1, *layers[:-1]]), start=1)
        n_retained = max(
            (n for n, (lo, hi) in spans if hi - lo > layers[-1] + 1 - hi), default=0
        )
        layers_to_compact = [*map(self._layer, layers[n_retained:]), changes_df]
        if n_retained:
            self._write(
                self._newest(layers_to_compact), version, on_top_of=layers[:n_retained]
            )
        else:
            self.replace(self._overlay(layers_to_compact), version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        snapshot_df = df.select(*self._schema.names, F.lit(False).alias("_deleted"))
        self._write(snapshot_df, version, on_top_of=[])

    def _layers(self, before: int | None = None) -> list[int]:
        return _layers(self._spark, self._path, before)

    def _layer(self, version: int, hashes: list[int] | None = None) -> DataFrame:
        df = key_index.read_by_key_hashes(
            self._spark, _folder(self._path, version), hashes
        )
        return df.select(*self._schema.names, "_deleted")

    def _write(
        self, changes_df: DataFrame, version: int | None, on_top_of: list[int]
    ) -> None:
        latest = max(self._layers(), default=-1)
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"{self._path} is at version {latest}, beyond version {version}"
            )
        if version > latest:
            version_dir = _folder(self._path, version)
            layers = [*on_top_of, version]
            key_index.write_by_hash(
                changes_df, version_dir, self._key[0], layers=layers
            )

    def _match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_keys = [name for name in self._key if name in keys_df.columns]
        lookup_df = keys_df.select(*join_keys).toDF(
            *(f"_wanted_{name}" for name in join_keys)
        )
        join_condition = all_of(
            F.equal_null(name, f"_wanted_{name}") for name in join_keys
        )
        return df.join(lookup_df, join_condition, how)

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        numbered_layers = (
            layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
        )
        changes_df = reduce(DataFrame.unionByName, numbered_layers)
        return last_per_key(changes_df, self._key, ["_layer"]).drop("_layer")

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        if not layers:
            return create_literal_table(self._spark, self._schema)
        df, *deltas = layers
        if deltas:
            changes_df = reduce(DataFrame.unionByName, deltas)
            df = self._match(df, changes_df, "left_anti").unionByName(
                self._newest(deltas)
            )
        return df.filter("NOT _deleted").drop("_deleted")
