"""A store of extracts that are bucketed once and reused across runs.

Each extract is stored in a uniquely named, immutable table. A numbered index file lists the tables
in each delivery, so readers see the previous delivery until the next one is fully written.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators.grouping import Grouping
from sojourn.operators.handover import write_grouped
from sojourn.sources import files
from sojourn.sources.literal import create_literal_table
from sojourn.sources.output import read_manifest, write_manifest

_TABLE_NAME_PATTERN = re.compile(r"(\w+)-[0-9a-f]{32}\.parquet")


class PreparedExtractStore:
    """An append-only store of prepared extracts. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._lists = f"{path}/_deliveries"

    def current(self) -> dict[str, str]:
        """Return each extract's path in the latest committed delivery; empty if there is none."""
        names = reversed(files.list_names(self._spark, self._lists))
        deliveries = (
            files.read_json(self._spark, f"{self._lists}/{name}") for name in names
        )
        latest_delivery = next(filter(None, deliveries), {})
        return {
            extract: f"{self._path}/{table}"
            for extract, table in latest_delivery.items()
        }

    def make_current(self, paths: Mapping[str, str]) -> None:
        """Commit these stored extracts as the current delivery."""
        if paths != self.current():
            version = len(files.list_names(self._spark, self._lists)) + 1
            tables = {
                extract: path.rpartition("/")[2] for extract, path in paths.items()
            }
            files.write_json(self._spark, f"{self._lists}/{version:09d}.json", tables)

    def find(self, extract: str, stamp: str) -> str | None:
        """Return the path of a committed, unmodified table with fingerprint ``stamp``, if any."""
        for path in self._tables(extract):
            manifest = read_manifest(self._spark, path)
            stamp_matches = manifest and manifest["stamp"] == stamp
            if stamp_matches and matches_manifest(
                manifest, files.signature(self._spark, path)
            ):
                return path
        return None

    def store(
        self,
        extract: str,
        df: DataFrame,
        groups: Grouping | None = None,
        sort_cols: Sequence[str] = (),
        **details: object,
    ) -> str:
        """Write a new table, bucketed by ``groups`` if given, and return its path."""
        path = f"{self._path}/{extract}-{uuid.uuid4().hex}.parquet"
        # Write an empty part file before the buckets to preserve the schema if there are no rows.
        initial_df = create_literal_table(self._spark, df.schema) if groups else df
        initial_df.write.parquet(path, compression="zstd")
        if groups:
            details["layout"] = write_grouped(df, groups, sort_cols, path)._asdict()
        write_manifest(df, path, files=files.signature(self._spark, path), **details)
        return path

    def superseded(self) -> list[str]:
        """List tables from earlier or interrupted preparations. Do not call while one runs."""
        in_use = self.current().values()
        return [path for path in self._tables() if path not in in_use]

    def _tables(self, extract: str | None = None) -> list[str]:
        matches = map(
            _TABLE_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._path)
        )
        return [
            f"{self._path}/{m[0]}" for m in matches if m and extract in (None, m[1])
        ]


def matches_manifest(manifest: dict | None, signature: files.FileSignature) -> bool:
    """Return whether a table's files, including their paths, still match its manifest."""
    return manifest is not None and files.FileSignature(*manifest["files"]) == signature
