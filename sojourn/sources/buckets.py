"""Parquet tables bucketed by a key, to avoid shuffles in windows and joins on that key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.session import estimate_partition_count
from sojourn.sources import files

_MIN_ROWS_PER_BUCKET = 10_000

# Spark puts this before the bucket id in a file name; unbucketed part file names never contain it.
_BUCKET_ID_SEPARATOR = "_"


def estimate_bucket_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Estimate the bucket count for ``n_rows``: one per partition, fewer to avoid small files."""
    conf_limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    limit = min(estimate_partition_count(spark, n_rows or 0), conf_limit)
    if n_rows is None:
        return limit
    return min(
        limit,
        max(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_BUCKET),
    )


@dataclass(frozen=True)
class BucketLayout:
    """Schema and bucketing specification of a Parquet table.

    Attributes:
        spark: The session to read and write with.
        columns: The schema, as a DDL string.
        key: The column hashed to assign each row to a bucket.
        count: The number of buckets.
        order: The sort columns within each bucket; defaults to the key.
    """

    spark: SparkSession
    columns: str
    key: str
    count: int
    order: tuple[str, ...] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, self.key)

    def write(self, partitioned_df: DataFrame, path: str) -> DataFrame:
        """Append rows partitioned by bucket to ``path`` as sorted files, and return the table."""
        with self._as_table(path) as table:
            partitioned_df.write.insertInto(table)
            return self.spark.table(table)

    def read(self, path: str) -> DataFrame:
        """Read the bucketed files at ``path``."""
        with self._as_table(path) as table:
            return self.spark.table(table)

    def read_loose(self, path: str) -> DataFrame:
        """Read only the unbucketed Parquet files at ``path``."""
        all_rows = self.spark.read.schema(self.columns).parquet(path)
        return all_rows.filter(
            ~F.col("_metadata.file_name").contains(_BUCKET_ID_SEPARATOR)
        )

    @contextmanager
    def _as_table(self, path: str) -> Iterator[str]:
        """Temporarily register ``path`` as an external table and yield its name.

        Spark only gets bucketing metadata from a catalogue. Dropping the table keeps its files.
        """
        table = f"buckets_{uuid.uuid4().hex}"
        order = ", ".join(self.order or [self.key])
        self.spark.sql(
            f"CREATE TABLE {table} ({self.columns}) USING parquet "
            f"OPTIONS (compression 'zstd', pathGlobFilter 'part-*{_BUCKET_ID_SEPARATOR}*') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({order}) INTO {self.count} BUCKETS "
            "LOCATION {path}",
            # The catalogue would resolve a relative path against its warehouse directory.
            path=files.qualify_path(self.spark, path),
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
