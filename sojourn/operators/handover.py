"""Bucketed storage between stages, so that the next stage reads rows already partitioned by key.

Non-hot keys are bucketed. A hot key would skew its bucket, so its rows go to unbucketed files of
even size. All are Parquet files in one directory, which any other reader sees as a single table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.sources.buckets import BucketLayout, estimate_bucket_count
from sojourn.sources.scratch import new_scratch_path


class Layout(NamedTuple):
    """JSON-serialisable bucketing metadata for a stored table.

    Attributes:
        key: The bucketing column.
        n_buckets: The number of buckets.
        hot: Hashes of the hot keys, which are stored in unbucketed files.
    """

    key: str
    n_buckets: int
    hot: list[int]


def _build_bucket_spec(
    rows: DataFrame, groups: Grouping, order: Sequence[str] = ()
) -> BucketLayout:
    spark, (key,) = rows.sparkSession, groups.keys
    n_buckets = groups.n_buckets or estimate_bucket_count(spark, groups.n_rows)
    return BucketLayout(
        spark, rows.schema.toNullable().toDDL(), key, n_buckets, tuple(order)
    )


@key_by_key
def hand_over(rows: DataFrame, groups: Grouping) -> DataFrame:
    """Materialise rows to a bucketed scratch table so windows and joins on the key need no shuffle.

    Rows derived from such a table are already partitioned by bucket, so writing them needs no
    shuffle either. Rows of hot keys are written in their existing slices.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "stage")
    if groups.only_hot:
        rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)
    bucket_spec = _build_bucket_spec(rows, groups)
    return bucket_spec.write(bucket_spec.deal(rows), path)


def write_grouped(
    rows: DataFrame, groups: Grouping, order: Sequence[str], path: str
) -> Layout:
    """Write bucketed rows to an empty table for later runs. Each file is sorted by ``order``.

    Hot keys are range-partitioned by ``order``, the only shuffle needed for already grouped rows.
    """
    bucket_spec = _build_bucket_spec(rows, groups, order)
    non_hot_df, hot_df = groups.split(rows) if groups.hot else (rows, None)
    bucket_spec.write(bucket_spec.deal(non_hot_df), path)
    if groups.hot:
        partitioned = hot_df.select(*rows.columns).repartitionByRange(
            groups.n_slices, *order
        )
        partitioned.sortWithinPartitions(*order).write.parquet(
            path, "append", compression="zstd"
        )
    return Layout(bucket_spec.key, bucket_spec.count, sorted(groups.hot))


def read_grouped(
    spark: SparkSession, path: str, schema: StructType, layout: Layout
) -> DataFrame:
    """Read a table written by ``write_grouped``, from any session.

    Steps that use the same hot keys do not shuffle the non-hot rows. If other keys have become
    hot since the write, the steps split the rows again and give the same result.
    """
    bucket_spec = BucketLayout(
        spark, schema.toNullable().toDDL(), layout.key, layout.n_buckets
    )
    if not layout.hot:
        return bucket_spec.read(path)
    stored_groups = Grouping((layout.key,), frozenset(layout.hot))
    return stored_groups.rejoin(bucket_spec.read(path), bucket_spec.read_loose(path))
