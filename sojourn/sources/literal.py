"""Small DataFrames built from literal records on the driver."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession,
    schema: StructType,
    records: Iterable[Mapping[str, object]] = (),
) -> DataFrame:
    """Embed records in the query plan, avoiding the Python workers ``createDataFrame`` starts."""
    rows = list(records)
    rows_array = F.from_json(F.lit(json.dumps(rows, default=str)), ArrayType(schema))
    df = spark.range(0, 1, numPartitions=1).select(F.inline(rows_array))
    # Spark optimises away joins and unions with a relation that it knows is empty.
    return df if rows else df.limit(0)
