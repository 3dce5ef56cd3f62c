"""DataFrame transformations and column expressions shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.sources.scratch import new_scratch_path, temporary_folder

# Small row groups bound memory use: a reader batches thousands of rows, but at most one row group.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 1024**2}


def sanitised_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitised ``text``, to avoid conflicts with other columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a join key ``doc`` that works even if ``doc_id`` is null or reused."""
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    return select_texts(docs).select(key.alias("doc"), "text")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once instead of per element in array functions."""
    return F.transform(F.array(value), func)[0]


def replace_byte_ranges(
    data: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace byte ranges of ``data``, in time linear in its length.

    Args:
        data: Binary data.
        spans: Structs with ``start`` and an exclusive ``end``, sorted by start.
        replacement: Returns the string that replaces a span. Overlapping spans use the first
            span's replacement.
    """

    def splice(inputs: Column) -> Column:
        def build_part(gap_start: Column, index: Column) -> Column:
            span = F.get(inputs["spans"], index)
            length = F.coalesce(span["start"], F.length(inputs["data"])) - gap_start
            gap_text = F.substring(inputs["data"], gap_start + 1, length).cast("string")
            part = F.concat_ws(
                "", gap_text, F.when(span.isNotNull(), replacement(span))
            )
            return F.when(length >= 0, part)

        gap_starts = F.array_prepend(F.sort_array(inputs["spans"]["end"]), 0)
        return F.array_join(F.transform(gap_starts, build_part), "").cast("binary")

    return evaluate_once(F.struct(data.alias("data"), spans.alias("spans")), splice)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    merged = (
        flagged.withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def hash_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of ``columns``, ordered by that hash.

    Rows are prefiltered by a hash threshold; otherwise each partition would emit its own top
    ``size`` rows. ``rows`` is read twice.
    """
    row_hash = F.xxhash64(*columns, F.lit("sample"))
    oversample_size = size + 8 * math.sqrt(size) + 16
    candidates = rows.filter(
        row_hash / 2.0**64 + 0.5 <= oversample_size / max(1, rows.count())
    )
    return candidates.orderBy(row_hash).limit(size)


def find_weight_threshold(
    rows: DataFrame, weight: Column, n_bytes: Column, budget: int
) -> float:
    """Return a ``weight`` threshold such that the rows at or above it fit in ``budget`` bytes.

    Weights must be positive. The threshold is 0 if all rows fit, otherwise a power of two. One
    total per power of two is collected to the driver.
    """
    buckets = rows.groupBy(F.floor(F.log2(weight) + 1e-9)).agg(F.sum(n_bytes)).collect()
    for exponent, size in sorted(buckets, reverse=True):
        budget -= size
        if budget < 0:
            return 2.0 ** (exponent + 1)
    return 0.0


def materialise(
    rows: DataFrame, path: str | None = None, **options: object
) -> DataFrame:
    """Write rows to a new Parquet directory, by default in shared scratch, and read them back.

    Unlike a checkpoint, this gives columnar compression and lets later steps prune what they read.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise rows for the duration of a ``with`` block."""
    with temporary_folder(rows.sparkSession, "table") as path:
        yield materialise(rows, path)


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materialises an iteration's next state and deletes the previous one.

    Individual rows may be large. The final state is deleted when the ``with`` block exits.
    """
    with ExitStack() as stack:

        def save_state(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                path = stack.enter_context(temporary_folder(rows.sparkSession, "state"))
                return materialise(rows, path, **_SMALL_ROW_GROUPS)

        yield save_state
