"""Data quality checks on the extracts, measuring the reliability and coverage of study results."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sojourn.domain.adjustments import (
    adjustment_by_codes,
    filter_in_custody,
    with_adjustment_in_force,
)
from sojourn.domain.terms import FILE, is_known_cell
from sojourn.functions.dates import OPEN_END_YEAR
from sojourn.functions.logic import as_condition, first_match, is_true, all_not_null
from sojourn.functions.text import PLACEHOLDERS
from sojourn.operators.columns import columns_of_type
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.scans import lead, group_sum
from sojourn.operators.tabulate import union_with_label

# Interval validation rules; each row is counted under the first fault it matches.
INTERVAL_FAULTS = {
    "null_end": "last_day IS NULL",
    "reversed": "last_day < first_day",
    "same_start": "next_start = first_day",
    "unclosed": f"next_start IS NOT NULL AND year(last_day) >= {OPEN_END_YEAR}",
    "overlap": "next_start <= last_day",
    "gap": "datediff(next_start, last_day) > 1",
}


def _count_where(condition: Column | str) -> Column:
    """Sum a frequency table's ``count`` over rows matching the condition, or 0 if none match."""
    return F.zeroifnull(F.sum(F.when(as_condition(condition), F.col("count"))))


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, placeholder, empty, padded and distinct values for each string column."""

    def unpivot_string_columns(df: DataFrame) -> DataFrame:
        string_cols = columns_of_type(df, StringType)
        values = df.unpivot([], string_cols, "column_name", "value").withColumn(
            "count", F.lit(1)
        )
        # Add a zero count per column so that it is still reported when the table is empty.
        zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(string_cols)).alias("column_name"), F.lit(0).alias("count")
        )
        return values.unionByName(zero_counts, allowMissingColumns=True)

    is_placeholder = F.col("value").isin(*PLACEHOLDERS)
    return (
        union_with_label(
            {name: unpivot_string_columns(df) for name, df in tables.items()},
            "table_name",
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            _count_where("value IS NULL").alias("n_null"),
            _count_where(is_placeholder).alias("n_placeholder"),
            _count_where("value = ''").alias("n_empty"),
            _count_where("startswith(value, ' ') OR endswith(value, ' ')").alias(
                "n_padded"
            ),
            F.count_if(~is_placeholder).alias("n_distinct"),
        )
    )


@key_by_key
def interval_faults(
    history: DataFrame, groups: Grouping, start: str, end: str, row_id: str
) -> DataFrame:
    """Return each interval's ``row_id``, start year ``annee`` and ``fault`` (null if valid)."""
    intervals = history.filter(all_not_null(*groups.keys)).select(
        *groups.keys, start, row_id, F.to_date(end).alias("last_day")
    )
    dated = groups.distinct(intervals, [start, row_id]).withColumn(
        "first_day", F.to_date(start)
    )
    fault = first_match(
        *((condition, name) for name, condition in INTERVAL_FAULTS.items())
    )
    return groups.scan(dated, [start, row_id], next_start=lead("first_day")).select(
        F.col(row_id).alias("row_id"),
        F.year("first_day").alias("annee"),
        fault.alias("fault"),
    )


def count_faults(faults: DataFrame) -> DataFrame:
    """Count intervals and each fault type per ``table_name`` and year."""
    return faults.groupBy("table_name", "annee").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("fault") == name).alias(f"n_{name}")
            for name in INTERVAL_FAULTS
        ),
    )


def count_unmatched_rows(
    source: DataFrame, source_key: str, target: DataFrame, target_key: str
) -> DataFrame:
    """Return a single row counting source rows whose key is unknown or missing from the target.

    A string key is unknown if it is null or a placeholder; a numeric key is treated as a cell id.
    Both sides are aggregated to one row per key before being compared.
    """
    is_string = isinstance(source.schema[source_key].dataType, StringType)
    is_known = is_true(
        ~F.col("value").isin(*PLACEHOLDERS) if is_string else is_known_cell("value")
    )
    source_values = source.select(
        F.col(source_key).alias("value"), F.lit(True).alias("in_source")
    )
    target_values = target.select(
        F.col(target_key).alias("value"), F.lit(False).alias("in_source")
    )
    key_counts = (
        source_values.unionByName(target_values)
        .groupBy("value")
        .agg(
            F.count_if("in_source").alias("count"),
            F.bool_and("in_source").alias("unlisted"),
        )
    )
    is_orphan = is_known & F.col("unlisted")
    return key_counts.agg(
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        _count_where(~is_known).alias("n_unknown"),
        _count_where(is_orphan).alias("n_orphans"),
        F.count_if(is_orphan).alias("n_orphan_keys"),
    )


def cell_id_coverage(custody_history: DataFrame) -> DataFrame:
    """Return the count and date range of states with a known id, for each cell id column."""
    id_cols = ("id_ugc_ref", "id_ugc_ref_histo")
    states = custody_history.select(
        "id_situ_penit",
        F.to_date("dt_debut_situ_penit").alias("first_day"),
        F.to_date("dt_fin_situ_penit").alias("last_day"),
        *(is_known_cell(name).alias(name) for name in id_cols),
    )
    summaries = (
        F.struct(
            F.lit(name).alias("id_column"),
            F.count_if(name).alias("n_rows"),
            F.min(F.when(F.col(name), F.col("first_day"))).alias("min_dt"),
            F.max(F.when(F.col(name), F.col("last_day"))).alias("max_dt"),
        )
        for name in id_cols
    )
    return (
        states.distinct()
        .agg(F.array(*summaries).alias("rows"))
        .select(F.inline("rows"))
    )


def find_custody_start_conflicts(custody_start: DataFrame) -> DataFrame:
    """Find files with more than one distinct custody start date."""
    by_file_and_day = custody_start.filter(all_not_null(FILE)).groupBy(
        FILE, F.to_date("dt_ecrou_initial").alias("day")
    )
    return (
        by_file_and_day.count()
        .groupBy(FILE)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("day").alias("n_dates"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .filter("n_dates > 1")
        .withColumn("spread_days", F.datediff("last_date", "first_date"))
    )


def compute_attrition(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct files remaining at each stage and those lost since the previous one."""
    files = union_with_label(
        {name: df.select(FILE) for name, df in stages.items()}, "stage"
    ).distinct()
    counts = [F.count_if(F.col("stage") == name) for name in stages]
    summaries = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            count.alias("n_files"),
            (previous_count - count).alias("n_lost"),
        )
        for stage_no, (name, count, previous_count) in enumerate(
            zip(stages, counts, counts[:1] + counts[:-1], strict=True), start=1
        )
    )
    return files.agg(F.array(*summaries).alias("lines")).select(F.inline("lines"))


def adjustment_rule_agreement(
    custody_history: DataFrame, extraction_date: date
) -> DataFrame:
    """Cross-tabulate the results of the two adjustment rules by year, counting states and files."""
    classified = with_adjustment_in_force(
        filter_in_custody(custody_history), extraction_date
    ).select(
        "id_situ_penit",
        FILE,
        F.year("dt_debut_situ_penit").alias("annee"),
        F.upper(adjustment_by_codes()).alias("by_codes"),
        F.col("amenagement").alias("in_force"),
    )
    counts = (
        classified.fillna("NONE", subset=["by_codes", "in_force"])
        .distinct()
        .groupBy("annee", "by_codes", "in_force")
        .agg(F.count("*").alias("n_states"), F.count_distinct(FILE).alias("n_files"))
    )
    with_totals = Grouping.bounded("annee").scan(
        counts, n_in_year=group_sum("n_states")
    )
    return with_totals.selectExpr(*counts.columns, "n_states / n_in_year AS share")
