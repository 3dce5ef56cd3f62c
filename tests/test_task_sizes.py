"""Test that rows per task stay bounded even when the session has too few shuffle partitions."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn import session
from sojourn.domain import adjustments
from sojourn.domain.terms import CUSTODY_ORDER, FILE
from sojourn.operators import joins
from sojourn.operators.grouping import Grouping
from sojourn.plans.ingest import CLEAN_TABLE, clean_custody, ingest_custody
from sojourn.plans.study import Study
from sojourn.queries import eligibility, population
from sojourn.queries.statements import SqlCatalog
from sojourn.settings import DEFAULTS
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.schemas import SCHEMAS
from tests.build import session_conf
from tests.compare import assert_matches_sql, assert_rows_equal, open_extracts
from tests.executed import sum_operator_metric, find_operators

N_ROWS = 600_000
MAX_ROWS_PER_TASK = 250_000


@pytest.fixture
def one_partition(spark) -> Iterator[None]:
    range_sampling_conf = {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": "5000"
    }
    with session_conf(
        spark, {"spark.sql.shuffle.partitions": "1"} | range_sampling_conf
    ):
        yield


def generate_extract(spark, name: str, **column_exprs: str) -> DataFrame:
    """Generate a synthetic extract from SQL expressions over ``id``; other columns are null."""
    return spark.range(N_ROWS).select(
        *(
            F.expr(column_exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name]
        )
    )


def generate_large_history(spark, state: str = "id") -> DataFrame:
    """Generate four consecutive daily states per custody file.

    Rows for which the ``state`` expression has the same value are duplicates.
    """
    date_expr = f"date_add(DATE '2021-01-01', int({state} % 4))"
    return generate_extract(
        spark,
        "custody_history",
        id_situ_penit=state,
        nm_ecrou_init=f"{state} div 4",
        dt_debut_situ_penit=date_expr,
        dt_fin_situ_penit=date_expr,
        cd_etablissement="'north'",
        id_ugc_ref=f"{state} % 1000",
        top_ecroue="1",
        top_heberge="1",
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    return [
        row_count for _, row_count in partition_ids.groupBy("task").count().collect()
    ]


def assert_sorted_in_bounded_files(table_dir: Path, *sort_cols: str) -> None:
    parts = [
        pq.read_table(path, columns=list(sort_cols))
        for path in sorted(table_dir.glob("*.parquet"))
    ]
    combined = pa.concat_tables(parts)
    assert len(combined) == N_ROWS and max(map(len, parts)) <= MAX_ROWS_PER_TASK
    assert combined.equals(
        combined.sort_by([(name, "ascending") for name in sort_cols])
    )


@pytest.mark.parametrize(
    "n_partitions", [1, 8], ids=["too few partitions", "merged partitions"]
)
def test_housed_periods_are_computed_in_bounded_tasks(spark, n_partitions):
    coalesce_conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_conf(spark, coalesce_conf):
        study = Study(Extracts(spark, custody_history=generate_large_history(spark)))
        row_counts = count_rows_per_task(study.housed_periods)
    assert sum(row_counts) == N_ROWS and max(row_counts) <= MAX_ROWS_PER_TASK


def test_cell_versions_are_repaired_in_bounded_tasks_after_one_shuffle(
    spark, one_partition
):
    versions = generate_extract(
        spark, "cells", id_ugc_histo="id", id_ugc="id div 4", date_debut="'2021-01-01'"
    )
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        repaired = Study(Extracts(spark, cells=versions)).topography.repaired_cells
        assert len(find_operators(repaired, "Exchange")) == 1
        row_counts = count_rows_per_task(repaired)
    assert sum(row_counts) == N_ROWS and max(row_counts) <= MAX_ROWS_PER_TASK


def test_cell_capacity_utilisation_matches_sql_with_small_tasks(
    spark, small_sample, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert_matches_sql(
        population.cell_place_use(spark, small_sample),
        open_extracts(small_sample),
        SqlCatalog().standalone("cell_place_use"),
    )


def test_duplicates_are_counted_in_bounded_tasks(spark, one_partition):
    row_counts = count_rows_per_task(clean_custody(generate_large_history(spark)))
    assert sum(row_counts) == N_ROWS and max(row_counts) <= MAX_ROWS_PER_TASK


def test_only_hot_keys_are_preaggregated_before_shuffle(spark):
    history = generate_large_history(spark, state="least(id div 2, 1000)")
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicate_counts = clean_custody(history).select("id_situ_penit", "n_copies")
        assert_rows_equal(
            duplicate_counts, [*((n, 2) for n in range(1000)), (1000, N_ROWS - 2000)]
        )
    n_input_partitions = history.rdd.getNumPartitions()
    assert (
        sum_operator_metric(duplicate_counts, "Exchange", "shuffleRecordsWritten")
        == 2000 + n_input_partitions
    )


def test_large_ingest_writes_sorted_bounded_files(spark, one_partition, tmp_path):
    generate_large_history(spark).write.parquet(str(tmp_path / "in"))
    ingest_custody(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_sorted_in_bounded_files(tmp_path / "out" / CLEAN_TABLE, FILE, *CUSTODY_ORDER)


@pytest.mark.parametrize(
    "most_broadcast", [0, N_ROWS], ids=["bloom filter", "broadcast"]
)
def test_custody_states_are_computed_in_bounded_tasks(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    history = generate_large_history(spark)
    eligible = spark.range(N_ROWS // 4).selectExpr(
        f"string(id) AS {FILE}", "DATE '2022-01-01' AS dt_leveecr"
    )
    coalesce_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_conf(spark, coalesce_conf):
        file_grouping = Grouping.measure(history, FILE)
        row_counts = count_rows_per_task(
            adjustments.custody_states(history, file_grouping, eligible, DEFAULTS)
        )
    assert sum(row_counts) == N_ROWS and max(row_counts) <= MAX_ROWS_PER_TASK


def test_large_table_is_materialised_and_sorted_in_bounded_files(
    spark, one_partition, tmp_path
):
    df = spark.range(N_ROWS)
    output = OutputFolder(spark, str(tmp_path))
    with output.publishing():
        materialised = output.table(
            "t", ["id"], lambda: df, lambda: Grouping.measure(df, "id")
        )
        row_counts = [
            spark.read.parquet(path).count() for path in materialised.inputFiles()
        ]
    assert sum(row_counts) == N_ROWS and max(row_counts) <= MAX_ROWS_PER_TASK
    assert_sorted_in_bounded_files(tmp_path / "t", "id")


def test_custody_states_match_sql_with_small_tasks(spark, small_sample, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        eligibility.custody_states(spark, small_sample),
        open_extracts(small_sample),
        SqlCatalog().standalone("custody_states"),
    )
