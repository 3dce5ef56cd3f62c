"""Tests for raw extract ingestion and incremental table updates."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sojourn.plans.incremental import (
    refresh_followup,
    open_followup_table,
    upsert_cell_loads,
)
from sojourn.plans.ingest import CLEAN_TABLE, QUARANTINE_TABLE, ingest_custody
from sojourn.plans.study import Study
from sojourn.sources.output import read_table
from sojourn.sources.schemas import SCHEMAS, SchemaError
from tests.build import make_custody_state, day, make_extract
from tests.compare import assert_rows_equal, collect_sorted_rows


def write_extract(df, path) -> str:
    df.toDF(*(name.upper() for name in df.columns)).write.parquet(str(path))
    return str(path)


def test_ingest_cleans_counts_duplicates_and_quarantines(spark, tmp_path):
    dirty_fields = {
        "top_lsc": "1",
        "id_ugc_ref": -3,
        "dt_suspsl": "1990-01-01",
        "cd_categ_admin": "(NF)",
    }
    same_day_state = make_custody_state(
        1, "A", "2021-01-01 18:00", "2021-01-01 09:00", **dirty_fields
    )
    raw_df = make_extract(
        spark,
        "custody_history",
        same_day_state,
        same_day_state,
        make_custody_state(2, "NA", "2021-01-01"),
        make_custody_state(3, "B", "2021-01-01"),
        make_custody_state(4, "B", "2021-01-02", "2021-01-01"),
    )
    output_dir = tmp_path / "out"
    ingested_df = ingest_custody(
        spark, write_extract(raw_df, tmp_path / "first"), str(output_dir)
    )
    assert_rows_equal(
        ingested_df.select("id_situ_penit", "n_copies", "reject_reason"),
        [(1, 2, None), (2, 1, "no_file"), (3, 1, "no_end"), (4, 1, "reversed")],
    )
    clean_df = read_table(spark, str(output_dir / CLEAN_TABLE))
    assert clean_df.columns == [*SCHEMAS["custody_history"].names, "n_copies"]
    assert_rows_equal(clean_df.select(*dirty_fields), [(1, None, None, None)])

    ingest_custody(
        spark,
        write_extract(raw_df.filter("id_situ_penit = 1"), tmp_path / "next"),
        str(output_dir),
    )
    assert_rows_equal(read_table(spark, str(output_dir / QUARANTINE_TABLE)), [])


def test_ingest_reports_missing_column(spark, tmp_path):
    input_path = write_extract(
        make_extract(spark, "custody_history").drop("top_evade"), tmp_path / "in"
    )
    with pytest.raises(SchemaError, match="column top_evade is missing"):
        ingest_custody(spark, input_path, str(tmp_path / "out"))


def test_cell_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    def make_batch(*versions):
        columns = ("id_ugc", "id_ugc_histo", "date_debut", "capa_ope")
        return make_extract(
            spark, "cells", *(dict(zip(columns, v, strict=True)) for v in versions)
        )

    batches = [
        make_batch((1, 10, "2020-01-01", 2), (2, 20, "2020-01-01", 1)),
        make_batch((1, 11, "2020-01-01", None)),
        make_batch((1, 12, "2015-01-01", 3), (1, 12, "2015-01-01", 3)),
    ]
    for i, ordered_batches in enumerate(list(permutations(batches))[::2]):
        upsert_cell_loads(spark, ordered_batches[:2], str(tmp_path / str(i)))
        upserted_df = upsert_cell_loads(
            spark, ordered_batches[1:], str(tmp_path / str(i))
        )
        assert_rows_equal(
            upserted_df.select("id_ugc", "id_ugc_histo", "capa_ope", "first_date"),
            [(1, 11, None, day("2015-01-01")), (2, 20, 1, day("2020-01-01"))],
        )


def test_followup_refresh_applies_changes_and_is_idempotent(
    spark, small_sample, tmp_path
):
    study = Study.open(spark, small_sample)
    current_df = study.eligibility.followup
    missing_id, modified_id = [
        file_id for (file_id,) in collect_sorted_rows(current_df, "nm_ecrou_init")[:2]
    ]
    stale_df = current_df.replace(missing_id, "gone", "nm_ecrou_init").withColumn(
        "ap", F.col("ap") != (F.col("nm_ecrou_init") == modified_id)
    )
    followup_table = open_followup_table(spark, str(tmp_path))
    followup_table.replace(stale_df)

    changes_df = refresh_followup(study, str(tmp_path)).filter("change_type <> 'same'")
    assert_rows_equal(
        changes_df.select("nm_ecrou_init", "change_type"),
        [(missing_id, "insert"), (modified_id, "update"), ("gone", "delete")],
    )
    assert followup_table.read().dtypes == current_df.dtypes
    assert_rows_equal(followup_table.read(), collect_sorted_rows(current_df))
    assert_rows_equal(
        refresh_followup(study, str(tmp_path)).filter("change_type <> 'same'"), []
    )
