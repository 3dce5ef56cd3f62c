"""Test the contents of bucketed tables and the shuffles they avoid in later runs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sojourn.operators.grouping import MIN_HOT_ROWS_CONF, Grouping
from sojourn.operators.scans import row_number
from sojourn.plans import eligibility, jobs, topography, wards
from sojourn.plans.study import Study
from sojourn.settings import Settings
from sojourn.sources.buckets import BucketLayout
from sojourn.sources.output import (
    read_manifest,
    read_table,
    write_bucketed_table,
    write_table,
)
from tests.build import session_conf
from tests.compare import assert_rows_equal
from tests.executed import find_operators
from tests.test_handover import STATIC_PLAN_CONF, make_skewed_df
from tests.test_jobs import assert_matches_reference_sql

BUCKETED_SETTINGS = Settings(bucketed=True)
GROUPED_TABLES = (*eligibility.TABLES, *topography.CELL_TABLES[1:], *wards.TABLES)


def files_of(folder: Path, columns) -> list[list[tuple]]:
    parts = (pq.ParquetFile(path).read(columns) for path in folder.glob("*.parquet"))
    return [[tuple(row.values()) for row in part.to_pylist()] for part in parts]


def add_row_numbers(df, groups: Grouping):
    return groups.apart(
        df, lambda part, part_groups: part_groups.scan(part, ["id"], place=row_number())
    )


@pytest.fixture(scope="module")
def resumed(spark, small_sample, tmp_path_factory):
    """Run a bucketed study one table at a time; return its output path and per-table shuffle counts."""
    output = tmp_path_factory.mktemp("study")
    n_shuffles = {}
    original_write = BucketLayout.write

    def count_shuffles_and_write(layout, df, path):
        n_shuffles[Path(path).name] = len(find_operators(df, "Exchange"))
        return original_write(layout, df, path)

    conf = STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": "2"}
    with pytest.MonkeyPatch.context() as patch, session_conf(spark, conf):
        patch.setattr(BucketLayout, "write", count_shuffles_and_write)
        for table in GROUPED_TABLES:
            jobs.whole_study_job(
                spark,
                small_sample,
                str(output),
                BUCKETED_SETTINGS,
                stop_after=table.name,
            )
    return output, n_shuffles


@pytest.fixture(scope="module")
def with_hot_key(spark, tmp_path_factory):
    """Write a skewed bucketed table and return its DataFrame, grouping and output folder."""
    df = make_skewed_df(spark, 9000)
    folder = tmp_path_factory.mktemp("skewed")
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "1000"}):
        groups = Grouping.measure(df, "key")
    write_bucketed_table(df, groups, ["key", "id"], str(folder))
    return df, groups, folder


def test_resumed_stage_shuffles_only_raw_extracts(resumed):
    _, n_shuffles = resumed
    tables = (*eligibility.TABLES, *topography.CELL_TABLES[1:], wards.CELL_ASSIGNMENTS)
    assert [n_shuffles[table.name] for table in tables] == [3, 0, 1, 0, 0, 1, 0, 1]
    assert [n for name, n in n_shuffles.items() if name.startswith("stage-")] == [0]


@pytest.mark.parametrize("table", GROUPED_TABLES, ids=lambda table: table.name)
def test_tables_match_reference_sql_and_files_are_sorted(
    spark, small_sample, resumed, table
):
    folder = resumed[0] / table.name
    assert_matches_reference_sql(read_table(spark, str(folder)), table, small_sample)
    assert all(keys == sorted(keys) for keys in files_of(folder, table.order))


def test_query_uses_existing_buckets_without_bucketed_setting(
    spark, small_sample, resumed
):
    with session_conf(spark, STATIC_PLAN_CONF):
        study = Study.open(spark, small_sample, Settings(tables_from=str(resumed[0])))
        spells = study.eligibility.eligibility_spells
        assert not find_operators(spells, "Exchange")
    assert {Path(file).parent.name for file in spells.inputFiles()} == {"h_situ_penale"}


def test_hot_key_spans_sorted_files_readable_as_plain_parquet(spark, with_hot_key):
    df, _, folder = with_hot_key
    parts = files_of(folder, ["key", "id"])
    assert max(map(len, parts)) < 9000 / 8 and all(
        keys == sorted(keys) for keys in parts
    )
    assert_rows_equal(spark.read.parquet(str(folder)), df.collect())
    assert_rows_equal(read_table(spark, str(folder)), df.collect())


def test_non_hot_keys_need_no_shuffle_in_skewed_table(spark, with_hot_key):
    _, groups, folder = with_hot_key
    with session_conf(spark, STATIC_PLAN_CONF):
        non_hot_df, hot_df = groups.split(
            add_row_numbers(read_table(spark, str(folder)), groups)
        )
        assert not find_operators(non_hot_df, "Exchange")
    assert (non_hot_df.count(), hot_df.count()) == (6000, 3000)


def test_result_is_unchanged_when_hot_keys_change_after_write(spark, with_hot_key):
    df, groups, folder = with_hot_key
    expected = add_row_numbers(df, Grouping.bounded("key")).collect()
    other_key_hash = spark.sql("SELECT xxhash64('17')").first()[0]
    for hot_hashes in (
        groups.hot,
        frozenset(),
        frozenset([other_key_hash]),
        groups.hot | {other_key_hash},
    ):
        assert_rows_equal(
            add_row_numbers(
                read_table(spark, str(folder)), replace(groups, hot=hot_hashes)
            ),
            expected,
        )


def test_overwrite_switches_layout_but_rejects_unrelated_files(spark, tmp_path):
    path = str(tmp_path / "a table")
    groups = Grouping.bounded("id")
    write_table(spark.range(5), path)
    for n_rows in (4, 0, 3):
        write_bucketed_table(spark.range(n_rows), groups, ["id"], path)
        assert read_table(spark, path).count() == pq.read_table(path).num_rows == n_rows
    write_table(spark.range(2), path)
    assert read_table(spark, path).count() == 2
    Path(path, "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_bucketed_table(spark.range(1), groups, ["id"], path)


def test_failed_hot_key_write_leaves_no_manifest(spark, with_hot_key, tmp_path):
    df, groups, _ = with_hot_key
    write_table(df, str(tmp_path))
    non_hot_df, hot_df = groups.split(df)
    failing_df = groups.rejoin(
        non_hot_df, hot_df.filter("assert_true(id < 0, 'lost') IS NULL")
    )
    with pytest.raises(Exception, match="lost"):
        write_bucketed_table(failing_df, groups, ["key", "id"], str(tmp_path))
    assert read_manifest(spark, str(tmp_path)) is None
