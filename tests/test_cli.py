"""Test that the CLI dispatches to each job type."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from sojourn.cli import main
from sojourn.sources.output import read_manifest


@pytest.fixture
def sojourn(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list_shows_query_descriptions(sojourn):
    assert "unit_census: Who is in each unit" in sojourn("list")


def test_query_prints_or_writes_result_with_given_settings(
    sojourn, small_sample, tmp_path
):
    query_args = ("query", "unit_report_labels", "--input", small_sample)
    assert "01 février 2024" in sojourn(*query_args, "--extraction-month", "2402")
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"extraction_date": "2024-08-15"}')
    sojourn(*query_args, "--settings", settings_path, "--output", tmp_path)
    labels = pq.read_table(tmp_path / "unit_report_labels")
    assert set(labels["as_of_text"].to_pylist()) == {"01 août 2024"}


def test_ingest_and_upsert_load_extracts(sojourn, small_sample, tmp_path):
    custody_path, cells_path = (
        f"{small_sample}/{name}.parquet" for name in ("custody_history", "cells")
    )
    assert "reject_reason" in sojourn(
        "ingest", custody_path, "--output", tmp_path / "custody"
    )
    assert "first_date" in sojourn(
        "upsert-cells", cells_path, cells_path, "--output", tmp_path / "cells"
    )
    assert sojourn("superseded", tmp_path / "cells") == ""


def test_stream_processes_pending_inbox_files(sojourn, small_sample, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copyfile(f"{small_sample}/custody_history.parquet", inbox / "first.parquet")
    stream_args = (
        "stream",
        "unit-entries",
        "--inbox",
        inbox,
        "--output",
        tmp_path / "store",
    )
    with pytest.raises(SystemExit):
        sojourn(*stream_args)
    assert "|SAS " in sojourn(*stream_args, "--input", small_sample)


def test_run_writes_bucketed_tables_to_relative_path(
    sojourn, spark, small_sample, tmp_path
):
    job_args = (
        "run",
        "topography",
        "--input",
        small_sample,
        "--output",
        os.path.relpath(tmp_path),
    )
    sojourn(*job_args, "--bucketed")
    assert (
        read_manifest(spark, str(tmp_path / "cellule_etab"))["layout"]["key"]
        == "id_ugc"
    )
    assert pq.read_table(tmp_path / "cellule_etab").num_rows > 0


def test_run_rejects_unknown_start_table(sojourn, small_sample, tmp_path):
    job_args = ("run", "flows", "--input", small_sample, "--output", tmp_path)
    with pytest.raises(ValueError, match="not a published table: stays"):
        sojourn(*job_args, "--start-from", "stays")
