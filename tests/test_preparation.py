"""Tests that prepared deliveries give the same rows and results while avoiding shuffles and scans."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sojourn.cli import main
from sojourn.domain.terms import FILE
from sojourn.operators.grouping import MIN_HOT_ROWS_CONF
from sojourn.plans import base, eligibility, topography
from sojourn.plans.preparation import prepare_delivery
from sojourn.plans.study import Study
from sojourn.queries.catalogue import QUERIES
from sojourn.queries.statements import SqlCatalog
from sojourn.sources.buckets import BucketLayout
from sojourn.sources.extracts import Extracts
from sojourn.sources.output import OutputFolder
from sojourn.sources.prepared import PreparedExtractStore
from sojourn.sources.schemas import SCHEMAS, SchemaError
from tests.build import session_conf
from tests.compare import assert_matches_sql, assert_rows_equal, open_extracts
from tests.executed import find_operators
from tests.test_handover import STATIC_PLAN_CONF
from tests.test_jobs import assert_matches_reference_sql


def make_input_folder(sample_dir: str, folder: Path, *names: str) -> str:
    folder.mkdir()
    for name in names:
        shutil.copyfile(f"{sample_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def truncate_extract(input_dir: str, name: str, n_rows: int) -> None:
    path = f"{input_dir}/{name}.parquet"
    pq.write_table(pq.read_table(path)[:n_rows], path)


def refuse(*arguments, **options):
    raise RuntimeError("this step must not run")


@pytest.fixture(scope="module")
def prepared(spark, small_sample, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    main(["prepare", "--input", small_sample, "--output", output_dir])
    return output_dir


def test_prepare_preserves_schemas_and_rows(spark, small_sample, prepared):
    extracts = Extracts(spark, prepared)
    raw_extracts = open_extracts(small_sample)
    for name, schema in SCHEMAS.items():
        assert extracts[name].schema == schema
        assert_rows_equal(
            extracts[name], raw_extracts.table(name).select(*schema.names).fetchall()
        )


@pytest.mark.parametrize(
    "n_partitions", ["8", "3"], ids=["same session", "resized session"]
)
def test_stages_do_not_shuffle_prepared_input(
    spark, small_sample, prepared, tmp_path, monkeypatch, n_partitions
):
    shuffle_counts = []
    original_write = BucketLayout.write

    def count_shuffles_and_write(layout, df, path):
        shuffle_counts.append(len(find_operators(df, "Exchange")))
        return original_write(layout, df, path)

    monkeypatch.setattr(BucketLayout, "write", count_shuffles_and_write)
    tables = [*eligibility.TABLES, *topography.CELL_TABLES[1:]]
    output = OutputFolder(spark, str(tmp_path), bucketed=True)
    with session_conf(
        spark, STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": n_partitions}
    ):
        Study(Extracts(spark, prepared), output=output).publish(tables)
    assert shuffle_counts == [0] * 8
    for table in (eligibility.FOLLOWUP, topography.CELL_STATES):
        assert_matches_reference_sql(output.read(table.name), table, small_sample)


def test_stored_statistics_are_reused_unless_session_sizing_changes(
    spark, small_sample, prepared, monkeypatch
):
    expected = Study.open(spark, small_sample).run.statistics("sentence_history")
    monkeypatch.setattr(base, "gather_statistics", refuse)
    assert Study.open(spark, prepared).run.statistics("sentence_history") == expected
    with session_conf(spark, {MIN_HOT_ROWS_CONF: "5"}), pytest.raises(
        RuntimeError, match="must"
    ):
        Study.open(spark, prepared).run.statistics("sentence_history")


@pytest.mark.parametrize(
    "name", ["unit_exits", "movement_custody_state", "join_loss_audit"]
)
def test_queries_on_prepared_input_match_reference_sql(
    spark, small_sample, prepared, name
):
    reference_sql = SqlCatalog().standalone(name)
    assert_matches_sql(
        QUERIES[name](spark, prepared), open_extracts(small_sample), reference_sql
    )


@pytest.mark.parametrize(
    "crowded", ["0000000000001", None], ids=["one file", "no file"]
)
def test_hot_key_does_not_skew_bucket_sizes(spark, small_sample, tmp_path, crowded):
    input_dir = make_input_folder(small_sample, tmp_path / "in", *SCHEMAS)
    output_dir = str(tmp_path / "out")
    history = pq.read_table(f"{input_dir}/sentence_history.parquet")
    # Assign the hot key by row id so that duplicate rows stay identical.
    keys = [
        row[FILE] if row["id_situ_penale"] % 3 else crowded
        for row in history.to_pylist()
    ]
    skewed = history.set_column(history.column_names.index(FILE), FILE, pa.array(keys))
    pq.write_table(skewed, f"{input_dir}/sentence_history.parquet")

    with session_conf(spark, STATIC_PLAN_CONF | {MIN_HOT_ROWS_CONF: "100"}):
        extract_path = Path(
            prepare_delivery(spark, input_dir, output_dir)["sentence_history"]
        )
        study = Study.open(spark, output_dir)
        states_df = study.eligibility.sentence_states
        non_skewed_df, _ = study.run.files_of("sentence_history").split(states_df)
        assert not find_operators(non_skewed_df, "Exchange")
    row_counts = [
        pq.read_metadata(part).num_rows for part in extract_path.glob("*.parquet")
    ]
    assert sum(row_counts) == len(keys) and max(row_counts) < len(keys) / 4
    assert_matches_sql(
        states_df, open_extracts(input_dir), SqlCatalog().standalone("sentence_states")
    )


def test_prepare_reprocesses_only_changed_extracts(
    spark, small_sample, tmp_path, monkeypatch
):
    input_dir = make_input_folder(
        small_sample, tmp_path / "in", "movements", "custody_start", "court_map"
    )
    output_dir = str(tmp_path / "out")
    first_paths = prepare_delivery(spark, input_dir, output_dir)
    with monkeypatch.context() as patch:
        patch.setattr(base, "gather_statistics", refuse)
        patch.setattr(PreparedExtractStore, "store", refuse)
        assert prepare_delivery(spark, input_dir, output_dir) == first_paths

    truncate_extract(input_dir, "custody_start", 0)
    Path(input_dir, "court_map.parquet").unlink()
    second_paths = prepare_delivery(spark, input_dir, output_dir)
    assert second_paths["movements"] == first_paths["movements"]
    assert Extracts(spark, output_dir)["custody_start"].count() == 0
    with pytest.raises(SchemaError, match="no such extract"):
        Extracts(spark, output_dir).check(["court_map"])
    superseded_paths = PreparedExtractStore(spark, output_dir).superseded()
    assert superseded_paths == [first_paths["court_map"], first_paths["custody_start"]]


def test_interrupted_prepare_is_atomic_and_resumable(
    spark, small_sample, tmp_path, monkeypatch
):
    names = ("custody_start", "court_map")
    output_dir = str(tmp_path / "out")
    input_dir = make_input_folder(small_sample, tmp_path / "in", *names)
    first_paths = prepare_delivery(spark, input_dir, output_dir)
    for name in names:
        truncate_extract(input_dir, name, 5)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="must not run"
    ):
        patch.setattr(BucketLayout, "write", refuse)
        prepare_delivery(spark, input_dir, output_dir)
    # Simulate a manifest truncated by an interrupted write.
    Path(output_dir, "_deliveries/000000002.json").write_text('{"court_map": ')
    store = PreparedExtractStore(spark, output_dir)
    assert store.current() == first_paths

    complete_path, partial_path = store.superseded()
    second_paths = prepare_delivery(spark, input_dir, output_dir)
    assert (
        second_paths["court_map"] == complete_path
        and second_paths["custody_start"] != partial_path
    )
    assert [Extracts(spark, output_dir)[name].count() for name in names] == [5, 5]


def test_detects_file_added_to_prepared_extract(spark, small_sample, tmp_path):
    input_dir = make_input_folder(small_sample, tmp_path / "in", "movements")
    output_dir = str(tmp_path / "o")
    extract_path = prepare_delivery(spark, input_dir, output_dir)["movements"]
    shutil.copyfile(f"{input_dir}/movements.parquet", f"{extract_path}/late.parquet")
    study = Study.open(spark, output_dir)
    n_rows = 2 * pq.read_metadata(f"{extract_path}/late.parquet").num_rows
    assert (
        study.extracts["movements"].count()
        == study.run.statistics("movements").n_rows
        == n_rows
    )
    assert prepare_delivery(spark, input_dir, output_dir)["movements"] != extract_path


def test_rejects_invalid_delivery_before_writing(spark, small_sample, tmp_path):
    input_dir = make_input_folder(small_sample, tmp_path / "in")
    output_dir = tmp_path / "out"
    with pytest.raises(SchemaError, match="no extract"):
        prepare_delivery(spark, input_dir, str(output_dir))
    shutil.copyfile(f"{small_sample}/cells.parquet", f"{input_dir}/movements.parquet")
    with pytest.raises(SchemaError, match="id_mouvement"):
        prepare_delivery(spark, input_dir, str(output_dir))
    with pytest.raises(ValueError, match="its own folder"):
        prepare_delivery(spark, input_dir, f"{input_dir}/")
    assert not output_dir.exists()
