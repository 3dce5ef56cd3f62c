"""Streaming tests with late and duplicate records, restarting the query after each input file."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sojourn.operators import joins
from sojourn.sources import key_index
from sojourn.sources.output import MANIFEST_FILE
from sojourn.streaming.custody import (
    track_adjustment_runs,
    track_headcount,
    track_unit_entries,
)
from sojourn.streaming.movements import track_last_release, track_monthly_movements
from sojourn.streaming.runner import read_stream
from tests.build import (
    make_custody_state,
    day,
    make_extract,
    make_release,
    session_conf,
    table,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a helper that appends extract records and runs a stream over all available input."""

    def append_and_process(extract_name, run_stream, *records):
        input_dir = str(tmp_path / "inbox")
        make_extract(spark, extract_name, *records).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        return run_stream(
            read_stream(spark, input_dir, extract_name, files_per_batch=1),
            str(tmp_path / "store"),
        )

    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield append_and_process


def test_late_release_does_not_overwrite_newer_release(feed):
    ingest = partial(feed, "movements", track_last_release)
    assert_rows_equal(ingest(make_release(9, None, "2020-01-01")), [])
    ingest(
        make_release(1, "A", "2021-05-01 09:00", "LC"),
        make_release(2, "B", "2021-01-01"),
    )
    latest = ingest(
        make_release(3, "A", "2021-05-01 08:00"),
        make_release(1, "A", "2021-05-01 09:00", "LC"),
        make_release(4, "B", "2021-01-01", None),
    )
    assert_rows_equal(
        latest, [("A", 1, day("2021-05-01"), True), ("B", 4, day("2021-01-01"), None)]
    )


def test_duplicate_movements_are_counted_once(feed):
    ingest = partial(feed, "movements", track_monthly_movements)
    on_time = make_release(
        1, "A", "2021-05-01", dt_modification="2021-05-31 23:00", top_lsc="1"
    )
    missing_type = make_release(2, None, "2021-05-02", cd_type_mouvement=None)
    ingest(on_time, on_time, missing_type)
    counts = ingest(
        on_time, make_release(3, "B", "2021-05-01", dt_modification="2021-06-01")
    )
    assert_rows_equal(
        counts,
        [(day("2021-05-01"), "LIB", 2, 1, 1), (day("2021-05-01"), None, 1, 0, 0)],
    )


def test_movements_are_deduplicated_across_batches_and_replays(feed, monkeypatch):
    def fail_write(*args, **kwargs):
        raise OSError("stopped")

    ingest = partial(feed, "movements", track_monthly_movements)
    first = make_release(1, "A", "2021-05-01")
    second = make_release(2, "B", "2021-05-02")
    with monkeypatch.context() as patch:
        patch.setattr(key_index, "write_by_hash", fail_write)
        for pending_batch in ([first], [first, second]):
            with pytest.raises(StreamingQueryException):
                ingest(*pending_batch)
    assert_rows_equal(ingest(second), [(day("2021-05-01"), "LIB", 2, 0, 0)])


ARRIVALS = [
    make_custody_state(1, "A", "2021-01-01", cd_etablissement="north"),
    make_custody_state(2, "B", "2021-01-01", cd_etablissement="south"),
    make_custody_state(3, "C", "2021-01-01"),
]
CHANGES = [
    make_custody_state(4, "A", "2021-02-01", cd_etablissement="south"),
    make_custody_state(5, "B", "2020-01-01", cd_etablissement="north"),
    make_custody_state(
        6, "C", "2021-02-01", top_heberge=0, cd_motif_hebergement="DDSE"
    ),
]
EXPECTED_HEADCOUNT = [("south", 2, 2, 0), (None, 1, 0, 1)]


def test_headcount_tracks_transfers_and_drops_empty_facilities(feed):
    ingest = partial(feed, "custody_history", track_headcount)
    ingest(*ARRIVALS)
    assert_rows_equal(ingest(*CHANGES, *ARRIVALS), EXPECTED_HEADCOUNT)
    released = make_custody_state(7, "C", "2021-03-01", top_ecroue=0)
    assert_rows_equal(ingest(released), [("south", 2, 2, 0)])


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_partially_written_batch_is_applied_exactly_once(
    feed, monkeypatch, writes_before_stop
):
    ingest = partial(feed, "custody_history", track_headcount)
    ingest(*ARRIVALS)
    original_write = key_index.write_by_hash
    written_paths = []

    def write_then_fail(rows, path, key, **kwargs):
        original_write(rows, path, key, **kwargs)
        written_paths.append(path)
        if len(written_paths) == writes_before_stop:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(key_index, "write_by_hash", write_then_fail)
        ingest(*CHANGES)
    assert_rows_equal(ingest(*ARRIVALS), EXPECTED_HEADCOUNT)


@pytest.mark.parametrize("broadcast_limit", [100, 0], ids=["few cells", "many cells"])
def test_late_arriving_earlier_state_backdates_unit_entry(
    spark, feed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    cells = table(
        spark,
        "id_ugc BIGINT, cd_etablissement STRING, lc_sas STRING",
        [(7, "north", "first"), (7, "north", "second"), (8, "north", None)],
    )
    ingest = partial(
        feed, "custody_history", partial(track_unit_entries, unit_cells=cells)
    )
    unit_location = {"id_ugc_ref": 7, "cd_etablissement": "north"}
    ingest(
        make_custody_state(1, "A", "2023-03-10", **unit_location),
        make_custody_state(
            2, "B", "2023-03-10", id_ugc_ref=8, cd_etablissement="north"
        ),
    )
    entries = ingest(make_custody_state(3, "A", "2023-01-31", **unit_location))
    assert_rows_equal(
        entries, [(unit, day("2023-01-01"), 1) for unit in ("first", "second")]
    )


def test_late_states_split_and_extend_adjustment_runs(feed, either_plan):
    ingest = partial(feed, "custody_history", track_adjustment_runs)
    monitoring_state = make_custody_state(
        1, "A", "2021-01-01", "2021-01-31", cd_motif_hebergement="PSE"
    )
    placement_state = make_custody_state(
        2, "A", "2021-03-01", "2021-03-31", cd_motif_hebergement="PE"
    )
    unrelated_state = make_custody_state(
        3, "B", "2021-01-01", "9999-12-31", cd_amenagement_peine="PE"
    )
    unchanged_run = ("B", 1, "PE_heb", day("2021-01-01"), None, 1)
    assert_rows_equal(
        ingest(monitoring_state, placement_state, unrelated_state),
        [("A", 1, "DDSE", day("2021-01-01"), day("2021-03-31"), 2), unchanged_run],
    )
    runs = ingest(
        monitoring_state,
        make_custody_state(4, "A", "2021-02-01", "2021-02-28"),
        make_custody_state(
            5, "A", "2021-04-01", "2021-04-30", cd_motif_hebergement="PSE"
        ),
    )
    assert_rows_equal(
        runs,
        [
            ("A", 1, "DDSE", day("2021-01-01"), day("2021-01-31"), 1),
            ("A", 2, "PE_nheb", day("2021-03-01"), day("2021-04-30"), 2),
            unchanged_run,
        ],
    )


@pytest.mark.parametrize(
    ("name", "track", "record", "column"),
    [
        ("custody_history", track_headcount, ARRIVALS[0], "top_heberge"),
        ("custody_history", track_adjustment_runs, CHANGES[2], "dt_suspsl"),
        (
            "movements",
            track_last_release,
            make_release(1, "A", "2021-05-01"),
            "tp_source",
        ),
        (
            "movements",
            track_last_release,
            make_release(1, "A", "2021-05-01"),
            "id_mouvement",
        ),
        (
            "movements",
            track_monthly_movements,
            make_release(1, "A", "2021-05-01"),
            "dt_mouvement_reel",
        ),
    ],
)
def test_file_with_missing_column_commits_nothing_until_replaced(
    spark, tmp_path, name, track, record, column
):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    valid_df = make_extract(spark, name, record)
    input_dir.mkdir()
    pq.write_table(valid_df.drop(column).toArrow(), input_dir / "first.parquet")
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        with pytest.raises(
            StreamingQueryException, match=f"first.parquet: column {column} is"
        ):
            track(read_stream(spark, str(input_dir), name), str(store_dir))
        assert not [
            *store_dir.rglob(MANIFEST_FILE),
            *store_dir.glob("progress/commits/0"),
        ]
        pq.write_table(valid_df.toArrow(), input_dir / "first.parquet")
        assert (
            track(read_stream(spark, str(input_dir), name), str(store_dir)).count() == 1
        )
