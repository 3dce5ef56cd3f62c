"""Test the cuckoo filter against set membership and the dedup index against text comparison."""

import hashlib
import shutil
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from sojourn.llm import cuckoo, exact_dedup, queries
from sojourn.llm.exact_dedup import DuplicateIndex, find_exact_duplicates
from sojourn.sources.buckets import BucketLayout
from tests.build import session_conf
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.executed import find_operators
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
)


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    result = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).digest()
        result += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return result


def assert_index_matches(index: DuplicateIndex, rows: list[tuple]) -> None:
    assert_rows_equal(
        index.groups().drop("digest"),
        [row[:4] for row in reference_duplicate_groups(rows)],
    )


def random_keys(seed: int, n_keys: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, n_keys)


def test_shard_delete_removes_only_given_keys():
    shard = cuckoo.Shard(1024)
    keys = random_keys(0, 3600)
    # Keys that differ only in their highest bits share a fingerprint and buckets.
    keys[1] = keys[0] ^ 1 << 60
    shard.insert(keys)
    assert (
        shard.probe(keys).all() and shard.probe(random_keys(1, 100_000)).mean() < 3e-4
    )
    shard.delete(keys[::2])
    assert shard.probe(keys[1::2]).all() and shard.probe(keys[::2]).sum() == 1
    shard.delete(keys[1::2])
    assert not shard.slots.any()


def test_batch_admit_matches_sequential_admit():
    keys = np.random.default_rng(2).choice(random_keys(2, 40), 200)
    sequential_shard = cuckoo.Shard(16)
    expected = [sequential_shard.admit(keys[i : i + 1])[0] for i in range(len(keys))]
    assert cuckoo.Shard(16).admit(keys).tolist() == expected
    with pytest.raises(OverflowError):
        sequential_shard.insert(random_keys(3, 40))


def test_handles_edge_case_rows_and_large_duplicate_group(spark, either_plan):
    near_duplicates = [
        (1, "Text"),
        (2, "text"),
        (3, "text "),
        (4, "é"),
        (5, "é"),
        (None, "word"),
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        *((n, "a third of all rows") for n in range(100, 400)),
    ]
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(
            find_exact_duplicates(make_docs_df(spark, rows)),
            reference_duplicate_groups(rows),
        )


def test_large_duplicate_group_is_partially_deduplicated_before_shuffle(spark):
    rows_df, texts_df = exact_dedup._assign_row_ids(
        make_docs_df(spark, [(n, "same") for n in range(3000)])
    )
    assert (rows_df.count(), texts_df.count()) == (3000, 3 * 4)


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    assert find_exact_duplicates(make_docs_df(spark, [])).count() == 0
    result_df = DuplicateIndex(spark, str(tmp_path)).contains(
        make_docs_df(spark, [(1, "word")])
    )
    assert_rows_equal(result_df, [(1, False)])


def test_batch_replay_after_stream_failure_is_idempotent(spark, tmp_path, monkeypatch):
    source_dir = str(tmp_path / "inbox")
    index_dir = str(tmp_path / "index")
    add = DuplicateIndex.add
    first_batch = [(1, "old"), (2, None), (2, None)]
    second_batch = [(3, "old"), (4, ""), (None, "new")]

    def add_then_fail(index, docs_df, batch_id):
        add(index, docs_df, batch_id)
        raise RuntimeError("stopped before the stream saved its progress")

    make_docs_df(spark, first_batch).write.parquet(source_dir)
    stream_df = spark.readStream.schema("doc_id long, text string").parquet(source_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(DuplicateIndex, "add", add_then_fail)
        DuplicateIndex(spark, index_dir).follow(stream_df)
    make_docs_df(spark, second_batch).write.parquet(source_dir, "append")
    index = DuplicateIndex(spark, index_dir)
    index.follow(stream_df)
    assert_index_matches(index, first_batch + second_batch)
    with pytest.raises(ValueError, match="batch 0 cannot follow batch 1"):
        index.add(make_docs_df(spark, first_batch), 0)


def test_text_stays_indexed_until_last_document_is_removed(spark, tmp_path):
    index = DuplicateIndex(spark, str(tmp_path))
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, "c")]
    index.add(make_docs_df(spark, rows))
    index.remove(
        make_docs_df(spark, [(2, None), (3, None), (3, None), (99, None), (None, None)])
    )

    index = DuplicateIndex(spark, str(tmp_path))
    assert index.filter.n_keys == 2
    assert_rows_equal(
        index.contains(make_docs_df(spark, rows)),
        [(1, True), (2, True), (3, False), (4, True)],
    )
    index.add(make_docs_df(spark, [(0, "b"), (5, "b"), (6, "c")]))
    assert_index_matches(index, [(1, "a"), (4, "c"), (0, "b"), (5, "b"), (6, "c")])
    assert index.filter.n_keys == 3


@pytest.mark.parametrize("max_load", [0.85, 100], ids=["foreseen", "unforeseen"])
def test_rebuilds_full_filter_from_live_digests(spark, tmp_path, monkeypatch, max_load):
    monkeypatch.setattr(cuckoo, "_MAX_LOAD", max_load)
    index = DuplicateIndex(spark, str(tmp_path), shard_buckets=8)
    rows = [(n, f"text {n % 300}") for n in range(400)]
    index.add(make_docs_df(spark, rows[:60]))
    index.remove(make_docs_df(spark, rows[:10]))
    assert index.filter.n_shards == 8
    index.add(make_docs_df(spark, rows[60:]))
    assert index.filter.n_shards > 8 and index.filter.n_keys == 300
    assert_index_matches(index, rows[10:])


def test_distinguishes_texts_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda text: text.substr(1, 1).cast("binary")
    )
    index = DuplicateIndex(spark, str(tmp_path))
    rows = [(n, random_text(n % 70, 3)) for n in range(160)]
    for batch in (rows[:40], rows[40:]):
        index.add(make_docs_df(spark, batch))
    index.remove(make_docs_df(spark, rows[:100]))
    assert_index_matches(index, rows[100:])
    live_texts = {text for _, text in rows[100:]}
    assert index.filter.n_keys == len({text[0] for text in live_texts})
    assert_rows_equal(
        index.contains(make_docs_df(spark, rows)),
        [(n, text in live_texts) for n, text in rows],
    )


def test_bucketed_join_shuffles_only_filter_hits(spark, tmp_path, monkeypatch):
    index = DuplicateIndex(spark, str(tmp_path))
    plans = []
    checkpoint = exact_dedup.checkpoint
    monkeypatch.setattr(
        exact_dedup,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index.add(make_docs_df(spark, [(n, f"text {n % 5}") for n in range(9)]))
    assert (
        "Bucketed: true" in plans[0] and plans[0].count("hashpartitioning(digest") == 1
    )
    assert_index_matches(index, [(n, f"text {n % 5}") for n in range(9)])


def test_tiered_part_merging_preserves_all_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_PARTS_PER_MERGE", 2)
    rows = [(n, f"text {n % 7 + n // 10}") for n in range(40)]
    part_counts = []
    for start in range(0, 40, 10):
        index = DuplicateIndex(spark, str(tmp_path))
        index.add(make_docs_df(spark, rows[start : start + 10]))
        part_counts.append(
            len(set(map(str, tmp_path.glob("texts-*"))) - set(index.superseded()))
        )
    assert part_counts == [1, 1, 2, 1]
    assert_index_matches(index, rows)
    assert_rows_equal(
        index.contains(make_docs_df(spark, rows)), [(n, True) for n, _ in rows]
    )


def test_compaction_supersedes_all_files_with_removed_texts(
    spark, tmp_path, monkeypatch
):
    index = DuplicateIndex(spark, str(tmp_path / "index"))
    index.compact()
    index.add(make_docs_df(spark, [(1, "stays"), (2, "withdrawn"), (3, None)]))
    index.add(make_docs_df(spark, [(4, "stays"), (5, "new")]))
    index.remove(make_docs_df(spark, [(1, None), (2, None)]))
    stale_index = DuplicateIndex(spark, str(tmp_path / "index"))
    shuffled_columns = []
    write = BucketLayout.write

    def spy_write(layout, df, path):
        shuffled_columns.extend(
            list(op.schema().names()) for op in find_operators(df, "Exchange")
        )
        return write(layout, df, path)

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with monkeypatch.context() as patch, session_conf(spark, conf):
        patch.setattr(BucketLayout, "write", spy_write)
        index.compact()
    assert shuffled_columns and not any(
        "text" in columns for columns in shuffled_columns
    )
    with pytest.raises(RuntimeError, match="has changed"):
        stale_index.superseded()

    ignore_superseded = shutil.ignore_patterns(
        *(Path(directory).name for directory in index.superseded())
    )
    pruned_dir = shutil.copytree(
        tmp_path / "index", tmp_path / "rest", ignore=ignore_superseded
    )
    (part,) = pruned_dir.glob("texts-*")
    assert sorted(pq.read_table(part)["text"].to_pylist()) == ["", "new", "stays"]
    index = DuplicateIndex(spark, str(pruned_dir))
    index.add(make_docs_df(spark, [(6, "withdrawn"), (7, "new")]))
    assert_index_matches(
        index, [(3, None), (4, "stays"), (5, "new"), (6, "withdrawn"), (7, "new")]
    )


def test_identical_texts_query_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    result_df = queries.identical_texts(spark, sample)
    assert_matches_sql(result_df, connection, queries.IDENTICAL_TEXTS_SQL)
    assert not result_df.filter("NOT kept").isEmpty()
