"""Test benchmark contamination detection against a brute-force sliding-window reference."""

import re
from hashlib import sha256

import duckdb
import pytest

from sojourn.llm import decontamination, queries
from sojourn.llm.decontamination import find_contamination
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string, passage string"


def reference_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(rows: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def check(
    spark, rows: list[tuple], items: list[tuple], size: int = 10, **options
) -> None:
    benchmark_df = spark.createDataFrame(
        [(*item, "in the way") for item in items], ITEMS_SCHEMA
    )
    result_df = find_contamination(
        make_docs_df(spark, rows), benchmark_df, size, **options
    )
    assert_rows_equal(result_df.drop("spans"), reference_overlap(rows, items, size))


def test_merges_overlapping_spans_and_ignores_nine_word_matches(spark):
    item_text = "a b c d e f g h i j k l"
    rows = [
        (1, "x A, b-c d e f g h i J k x c d e f g h i j k l"),
        (2, "a b c d e f g h i x k l"),
    ]
    result_df = find_contamination(
        make_docs_df(spark, rows),
        spark.createDataFrame([(7, item_text, "")], ITEMS_SCHEMA),
    )
    assert_rows_equal(
        result_df, [(1, 23, 21, [(1, 12), (13, 23)], ["7"]), (2, 12, 0, [], [])]
    )


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_handles_small_vocabulary_with_many_partial_matches(spark, shingle_words):
    rows = [(n, random_text(n, n % 90, "a")) for n in range(150)]
    items = [(n, random_text(-n, 3 + n, "a")) for n in range(1, 13)]
    check(spark, rows, items, 6, shingle_words=shingle_words)


def test_shuffle_join_fallback_matches_reference(spark, either_plan):
    passage = random_text(1, 11)
    rows = [
        (n, f"{random_text(n + 10, n % 3)} {passage if n % 2 else ''}")
        for n in range(60)
    ]
    check(spark, rows, [(1, passage), (2, random_text(2, 30))], max_broadcast_bytes=0)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_text_suffix = " ".join(random_text(0, 60_000).split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (10, "École"),
        (9, "twice over"),
        (9, "twice over"),
    ]
    check(
        spark,
        make_edge_case_rows(),
        [*items, (11, "Twice"), (None, "no id"), (12, long_text_suffix)],
    )


def test_handles_empty_input(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])


def test_plan_has_no_python_udfs_or_cross_joins(spark, small_sample, monkeypatch):
    monkeypatch.setattr(decontamination, "checkpoint", lambda df: df)
    plan = get_physical_plan(queries.benchmark_overlap(spark, small_sample))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_overlap_query_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = queries.benchmark_overlap(spark, sample)
    assert_matches_sql(result_df, connection, queries.BENCHMARK_OVERLAP_SQL)
    assert result_df.where("contaminated").count() > 0


def test_overlap_query_counts_and_digests_match_reference(spark, small_sample):
    rows = read_sample_rows(small_sample, "documents", "doc_id", "text")
    items = read_sample_rows(small_sample, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in reference_overlap(rows, items, 10)
    ]
    assert_rows_equal(queries.benchmark_overlap(spark, small_sample), expected)
    assert any(row[-1] for row in expected)
