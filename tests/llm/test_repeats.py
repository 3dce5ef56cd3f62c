"""Test substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from sojourn.llm import queries, suffix_index
from sojourn.llm.repeats import (
    remove_repeats,
    find_repeated_spans,
    find_docs_with_shared_passages,
)
from sojourn.llm.suffix_index import SuffixIndex
from sojourn.llm.tables import select_keyed_texts
from tests.build import session_conf
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    read_sample_rows,
)


def reference_remove_repeats(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[pos : pos + size]) for pos in range(len(text) - size + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    result = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        repeat_mask = bytearray(len(text))
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            repeat_mask[pos : pos + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        deduped = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        result.append((doc_id, len(text), sum(repeat_mask), spans, deduped))
    return result


def make_texts_with_repeats(seed: int, n_texts: int) -> list[tuple[int, str]]:
    """Generate texts from random noise, periodic runs and substrings of one shared passage."""
    rng = random.Random(seed)
    shared_passage = random_text(0, 12)

    def make_fragment() -> str:
        noise = "".join(rng.choices("ab\0é", k=rng.randint(1, 40)))
        substring = shared_passage[rng.randint(0, 30) :][: rng.randint(10, 50)]
        return rng.choice([noise, noise[:3] * rng.randint(1, 15), substring])

    return [
        (1000 * seed + n, "".join(make_fragment() for _ in range(n % 6)))
        for n in range(n_texts)
    ]


def test_length_threshold_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    long, short, split = (
        random_text(seed, 200)[:size] for seed, size in ((1, 400), (2, 399), (3, 400))
    )
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        split[:200],
        split[200:],
        split,
    ]
    rows = [
        *enumerate([*texts, "x" * 400, "y" * 401]),
        *make_edge_case_rows(),
        *[(None, random_text(9, 99))] * 2,
    ]
    expected = reference_remove_repeats(rows, 400)
    assert [row[2] for row in expected[:9]] == [400, 400, 0, 0, 0, 0, 0, 0, 401]
    assert_rows_equal(remove_repeats(make_docs_df(spark, rows)), expected)


@pytest.mark.parametrize(("min_length", "depth"), [(24, 4), (9, 9)])
def test_incremental_index_finds_all_repeats(spark, tmp_path, min_length, depth):
    rows, level_sizes = [], []
    for seed in range(5):
        index = SuffixIndex(spark, str(tmp_path), min_length, depth)
        index.add(make_docs_df(spark, make_texts_with_repeats(seed, 40)))
        rows += make_texts_with_repeats(seed, 40)
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]
    # This batch size is small enough to split nearly every group across batches.
    spans_df = find_repeated_spans(
        index, select_keyed_texts(make_docs_df(spark, rows)), batch_bytes=300
    )
    expected = [
        (row[0], row[3]) for row in reference_remove_repeats(rows, min_length) if row[3]
    ]
    assert_rows_equal(spans_df.select("doc.doc_id", "spans"), expected)


def test_removes_passage_shared_by_most_documents(spark, either_plan):
    rows = [
        (
            n,
            f"{random_text(n, 5)} {random_text(-1, 30) * (n % 3)} {random_text(n + 500, 5)}",
        )
        for n in range(300)
    ]
    assert_rows_equal(
        remove_repeats(make_docs_df(spark, rows), 50, 8, n_batches=1),
        reference_remove_repeats(rows, 50),
    )


def test_levels_are_merged_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_join = suffix_index._merge_join

    def spy_merge_join(*args):
        plans.append(get_physical_plan(original_join(*args)))
        return original_join(*args)

    monkeypatch.setattr(suffix_index, "_merge_join", spy_merge_join)
    index = SuffixIndex(spark, str(tmp_path), 24, 4)
    for seed in range(2):
        index.add(make_docs_df(spark, make_texts_with_repeats(seed, 10)))
    assert len(plans) == 2
    assert all("SortMergeJoin" in plan and "Exchange" not in plan for plan in plans)
    with pytest.raises(ValueError, match="min_length and depth"):
        SuffixIndex(spark, str(tmp_path))


def test_handles_empty_input(spark):
    assert remove_repeats(make_docs_df(spark, [])).count() == 0


def reference_ids_sharing_ngrams(rows: list[tuple], n_words: int) -> set[int]:
    ids_by_ngram = {}
    for doc_id, text in rows:
        words = (text or "").encode().split() if doc_id is not None else []
        for pos in range(len(words) - n_words + 1):
            ids_by_ngram.setdefault(tuple(words[pos : pos + n_words]), set()).add(
                doc_id
            )
    return set().union(*(ids for ids in ids_by_ngram.values() if len(ids) > 1))


def test_short_passages_are_flagged_only_across_documents(spark):
    short = random_text(1, 51, "a b c")
    shorter = random_text(2, 39)
    rows = [
        (1, f" {short}\n"),
        (2, f"{random_text(3, 70)} {short.replace(' ', '  ')} x"),
        (None, short),
    ]
    rows += [(n, f"{random_text(n, 30)} {n} {shorter} {n}") for n in (4, 5)]
    rows += [
        (6, random_text(6, 80) * 3),
        (6, random_text(6, 80)),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(
        find_docs_with_shared_passages(make_docs_df(spark, rows)), [(1,), (2,)]
    )
    assert_rows_equal(
        find_docs_with_shared_passages(make_docs_df(spark, rows), 3, 3),
        zip(reference_ids_sharing_ngrams(rows, 3)),
    )
    assert find_docs_with_shared_passages(make_docs_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_sample):
    texts = read_sample_rows(small_sample, "documents", "doc_id", "text")
    expected = [
        (
            n,
            size,
            n_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            n_removed > 0,
            n_removed / max(size, 1),
        )
        for n, size, n_removed, spans, deduped in reference_remove_repeats(texts, 400)
    ]
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.repeated_passages(spark, small_sample)
        # Joining spans to texts should shuffle only the spans.
        assert get_physical_plan(result_df).count("Exchange hashpartitioning(doc#") == 1
        assert_rows_equal(result_df.drop("has_shared_passage"), expected)
    flagged_ids = {
        row.doc_id for row in result_df.filter("has_shared_passage").collect()
    }
    assert (
        reference_ids_sharing_ngrams(texts, 51)
        <= flagged_ids
        <= reference_ids_sharing_ngrams(texts, 40)
    )
