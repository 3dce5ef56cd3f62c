"""Test tokenizer alignment against whole-document encoding with tokenizers and SentencePiece."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sojourn.llm import alignment, queries
from sojourn.llm.tokenizer_pair import TokenizerPair
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    text_strategy,
)


@pytest.fixture(scope="module")
def paths(byte_tokenizer, piece_tokenizer) -> tuple[str, str]:
    return byte_tokenizer, piece_tokenizer


@cache
def libraries(a_path: str, b_path: str) -> tuple:
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return (
        a_tokenizer,
        SentencePieceProcessor(model_file=b_path),
        TokenizerPair(a_path, b_path),
    )


def reference_token_groups(
    text: str | None, paths: tuple
) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer, _ = libraries(*paths)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # In the byte-level alphabet, each character of a token represents one byte.
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_by_end | b_by_end):
        for token_ids, id_by_end in zip(groups[-1], (a_by_end, b_by_end)):
            token_ids += [id_by_end[end]] if end in id_by_end else []
        if end in a_by_end and end in b_by_end:
            groups.append(([], []))
    return groups[:-1]


def reference_alignment(
    rows: list[tuple], paths: tuple
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected document rows (metrics and token groups) and token pair rows."""
    doc_groups = [reference_token_groups(text, paths) for _, text in rows]
    doc_links = [
        [link for group in groups for link in product(*group)] for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    documents = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    return documents, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(text_strategy | st.text(" ▁\r\n;a1."), min_size=1, max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(paths, texts):
    expected = [reference_token_groups(text, paths) for text in texts]
    for side, tokens in enumerate(libraries(*paths)[2].align(pa.array(texts))):
        ids_per_group = [group[side] for groups in expected for group in groups]
        assert tokens.ids.tolist() == sum(ids_per_group, [])
        assert (tokens.closes.nonzero()[0] + 1).tolist() == list(
            accumulate(map(len, ids_per_group))
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**24, 2000, 0], ids=["all", "some", "none"]
)
def test_edge_cases_match_reference_at_any_broadcast_limit(
    spark, paths, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_BYTES", broadcast_bytes)
    duplicates = [(n, random_text(n % 3, 40)) for n in range(30)]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (50, "a ▁ that B reads as a blank"),
        (51, "ha" * 300),
    ]
    expected_docs, expected_pairs = reference_alignment(rows, paths)
    aligned = alignment.align_tokenizers(make_docs_df(spark, rows), *paths)
    assert aligned.texts.count() == len({text or "" for _, text in rows})
    assert_rows_equal(aligned.pairs, expected_pairs)
    assert_rows_equal(
        aligned.per_document(aligned.measures().join(aligned.groups(), "text_id")),
        expected_docs,
    )
    assert expected_docs[-2] == (50, 0, 0, 0, 0, 0, 0, "")


def test_incremental_alignment_encodes_only_new_texts(
    spark, paths, tmp_path, monkeypatch
):
    first_batch = [
        *make_edge_case_rows(),
        *((n, random_text(n % 3, 40)) for n in range(9)),
    ]
    second_batch = [
        (100, None),
        (2000, "twice over"),
        *((n, random_text(n % 5, 40)) for n in range(20, 60)),
    ]
    alignment.align_tokenizers(make_docs_df(spark, first_batch), *paths).write(
        str(tmp_path)
    )
    stored = alignment.Alignment.read(spark, str(tmp_path))
    encoded_texts = []
    map_batches = alignment.map_batches

    def spy_map_batches(df, *args):
        if "text" in df.columns:
            encoded_texts.extend(row.text for row in df.collect())
        return map_batches(df, *args)

    monkeypatch.setattr(alignment, "map_batches", spy_map_batches)
    extended = alignment.align_tokenizers(
        make_docs_df(spark, second_batch), *paths, earlier=stored
    )
    final = alignment.align_tokenizers(
        make_docs_df(spark, []), *paths, earlier=extended
    )
    assert sorted(encoded_texts) == sorted([random_text(3, 40), random_text(4, 40)])
    expected_docs, expected_pairs = reference_alignment(
        first_batch + second_batch, paths
    )
    assert_rows_equal(final.pairs, expected_pairs)
    assert_rows_equal(
        final.per_document(final.measures().join(final.groups(), "text_id")),
        expected_docs,
    )


def test_rejects_incomplete_alignment_and_mismatched_tokenizers(spark, paths, tmp_path):
    docs_df = make_docs_df(spark, [])
    with pytest.raises(FileNotFoundError, match="no finished alignment"):
        alignment.Alignment.read(spark, str(tmp_path))
    alignment.align_tokenizers(docs_df, *paths).write(str(tmp_path))
    mismatched = replace(
        alignment.Alignment.read(spark, str(tmp_path)), tokenizers="another digest"
    )
    with pytest.raises(ValueError, match="other tokenizers"):
        alignment.align_tokenizers(docs_df, *paths, earlier=mismatched)


def test_counts_links_in_large_group_without_materializing_them(spark, paths):
    # The two tokenizers share no token boundary anywhere inside this string.
    text = "bc" * 150_000
    group_sizes = [(len(a), len(b)) for a, b in reference_token_groups(text, paths)]
    n_links = sum(n_a * n_b for n_a, n_b in group_sizes)
    assert n_links > 2**32
    metrics_df = alignment.align_tokenizers(
        make_docs_df(spark, [(1, text)] * 2), *paths
    ).measures()
    assert_rows_equal(
        metrics_df.select("n_links", "n_best", "count_sum"),
        [(n_links, n_links, 2 * n_links)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_empty_input(spark, paths, rows):
    aligned = alignment.align_tokenizers(make_docs_df(spark, rows), *paths)
    result_df = aligned.per_document(
        aligned.measures().join(aligned.groups(), "text_id")
    )
    assert_rows_equal(result_df, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows])


def test_alignment_query_matches_reference(spark, small_sample, paths, either_plan):
    documents, _ = reference_alignment(
        read_sample_rows(small_sample, "documents", "doc_id", "text"), paths
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in documents
    ]
    assert_rows_equal(queries.tokenizer_alignment(spark, small_sample), expected)
