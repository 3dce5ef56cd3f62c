"""Test prefix token counts against tokenizing each prefix from scratch."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sojourn.llm import queries
from sojourn.llm.token_counts import (
    PrefixCounter,
    characters_within,
    count_tokens,
    tokens_in_prefix,
)
from sojourn.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_rows,
    read_sample_rows,
    text_strategy,
)

load_reference_tokenizer = cache(Tokenizer.from_file)


@cache
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(Vocabulary(path))


def reference_prefix_counts(path: str, text: str) -> list[int]:
    return [
        len(load_reference_tokenizer(path).encode(text[: end + 1]))
        for end in range(len(text))
    ]


def reference_totals(path: str, rows: list[tuple], limit: int) -> list[tuple]:
    sizes = [
        (
            n,
            len((t or "").encode()),
            len(load_reference_tokenizer(path).encode(t or "")),
        )
        for n, t in rows
    ]
    return [(*row, row[-1] > limit) for row in sizes]


@settings(deadline=None, max_examples=1500)
@given(text=text_strategy)
def test_prefix_counts_match_reference_tokenizer(byte_tokenizer, text):
    (prefix_counts,), _ = counter(byte_tokenizer).tables(pa.array([text]))
    assert prefix_counts.tolist() == reference_prefix_counts(byte_tokenizer, text)


def test_stored_prefix_counts_support_other_token_limits(spark, byte_tokenizer):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS[:-1], "An unbelievable internationalization"])
    )
    counts_df = count_tokens(
        make_docs_df(spark, rows), byte_tokenizer, limit=2, keep_table=True
    )
    prefix_counts = F.col("prefix_counts")
    result_df = counts_df.select(
        "doc_id",
        "n_chars_within",
        characters_within(prefix_counts, 5),
        tokens_in_prefix(prefix_counts, 9),
    )
    expected = []
    for doc_id, text in rows:
        counts = [0, *reference_prefix_counts(byte_tokenizer, text or "")]
        max_lengths = [
            max(n for n, count in enumerate(counts) if count <= limit)
            for limit in (2, 5)
        ]
        expected.append((doc_id, *max_lengths, counts[:10][-1]))
    assert_rows_equal(result_df, expected)
    assert expected[-1][1] == len("An unbelievable")


def test_handles_edge_case_rows_and_limit_boundary(spark, byte_tokenizer):
    counts_df = count_tokens(
        make_docs_df(spark, make_edge_case_rows()), byte_tokenizer, limit=3
    )
    assert_rows_equal(
        counts_df.drop("n_chars_within"),
        reference_totals(byte_tokenizer, make_edge_case_rows(), 3),
    )
    assert count_tokens(make_docs_df(spark, []), byte_tokenizer).count() == 0


def test_rejects_tokenizer_that_modifies_text(word_tokenizer):
    with pytest.raises(ValueError, match="keeps the text"):
        counter(word_tokenizer)


def test_query_matches_reference_tokenizer(spark, small_sample, byte_tokenizer):
    rows = read_sample_rows(small_sample, "documents", "doc_id", "text")
    result_df = queries.prefix_token_counts(spark, small_sample).drop("n_chars_within")
    assert_rows_equal(result_df, reference_totals(byte_tokenizer, rows, 1024))
