"""Test Huffman codes against exhaustive search, and check that token files round-trip their IDs."""

import zlib
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sojourn.llm import queries, token_files
from sojourn.llm.huffman import HuffmanCode, compute_code_lengths
from sojourn.llm.token_files import TokenFiles, write_token_files
from sojourn.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    text_strategy,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    decodable = [
        lengths for lengths in candidates if sum(2.0**-n for n in lengths) <= 1
    ]
    code_lengths = tuple(compute_code_lengths(np.array(counts), max_bits).tolist())
    assert code_lengths in decodable
    assert np.dot(code_lengths, counts) == np.dot(decodable, counts).min()


def test_codes_are_canonical():
    # Codes are assigned by length, then by symbol: 1 -> 0, 0 -> 10, 2 -> 110 and 4 -> 111.
    bits, checkpoints = HuffmanCode([2, 1, 3, 0, 3]).pack(
        np.array([0, 1, 2, 4]), block_size=2
    )
    assert bits == bytes([0b10_0_110_11, 0b1_0000000]) + bytes(6)
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError, match="cannot have codes"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 20))
def test_blocks_decode_independently(symbols, block_size):
    # Without the length limit, these power-of-two counts would need 39-bit codes.
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 12))
    bits, checkpoints = code.pack(np.array(symbols), block_size)
    assert (
        code.unpack(bits, checkpoints, block_size)[: len(symbols)].tolist() == symbols
    )
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.unpack(bits, checkpoints[-1:], block_size)[: len(last_block)].tolist()
        == last_block
    )


@cache
def tokenizer_and_library(path: str) -> tuple:
    return token_files._Tokenizer(Vocabulary(path), end_id=1), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(text=text_strategy)
def test_chunked_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, text
):
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    for tokenizer, ref_tokenizer in map(
        tokenizer_and_library, (byte_tokenizer, word_tokenizer)
    ):
        ids = np.frombuffer(tokenizer(batch)["ids"][0].as_py(), tokenizer.id_type)
        assert ids.tolist() == [*ref_tokenizer.encode(text).ids, 1]


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, word_tokenizer, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((n, random_text(n, 1500)) for n in range(-20, 20)),
    ]
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_docs_df(spark, rows), str(output_dir), word_tokenizer, 7, shard_ids=50_000
    )
    reader = TokenFiles(spark, str(output_dir))

    ref_tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        (doc_id, [*ref_tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    assert_rows_equal(reader.documents().select("doc_id", "ids"), expected)
    stream = []
    for document in reader.documents().orderBy("start").collect():
        assert (document.start, document.n_tokens) == (len(stream), len(document.ids))
        stream += document.ids
    assert reader.n_ids == len(stream)

    shards = sorted(output_dir.glob("*.parquet"))
    stored_doc_ids = [
        n
        for shard in shards
        for ids in pq.read_table(shard)["doc_ids"].to_pylist()
        for n in ids
    ]
    assert len(shards) > 2
    assert stored_doc_ids == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sum(shard.stat().st_size for shard in shards) < 1.2 * len(stream)

    for start, end in [
        (0, 1),
        (511, 1025),
        (40_000, 130_000),
        (len(stream) - 3, 10**9),
        (5, 5),
    ]:
        chunks = sorted(reader.between(start, end).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:end
        ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "one symbol"]
)
def test_handles_degenerate_corpora(spark, word_tokenizer, tmp_path, rows):
    reader = write_token_files(
        make_docs_df(spark, rows), f"{tmp_path}/tokens", word_tokenizer, 70_000
    )
    assert_rows_equal(reader.documents(), [(n, n - 1, 1, [70_000]) for n, _ in rows])


def test_rejects_incomplete_output_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path))


def test_query_matches_reference_tokenizer(spark, small_sample, word_tokenizer):
    ref_tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_sample_rows(small_sample, "documents", "doc_id", "text")
    ):
        ids = np.array([*ref_tokenizer.encode(text).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.huffman_token_files(spark, small_sample), expected)
