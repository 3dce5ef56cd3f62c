"""Test the tokenization automaton against naive BPE and the tokenizers library."""

import hashlib
import json
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sojourn.llm import bpe, queries
from sojourn.llm.automaton import START, MergeAutomaton, has_arc
from sojourn.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    read_sample_rows,
    text_strategy,
)


@st.composite
def merge_lists(draw: st.DrawFn) -> list[tuple[str, str]]:
    """Generate BPE merge rules over a two-letter alphabet, including unreachable rules."""
    tokens, merges = ["a", "b"], []
    for _ in range(draw(st.integers(0, 8))):
        left = draw(st.sampled_from(tokens))
        right = draw(st.sampled_from(tokens))
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def accepts(automaton: MergeAutomaton, tokens: tuple[str, ...]) -> bool:
    state = START
    for arc in map(automaton.arcs.get, tokens):
        if arc is None or not has_arc(state, arc.label):
            return False
        state = arc.target
    return True


@settings(deadline=None, max_examples=150)
@given(merge_lists(), st.text("ab", min_size=1, max_size=30))
def test_automaton_encoding_and_acceptance_match_reference_bpe(merges, word):
    tokens = ["a", "b", *map("".join, merges)]
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    automaton = MergeAutomaton({"vocab": vocab, "merges": merges})
    assert [
        tokens[token_id] for token_id in automaton.encode(word)
    ] == reference_bpe_merge(word, merges)
    for sequence in product(tokens, repeat=2):
        is_canonical = reference_bpe_merge("".join(sequence), merges) == list(sequence)
        assert accepts(automaton, sequence) == is_canonical


def test_rejects_out_of_order_merges():
    model = {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "merges": ["aa a", "a a"]}
    with pytest.raises(ValueError, match="out of order"):
        MergeAutomaton(model)


@cache
def codec_and_library(path: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(Vocabulary(path)), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(text_strategy, min_size=1, max_size=4))
def test_codec_matches_library_on_generated_texts(
    byte_tokenizer, word_tokenizer, texts
):
    for codec, tokenizer in map(codec_and_library, (byte_tokenizer, word_tokenizer)):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == expected
        # Without its first token, a sequence may start in the middle of a multi-byte character.
        truncated = [ids[1:] for ids in expected]
        decoded = codec.decode(pa.array(truncated, pa.list_(pa.int32()))).to_pylist()
        assert decoded == tokenizer.decode_batch(truncated, skip_special_tokens=False)


def test_encoding_matches_library_for_all_latin_letter_pairs(
    byte_tokenizer, word_tokenizer
):
    letters = [chr(code) for code in range(0x180) if chr(code).isalpha()]
    text = " ".join(map("".join, product(letters, repeat=2)))
    for codec, tokenizer in map(codec_and_library, (byte_tokenizer, word_tokenizer)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_chunk_cache_eviction_does_not_change_encoding(word_tokenizer):
    codec = bpe.Codec(Vocabulary(word_tokenizer), memo_bytes=1000)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for text in (random_text(seed, 200) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_edge_case_rows_match_library(spark, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text in make_edge_case_rows()
    ]
    result_df = bpe.encode(
        make_docs_df(spark, make_edge_case_rows()), word_tokenizer, and_decode=True
    )
    assert_rows_equal(
        result_df,
        [(doc_id, ids, tokenizer.decode(ids, False)) for doc_id, ids in encoded],
    )
    assert bpe.encode(make_docs_df(spark, []), word_tokenizer).count() == 0


def test_byte_level_encoding_round_trips(spark, byte_tokenizer):
    encoded_df = bpe.encode(make_docs_df(spark, make_edge_case_rows()), byte_tokenizer)
    assert_rows_equal(
        bpe.decode(encoded_df, byte_tokenizer),
        [(n, text or "") for n, text in make_edge_case_rows()],
    )


def test_decode_skips_null_and_unknown_token_ids(spark, byte_tokenizer):
    rows = [(1, None), (2, []), (3, [64, None, -5, 10**6, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert_rows_equal(
        bpe.decode(encoded_df, byte_tokenizer), [(1, ""), (2, ""), (3, "ab")]
    )


def test_rejects_byte_level_tokenizer_with_prefix_space(byte_tokenizer, tmp_path):
    config = json.loads(Path(byte_tokenizer).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(str(tmp_path / "spaced.json"))


def test_bpe_digests_query_matches_library_without_shuffle(
    spark, small_sample, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in read_sample_rows(small_sample, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(output.encode()).hexdigest() for output in outputs]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.bpe_digests(spark, small_sample)
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)
