"""Test spelling variant grouping against brute-force enumeration of single-character edits."""

import random
import re
from collections import Counter

import pytest

from sojourn.llm import spelling
from sojourn.llm.trie import ROOT, with_trie_paths
from tests.build import session_conf, table
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, make_edge_case_rows

VOCABULARY_SCHEMA = "word string, n long, id string, prefixes string"

# Spread the words across eight range partitions, each with many Arrow batches.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_variants(counts: dict[str, int], ratio: float = 5) -> list[tuple]:
    letters = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + skip :])
            for pos in range(len(word) + 1)
            for skip in (0, 1)
        ]
        edits = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        }
        neighbours[word] = sorted(edit for edit in edits - {word} if edit in counts)
        best = max(neighbours[word], key=counts.get, default=None)
        corrections[word] = best if best and counts[best] >= ratio * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    ]


def make_vocabulary_df(spark, rows):
    return table(
        spark, VOCABULARY_SCHEMA, [(*row, "in the way", "in the way") for row in rows]
    )


def random_similar_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("aab￿😀", k=rng.randint(1, 7))) for _ in range(n_words)}
    )


def test_prefixes_map_one_to_one_to_trie_node_ids(spark):
    words = random_similar_words(0, 600)
    with session_conf(spark, SMALL_BATCH_CONF):
        paths = with_trie_paths(
            table(spark, "word string", zip(words)), "word", "path"
        ).collect()
    prefix_node_pairs = {
        (word[: pos + 1], node) for word, path in paths for pos, node in enumerate(path)
    }
    prefixes, nodes = map(set, zip(*prefix_node_pairs))
    assert len(prefix_node_pairs) == len(prefixes) == len(nodes) and ROOT not in nodes
    prefix_counts = Counter(
        word[:size] for word in words for size in range(1, len(word) + 1)
    )
    assert all(
        len(path) == len(word) or prefix_counts[word[: len(path) + 1]] == 1
        for word, path in paths
    )


@pytest.mark.parametrize(("seed", "ratio"), [(1, 5), (2, 1.5)])
def test_neighbours_match_brute_force(spark, seed, ratio):
    rng = random.Random(seed)
    counts = {
        word: 2 ** int(rng.expovariate(0.4)) for word in random_similar_words(seed, 900)
    }
    with session_conf(spark, SMALL_BATCH_CONF):
        variants_df = spelling.group_variants(
            make_vocabulary_df(spark, counts.items()), ratio
        )
    assert_rows_equal(variants_df, reference_variants(counts, ratio))


def test_out_of_vocabulary_words_join_groups_without_changing_them(spark):
    rng = random.Random(3)
    counts = {
        word: 2 ** int(rng.expovariate(0.4)) for word in random_similar_words(3, 120)
    }
    oov_words = [word for word in random_similar_words(4, 150) if word not in counts]
    # Look up out-of-vocabulary words individually so they cannot match each other.
    expected_oov = [reference_variants(counts | {word: 0})[-1] for word in oov_words]
    assert {row[1] is None for row in expected_oov} == {True, False}
    lookup_words = [*oov_words, *oov_words[:5], *list(counts)[:5], None, ""]
    variants_df = spelling.group_variants(
        make_vocabulary_df(spark, counts.items()),
        unlisted=make_vocabulary_df(spark, [(word, 99) for word in lookup_words]),
    )
    assert_rows_equal(variants_df, reference_variants(counts) + expected_oov)


def test_handles_chains_ties_double_letters_and_edge_case_rows(spark, either_plan):
    chain = [("a" * (20_000 + step), 5**step) for step in range(6)]
    rows = [("leter", 1), ("leter", 1), ("letter", 10), ("later", 10), ("latter", 49)]
    invalid_rows = [(None, 9), ("", 9), ("lever", None), ("lexer", 0)]
    expected = [
        ("leter", "later", "later", 2, 2, 10),
        ("letter", None, "letter", 10, 2, None),
        ("later", None, "later", 10, 2, None),
        ("latter", None, "latter", 49, 2, None),
        (chain[-1][0], None, chain[-1][0], 5**5, 1, None),
        *(
            (word, word + "a", chain[-1][0], n, 1 + (n > 1), 5 * n)
            for word, n in chain[:-1]
        ),
    ]
    assert_rows_equal(
        spelling.group_variants(make_vocabulary_df(spark, chain + rows + invalid_rows)),
        expected,
    )


def test_counts_words_in_edge_case_documents(spark):
    rows = [*make_edge_case_rows(), (1, "ÉCOLE École ÉcOLE a×b A×B")]
    counts = Counter(word for _, text in rows for word in reference_words(text))
    expected = [(word, n) for word, n in counts.items() if len(word) >= 3 and n >= 2]
    occurrences_df = spelling.extract_word_occurrences(make_docs_df(spark, rows))
    assert_rows_equal(
        spelling.count_words(occurrences_df, min_length=3, min_count=2), expected
    )
    assert {("École", 4), ("a×b", 2), ("twice", 2)} <= set(expected)


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    vocabulary_df = spelling.count_words(
        spelling.extract_word_occurrences(make_docs_df(spark, []))
    )
    assert spelling.group_variants(vocabulary_df).count() == 0
    with pytest.raises(ValueError, match="must exceed 1"):
        spelling.group_variants(vocabulary_df, min_ratio=1)
