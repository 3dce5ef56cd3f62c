"""Test the CRF against brute-force tag enumeration, and toxicity scoring on unseen documents."""

import random
import re
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm import crf, queries, toxicity
from sojourn.llm.words import hash_strings
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)

# Synthetic insults for testing.
INSULTS = ["grumpf", "zzyxer", "zzyxen"]
LABELS_SCHEMA = "doc_id long, toxic int, text string"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark) -> crf.Tagger:
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 80))
        for n in range(200)
    ]
    # Near-duplicates of a toxic text must not make its benign words look toxic.
    near_duplicates = [
        (n, f"{make_toxic_text(0)} quokka {n * 'i'}") for n in range(200, 400, 4)
    ]
    labels = [(n, int(n % 4 == 0), "in the way") for n, _ in rows + near_duplicates]
    edge_case_labels = [
        (1000, 1, None),
        (1001, None, None),
        (None, 1, None),
        (0, 0, None),
        (999, 1, None),
    ]
    train_df = toxicity.mark_spans(
        make_docs_df(spark, rows + near_duplicates + make_edge_case_rows()),
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )
    return toxicity.fit_tagger(train_df)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-6, 6), st.booleans()), min_size=1, max_size=8),
    st.floats(-8, 8),
)
def test_forward_backward_matches_brute_force(tokens, transition):
    emissions, breaks = map(np.array, zip(*tokens))
    tag_seqs = np.array(list(product([0, 1], repeat=len(tokens))))
    n_pairs = (tag_seqs[:, 1:] * tag_seqs[:, :-1]) @ ~breaks[1:]
    weights = np.exp(tag_seqs @ emissions + transition * n_pairs)
    marginals, pairs, log_partition = crf.forward_backward(
        emissions, transition, breaks.cumsum()
    )
    assert marginals == pytest.approx(weights @ tag_seqs / weights.sum())
    assert pairs == pytest.approx(weights @ n_pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def enumerate_tag_sequences(
    emissions: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all tag sequences for one input and their probabilities, all-zero sequence first."""
    tag_seqs = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        tag_seqs @ emissions + transition * (tag_seqs[:, 1:] * tag_seqs[:, :-1]).sum(1)
    )
    return tag_seqs, weights / weights.sum()


def test_latent_tag_nll_and_gradients_match_brute_force():
    def reference_nll(params: np.ndarray) -> float:
        latent, observed = (
            enumerate_tag_sequences(emissions, params[-1])[1]
            for emissions in (params[1:4], params[4:7])
        )
        return -np.log(
            (latent[1:].sum() + crf.LABEL_NOISE * latent[0]) * observed[0b110]
        )

    params = np.random.default_rng(0).normal(-2, 1, 8)
    label_args = (
        np.repeat([0, 1], [4, 3]),
        np.arange(7) % 6 > 0,
        np.array([True, False]),
    )
    loss, *gradients = crf.nll_and_gradients(params[:-1], params[-1], *label_args)
    finite_differences = [
        (reference_nll(params + step) - reference_nll(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert loss == pytest.approx(reference_nll(params))
    assert np.append(*gradients) == pytest.approx(finite_differences, abs=1e-6)


def test_document_scores_and_spans_match_brute_force(spark):
    weights = {"ba": -3.0, "ko": 0.4, "grumpf": 2.5, "unseen": 0.0}
    rng = random.Random(0)
    feature_index = pd.Index(hash_strings(list(weights)[:-1]))
    model = crf.Tagger(
        feature_index, np.array(list(weights.values())), bias=-2.0, transition=1.5
    )
    texts = [rng.choices(list(weights), k=1 + n % 8) for n in range(60)]
    expected = []
    for n, words in enumerate(texts):
        tag_seqs, probs = enumerate_tag_sequences(
            np.array([weights[word] - 2 for word in words]), 1.5
        )
        marginals = probs @ tag_seqs
        score = max(marginals.max(), 1 - np.prod(1 - marginals[marginals >= 0.25]))
        mask = " ".join(
            ".x"[int(p > 0.5)] * len(word) for word, p in zip(words, marginals)
        )
        expected.append(
            (n, score, [match.span() for match in re.finditer("x+( x+)*", mask)])
        )
    docs_df = make_docs_df(spark, enumerate(map(" ".join, texts)))
    assert_rows_equal(toxicity.score_toxicity(docs_df, model), expected)


def test_learns_insult_from_toxic_documents_with_only_latent_tags(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 80))
        for n in range(200)
    ]
    # This synthetic insult occurs in only three toxic documents, too few to be significant.
    rare_rows = [(n, f"snorfle {random_text(n, 80)}") for n in (200, 204, 208)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0), None) for n, _ in rows + rare_rows], LABELS_SCHEMA
    )
    mislabelled_df = spark.createDataFrame([(1, 1, None)], LABELS_SCHEMA)
    train_df = toxicity.mark_spans(
        make_docs_df(spark, rows + rare_rows), labels_df.union(mislabelled_df)
    )
    latent_df = train_df.where("is_latent").selectExpr("text", "get(spans, 0).end")
    assert_rows_equal(
        latent_df, [(rows[1][1], None), *((text, 7) for _, text in rare_rows)]
    )
    unseen_df = make_docs_df(
        spark, [(1, "ba snorfle"), (2, random_text(999, 400)), (3, rows[1][1])]
    )
    scored_df = toxicity.score_toxicity(unseen_df, toxicity.fit_tagger(train_df))
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.7"),
        [(1, True), (2, False), (3, False)],
    )


def test_tag_depends_on_neighbouring_word(spark):
    # "face" is only part of an insult after "grumpf", which a unigram model could not learn.
    train_rows = [(f"{random_text(n, 3)} face", None) for n in range(120)]
    train_rows += [
        (f"grumpf face {random_text(n, 3)}", [(0, 11)]) for n in range(60)
    ] + [(None, [None])]
    schema = "text string, spans array<struct<start: int, end: int>>"
    model = toxicity.fit_tagger(spark.createDataFrame(train_rows, schema))
    scored_df = toxicity.score_toxicity(
        make_docs_df(spark, [(1, "ba grumpf face ko"), (2, "ba face")]), model
    )
    assert_rows_equal(scored_df.select("doc_id", "spans"), [(1, [(3, 14)]), (2, [])])


def test_spans_are_offsets_in_original_text(spark, tagger):
    long_text = random_text(0, 60_000) + " grumpf"
    rows = [(1, "😀 İ ba, GRUMPF zzyxer! ko zzyxend"), (2, "quokka ba"), (3, long_text)]
    scored_rows = sorted(
        toxicity.score_toxicity(make_docs_df(spark, rows), tagger).collect()
    )
    span_texts = [
        [text[start:end] for start, end in row.spans]
        for row, (_, text) in zip(scored_rows, rows)
    ]
    assert span_texts == [["GRUMPF zzyxer", "zzyxend"], [], ["grumpf"]]
    assert [row.score >= 0.7 for row in scored_rows] == [True, False, True]


def test_learns_rare_insult(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 80))
        for n in range(200)
    ]
    # Another synthetic insult, significant in this vocabulary but not among a million terms.
    rows += [
        (n, f"{random_text(n, 5)} wuxxle {random_text(n + 1, 5)}")
        for n in range(200, 236, 4)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0), None) for n, _ in rows], LABELS_SCHEMA
    )
    model = toxicity.fit_tagger(
        toxicity.mark_spans(make_docs_df(spark, rows), labels_df)
    )
    scored_df = toxicity.score_toxicity(
        make_docs_df(spark, [(1, "ba wuxxle"), (2, random_text(999, 80))]), model
    )
    checks_df = scored_df.selectExpr("doc_id", "score >= 0.7", "spans")
    assert_rows_equal(checks_df, [(1, True, [(3, 9)]), (2, False, [])])


def test_query_learns_from_few_labels(spark, small_sample):
    scores_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, small_sample).collect()
    }
    texts = read_sample_rows(small_sample, "documents", "doc_id", "text")
    for insult in ("worthless", "scum", "disgusting"):
        matching_rows = [
            scores_by_id[n] for n, text in texts if f" {insult} " in (text or "")
        ]
        assert any(row.held_out for row in matching_rows)
        assert all(row.predicted for row in matching_rows)


def test_edge_case_rows_score_as_non_toxic(spark, tagger):
    scored_df = toxicity.score_toxicity(
        make_docs_df(spark, make_edge_case_rows()), tagger
    )
    checks_df = scored_df.selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "score = 0", "spans"
    )
    assert_rows_equal(
        checks_df,
        [(n, True, not (text or "").strip(), []) for n, text in make_edge_case_rows()],
    )
    assert toxicity.score_toxicity(make_docs_df(spark, []), tagger).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1, None)]], ids=["no labels", "one class"])
def test_scores_are_zero_without_both_label_classes(spark, labels):
    docs_df = make_docs_df(spark, [(1, make_toxic_text(1))])
    model = toxicity.fit_tagger(
        toxicity.mark_spans(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert_rows_equal(toxicity.score_toxicity(docs_df, model), [(1, 0.0, [])])


def test_query_is_accurate_on_held_out_labels(spark, sample):
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in scores_by_id.items()
    )
    labels = read_sample_rows(sample, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, scores_by_id[n].predicted)
        for n, toxic in labels
        if scores_by_id[n].held_out
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.8
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.02
