"""Test language identification against a per-word reference scorer and on held-out texts."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from sojourn.llm import language, queries
from sojourn.llm.language import fit_languages, identify_languages
from sojourn.operators.grouping import MIN_HOT_ROWS_CONF
from tests.build import session_conf
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)

SYLLABLES = {"aa": "ba ko mi ta lu", "bb": "ba ko sché rü ß", "cc": "жа ко ми ta"}


def char_ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_predictions(
    train_rows: list[tuple], texts: list[str], min_frequency: float
) -> list[tuple]:
    counts = defaultdict(Counter)
    weights = defaultdict(dict)
    for lang, text in train_rows:
        for word in regex.findall(r"\p{L}{1,32}", text.lower()):
            for size in range(5):
                counts[lang, size].update(char_ngrams(word, size))
    for (lang, size), features in counts.items():
        total = features.total()
        max_total = max(
            other.total() for (_, length), other in counts.items() if length == size
        )
        frequency_floor = max(min_frequency, 1 / max_total)
        for feature, count in features.items():
            if count / total >= min_frequency:
                weights[size, feature][lang] = math.log(
                    2 * count / total / frequency_floor
                )

    results = []
    for text in texts:
        words = regex.findall(r"\p{L}{1,32}", text.lower())
        n_scored = 0
        scores = dict.fromkeys(sorted(dict(train_rows)), 0.0)
        for word in words:
            backoff_matches = (
                [weights[n, g] for g in char_ngrams(word, n) if (n, g) in weights]
                for n in (0, 4, 3, 2, 1)
            )
            matches = next(filter(None, backoff_matches), [])
            n_scored += bool(matches)
            for lang in scores:
                scores[lang] += sum(
                    lang_weights.get(lang, 0) / len(matches) for lang_weights in matches
                )
        best_lang = max(scores, key=scores.get)
        posterior = 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )
        results.append((best_lang, posterior * n_scored / len(words)))
    return results


def fit(spark, train_rows: list[tuple], **options) -> language.LanguageModel:
    docs_df = make_docs_df(
        spark,
        [(0, text) for _, text in train_rows],
        lang=[lang for lang, _ in train_rows],
    )
    return fit_languages(docs_df, **options)


def test_scores_follow_ngram_backoff(spark):
    train_rows = [
        (lang, random_text(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    mixed_syllables = " ".join([*SYLLABLES.values(), "x y"])
    texts = [
        random_text(n, 1 + n % 5, mixed_syllables).title() + ", 12!" for n in range(150)
    ] + ["xyx", "xßy"]
    model = fit(spark, train_rows, min_frequency=0.004)
    expected = [
        (n, *row)
        for n, row in enumerate(reference_predictions(train_rows, texts, 0.004))
    ]
    assert_rows_equal(
        identify_languages(make_docs_df(spark, enumerate(texts)), model), expected
    )
    assert [row[1:] for row in expected[-2:]] == [
        ("aa", 0.0),
        ("bb", pytest.approx(0.96, abs=0.03)),
    ]


def test_vocabulary_keeps_word_seen_once_in_large_corpus(spark):
    # Its n-grams alone would classify the word as "aa".
    train_rows = [
        ("aa", "bakom akomi " * 60_000),
        ("bb", "rü sché " * 60_000 + "bakomi"),
    ]
    predictions_df = identify_languages(
        make_docs_df(spark, [(1, "bakomi")]), fit(spark, train_rows)
    )
    assert_rows_equal(predictions_df, [(1, "bb", 2 / 3)])


@pytest.mark.parametrize(
    ("bound", "value", "min_hot_rows"),
    [
        ("COMMON_FREQUENCY", 0.004, 10**6),
        ("COMMON_FREQUENCY", 2.0, 1),
        ("MAX_BROADCAST_BYTES", 900, 1),
    ],
)
def test_scores_are_independent_of_broadcast_limits(
    spark, monkeypatch, bound, value, min_hot_rows
):
    monkeypatch.setattr(language, bound, value)
    train_rows = [
        (lang, random_text(n, 90, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    texts = [
        random_text(n, 1 + n % 9, " ".join([*SYLLABLES.values(), "x y"]))
        for n in range(80)
    ]
    texts += [f"{'жа ' * 200} xyx xta {random_text(n, 5)}" for n in range(5)] + [
        random_text(99, 500)
    ]
    texts.append(random_text(98, 30, "ba ko sché жа x").replace(" ", ""))
    ids = [n % 7 or None for n in range(len(texts))]
    expected = [
        (n, *row) for n, row in zip(ids, reference_predictions(train_rows, texts, 0))
    ]
    with session_conf(spark, {MIN_HOT_ROWS_CONF: str(min_hot_rows)}):
        predictions_df = identify_languages(
            make_docs_df(spark, zip(ids, texts)), fit(spark, train_rows)
        )
    assert_rows_equal(predictions_df, expected)


def test_handles_edge_case_rows(spark):
    train_rows = [
        ("aa", random_text(1, 300)),
        (None, "unlabelled"),
        ("bb", None),
        ("cc", "12 !"),
    ]
    model = fit(spark, train_rows + [("aa", text) for _, text in make_edge_case_rows()])
    rows = [*make_edge_case_rows(), (1, "123 ?!"), (2, "́")]
    letter_flags = [(n, any(map(str.isalpha, text or ""))) for n, text in rows]
    expected = [
        (n, "aa" if has_letter else "und", float(has_letter))
        for n, has_letter in letter_flags
    ]
    assert_rows_equal(identify_languages(make_docs_df(spark, rows), model), expected)
    assert identify_languages(make_docs_df(spark, []), model).count() == 0


def test_breaks_ties_alphabetically_by_label(spark):
    model = fit(spark, [("zz", "same"), ("aa", "same")])
    assert_rows_equal(
        identify_languages(make_docs_df(spark, [(1, "same")]), model), [(1, "aa", 0.5)]
    )


def test_predicts_undetermined_without_training_labels(spark):
    assert_rows_equal(
        identify_languages(make_docs_df(spark, [(1, "word")]), fit(spark, [])),
        [(1, "und", 0.0)],
    )


def test_supports_high_label_cardinality(spark):
    train_rows = [(f"l{n:04d}", random_text(n, 4)) for n in range(1200)]
    texts = [train_rows[n][1] for n in (0, 700, 1199)]
    expected = [
        (n, *row) for n, row in enumerate(reference_predictions(train_rows, texts, 0))
    ]
    assert_rows_equal(
        identify_languages(
            make_docs_df(spark, enumerate(texts)), fit(spark, train_rows)
        ),
        expected,
    )


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_likeness_is_letter_coverage_by_frequent_words_and_ngrams(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(language, "MAX_BROADCAST_BYTES", max_bytes)
    model = fit(spark, [("aa", "bakomi bakomi")])
    # Two of the four n-grams in " bakoo " are frequent (2.5 letters), so 8.5 of 17 or 18 are covered.
    texts = ["bakomi bakoo ooooob", "bakomi bakoo oooooob", "bakoo", "bakooo"]
    predictions_df = identify_languages(
        make_docs_df(spark, enumerate(texts)), model, min_likeness=0.49
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "score"), enumerate([1.0, 0.0, 1.0, 0.0])
    )


def test_flags_labelled_gibberish_as_unknown_with_few_false_positives(spark, sample):
    rng = random.Random(0)
    alphabets = [string.ascii_lowercase, "абвгдежзиклмнопрстуфхцчшщыэюя"]
    noise = [
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 9)))
            for _ in range(20 + 9 * n)
        )
        for letters in alphabets
        for n in range(20)
    ]
    noise_rows = [(-1 - n, text, "en") for n, text in enumerate(noise + 5 * noise[:1])]
    rare_lang_rows = [(-100, "ლამაზი დღეა დღეს", "ka"), (-101, "12345", "ka")]
    clean_rows = read_sample_rows(sample, "documents", "doc_id", "text", "lang")
    ids, texts, labels = zip(*noise_rows, *rare_lang_rows, *clean_rows)
    flagged_rows = language.find_unknown_language_docs(
        make_docs_df(spark, zip(ids, texts), lang=labels)
    ).collect()
    flagged_ids = {row.doc_id for row in flagged_rows}
    assert {n for n in flagged_ids if n < 0} == {n for n, *_ in noise_rows} | {-101}
    assert sum(n >= 0 for n in flagged_ids) <= len(clean_rows) / 200


def test_rejects_corpus_without_labelled_text(spark):
    with pytest.raises(ValueError, match="no text has a label"):
        language.find_unknown_language_docs(
            make_docs_df(spark, [(1, "some words"), (2, "12")], lang=[None, "aa"])
        )


def test_language_query_is_accurate_on_held_out_documents(spark, sample):
    true_labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels)
    assert sum(is_correct) >= 0.98 * len(is_correct)
