"""Test PII detection against reference regexes, simulated labelers and known examples.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm import pii, queries
from sojourn.llm.pii_candidates import propose
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    read_sample_rows,
)

REDACTION_CASES = {
    "é😀 a.b@mail.example.com, 10.0.0.255 not 1.2.3.256": "é😀 [EMAIL], [IP] not 1.2.3.256",
    "pay 4111 1111 1111 1111 or +1 (202) 555-0147.": "pay [CARD] or [PHONE].",
    "call 202-555-0147 or jo [at] gmail [dot] com": "call [PHONE] or [EMAIL]",
    "Dear Mary Johnson of 12 Maple Street, SSN 123-45-6789": (
        "Dear [NAME] of [ADDRESS], SSN [NATIONAL_ID]"
    ),
    "password=hunter2abc9 but password=changeme": "password=[SECRET] but password=changeme",
    "root@10.0.0.1 overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "Apache License, Version 2.0 of 2021-03-04",
    "order 1234567890123 for 12 345 678 EUR",
    "Que Que Que in New York",
]


def reference_luhn_check(digits: str) -> bool:
    doubled = (int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and reference_luhn_check(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.-_+ ()0é٣\n",
    "a",
    "a@b.c",
    "1.2",
    ".255",
    "256",
    "4111",
    "1111",
    "0" * 8,
    "+12",
]


@settings(deadline=None, max_examples=3000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    (candidates,) = propose(pa.array([text])).to_pylist()
    assert [
        (s["kind"], s["start"], s["end"]) for s in candidates if s["is_base"]
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "a.", "+1", "Ab ", "key=", "a(at)"]
)
def test_long_repetitive_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    propose(pa.array([unit * 100_000 + " @ 1.1 [at]"]))
    assert time.process_time() - start_time < 10


def test_em_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert pii.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_redaction_replaces_only_pii(spark):
    rows = [*enumerate([*REDACTION_CASES, *NON_PII_TEXTS]), *make_edge_case_rows()]
    docs_df = make_docs_df(spark, rows)
    redacted_df = pii.redact(docs_df, pii.fit_span_classifier(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(n, REDACTION_CASES.get(t, t)) for n, t in rows],
    )


def test_classifier_predicts_when_all_labelers_abstain(spark):
    names = [
        f"{first} {last}"
        for first in ("Mary", "John", "Anna")
        for last in ("Smith", "Lee")
    ]
    texts = [
        f"the patient {name} {random_text(n, 1)}" for n in range(20) for name in names
    ]
    texts += [
        f"under the {random_text(n, 1).title()}x License {random_text(-n, 1)}"
        for n in range(120)
    ]
    classifier = pii.fit_span_classifier(make_docs_df(spark, enumerate(texts)))
    unseen_df = make_docs_df(
        spark, [(1, "the patient Zorro Quist"), (2, "under the Zorro Quist")]
    )
    expected = [(1, [("name", 12, 23, False)]), (2, [])]
    assert_rows_equal(pii.find_personal_data(unseen_df, classifier), expected)
    assert classifier.accuracies["given_name"] > classifier.accuracies["checksum"]


def test_training_on_one_pii_kind_does_not_flag_another(spark):
    rng = np.random.default_rng(0)

    def make_word(letters: str = "abcdefghij") -> str:
        return "".join(rng.choice(list(letters), 12))

    secrets = [
        f"{make_word()} key={make_word()}{make_word('ab12-')}7{make_word()} {make_word()}"
        for _ in range(3000)
    ]
    classifier = pii.fit_span_classifier(make_docs_df(spark, enumerate(secrets)))
    titles = [
        f"{make_word()} {make_word().title()} {make_word().title()} {make_word()}"
        for _ in range(1000)
    ]
    spans_df = pii.find_personal_data(
        make_docs_df(spark, enumerate([secrets[0], *titles])), classifier
    )
    assert_rows_equal(spans_df.filter("size(spans) > 0").select("doc_id"), [(0,)])


def test_labelers_do_not_truncate_long_spans(spark):
    filler = random_text(1, 20_000).replace(" ", "")
    values = [
        f"{filler}7",
        f"{filler}-changeme",
        "ab1" * 100_000,
        "ab1" * 100_000 + "x",
    ]
    docs_df = make_docs_df(
        spark, [(n, f"password={value}") for n, value in enumerate(values)]
    )
    labelers = {
        name: pii.LABELERS[name]
        for name in ("letters_and_digits", "repetition", "placeholder")
    }
    spans_df = pii.find_personal_data(
        docs_df, pii.fit_span_classifier(make_docs_df(spark, []), labelers)
    )
    spans = [[("secret", 9, 9 + len(value), False)] for value in values]
    assert_rows_equal(spans_df, enumerate([spans[0], [], [], spans[3]]))


def test_query_lists_base_and_added_spans_in_kind_order(spark, tmp_path):
    text = "SSN 123-45-6789, call 202-555-0147 or é a@b.org"
    make_docs_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.personal_data_spans(spark, str(tmp_path))
    expected_spans = "email:40:47,phone:22:34,national_id:4:15"
    assert_rows_equal(
        result_df.select("doc_id", "n_email", "n_phone", "spans", "n_spans", "has_pii"),
        [(1, 1, 0, expected_spans, 3, True), (2, 0, 0, "", 0, False)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    classifier = pii.fit_span_classifier(make_docs_df(spark, []))
    long_text = random_text(0, 60_000)
    spans_df = pii.find_personal_data(
        make_docs_df(spark, [*make_edge_case_rows(), (1, f"{long_text} a@b.c")]),
        classifier,
    )
    trailing_span = ("email", len(long_text) + 1, len(long_text) + 6, True)
    assert_rows_equal(
        spans_df, [*((n, []) for n, _ in make_edge_case_rows()), (1, [trailing_span])]
    )
    assert pii.find_personal_data(make_docs_df(spark, []), classifier).count() == 0


def test_query_keeps_all_base_spans(spark, sample):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    result_df = queries.personal_data_spans(spark, sample)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    for row in result_df.collect():
        text = texts.pop(row.doc_id)
        base_spans = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in pii.KINDS[:4]
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert not row.spans or re.search("[0-9]|AKIA", text)
    assert not texts
