"""Tests for weakly supervised PII detection. All names, numbers and addresses are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm import checksums, pii
from sondeline.llm.weak_supervision import LabelModel
from tests.llm.support import documents, text_of
from tests.support import collect_sorted_rows

REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19
        and checksums.is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}
FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+1",
    "(5)",
    "0",
    "25",
    "6",
    "1.2.",
    "4111 1111",
    "11111111",
    "é",
    "😀",
    "٣",
]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_unambiguous_spans_match_reference_rules(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    [candidates] = pii.candidates([text.encode()])
    assert [
        (span.kind.name, span.start, span.end) for span in candidates if span.is_certain
    ] == expected


@pytest.mark.parametrize("unit", ["a", "7", "a.", "@", "a@", "+", "f:", "1 "])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    [candidates] = pii.candidates([f"{unit * 500_000}; me@host.test 1.2.3.4".encode()])
    assert [span.kind.name for span in candidates if span.is_certain] == ["email", "ip"]


def test_checksums_accept_published_examples_and_reject_transposed_digits():
    assert checksums.is_luhn_valid("79927398713") and not checksums.is_luhn_valid(
        "79927398731"
    )
    assert checksums.iban("GB82 WEST 1234 5698 7654 32") and not checksums.iban(
        "GB82 WEST 1234 5698 7654 23"
    )


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)
    reliabilities = np.array([0.97, 0.8, 0.6, 0.55, 0.55])
    votes = true_labels[:, None] * np.where(
        rng.random((40_000, 5)) < reliabilities, 1, -1
    )
    votes *= rng.random((40_000, 5)) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros(len(counts), bool))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    assert model.prevalence == pytest.approx(0.3, abs=0.03)
    majority_accuracy = ((votes.sum(axis=1) > 0) == (true_labels > 0)).mean()
    assert (
        (model.posterior(votes) > 0.5) == (true_labels > 0)
    ).mean() > majority_accuracy + 0.05


def generate_pii_case(seed):
    """Return a synthetic (text, PII kind, value) case. The kind is None if the value only resembles PII."""
    rng = random.Random(seed)
    a = rng.randint(201, 599)
    b = rng.randint(10, 99)
    c = rng.randint(1_000, 9_999)
    d = rng.randint(100, 999)
    surname = text_of(seed, 1).capitalize()
    template, kind, value = [
        ("write to {} today", "email", f"user{c}@host.test"),
        ("mail {} today", "likely_email", f"user{c} [at] host [dot] org"),
        ("please call {} soon", "likely_phone", f"({a}) {d}-{c}"),
        ("their ssn is {} now", "ssn", f"{a}-{b}-{c}"),
        ("account {} please", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("from host {} at", "likely_ip", f"2001:db8:{a}::{c}"),
        (
            "they met {} there",
            "name",
            f"{rng.choice(['Anna', 'Juan', 'Marie'])} {surname}",
        ),
        ("lives at {} now", "address", f"{b} {surname} Street"),
        ("order {} shipped", None, f"9{b} 00 {c}"),
        ("see pages {} too", None, f"{d}-{c}"),
        ("near the {} campus", None, f"{surname} University"),
        ("at time {} sharp", None, f"11:{b}:30"),
    ][seed % 12]
    return (
        f"😀 {text_of(seed, 8)} {template.format(value)} {text_of(-seed - 1, 5)}",
        kind,
        value,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(seed, generate_pii_case(seed)[0]) for seed in range(1_200)]
    return pii.fit_span_classifier(
        documents(spark, [*rows, *rows[:9], (None, None), (1, "")]), spans_per_kind=150
    )


def test_detects_pii_in_unseen_texts_without_false_positives(spark, classifier):
    cases = [generate_pii_case(seed) for seed in range(5_000, 5_240)]
    detections = documents(spark, enumerate(text for text, _, _ in cases)).select(
        "doc_id", classifier.find("text")
    )
    for (_, spans), (text, kind, value) in zip(
        sorted(detections.collect()), cases, strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == (
            [(kind, value)] if kind else []
        )


def test_redacts_pii_in_long_texts_and_preserves_clean_texts(spark, classifier):
    long_text = text_of(1, 200_000)
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, f"{long_text}, +1 555 0100 123 or me@host.test"),
        ],
    )
    redacted = collect_sorted_rows(
        docs.select("doc_id", classifier.redact("text", "#"))
    )
    assert redacted == [(1, None), (2, ""), (3, long_text), (4, f"{long_text}, # or #")]


def test_classifier_fit_on_empty_corpus_detects_only_unambiguous_spans(spark):
    classifier = pii.fit_span_classifier(documents(spark, []))
    detections = documents(spark, [(1, "Anna Kalomi, me@host.test")]).select(
        classifier.find("text").kind
    )
    assert collect_sorted_rows(detections) == [(["email"],)]
