"""Tests for license detection using short synthetic notices."""

import re

import pytest

from sondeline.llm.licenses import (
    PRIORITIES,
    LicenseDetector,
    Signature,
    detect_licenses,
    standard_signatures,
)
from tests.llm.support import documents, text_of
from tests.support import collect_sorted_rows

SIGNATURES = standard_signatures()
DETECTOR = LicenseDetector(SIGNATURES)


def get_unsuppressed_labels(text, detector=DETECTOR):
    [(_, detections)] = detector.scan([text.encode()])
    return [label for label, *_, suppressed in detections if not suppressed]


def test_signature_patterns_compile_and_contain_their_keywords():
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 200
    for signature in SIGNATURES:
        assert signature.tier in PRIORITIES and not re.fullmatch(signature.pattern, "")
        pattern_words = re.findall(r"\w+", signature.pattern)
        assert set(signature.keywords) <= set(pattern_words), signature


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("the GNU General Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public License v3.0", ["lgpl-3.0"]),
        ("GNU AFFERO\n * GENERAL PUBLIC LICENSE Version 3", ["agpl-3.0"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the"
            " License, or (at your option) any later version",
            ["gpl-2.0-or-later"],
        ),
        (
            "MIT License or BSD 3-Clause. All rights reserved.",
            ["mit", "bsd-3-clause", "all-rights-reserved"],
        ),
        ("CC BY-NC-SA 4.0 and CC-BY", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "Namensnennung - Nicht kommerziell. Tous droits réservés.",
            ["cc-by-nc", "all-rights-reserved"],
        ),
        ("Mozilla Public License, v. 2.0", ["mpl-2.0"]),
        ("This is not released under the MIT License.", [None]),
        ("mit dem Apache helicopter, permit license, acc by, cc bye", []),
    ],
)
def test_selects_most_specific_signature(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_resolves_overlaps_by_containment_then_priority_then_order():
    rules = [
        ("early", "name", "a b"),
        ("late", "name", "a b"),
        ("strong", "wording", "b c"),
        ("wide", "hint", "x b c"),
    ]
    detector = LicenseDetector(
        [Signature(label, tier, ("b",), pattern) for label, tier, pattern in rules]
    )
    assert [
        get_unsuppressed_labels(text, detector) for text in ("a b", "a b c", "x b c")
    ] == [["early"], ["strong"], ["wide"]]


def test_scans_full_text_and_reports_word_offsets(spark):
    long_text = f"{text_of(1, 200_000)} -- MIT license, mit license"
    docs = documents(spark, [(1, None), (2, ""), (None, long_text), (None, long_text)])
    actual = docs.select(detect_licenses("text").alias("scan")).select(
        "scan.n_words", "scan.detections.first_word"
    )
    assert collect_sorted_rows(actual) == [
        (0, []),
        (0, []),
        *[(200_004, [200_000, 200_002])] * 2,
    ]
    assert documents(spark, []).select(detect_licenses("text")).isEmpty()
