"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm import suffix_array
from sondeline.llm.repeats import remove_repeats
from tests.llm.support import documents, text_of
from tests.support import collect_sorted_rows


def brute_force_repeats(texts, window_size, keep_first):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    seen, results = set(), []
    for doc_id, data in enumerate(encoded_texts):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            window = data[i : i + window_size]
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                retained,
            )
        )
    return results


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=80), st.integers(1, 20))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode() + b"#" * depth
    suffixes, lcp = suffix_array.build_suffix_array(
        data, np.arange(len(data)) < len(text), depth
    )
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [
        max(
            [0, *(len(commonprefix([data[j:], data[i : i + depth]])) for j in range(i))]
        )
        for i in suffixes
    ]
    assert suffix_array.longest_previous_factors(suffixes, lcp).tolist() == expected


def make_edge_case_texts(window_size):
    rng = random.Random(window_size)
    footer, exact, short = text_of(1, window_size // 3), *(
        "".join(rng.choices("xyz", k=k)) for k in (window_size, window_size - 1)
    )
    texts = [
        f"{text_of(10 + i, i)}{footer[i % 7 :]}{text_of(500 + i, i % 9)}"
        for i in range(150)
    ]
    texts += [text_of(2, 300)] * 120 + [
        text_of(3, 200) * 2,
        "a" * window_size,
        "b" * (window_size + 1),
        "né" * 900,
        "c" * 3_000,
    ]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        exact[: window_size // 2],
        exact[window_size // 2 :],
    ]
    texts += [None, "", text_of(4, 25_000), text_of(4, 25_000)[55_000:75_000]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, keep_first, bucket_pieces",
    [(400, False, 2_048), (400, True, 8), (21, False, 2)],
)
def test_remove_repeats_matches_brute_force(spark, size, keep_first, bucket_pieces):
    texts = make_edge_case_texts(size)
    result = remove_repeats(
        documents(spark, enumerate(texts)), size, keep_first, bucket_pieces
    )
    actual = collect_sorted_rows(
        result.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    )
    assert actual == brute_force_repeats(texts, size, keep_first)


def test_null_ids_sort_last_and_duplicate_rows_both_count_as_first_occurrence(spark):
    rows = [
        (None, "-passage+"),
        (4, "(passage)"),
        (4, "(passage)"),
        (4, "unrelated"),
        (5, "passage"),
    ]
    result = remove_repeats(documents(spark, rows), min_bytes=7)
    expected = [
        (None, b"-+"),
        (4, b"(passage)"),
        (4, b"(passage)"),
        (4, b"unrelated"),
        (5, b""),
    ]
    assert collect_sorted_rows(result, "doc_id", "kept") == expected
    assert collect_sorted_rows(result.filter("doc_id IS NULL"), "removed") == [
        ([{"start": 1, "end": 8}],)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
