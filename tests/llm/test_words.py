"""Tests for batch word tokenization and hashing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm import spans, words
from tests.llm import support

TEXTS = st.lists(st.text("aAbZ9_ .\t\n\x0b\x00éİ 😀", max_size=60), max_size=6)


@pytest.mark.parametrize("name", ["NON_SPACE", "ALPHANUMERIC"])
@settings(deadline=None)
@given(texts=TEXTS)
def test_split_matches_regex_and_hashes_are_consistent_and_collision_free(name, texts):
    batch = words.Words.split([text.encode() for text in texts], getattr(words, name))
    expected = [support.extract_words(text, getattr(support, name)) for text in texts]
    decoded = [
        batch.data[start : start + length].decode()
        for start, length in zip(batch.starts, batch.lengths)
    ]
    assert decoded == sum(expected, []) and batch.counts.tolist() == list(
        map(len, expected)
    )
    hashes = batch.hashes().tolist()
    assert len(set(decoded)) == len(set(hashes)) == len(set(zip(decoded, hashes)))


def test_hash_depends_on_every_byte_of_a_long_word():
    variants = [
        b"a" * position + b"b" + b"a" * (299 - position) for position in range(300)
    ]
    assert len(set(words.Words.split(variants, words.NON_SPACE).hashes())) == 300


def test_overlapping_or_adjacent_spans_are_merged_on_replacement():
    assert (
        spans.replaced("0123456789", [(7, 8), (1, 3), (2, 4), (4, 5), (2, 3)], "_")
        == "0_56_89"
    )
