"""Offsets from token lengths, against a library that tracks them. All texts here are made up for the test."""

import os
import pickle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm.tokens import read_tokenizer

SPECIAL_TOKENS = ["<|a|>", "<|é|>"]
FRAGMENTS = [
    *SPECIAL_TOKENS,
    "<|",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "'s",
    "word",
    "Ünï",
    "語",
    "😀",
    "42",
    "?!",
    "\0",
]


@pytest.fixture(scope="module")
def both():
    """One vocabulary from its two files, as a task receives it."""
    paths = (
        os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")
        for kind in ("tiktoken", "json")
    )
    return [
        pickle.loads(pickle.dumps(read_tokenizer(path, SPECIAL_TOKENS)))
        for path in paths
    ]


def assert_same_tokens(both, text):
    from_ranks, tracked = (tokenizer.encode(text) for tokenizer in both)
    np.testing.assert_array_equal(from_ranks, tracked)
    assert all(tokenizer.decode(from_ranks.ids.tolist()) == text for tokenizer in both)


@settings(max_examples=500, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_both_files_give_the_same_ids_and_offsets(both, text):
    assert_same_tokens(both, text)


@pytest.mark.parametrize("length", [999, 1_000, 1_001, 1_002, 2_001])
@pytest.mark.parametrize("following", ["", "x", SPECIAL_TOKENS[0]])
def test_long_white_space_is_one_piece(both, length, following):
    assert_same_tokens(both, " " + "\n" * length + following)


@pytest.mark.parametrize("character", " \na7!")
def test_a_run_of_over_a_million_characters_comes_back(both, character):
    text = character * 1_100_000 + "x"
    ids, starts, ends = both[0].encode(text)
    assert both[0].decode(ids.tolist()) == text and (starts[0], ends[-1]) == (
        0,
        len(text),
    )
