"""Tokenizers with offset mapping, loaded from ``tiktoken`` or Hugging Face ``tokenizers`` vocabulary files.

Tokenizers are serialized in full to the executors, so the executors do not need access to the file.
"""

import base64
import os
from collections.abc import Sequence
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Standard BPE pre-tokenization pattern. Long whitespace runs are consumed in chunks first, which gives the same
# splits but keeps a run of millions of characters from overflowing the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{250}(?=\s\s))*\s+(?!\S)|\s+"


class Tokens(NamedTuple):
    """Token ids and their spans in code points. A token containing part of a character spans the whole character."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tokenizer(Protocol):
    """A tokenizer that encodes each ``special`` string as a single token wherever it appears."""

    special: dict[str, int]

    def encode(self, text: str) -> Tokens:
        """Tokenize the full text without adding extra tokens."""

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, including special tokens."""


def read_tokenizer(path: str | None, special_tokens: Sequence[str]) -> Tokenizer:
    """Load a ``.tiktoken`` or ``tokenizers`` file (by default from ``TOKENIZER_DIR``) and add ``special_tokens``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return (RankTokenizer if path.endswith(".tiktoken") else JsonTokenizer)(
        path, special_tokens
    )


class RankTokenizer:
    """Byte-level BPE loaded from a rank file. Tokens are contiguous, so offsets are cumulative token lengths.

    Special token ids start at ``first_special_id``. The default leaves one id reserved for the end-of-text token.
    """

    def __init__(
        self,
        path: str,
        special_tokens: Sequence[str],
        pattern: str = SPLIT_PATTERN,
        first_special_id: int | None = None,
    ):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        start_id = (
            max(ranks.values()) + 2 if first_special_id is None else first_special_id
        )
        self.special = {
            content: token_id
            for token_id, content in enumerate(special_tokens, start_id)
        }
        self._encoding = tiktoken.Encoding(
            path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special
        )
        # Per token: the number of characters that start in it, and whether it starts with a UTF-8 continuation byte.
        self._begun = np.zeros(self._encoding.n_vocab, np.int16)
        self._continues = np.zeros(self._encoding.n_vocab, bool)
        for token, token_id in chain(
            ranks.items(),
            ((s.encode(), token_id) for s, token_id in self.special.items()),
        ):
            is_continuation = [byte >> 6 == 0b10 for byte in token]
            self._begun[token_id], self._continues[token_id] = is_continuation.count(
                False
            ), any(is_continuation[:1])

    def encode(self, text: str) -> Tokens:
        """Tokenize the full text without adding extra tokens."""
        ids = self._encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        ).astype(np.int32)
        char_counts = self._begun[ids]
        ends = np.cumsum(char_counts, dtype=np.int64)
        return Tokens(ids, ends - char_counts - self._continues[ids], ends)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(ids)


class JsonTokenizer:
    """Wrapper for any ``tokenizers`` file. Tracking offsets through normalization makes it several times slower."""

    def __init__(self, path: str, special_tokens: Sequence[str]):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.add_special_tokens(list(special_tokens))
        # Disable post-processing, which would add extra tokens and trim whitespace from the offsets.
        self._tokenizer.post_processor = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> Tokens:
        """Tokenize the full text without adding extra tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        return Tokens(np.array(encoding.ids, np.int32), starts, ends)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, including special tokens."""
        # Decode special tokens separately, since the library's byte-level decoder would corrupt non-ASCII ones.
        special_by_id = {
            token_id: content for content, token_id in self.special.items()
        }
        return "".join(
            (
                "".join(map(special_by_id.get, run))
                if is_special
                else self._tokenizer.decode(list(run))
            )
            for is_special, run in groupby(
                ids, lambda token_id: token_id in special_by_id
            )
        )
