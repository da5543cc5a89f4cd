"""Render conversations for training, with loss masks aligned to the tokens by offset.

Each conversation is rendered in full and tokenized once. The spans of the trained turns are then matched to token
offsets by binary search, so the mask lines up with the exact tokens the model will see.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. All three markers are special tokens, so no token crosses a
text boundary. In roles and texts, ``<|`` is escaped by inserting a backslash between the two characters, in addition
to any backslashes already there. This prevents special token injection and is always reversible.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.llm.arrays import concat_ranges
from sondeline.llm.tasks import batch_by_size, map_rows
from sondeline.llm.tokens import Tokenizer, read_tokenizer
from sondeline.primitives.joins import join_lookup

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

Turn = tuple[str, str]

_FORMATTED_SCHEMA = """conv_id long, section long, piece int, is_whole boolean,
    text string, input_ids array<int>, loss_mask array<boolean>"""
_LAST_SECTION = (1 << 63) - 1


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    max_turns: int = 1_000,
    max_characters: int = 500_000,
) -> DataFrame:
    """Render the ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with a tokenizer from :func:`load_tokenizer`.

    Returns ``conv_id``, the rendered ``text``, its ``input_ids`` and a ``loss_mask``. The mask covers the text
    tokens of ``trained_roles`` and, with ``train_on_end``, their end-of-turn markers.

    Each conversation produces one row with ``is_whole`` set, unless it exceeds ``max_turns`` or continues past
    ``max_characters``. In that case it is split at turn boundaries and distributed across tasks. Concatenating its
    rows in ``section`` and ``piece`` order reproduces the full text, tokens and mask exactly.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept. A null role or text
    is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a null id form one conversation.
    """
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("id")).alias(
        "conversation"
    )
    string_cols = (
        F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))
        for name in ("role", "text")
    )
    turns = turns.select(conversation_key, "turn", *string_cols).toDF(
        "conversation", "turn", "role", "text"
    )
    long_conversations = (
        turns.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )
    is_long = F.col("count").isNotNull()
    section = F.when(
        is_long, F.coalesce(F.floor(F.col("turn") / max_turns), F.lit(_LAST_SECTION))
    ).otherwise(0)
    sorted_turns = (
        join_lookup(turns, long_conversations, ["conversation"], "left")
        .select(
            "conversation.id",
            section.alias("section"),
            is_long.alias("is_long"),
            "turn",
            "role",
            "text",
        )
        .repartition("id", "section")
        .sortWithinPartitions("id", "section", F.asc_nulls_last("turn"), "role", "text")
        .drop("turn")
    )

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section_id, is_split), section_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            chunks = batch_by_size(
                (row[3:] for row in section_rows),
                lambda turn: len(turn[1]) + 32,
                max_characters,
            )
            for chunk_idx, (chunk, next_chunk) in enumerate(
                pairwise(chain(chunks, [None]))
            ):
                text, loss_spans = render_turns(chunk, trained_roles, train_on_end)
                is_whole = not is_split and chunk_idx == 0 and next_chunk is None
                yield conv_id, section_id, chunk_idx, is_whole, text, *encode(
                    tokenizer, text, loss_spans
                )

    return map_rows(sorted_turns, encode_partition, _FORMATTED_SCHEMA)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer that :func:`~sondeline.llm.tokens.read_tokenizer` finds at the path, with the markers added."""
    tokenizer = read_tokenizer(path, [START, SEPARATOR, END])
    if unescaped := [token for token in tokenizer.special if escape(token) == token]:
        raise ValueError(f"texts could forge the special tokens {unescaped}")
    return tokenizer


def render_turns(
    turns: Iterable[Turn], trained_roles: Collection[str], train_on_end: bool = False
) -> tuple[str, np.ndarray]:
    """Render (role, text) turns and return the text with its loss spans in ascending order."""
    parts, loss_spans, length = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        start = length + len(header)
        length = start + len(body) + len(END)
        parts += (header, body, END)
        if role in trained_roles:
            loss_spans.append((start, length if train_on_end else start + len(body)))
    return "".join(parts), np.array(loss_spans, np.int64).reshape(-1, 2)


def encode(
    tokenizer: Tokenizer, text: str, trained: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's token ids and a loss mask marking the tokens that overlap a span in ``trained``."""
    ids, starts, ends = tokenizer.encode(text)
    start_idx = np.searchsorted(ends, trained[:, 0], side="right")
    end_idx = np.searchsorted(starts, trained[:, 1], side="left")
    mask = np.zeros(len(starts), bool)
    mask[concat_ranges(start_idx, end_idx - start_idx)] = True
    return ids, mask


def parse_turns(text: str) -> list[Turn]:
    """Parse text produced by :func:`render_turns` back into turns."""
    pairs = (turn.removeprefix(START).split(SEPARATOR) for turn in text.split(END)[:-1])
    return [(unescape(role), unescape(body)) for role, body in pairs]


def decode_loss_spans(
    tokenizer: Tokenizer, input_ids: ArrayLike, loss_mask: ArrayLike
) -> list[str]:
    """Decode and unescape each contiguous run of tokens where ``loss_mask`` is true."""
    spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    ids = np.asarray(input_ids)
    return [unescape(tokenizer.decode(ids[start:end].tolist())) for start, end in spans]


def escape(text: str) -> str:
    """Escape sequences that could be interpreted as a marker."""
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(?=\\*+\|)", "<", text)
