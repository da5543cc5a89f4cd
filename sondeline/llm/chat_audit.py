"""Audit formatted conversations to verify that formatting is lossless and the loss mask covers the right text."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from sondeline.llm.chat import parse_turns, decode_loss_spans
from sondeline.llm.tasks import map_rows
from sondeline.llm.tokens import Tokenizer

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_CONTENT_SCHEMA = "n_turns long, turns string, loss string, formatted_chars long"


def compute_conversation_digests(
    formatted_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """One row of digests per conversation in the output of :func:`~sondeline.llm.chat.format_conversations`.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed per turn) come from parsing the rendered
    text, which has ``formatted_chars`` code points. ``loss_chars`` and ``loss_sha256`` come from decoding the masked
    tokens. Only the pieces of a conversation that was cut are shuffled, to be streamed through its digests.
    """

    def parse_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, section, piece, is_whole, text, input_ids, loss_mask in rows:
            turns = parse_turns(text)
            loss_text = "".join(decode_loss_spans(tokenizer, input_ids, loss_mask))
            content = (
                len(turns),
                "".join(f"{role}\n{message}\n" for role, message in turns),
                loss_text,
                len(text),
            )
            yield conv_id, section, piece, *(
                (_compute_digests([content]), None) if is_whole else (None, content)
            )

    def merge_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digests), pieces in groupby(rows, itemgetter(0, 3)):
            yield conv_id, *(
                digests.values()
                if digests
                else _compute_digests(piece[4].values() for piece in pieces)
            )

    pieces_df = formatted_df.select(
        "conv_id", "section", "piece", "is_whole", "text", "input_ids", "loss_mask"
    )
    schema = f"conv_id long, section long, piece int, digests struct<{_DIGEST_SCHEMA}>, content struct<{_CONTENT_SCHEMA}>"
    parsed_df = map_rows(pieces_df, parse_pieces, schema).repartition("conv_id")
    return map_rows(
        parsed_df.sortWithinPartitions("conv_id", "section", "piece"),
        merge_pieces,
        f"conv_id long, {_DIGEST_SCHEMA}",
    )


def _compute_digests(contents: Iterable[Iterable]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn_count, turns_text, loss_text, length in contents:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + turn_count
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + length
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
