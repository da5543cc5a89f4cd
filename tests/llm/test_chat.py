"""Lossless round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm import chat
from sondeline.llm.chat_audit import compute_conversation_digests
from tests.llm.support import text_of, with_conflicting_columns
from tests.support import collect_sorted_rows, table

FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    chat.START,
    chat.SEPARATOR,
    chat.END,
    "<|endoftext|>",
    " ",
    "\n",
    "ok",
    "é",
    "😀",
    "\0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["assistant", "user"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=6,
)


@pytest.fixture(
    scope="module", params=[None, "byte_bpe_50k.json"], ids=["ranks", "json"]
)
def tokenizer(request):
    return chat.load_tokenizer(
        request.param and os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


@settings(max_examples=300, deadline=None)
@given(turns=TURNS)
def test_text_cannot_inject_turns_or_corrupt_loss_mask(tokenizer, turns):
    text, loss_spans = chat.render_turns(turns, ["assistant"])
    ids, mask = (values.tolist() for values in chat.encode(tokenizer, text, loss_spans))
    assert chat.parse_turns(text) == turns and tokenizer.decode(ids) == text
    assert sum(token in tokenizer.special.values() for token in ids) == 3 * len(turns)
    assert chat.decode_loss_spans(tokenizer, ids, mask) == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_train_on_end_includes_end_token_in_loss_mask(tokenizer):
    text, loss_spans = chat.render_turns(
        [("user", "hi"), ("assistant", "hello")], ["assistant"], train_on_end=True
    )
    assert (
        text
        == "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>hello<|im_end|>"
    )
    ids, mask = chat.encode(tokenizer, text, loss_spans)
    assert [tokenizer.decode([token]) for token in ids[mask].tolist()] == [
        "hello",
        chat.END,
    ]


def test_edge_case_conversations_round_trip(spark, tokenizer):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (-1, None, None),
            *[(3, "assistant", "a")] * 2,
            (3, "user", ""),
            (None, "assistant", " z\n"),
        ],
        2: [(0, "assistant", text_of(1, 100_000)), (1, "user", "so long")],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(2_500)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        normalized = [(role or "", text or "") for _, role, text in turns]
        loss_text = "".join(text for role, text in normalized if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in normalized)
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                loss_digest,
                len(chat.render_turns(normalized, [])[0]),
            )
        )
    assert (
        collect_sorted_rows(
            compute_conversation_digests(
                chat.format_conversations(make_turns_df(spark, rows), tokenizer),
                tokenizer,
            )
        )
        == expected
    )


def test_concatenated_chunks_match_unsplit_conversation(spark, tokenizer):
    turns = make_turns_df(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], text_of(turn, 9))
            for turn in range(60)
        ],
    )
    [unsplit] = chat.format_conversations(turns, tokenizer).collect()
    chunks = sorted(
        chat.format_conversations(
            turns, tokenizer, max_turns=16, max_characters=500
        ).collect()
    )
    assert (
        unsplit.is_whole
        and len(chunks) > 4
        and not any(chunk.is_whole for chunk in chunks)
    )
    for name in ("text", "input_ids", "loss_mask"):
        assert [value for chunk in chunks for value in chunk[name]] == list(
            unsplit[name]
        )


def test_empty_input_returns_no_conversations(spark, tokenizer):
    assert compute_conversation_digests(
        chat.format_conversations(make_turns_df(spark, []), tokenizer), tokenizer
    ).isEmpty()
