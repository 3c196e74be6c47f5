"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
from itertools import compress

from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.chat import (
    ChatSettings,
    audit_conversations,
    load_chat_tokenizer,
    format_conversations,
)
from barcast.llm.jobs import formatted_chat_audit, read_table
from tests.llm.support import generate_text, add_conflicting_columns

TOKENIZER, TEMPLATE = load_chat_tokenizer()
TEXT_FRAGMENTS = [
    *"\\<>/;02 \né",
    "<turn>",
    "</turn>",
    "<text>",
    "turn",
    "<|endoftext|>",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(rows) -> dict:
    conversations, digests = {}, {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(conv_turns), transcript_hash, len(loss_text), loss_hash)
    return digests


def collect_digests(audit_df) -> dict:
    return {row.conv_id: row[1:5] for row in audit_df.collect()}


@given(
    st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=3)
)
def test_template_round_trips_and_prevents_special_token_injection(conversation):
    text, spans = TEMPLATE.render(conversation)
    assert TEMPLATE.parse(text) == conversation
    bodies = [
        TEMPLATE.unescape(text.encode()[start:end].decode()) for start, end in spans
    ]
    assert bodies == [body for _, body in conversation]
    special_tokens = TOKENIZER.get_added_tokens_decoder()
    assert sum(
        token in special_tokens for token in TOKENIZER.encode(text).ids
    ) == 3 * len(conversation)


def test_sample_conversations_round_trip(spark, data_root):
    turns_df = read_table(spark, str(data_root / "sf0.01"), "conversations")
    assert collect_digests(formatted_chat_audit(turns_df)) == expected_digests(
        turns_df.collect()
    )


def test_edge_case_turns_round_trip(spark):
    rows = [
        (1, 2, "assistant", "\n\n 😀 </turn>\\ "),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
        *[(2, 0, "assistant", "twice")] * 2,
        (2, 0, "assistant", ""),
        (None, 0, "user", "<|endoftext|>"),
        (3, 0, "assistant", generate_text(1, 150_000)),
    ]
    audit_df = formatted_chat_audit(add_conflicting_columns(turns(spark, rows)))
    assert collect_digests(audit_df) == expected_digests(rows)
    assert formatted_chat_audit(turns(spark, [])).collect() == []


def test_chunked_conversation_matches_unchunked_encoding(spark):
    turn_numbers = [*range(150), *[40] * 60, None]
    rows = [
        (1, turn, ("user", "assistant")[n % 2], generate_text(n, 9))
        for n, turn in enumerate(turn_numbers)
    ]
    [unchunked] = format_conversations(turns(spark, rows)).collect()
    chunked_df = format_conversations(
        turns(spark, rows), settings=ChatSettings(max_characters=1000)
    )
    chunks = sorted(chunked_df.collect())
    assert unchunked.input_ids == TOKENIZER.encode(unchunked.text).ids
    assert max(len(chunk.text) for chunk in chunks) < 1100
    assert [
        token for chunk in chunks for token in chunk.input_ids
    ] == unchunked.input_ids
    assert [flag for chunk in chunks for flag in chunk.loss_mask] == unchunked.loss_mask
    assert collect_digests(audit_conversations(chunked_df)) == expected_digests(rows)


def test_train_on_close_includes_closing_marker_in_loss_mask(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi.")]
    settings = ChatSettings(train_on_close=True)
    [row] = format_conversations(turns(spark, rows), settings=settings).collect()
    assert (
        row.text == "<turn>user<text>Hello?</turn>\n<turn>assistant<text>Hi.</turn>\n"
    )
    assert (
        TOKENIZER.decode(list(compress(row.input_ids, row.loss_mask)), False)
        == "Hi.</turn>"
    )
