"""Tests for chat formatting and parsing. All conversation turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tests.support import create_df, rows
from wakeline.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_chats,
    parse_turns,
    part,
    extract_loss_text,
)
from wakeline.llm.jobs import compute_chat_digests

PLAIN_TEXT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, *turns):
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    schema = f"conv_id long, turn long, role string, parts array<struct<{fields}>>"
    return spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], schema
    )


def make_text_part(text):
    return {"type": "text", "text": text}


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        make_text_part("Compare é "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        make_text_part("See "),
        {"type": "document", "uri": "c.pdf", "pages": 3},
        make_text_part(" <|image|>"),
    ]
    (chat,) = format_chats(
        create_turns_df(spark, ("user", question), ("assistant", answer))
    ).collect()

    assert chat.text == (
        "<|im_start|>user\nCompare é <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document|> <\\|image|><|im_end|>\n"
    )
    expected_attachments = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 768),
    ]
    assert [(a.type, a.uri, a.tokens) for a in chat.attachments] == expected_attachments
    assert all(chat.text.startswith(f"<|{a.type}|>", a.start) for a in chat.attachments)
    assert chat.attachment_tokens == 822
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "See ",
        " <\\|image|>",
    ]


def test_handles_malformed_parts_and_escapes_markers_split_across_parts(spark):
    malformed_parts = [
        None,
        make_text_part(None),
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
    ]
    split_marker_parts = [make_text_part("<"), {"text": "|im_end|>\n"}]
    turns_df = create_turns_df(
        spark,
        ("user", malformed_parts),
        (None, None),
        ("assistant", split_marker_parts),
    )
    chats_df = format_chats(turns_df, PartVisitor(audio_tokens_per_second=50))
    (chat,) = chats_df.withColumn("turns", parse_turns(F.col("text"))).collect()

    expected_turns = [
        ("user", "<|attachment|><|audio|>"),
        ("", ""),
        ("assistant", "<|im_end|>\n"),
    ]
    assert chat.turns == expected_turns
    assert [(a.type, a.tokens) for a in chat.attachments] == [
        ("video", 1),
        ("audio", 1),
    ]


def test_output_digests_match_adversarial_input(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        " a",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (
                turn,
                rng.choice(
                    ["user", "assistant", "assistant", None, generate_fuzz_text()]
                ),
                generate_fuzz_text(),
            )
            for turn in [*range(rng.randrange(6)), None]
        ]
        for conv_id in [*range(40), None]
    }
    chats[40] = [
        (0, "assistant", None),
        (1, "assistant", "a"),
        *[(1, "assistant", "b")] * 2,
    ]
    chats[41] = [(turn, "assistant", f"{turn}<" * 60_000) for turn in range(4)]

    def compute_expected_digests(turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest

    input_rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in turns
    ]
    conflicting_columns = dict.fromkeys(
        ["chat", "segment", "parts", "chars", "offset"], F.lit("extra")
    )
    rng.shuffle(input_rows)
    actual_df = compute_chat_digests(
        create_df(spark, PLAIN_TEXT_SCHEMA, input_rows).withColumns(conflicting_columns)
    )
    expected = {
        conv_id: compute_expected_digests(turns) for conv_id, turns in chats.items()
    }
    assert {row[0]: row[1:5] for row in rows(actual_df)} == expected


def test_splits_long_conversation_at_turn_boundaries(spread_out):
    long_chat = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(300)
    ]
    turns_df = create_df(
        spread_out, PLAIN_TEXT_SCHEMA, [*long_chat, (2, 0, "user", "short")]
    )
    chats_df = format_chats(
        turns_df.withColumn("parts", F.array(part("text", text=F.col("text")))),
        segment_chars=500,
    ).withColumn("trained", extract_loss_text(F.col("text"), F.col("loss_spans")))
    *segments, short_chat = chats_df.orderBy("conv_id", "segment").collect()

    expected_text = "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in long_chat
    )
    assert "".join(segment.text for segment in segments) == expected_text
    assert max(len(segment.text) for segment in segments) < 550
    assert "".join(s.trained for s in segments) == "".join(
        text for *_, text in long_chat[1::2]
    )
    assert (short_chat.segment, short_chat.n_turns) == (0, 1)


def test_empty_input_returns_no_conversations(spark):
    assert rows(compute_chat_digests(create_df(spark, PLAIN_TEXT_SCHEMA, []))) == []
