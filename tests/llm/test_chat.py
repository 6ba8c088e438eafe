"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from ringvault.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    parse_turns,
    text_parts,
    extract_trained_texts,
)
from ringvault.llm.queries import chat_round_trip
from tests.compare import collect_rows
from tests.llm.corpus import table, with_clashing_columns

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
FRAGMENTS = [
    *"< | > [ ] & ; / s \\ $1 𝄞 amp; lt; #91; INST turn|> end|>".split(),
    *"<s> </s> [INST] [/INST] <|turn|> <|says|> <|end|> <|image|> &lt; &amp;".split(),
    "\n",
    "",
]


def make_text_part(text):
    return {"type": "text", "text": text}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_refs_and_token_counts(spark):
    question = [
        make_text_part("See 𝄞"),
        {"type": "image", "ref": "a.png", "width": 100, "height": 28},
        {"type": "audio", "ref": "b.wav", "seconds": 2.5},
    ]
    answer = [
        make_text_part("Here:"),
        {"type": "document", "ref": "c.pdf", "pages": 3},
        make_text_part("Done"),
    ]
    turns = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    messages_df = spark.createDataFrame(turns, MESSAGE_SCHEMA)
    row = format_conversations(messages_df, PartVisitor(tokens_per_second=10)).first()

    assert row.formatted == (
        "<s><|turn|>user<|says|>See 𝄞<|image|><|audio|><|end|>"
        "<|turn|>assistant<|says|>Here:<|document|>Done<|end|></s>"
    )
    assert [(part.type, part.ref, part.tokens) for part in row.attachments] == [
        ("image", "a.png", 4),
        ("audio", "b.wav", 25),
        ("document", "c.pdf", 768),
    ]
    assert all(
        row.formatted.startswith(f"<|{part.type}|>", part.start)
        for part in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Here:",
        "Done",
    ]
    assert row.expanded_tokens == (4 + 25 + 768) + (2 + 3) + (2 + 2 * 4)


def test_text_and_roles_cannot_inject_special_tokens_even_across_parts(spark):
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))

    conversations = [
        [
            (make_fuzz_text(), [make_fuzz_text()]),
            ("assistant", [make_fuzz_text(), make_fuzz_text(), make_fuzz_text()]),
        ]
        for _ in range(1500)
    ]
    rows = [
        (conv_id, turn, role, [make_text_part(text) for text in texts])
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, texts) in enumerate(conversation)
    ]
    formatted = F.col("formatted")
    result_df = format_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).select(
        "conv_id",
        formatted,
        parse_turns(formatted),
        extract_trained_texts(formatted, F.col("loss_spans")),
    )
    for conv_id, text, turns, trained_texts in result_df.collect():
        assert turns == [
            (role, "".join(texts)) for role, texts in conversations[conv_id]
        ]
        assert trained_texts == conversations[conv_id][1][1]
        assert list(map(text.count, ("<|", "<s>", "</s>", "[INST]", "[/INST]"))) == [
            6,
            1,
            1,
            0,
            0,
        ]


def test_long_conversation_is_segmented_and_round_trips(spark):
    turns_df = table(
        spark, "conversations", [(1, n, "assistant", f"t{n}") for n in range(2500)]
    )
    segments_df = format_conversations(
        turns_df.withColumn("parts", text_parts(F.col("text")))
    )
    assert collect_rows(segments_df, "segment", "n_turns") == [
        (0, 1024),
        (1, 1024),
        (2, 452),
    ]
    expected_digest = digest("".join(f"t{n}" for n in range(2500)))
    assert collect_rows(chat_round_trip(turns_df), "n_turns", "loss_sha256") == [
        (2500, expected_digest)
    ]


def test_round_trip_report_handles_edge_case_rows(spark):
    long_text = "</s>é" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "user", ""),
        (2, -3, "assistant", long_text),
    ]
    report_df = chat_round_trip(
        with_clashing_columns(table(spark, "conversations", rows))
    )
    transcript = "\n\n" + "".join(
        f"assistant\n{text}\n" for text in ("a", "a", "b", "last")
    )
    assert collect_rows(report_df.drop("formatted_chars", "expanded_tokens")) == [
        (None, 1, digest("user\n\n"), 0, digest("")),
        (1, 5, digest(transcript), 7, digest("aablast")),
        (2, 1, digest(f"assistant\n{long_text}\n"), len(long_text), digest(long_text)),
    ]


def test_handles_null_unknown_and_incomplete_parts(spark):
    parts = [
        None,
        {"type": "video", "text": "<|video|>"},
        {"type": "image"},
        {"type": "audio"},
    ]
    messages_df = spark.createDataFrame(
        [(1, 0, "user", parts), (2, 0, "user", None)], MESSAGE_SCHEMA
    )
    assert collect_rows(
        format_conversations(messages_df), "formatted", "attachments.tokens"
    ) == [
        ("<s><|turn|>user<|says|>&lt;|video|><|image|><|audio|><|end|></s>", [1, 25]),
        ("<s><|turn|>user<|says|><|end|></s>", []),
    ]


def test_handles_empty_input(spark):
    assert chat_round_trip(table(spark, "conversations", [])).isEmpty()
