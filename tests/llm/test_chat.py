"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import chat, queries

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"
AUDIT_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_FRAGMENTS = [
    *"<|>\\\n🙂a",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>\n",
    "<\\|im_end|>",
    "<|image|>",
]


def _format_text_messages(messages, **options):
    return chat.format_conversations(
        messages.withColumn("parts", chat.text_parts(col("text"))), **options
    )


def _expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digest = brute_force.sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        )
        expected[conv_id] = (
            len(turns),
            digest,
            len(loss_text),
            brute_force.sha256(loss_text),
        )
    return expected


@pytest.mark.parametrize("turns_per_segment", [128, 3])
def test_adversarial_texts_and_roles_round_trip(frame, turns_per_segment):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (n % 20, n - 50, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(600)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    rows += [
        (30, None, "user", "last"),
        (30, 1, None, "a"),
        (30, 1, "user", "b"),
        (30, 1, "user", "b"),
    ]
    formatted = _format_text_messages(
        frame(rng.sample(rows, len(rows)), MESSAGES_SCHEMA),
        turns_per_segment=turns_per_segment,
    )
    assert collect_by_id(
        chat.audit_conversations(formatted), *AUDIT_COLUMNS, key="conv_id"
    ) == _expected_audit(rows)


def test_typed_parts_become_placeholders_with_references_and_token_counts(frame):
    user_parts = [
        {"type": "text", "text": "é <"},
        {"text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    attachment_parts = [
        {"type": "document", "uri": "c.pdf"},
        None,
        {"type": "video", "uri": "d"},
    ]
    assistant_parts = [{"text": "See"}, *attachment_parts, {"text": "ok"}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = chat.format_conversations(
        frame(rows, f"conv_id bigint, turn int, role string, parts {PARTS_TYPE}")
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>é <\\|image|><|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>See<|document|><|attachment|>ok<|im_end|>\n"
        "<|im_start|>user<|im_sep|><|im_end|>\n"
    )
    assert [attachment.uri for attachment in row.attachments] == [
        "a.png",
        "b.wav",
        "c.pdf",
        "d",
    ]
    assert [attachment.tokens for attachment in row.attachments] == [768, 75, 512, 1]
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 1356
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "See",
        "",
        "ok",
    ]


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    colliding_df = turns.withColumns(
        {name: lit("x") for name in ("segment", "fragments", "start", "kind", "turns")}
    )
    segments = (
        _format_text_messages(colliding_df)
        .orderBy("segment")
        .select(chat.parse_turns(col("text"))["text"])
        .collect()
    )
    assert max(len(texts) for (texts,) in segments) == chat.TURNS_PER_SEGMENT
    assert [text for (texts,) in segments for text in texts] == list(
        map(str, range(5000))
    )


def test_empty_input_returns_no_conversations(frame):
    assert (
        chat.audit_conversations(
            _format_text_messages(frame([], MESSAGES_SCHEMA))
        ).collect()
        == []
    )


def test_stored_conversations_round_trip_without_python_udfs(spark, data_dir):
    messages = queries.table(spark, data_dir, "conversations")
    audit = chat.audit_conversations(_format_text_messages(messages))
    assert collect_by_id(audit, *AUDIT_COLUMNS, key="conv_id") == _expected_audit(
        messages.collect()
    )
    assert not re.search(
        "Python|Pandas|Arrow", audit._jdf.queryExecution().executedPlan().toString()
    )
