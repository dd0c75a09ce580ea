"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from leadline.llm import chat
from leadline.llm.corpus import read_table
from leadline.llm.queries import conversation_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    stored,
    table,
    with_conflicting_columns,
)

TEXT_TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TYPED_TURNS_SCHEMA = (
    f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<{chat.PART_SCHEMA}>"
)
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def test_parts_become_numbered_placeholders_and_attachments(spark):
    user_parts = [
        {"kind": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"text": "Is <image:1> 😀?"},
        {"kind": "audio", "uri": "purr.wav", "seconds": 0.28},
    ]
    assistant_parts = [
        {"kind": "text", "text": "Yes."},
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        {"kind": "text", "text": "See?"},
    ]
    incomplete_parts = [
        {"kind": "image"},
        {"kind": "audio", "seconds": float("nan")},
        {"kind": "video"},
        None,
    ]
    rows = [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    rows += [
        (2, 0, "user", incomplete_parts),
        (2, 1, None, None),
        (2, 2, "assistant", []),
    ]
    first, second = sorted(
        chat.format_conversations(table(spark, rows, TYPED_TURNS_SCHEMA)).collect()
    )
    assert first.text == (
        "<turn>user<body><image:1>\nIs <\\image:1> 😀?\n<audio:2></turn>\n"
        "<turn>assistant<body>Yes.\n<document:3>\nSee?</turn>\n"
    )
    assert [first.text[slice(*span)] for span in first.loss_spans] == ["Yes.", "See?"]
    assert [
        (a.uri, a.tokens, first.text[slice(*a.placeholder)]) for a in first.attachments
    ] == [
        ("cat.png", 3, "<image:1>"),
        ("purr.wav", 7, "<audio:2>"),
        ("cats.pdf", 512, "<document:3>"),
    ]
    assert (first.attachment_tokens, second.attachment_tokens, second.loss_spans) == (
        522,
        258,
        [],
    )
    assert second.text.endswith(
        "\n</turn>\n<turn><body></turn>\n<turn>assistant<body></turn>\n"
    )


def test_control_strings_and_edge_case_rows_round_trip(uncoalesced):
    rng = random.Random(0)
    fragments = [
        *r"< \ \\ / turn> <turn> </turn> <body> body> <image:1> $1 😀".split(),
        "\n",
        "\ufeff",
    ]
    roles = ["user", "assistant", "assistant", None, "<body>x</turn>\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=8)) for _ in range(600)),
    ]
    keys = [None, *range(9)]
    rows = [
        (rng.choice(keys), rng.choice(keys), rng.choice(roles), text) for text in texts
    ]
    rows += [*rows[:20], *((77, n, "assistant", f"é{n} " * 20) for n in range(20_000))]
    turns = with_conflicting_columns(table(uncoalesced, rows, TEXT_TURNS_SCHEMA))
    assert collect_multiset(conversation_digests(turns), *DIGEST_COLUMNS) == Counter(
        reference_digests(rows)
    )
    assert conversation_digests(table(uncoalesced, [], TEXT_TURNS_SCHEMA)).isEmpty()


def test_segments_concatenate_to_full_conversation(spark):
    rows = [(1, turn, "assistant", f"a < b \\ {turn}") for turn in range(5)]
    turns = chat.with_text_parts(table(spark, rows, TEXT_TURNS_SCHEMA))
    segments = sorted(chat.format_conversations(turns, segment_turns=2).collect())
    assert (
        "".join(row.text for row in segments)
        == chat.format_conversations(turns).first().text
    )
    assert [row.text[slice(*row.loss_spans[0])] for row in segments] == [
        r[3] for r in rows[::2]
    ]


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample, capsys):
    digests = conversation_digests(read_table(spark, sample, "conversations"))
    digests.explain()
    assert re.findall("Exchange|Python|Pandas|Arrow", capsys.readouterr().out) == [
        "Exchange"
    ]
    rows = stored(sample, "conversations", "conv_id", "turn", "role", "text")
    assert collect_multiset(digests, *DIGEST_COLUMNS) == Counter(
        reference_digests(rows)
    )
