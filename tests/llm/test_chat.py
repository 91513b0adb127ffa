"""Test chat event replay against hand-written logs and formatting by round trip. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from accountloom.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    replay_events,
    format_conversations,
    parse_pages,
    turns_to_events,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_duplicates_and_conflicting_columns
from tests.support import to_multiset, physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, turns, **options):
    return format_conversations(
        turns_to_events(spark.createDataFrame(turns, TURN_SCHEMA)), **options
    )


def test_replay_handles_out_of_order_and_duplicate_events(spark):
    histories = {
        "Hello": [("message", "He"), ("delta", "l"), ("delta", "l"), ("delta", "o")],
        "right": [("message", "wrnog"), ("edit", "wrong"), ("edit", "right")],
        "new one": [
            ("message", "old"),
            ("delta", "!"),
            ("regenerate", "new"),
            ("delta", " one"),
        ],
        "bare": [
            ("delta", "ba"),
            ("delta", None),
            ("typing", "?"),
            (None, "?"),
            ("delta", "re"),
        ],
        "back": [("message", "here"), ("delete", None), ("edit", "back")],
        None: [("message", "gone"), ("delete", None), ("delta", "late")],
    }
    events = [
        (1, turn, 0, seq, kind, None if seq else "user", text)
        for turn, history in enumerate(histories.values())
        for seq, (kind, text) in enumerate(history)
    ]
    Random(0).shuffle(events)
    replayed_df = replay_events(
        add_duplicates_and_conflicting_columns(
            spark.createDataFrame(events, EVENT_SCHEMA)
        )
    )
    assert to_multiset(replayed_df) == to_multiset(
        (1, 0, i, "user", text) for i, text in enumerate(histories) if text
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    pages_df = formatted(spark, [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "a\\b")])
    (page,) = pages_df.collect()
    assert page.formatted == (
        "<|im_start|>user<|im_sep|>a\\\\b<|im_end|><|im_start|>assistant<|im_sep|>😀<\\/s><|im_end|>"
    )
    assert [
        page.formatted[start : start + length] for start, length in page.loss_spans
    ] == ["😀<\\/s>"]
    assert not any(
        node in physical_plan(pages_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_roles_and_texts_round_trip_without_control_token_injection(spark):
    rng = Random(1)
    control_tokens = ChatTemplate().controls
    fragments = [
        *control_tokens,
        "\\",
        "\\\\",
        "<",
        "|",
        "<\\",
        "/s>",
        "$1",
        "\n",
        "é",
        "[",
        "im_end|>",
    ]
    injection_attempts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, *injection_attempts]
    turns = [(1, i, ["assistant", text][i % 2], text) for i, text in enumerate(texts)]
    pages = parse_pages(formatted(spark, turns)).orderBy("page").collect()
    assert [tuple(turn) for page in pages for turn in page.turns] == [
        (role or "", text or "") for _, _, role, text in turns
    ]
    assert "".join(page.loss_text for page in pages) == "".join(
        text or "" for text in texts[::2]
    )
    full_text = "".join(page.formatted for page in pages)
    assert [full_text.count(token) for token in control_tokens] == [len(turns)] * 3 + [
        0
    ] * (len(control_tokens) - 3)


def test_digests_handle_ties_duplicates_and_nulls_across_pages(spark):
    turns = [
        (None, None, "assistant", "z"),
        (None, 5, "user", "b"),
        (None, -3, None, None),
    ]
    turns += [(None, 5, "assistant", "é")] * 2
    (row,) = compute_conversation_digests(
        formatted(spark, turns, page_turns=2)
    ).collect()
    transcript = "\n\nassistant\né\nassistant\né\nuser\nb\nassistant\nz\n"
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, "ééz")]
    assert row[:5] == (None, 5, digests[0], 3, digests[1])


def test_paginates_large_conversation(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "'' text"
    )
    pages_df = format_conversations(turns_to_events(turns_df))
    assert tuple(pages_df.selectExpr("max(n_turns)", "sum(n_turns)").first()) == (
        64,
        20_000,
    )


def test_handles_empty_event_log(spark):
    assert compute_conversation_digests(formatted(spark, [])).isEmpty()


def test_rejects_control_token_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(separator="\n")
