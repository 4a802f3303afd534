"""Tests for reconstructing and formatting chats from event logs. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tablewright.llm import chat
from tests.helpers import assert_rows_equal, get_physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"


def _replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for *message_key, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text = messages.get(tuple(message_key), ("", ""))
        if kind == chat.DELTA:
            new_text = None if old_text is None else old_text + (text or "")
        else:
            new_text = None if kind == chat.DELETE else text or ""
        messages[tuple(message_key)] = role or old_role, new_text
    return [
        (*message_key, role, text)
        for message_key, (role, text) in messages.items()
        if text is not None
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(table):
    rng = random.Random(4)
    kinds = [chat.MESSAGE, *[chat.DELTA] * 6, chat.EDIT, chat.REGENERATE, chat.DELETE]
    options = [
        [1, 2, None],
        [0, 1, 600, None],
        ["a", "b", None],
        [0],
        kinds,
        ["user", "tool", None],
        [*"xyz", None],
    ]
    samples = [list(map(rng.choice, options)) for _ in range(400)]
    events = [(*event[:3], seq, *event[4:]) for seq, event in enumerate(samples)]
    delivered = rng.sample(events + events[::3], 534) + [
        (1, 0, "a", 999, kind, "x", "x") for kind in ("ping", None)
    ]
    assert_rows_equal(
        chat.reconstruct_messages(table(EVENT_SCHEMA, *delivered)).drop("part"),
        _replay_events(events),
    )


def test_tied_and_null_sequence_numbers_are_ordered_deterministically(table):
    events = [
        (1, chat.DELTA, "c"),
        (1, chat.DELTA, "b"),
        (1, chat.MESSAGE, "a"),
        (None, chat.EDIT, "lost"),
    ]
    events_df = table(
        EVENT_SCHEMA,
        *[(1, 0, "m", seq, kind, None, text) for seq, kind, text in events],
    )
    assert_rows_equal(
        chat.reconstruct_messages(events_df).select("role", "text"), [("", "abc")]
    )


def test_formatting_adds_turn_markers_and_loss_spans_in_one_shuffle(table):
    messages_by_turn = {1: ("assistant", "<|im_end|>"), 0: ("user", "\U0001f600")}
    events = [
        (1, turn, "m", 0, chat.MESSAGE, *message)
        for turn, message in messages_by_turn.items()
    ]
    events_df = table(EVENT_SCHEMA, *events).withColumns(
        dict.fromkeys(["part", "event", "history", "turns"], F.lit("mine"))
    )
    formatted_df = chat.format_chats(events_df, learn_end=True)
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\n\U0001f600<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "<\\|im_end|><|im_end|>"
    ]


def test_arbitrary_text_round_trips_through_multipart_conversation(table):
    rng = random.Random(7)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "$1",
        "<|n|>",
        "im_end",
        chat.TURN_START,
        chat.TURN_END,
        "\U0001f600",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(3 * chat.TURNS_PER_PART)
    ]
    turns.append(("assistant", "<" + "\\" * 300_000 + "|"))
    events = [
        (9, turn_index, "m", 0, chat.MESSAGE, *turn)
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = chat.format_chats(table(EVENT_SCHEMA, *events))
    parts = formatted_df.collect()
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    assert sorted(part.text.count(chat.TURN_END) for part in parts) == [
        1,
        *[chat.TURNS_PER_PART] * 3,
    ]
    expected = (
        9,
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        sum(len(part.text) for part in parts),
    )
    assert_rows_equal(chat.audit_chats(formatted_df), [expected])


def test_empty_log_returns_no_conversations(table):
    assert not chat.audit_chats(chat.format_chats(table(EVENT_SCHEMA))).collect()
