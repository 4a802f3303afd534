"""Convert a chat service's event log into training text with a loss mask.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a sequence
number ``seq``, a ``kind``, and an optional ``role`` and ``text``. The event kinds are:

- ``message``: starts the message with this text;
- ``delta``: appends this text;
- ``edit`` and ``regenerate``: replace the message's content with this text;
- ``delete``: deletes the message, unless a later ``message``, ``edit`` or ``regenerate`` recreates it.

The log is shuffled once. Conversations are split into parts of ``TURNS_PER_PART`` turns so that a very long one
cannot produce an oversized task or row; a typical conversation fits in a single part.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import bind_once
from tablewright.llm.texts import sanitize_text
from tablewright.plans.joins import flag_members
from tablewright.plans.tasks import Columns, map_partitions
from tablewright.plans.workspace import checkpoint

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 512

_OUTPUT_BATCH_SIZE = 10_000
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """Escape special tokens by adding one more backslash between each '<' and a following '|'."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _escape_role(role: Column) -> Column:
    """Escape a role, encoding newlines as a special token because a newline terminates the role."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def _final_message_state(history: Column) -> Column:
    """Reduce ordered events to a role, text and deletion flag. Text before the last non-delta event is discarded."""
    reset_positions = F.transform(
        history, lambda event, i: F.when(event["kind"] != DELTA, i + 1).otherwise(1)
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact(history["role"]), F.lit(-1)), F.lit("")
    )

    def build_state(events: Column) -> Column:
        text = F.array_join(events["text"], "")
        is_deleted = events[0]["kind"] == DELETE
        return F.struct(
            role.alias("role"), text.alias("text"), is_deleted.alias("is_deleted")
        )

    return bind_once(
        F.slice(history, F.array_max(reset_positions), F.array_size(history)),
        build_state,
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay events into final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events may arrive in any order. They are deduplicated and sorted by ``seq``, nulls first. Ties put deltas last,
    then sort by kind, role and text. Events with a null or unknown kind are ignored. The latest non-null role is used;
    a missing role or null text becomes an empty string. Null conversation and message ids are grouped like any other
    value. Extra columns are ignored, and an empty log returns no rows.
    """
    kind = F.col("kind")
    part = F.floor(F.col("turn") / TURNS_PER_PART).alias("part")
    content = F.make_valid_utf8("role").alias("role"), sanitize_text("text").alias(
        "text"
    )
    event = F.struct("seq", (kind == DELTA).alias("late"), kind, *content)
    valid_events = events.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
    partitioned = valid_events.select(
        "conv_id", part, "turn", "message_id", event.alias("event")
    ).repartition("conv_id", "part")
    message_keys = ["conv_id", "part", "turn", "message_id"]
    histories = partitioned.groupBy(message_keys).agg(
        F.sort_array(F.collect_set("event")).alias("history")
    )
    messages = histories.select(
        *message_keys, F.inline(F.array(_final_message_state(F.col("history"))))
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def render_conversations(
    messages: DataFrame,
    learned_roles: tuple[str, ...] = ("assistant",),
    learn_end: bool = False,
) -> DataFrame:
    """Render each conversation part as a row of ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    Loss spans are end-exclusive code point offsets covering the full escaped text of messages from ``learned_roles``,
    plus the end token if ``learn_end`` is set. Messages are ordered by turn, then id; null turns form a final part.
    """
    header = F.concat(
        F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")
    ).alias("header")
    body = escape(F.col("text")).alias("body")
    is_learned = F.col("role").isin(*learned_roles).alias("is_learned")
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", header, body, is_learned))
    )
    parts = messages.groupBy("conv_id", "part").agg(turns.alias("turns"))
    turns = F.col("turns")

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        span = F.struct(
            start.alias("start"), (end + learn_end * len(TURN_END)).alias("end")
        )
        spans = F.when(
            turn["is_learned"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END) + 1).alias("chars"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<chars: long, spans: array<struct<start: long, end: long>>>"
    )
    rendered = F.transform(
        turns,
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(f"{TURN_END}\n")),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_size(turns).cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.aggregate(turns, initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def format_chats(events: DataFrame, **render_options) -> DataFrame:
    """Reconstruct messages from the event log and render them as training text."""
    return render_conversations(reconstruct_messages(events), **render_options)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of (role, text) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role, body = (F.split(turn, "\n", 2)[i] for i in (0, 1))
        return F.struct(
            _unescape_role(role).alias("role"), unescape(body).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}\n"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    segments = F.transform(
        spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(segments, "")


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Columns:
    def audit_conversation(conv_id: int, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns = n_turns + part["n_turns"]
            loss_chars = loss_chars + len(part["learned"])
            formatted_chars += part["chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    )
    return (
        list(zip(*rows))
        for rows in batched(
            (audit_conversation(*group) for group in conversations), _OUTPUT_BATCH_SIZE
        )
    )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests from the rendered text, for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the text
    in the loss spans. Single-part conversations are hashed in their current partition. SHA-256 must be computed
    sequentially, so the parts of a longer conversation are streamed in order through a single task.
    """
    text = F.col("text")
    key = F.struct("conv_id").alias("key")
    multipart_keys = checkpoint(
        formatted.filter(~F.col("part").eqNullSafe(0)).select(key).distinct()
    )
    parts = flag_members(
        formatted.select("*", key), ["key"], multipart_keys, "split"
    ).withColumn("read", parse_turns(text))
    lines = F.transform(
        "read",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    hash_inputs = {
        "turns": F.array_join(lines, ""),
        "learned": extract_loss_text(text, F.col("loss_spans")),
    }
    parts = parts.withColumns(
        hash_inputs | {"n_turns": F.array_size("read"), "chars": F.length(text)}
    )

    sorted_parts = (
        parts.filter("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    )
    schema = (
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {_AUDIT_SCHEMA}"
    )
    multipart_audits = map_partitions(
        sorted_parts.select("conv_id", "n_turns", "chars", *hash_inputs),
        _audit_batches,
        schema,
    )
    audit_cols = F.sha2("turns", 256), F.length("learned"), F.sha2("learned", 256)
    return multipart_audits.union(
        parts.filter("NOT split").select("conv_id", "n_turns", *audit_cols, "chars")
    )
