"""Convert conversation event logs into training text with a loss mask.

Each event has a ``conv_id``, a sequence number ``seq``, the ``turn`` of the message it applies to,
a ``kind``, and a ``role`` and ``text`` where the kind requires them:

``message``      starts a message, with optional initial text
``delta``        appends streamed text
``edit``         replaces the text
``regenerate``   discards the current response and restarts it
``delete``       deletes the message, unless a later event restarts it

All transformations are native DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.rows import text_or_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Render in parts of this many turns, so no row or task has to hold an entire long conversation.
TURNS_PER_PART = 1_000

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    In roles and message text, these markers and the ``reserved`` control strings are escaped with
    a backslash after their first character, and backslashes are doubled. This prevents injection
    of turns or special tokens, and unescaping restores the original text exactly.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and can't hold a backslash"
            )
        first_chars = {marker[0] for marker in self.markers}
        has_prefix_conflict = (
            sum(a.startswith(b) for a in self.markers for b in self.markers) > 3
        )
        if has_prefix_conflict or any(
            first_chars.intersection(marker[1:]) for marker in self.markers
        ):
            raise ValueError(
                "a marker can't begin inside another, or be the start of another"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, (_ESCAPE, *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def apply_message_events(events_df: DataFrame) -> DataFrame:
    """Return the final ``conv_id``, ``turn``, ``role`` and ``text`` of each message in the log.

    Events are applied in ``seq`` order, nulls first, with ties broken by kind and text. Duplicate
    events are applied once, and events with a null or unknown kind are ignored. Null text is
    treated as empty, and each message takes the latest non-null role, if any. Null ``conv_id`` and
    ``turn`` values are valid grouping keys. Empty input produces empty output.

    Messages are aggregated independently, so a long conversation is distributed across tasks. With
    partial aggregation, each task shuffles only the latest edit or regeneration of a message.
    """
    kind = F.col("kind")
    text = text_or_empty().alias("text")
    event = F.struct("seq", (kind == DELTA).alias("appends"), kind, text, "role")
    aggregated_df = (
        events_df.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(kind != DELTA, event)).alias("restart"),
            F.sort_array(F.collect_set(F.when(kind == DELTA, event))).alias("deltas"),
            F.max(F.when(F.isnotnull("role"), event))["role"].alias("role"),
        )
    )

    # Only the latest non-delta event and the deltas after it contribute to the final text.
    restart = F.col("restart")
    active_deltas = F.filter(
        "deltas", lambda delta: restart.isNull() | (delta > restart)
    )
    final_text = F.concat_ws("", restart["text"], active_deltas["text"]).alias("text")
    return aggregated_df.filter(~restart["kind"].eqNullSafe(DELETE)).select(
        "conv_id", "turn", "role", final_text
    )


def render_conversations(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``formatted`` text and ``loss_spans``.

    Part 0 contains turns 0 to 999, which covers most conversations. For longer ones, concatenating
    the parts in order gives the full text. Spans are half-open UTF-8 byte ranges within the part
    that cover the text of the trained roles, excluding markers.

    Turns are ordered by ``turn``, with ties broken by role and text. Duplicate rows are kept as
    separate turns. Messages with a null turn go into a null part, which comes last. A null role or
    text is treated as empty, text length is unrestricted, and empty input produces empty output.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    turn_start, text_start, turn_end = map(F.lit, template.markers)
    turns_df = messages_df.select(
        "conv_id",
        F.floor(F.col("turn") / TURNS_PER_PART).alias("part"),
        "turn",
        F.concat(turn_start, template.escape(role), text_start).alias("header"),
        template.escape(text).alias("body"),
        role.isin(*template.trained_roles).alias("is_trained"),
    )
    turn_text = F.concat("header", "body", turn_end)
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "header", "body")
    cumulative_bytes = F.sum(F.octet_length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.col("so_far") - F.octet_length(turn_end)
    span = F.struct(
        (body_end - F.octet_length("body")).alias("start"), body_end.alias("end")
    )
    turn = F.struct(
        "so_far",
        turn_text.alias("piece"),
        F.when(F.col("is_trained"), span).alias("span"),
    )
    return (
        turns_df.withColumn("so_far", cumulative_bytes)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.array_join("turns.piece", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def format_chats(
    events_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run :func:`apply_message_events`, then :func:`render_conversations`.

    Conversations with no messages are omitted.
    """
    return render_conversations(apply_message_events(events_df), template)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    turn_start, text_start, turn_end = map(re.escape, template.markers)
    turns = F.regexp_extract_all(
        formatted, F.lit(f"(?s){turn_start}(.*?){turn_end}"), 1
    )

    def unescape_turn(parts: Column) -> Column:
        role, text = (template.unescape(parts[index]) for index in (0, 1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.transform(turns, lambda turn: F.split(turn, text_start, 2)), unescape_turn
    )


def extract_loss_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                encoded, span["start"] + 1, span["end"] - span["start"]
            )
            return template.unescape(span_bytes.cast("string"))

        return F.transform(spans, extract_span)

    return _evaluate_once(formatted.cast("binary"), extract_spans)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` without Spark re-evaluating ``value`` for each element it iterates over."""
    return F.transform(F.array(value), func)[0]
