"""Convert a chat event log to training text with a loss mask, using only DataFrame functions.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The
first three identify a message, and ``seq`` orders its events:

- ``message`` sets its initial ``text``, and ``edit`` and ``regenerate`` overwrite it;
- ``delta`` appends a streamed chunk of text;
- ``delete`` removes the message, unless a later event recreates it.

Conversations are partitioned into pages of consecutive turn numbers, so that a very large one is
spread over many tasks. Concatenating the pages in order gives the formatted conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_TURNS = 64

STARTING_KINDS = ("message", "edit", "regenerate")
DELTA, DELETE = "delta", "delete"

_PAGE_KEY = ("conv_id", "page")
_MESSAGE_KEY = (*_PAGE_KEY, "turn", "message_id")
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This is reversible and ensures that only the template emits
    control strings.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    """Additional strings that a tokenizer would interpret as control tokens."""
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each ``(conv_id, turn, role, text)`` row to a ``message`` event.

    Duplicate rows become separate messages.
    """
    row_counts = turns.groupBy("conv_id", "turn", "role", "text").count()
    return row_counts.selectExpr("*", "explode(sequence(1, count)) AS copy").selectExpr(
        "conv_id",
        "turn",
        "xxhash64(copy, isnull(role), role, isnull(text), text) AS message_id",
        "0L AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def replay_events(events: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Replay an event log to get each message's final ``(conv_id, page, turn, role, text)``.

    The result is independent of arrival order, and redelivered events are deduplicated. Ties in
    ``seq`` are ordered with deltas last, then by kind and text; a null ``seq`` sorts first. Each
    message takes the latest non-null role among its events. A null role or text becomes empty, and
    a null turn sorts last. Events of a null or unknown kind are ignored, as are extra columns.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    text = F.coalesce("text", F.lit("")).alias("text")
    valid_events = events.filter(
        F.col("kind").isin(*STARTING_KINDS, DELTA, DELETE)
    ).select(
        "conv_id",
        F.call_function("div", turn, F.lit(page_turns)).alias("page"),
        turn.alias("turn"),
        "message_id",
        "role",
        F.struct("seq", (F.col("kind") == DELTA).alias("appends"), "kind", text).alias(
            "event"
        ),
    )
    window = Window.partitionBy(*_MESSAGE_KEY)
    last_start = F.max(F.when(~F.col("event.appends"), F.col("event"))).over(window)
    last_role = F.max(F.when(F.isnotnull("role"), F.struct("event.seq", "role"))).over(
        window
    )
    # Filter out superseded events before collecting the rest.
    return (
        valid_events.repartition(*_PAGE_KEY)
        .withColumns({"last_start": last_start, "role": last_role["role"]})
        .filter("last_start IS NULL OR event >= last_start")
        .groupBy(*_MESSAGE_KEY, "role")
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
        .filter(F.col("events")[0]["kind"] != DELETE)
        .selectExpr(
            *_PAGE_KEY,
            "turn",
            "nvl(role, '') AS role",
            "array_join(events.text, '') AS text",
        )
    )


def render_pages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render :func:`replay_events` output as ``(conv_id, page, n_turns, formatted, loss_spans)``.

    Messages are sorted by turn, role and text. ``loss_spans`` holds the zero-based ``start`` and
    the ``length``, in code points, of the escaped text of each turn with a trained role.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.separator)
    )
    turn = F.struct("turn", "role", "text", header.alias("header"))
    pages = messages.groupBy(*_PAGE_KEY).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                turn.header, template.escape(turn.text), F.lit(template.end)
            ).alias("text"),
            F.length(turn.header).alias("lead"),
            turn.role.isin(*template.trained_roles).alias("is_trained"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        turn_length = F.length(turn.text)
        span = F.struct(
            (acc.at + turn.lead).alias("start"),
            (turn_length - turn.lead - len(template.end)).alias("length"),
        )
        spans = F.when(turn.is_trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((acc.at + turn_length).alias("at"), spans.alias("spans"))

    initial = F.expr(
        "(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans)"
    )
    return pages.withColumn("turns", F.transform("turns", render_turn)).select(
        *_PAGE_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.aggregate("turns", initial, add_span).spans.alias("loss_spans"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Apply :func:`replay_events` and :func:`render_pages` with a single shuffle.

    An empty event log produces no rows.
    """
    return render_pages(replay_events(events, page_turns), template)


def parse_pages(pages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``turns`` and ``loss_text`` columns parsed from ``formatted`` and ``loss_spans``."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.start) + 1))
        parts = F.split(body, re.escape(template.separator))
        role, text = (template.unescape(parts[index]) for index in range(2))
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        return template.unescape(F.substr("formatted", span.start + 1, span.length))

    formatted_turns = F.array_remove(F.split("formatted", re.escape(template.end)), "")
    return pages.withColumns(
        {
            "turns": F.transform(formatted_turns, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def compute_conversation_digests(
    pages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the :func:`parse_pages` output.

    Use them to validate formatted data against its source. A digest needs its whole input at once,
    so this is the only step that requires a conversation to fit in a single row.
    """
    lines = F.expr(
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    page = F.struct("page", lines.alias("lines"), "loss_text")
    return (
        parse_pages(pages, template)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(page)).alias("pages"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(pages.lines, ''), 256) AS turns_sha256",
            "loss_chars",
            "sha2(array_join(pages.loss_text, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )
