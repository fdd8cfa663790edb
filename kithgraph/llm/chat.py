"""Convert a chat event log to training text with a loss mask, using only DataFrame operations.

The log has one row per event: ``conv_id``, ``seq`` (its order within the conversation), the ``turn`` it applies to,
``kind``, ``role`` and ``text``. The event kinds are:

- ``message``: starts a turn with the text available so far
- ``delta``: appends streamed text
- ``edit`` and ``regenerate``: replace the turn's text and invalidate the turns that followed it
- ``delete``: removes the turn
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

from kithgraph.llm.words import evaluate_once

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Control strings inside a role or text are escaped by inserting a backslash after their first character, or one
    more if backslashes are already there. This prevents turn injection, leaves all other text unchanged, and is
    reversible.
    """

    turn_start: str = "[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        overlapping = any(a[0] in b[1:] for a in controls for b in controls)
        if overlapping or any(a.startswith(b) for a, b in permutations(controls, 2)):
            raise ValueError("control strings must not be able to overlap")

    def escape(self, text: Column) -> Column:
        """A text with its control strings made harmless."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in astuple(self)
        )
        return regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        patterns = (
            rf"(?<={re.escape(control[0])}\\)(?=\\*+{re.escape(control[1:])})"
            for control in astuple(self)
        )
        return regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            role, text = (
                self.unescape(substring_index(rendered, self.text_start, side))
                for side in (1, -1)
            )
            return struct(
                substr(role, lit(len(self.turn_start) + 1)).alias("role"),
                text.alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the original texts covered by the loss mask, in order."""

        def extract_span(span: Column, data: Column) -> Column:
            return self.unescape(
                substring(data, span["start"] + 1, span["length"]).cast("string")
            )

        return evaluate_once(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda span: extract_span(span, data)),
        )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. Events with equal ``seq`` are applied in text order, with
    deltas last; a null ``seq`` sorts first. Events with a null or unknown kind are ignored. A null text is treated as
    empty, and a turn's role is its last non-null role, or empty if there is none. A null ``conv_id`` or ``turn`` is
    a valid key, with the null turn sorted last. Other columns are ignored.

    Events are aggregated per turn first, so no single task has to hold all of a conversation's drafts and deltas.
    """
    text = coalesce("text", lit("")).alias("text")
    event = struct(
        "seq", (col("kind") == "delta").alias("is_delta"), text, "kind", "role"
    )
    valid_events = events.where(col("kind").isin(*EVENT_KINDS))
    logs = valid_events.groupBy("conv_id", "turn").agg(
        sort_array(collect_set(event)).alias("log")
    )
    last_start = "array_max(transform(log, (event, i) -> if(event.is_delta, 1, i + 1)))"
    turns = logs.withColumn(
        "live", expr(f"slice(log, {last_start}, size(log))")
    ).selectExpr(
        "conv_id",
        "turn",
        "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
        "array_join(live.text, '') AS text",
        "live[0].kind = 'delete' AS deleted",
        "live[0].seq AS started",
        "array_max(filter(log, event -> event.kind IN ('edit', 'regenerate')).seq) AS revised",
    )
    earlier_revision = F.max("revised").over(
        _turn_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = turns.withColumn(
        "abandoned", coalesce(earlier_revision > col("started"), lit(False))
    )
    return flagged.where("NOT (deleted OR abandoned)").select(
        "conv_id", "turn", "role", "text"
    )


def render_chats(
    messages: DataFrame, template: ChatTemplate, trained_role: str = "assistant"
) -> DataFrame:
    """Render each ``conv_id`` as ``formatted`` text, with ``loss_spans`` locating the texts of ``trained_role``.

    A span is a zero-based ``start`` and a ``length``, in UTF-8 bytes. Each row of ``messages`` is one turn, ordered
    by ``turn`` (nulls last), role and text; a null role or text is treated as empty. Empty input returns no rows.
    A conversation of any length is rendered into a single value in linear time.
    """
    role, text = (template.escape(coalesce(name, lit(""))) for name in ("role", "text"))
    header = concat(lit(template.turn_start), role, lit(template.text_start))
    turns = messages.select(
        "conv_id", "turn", "role", header.alias("head"), text.alias("text")
    )
    end_bytes = len(template.turn_end.encode())
    byte_sum = F.sum(octet_length("head") + octet_length("text") + end_bytes)
    text_end = (
        byte_sum.over(
            _turn_order_window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        - end_bytes
    )
    part = struct(
        (text_end - octet_length("text")).cast("int").alias("start"),
        octet_length("text").alias("length"),
        col("role").eqNullSafe(trained_role).alias("trained"),
        concat("head", "text", lit(template.turn_end)).alias("written"),
    )
    chats = turns.select("conv_id", part.alias("part")).groupBy("conv_id")
    return chats.agg(sort_array(collect_list("part")).alias("parts")).selectExpr(
        "conv_id",
        "array_join(parts.written, '') AS formatted",
        "transform(filter(parts, p -> p.trained), p -> struct(p.start AS start, p.length AS length)) AS loss_spans",
    )


def chat_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replay and render a log, then parse each conversation back into digests that verify the round trip is lossless.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over one line per role and per text), ``loss_chars`` and
    ``loss_sha256`` (over all text covered by the loss mask), and ``formatted_chars``.
    """
    formatted = col("formatted")
    turns = template.parse(formatted)
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = render_chats(replay_events(events), template).select(
        "conv_id",
        lines.alias("turns"),
        array_join(template.masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
