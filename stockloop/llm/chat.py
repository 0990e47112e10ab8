"""Render conversations as training text with a loss mask, using only Spark expressions.

The chat template is::

    <turn>user<text>Hello</turn>
    <turn>assistant<text>Hello!<text>How can I help?</turn>

Consecutive messages with the same role are merged into one turn, delimited by ``<text>``.
Marker-like sequences in roles and messages are escaped with an extra backslash after the ``<``.
All other text is unchanged, so every message round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
TURNS_PER_PART = 256
_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|text|/turn)>)"


def format_conversations(
    messages: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) ordered by ``turn``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, and ``loss_spans``: the ``start`` and
    ``end`` code-point offsets of each ``loss_role`` message. A part covers ``turns_per_part`` turn
    numbers, so a typical conversation is one row and a very long one is split across tasks.
    Turns are not merged across parts.

    A null role or text is treated as an empty string. Messages with a null ``turn`` get a null
    ``part``, and those with a null ``conv_id`` are grouped into one conversation. Ties are broken
    by role and text, duplicate rows are kept, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return (
        messages.select("conv_id", "turn", role, text)
        .groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "messages"
            )
        )
        .withColumn(
            "segments", _build_segments(_merge_turns(F.col("messages")), loss_role)
        )
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("formatted"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def read_messages(formatted: Column | str) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original message."""

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(TURN) + 1))
        return F.transform(
            F.slice(fields, 2, F.size(fields)),
            lambda text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    turns = F.transform(F.split(formatted, END), lambda turn: F.split(turn, TEXT))
    return F.flatten(F.transform(turns, parse_turn))


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Unescape and concatenate the text covered by ``loss_spans``, without separators."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(span_texts, "")


def escape(text: Column) -> Column:
    """Escape template markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore template markers escaped by ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _merge_turns(messages: Column) -> Column:
    def append_message(turns: Column, message: Column) -> Column:
        def build_turn(texts: Column) -> Column:
            return F.struct(message.role.alias("role"), texts.alias("texts"))

        last_turn = F.try_element_at(turns, F.lit(-1))
        merged_turn = build_turn(F.array_append(last_turn.texts, message.text))
        return F.when(
            last_turn.role == message.role,
            F.array_append(F.slice(turns, 1, F.size(turns) - 1), merged_turn),
        ).otherwise(F.array_append(turns, build_turn(F.array(message.text))))

    empty_turns = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(messages, empty_turns, append_message)


def _build_segments(turns: Column, loss_role: str) -> Column:
    """Build the ordered output segments, each with its ``text`` and a ``loss`` mask flag."""

    def build_markup(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def render_turn(turn: Column) -> Column:
        loss = (turn.role == loss_role).alias("loss")
        body = F.transform(
            turn.texts,
            lambda text: F.array(
                build_markup(F.lit(TEXT)), F.struct(escape(text).alias("text"), loss)
            ),
        )
        header = build_markup(F.concat(F.lit(TURN), escape(turn.role)))
        return F.concat(
            F.array(header), F.flatten(body), F.array(build_markup(F.lit(END)))
        )

    return F.flatten(F.transform(turns, render_turn))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(state: Column, segment: Column) -> Column:
        end = state.position + F.length(segment.text)
        span = F.struct(state.position.alias("start"), end.alias("end"))
        spans = F.when(segment.loss, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct(end.alias("position"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start int, end int>>")
    initial_state = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(
        segments, initial_state, accumulate_spans, lambda state: state.spans
    )
