"""Chat conversations as training text: turn order checked by a state machine, loss flags per segment."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders of roles are valid.

    Both markers begin with ``<|``. ``transitions`` maps a state to the roles
    that may come next and the state each leads to; the machine starts in
    ``start``. Texts of ``learned_roles`` count for the loss.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "system", "user": "user"},
            "system": {"user": "user"},
            "user": {"assistant": "assistant"},
            "assistant": {"user": "user"},
        }
    )


def escape(text: Column) -> Column:
    r"""``text`` without any ``<|``: a backslash goes between, one more than there already are (``<\|`` to ``<\\|``)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, valid_order, segments)``: one row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss) in output order; joined, they are
    the formatted conversation. Turns go by ``turn``, ties by role and text;
    repeated rows are repeated turns. Null roles and texts read as empty, and
    rows with a null conv_id form one conversation. ``valid_order`` is false
    when the state machine rejects the roles; such conversations are formatted
    all the same, and the caller decides. A conversation is one value in the
    result, so its turns meet in one row.
    """
    steps = F.create_map(
        *[F.lit(x) for state, nexts in template.transitions.items() for role, to in nexts.items() for x in (f"{state}\n{role}", to)]
    )
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    state = F.aggregate(
        "_turns",
        F.lit(template.start),
        lambda s, t: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit("\n"), t["role"])), F.lit("")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        header = F.concat(F.lit(template.turn_start), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(
            segment(header, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.turn_end + "\n"), F.lit(False)),
        )

    gathered = turns.select("conv_id", turn.alias("_t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("_t")).alias("_turns"))
    return gathered.select(
        "conv_id", (state != "").alias("valid_order"), F.flatten(F.transform("_turns", written)).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as the conversation had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, read from its text alone."""
    tail = len(template.turn_end) + 1

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.char_length(head) + 2, F.char_length(piece) - F.char_length(head) - 1 - tail)
        return F.struct(F.url_decode(head).alias("role"), unescape(body).alias("text"))

    pieces = F.split(formatted, re.escape(template.turn_start))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and SHA-256 digests of every conversation, read back from its formatted form.

    They let a run over new software be compared with an earlier one without
    keeping the texts: the turns' digest covers role, newline, text, newline
    for each turn; the loss digest covers the learned texts end to end.
    """
    written = format_chats(turns, template).select(
        "conv_id",
        "valid_order",
        formatted_text(F.col("segments")).alias("_formatted"),
        learned_text(F.col("segments")).alias("_learned"),
    )
    back = written.withColumn("_back", read_turns(F.col("_formatted"), template))
    as_lines = F.transform("_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("_back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(as_lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("_formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
