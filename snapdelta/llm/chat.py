"""Formatting conversations as training text, with the segments that count towards the loss marked.

A template says how turns are marked, which roles may follow each other and which
roles' texts are learnt. Control strings inside a text are escaped, so that turns
can be read back from the formatted text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, and a finite-state machine whose state is the last turn's role.

    A turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.
    ``follows`` lists the roles that may come after each role, ``""`` being the start.
    A conversation may end after the roles in ``final``.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    learnt: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def escape(self, text: Column) -> Column:
        """Break up every control string with a backslash after its first character; double other backslashes."""
        controls = [self.turn_start, self.role_end, self.turn_end.rstrip()]
        broken = [f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in controls]
        return F.regexp_replace(text, "|".join([r"\\", *broken]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def turn_segments(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``, ``in_order`` and its ``segments``.

    A segment has a ``text`` and a ``loss`` flag. ``in_order`` says whether the role may
    follow the one before it. Turns are ordered by ``turn`` (NULL first), then role and
    text. A NULL role or text counts as empty, and an unknown role is never in order.
    Other columns are ignored.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")])
    before = F.lag("role", 1, "").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    allowed = [F.concat(F.lit(len(state)), F.lit(":"), F.lit(state), F.lit(role)) for state, roles in template.follows.items() for role in roles]
    step = F.concat(F.length(before), F.lit(":"), before, F.col("role"))
    head = F.concat(F.lit(template.turn_start), template.escape(F.col("role")), F.lit(template.role_end))
    segments = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(template.escape(F.col("text")).alias("text"), F.col("role").isin(*template.learnt).alias("loss")),
        F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")),
    )
    return turns.select("*", step.isin(*allowed).alias("in_order"), segments.alias("segments"))


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid`` and the ``segments`` of all its turns in order.

    The training text is the segments' texts joined. ``valid`` says whether every turn
    is in order and the last one may end a conversation; conversations that aren't
    valid are formatted all the same. One conversation has to fit into one row.
    """
    turn = F.struct("turn", "role", "text", "segments", "in_order")
    ordered = turn_segments(conversations, template).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    valid = F.forall("turns", lambda x: x["in_order"]) & F.element_at("turns", -1)["role"].isin(*template.final)
    return ordered.select("conv_id", valid.alias("valid"), F.flatten(F.col("turns.segments")).alias("segments"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted conversations: ``turns`` (role and text), ``loss_text`` and ``formatted``, the whole text."""
    whole = formatted.select("*", F.array_join("segments.text", "").alias("formatted"))
    parts = F.split("formatted", re.escape(template.turn_end))
    turns = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda x: F.struct(
            template.unescape(F.substring_index(F.substr(x, F.lit(len(template.turn_start) + 1)), template.role_end, 1)).alias("role"),
            template.unescape(F.substr(x, F.locate(template.role_end, x) + len(template.role_end))).alias("text"),
        ),
    )
    learnt = F.filter("segments", lambda x: x["loss"])
    return whole.select("conv_id", turns.alias("turns"), F.array_join(F.transform(learnt, lambda x: template.unescape(x["text"])), "").alias("loss_text"), "formatted")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and give sizes and digests of what was read."""
    parsed = read_back(format_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
