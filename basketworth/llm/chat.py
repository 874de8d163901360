"""Conversations as training text, with the parts marked that a model is to learn.

A declarative template names the turn marks, the roles whose texts are
learned, and which role may follow which.  A finite-state machine over the
roles checks the order of turns.  Everything is built from DataFrame
functions.

A text may itself contain a mark of the template.  Such strings get a
backslash behind their first character, and one more if they have some
already, so no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role ``middle`` text ``close`` for each turn.

    ``reserved``: further control strings that no text may contain.
    ``next_roles``: for each role, and for the start (""), which roles may follow.
    ``last_roles``: with which roles a conversation may end.
    """

    open: str = "[INST]"
    middle: str = "[/INST]"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)

    def _pattern(self, slashes: str) -> str:
        """A control string with backslashes behind its first character: what stands before its rest."""
        marks = sorted({self.open, self.middle, self.close, *self.reserved})
        firsts, rests = "".join(re.escape(m[0]) for m in marks), "|".join(re.escape(m[1:]) for m in marks)
        return rf"([{firsts}]\\*){slashes}(?={rests})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "$1")


CHAT = ChatTemplate()


def format_conversations(messages: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, text).

    Returns conv_id, segments (text, loss) in order, and in_order: whether the
    roles follow the template from the first turn to the last.  A conversation
    out of order is formatted like any other, so that the caller can decide.
    Turns are sorted by turn, then role and text.  A null role or text is
    empty; repeated rows are turns of their own; null conv_ids form one
    conversation.  A conversation becomes one value, so it must fit into memory.
    """
    clean = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = (messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *clean)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def segment(text: Column | str, loss: Column | bool) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.middle)), False),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(template.close, False))))
    steps = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.next_roles.items() for role in roles])
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), t["role"])), t["role"]).otherwise(F.lit("out of order")))
    return turns.select("conv_id", segments.alias("segments"), last.isin(*template.last_roles).alias("in_order"))


def formatted(segments: Column | str = "segments") -> Column:
    """The training text: all segments in a row."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    parts = F.split(text, re.escape(template.close))
    middle = F.lit(template.middle)

    def turn(part: Column) -> Column:
        at = F.instr(part, middle)
        role = F.substring(part, F.lit(len(template.open) + 1), at - F.lit(len(template.open) + 1))
        return F.struct(template.unescape(role).alias("role"),
                        template.unescape(F.substring(part, at + F.lit(len(template.middle)), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(template: ChatTemplate = CHAT, segments: Column | str = "segments") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def conversation_digests(messages: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end
    for each turn), loss_chars and loss_sha256 (of the text under the loss
    mask), formatted_chars and in_order.
    """
    rows = format_conversations(messages, template).withColumn("formatted", formatted()).withColumn("learned", learned_text(template))
    rows = rows.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "in_order")
