"""Chat formatting: conversations as training text with a loss mask, and back.

A template names, for each role, the marks around its texts and whether they
are trained on. A finite-state machine over the roles tells whether the turns
come in an order the template allows. Marks that occur inside texts are escaped,
so formatted text always reads back to the same turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role as (before, after, trained on); the role ``None`` stands for all others and names them.

    ``moves`` has the states that each role may follow; the first turn follows ``start``.
    """

    roles: dict[str | None, tuple[str, str, bool]]
    moves: dict[str, tuple[str, ...]]
    ends: tuple[str, ...]

    def marks(self) -> list[str]:
        return sorted({m.strip() for before, after, _ in self.roles.values() for m in (before, after)})


#: Marks have no backslash and at least two characters; the other roles' first mark is closed by ``>>``.
INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>", False),
        "user": ("[INST]", "[/INST]", False),
        "assistant": ("<s>", "</s>", True),
        None: ("<<ROLE:", "<</ROLE>>", False),
    },
    moves={"system": ("start",), "user": ("start", "system", "assistant"), "assistant": ("user",)},
    ends=("assistant",),
)
_NAME_END = ">>"


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash inside every mark, and one more inside every mark that had some."""
    return reduce(lambda t, m: F.regexp_replace(t, *_shift(m, r"(\\*)", r"\\")), [*template.marks(), _NAME_END], text)


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """The text that ``escaped`` was given; marks that overlap are undone in reverse order."""
    return reduce(lambda t, m: F.regexp_replace(t, *_shift(m, r"\\(\\*)", "")), [_NAME_END, *reversed(template.marks())], text)


def _shift(mark: str, found: str, added: str) -> tuple[str, str]:
    """Pattern and replacement that change the backslashes after a mark's first character."""
    return rf"(?<={re.escape(mark[0])}){found}(?={re.escape(mark[1:])})", f"{added}$1"


def formatted_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``segments`` of text with their ``loss`` flags, and whether the turn order is ``valid``.

    The segments joined are the training text. Rows of ``turns (conv_id, turn, role,
    text)`` are put in the order of ``turn``, then role and text; repeated rows are
    turns of their own. Null roles and texts are empty. Rows without a conv_id form
    one conversation. A conversation in a wrong order is formatted too, and marked.
    """
    role = F.coalesce("role", F.lit(""))
    known = [r for r in template.roles if r is not None]
    before = F.concat(F.lit(template.roles[None][0]), escaped(role, template), F.lit(_NAME_END))
    after, loss = F.lit(template.roles[None][1]), F.lit(template.roles[None][2])
    for name in known:
        opens, closes, trained = template.roles[name]
        before, after, loss = (F.when(role == name, F.lit(new)).otherwise(old) for new, old in ((opens, before), (closes, after), (trained, loss)))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                                F.struct(escaped(F.coalesce("text", F.lit("")), template).alias("text"), loss.alias("loss")),
                                F.struct(after.alias("text"), F.lit(False).alias("loss"))).alias("segments"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "segments"))).alias("turns"))

    def move(state: Column, turn: Column) -> Column:
        allowed = [(turn["role"] == r) & state.isin(*froms) for r, froms in template.moves.items()]
        return F.when(reduce(Column.__or__, allowed), turn["role"]).otherwise(F.lit("wrong"))

    final = F.aggregate("turns", F.lit("start"), move)
    return talks.select("conv_id", F.flatten(F.col("turns.segments")).alias("segments"), final.isin(*template.ends).alias("valid"))


def read_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns of a formatted text, as an array of structs ``role`` and ``text``."""
    # No text holds a mark, so the next closing mark is the turn's own.
    pattern = "(?s)" + "|".join(f"{re.escape(before)}.*?{re.escape(after)}" for before, after, _ in template.roles.values())
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def turn(part: Column) -> Column:
        opens, closes, _ = template.roles[None]
        name_end = F.locate(_NAME_END, part)
        role = F.substring(part, F.lit(len(opens) + 1), name_end - len(opens) - 1)
        own = F.substring(part, name_end + len(_NAME_END), F.length(part) - name_end - len(_NAME_END) + 1 - len(closes))
        for name, (before, after, _) in template.roles.items():
            if name is not None:
                here = part.startswith(before)
                role = F.when(here, F.lit(name)).otherwise(role)
                own = F.when(here, F.substring(part, F.lit(len(before) + 1), F.length(part) - len(before) - len(after))).otherwise(own)
        return F.struct(unescaped(role, template).alias("role"), unescaped(own, template).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Every conversation formatted and read back: its turns, and the text that the loss covers, as counts and SHA-256."""
    formatted = formatted_conversations(turns, template).select(
        "conv_id", "valid", "segments", F.array_join("segments.text", "").alias("formatted"))
    read = formatted.select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "valid")
