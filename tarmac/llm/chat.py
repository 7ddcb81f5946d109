"""Format conversations as training text with a mask of the parts that count towards the loss."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Role:
    """How a turn of one role opens, after which roles it may stand (``START``: first), and whether its text is learned."""

    opens: str
    after: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format.

    Every marker starts with ``[`` or ``<`` and holds neither again, which is
    what lets texts that contain markers be escaped and read back.  A turn of
    a role that ``roles`` lacks names its role between the two ``other`` markers.
    """

    roles: dict[str, Role]
    closes: str = "</s>"
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    last: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "[/INST]")


INSTRUCT = Template({
    "system": Role("[SYS]", after=(START,)),
    "user": Role("[INST]", after=(START, "system", "assistant")),
    "assistant": Role("[ANSWER]", after=("user",), loss=True),
})


def _marker(template: Template, slashes: str) -> str:
    """A pattern for all markers of a template with ``slashes`` after their first character."""
    markers = {r.opens for r in template.roles.values()} | {template.closes, *template.other, *template.reserved}
    return rf"([<\[]){slashes}({'|'.join(sorted(re.escape(m[1:]) for m in markers))})"


def escaped(text: Column, template: Template) -> Column:
    """Put one more backslash after the first character of whatever looks like a marker."""
    return F.regexp_replace(text, _marker(template, r"(\\*)"), r"$1\\$2$3")


def unescaped(text: Column, template: Template) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, _marker(template, r"\\(\\*)"), r"$1$2$3")


def _by_role(template: Template, role: Column, of, other: Column) -> Column:
    """The value of ``of`` for a turn's role, or ``other`` for roles that the template lacks."""
    value = other
    for name, rule in template.roles.items():
        value = F.when(role == name, of(rule)).otherwise(value)
    return value


def format_chats(rows: DataFrame, template: Template = INSTRUCT, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Write each conversation as text segments, each with its loss flag.

    Returns per conversation: ``id_col``, ``valid`` and ``segments``, an array
    of ``text`` and ``loss`` whose texts joined are the formatted conversation.
    ``valid`` tells whether a state machine over the roles accepts their order:
    each turn stands after a role that its own allows, and the last may end.
    Invalid conversations are formatted all the same.

    Turns are ordered by turn number, nulls first; ties by role, then text.
    Repeated rows stay repeated turns.  Null roles and texts count as empty;
    rows with a null id form one conversation.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    turns = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    steps = F.array(*(F.lit(f"{before}\n{name}") for name, rule in template.roles.items() for before in rule.after))
    ends = F.array(*map(F.lit, template.last))
    # A null state is the dead end of the machine.
    valid = F.aggregate("turns", F.lit(START), lambda state, t: F.when(
        F.array_contains(steps, F.concat(state, F.lit("\n"), t.role)), t.role), lambda state: F.coalesce(
        F.array_contains(ends, state), F.lit(False)))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        named = F.concat(F.lit(template.other[0]), escaped(t.role, template), F.lit(template.other[1]))
        return F.array(
            segment(_by_role(template, t.role, lambda r: F.lit(r.opens), named), F.lit(False)),
            segment(escaped(t.text, template), _by_role(template, t.role, lambda r: F.lit(r.loss), F.lit(False))),
            segment(F.lit(template.closes), F.lit(False)))

    return turns.select(id_col, valid.alias("valid"), F.flatten(F.transform("turns", written)).alias("segments"))


def joined(segments: Column) -> Column:
    """The text of an array of segments."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """Read formatted text back as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        role, start = F.lit(""), F.lit(0)
        named = F.substring_index(part, template.other[1], 1)
        role = unescaped(F.substring(named, len(template.other[0]) + 1, 1 << 30), template)
        start = F.length(named) + len(template.other[1])
        for name, rule in template.roles.items():
            opens = part.startswith(rule.opens)
            role, start = F.when(opens, F.lit(name)).otherwise(role), F.when(opens, F.lit(len(rule.opens))).otherwise(start)
        body = F.substring(part, start + 1, F.lit(1 << 30))
        return F.struct(role.alias("role"), unescaped(body, template).alias("text"))

    parts = F.split(text, re.escape(template.closes), -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(chats: DataFrame, template: Template = INSTRUCT, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, all read back from their segments.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask.
    """
    text = joined(F.col("segments"))
    # Each text is unescaped by itself: two that meet may look like an escaped marker.
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text, template)), "")
    read = chats.select(id_col, "valid", text.alias("text"), learned.alias("learned")).withColumn(
        "turns", read_turns(F.col("text"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        id_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"), "valid")
