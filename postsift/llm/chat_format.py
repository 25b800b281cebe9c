"""Conversations of different layouts as one training string each, which can be read back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTROL = r"/?s>|/?INST\]"


def field_paths(schema: T.DataType, at: str = "") -> set[str]:
    """The paths of all fields without inner ones, such as messages[].role."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{at}[]")
    if isinstance(schema, T.StructType):
        return {p for f in schema for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}
    return {at}


def fingerprint(paths: Iterable[str]) -> frozenset[str]:
    """The hashes of field paths; one schema holds another's fields if its fingerprint holds the other's."""
    return frozenset(hashlib.sha256(path.encode()).hexdigest()[:16] for path in paths)


def turn(role: str | Column, text: str | Column, order: Column | None = None) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    text = F.col(text) if isinstance(text, str) else text
    return F.struct((F.lit(0) if order is None else order).cast("long").alias("turn"),
                    F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


class TurnList(NamedTuple):
    """One array per conversation, with a role and a text in each item; `names` renames roles."""
    column: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    def fields(self) -> set[str]:
        return {f"{self.column}[].{self.role}", f"{self.column}[].{self.text}"}

    def turns(self) -> Column:
        def named(role: Column) -> Column:
            return reduce(lambda other, name: F.when(role == name[0], name[1]).otherwise(other), self.names, role)
        return F.transform(self.column, lambda m, k: turn(named(m[self.role].cast("string")), m[self.text], k))


class Exchange(NamedTuple):
    """One question and its answer per row; the columns of the question are joined by line breaks."""
    question: tuple[str, ...]
    answer: str

    def fields(self) -> set[str]:
        return {*self.question, self.answer}

    def turns(self) -> Column:
        first, *more = self.question
        asked = F.concat_ws("\n", first, *(F.when(F.length(c) > 0, F.col(c)) for c in more)) if more else F.col(first)
        return F.array(turn("user", asked), turn("assistant", self.answer, F.lit(1)))


class TurnRow(NamedTuple):
    """One turn per row."""
    order: str
    role: str
    text: str

    def fields(self) -> set[str]:
        return set(self)

    def turns(self) -> Column:
        return F.array(turn(F.col(self.role), self.text, F.col(self.order)))


Layout = TurnList | Exchange | TurnRow
LAYOUTS: tuple[Layout, ...] = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Exchange(("instruction", "input"), "output"),
    Exchange(("instruction",), "output"),
    Exchange(("prompt",), "response"),
    Exchange(("prompt",), "completion"),
    TurnRow("turn", "role", "text"),
)


def fitting_layouts(schema: T.StructType, layouts: Sequence[Layout] = LAYOUTS) -> list[Layout]:
    """The layouts whose fingerprint is part of the schema's, those with the most fields first."""
    known = {fingerprint(layout.fields()): layout for layout in layouts}
    own = fingerprint(field_paths(schema))
    return [known[marks] for marks in sorted(known, key=len, reverse=True) if marks <= own]


def filled(layout: Layout) -> list[Column]:
    """For each field of a layout, whether a row has something there."""
    return [F.coalesce(F.size(f.split("[]")[0]) > 0, F.lit(False)) if "[]" in f else F.col(f).isNotNull() for f in sorted(layout.fields())]


def canonical_turns(conversations: DataFrame, id_col: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Rows of (id, turn, role, text) from any known layout.

    Layouts are known by the hashes of the schema's field paths; fields that no
    layout knows don't matter. Where several fit, each row has the one with the most
    fields (of equal ones the first in `layouts`) that it fills, all of them if
    possible, or else some. A null role or text is an empty one.
    """
    fitting = fitting_layouts(conversations.schema, layouts)
    if not fitting:
        raise ValueError(f"no layout for the fields {sorted(field_paths(conversations.schema))}")
    turns = fitting[0].turns()
    if len(fitting) > 1:
        turns = F.coalesce(*(F.when(reduce(join, filled(layout)), layout.turns()) for join in (and_, or_) for layout in fitting), turns)
    return conversations.select(F.col(id_col).alias("id"), F.explode(turns).alias("t")).select("id", "t.*")


def escape(text: Column) -> Column:
    """Put a backslash into control strings, and one more into those that have some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({CONTROL})", r"$1$2$3")


def format_chats(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One string per conversation: <s>text</s> for the assistant, [INST]role, line break, text[/INST] for others.

    What stands between <s> and </s> is the text to learn from (the loss mask).
    Control strings inside texts are escaped; read_chats() restores them. Turns
    follow by number; rows with the same number by role and text; repeated rows
    stay. Rows without an id form one conversation.
    """
    text = escape(F.col("text"))
    part = F.when(F.col("role") == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), F.url_encode("role"), F.lit("\n"), text, F.lit("[/INST]")))
    turns = canonical_turns(conversations, id_col).select("id", F.struct("turn", "role", part.alias("part")).alias("t"))
    return turns.groupBy("id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list("t")), lambda t: t["part"]), "").alias("formatted")).withColumnRenamed("id", id_col)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add the turns (role, text) that the strings of format_chats() hold."""
    def read(part: Column) -> Column:
        spoken = part.startswith("<s>")
        body = F.when(spoken, F.substr(part, F.lit(4))).otherwise(F.substr(part, F.locate("\n", part) + 1))
        role = F.when(spoken, "assistant").otherwise(F.url_decode(F.substring_index(F.substr(part, F.lit(7)), "\n", 1)))
        return F.struct(role.alias("role"), unescape(body).alias("text"))
    parts = F.filter(F.split("formatted", r"</s>|\[/INST\]"), lambda p: p != "")
    return formatted.withColumn("turns", F.transform(parts, read))


def chat_digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations and describe what can be read back: turns, text under the loss mask, lengths."""
    chats = read_chats(format_chats(conversations, id_col))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return chats.select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
