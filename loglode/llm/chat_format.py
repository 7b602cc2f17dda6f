"""Conversations in mixed layouts to one training template.

Datasets store the same thing in many shapes: a list of messages, a prompt
with its completion, an instruction with an input, a row per turn.  The set
of nested field paths of a record, hashed, is its schema fingerprint; it
selects a declarative mapping that says where roles and texts lie.

The template marks where turns begin and end.  Where a text itself holds such
a mark, a backslash is put into it, and taken out again on reading, so any
text survives the round trip.  Every turn is formatted on its own: a long
conversation is never held in one row or one task's memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of them, or one field for each role."""
    name: str
    turns: str = ""                              # path of the list, if there is one
    role: str = ""                               # fields of a turn; of the record itself without a list
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()     # (role, field) in order
    optional: tuple[str, ...] = ()               # fields that a record may lack
    roles: tuple[tuple[str, str], ...] = ()      # names of roles in this layout and in the template

    def paths(self) -> list[str]:
        if self.fields:
            return [f for _, f in self.fields]
        return [f"{self.turns}[].{x}" if self.turns else x for x in (self.role, self.text)]


_NAMES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("dialogue", turns="conversations", role="from", text="value", roles=_NAMES),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout("completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("response", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("question", fields=(("user", "question"), ("assistant", "answer"))),
    Layout("turn", role="role", text="text"),
)


def field_paths(value, above: str = "") -> set[str]:
    """Paths of all leaves of a JSON value; list items share the path of their list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{above}.{k}" if above else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, above + "[]")}
    return {above}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)).encode("utf-8", "replace"))


def known_fingerprints(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    """Each layout under the fingerprints of its fields, with and without the optional ones."""
    table = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, n):
                table.setdefault(fingerprint(set(layout.paths()) - set(missing)), layout)
    return table


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def turns_of(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn of a record in this layout."""
    if layout.fields:
        return [(role, _text(record[f])) for role, f in layout.fields if f in record]
    names = dict(layout.roles)
    items = record[layout.turns] if layout.turns else [record]
    return [(names.get(role := _text(t.get(layout.role)), role), _text(t.get(layout.text))) for t in items if isinstance(t, dict)]


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The input with ``layout`` and ``turns`` (array of role and text) read from a column of JSON records.

    Fields that no layout mentions are ignored.  Null and missing texts and roles are empty.
    Records in no known layout, and what is no JSON object, get a null layout
    and no turns, so the caller sees them.
    """
    known = known_fingerprints(layouts)
    vocabulary = {p for layout in layouts for p in layout.paths()}

    @F.pandas_udf("layout string, turns array<struct<role: string, text: string>>")
    def read(column: pd.Series) -> pd.DataFrame:
        out = []
        for value in column:
            try:
                record = json.loads(value) if value else None
            except ValueError:
                record = None
            layout = known.get(fingerprint(field_paths(record) & vocabulary)) if isinstance(record, dict) else None
            turns = turns_of(record, layout) if layout else []
            out.append((layout and layout.name, [{"role": r, "text": t} for r, t in turns]))
        return pd.DataFrame(out, columns=["layout", "turns"])

    return (records.withColumn("_read", read(record_col)).withColumn("layout", F.col("_read.layout"))
            .withColumn("turns", F.col("_read.turns")).drop("_read"))


def formatted_turn(role: Column, text: Column) -> Column:
    """``<turn role>text</turn>`` and a line feed, with marks inside the text defused by a backslash."""
    for char, code in (("%", "%25"), (">", "%3E"), ("<", "%3C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return F.concat(F.lit("<turn "), role, F.lit(">"), F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1"), F.lit("</turn>\n"))


_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.S)
_DEFUSED = re.compile(r"<\\(\\*/?turn)")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and original texts of a formatted conversation or a part of it."""
    out = []
    for role, text in _TURN.findall(formatted):
        for char, code in (("\n", "%0A"), ("<", "%3C"), (">", "%3E"), ("%", "%25")):
            role = role.replace(code, char)
        out.append((role, _DEFUSED.sub(r"<\1", text)))
    return out


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """The input with ``formatted``, and ``in_loss``: whether the turn's text, without its marks, is to be learned.

    A conversation is the concatenation of its turns' ``formatted``.  Null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    return turns.withColumn("formatted", formatted_turn(role, text)).withColumn("in_loss", role == learned_role)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Figures and digests of each conversation, read back from its formatted turns.

    ``rows`` has ``conv_id, turn, role, text``, a turn a row; equal turn
    numbers are ordered by role and text.  Returns ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``.  Rows with a null ``conv_id`` form
    one conversation.  A task streams through sorted turns and
    holds a single batch, so a conversation may have any length.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(rows.select("conv_id", "turn", record.alias("record"))) \
        .select("conv_id", "turn", F.posexplode("turns").alias("at", "said")).select("conv_id", "turn", "at", "said.role", "said.text")
    formatted = format_turns(turns).select("conv_id", "turn", "at", "role", "formatted", "in_loss")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done, current, state = [], None, None

        def finish():
            n, every, chars, learned, length = state
            done.append((current, n, every.hexdigest(), chars, learned.hexdigest(), length))

        def flush() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
            done.clear()
            return batch

        for batch in batches:
            for conv, piece, in_loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "in_loss"))):
                if state is None or conv != current:
                    if state:
                        finish()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[4] += len(piece)
                for role, text in read_turns(piece):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    if in_loss:
                        state[2] += len(text)
                        state[3].update(text.encode())
            if done:
                yield flush()
        if state:
            finish()
            yield flush()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted", "at")
            .select("conv_id", "formatted", "in_loss").mapInArrow(
                digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
