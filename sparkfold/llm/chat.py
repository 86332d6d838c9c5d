"""Chat formatting: records of several layouts become one training template.

The nested field paths of a record are hashed to a fingerprint, which selects a
declarative mapping (`LAYOUTS`) to canonical turns: an array of (role, text).
The template marks turns with control strings; the same strings inside texts are
escaped with a backslash, which `unescape` takes back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

TURNS = "array<struct<role:string,text:string>>"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates and tokenizers treat as control marks.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>",
                   "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns: fixed fields by role, or an array of messages."""

    name: str
    schema: str
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None  # array field, its role field, its text field

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(schema_paths(T._parse_datatype_string(self.schema)))


LAYOUTS = (
    Layout("prompt", "prompt string, response string", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", "prompt string, completion string", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question", "question string, answer string", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", "instruction string, input string, output string",
           (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction_only", "instruction string, output string",
           (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("messages", "messages array<struct<role:string,content:string>>", messages=("messages", "role", "content")),
    Layout("conversations", "conversations array<struct<from:string,value:string>>",
           messages=("conversations", "from", "value")),
)
# One row per turn; its rows are gathered by conversation first.
TURN_ROWS = frozenset({"conv_id", "turn", "role", "text"})


def schema_paths(kind: T.DataType, at: str = "") -> list[str]:
    """The nested field paths of a schema; ``[]`` stands for the items of an array."""
    if isinstance(kind, T.ArrayType):
        return schema_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in schema_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def record_paths(value, at: str = "") -> set[str]:
    """The nested field paths of a parsed JSON record."""
    if isinstance(value, list):
        return {p for item in value for p in record_paths(item, f"{at}[]")} or {f"{at}[]"}
    if isinstance(value, dict):
        return {p for k, item in value.items() for p in record_paths(item, f"{at}.{k}" if at else k)}
    return {at}


def fingerprint(paths) -> str:
    """A hash of a set of field paths, the same in any order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _selector() -> list[tuple[frozenset[str], str, str]]:
    """The known layouts, largest first: their paths, fingerprint and name."""
    known = [(layout.paths, fingerprint(layout.paths), layout.name) for layout in LAYOUTS]
    return sorted(known, key=lambda k: -len(k[0]))


def select_layout(paths, known) -> str | None:
    """The layout whose fingerprint the record has, leaving fields foreign to it aside."""
    return next((name for own, key, name in known if fingerprint(own.intersection(paths)) == key), None)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(layout: Layout, field) -> Column:
    """The layout's turns; ``field`` gives the column of a top-level field."""
    if layout.messages:
        items, role, text = layout.messages
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        turns = F.transform(field(items), lambda m: _turn(F.coalesce(names[m[role]], m[role]), m[text]))
        return F.coalesce(turns, F.array().cast(TURNS))
    return F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *[F.nullif(field(f), F.lit("")) for f in fields]))
                     for role, fields in layout.fields])


def turns_of_json(record: Column | str) -> Column:
    """Canonical turns of JSON records, each in a layout of its own.

    Null for records that are no JSON object or match no known layout.
    """
    record = F.col(record) if isinstance(record, str) else record
    known = _selector()

    @arrow_udf("string")
    def layout_name(records: pa.Array) -> pa.Array:
        def name(text):
            try:
                return select_layout(record_paths(json.loads(text or "null")), known)
            except (ValueError, RecursionError):
                return None
        return pa.array([name(r.as_py()) for r in records], pa.string())

    name = layout_name(record)
    return F.coalesce(*[F.when(name == layout.name, _mapped(layout, F.from_json(record, layout.schema).getField))
                        for layout in LAYOUTS])


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, turns) of a typed table, whose schema's fingerprint selects the mapping.

    A table with one row per turn is gathered by conversation, ordered by turn
    (missing ones first), then role and text.  Null roles and texts are empty.
    """
    paths = frozenset(schema_paths(records.schema))
    if fingerprint(paths & TURN_ROWS) == fingerprint(TURN_ROWS):
        row = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
        return records.groupBy(id_col).agg(F.array_sort(F.collect_list(row)).alias("rows")) \
            .select(id_col, F.transform("rows", lambda r: _turn(r["role"], r["text"])).alias("turns"))
    name = select_layout(paths, _selector())
    if name is None:
        raise ValueError(f"no mapping for the fields {sorted(paths)}")
    layout = next(known for known in LAYOUTS if known.name == name)
    return records.select(id_col, _mapped(layout, F.col).alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_REST})", "$1$2")


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to a table with ``turns``.

    Loss spans are the start and length (code points of ``formatted``) of every
    text of ``trained_role``: what the loss is computed on.
    """
    segments = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    tail = len(TURN_END) + 1

    def step(done, s):
        span = F.struct((done["at"] + F.length(s["head"])).alias("start"), F.length(s["body"]).alias("length"))
        end = done["at"] + F.length(s["head"]) + F.length(s["body"]) + tail
        return F.struct(end.alias("at"), F.when(s["trained"], F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return chats.withColumn("_segments", segments).withColumns({
        "formatted": F.array_join(F.transform("_segments", lambda s: F.concat(s["head"], s["body"], F.lit(f"{TURN_END}\n"))), ""),
        "loss_spans": F.aggregate("_segments", empty, step, lambda done: done["spans"]),
    }).drop("_segments")


def parse_chat(formatted: Column | str) -> Column:
    """The turns that a formatted conversation was made from."""
    head = r"^<\|im_start\|>([^\n]*)\n"
    segments = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda s: s != "")
    return F.transform(segments, lambda s: F.struct(
        F.url_decode(F.regexp_extract(s, head, 1)).alias("role"),
        unescape(F.regexp_replace(s, head, "")).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back from the output.

    Per conversation: turns, digest of all roles and texts, characters and digest
    of the text under the loss, and the length of the formatted text.
    """
    chats = format_chats(canonical_turns(conversations)).select(
        "conv_id", "formatted", parse_chat("formatted").alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
