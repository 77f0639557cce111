"""Turns conversations of any known layout into one training format.

A record is JSON.  Its layout is told by a fingerprint: the hash of its nested
field paths.  Each fingerprint selects a mapping that names where the turns,
roles and texts are, so a new layout is a new line in ``LAYOUTS``.

The format marks each turn with control strings.  The same strings inside a
text are escaped, so a format can be read back to the same turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.arrays import limit_batches

OPENERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
OTHER = "[ROLE]"
END = "</s>"
_CONTROL = re.compile(r"\[/?INST\]|\[SYS\]|\[ROLE\]|</s>|\\")
_ESCAPED = re.compile(r"\\([A-Z\\])")
_ESCAPES = {"\\": "\\\\", "[INST]": "\\I", "[/INST]": "\\A", "[SYS]": "\\S", "[ROLE]": "\\R", "</s>": "\\E"}
_PLAIN = {escape[1]: text for text, escape in _ESCAPES.items()}


class Layout(NamedTuple):
    """Where the turns of a record are.

    ``turns`` names the list of turns, whose items hold ``role`` and ``text``.
    Without a list, ``fields`` gives the role of each top-level field in order.
    ``roles`` renames the roles of layouts that have names of their own.
    """

    turns: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = {}


#: Layouts by the field paths they consist of.
LAYOUTS = {
    ("messages[].content", "messages[].role"): Layout("messages", "role", "content"),
    ("turns[].role", "turns[].text"): Layout("turns", "role", "text"),
    ("conversations[].from", "conversations[].value"): Layout(
        "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    ("completion", "prompt"): Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    ("prompt", "response"): Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    ("instruction", "output"): Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    ("input", "instruction", "output"): Layout(
        fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    ("answer", "question"): Layout(fields=(("question", "user"), ("answer", "assistant"))),
}


def field_paths(record: object, at: str = "") -> set[str]:
    """Paths of all leaves; list items share one path, and odd keys are quoted."""
    if isinstance(record, dict):
        names = {k: k if k.isidentifier() else json.dumps(k) for k in record}
        return set().union(*(field_paths(v, f"{at}.{names[k]}" if at else names[k]) for k, v in record.items()))
    if isinstance(record, list):
        return set().union(*(field_paths(v, at + "[]") for v in record))
    return {at}


def schema_fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {schema_fingerprint(paths): layout for paths, layout in LAYOUTS.items()}
#: Fields that layouts consist of; others, such as an id, don't change a record's layout.
KNOWN_FIELDS = set().union(*LAYOUTS)


def canonical_turns(text: str | None) -> tuple[str | None, list[tuple[str, str]] | None]:
    """(fingerprint, turns) of a JSON record; turns are None for an unknown layout.

    A null or broken record has no fingerprint either.  Null roles and texts
    are empty; an empty optional field of a prompt layout makes no turn.
    """
    try:
        record = json.loads(text or "")
        paths = field_paths(record)
    except (ValueError, RecursionError):  # broken, or nested deeper than the parser goes
        return None, None
    mark = schema_fingerprint(paths & KNOWN_FIELDS)
    layout = MAPPINGS.get(mark)
    if layout is None or layout.turns and not all(isinstance(turn, dict) for turn in record[layout.turns]):
        return schema_fingerprint(paths), None
    if layout.turns:
        turns = [(str(turn.get(layout.role) or ""), str(turn.get(layout.text) or ""))
                 for turn in record[layout.turns]]
        return mark, [(layout.roles.get(role, role), said) for role, said in turns]
    turns = [(role, str(record[field] or "")) for field, role in layout.fields]
    return mark, [t for t, (field, _) in zip(turns, layout.fields) if t[1] or field != "input"]


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans to learn from.

    A span is the text of an assistant's turn, in code points, end exclusive.
    """
    out, spans, at = [], [], 0
    for role, text in turns:
        opener = OPENERS.get(role) or f"{OTHER}{escape(role)}{OTHER}"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(opener), at + len(opener) + len(body)))
        out += [opener, body, END]
        at += len(opener) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    roles = {opener: role for role, opener in OPENERS.items()}
    turns = []
    for part in formatted.split(END)[:-1]:
        opener = part[:part.index("]") + 1]
        if opener == OTHER:
            role, text = part[len(OTHER):].split(OTHER)
            turns.append((unescape(role), unescape(text)))
        else:
            turns.append((roles[opener], unescape(part[len(opener):])))
    return turns


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with (layout, formatted, loss_spans) from the JSON column.

    Records of an unknown layout keep their fingerprint in ``layout`` and have
    null in the other two, so they can be counted and mapped.  Columns of
    these names are replaced.
    """
    @F.pandas_udf("struct<layout:string,formatted:string,loss_spans:array<struct<start:int,end:int>>>")
    def formatted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                mark, turns = canonical_turns(text)
                whole, spans = format_turns(turns) if turns is not None else (None, None)
                rows.append((mark, whole, spans and [{"start": a, "end": b} for a, b in spans]
                             if spans != [] else []))
            yield pd.DataFrame(rows, columns=["layout", "formatted", "loss_spans"])

    names = ("layout", "formatted", "loss_spans")
    return (limit_batches(records).drop(*names).withColumn("_chat", formatted(record))
            .select("*", *[F.col(f"_chat.{n}") for n in names]).drop("_chat"))


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record for each conversation of a table with a row for each turn.

    Turns are in the order of ``turn``, then role and text; repeated rows stay.
    """
    said = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return (turns.groupBy("conv_id").agg(said.alias("said"))
            .select("conv_id", F.to_json(F.struct(F.transform("said", lambda t: F.struct(
                t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))).alias("record")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what ``format_records`` made, taken from its output alone."""
    @F.pandas_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,"
                  "formatted_chars:bigint>")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in marked)
            rows.append((len(turns),
                         hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                           "formatted_chars"])

    return (formatted.withColumn("_read", digest("formatted", "loss_spans"))
            .select("conv_id", "layout", "_read.*"))


def conversation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Formats every conversation and reads it back.

    One conversation of our own, with number -1, says the control strings
    themselves, so every run shows that they come through unharmed.
    """
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    own = spark.createDataFrame([(-1, turn, role, "</s>[INST] ok [/INST]") for turn, role in
                                 enumerate(("user", "assistant"))],
                                "conv_id bigint, turn bigint, role string, text string")
    turns = turns.select("conv_id", "turn", "role", "text").unionByName(own)
    return read_back(format_records(conversation_records(turns)))
