"""Conversations in many layouts, made into one training text with a loss mask."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import with_row

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|n|>"
#: What control strings begin with, once escaped so many times.
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

TURNS = "array<struct<role:string,text:string>>"
FORMATTED = "layout string, formatted string, loss_spans array<struct<start:long,stop:long>>"


class Layout(NamedTuple):
    """How a record of some layout becomes turns.

    ``fields`` names each field that holds a turn's text, with its role, in order. With
    ``each``, a list of turns is in the field of that name instead, and ``fields`` has
    its one field of text; ``role`` is the field of its role. Roles named in ``roles``
    get another name. A record may lack what ``optional`` names.
    """

    name: str
    fields: dict[str, str]
    each: str = ""
    role: str = ""
    roles: dict[str, str] = {}
    optional: tuple[str, ...] = ()


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
SYSTEM = {"system": "system"}
LAYOUTS = (
    Layout("turns", {"text": ""}, each="turns", role="role"),
    Layout("messages", {"content": ""}, each="messages", role="role"),
    Layout("speakers", {"value": ""}, each="conversations", role="from", roles=SPEAKERS,
           optional=("system",)),
    Layout("prompt", SYSTEM | {"prompt": "user", "completion": "assistant"}, optional=("system",)),
    Layout("response", SYSTEM | {"prompt": "user", "response": "assistant"}, optional=("system",)),
    Layout("instruction", SYSTEM | {"instruction": "user", "input": "user", "output": "assistant"},
           optional=("system", "input")),
    Layout("question", SYSTEM | {"question": "user", "answer": "assistant"}, optional=("system",)),
)


def _paths(layout: Layout) -> set[str]:
    if layout.each:
        return ({f"{layout.each}[].{name}" for name in (*layout.fields, layout.role)}
                | set(layout.optional))
    return set(layout.fields)


def _fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields in a nested value; ``[]`` stands for any place of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from _field_paths(inner, f"{path}[]")
    else:
        yield path


def _by_fingerprint(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    """Each layout under the fingerprint of its paths, with and without the optional ones."""
    return {_fingerprint(_paths(layout) - set(missing)): layout
            for layout in reversed(layouts)
            for size in range(len(layout.optional) + 1)
            for missing in combinations(layout.optional, size)}


def _text(value: object) -> str:
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    if not layout.each:
        return [(role, _text(record[name])) for name, role in layout.fields.items()
                if record.get(name) is not None]
    first = [("system", _text(record[name])) for name in layout.optional
             if record.get(name) is not None]
    (text,) = layout.fields
    return first + [(layout.roles.get(turn.get(layout.role), _text(turn.get(layout.role))),
                     _text(turn.get(text)))
                    for turn in record[layout.each] if turn is not None]


def _record(value: object) -> dict:
    """A record as fields that aren't null; nothing if it isn't one."""
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return {}
    return {name: inner for name, inner in value.items() if inner is not None} \
        if isinstance(value, dict) else {}


def _escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def collect_turns(rows: DataFrame) -> DataFrame:
    """Conversations stored as a row for each turn, as one ``record`` for each ``conv_id``.

    ``rows`` has conv_id, turn, role and text. Turns go by number, those without one
    last, ties by role and text. Repeated rows are repeated turns.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.struct(
        F.transform(turns, lambda turn: F.struct(turn["role"].alias("role"),
                                                 turn["text"].alias("text"))).alias("turns"))
        .alias("record"))


def format_chats(records: DataFrame, record: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Each row of ``records`` as ``row``, with its conversation as one training text.

    The column ``record`` holds a conversation, as a struct or as JSON text; layouts may
    differ from row to row. The paths of a record's fields, as far as any layout has
    them, are hashed, and the hash selects the layout that makes turns of it. Other
    fields are ignored, and a null field of the record counts as missing.

    ``formatted`` marks each turn with its role. Control strings inside texts are
    escaped; :func:`read_chats` gives them back. ``loss_spans`` are the code points to
    learn from: the text of every turn by the assistant. ``layout`` names the layout. It
    is null, and so is the rest, for a null record, broken JSON or an unknown layout; a
    list of no turns gives an empty text. A null text or role is empty.
    """
    known = set().union(*map(_paths, layouts))
    by_fingerprint = _by_fingerprint(layouts)
    lists = {layout.each: layout for layout in reversed(layouts) if layout.each}

    def write(value: object) -> tuple[str | None, str | None, list | None]:
        fields = _record(value)
        layout = by_fingerprint.get(_fingerprint(known.intersection(_field_paths(fields))))
        if layout is None:
            layout = next((lists[name] for name in fields if name in lists and fields[name] == []),
                          None)
        if layout is None:
            return None, None, None
        parts, spans, at = [], [], 0
        for role, text in _turns(fields, layout):
            head = f"{START}{_escape(role).replace(chr(10), LINE)}\n"
            body = _escape(text)
            at += len(head)
            if role == "assistant":
                spans.append({"start": at, "stop": at + len(body)})
            at += len(body) + len(END) + 1
            parts += [head, body, END, "\n"]
        return layout.name, "".join(parts), spans

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(write, batch.column("record").to_pylist()))) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.list_(pa.struct([("start", pa.int64()),
                                                          ("stop", pa.int64())])))],
                ["row", "layout", "formatted", "loss_spans"])

    rows = records.select(F.struct("*").alias("row"), F.col(record).alias("record"))
    return rows.mapInArrow(convert, with_row(rows, FORMATTED))


def read_chats(chats: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote, read back: its columns, ``turns`` and ``learned_text``.

    ``turns`` are the roles and texts, unescaped. ``learned_text`` is all text in the loss
    spans, unescaped, with nothing in between. Both are null where ``formatted`` is.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(),
                                   batch.column("loss_spans").to_pylist()):
                turns.append(None if text is None else [
                    {"role": _unescape(role.replace(LINE, "\n")), "text": _unescape(body)}
                    for role, body in TURN.findall(text)])
                learned.append(None if text is None else "".join(
                    _unescape(text[span["start"]:span["stop"]]) for span in spans))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string())],
                [*batch.schema.names, "turns", "learned_text"])

    return chats.mapInArrow(convert, with_row(
        chats, f"{FORMATTED}, turns {TURNS}, learned_text string"))
