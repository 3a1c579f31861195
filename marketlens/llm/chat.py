"""Chat formatting of records in many layouts.

Data sets write conversations as prompts with answers, as instructions, or as
lists of messages.  The sorted paths of those fields of a record that hold turns are hashed, and
that fingerprint selects a declarative mapping to turns.  A new layout needs an entry in
``LAYOUTS``, not code; ids, sources and other fields make no difference.

In the formatted text every turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Control strings of common chat formats inside a text get a backslash after their
first character, one more if they have some there already, so no text can pose
as a turn and reading back restores it exactly.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that chat formats give a meaning to.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")

#: Role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

#: Mappings by the field paths of a record (``[]`` stands for list items).  A mapping
#: lists turns in order: a list to walk through or None, the role as ``=name`` or as the
#: name of a field, and the fields whose texts are joined by a blank line.  Lists may be empty.
LAYOUTS = {
    ("role", "text"): [(None, "role", ["text"])],
    ("content", "role"): [(None, "role", ["content"])],
    ("completion", "prompt"): [(None, "=user", ["prompt"]), (None, "=assistant", ["completion"])],
    ("prompt", "response"): [(None, "=user", ["prompt"]), (None, "=assistant", ["response"])],
    ("instruction", "output"): [(None, "=user", ["instruction"]),
                                (None, "=assistant", ["output"])],
    ("input", "instruction", "output"): [(None, "=user", ["instruction", "input"]),
                                         (None, "=assistant", ["output"])],
    ("messages", "messages[].content", "messages[].role"): [("messages", "role", ["content"])],
    ("conversations", "conversations[].from", "conversations[].value"): [
        ("conversations", "from", ["value"])],
}

#: Field that may stand beside any layout of whole conversations: instructions to the model.
SYSTEM = "system"

#: Names that some layouts use for the usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

_CONTROL = re.compile("|".join(
    rf"(?<={re.escape(word[0])})(?=\\*{re.escape(word[1:])})" for word in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(
    rf"(?<={re.escape(word[0])})\\(?=\\*{re.escape(word[1:])})" for word in CONTROL_STRINGS))
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END),
                   re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def field_paths(record: object, prefix: str = "") -> set[str]:
    """Paths of all fields, those of list items under ``[]``."""
    if isinstance(record, list):
        return set().union(*(field_paths(item, prefix + "[].") for item in record))
    if not isinstance(record, dict):
        return set()
    return {prefix + name for name in record}.union(
        *(field_paths(value, f"{prefix}{name}" if isinstance(value, list) else f"{prefix}{name}.")
          for name, value in record.items()))


def fingerprint(paths: object) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


@functools.lru_cache(10_000)
def layout_of(paths: frozenset[str]) -> str:
    """Fingerprint of the largest layout whose fields are all among ``paths``.

    An empty list shows none of its items' fields.  Without a layout all paths are hashed.
    """
    def needed(layout: tuple[str, ...]) -> set[str]:
        empty = {path for path in layout if "[]" not in path and path in paths
                 and not any(other.startswith(f"{path}[]") for other in paths)}
        return {path for path in layout if path.split("[]")[0] not in empty} | empty

    fitting = [layout for layout in LAYOUTS if needed(layout) <= paths]
    return fingerprint(max(fitting, key=lambda layout: (len(layout), layout)) if fitting else paths)


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """(role, text) turns of a record, or None if it has no known layout.

    NULL roles and texts are empty; empty parts of a joined text are left out.  A ``system``
    field with a text comes first.
    """
    mapping = MAPPINGS.get(layout_of(frozenset(field_paths(record))))
    if mapping is None:
        return None
    turns = [(SYSTEM, str(record[SYSTEM]))] if record.get(SYSTEM) else []
    for within, role, fields in mapping:
        items = (record[within] or []) if within else [record]
        if not isinstance(items, list):
            return None
        for item in items:
            item = item if isinstance(item, dict) else {}
            name = role[1:] if role[0] == "=" else str(item.get(role) or "")
            parts = [str(item.get(field) or "") for field in fields]
            turns.append((ROLE_NAMES.get(name, name) if role == "from" else name,
                          "\n\n".join(part for part in parts if part)))
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """Formatted turn, and where in it the text to learn starts and how long it is."""
    head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
    return head + body + END, len(head), len(body) if role == LEARNED_ROLE else 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Format JSON records: (id, order, item, fingerprint, formatted, loss_start, loss_chars).

    ``record`` holds one JSON object a row: a whole conversation or a part of
    it.  Each turn gives a row, numbered by ``item``; the rows of an id, in order,
    make up its formatted text; a record without turns has one empty row.  Code points of ``formatted`` from ``loss_start``
    on, ``loss_chars`` of them, are to be learned.  A record of unknown layout, or
    that is no JSON object, gives one row with its fingerprint and a NULL text.
    """
    names = [id_col, order_col, "item", "fingerprint", "formatted", "loss_start", "loss_chars"]

    def parse(record: str | None) -> dict:
        try:
            found = json.loads(record or "")
        except ValueError:
            return {}
        return found if isinstance(found, dict) else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, place, text in zip(*(column.to_pylist() for column in batch.columns)):
                record = parse(text)
                layout, turns = layout_of(frozenset(field_paths(record))), canonical_turns(record)
                if not turns:
                    rows.append((key, place, 0, layout, None if turns is None else "", 0, 0))
                else:
                    rows += [(key, place, i, layout, *format_turn(*turn))
                             for i, turn in enumerate(turns)]
            kinds = [batch.schema.field(0).type, batch.schema.field(1).type, pa.int32(),
                     pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)

    kinds = [records.schema[name].dataType.simpleString() for name in (id_col, order_col)]
    return map_batches(records.select(id_col, order_col, "record"), run,
                       f"`{id_col}` {kinds[0]}, `{order_col}` {kinds[1]}, item int, "
                       "fingerprint string, formatted string, loss_start bigint, loss_chars bigint")


def digest_conversations(formatted: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Read formatted turns back and describe each conversation.

    Returns the id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of the learned texts, one after
    another), formatted_chars and n_unknown, the number of records of unknown layout, which
    :func:`unknown_records` lists.  Turns with equal places are ordered by their
    formatted text.  A task reads its conversations turn by turn and holds one
    turn at a time, however long the conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                 "n_unknown"]
        current, state, kind = None, None, pa.int64()

        def finish(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                     pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)

        def close() -> tuple:
            turns, digest, learned, loss, size, unknown = state
            return current, turns, digest.hexdigest(), learned, loss.hexdigest(), size, unknown

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for key, text, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or key != current:
                    if state is not None:
                        done.append(close())
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                if text is None:
                    state[5] += 1
                    continue
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:start + length])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield finish(done)
        if state is not None:
            yield finish([close()])

    ordered = formatted.repartition(id_col).sortWithinPartitions(
        id_col, order_col, "item", "formatted")
    kind = formatted.schema[id_col].dataType.simpleString()
    return map_batches(ordered.select(id_col, "formatted", "loss_start", "loss_chars"), run,
                       f"`{id_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                       "loss_sha256 string, formatted_chars bigint, n_unknown bigint")


def unknown_records(formatted: DataFrame) -> DataFrame:
    """Ids, places and fingerprints of the records that no mapping could format."""
    return formatted.where("formatted IS NULL").select(*formatted.columns[:2], "fingerprint")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and describe each conversation as read back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    records = conversations.select("conv_id", "turn", record.alias("record"))
    return digest_conversations(format_records(records, "conv_id", "turn"), "conv_id", "turn")


def conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations of a data folder."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
