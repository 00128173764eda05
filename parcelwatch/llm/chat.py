"""Conversations as training text, assembled column by column.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Control strings inside a text get a backslash after their first character,
one more than they had, so reading the format back restores every text.

A batch of turns becomes one byte buffer: from the lengths of headers, texts and
ends follow the places of all segments, and a single numpy gather fills the buffer,
which is then an Arrow string column as it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>\n"
#: Control strings of this and other common chat templates.
CONTROL = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]"
#: The role whose texts a model learns to write.
LEARNED = "assistant"
#: Text bytes assembled at a time.
CHUNK = 2**21

_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(STOP)}", re.DOTALL)
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{CONTROL}))")


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _places(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of a string column, and its bytes."""
    array = pa.concat_arrays([array]).cast(pa.string())
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    return offsets, np.frombuffer(array.buffers()[2] or b"", np.uint8)


def _assembled(turns: pa.RecordBatch, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The formatted text of each run of turns, and its learned spans in characters; ``first`` has the runs' first rows."""
    roles = turns["role"].dictionary_encode()
    headers = [f"{START}{x}\n".encode() for x in roles.dictionary.to_pylist()]
    offsets, texts = _places(turns["text"])
    source = np.concatenate([np.frombuffer(b"".join([*headers, STOP.encode()]), np.uint8), texts[offsets[0] : offsets[-1]]])
    header_at = np.cumsum([0, *map(len, headers)])
    role = roles.indices.to_numpy()

    # three segments a turn: where each starts in the source, and how long it is
    starts = np.stack([header_at[role], offsets[:-1] - offsets[0] + header_at[-1] + len(STOP), np.full(len(role), header_at[-1])], axis=1).ravel()
    lengths = np.stack([np.diff(header_at)[role], np.diff(offsets), np.full(len(role), len(STOP))], axis=1).ravel()
    ends = np.cumsum(lengths)
    out = source[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]

    cuts = np.append((ends - lengths)[3 * first], ends[-1])
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(out))
    # characters before each byte: bytes that don't continue one
    before = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(role == roles.dictionary.index(LEARNED).as_py()) if LEARNED in roles.dictionary.to_pylist() else np.empty(0, np.int64)
    run = np.searchsorted(first, learned, side="right") - 1
    base = before[cuts[run]]
    spans = pa.StructArray.from_arrays([pa.array((before[(ends - x)[3 * learned + 1]] - base).astype(np.int32)) for x in (lengths, 0 * lengths)], ["start", "stop"])
    return formatted, pa.ListArray.from_arrays(np.searchsorted(run, np.arange(len(first) + 1)).astype(np.int32), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 40
    for batch in batches:
        sizes = np.cumsum(np.diff(_places(batch["text"])[0])) // CHUNK
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            turns = batch.slice(start, stop - start)
            ids = turns["conv_id"].to_pylist()
            first = np.array([i for i, x in enumerate(ids) if not i or x != ids[i - 1]])
            text, spans = _assembled(turns, first)
            yield pa.RecordBatch.from_arrays([turns["conv_id"].take(pa.array(first)), pa.array(part + np.arange(len(first))), text, spans], ["conv_id", "part", "text", "learned"])
            part += len(first)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations: conv_id, ``part``, ``text`` and ``learned`` (spans of the assistant's texts, in characters).

    ``turns`` has conv_id, turn, role and text. A conversation is one row, or several
    if it is long; their texts follow each other in the order of ``part``. So neither a
    long conversation nor a very common one has to fit a task. Turns with equal
    numbers follow in the order of role and text; null numbers come first. Null
    texts are empty, null roles are the role "". Turns without a conv_id form one conversation.
    """
    role = F.regexp_replace(F.regexp_replace(_escape("role"), r"\\", r"\\\\"), "\n", r"\\n")
    ordered = turns.select("conv_id", "turn", role.alias("role"), _escape("text").alias("text"))
    ordered = ordered.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, f"conv_id {id_type}, part long, text string, learned array<struct<start:int,stop:int>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    plain = {r"\\": "\\", r"\n": "\n"}
    return [(unescape(re.sub(r"\\[\\n]", lambda m: plain[m[0]], role)), unescape(body)) for role, body in _TURN.findall(text)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads parts in order and keeps only running digests, whatever a conversation's length."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    open_id, state = object(), None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["conv_id"] != open_id:
                if state:
                    done.append((open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                open_id, state = row["conv_id"], [0, sha256(), 0, sha256(), 0]
            for role, text in read_turns(row["text"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for span in row["learned"]:
                learned = unescape(row["text"][span["start"] : span["stop"]])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(row["text"])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done) if done else [[]] * 6, types)], names)
    if state:
        last = (open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(last, types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """For each conversation, checksums of what its formatted text gives back.

    conv_id, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed for every turn),
    ``loss_chars`` and ``loss_sha256`` (all learned text) and ``formatted_chars``. A digest has
    to read a conversation in order, so each is read by one task, part by part.
    """
    parts = format_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
