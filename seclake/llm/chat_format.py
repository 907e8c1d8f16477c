"""Conversations as training text with a loss mask, assembled column-wise.

Each turn becomes

    <|turn|>role<|text|>text<|end|>

and the loss mask covers the texts of the assistant. Control strings inside
roles and texts, of this template and of other common ones, get a backslash
after their first character (one more if they have some), so that no text can
end a turn and reading takes them back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
#: First character and rest of control strings: <| </s> <s> [INST] [/INST].
CONTROL = r"([<\[])({}\\*)(\||/?s>|/?INST\])"
LOSS_ROLE = "assistant"
#: Bytes assembled at once; longer conversations come in several parts.
PART_BYTES = 1 << 22

_turns = re.compile(rb"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL).findall
_escaped = re.compile(CONTROL.format(r"\\").encode())


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), CONTROL.format(""), r"\1\\\2\3")


def unescape(text: bytes) -> bytes:
    return _escaped.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _assemble(turns: pa.Table, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Formatted text of the turns between each two bounds, and the byte spans
    under the loss mask: the number of their text, start and end in it."""
    parts = [turns.column(c).combine_chunks() for c in ("role", "text")]
    sources, starts, sizes = [np.frombuffer(TURN + TEXT + END, np.uint8)], [], []
    for control, at in ((TURN, 0), (None, 0), (TEXT, len(TURN)), (None, 1), (END, len(TURN) + len(TEXT))):
        if control:
            starts.append(np.full(len(turns), at))
            sizes.append(np.full(len(turns), len(control)))
            continue
        column = parts[at].cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        starts.append(offsets[:-1] - offsets[0] + sum(map(len, sources)))
        sizes.append(np.diff(offsets))
        sources.append(np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]])
    start, size = np.stack(starts, 1).ravel(), np.stack(sizes, 1).ravel()
    ends = np.r_[0, np.cumsum(size)]
    out = np.empty(ends[-1], np.uint8)
    np.take(np.concatenate(sources), np.repeat(start - ends[:-1], size) + np.arange(ends[-1]), out=out)
    offsets = ends[5 * bounds]
    text = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    masked = turns.column("masked").to_numpy()
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[masked]
    first = ends[3:-1:5][masked] - offsets[owner]
    return text.cast(pa.binary()).cast(pa.string()), owner, first, first + sizes[3][masked]


def _escaped_turns(batch: pa.RecordBatch) -> pa.Table:
    role, text = (escape(batch.column(c).cast(pa.large_string())) for c in ("role", "text"))
    size = pc.add(pc.add(pc.binary_length(role), pc.binary_length(text)), len(TURN + TEXT + END))
    return pa.table({"conv_id": batch.column("conv_id"), "role": role, "text": text, "size": size,
                     "masked": pc.equal(batch.column("role"), LOSS_ROLE).fill_null(False)})


def _format_parts(part_bytes: int):
    """Mapper from turns, sorted by conversation, to formatted parts."""
    def write(turns: pa.Table, bounds: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = np.r_[0, np.cumsum(turns.column("size").to_numpy())][bounds[:-1]]
        cuts = np.r_[0, np.flatnonzero(np.diff(size // part_bytes)) + 1, len(start)]
        for low, high in zip(cuts, cuts[1:]):
            some = bounds[low:high + 1]
            text, owner, first, last = _assemble(turns.slice(some[0], some[-1] - some[0]), some - some[0])
            spans = pa.StructArray.from_arrays([pa.array(x + start[low:high][owner]) for x in (first, last)], ["start", "end"])
            loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(high - low + 1)), pa.int32()), spans)
            ids = turns.column("conv_id").take(pa.array(some[:-1])).combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, pa.array(start[low:high]), text, loss], ["conv_id", "start", "formatted", "loss"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, begun = None, 0  # turns of a part that may go on, and where it starts
        for batch in batches:
            if not batch.num_rows:
                continue
            turns = pa.concat_tables([*([turns] if turns else []), _escaped_turns(batch)])
            ids = turns.column("conv_id").combine_chunks().dictionary_encode("encode").indices.to_numpy()
            fresh = np.r_[True, ids[1:] != ids[:-1]]
            size = turns.column("size").to_numpy()
            at = np.cumsum(size) - size + begun
            firsts = np.flatnonzero(fresh)
            at -= np.r_[0, at[firsts[1:]]][np.cumsum(fresh) - 1]
            part = at // part_bytes
            bounds = np.flatnonzero(fresh | np.r_[True, part[1:] != part[:-1]])
            if len(bounds) > 1:
                yield from write(turns, bounds, at[bounds[:-1]])
            turns, begun = turns.slice(bounds[-1]), int(at[bounds[-1]])
        if turns:
            yield from write(turns, np.array([0, len(turns)]), np.array([begun]))

    return run


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """conversation, start, formatted (text) and loss (byte spans) from rows
    (conv_id, turn, role, text).

    Turns are ordered by number, equal numbers by role and text, null numbers
    first; repeated rows are repeated turns. Null roles and texts are empty.
    A conversation of more than `part_bytes` comes in parts of whole turns,
    `start` being the byte at which a part starts; spans count from the start
    of the conversation. The parts of one follow each other in its partition.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(_format_parts(part_bytes), f"conv_id {key}, start long, formatted string, loss array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role).decode(), unescape(text).decode()) for role, text in _turns(formatted.encode())]


def read_loss(formatted: str, spans: list[dict[str, int]], start: int = 0) -> str:
    """All text under the loss mask, unescaped, of a part that starts at `start`."""
    data = formatted.encode()
    return b"".join(unescape(data[span["start"] - start:span["end"] - start]) for span in spans).decode()


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its parts, which follow each other."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    last = None  # id, turns, their hash, characters under the mask, their hash, all characters

    def rows(done: list, ids: pa.DataType) -> pa.RecordBatch:
        columns = zip(*[(i, n, said.hexdigest(), chars, learned.hexdigest(), total) for i, n, said, chars, learned, total in done])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (ids, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))], names)

    for batch in batches:
        done, ids = [], batch.schema.field("conv_id").type
        for key, start, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            if start == 0:
                if last:
                    done.append(last)
                last = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            read, learned = read_turns(text), read_loss(text, spans, start)
            last[1] += len(read)
            last[2].update("".join(f"{role}\n{words}\n" for role, words in read).encode())
            last[3] += len(learned)
            last[4].update(learned.encode())
            last[5] += len(text)
        if done:
            yield rows(done, ids)
    if last:
        yield rows([last], ids)


def conversation_digests(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format all conversations and digest what the formatted text gives back."""
    key = turns.schema["conv_id"].dataType.simpleString()
    return format_conversations(turns, part_bytes).mapInArrow(
        _digest_parts, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
