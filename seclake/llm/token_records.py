"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record file holds one record per document:

    length of the payload    8 bytes
    masked checksum of the length    4 bytes
    payload: 1 byte (0 if the key is null), the key in 8 bytes, the ids
    masked checksum of the payload    4 bytes

All numbers are little-endian. Ids take 2 bytes each if the vocabulary allows,
else 4; the file's name says which. A checksum is a CRC-32 rotated by 15 bits plus
a constant, so that a checksum stored inside a payload does not check itself.
The index file beside it holds each record's offset in 8 bytes: a reader that
shuffles picks offsets at random and reads single records.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seclake.llm.columns import read_table
from seclake.llm.worker_state import kept
from seclake.session import checkpoint_root

END_ID = 2
#: What separates chunks: the Unicode white space characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Distinct chunks whose ids a worker remembers (about 250 bytes each).
REMEMBERED = 1_000_000
READ_BYTES = 1 << 22
#: Characters whose chunks are looked up together.
TOGETHER = 1 << 21
#: Put between chunks that are encoded together.
SEPARATOR = "\x1e"


class RecordFile(NamedTuple):
    """One written file; `first_id` counts the ids in all files before it."""

    path: str
    id_bytes: int
    records: int
    ids: int
    first_id: int


def _checksum(data: bytes) -> bytes:
    crc = crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def read_record(file: BinaryIO) -> bytes | None:
    """The payload of the record at the file's position; None at the end."""
    head = file.read(12)
    if not head:
        return None
    if _checksum(head[:8]) != head[8:]:
        raise ValueError("damaged record length")
    payload = file.read(struct.unpack("<Q", head[:8])[0])
    if _checksum(payload) != file.read(4):
        raise ValueError("damaged record")
    return payload


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering the ids of chunks seen before.

    Byte-level BPE never merges across the start of white space, so the ids of
    a text are those of its chunks. Texts with runs of white space are cut by
    a pattern, others at their spaces; texts that hold one of the tokenizer's
    special tokens are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.runs = re.compile(f"[{SPACE}] ").search
        self.pattern = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.format = "<%dH" if self.id_bytes == 2 else "<%dI"
        # The separator must be an id of its own, whatever stands beside it.
        found = self.tokenizer.encode(SEPARATOR, add_special_tokens=False)
        alone = len(found.ids) == 1 and sum(found.tokens[0] in token for token in self.tokenizer.get_vocab()) == 1
        self.separator = found.ids[0] if alone else None
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, `id_bytes` each. Chunks that are new in any of the texts are encoded together."""
        cut = [self._chunks(text) for text in texts]
        new = set().union(*cut).difference(self.ids)
        if new:
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
                new = set().union(*cut)
            self._learn(list(new))
        return (b"".join(map(self.ids.__getitem__, chunks)) for chunks in cut)

    def encode_in_groups(self, texts: list[str | None]) -> Iterator[bytes]:
        """`encode` for any number of texts, about TOGETHER characters at a time; null is an empty text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > TOGETHER:
                yield from self.encode(group)
                group, size = [], 0
        yield from self.encode(group)

    def _learn(self, new: list[str]) -> None:
        """Encode chunks: those that keep their ids beside a separator in one text, the others one by one."""
        together = [c for c in new if c[:1] == " " and SEPARATOR not in c and not c[-1].isspace()] if self.separator is not None else []
        if together:
            ids = np.array(self.tokenizer.encode_batch_fast([SEPARATOR.join(together)], add_special_tokens=False)[0].ids, f"<u{self.id_bytes}")
            data, start = ids.tobytes(), 0
            for chunk, end in zip(together, [*(np.flatnonzero(ids == self.separator) * self.id_bytes).tolist(), len(data)]):
                self.ids[chunk] = data[start:end]
                start = end + self.id_bytes
        alone = [c for c in new if c not in self.ids]
        for chunk, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.ids[chunk] = struct.pack(self.format % len(found.ids), *found.ids)

    def _chunks(self, text: str) -> list[str]:
        if any(token in text for token in self.special):
            return [text]
        if self.runs(text) or text[-1:] == " ":
            return self.pattern(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]


def _write(folder: str, tokenizer: str):
    """Mapper that writes its partition to one file and gives one row about it.

    The file appears under its final name only when complete, so a task that
    is lost or runs twice leaves no half-written file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"encoder {tokenizer}", lambda: ChunkEncoder(tokenizer))
        part = TaskContext.get().partitionId()
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, mine = f"{root}/part-{part:06d}.u{encoder.id_bytes}", uuid.uuid4().hex
        offset, ids, offsets, end = 0, 0, [], struct.pack(encoder.format % 1, END_ID)
        with store.open_output_stream(f"{path}.{mine}") as out:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for key, ids_of_text in zip(batch.column("key"), encoder.encode_in_groups(texts)):
                    coded = ids_of_text + end
                    record = frame(struct.pack("<?q", key.is_valid, key.as_py() or 0) + coded)
                    out.write(record)
                    offsets.append(offset)
                    offset += len(record)
                    ids += len(coded) // encoder.id_bytes
        with store.open_output_stream(f"{path}.{mine}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        store.move(f"{path}.{mine}.index", f"{path}.index")
        store.move(f"{path}.{mine}", f"{path}.records")
        yield pa.RecordBatch.from_pydict({"part": [part], "id_bytes": [encoder.id_bytes], "records": [len(offsets)], "ids": [ids]})

    return run


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> list[RecordFile]:
    """Write the ids of every text, each ended by END_ID, in ascending key order.

    `folder` is a URI that all executors reach. Null keys come first, null
    texts count as empty, rows with equal keys are ordered by their texts. An
    empty table gives files without records. The result has one entry a file.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # How texts begin spreads the rows of a frequent key without changing the order.
    written = rows.repartitionByRange("key", F.substring("text", 1, 32)).sortWithinPartitions("key", "text").mapInArrow(
        _write(folder, tokenizer), "part long, id_bytes long, records long, ids long").collect()
    files, before = [], 0
    for part, id_bytes, records, ids in sorted(written):
        files.append(RecordFile(f"{folder}/part-{part:06d}.u{id_bytes}", id_bytes, records, ids, before))
        before += ids
    return files


def read_at(path: str, number: int) -> tuple[int | None, np.ndarray]:
    """Key and ids of one record, found through the index."""
    store, root = FileSystem.from_uri(path)
    with store.open_input_file(f"{root}.index") as index:
        index.seek(8 * number)
        offset = struct.unpack("<Q", index.read(8))[0]
    with store.open_input_file(f"{root}.records") as file:
        file.seek(offset)
        return _unpack(read_record(file), int(path[-1]))


def _unpack(payload: bytes, id_bytes: int) -> tuple[int | None, np.ndarray]:
    has_key, key = struct.unpack_from("<?q", payload)
    return key if has_key else None, np.frombuffer(payload, f"<u{id_bytes}", offset=9).astype("<u4")


def read_token_records(spark: SparkSession, files: list[RecordFile]) -> DataFrame:
    """One row a record: key, start (ids of all records before it), ids (as
    little-endian 32-bit numbers). One task reads one file; damage raises."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            store, root = FileSystem.from_uri(files[number].path)
            start, rows, size = files[number].first_id, [], 0
            with store.open_input_stream(f"{root}.records", buffer_size=READ_BYTES) as file:
                while (payload := read_record(file)) is not None:
                    key, ids = _unpack(payload, files[number].id_bytes)
                    rows.append((key, start, ids.tobytes()))
                    start, size = start + len(ids), size + len(payload)
                    if size > READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ids = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["key", "start", "ids"])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(run, "key long, start long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids as records and read them back: place, count
    and checksum of each document's ids."""
    folder = f"{checkpoint_root(spark)}/seclake/token-records/{uuid.uuid4().hex}"
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    records = read_token_records(spark, write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer))
    return records.select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
