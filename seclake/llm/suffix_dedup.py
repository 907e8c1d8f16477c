"""Removal of long repeated substrings, found with suffix buckets.

A byte goes if it lies in a `window`-byte string that also starts anywhere
else, in another document or the same one. Ordering every suffix of a corpus
would move many times its size, so buckets are refined only where needed:

1. Suffixes start in buckets of their first 8 bytes. A bucket's identifier is
   refined with the identifier 8, 16 and 32 bytes on, each round reusing the
   last, which names every 64-byte string in a few vector operations.
2. Every window is represented by the smallest such name inside it, its
   anchor. Equal windows have equal anchors, so only suffixes at anchors (one
   per 70 bytes or so) are sorted into buckets, together with the refined name of
   all text that their windows cover.
3. Anchors that share their bucket and that name repeat as a whole. Where a
   bucket holds different texts, the edges of matches, the windows around each
   are counted over all tasks, so a passage that very many texts share is never
   gathered in one place. Those that occur once are the ones to keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table, text_name

WINDOW = 200
GRAM = 64
#: Window starts handled at once; a block's positions fit in POSITION_BITS.
BLOCK = 1 << 21
POSITION_BITS = 24
#: A range of window starts is stored as first << RANGE_BITS | length - 1.
RANGE_BITS = 16
#: Edges whose windows are named at once, about 3 kB each.
EDGES = 4096


def _refine(names: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of pairs of buckets, equal for equal pairs."""
    x = names * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += later
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x


def _gram_names(data: np.ndarray) -> np.ndarray:
    """Identifier of the 64 bytes at every offset of `data`."""
    names = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    for width in (8, 16, 32):
        names = _refine(names[:-width], names[width:])
    return names


def _window_names(grams: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Identifier of the `window` bytes at each of `starts`."""
    names = grams[starts]
    for offset in [*range(GRAM, window - GRAM, GRAM), window - GRAM]:
        names = _refine(names, grams[starts + offset])
    return names


def _anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For each window, the offset of its smallest gram, the leftmost of equals."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & low).astype(np.int64)


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; null texts are empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(column.buffers()[2] or b"", np.uint8)


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name").to_numpy()
            offsets, data = _texts(batch.column("text"))
            for begin in range(int(offsets[0]), int(offsets[-1]) - window + 1, BLOCK):
                end = min(begin + BLOCK + window - 1, int(offsets[-1]))
                grams = _gram_names(data[begin:end])
                anchor = _anchors(grams, window)
                inside = np.ones(len(anchor), bool)
                for edge in offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, end, "left")] - begin:
                    inside[max(0, edge - window + 1):edge] = False  # these windows would cross into the next text
                change = np.flatnonzero((anchor[1:] != anchor[:-1]) | ~inside[1:] | ~inside[:-1])
                first, last = np.r_[0, change + 1], np.r_[change, len(anchor) - 1]
                first, last = first[inside[first]], last[inside[first]]
                doc = np.searchsorted(offsets, first + begin, "right") - 1
                shape = ((last - first) << RANGE_BITS | (anchor[first] - first)).astype(np.uint64)
                around = _refine(_refine(_window_names(grams, first, window), _window_names(grams, last, window)), shape)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[doc]), pa.array((first + begin - offsets[doc]) << RANGE_BITS | (last - first)),
                    pa.array(grams[anchor[first]].view(np.int64)), pa.array(around.view(np.int64))], ["name", "range", "bucket", "around"])

    return run


def _edge_windows(window: int):
    """Identifiers of all windows of the edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, edges = batch.column("name").to_numpy(), batch.column("edges")
            offsets, data = _texts(batch.column("row").field("text"))
            flat = edges.flatten()
            ranges, bucket, copies = (flat.field(c).to_numpy() for c in ("range", "bucket", "copies"))
            doc = np.repeat(np.arange(len(names)), edges.value_lengths().to_numpy())
            for at in range(0, len(ranges), EDGES):
                some = slice(at, at + EDGES)
                first, count = ranges[some] >> RANGE_BITS, (ranges[some] & (1 << RANGE_BITS) - 1) + 1
                size = count + window - 1
                base = np.cumsum(size) - size
                grams = _gram_names(data[np.repeat(offsets[doc[some]] + first - base, size) + np.arange(size.sum())])
                owner = np.repeat(np.arange(len(count)), count)
                start = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                windows = _window_names(grams, base[owner] + start, window)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    names[doc[some]][owner], first[owner] + start, bucket[some][owner], windows.view(np.int64), copies[some][owner])],
                    ["name", "start", "bucket", "window", "copies"])

    return run


def _repeated_starts(edges: list[int], unique: list[dict[str, int]]) -> list[int]:
    """Ranges of the window starts in `edges` without the unique ones, which
    come as blocks of 64 bits."""
    if not unique:
        return edges
    alone = {block["block"]: block["bits"] & (1 << 64) - 1 for block in unique}
    found = []
    for packed in edges:
        first, count = packed >> RANGE_BITS, (packed & (1 << RANGE_BITS) - 1) + 1
        low, high = first >> 6, first + count - 1 >> 6
        bits = sum(alone.get(block, 0) << 64 * (block - low) for block in range(low, high + 1)) >> (first & 63)
        left = ~bits & (1 << count) - 1
        while left:
            start = (left & -left).bit_length() - 1
            run = left >> start
            length = (~run & run + 1).bit_length() - 1
            found.append(first + start << RANGE_BITS | length - 1)
            left &= -1 << start + length
    return found


def _merge(ranges: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal byte spans that the windows of `ranges` cover."""
    spans: list[tuple[int, int]] = []
    for packed in sorted(ranges):
        start = packed >> RANGE_BITS
        end = start + (packed & (1 << RANGE_BITS) - 1) + window
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the parts of characters at its ends (UTF-8 continuation bytes are 10xxxxxx)."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _cut_texts(window: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = _texts(batch.column("row").field("text"))
            kept, removed, spans = [], [], []
            for i, (full, edges, unique) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("full", "single", "unique")))):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                cuts = _merge([*(full or []), *_repeated_starts(edges or [], unique or [])], window)
                if whole_characters:
                    cuts = [_whole_characters(text, *cut) for cut in cuts]
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(end for _, end in cuts)], [*(start for start, _ in cuts), len(text)])))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(cuts))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                             ["row", "kept", "n_removed", "n_spans"])

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, whole_characters: bool = False) -> DataFrame:
    """One row per row of `docs`: row (its columns, `text` last), kept (the
    remaining bytes, BINARY), n_removed, n_spans (maximal removed runs).

    Repeats are judged on the input, so all copies of a repeated passage go,
    the first too; a text that is a copy of another goes entirely, if it is
    at least `window` bytes long. Null and empty texts stay empty.
    `whole_characters` keeps the characters that a repeat covers only in part,
    so that what remains is valid UTF-8. `window` is 128 bytes or more.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(text_name(key, text).alias("name"), F.struct(*others, F.col(text).alias("text")).alias("row"))
    found = docs.select(text_name(key, text).alias("name"), F.col(text).alias("text")).mapInArrow(
        _find_anchors(window), "name long, range long, bucket long, around long")
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "around")
    marked = (found.repartition("bucket")
              .select("*", F.count("*").over(same).alias("copies"), F.row_number().over(same.orderBy("name", "range")).alias("nth"))
              .select("*", F.min("around").over(bucket).alias("a"), F.max("around").over(bucket).alias("b"))
              .where("copies > 1 or a <> b"))
    marks = cut_lineage(marked.groupBy("name").agg(
        F.collect_list(F.when(F.col("copies") > 1, F.col("range"))).alias("full"),
        F.collect_list(F.when((F.col("a") != F.col("b")) & (F.col("nth") == 1), F.struct("range", "bucket", "copies"))).alias("edges")))
    windows = rows.join(marks.where(F.size("edges") > 0).select("name", "edges"), "name").mapInArrow(
        _edge_windows(window), "name long, start long, bucket long, window long, copies long")
    unique = windows.groupBy("bucket", "window").agg(F.sum("copies").alias("n"), F.min("name").alias("name"), F.min("start").alias("start")).where("n = 1")
    blocks = unique.repartition("name").groupBy("name", F.shiftright("start", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(start & 63 as int))")).alias("bits"))
    single = F.transform(F.filter("edges", lambda e: e.copies == 1), lambda e: e.range)
    spans = marks.select("name", "full", single.alias("single")).join(
        blocks.groupBy("name").agg(F.collect_list(F.struct("block", "bits")).alias("unique")), "name", "left")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_removed long, n_spans long"
    return rows.join(spans, "name", "left").mapInArrow(_cut_texts(window, whole_characters), schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and `n_chars` to match.

    A text of which nothing is left goes.
    """
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.decode("kept", "UTF-8"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.where((F.col("n_removed") == 0) | (F.length("kept") > 0)).select(*[c.alias(name) for name, c in columns.items()])


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
