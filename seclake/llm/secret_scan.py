"""Finds secrets in texts, also where they are encoded.

A text is scanned as it is, then layer by layer: escapes (`%41`, `\\x41`,
`\\u0041`) are unwrapped where they stand, base64 runs and compressed data
become layers of their own, and every new layer is scanned and unwrapped in
turn until nothing new comes up. A layer that was seen before at the same place
is not followed again, so data that unpacks to itself ends the search. Whatever
is found is reported at the place of the original text that it stands for.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import io
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import read_table


class Kind(NamedTuple):
    """A kind of secret: its pattern, and the fewest characters that its last group (or all of it) must have."""

    name: str
    pattern: re.Pattern
    least: int


#: In the order in which secrets that start at the same place are listed. Letter case is that of ASCII.
KINDS = (
    Kind("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 6),
    Kind("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    Kind("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
#: Runs of escaped bytes or of escaped UTF-16 units. `%2541` is `%41` escaped once more; doubled backslashes likewise.
ESCAPED = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\+x[0-9A-Fa-f]{2})+|(?:\\+u[0-9A-Fa-f]{4})+")
UNIT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|\\+x([0-9A-Fa-f]{2})|\\+u([0-9A-Fa-f]{4})")
#: Shorter runs cannot hold a secret. Long base64 is often broken into lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*={0,2}")
#: Bytes that one compressed layer may unpack to; the rest of a larger one is not read, so that it cannot fill the memory.
MOST_UNPACKED = 1 << 26


class Piece(NamedTuple):
    """Decoded characters of a layer and the characters of the layer above that they stand for."""

    start: int
    end: int
    above_start: int
    above_end: int


class Layer:
    """A text, and how its places map to the layer above; what lies between pieces is copied from there."""

    def __init__(self, text: str, above: Layer | None = None, pieces: list[Piece] = ()) -> None:
        self.text, self.above, self.pieces = text, above, pieces
        self.starts = [piece.start for piece in pieces]
        self.depth = above.depth + 1 if above else 0

    def is_new(self, start: int, end: int) -> bool:
        """Whether a span holds anything that the layer above does not show as it is."""
        before = bisect_left(self.starts, end) - 1
        return self.above is None or before >= 0 and self.pieces[before].end > start

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that a span of this layer stands for."""
        if self.above is None:
            return start, end
        return self.above.origin(self._place(start)[0], self._place(end - 1)[1])

    def _place(self, at: int) -> tuple[int, int]:
        before = bisect_right(self.starts, at) - 1
        if before < 0:
            return at, at + 1
        piece = self.pieces[before]
        if at < piece.end:
            return piece.above_start, piece.above_end
        copied = at - piece.end + piece.above_end
        return copied, copied + 1


def _unpack_once(data: bytes) -> bytes | None:
    """Compressed data unpacked; None if it is not compressed or damaged from the start."""
    try:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
            return zlib.decompressobj(47).decompress(data, MOST_UNPACKED)
        if data[:3] == b"BZh":
            return bz2.BZ2Decompressor().decompress(data, MOST_UNPACKED)
        if data[:6] == b"\xfd7zXZ\0":
            return lzma.LZMADecompressor().decompress(data, MOST_UNPACKED)
        if data[:4] == b"\x28\xb5\x2f\xfd":
            return zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data)).read(MOST_UNPACKED)
    except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError):
        pass
    return None


def _unpack(data: bytes) -> bytes | None:
    """Data unpacked as often as it is compressed; None if it is not."""
    seen, found = {data}, None
    while (data := _unpack_once(data)) is not None and data not in seen:
        seen.add(data)
        found = data
    return found


def _as_text(data: bytes) -> str | None:
    """The text that decoded data holds, if it is one."""
    data = _unpack(data) or data
    if data and not any(data[1::2]):
        return data.decode("utf-16-le", "replace")
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with all escapes unwrapped, each decoded character mapped to its own escapes."""
    text, pieces, at, size = [], [], 0, 0
    for run in ESCAPED.finditer(layer.text):
        units = list(UNIT.finditer(run[0]))
        data = bytes.fromhex("".join(unit[unit.lastindex] for unit in units))
        wide = units[0].lastindex == 3
        codec, errors, width = ("utf-16-be", "surrogatepass", 2) if wide else ("utf-8", "surrogateescape", 1)
        text.append(layer.text[at:run.start()])
        size += run.start() - at
        at = run.end()
        if (unpacked := None if wide else _unpack(data)) is not None:
            text.append(unpacked.decode("utf-8", "surrogateescape"))
            pieces.append(Piece(size, size + len(text[-1]), run.start(), run.end()))
            size += len(text[-1])
            continue
        text.append(data.decode(codec, errors))
        unit = 0
        for character in text[-1]:
            last = unit + len(character.encode(codec, errors)) // width
            pieces.append(Piece(size, size + 1, run.start() + units[unit].start(), run.start() + units[last - 1].end()))
            size, unit = size + 1, last
    return Layer("".join(text) + layer.text[at:], layer, pieces) if pieces else None


def _decoded_runs(layer: Layer) -> Iterator[Layer]:
    """What the base64 runs of a layer hold: all lines of a run together or, if that is no text, each line."""
    for run in BASE64.finditer(layer.text):
        whole = (run.start(), run.end())
        lines = [(run.start() + line.start(), run.start() + line.end()) for line in re.finditer(r"[^\r\n]+", run[0])]
        for spans in ([whole], lines if len(lines) > 1 else []):
            found = [(start, end, text) for start, end in spans if (text := _from_base64(layer.text[start:end]))]
            yield from (Layer(text, layer, [Piece(0, len(text), start, end)]) for start, end, text in found)
            if found:
                break


def _from_base64(run: str) -> str | None:
    digits = re.sub(r"[\r\n=]", "", run)
    try:
        return _as_text(base64.b64decode(digits + "=" * (-len(digits) % 4), b"-_" if "-" in digits or "_" in digits else None))
    except binascii.Error:
        return None


class Secret(NamedTuple):
    """Start and end (exclusive) in the original text, the kind's place in KINDS, and how many layers deep it was found."""

    start: int
    kind: int
    end: int
    depth: int


def find_secrets(text: str) -> list[Secret]:
    """All secrets of a text, by start, then kind; what several layers show is listed once, at the least depth."""
    found: dict[tuple[int, int, int], int] = {}
    work, seen = [Layer(text)], set()
    for layer in work:
        for number, kind in enumerate(KINDS):
            for match in kind.pattern.finditer(layer.text):
                if len(match[1]) >= kind.least and layer.is_new(*match.span()):
                    start, end = layer.origin(*match.span())
                    found.setdefault((start, number, end), layer.depth)
        for inner in (_unescaped(layer), *_decoded_runs(layer)):
            if inner is not None and inner.text:
                name = (inner.text, *inner.origin(0, len(inner.text)))
                if name not in seen:
                    seen.add(name)
                    work.append(inner)
    return sorted(Secret(*span, depth) for span, depth in found.items())


def _secrets(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": KINDS[s.kind].name, "start": s.start, "end": s.end, "depth": s.depth} for s in find_secrets(text or "")] for text in texts], dtype=object)


def secrets_of(text: str = "text") -> Column:
    """The secrets of each text as an array of (kind, start, end, depth); null and empty texts have none.

    Places count code points, `end` is exclusive. Depth 0 is the text as
    written, depth 1 what one decoding shows, and so on.
    """
    return F.pandas_udf(_secrets, "array<struct<kind string, start int, end int, depth int>>")(F.col(text))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document shows openly, a digest of them, and all secrets, encoded ones too."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets_of().alias("secrets"))
    listed = lambda secrets: F.array_join(F.array_distinct(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))), ",")
    openly = F.filter("secrets", lambda s: s.depth == 0)
    counts = [F.size(F.filter(openly, lambda s: s.kind == kind.name)).cast("long").alias(f"n_{kind.name}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(openly), 256).alias("base_sha256"), listed("secrets").alias("spans"))
