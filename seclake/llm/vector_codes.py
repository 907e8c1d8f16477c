"""Compresses vectors to one codebook index for each of their parts.

Codebooks are fitted in rounds: every part goes to its nearest entry, then
every entry moves to the middle of its parts. From one round to the next most
parts keep their entry, which bounds show without measuring distances. For
each part a row saves its few closest entries and, in ascending order, lower
bounds: bound i holds for the i-th closest entry and all farther ones, and an
outer bound for all entries not listed. When entries move, bounds shrink by as
much as they moved.

A part whose distance to its own entry lies below all other bounds stays.
Otherwise exact integer distances decide: among the listed entries, or among
all if the outer bound is reached too. After each round, the lists are cut to
the length that the parts really needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table
from seclake.llm.vectors import SUMS_SCHEMA, GroupSums, in_blocks, integer_components, is_finite_vector, matrix, moved_entries, squared_distances

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Listed entries at first; later this share of the rows must find their entry in the list.
FIRST_LISTED = ENTRIES // 8
COVERED = 0.98
#: Bounds are kept in single precision, a little on the safe side.
SLACK = 1e-6


class Bounds:
    """The listed entries of one part of some rows, closest first, and their lower bounds, the outer one last."""

    def __init__(self, entries: np.ndarray, lower: np.ndarray) -> None:
        self.entries, self.lower = entries, lower

    @classmethod
    def measured(cls, distances: np.ndarray, listed: int) -> Bounds:
        """From exact squared distances to all entries; equally close ones are listed in their order."""
        order = np.argsort(distances, axis=1, kind="stable")[:, :listed + 1]
        lower = np.sqrt(np.take_along_axis(distances, order, 1)) * (1 - SLACK)
        if lower.shape[1] <= listed:  # All entries are listed, none lies outside.
            lower = np.hstack([lower, np.full((len(lower), 1), np.inf)])
        return cls(order[:, :listed], lower.astype(np.float32))

    def loosened(self, moved: np.ndarray) -> Bounds:
        """After every entry moved by `moved`; each bound again holds for all farther entries."""
        lower = self.lower - np.hstack([moved[self.entries], np.full((len(self.lower), 1), moved.max())]) * (1 + SLACK)
        lower *= np.where(lower > 0, 1 - SLACK, 1 + SLACK)
        return Bounds(self.entries, np.minimum.accumulate(lower[:, ::-1], 1)[:, ::-1].astype(np.float32))

    def cut(self, listed: int) -> Bounds:
        """With fewer entries; the first bound left over becomes the outer one."""
        return Bounds(self.entries[:, :listed], self.lower[:, :listed + 1])


def reassign(rows: np.ndarray, entries: np.ndarray, bounds: Bounds) -> np.ndarray:
    """Bring `bounds`, loosened before, up to date, so that the first listed entry is the nearest, the lower number among equals.

    Returns how many listed entries each row needed; one more than listed means all entries.
    """
    own = np.sqrt(((rows - entries[bounds.entries[:, 0]]) ** 2).sum(1)) * (1 + SLACK)
    needed = 1 + (bounds.lower[:, 1:] <= own[:, None]).sum(1)
    listed = bounds.entries.shape[1]
    unsure = np.flatnonzero((needed > 1) & (needed <= listed))
    if len(unsure):
        near = bounds.entries[unsure]
        distances = ((rows[unsure, None] - entries[near]) ** 2).sum(2)
        order = np.lexsort((near, distances))
        bounds.entries[unsure] = np.take_along_axis(near, order, 1)
        bounds.lower[unsure, :-1] = np.sqrt(np.take_along_axis(distances, order, 1)) * (1 - SLACK)
    lost = np.flatnonzero(needed > listed)
    if len(lost):
        fresh = Bounds.measured(squared_distances(rows[lost], entries), listed)
        bounds.entries[lost], bounds.lower[lost] = fresh.entries, fresh.lower
    return needed


def _round(codebooks: np.ndarray, moved: np.ndarray | None, had: int, listed: int):
    """Mapper that assigns every part: `had` entries are listed in its input, `listed` in its output."""
    parts = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            rows = matrix(batch)
            if moved is not None:
                saved = [np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(len(batch), parts, -1) for c, kind in (("entries", "<u2"), ("lower", "<f4"))]
            needed, distance, new = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for p, part in enumerate(np.split(rows, parts, axis=1)):
                if moved is None:
                    bounds = Bounds.measured(squared_distances(part, codebooks[p]), listed)
                else:
                    bounds = Bounds(saved[0][:, p].astype(np.int64), saved[1][:, p]).cut(min(had, listed)).loosened(moved[p])
                    needed = np.maximum(needed, reassign(part, codebooks[p], bounds))
                distance += ((part - codebooks[p][bounds.entries[:, 0]]) ** 2).sum(1)
                new.append(bounds)
            packed = [np.stack(x, 1) for x in ([b.entries.astype("<u2") for b in new], [b.lower.astype("<f4") for b in new])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("carried"), batch.column("vector"), *[pa.array([row.tobytes() for row in x], pa.binary()) for x in packed],
                 pa.array(packed[0][:, :, 0].astype(np.int32).tolist(), pa.list_(pa.int32())), pa.array(needed), pa.array(distance)],
                ["key", "carried", "vector", "entries", "lower", "code", "needed", "distance"])

    return run


def _add_up(codebooks: np.ndarray):
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = GroupSums(parts * entries, size)
        for batch in in_blocks(batches):
            code = matrix(batch, "code")
            for p, part in enumerate(np.split(matrix(batch), parts, axis=1)):
                sums.add(code[:, p], part, p * entries)
        yield sums.batch()

    return run


def _list_length(state: DataFrame, listed: int) -> int:
    """The shortest list that suffices for COVERED of the rows, as far as the present one can tell."""
    counts = sorted(state.groupBy("needed").count().collect())
    total, so_far = sum(n for _, n in counts), 0
    for needed, n in counts:
        so_far += n
        if so_far >= COVERED * total:
            return max(1, min(needed, listed))
    return listed


def encode_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", carried: str = "label", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(key, carried, code, distance) of every usable vector, and the codebooks (part, entry, component).

    `code` has one index a part, `distance` is the squared distance to what the
    code stands for, `carried` a column to keep. The first entries are the parts
    of the vectors with the smallest keys (null keys last, equal ones ordered by
    their vectors). Vectors with a null or non-finite component are left out,
    and so are those whose length differs from that of the first entry. Repeated
    rows count each time; an empty table gives no rows.
    """
    vectors = table.where(is_finite_vector(vector)).select(
        F.col(key).alias("key"), F.col(carried).alias("carried"), integer_components(vector, scale).alias("vector"))
    first = vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(1).collect()
    size = len(first[0].vector) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    vectors = vectors.where((F.size("vector") == size) & (F.size("vector") > 0))
    start = [row.vector for row in vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()]
    if not start:
        return vectors.select("key", "carried", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("distance")), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.stack(np.split(np.array(start, np.int64), parts, axis=1))
    kind = {c: vectors.schema[c].dataType.simpleString() for c in ("key", "carried")}
    schema = f"key {kind['key']}, carried {kind['carried']}, vector array<int>, entries binary, lower binary, code array<int>, needed long, distance long"
    listed = had = min(FIRST_LISTED, len(start))
    state, moved = cut_lineage(vectors.mapInArrow(_round(codebooks, None, had, listed), schema)), None
    for done in range(1, rounds + 1):
        sums = state.select("vector", "code").mapInArrow(_add_up(codebooks), SUMS_SCHEMA)
        new = moved_entries(sums, codebooks.reshape(-1, codebooks.shape[2])).reshape(codebooks.shape)
        moved, codebooks = np.sqrt(((new - codebooks) ** 2).sum(2)), new
        if done > 1:
            listed = _list_length(state, had)
        state = cut_lineage(state.mapInArrow(_round(codebooks, moved, had, listed), schema))
        had = listed
    return state.select("key", "carried", "code", "distance"), codebooks


def encoded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    rows, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = rows.groupBy("carried").agg(F.sum("distance").alias("label_error")).withColumnRenamed("carried", "label")
    code = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    return rows.join(by_label, F.col("carried").eqNullSafe(F.col("label"))).select(
        F.col("key").alias("vec_id"), code.alias("code"), F.col("distance").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256"))
