"""Integer vectors: what the vector operators share.

Components are scaled and rounded down to integers, so that distances, sums
and ties come out the same however rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components are held at this size, so that a squared distance over 64 of them fits a long.
LARGEST = 1 << 27
#: Below this size, products of integers in double precision are exact.
EXACT_IN_DOUBLE = 1 << 20


def is_finite_vector(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def integer_components(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component."""
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale)))
    return F.transform(vector, lambda x: whole(x).cast("int"))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A batch's vectors, one a row; all have the same length."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), -1)


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances from every row to every entry."""
    kind = np.float64 if max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0)) < EXACT_IN_DOUBLE else np.int64
    a, b = rows.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


class GroupSums:
    """Counts and componentwise sums of the vectors of each group, for one task."""

    def __init__(self, groups: int, size: int) -> None:
        self.totals = np.zeros((groups, size + 1), np.int64)

    def add(self, group: np.ndarray, rows: np.ndarray, first: int = 0) -> None:
        for position, values in enumerate((None, *rows.T)):
            found = np.bincount(group, values)
            self.totals[first:first + len(found), position] += found.astype(np.int64)

    def batch(self) -> pa.RecordBatch:
        group, position = np.nonzero(self.totals)
        return pa.RecordBatch.from_pydict({"group": group, "position": position, "total": self.totals[group, position]})


SUMS_SCHEMA = "group long, position long, total long"


def moved_entries(sums: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry replaced by floor(sum / count) of its group; one without vectors stays.

    What reaches the driver is as large as the entries.
    """
    totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for group, position, total in sums.groupBy("group", "position").agg(F.sum("total")).collect():
        totals[group, position] = total
    count = totals[:, :1]
    return np.where(count > 0, totals[:, 1:] // np.maximum(count, 1), entries)


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that tables of distances stay small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
