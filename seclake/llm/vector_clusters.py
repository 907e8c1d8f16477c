"""Clusters vectors around centroids, looking at few of them in full.

Every dimension is cut into a few cells, and a vector is approximated by the
cells that its components fall in. For each centroid, tables give the least and
greatest share of the distance that a component in a cell can have; looked up
and added, they give an interval for the distance to each centroid. Only where
the intervals of several centroids overlap is the full vector compared, and
only with those. Results are those of comparing everything, to the last digit.

The saved cells are reused by every round. A round also adds up the vectors of
each cluster, for which it reads all of them once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table
from seclake.llm.vectors import SUMS_SCHEMA, GroupSums, in_blocks, integer_components, is_finite_vector, matrix, moved_entries

CENTROIDS = 40
ROUNDS = 5
SCALE = 256
DIMENSIONS = 64
#: 2 ** CELL_BITS cells a dimension; of 40 centroids, 6 bits leave about 2 to compare, 4 bits 20.
CELL_BITS = 6


class Cells:
    """The cells of every dimension: cell i holds the integers from low[i] to high[i]."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, least: np.ndarray, greatest: np.ndarray, bits: int = CELL_BITS) -> None:
        steps = np.array([NormalDist().inv_cdf(i / 2**bits) for i in range(1, 2**bits)])
        self.cuts = np.clip(np.ceil(mean + deviation * steps[:, None]), least, greatest).astype(np.int64)
        self.low = np.vstack([least, self.cuts])
        self.high = np.vstack([self.cuts - 1, greatest])

    def approximate(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, x, side="right") for cuts, x in zip(self.cuts.T, rows.T)], 1).astype(np.uint8)


class Assigner:
    """Finds the nearest centroid through the cells."""

    def __init__(self, cells: Cells, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # (x - c)^2 = x^2 + c^2 - 2xc: all centroids share x^2, so the rest decides.
        ends = [centroids.T[:, None] * (centroids.T[:, None] - 2 * end.T[:, :, None]) for end in (cells.low, cells.high)]
        self.least, self.most = np.minimum(*ends), np.maximum(*ends)

    def nearest(self, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row, the smaller number among equals."""
        least, most = (sum(table[cells[:, d]] for d, table in enumerate(tables)) for tables in (self.least, self.most))
        possible = least <= most.min(1, keepdims=True)
        found = possible.argmax(1)
        unsure = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        distance = ((rows[unsure[row]] - self.centroids[centroid]) ** 2).sum(1)
        order = np.lexsort((centroid, distance, row))
        found[unsure] = centroid[order][np.searchsorted(row, np.arange(len(unsure)))]
        return found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        x = matrix(batch).astype(float)
        yield pa.RecordBatch.from_pydict({
            "d": np.arange(x.shape[1]), "n": np.full(x.shape[1], float(len(x))), "s": x.sum(0), "q": (x * x).sum(0), "least": x.min(0), "greatest": x.max(0)})


def fit_cells(vectors: DataFrame, bits: int = CELL_BITS) -> Cells | None:
    """Cells about equally full, from the mean and spread of each dimension over all `vectors`; None if there are none.

    How full they are affects speed only.
    """
    sums = vectors.select("vector").mapInArrow(_profile, "d long, n double, s double, q double, least double, greatest double")
    rows = sorted(sums.groupBy("d").agg(F.sum("n"), F.sum("s"), F.sum("q"), F.min("least"), F.max("greatest")).collect())
    if not rows:
        return None
    _, n, total, squares, least, greatest = np.array(rows).T
    mean = total / n
    return Cells(mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), least.astype(np.int64), greatest.astype(np.int64), bits)


def _approximate(cells: Cells):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            yield batch.append_column("cells", pa.array([row.tobytes() for row in cells.approximate(matrix(batch))], pa.binary()))

    return run


def _cells_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(batch), -1)


def _add_up(assigner: Assigner):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = GroupSums(*assigner.centroids.shape)
        for batch in in_blocks(batches):
            rows = matrix(batch)
            sums.add(assigner.nearest(_cells_of(batch), rows), rows)
        yield sums.batch()

    return run


def _assign(assigner: Assigner):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            rows = matrix(batch)
            cluster = assigner.nearest(_cells_of(batch), rows)
            distance = ((rows - assigner.centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    return run


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    scale: int = SCALE, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) of every usable vector, and the final centroids.

    Vectors with another number of dimensions, or with a null or non-finite
    component, are left out; repeated rows count each time. The first centroids
    are the vectors whose keys come first by a hash (a null key hashes as an
    empty one; equal keys are ordered by their vectors). Fewer vectors than
    `centroids` give fewer centroids, an empty table no rows.
    """
    usable = table.where((F.size(vector) == dimensions) & is_finite_vector(vector))
    vectors = usable.select(F.col(key).alias("key"), integer_components(vector, scale).alias("vector"))
    place = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    found = np.array([row.vector for row in vectors.orderBy(place, "vector").limit(centroids).collect()], np.int64).reshape(-1, dimensions)
    cells = fit_cells(vectors)
    if cells is None:
        return vectors.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), found
    key_type = vectors.schema["key"].dataType.simpleString()
    coded = cut_lineage(vectors.mapInArrow(_approximate(cells), f"key {key_type}, vector array<int>, cells binary"))
    for _ in range(rounds):
        found = moved_entries(coded.select("vector", "cells").mapInArrow(_add_up(Assigner(cells, found)), SUMS_SCHEMA), found)
    return coded.mapInArrow(_assign(Assigner(cells, found)), f"key {key_type}, cluster int, distance long"), found


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with what its cluster and all clusters add up to."""
    rows, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    rows = cut_lineage(rows)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a centroid.
    clusters = (spark.createDataFrame(names, "cluster int, centroid_sha256 string").join(sums, "cluster")
                .crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))))
    return rows.join(F.broadcast(clusters), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
