"""Clusters and codes of vectors against plain loops over everything."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from seclake.llm import vector_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector int, cluster int"


def _rows(n: int = 900, size: int = 64) -> list[tuple]:
    """Made-up vectors: a few centres, many copies of one vector, unusable and huge ones. Columns clash with names used inside."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, .12, (12, size))
    rows = [(i * 3, (centres[i % 12] + rng.normal(0, .05, size)).astype("float32").tolist(), i % 5 or None, "k", 1, 2) for i in range(n)]
    same = rows[1][1]
    rows += [(10_000 + i, same, 2, None, None, None) for i in range(300)] + [(i, same, 9, "k", 1, 2) for i in (1, 2, 4, 5)]
    rows += [(20_000, None, 1, "k", 1, 2), (20_001, [None] * size, 1, "k", 1, 2), (20_002, [math.nan] * size, 1, "k", 1, 2), (20_003, [math.inf] * size, 1, "k", 1, 2),
             (20_004, [1.0], 1, "k", 1, 2), (20_005, [], 1, "k", 1, 2), (20_006, [3000.0] * size, 1, "k", 1, 2), (None, rows[7][1], None, "k", 1, 2), rows[5]]
    return rows


def _usable(rows, scale):
    return [(r[0], [math.floor(x * scale) for x in r[1]], r[2]) for r in rows
            if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]


def _distances(rows, entries):
    return np.stack([((rows - entry) ** 2).sum(1) for entry in entries], 1)


def _moved(rows, entries, nearest):
    return np.array([rows[nearest == i].sum(0) // (nearest == i).sum() if (nearest == i).any() else entry for i, entry in enumerate(entries)])


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters_equal_those_of_comparing_everything(table, bits, monkeypatch):
    monkeypatch.setattr(vector_clusters.fit_cells, "__defaults__", (bits,))
    usable = _usable(_rows(), 256)
    x = np.array([v for _, v, _ in usable])
    first = sorted(usable, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = np.array([v for _, v, _ in first[:40]])
    for _ in range(5):
        centroids = _moved(x, centroids, _distances(x, centroids).argmin(1))
    distances = _distances(x, centroids)
    found, final = vector_clusters.cluster_vectors(table)
    assert (final == centroids).all()
    expected = sorted((str(k), int(c), int(d)) for (k, _, _), c, d in zip(usable, distances.argmin(1), distances.min(1)))
    assert sorted((str(r.key), r.cluster, r.distance) for r in found.collect()) == expected


def test_codes_equal_those_of_comparing_everything(table):
    usable = sorted(_usable(_rows(), 1024), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = np.split(np.array([v for _, v, _ in usable]), 4, axis=1)
    books, codes, error = [], [], 0
    for part in parts:
        entries = part[:256]
        for _ in range(4):
            entries = _moved(part, entries, _distances(part, entries).argmin(1))
        distances = _distances(part, entries)
        books.append(entries)
        codes.append(distances.argmin(1).tolist())
        error = error + distances.min(1)
    found, codebooks = vector_codes.encode_vectors(table)
    assert (codebooks == np.array(books)).all()
    expected = sorted((str(k), str(label), list(code), int(e)) for (k, _, label), code, e in zip(usable, zip(*codes), error))
    assert sorted((str(r.key), str(r.carried), r.code, r.distance) for r in found.collect()) == expected


@pytest.mark.parametrize("rows", [0, 3])
def test_few_or_no_vectors(spark, rows):
    few = spark.createDataFrame(_rows()[:rows], SCHEMA)
    clustered, centroids = vector_clusters.cluster_vectors(few)
    coded, _ = vector_codes.encode_vectors(few)
    assert clustered.count() == coded.count() == len(centroids) == rows
    assert not rows or {r.distance for r in clustered.collect()} == {r.distance for r in coded.collect()} == {0}
