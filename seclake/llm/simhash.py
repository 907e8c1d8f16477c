"""Near-duplicate documents by SimHash, linked within a Hamming distance.

Finding all pairs of fingerprints within d bits takes three steps:

* Fingerprints are cut into d + 2 blocks of bits. Two that differ in at most
  d bits agree in at least two whole blocks, so they meet in one of the shards
  that the pairs of blocks define.
* A shard too large for one task is split at a vantage point, a fingerprint
  from which the distance to all others is taken: those within the median
  distance plus d go to one child, those beyond the median to the other. By
  the triangle inequality a close pair always shares a child.
* Inside a task, large shards are split the same way, and the leaves are
  searched exactly.

Links only have to connect: a leaf gives each fingerprint one link to the
smallest of its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table, text_name
from seclake.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that one task takes of a shard (8 bytes each) before it is split.
SHARD_ROWS = 500_000
LEAF_ROWS = 512
MAX_SPLITS = 12


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    first = min(shingle_words, len(words)) - 1
    names = [xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip([0, *ends], ends[first:])]
    bits = np.unpackbits(np.array(names, ">u8").view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(names)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of the max_bits + 2 blocks."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _split_large(shards: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """Shards of more than `shard_rows` split at vantage points, level by level.

    A shard that its vantage point cannot make smaller stays whole.
    """
    for _ in range(MAX_SPLITS):
        large = shards.groupBy("shard").agg(F.count("*").alias("n"), F.min("fp").alias("vantage")).where(F.col("n") > shard_rows)
        far = F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage")))
        cuts = cut_lineage(shards.join(large, "shard").groupBy("shard", "vantage").agg(
            F.percentile_approx(far, 0.5).alias("median"), F.max(far).alias("most")).where(F.col("most") > F.col("median") + max_bits))
        if cuts.isEmpty():
            break
        sides = F.filter(F.array(F.when(far <= F.col("median") + max_bits, 0), F.when(far > F.col("median"), 1)), F.isnotnull)
        shards = cut_lineage(shards.join(cuts, "shard", "left").select(
            "fp", "shard", F.explode(F.when(F.col("vantage").isNull(), F.array(F.lit(None).cast("int"))).otherwise(sides)).alias("side"))
            .select(F.when(F.col("side").isNull(), F.col("shard")).otherwise(F.xxhash64("shard", "side")).alias("shard"), "fp"))
    return shards


def _leaves(fps: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Overlapping parts of `fps`, split at vantage points; close pairs share one."""
    if len(fps) > LEAF_ROWS:
        far = np.bitwise_count(fps ^ fps[0])
        median = np.median(far)
        inner, outer = fps[far <= median + max_bits], fps[far > median]
        if len(inner) < len(fps):
            yield from _leaves(inner, max_bits)
            yield from _leaves(outer, max_bits)
            return
    yield fps


def _stars(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of each fingerprint to the first of its group within one leaf."""
    left = fps
    while len(left) > 1:
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = (np.bitwise_count(reached[:256, None] ^ left[None, :]) <= max_bits).any(0)
            reached = np.concatenate([reached[256:], left[near]])
            if near.any():
                yield left[near], np.full(near.sum(), root)
            left = left[~near]


def _links(max_bits: int):
    """Mapper from (shard, fp) rows sorted by shard to (a, b) links."""
    def search(shard: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        sizes = np.diff(np.r_[starts, len(shard)])
        a, b = [], []
        small = np.repeat(sizes <= 16, sizes)
        for step in range(1, min(16, int(sizes.max(initial=0)))):
            near = small[step:] & (shard[step:] == shard[:-step]) & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= max_bits)
            a.append(fps[step:][near])
            b.append(fps[:-step][near])
        for i in np.flatnonzero(sizes > 16):
            for leaf in _leaves(np.unique(fps[starts[i]:starts[i] + sizes[i]]), max_bits):
                for x, y in _stars(leaf, max_bits):
                    a.append(x)
                    b.append(y)
        join = lambda parts: pa.array(np.concatenate([np.empty(0, "u8"), *parts]).view("i8"))
        return pa.RecordBatch.from_arrays([join(a), join(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, fps = np.empty(0, "i8"), np.empty(0, "u8")
        for batch in batches:
            shard = np.concatenate([shard, batch.column("shard").to_numpy()])
            fps = np.concatenate([fps, batch.column("fp").to_numpy().view("u8")])
            if len(shard) and shard[0] != shard[-1]:  # the last shard may go on in the next batch
                cut = np.searchsorted(shard, shard[-1])
                yield search(shard[:cut], fps[:cut])
                shard, fps = shard[cut:], fps[cut:]
        yield search(shard, fps)

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints `fp` which
    chains of steps of at most `max_bits` bits connect."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(_block_masks(max_bits))])
    shards = _split_large(prints.select("fp", F.explode(keys).alias("shard")).select("shard", "fp"), max_bits, shard_rows)
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(max_bits), "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `docs`: key, name (of the row, see `text_name`),
    fingerprint, component_id (the smallest key that chains of near duplicates
    reach), root (a fingerprint that names the component).

    Components without keys, or with rows under the same key, can share their
    component_id, but never their root.

    Texts without words, null ones included, share the fingerprint 0 and are
    near duplicates of each other. A null key never names a component unless
    the component has no other.
    """
    rows = cut_lineage(docs.select(F.col(key), text_name(key, text).alias("name"), fingerprint_column(F.col(text), shingle_words).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min(key).alias("least"))
    groups = connected_components(near_links(prints, max_bits))
    rooted = prints.join(groups, prints.fp == groups.node, "left").select("fp", "least", F.coalesce("component", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(ids, "root").select("fp", "component_id", "root"), "fp").select(
        key, "name", F.col("fp").alias("fingerprint"), "component_id", "root")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of every group of near duplicates, unchanged.

    Of rows equal in key and text one stays.
    """
    grouped = group_near_duplicates(docs, key, text)
    kept = grouped.groupBy("root").agg(F.min_by("name", F.struct(F.col(key).isNull(), F.col(key), F.col("name"))).alias("name"))
    named = docs.select(text_name(key, text).alias("name"), F.struct("*").alias("row"))
    return named.join(kept.select("name"), "name").dropDuplicates(["name"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
