"""Labelled rows for fitting a classifier, a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Labelled rows that a classifier is fitted on at most, chosen by a hash of their key.
TRAINING_ROWS = 20_000


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from fitting: one key in five, by its checksum. A null key counts as an empty one."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def training_keys(labels: DataFrame, label: str, key: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """(key, label) of at most `rows` labelled rows outside the held-out part.

    Rows without key or label are left out; of a key with several labels the
    largest counts.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(key))
    return usable.groupBy(key).agg(F.max(F.col(label)).cast("double").alias("label")).orderBy(F.xxhash64(key), key).limit(rows)


def one_row_per_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """`columns` of the least row of every key, in the order of keys, so that a repeated key cannot crowd out the others."""
    return rows.groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).orderBy(key).select("row.*")
