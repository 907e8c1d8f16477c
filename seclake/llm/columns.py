"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.session import checkpoint_root

#: ASCII white space; everything else belongs to a word.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def text_name(key: str, text: str) -> Column:
    """A 64-bit name for a row from its key and text, never null.

    Rows get the same name only if both are equal, so repeated keys and null
    keys do not mix the texts of different rows.
    """
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")), F.col(text).isNull())


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` saved in the shared checkpoint folder, so that lost executors cost
    no recomputation and later jobs read it instead of its inputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
