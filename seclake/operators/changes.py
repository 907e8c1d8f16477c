"""What an uploaded log file changes against the version that it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.operators.normalize import conform
from seclake.schemas import SourceSchema


def row_changes(files: DataFrame, old: DataFrame, new: DataFrame, schema: SourceSchema) -> DataFrame:
    """Per file of `files` (object_key): its rows in `old` and `new`, and how many were kept, removed and added.

    Rows are compared on all declared fields, missing ones being equal, and
    counted as often as they occur; their order does not matter. Files without
    rows are listed too.
    """
    side = lambda rows, n: conform(rows, schema, keep=("object_key",)).withColumns({"old": F.lit(1 - n), "new": F.lit(n)})
    rows = side(old, 0).unionByName(side(new, 1)).groupBy("object_key", *schema.fields).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    sums = rows.groupBy("object_key").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.sum(F.least("old", "new")).alias("kept"))
    count = lambda c: F.coalesce(c, F.lit(0))
    return files.select("object_key").join(sums, "object_key", "left").select(
        F.lit(schema.name).alias("source"), "object_key", count("old_rows").alias("old_rows"), count("new_rows").alias("new_rows"), count("kept").alias("kept"),
        count(F.col("old_rows") - F.col("kept")).alias("removed"), count(F.col("new_rows") - F.col("kept")).alias("added"))
