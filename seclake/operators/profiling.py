"""Profiles of dirty input: late rows, unreadable times, decision spellings,
numbers that fail to type, and the issue trend by day.

Each is a single aggregation over the current rows of each source with a
map-side partial aggregate, stacked across sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.functions.numbers import strict_number
from seclake.functions.paths import file_date
from seclake.functions.ratios import safe_ratio
from seclake.functions.sqltext import ident, present
from seclake.functions.timestamps import canonical_timestamp_sql
from seclake.functions.vocabulary import normalize_action
from seclake.operators.normalize import declared_field
from seclake.operators.quality import current_source_rows
from seclake.schemas import SOURCES
from seclake.sources.tables import LogTables


def late_rows(tables: LogTables) -> DataFrame:
    """Per source and file date: rows, dated rows, and rows dated before
    (late) or after (early) the date in their file's name.
    """
    parts = []
    for s in SOURCES:
        rows = current_source_rows(tables, s)
        day = F.expr(f"TRY_CAST(substring({canonical_timestamp_sql(present(ident('timestamp')))}, 1, 10) AS DATE)")
        fdate = file_date("object_key")
        parts.append(
            rows.select(F.lit(s.name).alias("source"), fdate.alias("file_date"), day.alias("_day"))
            .groupBy("source", "file_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("_day").alias("dated"),
                F.count_if(F.col("_day") < F.col("file_date").try_cast("date")).alias("late"),
                F.count_if(F.col("_day") > F.col("file_date").try_cast("date")).alias("early"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unparsed_timestamps(tables: LogTables) -> DataFrame:
    """Time texts the normaliser could not read, with rows and files holding them."""
    parts = []
    for s in SOURCES:
        rows = current_source_rows(tables, s)
        ts = present(ident("timestamp"))
        parts.append(
            rows.where(F.expr(f"{ts} IS NOT NULL AND {canonical_timestamp_sql(ts)} IS NULL"))
            .groupBy(F.lit(s.name).alias("source"), F.col("timestamp").alias("value"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("object_key").alias("files"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def action_vocabulary(tables: LogTables) -> DataFrame:
    """Each raw decision spelling per source, its unified form and its count.

    Null and empty text are one spelling, shown as null.
    """
    parts = []
    for s in SOURCES:
        rows = current_source_rows(tables, s)
        raw = declared_field(rows, s.decision_column)
        parts.append(
            rows.groupBy(F.lit(s.name).alias("source"), raw.alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("normalized", normalize_action("raw"))
            .select("source", "raw", "normalized", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def numeric_cast_failures(tables: LogTables) -> DataFrame:
    """Per source and numeric column: present values, and those (and how many
    distinct texts) that fail strict typing.

    The per-column texts are stacked first so one aggregation covers every
    column; distinct failed texts are counted on the failed subset only.
    """
    parts = []
    for s in SOURCES:
        rows = current_source_rows(tables, s)
        present = set(rows.columns)
        stacked = rows.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), declared_field(present, c).alias("text"),
                     F.lit(kind).alias("kind"))
            for c, kind in s.numeric.items()
        ])))
        failed = F.when(F.col("kind") == "int", strict_number("text", "int").isNull()) \
            .when(F.col("kind") == "bigint", strict_number("text", "bigint").isNull()) \
            .otherwise(strict_number("text", "double").isNull())
        flagged = stacked.where(F.col("text").isNotNull()).withColumn("_failed", failed)
        parts.append(
            flagged.groupBy(F.lit(s.name).alias("source"), "column_name").agg(
                F.count(F.lit(1)).alias("present"),
                F.count_if("_failed").alias("failed"),
                F.count_distinct(F.when(F.col("_failed"), F.col("text"))).alias("distinct_failed"),
            )
        )
    # Columns with no present value still get a row.
    all_columns = reduce(DataFrame.unionByName, [
        tables.object_events.sparkSession.createDataFrame(
            [(s.name, c) for c in s.numeric], "source string, column_name string"
        )
        for s in SOURCES
    ])
    counts = reduce(DataFrame.unionByName, parts)
    return all_columns.join(counts, ["source", "column_name"], "left").select(
        "source", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("present", "failed", "distinct_failed")],
    )


def issue_rate_by_day(manifest: DataFrame) -> DataFrame:
    """Per source and file date: files, rows, flagged rows, missing fields and
    the flagged share of rows.
    """
    agg = manifest.groupBy("source", file_date("object_key").alias("file_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("record_count").cast("bigint").alias("rows"),
        F.sum("flagged_rows").cast("bigint").alias("flagged"),
        F.sum("issues_count").cast("bigint").alias("issues"),
    )
    return agg.withColumn("flagged_share", safe_ratio(F.col("flagged"), F.col("rows")))
