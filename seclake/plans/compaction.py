"""Merge the many small files of the processed tables into few per day.

Ingest writes a data file or more for every log file, so that a re-upload can
replace its rows. Merging moves the rows of all files ingested since the last
merge to tables partitioned by day, where a data file holds many log files.
The lake's reads and views show the same rows before and after; a file that is
uploaded again hides its merged rows as soon as it is ingested.

Merged rows are written first, then the list of merged files, and the small files are
cleared last. A run that stops in between leaves every row visible once, as
files in the processed table take precedence. Merging and ingesting must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.functions.timestamps import log_day
from seclake.plans.ingest import open_lake, run_batch_ingest
from seclake.schemas import METADATA_FIELDS, SOURCE_NAMES, source_schema
from seclake.sources import lake as L
from seclake.sources.tables import load_tables

#: Rows that a merged data file holds about.
ROWS_PER_FILE = 4_000_000


def _overwrite_with_nothing(spark: SparkSession, table: str, partition: str) -> None:
    """Empty all partitions of `table` that match `partition` (its last column is left open), in one statement."""
    names = [part.split(" ")[0] for part in partition.split(", ")]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name not in names)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT {nothing}, CAST(NULL AS STRING) AS {names[-1]} WHERE false")
    finally:
        spark.conf.set(key, before)


def merge_source(spark: SparkSession, lake: L.Lake, source: str, merge: str, rows: DataFrame, rows_per_file: int) -> None:
    """Write `rows` (processed rows) to the source's merged table.

    A log file's rows of one day always go to one data file, so a day never has more data files than log files.
    """
    dated = rows.withColumn("day", log_day("timestamp"))
    # One row a day.
    days = dated.groupBy("day").agg(F.least(F.ceil(F.count(F.lit(1)) / rows_per_file), F.count_distinct("object_key")).alias("files"))
    dealt = dated.join(F.broadcast(days.withColumnRenamed("day", "_day")), F.col("day").eqNullSafe(F.col("_day")))
    dealt = dealt.repartition("day", F.pmod(F.xxhash64("object_key"), F.col("files"))).sortWithinPartitions("day", "object_key", "line_no")
    fields = source_schema(source).fields
    dealt.select("object_key", "line_no", *fields, *METADATA_FIELDS, F.lit(merge).alias("merge"), "day").write.insertInto(lake.merged_table(source))


def merge_files(spark: SparkSession, lake: L.Lake, everything: bool = False, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the files that were ingested since the last merge; with `everything`, those merged before as well.

    Merges of which no row is visible any more are emptied.
    """
    L.register_merged(spark, lake)
    merge = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    moved = []
    for source in SOURCE_NAMES:
        rows = L.read_processed(spark, lake, source) if everything else spark.table(lake.processed_table(source))
        moved.append(rows.select("object_key").distinct())
        merge_source(spark, lake, source, merge, rows, rows_per_file)
    held = L.read_manifest(spark, lake).select("object_key", "version_id")
    L.append_log(held.join(reduce(DataFrame.union, moved), "object_key", "left_semi").withColumn("merge", F.lit(merge)), lake, "merges")
    L.register_merged(spark, lake)
    for source in SOURCE_NAMES:
        _overwrite_with_nothing(spark, lake.processed_table(source), "object_key")
    visible = {r.merge for r in spark.sql(L.visible_merges_sql(lake)).select("merge").distinct().collect()}
    for source in SOURCE_NAMES:
        stored = {r.merge for r in spark.table(lake.merged_table(source)).select("merge").distinct().collect()}
        for old in sorted(stored - visible):
            _overwrite_with_nothing(spark, lake.merged_table(source), f"merge = '{old}', day")


def stored_days(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """Per source and day of the merged tables: rows, log files, flagged rows and data files."""
    visible = spark.sql(L.visible_merges_sql(lake))
    parts = [
        spark.table(lake.merged_table(source)).select("object_key", "merge", "day", "_has_issues", F.col("_metadata.file_path").alias("file"))
        .join(visible, ["object_key", "merge"], "left_semi").withColumn("source", F.lit(source))
        for source in SOURCE_NAMES
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("object_key").alias("source_files"),
        F.count_if("_has_issues").alias("flagged_rows"), F.count_distinct("file").alias("data_files"))


def compact_tables(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest all log files, merge their data files and report what each day is stored in."""
    lake = open_lake(spark, data_dir, "compact_tables")
    run_batch_ingest(spark, load_tables(spark, data_dir), lake, run_time)
    merge_files(spark, lake)
    return stored_days(spark, lake)
