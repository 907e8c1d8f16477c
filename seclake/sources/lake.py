"""The processed lake: registered tables, per-file partition replacement and
the append-only logs (manifest, skipped objects, ingest state).

Layout under one root folder:

* `processed/<source>_logs/object_key=<key>/` - processed rows, text columns
  as logged, one partition per source file (Parquet by default, CSV on
  request);
* `merged/<source>_logs/merge=<time>/day=<day>/` - rows of many files together,
  moved there by compaction; `merges/` lists which version of each file;
* `issues/object_key=<key>/` - the issue log of each file;
* `manifest/`, `skipped/`, `state/` - append-only logs; readers keep the
  latest row per key, so replays and retries never double anything.

A re-uploaded file replaces its partition: dynamic partition overwrite
replaces every partition the new rows touch, and a file whose new version
has no rows at all has its partition cleared by a static
`INSERT OVERWRITE ... PARTITION` with no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.functions.numbers import strict_number_sql
from seclake.functions.sqltext import ident
from seclake.schemas import METADATA_FIELDS, SOURCES, SourceSchema, source_schema

MANIFEST_COLUMNS = (
    "object_key", "version_id", "source", "record_count", "issues_count",
    "flagged_rows", "size_bytes", "event_time",
)
ISSUE_COLUMNS = ("source", "row_num", "field", "seq", "message")


@dataclass(frozen=True)
class Lake:
    """A processed lake: its root folder, catalog database and file format."""

    root: str
    database: str
    fmt: str = "parquet"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def processed_table(self, source: str) -> str:
        return self.table(source_schema(source).processed_table)

    def typed_view(self, source: str) -> str:
        return self.table(source_schema(source).processed_table + "_typed")

    def merged_table(self, source: str) -> str:
        return self.table(source_schema(source).processed_table + "_merged")

    def all_rows_view(self, source: str) -> str:
        return self.table(source_schema(source).processed_table + "_all")

    def location(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def _options(fmt: str) -> str:
    if fmt == "csv":
        # Quoted values keep commas, quotes and line breaks; nothing is trimmed.
        return (
            "OPTIONS (header 'true', escape '\"', multiLine 'true', "
            "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
        )
    return ""


def processed_ddl(lake: Lake, schema: SourceSchema) -> str:
    """CREATE TABLE for one source's processed rows, partitioned per file.

    Declared fields are stored as logged text; `_has_issues` is BOOLEAN.
    """
    cols = ", ".join(
        ["`line_no` BIGINT"]
        + [f"`{f}` STRING" for f in schema.fields]
        + ["`_source` STRING", "`_processed_at` STRING", "`_has_issues` BOOLEAN", "`object_key` STRING"]
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {lake.processed_table(schema.name)} ({cols}) "
        f"USING {lake.fmt} {_options(lake.fmt)} PARTITIONED BY (object_key) "
        f"LOCATION '{lake.location('processed', schema.processed_table)}'"
    )


def merged_ddl(lake: Lake, schema: SourceSchema) -> str:
    """CREATE TABLE for one source's merged rows: many source files a data file, partitioned by merge and day."""
    cols = ", ".join(f"`{c}` {t}" for c, t in [("object_key", "STRING"), *processed_column_types(schema)])
    return (
        f"CREATE TABLE IF NOT EXISTS {lake.merged_table(schema.name)} ({cols}, `merge` STRING, `day` STRING) USING parquet "
        f"PARTITIONED BY (merge, day) LOCATION '{lake.location('merged', schema.processed_table)}'"
    )


def all_rows_ddl(lake: Lake, schema: SourceSchema) -> str:
    """A view of one source's rows wherever they are stored.

    Rows of a file in the processed table count first: it was ingested after the
    last merge. A file's merged rows count if they are of its last merge and
    of the version that the manifest names; so a re-uploaded file replaces its merged rows, also with none.
    """
    cols = ", ".join(ident(c) for c in ["object_key", *[c for c, _ in processed_column_types(schema)]])
    return f"""CREATE OR REPLACE VIEW {lake.all_rows_view(schema.name)} AS
        SELECT {cols} FROM {lake.processed_table(schema.name)}
        UNION ALL
        SELECT {cols} FROM {lake.merged_table(schema.name)} m
        LEFT SEMI JOIN ({visible_merges_sql(lake)}) v ON m.object_key = v.object_key AND m.merge = v.merge
        LEFT ANTI JOIN {lake.processed_table(schema.name)} p ON m.object_key = p.object_key"""


def visible_merges_sql(lake: Lake) -> str:
    """(object_key, merge) of the files whose current version was merged."""
    return f"""SELECT placed.object_key, placed.last.merge FROM
        (SELECT object_key, max(struct(merge, version_id)) AS last FROM parquet.`{lake.location('merges')}` GROUP BY object_key) placed
        JOIN (SELECT object_key, max_by(version_id, _latest) AS version_id FROM parquet.`{lake.location('manifest')}` GROUP BY object_key) held
        ON placed.object_key = held.object_key AND placed.last.version_id = held.version_id"""


def typed_view_ddl(lake: Lake, schema: SourceSchema, merged: bool = False) -> str:
    """A view of one source's processed rows with the table's column types applied
    (bad numbers read as null), for SQL over the lake."""
    cols = ", ".join(
        ["object_key", "line_no"]
        + [
            f"{strict_number_sql(ident(f), schema.numeric[f])} AS {ident(f)}" if f in schema.numeric else ident(f)
            for f in schema.fields
        ]
        + list(METADATA_FIELDS)
    )
    return f"CREATE OR REPLACE VIEW {lake.typed_view(schema.name)} AS SELECT {cols} FROM {lake.all_rows_view(schema.name) if merged else lake.processed_table(schema.name)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _recover_partitions(spark: SparkSession, table: str, location: str) -> None:
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def register_lake(spark: SparkSession, lake: Lake) -> None:
    """Create the database and tables if absent and pick up existing files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}` LOCATION '{lake.location('catalog')}'")
    for s in SOURCES:
        spark.sql(processed_ddl(lake, s))
        _recover_partitions(spark, lake.processed_table(s.name), lake.location("processed", s.processed_table))
        spark.sql(typed_view_ddl(lake, s))
    if has_merges(spark, lake):
        register_merged(spark, lake)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {lake.table('issues')} "
        "(`source` STRING, `row_num` BIGINT, `field` STRING, `seq` BIGINT, `message` STRING, `object_key` STRING) "
        f"USING parquet PARTITIONED BY (object_key) LOCATION '{lake.location('issues')}'"
    )
    _recover_partitions(spark, lake.table("issues"), lake.location("issues"))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {lake.table('issue_sample')} AS "
        f"SELECT source, object_key, row_num, field, seq, message FROM {lake.table('issues')} WHERE seq <= 10"
    )


def has_merges(spark: SparkSession, lake: Lake) -> bool:
    return path_exists(spark, lake.location("merges"))


def register_merged(spark: SparkSession, lake: Lake) -> None:
    """Create the merged tables if absent; once files were merged, let the views show their rows."""
    for s in SOURCES:
        spark.sql(merged_ddl(lake, s))
        _recover_partitions(spark, lake.merged_table(s.name), lake.location("merged", s.processed_table))
        if has_merges(spark, lake):
            spark.sql(all_rows_ddl(lake, s))
            spark.sql(typed_view_ddl(lake, s, merged=True))


def refresh_lake(spark: SparkSession, lake: Lake) -> None:
    """Make registered tables see files written since they were listed."""
    for s in SOURCES:
        spark.catalog.refreshTable(lake.processed_table(s.name))
    spark.catalog.refreshTable(lake.table("issues"))


def _insert_overwrite(df: DataFrame, table: str) -> None:
    """Dynamic partition overwrite of `table` with `df`.

    Rows are first rebalanced by file: each output partition gets few, large
    files, and AQE splits a file that holds a large share of the rows over
    several tasks instead of one.
    """
    spark = df.sparkSession
    df = df.hint("rebalance", "object_key")
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def held_files(table: DataFrame, keys: DataFrame) -> list[str]:
    """Those of `keys` (object_key) that have rows in `table`."""
    if keys.isEmpty():
        return []
    return [r.object_key for r in keys.join(table.select("object_key"), "object_key", "left_semi").distinct().collect()]


def clear_file_partitions(spark: SparkSession, table: str, columns: list[str], keys: list[str]) -> None:
    """Empty the `object_key` partitions of `keys` (files whose new version
    has no rows). One metadata statement per file; only re-uploaded files
    that became empty ever reach here.
    """
    select = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in columns)
    for k in keys:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (object_key = :k) SELECT {select} WHERE false",
            args={"k": k},
        )


def replace_file_rows(
    df: DataFrame, table: str, columns: list[tuple[str, str]], emptied_keys: list[str]
) -> None:
    """Replace the rows of every file in `df` (partitioned by object_key) and
    clear the partitions of `emptied_keys`."""
    _insert_overwrite(df, table)
    clear_file_partitions(df.sparkSession, table, columns, emptied_keys)


def processed_column_types(schema: SourceSchema) -> list[tuple[str, str]]:
    return (
        [("line_no", "BIGINT")]
        + [(f, "STRING") for f in schema.fields]
        + [("_source", "STRING"), ("_processed_at", "STRING"), ("_has_issues", "BOOLEAN")]
    )


ISSUE_COLUMN_TYPES = [("source", "STRING"), ("row_num", "BIGINT"), ("field", "STRING"),
                      ("seq", "BIGINT"), ("message", "STRING")]


def write_processed(lake: Lake, schema: SourceSchema, rows: DataFrame, emptied_keys: list[str]) -> None:
    """Write processed rows (object_key, line_no, fields, metadata) per file."""
    ordered = rows.select("line_no", *schema.fields, *METADATA_FIELDS, "object_key")
    replace_file_rows(ordered, lake.processed_table(schema.name), processed_column_types(schema), emptied_keys)


def write_issues(lake: Lake, issues: DataFrame, emptied_keys: list[str]) -> None:
    """Write the issue log per file; files now without issues are cleared."""
    ordered = issues.select(*ISSUE_COLUMNS, "object_key")
    replace_file_rows(ordered, lake.table("issues"), ISSUE_COLUMN_TYPES, emptied_keys)


def read_processed(spark: SparkSession, lake: Lake, source: str) -> DataFrame:
    """Processed rows of one source, declared fields first, as written."""
    schema = source_schema(source)
    # Another session, such as a stream's, may have replaced files since this one listed them.
    spark.catalog.refreshTable(lake.processed_table(source))
    merged = spark.catalog.tableExists(lake.all_rows_view(source))
    return spark.table(lake.all_rows_view(source) if merged else lake.processed_table(source)).select(
        "object_key", "line_no", *schema.fields, *METADATA_FIELDS
    )


# ------------------------------------------------------------ append-only logs


def append_log(df: DataFrame, lake: Lake, name: str) -> None:
    df.write.mode("append").parquet(lake.location(name))


def _read_log(spark: SparkSession, lake: Lake, name: str, schema: str) -> DataFrame:
    path = lake.location(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


MANIFEST_LOG_SCHEMA = (
    "object_key STRING, version_id STRING, source STRING, record_count BIGINT, issues_count BIGINT, "
    "flagged_rows BIGINT, size_bytes BIGINT, event_time TIMESTAMP, "
    "_latest STRUCT<event_time: TIMESTAMP, sequencer: STRING>"
)


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current manifest: per key, the row of its latest ingested version."""
    log = _read_log(spark, lake, "manifest", MANIFEST_LOG_SCHEMA)
    others = [c for c in MANIFEST_COLUMNS if c not in ("object_key", "version_id", "event_time")]
    # A version that is delivered again keeps the time of its first delivery,
    # also if it was not ingested then; such deliveries are logged without `_latest`.
    versions = log.groupBy("object_key", "version_id").agg(
        F.min("event_time").alias("event_time"), F.max_by(F.struct(*others, "_latest"), "_latest").alias("v")
    ).select("object_key", "version_id", "event_time", "v.*").where("_latest IS NOT NULL")
    latest = versions.groupBy("object_key").agg(
        F.max_by(F.struct(*[c for c in MANIFEST_COLUMNS if c != "object_key"], "_latest"), "_latest").alias("m")
    )
    return latest.select("object_key", *[F.col(f"m.{c}").alias(c) for c in MANIFEST_COLUMNS if c != "object_key"],
                         F.col("m._latest").alias("_latest"))


DAMAGED_LOG_SCHEMA = (
    "source STRING, object_key STRING, version_id STRING, row_num BIGINT, header_fields INT, row_fields INT, bad_utf8 BOOLEAN"
)


def read_damaged(spark: SparkSession, lake: Lake) -> DataFrame:
    """Damaged rows of the versions that the lake holds."""
    log = _read_log(spark, lake, "damaged", DAMAGED_LOG_SCHEMA).dropDuplicates(["object_key", "version_id", "row_num"])
    held = read_manifest(spark, lake).select("object_key", "version_id")
    return log.join(held, ["object_key", "version_id"], "left_semi").drop("version_id")


SKIPPED_LOG_SCHEMA = "object_key STRING, version_id STRING, first_seen TIMESTAMP, _latest STRUCT<event_time: TIMESTAMP, sequencer: STRING>"


def read_skipped(spark: SparkSession, lake: Lake) -> DataFrame:
    """Skipped objects: the latest seen version of each unroutable key."""
    log = _read_log(spark, lake, "skipped", SKIPPED_LOG_SCHEMA)
    latest = log.groupBy("object_key").agg(F.max_by(F.struct("version_id", "first_seen"), "_latest").alias("m"))
    return latest.select("object_key", "m.version_id", "m.first_seen")


STATE_LOG_SCHEMA = "object_key STRING, version_id STRING, ingested_at TIMESTAMP"


def read_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """Versions this lake has finished ingesting (data, issues and manifest)."""
    log = _read_log(spark, lake, "state", STATE_LOG_SCHEMA)
    return log.groupBy("object_key", "version_id").agg(F.min("ingested_at").alias("ingested_at"))
