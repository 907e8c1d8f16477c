"""Ingest log files as their notifications arrive.

The bucket's object-created notifications land as files in a folder; a
Structured Streaming file source reads them and `foreachBatch` ingests each
micro-batch's files with the same per-file replacement as batch ingest:

* only selected keys (`raw/...csv`) are considered; unroutable ones go to
  the skipped log;
* per key, the batch's latest version is ingested only if it is newer
  (event_time, then sequencer) than the version the lake already holds, so
  a repeated or out-of-date delivery changes nothing;
* the landed tables are opened anew for every micro-batch, so rows that land
  while the stream runs are read;
* data and issues are written before the manifest row that describes them.

Progress lives in the stream checkpoint; a micro-batch replayed after a
crash rewrites the same partitions and appends log rows that collapse on
read, so stops and restarts never lose or double a file. There is no
watermark: a late row is kept in its own day whenever it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.functions.paths import is_log_object, route_source
from seclake.operators.normalize import apply_types, normalize_table
from seclake.operators.quality import manifest_of_rows, marked_rows
from seclake.operators.reports import daily_summary_unsorted
from seclake.plans.ingest import ingest_versions
from seclake.schemas import source_schema
from seclake.sources import lake as L
from seclake.sources.objects import listed_rows, newer_than_held, settled
from seclake.sources.tables import LANDED_SCHEMAS, LogTables


def notification_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of the notifications landing under `folder`."""
    return (
        spark.readStream.schema(LANDED_SCHEMAS["object_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def delivered_versions(batch: DataFrame) -> DataFrame:
    """Every selected version that a micro-batch delivers, with its first
    delivery there (event_time), size and last delivery (`_latest`)."""
    return (
        batch.where(is_log_object("object_key"))
        .groupBy("object_key", "version_id")
        .agg(
            F.min("event_time").alias("event_time"),
            F.max("size_bytes").alias("size_bytes"),
            F.max(F.struct("event_time", "sequencer")).alias("_latest"),
        )
    )


def batch_versions(batch: DataFrame) -> DataFrame:
    """Per selected key of a micro-batch: its latest version there, routed."""
    return (
        delivered_versions(batch).groupBy("object_key")
        .agg(F.max_by(F.struct("version_id", "event_time", "size_bytes", "_latest"), "_latest").alias("v"))
        .select("object_key", "v.*")
        .withColumn("source", route_source("object_key"))
    )


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Manifest log rows that only record when versions were first delivered, whether or not they are ingested now."""
    return delivered_versions(batch).where(route_source().isNotNull()).select("object_key", "version_id", "event_time")


class IngestBatches:
    """The `foreachBatch` function of the ingest stream."""

    def __init__(self, tables: LogTables, lake: L.Lake, run_time=None):
        self.tables = tables
        self.lake = lake
        self.run_time = run_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read for the skipped list and for the ingest; keep it.
        batch = batch.persist()
        try:
            versions = batch_versions(batch)
            skipped = versions.where(F.col("source").isNull())
            L.append_log(
                skipped.select("object_key", "version_id", F.col("event_time").alias("first_seen"), "_latest"),
                self.lake, "skipped",
            )
            routed = newer_than_held(versions.where(F.col("source").isNotNull()), L.read_manifest(spark, self.lake))
            run_time = self.run_time or dt.datetime.now(dt.timezone.utc)
            ingest_versions(spark, self.tables.reopened(), routed, self.lake, run_time, deliveries=first_deliveries(batch))
        finally:
            batch.unpersist()


def _start(stream: DataFrame, handler, checkpoint: str, interval: str | None):
    """Start `handler` on each micro-batch. Without an interval the query
    processes what has landed and stops (`availableNow`); with one, such as
    "5 minutes", it keeps running and polls at that interval."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def run_ingest_stream(
    spark: SparkSession,
    notifications: str,
    tables: LogTables,
    lake: L.Lake,
    checkpoint: str,
    run_time=None,
    files_per_batch: int = 1,
    interval: str | None = None,
):
    """Start the ingest stream over the notifications landing in `notifications`."""
    return _start(notification_stream(spark, notifications, files_per_batch),
                  IngestBatches(tables, lake, run_time), checkpoint, interval)


def stream_result(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """One row per routed key: its current version, rows and missing fields."""
    return L.read_manifest(spark, lake).select("object_key", "version_id", "source", "record_count", "issues_count")


# ------------------------------------------------------------- manifest only


class ManifestBatches:
    """`foreachBatch` that upserts manifest rows of arriving file versions."""

    def __init__(self, tables: LogTables, lake: L.Lake):
        self.tables = tables
        self.lake = lake

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = settled(newer_than_held(
            batch_versions(batch).where(F.col("source").isNotNull()), L.read_manifest(spark, self.lake)
        ))
        tables = self.tables.reopened()
        parts = []
        for name in ("firewall", "vpn", "vpc-flow"):
            schema = source_schema(name)
            v = routed.where(F.col("source") == name)
            parts.append(
                manifest_of_rows(v.drop("_latest"), marked_rows(listed_rows(tables.raw_for(schema), v), schema), schema)
                .join(v.select("object_key", "version_id", "_latest"), ["object_key", "version_id"])
            )
        manifest = parts[0].unionByName(parts[1]).unionByName(parts[2])
        L.append_log(manifest.select(*L.MANIFEST_COLUMNS, "_latest").unionByName(first_deliveries(batch), allowMissingColumns=True), self.lake, "manifest")


def run_manifest_stream(spark: SparkSession, notifications: str, tables: LogTables, lake: L.Lake,
                        checkpoint: str, files_per_batch: int = 1, interval: str | None = None):
    """Start the manifest stream over the notifications landing in `notifications`."""
    return _start(notification_stream(spark, notifications, files_per_batch),
                  ManifestBatches(tables, lake), checkpoint, interval)


def manifest_result(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """The manifest the stream maintains: one current row per log file."""
    return L.read_manifest(spark, lake).select(*L.MANIFEST_COLUMNS)


# ------------------------------------------------------------ daily summary

PARTIALS_SCHEMA = (
    "object_key STRING, version_id STRING, day STRING, total_events BIGINT, allowed BIGINT, blocked BIGINT, "
    "dropped BIGINT, reset_count BIGINT, total_bytes BIGINT"
)


class DailySummaryBatches:
    """`foreachBatch` that keeps the daily firewall summary current.

    Each arriving firewall version contributes per-day partial counts; the
    summary is the sum of the partials of each key's current version, so a
    re-upload withdraws its earlier version's partials by construction. The
    partials hold one row per (file version, day), not per log row, so the
    summary is rebuilt from them after every batch at small cost.
    """

    def __init__(self, tables: LogTables, lake: L.Lake, run_time=None):
        self.tables = tables
        self.lake = lake
        self.run_time = run_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = settled(newer_than_held(
            batch_versions(batch).where(F.col("source") == "firewall"), L.read_manifest(spark, self.lake)
        ))
        schema = source_schema("firewall")
        raw = listed_rows(self.tables.reopened().raw_for(schema), routed)
        rows = apply_types(normalize_table(raw, schema, self.run_time), schema)
        L.append_log(daily_summary_by_file(rows), self.lake, "daily_partials")
        manifest = manifest_of_rows(routed.drop("_latest"), marked_rows(raw, schema), schema).join(
            routed.select("object_key", "version_id", "_latest"), ["object_key", "version_id"]
        )
        L.append_log(manifest.select(*L.MANIFEST_COLUMNS, "_latest"), self.lake, "manifest")
        # Each micro-batch publishes its summary in a folder of its own, so a
        # reader never sees a half-written table and a replayed batch only
        # rewrites its own folder; readers take the latest batch.
        summary = current_daily_summary(spark, self.lake)
        summary.write.mode("overwrite").parquet(self.lake.location("daily_summary", f"batch_id={batch_id}"))


def daily_summary_by_file(rows: DataFrame) -> DataFrame:
    """Daily-summary partials per (file version, day)."""
    return daily_summary_unsorted(rows, ["object_key", "version_id"])


def current_daily_summary(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """Sum the partials of each key's current version per day."""
    partials = L._read_log(spark, lake, "daily_partials", PARTIALS_SCHEMA).dropDuplicates(
        ["object_key", "version_id", "day"]
    )
    current = L.read_manifest(spark, lake).select("object_key", "version_id")
    kept = partials.join(current, ["object_key", "version_id"], "left_semi")
    return kept.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_events", "allowed", "blocked", "dropped", "reset_count")],
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
    )


def run_daily_summary_stream(spark: SparkSession, notifications: str, tables: LogTables, lake: L.Lake,
                             checkpoint: str, files_per_batch: int = 1, interval: str | None = None):
    """Start the daily-summary stream over the notifications landing in `notifications`."""
    return _start(notification_stream(spark, notifications, files_per_batch),
                  DailySummaryBatches(tables, lake), checkpoint, interval)


def daily_summary_result(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """The daily summary as of the last processed micro-batch."""
    path = lake.location("daily_summary")
    columns = ["day", "total_events", "allowed", "blocked", "dropped", "reset_count", "total_bytes"]
    if not L.path_exists(spark, path):
        return spark.createDataFrame([], PARTIALS_SCHEMA).select(*columns)
    published = spark.read.parquet(path)
    latest = published.agg(F.max("batch_id").alias("batch_id"))
    return published.join(latest, "batch_id", "left_semi").select(*columns).orderBy(F.asc_nulls_last("day"))
