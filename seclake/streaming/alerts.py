"""Alerts on VPN logins that follow a burst of failed ones, kept right while logs arrive.

Log files arrive in any order, late and more than once, so an alert may need to
change after it was raised: a failure that arrives later adds to it, a replaced
file may take away what it rested on. Every micro-batch therefore stores the
logins and failures of the files that arrived and works out the alerts anew for the users whom those
files, or the versions that they replace, mention. Other users are left alone.

Everything that a micro-batch writes lies in folders named after it and is
overwritten if it runs again; what it decides depends on earlier ones only. So
stops and restarts neither lose nor repeat an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.functions.vocabulary import FAIL, SUCCESS
from seclake.operators.normalize import apply_types, normalize_table
from seclake.operators.threats import logins_after_failures
from seclake.schemas import source_schema
from seclake.sources.lake import path_exists
from seclake.sources.objects import current_rows, newer_than_held
from seclake.sources.tables import LogTables
from seclake.streaming.ingest import _start, batch_versions, notification_stream

ATTEMPTS = "user STRING, timestamp STRING, src_ip STRING, event_type STRING, status STRING, object_key STRING, line_no BIGINT, version_id STRING"
ALERTS = "object_key STRING, line_no BIGINT, user STRING, timestamp STRING, src_ip STRING, failures BIGINT, addresses BIGINT, same_address BOOLEAN"
VERSIONS = "object_key STRING, version_id STRING, _latest STRUCT<event_time: TIMESTAMP, sequencer: STRING>"


class AlertBatches:
    """The `foreachBatch` function of the alert stream; `folder` holds its state and its alerts."""

    def __init__(self, tables: LogTables, folder: str):
        self.tables, self.folder = tables, folder

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """What all micro-batches wrote under a name, with the number of each (batch_id)."""
        path = f"{self.folder}/{name}"
        schema = f"{schema}, batch_id BIGINT"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def current(self, versions: DataFrame) -> DataFrame:
        """Per file its latest version and the micro-batch that stored it."""
        last = F.max(F.struct("_latest", "batch_id", "version_id")).alias("v")
        return versions.groupBy("object_key").agg(last).select("object_key", "v.version_id", "v.batch_id", "v._latest")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, source_schema("vpn")
        write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")
        earlier = F.col("batch_id") < batch_id
        held = self.current(self.read(spark, "versions", VERSIONS).where(earlier))
        arrived = newer_than_held(batch_versions(batch).where(F.col("source") == "vpn"), held).select("object_key", "version_id", "_latest")
        write(arrived, "versions")
        arrived = self.read(spark, "versions", VERSIONS).where(F.col("batch_id") == batch_id)
        if arrived.isEmpty():
            return
        rows = apply_types(normalize_table(current_rows(self.tables.reopened().raw_for(schema), arrived), schema), schema)
        attempts = rows.where(F.col("user").isNotNull() & ((F.col("status") == FAIL) | (F.col("status") == SUCCESS) & (F.col("event_type") == "AUTH_SUCCESS")))
        write(attempts.select("user", "timestamp", "src_ip", "event_type", "status", "object_key", "line_no", "version_id"), "attempts")

        stored = self.read(spark, "attempts", ATTEMPTS).where(F.col("batch_id") <= batch_id)
        place = ["object_key", "version_id", "batch_id"]
        replaced = held.join(arrived.select("object_key"), "object_key", "left_semi")
        users = stored.join(arrived.select(place).union(replaced.select(place)), place, "left_semi").select("user").distinct()
        current = self.current(self.read(spark, "versions", VERSIONS).where(F.col("batch_id") <= batch_id))
        counting = stored.join(current.select(place), place, "left_semi").join(users, "user", "left_semi")
        write(logins_after_failures(counting), "alerts")
        write(users, "checked")  # Last: it makes the alerts of these users count.


def run_alert_stream(spark: SparkSession, notifications: str, tables: LogTables, folder: str, checkpoint: str,
                     files_per_batch: int = 1, interval: str | None = None):
    """Start the alert stream over the notifications landing in `notifications`; alerts are kept in `folder`."""
    return _start(notification_stream(spark, notifications, files_per_batch), AlertBatches(tables, folder), checkpoint, interval)


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as they stand: per user, those of the last micro-batch that checked the user."""
    batches = AlertBatches(None, folder)
    last = batches.read(spark, "checked", "user STRING").groupBy("user").agg(F.max("batch_id").alias("batch_id"))
    return batches.read(spark, "alerts", ALERTS).join(last, ["user", "batch_id"], "left_semi").select(
        "object_key", "line_no", "user", "timestamp", "src_ip", "failures", "addresses", "same_address")
