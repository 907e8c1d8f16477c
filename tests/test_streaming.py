"""Streams over a notification feed the test writes itself, stopped and
restarted between waves, end equal to the batch results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from seclake.operators.quality import file_manifest
from seclake.operators import reports as R
from seclake.plans.ingest import open_lake
from seclake.plans.views import typed_rows
from seclake.session import workspace
from seclake.sources.tables import load_tables
from seclake.streaming import ingest as S
from tests.compare import data_dir


def _replay(spark, folder, name, start):
    run = workspace(spark, folder, "test_" + name, uuid.uuid4().hex[:8])
    feed, checkpoint = f"{run}/feed", f"{run}/checkpoint"
    events = spark.read.parquet(f"{folder}/object_events.parquet")
    cut = events.select(F.percentile_approx(F.col("event_time").cast("double"), 0.5)).first()[0]
    lake = open_lake(spark, folder, f"test_{name}_{os.path.basename(run)}")
    tables = load_tables(spark, folder)
    for wave in (events.where(F.col("event_time").cast("double") <= cut),
                 events.where(F.col("event_time").cast("double") > cut)):
        wave.repartition(2).write.mode("append").parquet(feed)
        start(spark, feed, tables, lake, checkpoint, files_per_batch=2).awaitTermination()
    # A restart with nothing new changes nothing.
    start(spark, feed, tables, lake, checkpoint, files_per_batch=2).awaitTermination()
    return lake


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_manifest_stream_equals_batch_manifest(spark):
    folder = data_dir("sf0.001")
    lake = _replay(spark, folder, "manifest", S.run_manifest_stream)
    _same(S.manifest_result(spark, lake), file_manifest(load_tables(spark, folder)))


def test_daily_summary_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    lake = _replay(spark, folder, "daily", S.run_daily_summary_stream)
    expected = R.daily_summary(typed_rows(load_tables(spark, folder), "firewall"))
    _same(S.daily_summary_result(spark, lake), expected)
