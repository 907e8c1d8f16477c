"""Re-uploads, stopped runs, rows ahead of their notification, running streams
and exported files, on made-up landed tables."""

from __future__ import annotations

import csv
import datetime as dt
import uuid

from pyspark.sql import functions as F

from seclake.operators.changes import row_changes
from seclake.plans import ingest, refresh
from seclake.plans.views import typed_rows
from seclake.schemas import source_schema
from seclake.session import workspace
from seclake.sources import lake as L
from seclake.sources.exports import write_quoted_csv
from seclake.sources.tables import LANDED_SCHEMAS, LogTables, load_tables
from seclake.streaming import ingest as S
from tests.test_ingest import FW_HEADER, RUN, T0, _fw, _write_landed

NEW = "raw/firewall/c1/firewall_2026-03-02_new.csv"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LANDED_SCHEMAS["firewall_raw"]).write.mode("append").parquet(f"{folder}/firewall_raw.parquet")


def _notice(spark, path, key, version, hours):
    at = T0 + dt.timedelta(hours=hours)
    row = (f"{hours:04d}", "ObjectCreated:Put", at, "bucket", key, version, 100, FW_HEADER)
    spark.createDataFrame([row], LANDED_SCHEMAS["object_events"]).write.mode("append").parquet(path)


def _rows(spark, lake):
    return {r["object_key"]: r["count"] for r in L.read_processed(spark, lake, "firewall").groupBy("object_key").count().collect()}


def test_applying_reuploads_twice_does_not_bring_old_rows_back(spark, tmp_path):
    a, b = _write_landed(spark, str(tmp_path))
    for _ in range(2):
        ingest.reingest_replace(spark, str(tmp_path), RUN)
        lake = ingest.open_lake(spark, str(tmp_path), "reingest_replace")
        assert _rows(spark, lake) == {a: 1}


def test_log_rows_are_not_shuffled_to_find_those_of_reuploaded_files(spark, tmp_path, monkeypatch):
    _write_landed(spark, str(tmp_path))
    plans, write = [], L.write_processed
    monkeypatch.setattr(L, "write_processed", lambda lake, schema, rows, emptied: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(lake, schema, rows, emptied)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if Spark took every listing for large.
    try:
        ingest.reingest_replace(spark, str(tmp_path), RUN)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


def test_every_ingested_reupload_is_recorded_as_finished(spark, tmp_path):
    a, b = _write_landed(spark, str(tmp_path))
    ingest.reingest_replace(spark, str(tmp_path), RUN)
    lake = ingest.open_lake(spark, str(tmp_path), "reingest_replace")
    held = {(r.object_key, r.version_id) for r in L.read_manifest(spark, lake).collect()}
    assert held and held <= {(r.object_key, r.version_id) for r in L.read_state(spark, lake).collect()}


def test_dashboard_follows_a_version_that_becomes_current_again(spark, tmp_path):
    folder = str(tmp_path)
    a, b = _write_landed(spark, folder)
    lake = ingest.open_lake(spark, folder, "dashboard_refresh")
    refresh.refresh_dashboard(spark, folder, RUN)
    assert _rows(spark, lake) == {a: 1}
    for version, hours, rows in (("a1", 20, 3), ("a2", 21, 1)):
        _notice(spark, f"{folder}/object_events.parquet", a, version, hours)
        refresh.refresh_dashboard(spark, folder, RUN)
        assert _rows(spark, lake) == {a: rows}


def test_streamed_manifest_keeps_the_first_delivery_of_a_version(spark, tmp_path):
    folder = str(tmp_path)
    a, b = _write_landed(spark, folder)
    run = workspace(spark, folder, "manifest", uuid.uuid4().hex[:8])
    for name, start, result in (("m", S.run_manifest_stream, S.manifest_result), ("i", S.run_ingest_stream, lambda s, lake: L.read_manifest(s, lake))):
        lake = ingest.open_lake(spark, folder, f"first_{name}")
        spark.read.parquet(f"{folder}/object_events.parquet").coalesce(1).write.parquet(f"{run}/{name}/feed")
        start(spark, f"{run}/{name}/feed", load_tables(spark, folder), lake, f"{run}/{name}/checkpoint").awaitTermination()
        _notice(spark, f"{run}/{name}/feed", a, "a1", 30)
        start(spark, f"{run}/{name}/feed", load_tables(spark, folder), lake, f"{run}/{name}/checkpoint").awaitTermination()
        found = {r.object_key: (r.version_id, r.record_count, r.event_time) for r in result(spark, lake).collect()}
        assert found[a] == ("a1", 3, T0) and found[b][0] == "b2" and len(found) == 4


def test_rows_of_a_run_that_stopped_before_its_manifest_are_cleared(spark, tmp_path):
    a, b = _write_landed(spark, str(tmp_path))
    tables, lake = load_tables(spark, str(tmp_path)), ingest.open_lake(spark, str(tmp_path), "stopped")
    schema = L.source_schema("firewall")
    old = tables.raw_for(schema).where("version_id = 'b1'")
    L.write_processed(lake, schema, ingest.normalize_table(old, schema, RUN), [])
    assert _rows(spark, lake) == {b: 2}
    ingest.run_batch_ingest(spark, tables, lake, RUN)
    assert _rows(spark, lake) == {a: 1}


def _counted(rows, seen):
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def test_an_ingest_reads_each_log_twice(spark, tmp_path):
    _write_landed(spark, str(tmp_path))
    seen = spark.sparkContext.accumulator(0)

    class Counted(LogTables):
        def raw_for(self, source):
            return _counted(super().raw_for(source), seen)

    tables = Counted(spark, str(tmp_path))
    ingest.run_batch_ingest(spark, tables, ingest.open_lake(spark, str(tmp_path), "counted"), RUN, ("vpn",))
    assert seen.value == 2 * load_tables(spark, str(tmp_path)).raw_for("vpn").count()  # For the manifest and issues, and for the rows.


def test_rows_ahead_of_their_notification_do_not_count(spark, tmp_path):
    a, b = _write_landed(spark, str(tmp_path))
    _land(spark, str(tmp_path), [(a, "a3", 2, *_fw("2026-03-01 10:00:00", "DENY", "9.9.9.9")), (NEW, "n1", 2, *_fw("2026-03-01 10:00:00", "DENY", "9.9.9.9"))])
    assert [r["src_ip"] for r in typed_rows(load_tables(spark, str(tmp_path)), "firewall").collect()] == ["3.3.3.3"]


def test_running_stream_reads_rows_that_land_later(spark, tmp_path):
    folder = str(tmp_path)
    a, b = _write_landed(spark, folder)
    run = workspace(spark, folder, "running", uuid.uuid4().hex[:8])
    feed = f"{run}/feed"
    spark.read.parquet(f"{folder}/object_events.parquet").write.parquet(feed)
    lake = ingest.open_lake(spark, folder, "running")
    query = S.run_ingest_stream(spark, feed, load_tables(spark, folder), lake, f"{run}/checkpoint", RUN, interval="1 second")
    try:
        query.processAllAvailable()
        assert _rows(spark, lake) == {a: 1}
        _land(spark, folder, [(NEW, "n1", 2, *_fw("2026-03-02 10:00:00", "DENY", "9.9.9.9")),
                              *[(a, "a3", n, *_fw("2026-03-02 10:00:00", "DENY", "8.8.8.8")) for n in (2, 3)]])
        _notice(spark, feed, NEW, "n1", 20)
        _notice(spark, feed, a, "a3", 21)
        query.processAllAvailable()
        assert _rows(spark, lake) == {a: 2, NEW: 1}
    finally:
        query.stop()


def test_changes_of_an_upload_count_repeated_rows(spark):
    schema = L.source_schema("firewall")
    side = lambda key, *sources: [(key, "v", i, *_fw("2026-03-01 10:00:00", "DENY", src)) for i, src in enumerate(sources)]
    table = lambda rows: spark.createDataFrame(rows, LANDED_SCHEMAS["firewall_raw"])
    files = spark.createDataFrame([("a",), ("b",), ("c",)], "object_key string")
    old, new = table(side("a", "1", "1", "1", "2", None) + side("b", "1")), table(side("a", "", "3", "1", "1", "2", "2"))
    assert sorted(tuple(r)[1:] for r in row_changes(files, old, new, schema).collect()) == [("a", 5, 6, 4, 1, 2), ("b", 1, 0, 0, 1, 0), ("c", 0, 0, 0, 0, 0)]


def test_an_export_is_one_plain_file_in_order(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    for values in (["old"], ['b "x"', "a, y", "c\nz"]):
        write_quoted_csv(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, n long").orderBy("n"), path)
    with open(path, newline="") as file:
        text = file.read()
    assert text.startswith('"name","n"')
    assert list(csv.reader(text.splitlines(keepends=True))) == [["name", "n"], ['b "x"', "0"], ["a, y", "1"], ["c\nz", "2"]]
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["report.csv"]
