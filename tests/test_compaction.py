"""Merged data files: rows unchanged, files still replaceable. Keys, versions and log lines are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from seclake.plans import compaction, ingest
from seclake.sources import lake as L
from seclake.sources.tables import load_tables
from tests.test_ingest import RUN, _fw, _write_landed
from tests.test_replacement import NEW, _land, _notice


@pytest.fixture()
def lake(spark, tmp_path):
    a, b = _write_landed(spark, str(tmp_path))
    at = "2026-03-01 10:00:00"
    rows = [(NEW, "n1", n, *_fw(at if n < 9 else "n/a", "DENY", f"9.9.9.{n}")) for n in range(2, 10)] + [(NEW, "n1", 20, *_fw(at, "DENY", "9.9.9.2"))] * 2
    _land(spark, str(tmp_path), rows)
    _notice(spark, f"{tmp_path}/object_events.parquet", NEW, "n1", 3)
    lake = ingest.open_lake(spark, str(tmp_path), f"merge_{uuid.uuid4().hex[:8]}")
    ingest.run_batch_ingest(spark, load_tables(spark, str(tmp_path)), lake, RUN)
    return lake


def _all(spark, lake):
    return {s: sorted(map(str, L.read_processed(spark, lake, s).collect())) for s in ("firewall", "vpn", "vpc-flow")}


def _firewall(spark, lake):
    in_view = {r.object_key: r["count"] for r in spark.table(lake.typed_view("firewall")).groupBy("object_key").count().collect()}
    assert in_view == {r.object_key: r["count"] for r in L.read_processed(spark, lake, "firewall").groupBy("object_key").count().collect()}
    return in_view


def test_merging_keeps_rows_and_lets_uploads_replace_them(spark, tmp_path, lake):
    before, (a, *_) = _all(spark, lake), sorted(_firewall(spark, lake))
    compaction.merge_files(spark, lake)
    assert _all(spark, lake) == before and spark.table(lake.processed_table("firewall")).isEmpty()
    days = {(r.source, r.day): r for r in compaction.stored_days(spark, lake).collect()}
    assert sum(r.rows for r in days.values()) == sum(map(len, before.values()))
    assert (days["firewall", "2026-03-01"].source_files, days["firewall", "2026-03-01"].data_files, days["firewall", None].rows) == (2, 1, 1)

    def upload(key, version, hours, rows):
        _land(spark, str(tmp_path), [(key, version, n, *_fw("2026-03-05 10:00:00", "ALLOW", "7.7.7.7")) for n in range(rows)])
        _notice(spark, f"{tmp_path}/object_events.parquet", key, version, hours)
        tables = load_tables(spark, str(tmp_path))
        current = ingest.routed_current_versions(tables.object_events)
        ingest.ingest_versions(spark, tables, ingest.newer_than_held(current, L.read_manifest(spark, lake)), lake, RUN)

    upload(NEW, "n2", 50, 2)
    assert _firewall(spark, lake) == {a: 1, NEW: 2}
    compaction.merge_files(spark, lake)
    assert _firewall(spark, lake) == {a: 1, NEW: 2}
    upload(NEW, "n3", 51, 0)  # Now without rows.
    assert _firewall(spark, lake) == {a: 1}
    upload(NEW, "n2", 52, 0)  # An earlier version once more.
    assert _firewall(spark, lake) == {a: 1, NEW: 2}
    before = _all(spark, lake)
    compaction.merge_files(spark, lake, everything=True)
    assert _all(spark, lake) == before
    assert spark.table(lake.merged_table("firewall")).select("merge").distinct().count() == 1
    # The views find the merged rows again when the lake is opened anew.
    L.register_lake(spark, lake)
    assert _all(spark, lake) == before


def test_a_merge_that_stops_shows_every_row_once(spark, lake, monkeypatch):
    before = _all(spark, lake)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "_overwrite_with_nothing", stop)
    with pytest.raises(RuntimeError):
        compaction.merge_files(spark, lake)
    assert _all(spark, lake) == before
    monkeypatch.undo()
    compaction.merge_files(spark, lake)
    assert _all(spark, lake) == before


def test_days_spread_over_files_by_size_but_not_beyond_their_log_files(spark, lake):
    compaction.merge_files(spark, lake, rows_per_file=1)
    for day in compaction.stored_days(spark, lake).collect():
        assert 1 <= day.data_files <= day.source_files
    assert compaction.stored_days(spark, lake).agg(F.sum("rows")).first()[0] == 16
