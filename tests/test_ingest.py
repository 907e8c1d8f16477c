"""Ingest, re-upload replacement, resume and exports on small landed tables
that the test writes itself (made-up keys, versions and log lines)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seclake.plans import exports, ingest, refresh
from seclake.plans.views import processed_rows, typed_rows
from seclake.schemas import FIREWALL_FIELDS, VPC_FLOW_FIELDS, VPN_FIELDS
from seclake.sources import lake as L
from seclake.sources.tables import LANDED_SCHEMAS, load_tables

RUN = "2026-04-09T00:00:00"
T0 = dt.datetime(2026, 3, 2, 1, 0, 0)
FW_HEADER = ",".join(FIREWALL_FIELDS)


def _fw(ts, action, src, sent="100", recv="200", policy="p"):
    return [ts, "fw-1", action, src, "10.0.0.1", "1234", "443", "TCP", sent, recv, "5", "low", policy, "US", "CN"]


def _write_landed(spark, folder):
    # Made-up landed objects and log lines for this test only.
    a, b = "raw/firewall/c1/firewall_2026-03-01_a.csv", "raw/firewall/c1/firewall_2026-03-01_b.csv"
    v, f = "raw/vpn/c1/vpn_2026-03-01_a.csv", "raw/vpc-flow_2026-03-01_a.csv"
    events = [
        ("01", T0, a, "a1", FW_HEADER), ("02", T0, b, "b1", FW_HEADER),
        ("03", T0 + dt.timedelta(hours=5), a, "a2", FW_HEADER),
        ("04", T0 + dt.timedelta(hours=6), b, "b2", FW_HEADER),
        ("04", T0 + dt.timedelta(hours=6), b, "b2", FW_HEADER),  # delivered twice
        ("05", T0, v, "v1", ",".join(VPN_FIELDS)),
        ("06", T0, f, "f1", ",".join(VPC_FLOW_FIELDS)),
        ("07", T0, "raw/dns/c1/dns_2026-03-01.csv", "d1", "q,a"),
        ("08", T0, "processed/firewall/x.csv", "p1", FW_HEADER),
    ]
    ev = spark.createDataFrame(
        [(s, "ObjectCreated:Put", t, "bucket", k, ver, 100, h) for s, t, k, ver, h in events],
        LANDED_SCHEMAS["object_events"],
    )
    fw = [
        (a, "a1", 2, *_fw("2026-03-01 10:00:00", "DENY", "1.1.1.1")),
        (a, "a1", 3, *_fw("2026-03-01 11:00:00", "drop", "1.1.1.1")),
        (a, "a1", 4, *_fw("2026-03-01 12:00:00", "ALLOW", "2.2.2.2", sent="")),
        (a, "a2", 2, *_fw("01/03/2026 13:00:00", " deny", "3.3.3.3", policy="x,\"y\"\nz")),
        (b, "b1", 2, *_fw("2026-03-01 10:00:00", "DENY", "4.4.4.4", sent="")),
        (b, "b1", 3, *_fw("2026-03-01 10:00:00", "DENY", "4.4.4.4", sent="")),
    ]
    vpn = [
        (v, "v1", 2, "2026-03-01 10:00:00", "vpn-1", "AUTH_FAIL", "admin", "5.5.5.5", "vpn-gw-01",
         "password", "0", "0", "fail", "wrong_password"),
        (v, "v1", 3, "2026-03-01 11:00:00", "vpn-1", "AUTH_SUCCESS", "admin", "5.5.5.5", "vpn-gw-02",
         "MFA", "60", "1000", "success", ""),
        (v, "v1", 5, "2026-03-01 12:00:00", "vpn-1", "SESSION_END", "Ädmin", "5.5.5.5", "vpn-gw-01",
         "MFA", None, None, None, None),
    ]
    flow = [
        (f, "f1", 2, "2026-03-01 10:00:00", "1", "eni-1", "-", "-", "-", "-", "6", "-", "-", "-", "NODATA"),
        (f, "f1", 3, "2026-03-01 10:00:01", "1", "eni-1", "10.0.0.1", "10.0.0.2", "1000", "22", "6", "3", "120",
         "REJECT", "OK"),
    ]
    ev.write.parquet(f"{folder}/object_events.parquet")
    spark.createDataFrame(fw, LANDED_SCHEMAS["firewall_raw"]).write.parquet(f"{folder}/firewall_raw.parquet")
    spark.createDataFrame(vpn, LANDED_SCHEMAS["vpn_raw"]).write.parquet(f"{folder}/vpn_raw.parquet")
    spark.createDataFrame(flow, LANDED_SCHEMAS["vpc_flow_raw"]).write.parquet(f"{folder}/vpc_flow_raw.parquet")
    spark.createDataFrame([(a, "a1", T0)], LANDED_SCHEMAS["ingest_state"]).write.parquet(
        f"{folder}/ingest_state.parquet")
    return a, b


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    a, b = _write_landed(spark, folder)
    return folder, a, b


def test_reingest_replaces_rows_even_when_empty(spark, landed):
    folder, a, b = landed
    report = {r["object_key"]: r for r in ingest.reingest_replace(spark, folder, RUN).collect()}
    assert set(report) == {a, b}
    assert (report[a]["old_records"], report[a]["new_records"]) == (3, 1)
    assert (report[b]["old_records"], report[b]["new_records"]) == (2, 0)
    assert report[b]["kept_version_id"] == "b2" and report[b]["replaced_version_id"] == "b1"
    lake = ingest.open_lake(spark, folder, "reingest_replace")
    fw = L.read_processed(spark, lake, "firewall")
    assert fw.where(F.col("object_key") == a).count() == 1
    assert fw.where(F.col("object_key") == b).count() == 0
    issues = spark.table(lake.table("issues"))
    assert issues.where(F.col("object_key") == b).count() == 0
    manifest = {r["object_key"]: r for r in L.read_manifest(spark, lake).collect()}
    assert manifest[b]["version_id"] == "b2" and manifest[b]["record_count"] == 0


def test_ingest_batch_is_idempotent_and_matches_view(spark, landed):
    folder, a, b = landed
    first = sorted(ingest.ingest_batch(spark, folder, RUN).collect())
    second = sorted(ingest.ingest_batch(spark, folder, RUN).collect())
    assert first == second
    by_source = {r["source"]: r for r in first}
    assert by_source["firewall"]["records"] == 1 and by_source["firewall"]["files"] == 2
    assert by_source["vpn"]["flagged_rows"] == 2  # the success row and the short row
    lake = ingest.open_lake(spark, folder, "ingest_batch")
    for source in ("firewall", "vpn", "vpc-flow"):
        got = L.read_processed(spark, lake, source)
        expected = processed_rows(load_tables(spark, folder), source, RUN)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    row = L.read_processed(spark, lake, "firewall").collect()[0]
    assert row["action"] == " DENY" and row["timestamp"] == "2026-03-01T13:00:00"
    assert row["policy_name"] == "x,\"y\"\nz"
    skipped = [r["object_key"] for r in L.read_skipped(spark, lake).collect()]
    assert skipped == ["raw/dns/c1/dns_2026-03-01.csv"]


def test_typed_views_allow_sql_over_the_lake(spark, landed):
    folder, a, b = landed
    ingest.ingest_batch(spark, folder, RUN)
    lake = ingest.open_lake(spark, folder, "ingest_batch")
    got = spark.sql(
        f"SELECT dst_port, count(*) AS n FROM {lake.typed_view('vpc-flow')} WHERE action = 'DENY' GROUP BY dst_port"
    ).collect()
    assert [(r["dst_port"], r["n"]) for r in got] == [(22, 1)]
    typed = spark.table(lake.typed_view("firewall"))
    expected = typed_rows(load_tables(spark, folder), "firewall", RUN)
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_resume_lists_only_unfinished_versions(spark, landed):
    folder, a, b = landed
    todo = sorted(r["object_key"] for r in ingest.resume_ingest(spark, folder, RUN).collect())
    assert a in todo  # its ingested version a1 is no longer current
    assert "raw/dns/c1/dns_2026-03-01.csv" not in todo
    assert len(todo) == 4


def test_exports_round_trip(spark, landed):
    folder, a, b = landed
    listing = {r["file_name"]: r["rows"] for r in exports.report_export(spark, folder).collect()}
    assert len(listing) == 9 and listing["q5_vpn_sessions.csv"] == 1
    from_files = {r["measure"]: r["value"] for r in exports.measures_from_exports(spark, folder).collect()}
    assert from_files["active_vpn_users"] == 1.0
    assert from_files["gateway_imbalance_overall"] == 2.0


def test_dashboard_refresh_matches_exports_and_is_incremental(spark, landed):
    folder, a, b = landed
    first = {r["measure"]: r["value"] for r in refresh.refresh_dashboard(spark, folder, RUN).collect()}
    expected = {r["measure"]: r["value"] for r in exports.measures_from_exports(spark, folder).collect()}
    assert first == expected
    lake = ingest.open_lake(spark, folder, "dashboard_refresh")
    state_rows = L.read_state(spark, lake).count()
    again = {r["measure"]: r["value"] for r in refresh.refresh_dashboard(spark, folder, RUN).collect()}
    assert again == first and L.read_state(spark, lake).count() == state_rows
