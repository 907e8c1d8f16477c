"""Measures and dashboard pages on small reports the test builds (made-up
users, days and counts), including the edge cases of each formula."""

from __future__ import annotations

import pytest

from seclake.operators import dashboards as D
from seclake.operators import measures as M

DAILY = "day string, total_events bigint, allowed bigint, blocked bigint, dropped bigint, reset_count bigint, total_bytes bigint"
SESSIONS = "user string, vpn_gateway string, total_session_sec bigint, total_bytes bigint"
FAILED = "user string, failed_attempts bigint"


@pytest.fixture()
def daily(spark):
    return spark.createDataFrame([
        ("2026-03-01", 10, 6, 4, 0, 0, 100),
        ("2026-03-02", 20, 5, 15, 0, 0, None),
        ("n/a", 2, 0, 2, 0, 0, 5),
        (None, 1, 1, 0, 0, 0, 1),
    ], DAILY)


def test_block_rate_ranges(spark, daily):
    assert M.block_rate(daily).first().asDict() == {"block_rate": 21 / 33, "blocked": 21, "total_events": 33}
    one = M.block_rate(daily, "2026-03-02", "2026-03-02").first()
    assert (one["blocked"], one["total_events"]) == (15, 20)
    both = M.block_rate(daily, "2026-03-01", "2026-03-02").first()
    assert both["total_events"] == 30  # both ends included, unparsed and null days outside
    empty = M.block_rate(daily, "2026-04-01", "2026-04-30").first().asDict()
    assert empty == {"block_rate": 0.0, "blocked": 0, "total_events": 0}
    kpis = D.executive_kpis(daily, "2026-04-01", "2026-04-30").first().asDict()
    assert kpis == {"total_events": 0, "blocked": 0, "block_rate": 0.0}


def test_failed_auth_mean_deviation_and_color(spark):
    failed = spark.createDataFrame([("a", 4), ("b", 2), ("c", 3), (None, 3)], FAILED)
    assert M.failed_auth_avg(failed).first()[0] == 3.0
    dev = {r["user"]: r["deviation"] for r in M.failed_auth_deviation(failed).collect()}
    assert dev == {"a": 1 / 3, "b": -1 / 3, "c": 0.0, None: 0.0}
    color = {r["user"]: r["color"] for r in M.failed_auth_color(failed).collect()}
    assert color == {"a": "#FF4D4F", "b": "#7DD3FC", "c": "#FF4D4F", None: "#FF4D4F"}
    empty = spark.createDataFrame([], FAILED)
    assert M.failed_auth_avg(empty).first()[0] == 0.0


def test_gateway_imbalance(spark):
    sessions = spark.createDataFrame([
        ("u1", "vpn-gw-01", 10, 300), ("u1", "vpn-gw-02", 10, 100),
        ("u2", "vpn-gw-01", 10, 50),
        ("u3", "VPN-GW-01", 10, 70), ("u3", "vpn-gw-03", 10, 70),
        (None, "vpn-gw-02", 10, 10), ("u4", None, 10, 5),
    ], SESSIONS)
    got = {r["user"]: (r["gw01_bytes"], r["gw02_bytes"], r["imbalance"]) for r in M.gateway_imbalance(sessions).collect()}
    assert got == {"u1": (300, 100, 1.0), "u2": (50, 0, 2.0), "u3": (0, 0, 0.0), None: (0, 10, 2.0), "u4": (0, 0, 0.0)}
    overall = M.gateway_imbalance_overall(sessions).first().asDict()
    assert overall == {"gw01_bytes": 350, "gw02_bytes": 110, "imbalance": 240 / 230}
    empty = M.gateway_imbalance_overall(spark.createDataFrame([], SESSIONS)).first().asDict()
    assert empty == {"gw01_bytes": 0, "gw02_bytes": 0, "imbalance": 0.0}


def test_vpn_measures(spark):
    sessions = spark.createDataFrame([
        ("u1", "vpn-gw-01", 3600, 2_000_000_000), ("u1", "vpn-gw-02", 1800, None),
        ("U1", "vpn-gw-01", 0, 500_000_000), (None, "vpn-gw-01", 7200, 1),
    ], SESSIONS)
    assert M.active_vpn_users(sessions).first()[0] == 2  # case matters, null is not a user
    assert M.vpn_data_gb(sessions).first()[0] == pytest.approx(2.500000001)
    assert M.vpn_session_hours(sessions).first()[0] == 3.5
    failed = spark.createDataFrame([("u1", 5), ("u2", 1)], FAILED)
    kpis = D.vpn_kpis(sessions, failed).first().asDict()
    assert kpis["active_users"] == 2 and kpis["failed_attempts"] == 6
    empty = spark.createDataFrame([], SESSIONS)
    assert M.vpn_data_gb(empty).first()[0] == 0.0 and M.vpn_session_hours(empty).first()[0] == 0.0
    assert M.active_vpn_users(empty).first()[0] == 0


def test_severity_heatmap_keeps_hours_of_other_spellings(spark):
    sev = spark.createDataFrame([
        ("2026-03-01T10", "low", 3), ("2026-03-01T10", "critical", 1),
        ("2026-03-01T11", "High", 2), (None, "medium", 4), ("2026-03-01T12", None, 1),
    ], "hour string, severity string, total bigint")
    rows = [tuple(r) for r in D.severity_heatmap(sev).collect()]
    assert rows == [
        ("2026-03-01T10", 3, 0, 0, 1), ("2026-03-01T11", 0, 0, 0, 0),
        ("2026-03-01T12", 0, 0, 0, 0), (None, 0, 4, 0, 0),
    ]


def test_key_findings_from_empty_and_tied_reports(spark, daily):
    empty_daily = spark.createDataFrame([], DAILY)
    top = spark.createDataFrame([("1.1.1.2", 5), ("1.1.1.1", 5), (None, 5)], "src_ip string, blocked_count bigint")
    def none(schema):
        return spark.createDataFrame([], schema)

    rows = D.key_findings_from_reports(
        empty_daily, top, none("country_src string, denied_count bigint"),
        none("dst_port int, rejected_count bigint"), none(FAILED), none("src_ip string, total_bytes bigint"),
    ).collect()
    assert [(r["metric"], r["subject"], r["value"]) for r in rows] == [("top_blocked_ip", "1.1.1.1", 5.0)]
    full = {r["metric"]: (r["subject"], r["value"]) for r in D.key_findings_from_reports(
        daily, top, none("country_src string, denied_count bigint"),
        spark.createDataFrame([(443, 7), (22, 7)], "dst_port int, rejected_count bigint"),
        spark.createDataFrame([("a", 2)], FAILED),
        spark.createDataFrame([("x", None), ("y", 3)], "src_ip string, total_bytes bigint"),
    ).collect()}
    assert full["total_events"] == (None, 33.0)
    assert full["top_rejected_port"] == ("22", 7.0)
    assert full["top_talker"] == ("y", 3.0)  # a null total ranks below every number
    assert full["total_failed_auth"] == (None, 2.0)
