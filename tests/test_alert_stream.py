"""Login alerts that late failures, replaced files and stops change. Log lines are made up."""

from __future__ import annotations

import uuid

from seclake.schemas import VPN_FIELDS
from seclake.sources.tables import LANDED_SCHEMAS, load_tables
from seclake.streaming.alerts import current_alerts, run_alert_stream
from tests.test_replacement import _notice


def test_alerts_follow_what_arrives(spark, tmp_path):
    run = f"{tmp_path}/{uuid.uuid4().hex}"

    def land(key, version, hours, *events):
        rows = []
        for line, (user, minute, status) in enumerate(events, 2):
            values = dict.fromkeys(VPN_FIELDS, "x") | {"timestamp": f"2026-03-01 10:{minute:02d}:00", "user": user, "status": status, "src_ip": "1.1.1.1",
                                                      "event_type": "AUTH_SUCCESS" if status == "success" else "AUTH_FAIL"}
            rows.append((key, version, line, *(values[f] for f in VPN_FIELDS)))
        spark.createDataFrame(rows, LANDED_SCHEMAS["vpn_raw"]).write.mode("append").parquet(f"{tmp_path}/vpn_raw.parquet")
        _notice(spark, f"{run}/feed", key, version, hours)

    def alerts():
        run_alert_stream(spark, f"{run}/feed", load_tables(spark, str(tmp_path)), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
        return {(r.user, r.object_key, r.line_no): r.failures for r in current_alerts(spark, f"{run}/alerts").collect()}

    a, b, c = (f"raw/vpn/{x}.csv" for x in "abc")
    land(a, "a1", 1, ("eve", 30, "success"), ("eve", 10, "fail"), ("eve", 11, "fail"), ("bob", 1, "success"), ("ann", 9, "success"), *[("ann", m, "fail") for m in (1, 2, 3)])
    assert alerts() == {("ann", a, 6): 3}
    land(b, "b1", 2, ("eve", 12, "fail"), ("eve", 13, "fail"))  # Late failures.
    assert alerts() == {("ann", a, 6): 3, ("eve", a, 2): 4}
    land(b, "b2", 3, ("bob", 5, "fail"))
    land(c, "c1", 3, ("eve", 14, "fail"))
    assert alerts() == {("ann", a, 6): 3, ("eve", a, 2): 3}
    assert alerts() == {("ann", a, 6): 3, ("eve", a, 2): 3}
    land(a, "a2", 4)  # Emptied.
    assert alerts() == {}
    _notice(spark, f"{run}/feed", a, "a1", 5)  # The earlier version again.
    assert alerts() == {("ann", a, 6): 3, ("eve", a, 2): 3}
