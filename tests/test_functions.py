"""Column functions on hand-written values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seclake.functions import (
    file_date, is_log_object, normalize_action, normalize_timestamp, route_source, strict_number,
)

TIMES = [
    ("2026-03-15 14:32:07", "2026-03-15T14:32:07"),
    ("2026-03-15t14:32:07", "2026-03-15T14:32:07"),
    ("2026-03-15T14:32:07", "2026-03-15T14:32:07"),
    ("15/03/2026 14:32:07", "2026-03-15T14:32:07"),
    ("2026-3-5 4:3:2", "2026-03-05T04:03:02"),
    ("5/3/2026 4:03:02", "2026-03-05T04:03:02"),
    ("2026-03-15   14:32:07", "2026-03-15T14:32:07"),
    ("2026-03-15\t14:32:07", "2026-03-15T14:32:07"),
    ("2026-03-08 02:30:00", "2026-03-08T02:30:00"),
    ("03/15/2026 14:32:07", "03/15/2026 14:32:07"),
    ("2026-02-30 00:00:00", "2026-02-30 00:00:00"),
    ("2026-03-15 23:59:60", "2026-03-15 23:59:60"),
    ("2026-03-15 24:00:00", "2026-03-15 24:00:00"),
    ("2026-03-15T14:32:07Z", "2026-03-15T14:32:07Z"),
    ("2026-03-15 14:32:07.123", "2026-03-15 14:32:07.123"),
    ("2026-03-15", "2026-03-15"),
    ("2026-03-15 14:32:5Z", "2026-03-15 14:32:5Z"),
    ("2026-03-15 14:32:5 ", "2026-03-15 14:32:5 "),
    ("2026-04-31T10:00:00", "2026-04-31T10:00:00"),
    ("2026-03-15 14:32:07 ", "2026-03-15 14:32:07 "),
    (" 2026-03-15 14:32:07", " 2026-03-15 14:32:07"),
    ("2026-03-15 14:32:07\n", "2026-03-15 14:32:07\n"),
    ("0000-01-01 00:00:00", "0000-01-01 00:00:00"),
    ("15/03/0000 14:32:07", "15/03/0000 14:32:07"),
    ("2024-02-29 12:00:00", "2024-02-29T12:00:00"),
    ("2023-02-29 12:00:00", "2023-02-29 12:00:00"),
    ("n/a", "n/a"),
    ("-", "-"),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_normalize_timestamp(spark, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(a,) for a, _ in TIMES], "raw string")
        got = [r[0] for r in df.select(normalize_timestamp("raw")).collect()]
        once = df.select(normalize_timestamp("raw").alias("raw"))
        again = [r[0] for r in once.select(normalize_timestamp("raw")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [b for _, b in TIMES]
    assert again == got


def test_normalize_action(spark):
    cases = [
        ("accept", "ALLOW"), ("ALLOW", "ALLOW"), ("Drop", "DENY"), ("reject", "DENY"), ("deny", "DENY"),
        (" deny", " DENY"), ("auth_fail", "FAIL"), ("Auth_Success", "SUCCESS"), ("success", "SUCCESS"),
        ("fail", "FAIL"), ("FAILED", "FAILED"), ("quarantine", "QUARANTINE"), ("reset", "RESET"),
        ("session_start", "SESSION_START"), ("straße", "STRASSE"), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "raw string")
    got = [r[0] for r in df.select(normalize_action("raw")).collect()]
    once = df.select(normalize_action("raw").alias("raw"))
    assert [r[0] for r in once.select(normalize_action("raw")).collect()] == got
    assert got == [b for _, b in cases]


def test_strict_number(spark):
    cases = ["443", "+5", "-1", "70000", "007", " 443", "443 ", "443.0", "1.2e5", "12 345", "-", "abc",
             "2147483648", "9223372036854775808", "9e99", "inf", "NaN", "1e999", "", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = df.select(
        strict_number("t", "int").alias("i"),
        strict_number("t", "bigint").alias("b"),
        strict_number("t", "double").alias("d"),
    ).collect()
    ints = [r["i"] for r in got]
    bigs = [r["b"] for r in got]
    dbls = [r["d"] for r in got]
    assert ints == [443, 5, -1, 70000, 7] + [None] * 15
    assert bigs[10] is None and bigs[12] == 2147483648 and bigs[13] is None
    assert dbls[:5] == [443.0, 5.0, -1.0, 70000.0, 7.0]
    assert dbls[7] == 443.0 and dbls[8] == 120000.0 and dbls[14] == 9e99
    assert dbls[5] is None and dbls[6] is None and dbls[9] is None
    assert all(v is None for v in dbls[15:])


def test_routing_and_selection(spark):
    cases = [
        ("raw/vpn/a.csv", True, "vpn"),
        ("raw/vpn_2026-03-05.csv", True, "vpn"),
        ("raw/site-01/vpn/2026/03/05/a.csv", True, "vpn"),
        ("raw/vpn/firewall/a.csv", True, "firewall"),
        ("raw/vpc-flow/x/y.csv", True, "vpc-flow"),
        ("raw/VPN/a.csv", True, None),
        ("raw/dns/a.csv", True, None),
        ("processed/vpn/a.csv", False, "vpn"),
        ("raw/vpn/a.txt", False, "vpn"),
        ("raw/vpn/a.csv.tmp", False, "vpn"),
        ("tmp/raw/vpn/a.csv", False, "vpn"),
    ]
    df = spark.createDataFrame([(k,) for k, _, _ in cases], "k string")
    got = df.select(is_log_object("k"), route_source("k")).collect()
    assert [(r[0], r[1]) for r in got] == [(a, b) for _, a, b in cases]


def test_file_date(spark):
    cases = [
        ("raw/firewall/c/firewall_2026-03-05_00012.csv", "2026-03-05"),
        ("raw/site-02/vpn/2026/03/07/vpn_00001.csv", "2026-03-07"),
        ("raw/vpn_2026-03-05_c00_0001.csv", "2026-03-05"),
        ("raw/firewall/none.csv", None),
    ]
    df = spark.createDataFrame([(k,) for k, _ in cases], "k string")
    assert [r[0] for r in df.select(file_date("k")).collect()] == [b for _, b in cases]
