"""The raw CSV reader on hand-written files (made-up log lines): headers
bound by name, quoting, line endings and odd lines."""

from __future__ import annotations

import os

from seclake.schemas import VPN_FIELDS
from seclake.plans.ingest import ingest_folder, processed_fields
from seclake.sources import lake as L

BOM = "\ufeff"  # byte-order mark


def _write(root: str, key: str, text: str, newline: str = "\n") -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_a_folder_is_ingested_and_replaced(spark, tmp_path, scratch):
    header = ",".join(VPN_FIELDS)
    row = "2026-03-01 10:00:00,d1,AUTH_FAIL,ann,1.1.1.1,vpn-gw-01,password,0,0,fail,timeout"
    keys = ("raw/vpn/a b+é%20.csv", "raw/site-1/vpn/c.csv", "raw/vpn/nothing.csv", "raw/dns/d.csv", "tmp/vpn/e.csv")
    for key, text in zip(keys, (f"{header}\n{row}\n{row}\n", f"{header}\n{row}\n", f"{header}\n", "a,b\n1,2\n", f"{header}\n{row}\n")):
        _write(str(tmp_path), key, text)
    lake = L.Lake(f"{scratch}/lake", f"folder_{os.path.basename(scratch).replace('-', '_')}")
    L.register_lake(spark, lake)
    counts = lambda: {r["object_key"]: r["count"] for r in processed_fields(spark, lake).groupBy("object_key").count().collect()}
    for _ in range(2):
        ingest_folder(spark, str(tmp_path), lake)
        assert counts() == {keys[0]: 2, keys[1]: 1}
    assert {r["object_key"]: r["record_count"] for r in L.read_manifest(spark, lake).collect()} == {keys[0]: 2, keys[1]: 1, keys[2]: 0}
    assert [r["object_key"] for r in L.read_skipped(spark, lake).collect()] == [keys[3]]
    _write(str(tmp_path), keys[0], f"{header}\n")
    ingest_folder(spark, str(tmp_path), lake)
    assert counts() == {keys[1]: 1}
