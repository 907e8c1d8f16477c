"""Log files that land, change and are emptied in a folder, with stops between,
and damaged files. All log lines are made up; some are damaged on purpose."""

from __future__ import annotations

import os
import time
import uuid

from seclake.plans.ingest import ingest_folder, open_lake, processed_fields
from seclake.schemas import FIREWALL_FIELDS, VPN_FIELDS
from seclake.sources import lake as L

HEADER = ",".join(VPN_FIELDS)
ROW = "2026-03-01 10:00:00,d1,AUTH_FAIL,{},1.1.1.1,vpn-gw-01,password,0,0,fail,timeout"


def _write(root, key, *lines):
    path = os.path.join(str(root), key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(b"".join((line if isinstance(line, bytes) else line.encode()) + b"\n" for line in lines))


def _users(spark, lake):
    found = {}
    for r in processed_fields(spark, lake).collect():
        found.setdefault(r.object_key, []).append(r.fields[3])
    return {key: sorted(users) for key, users in found.items()}


def test_damaged_rows_are_ingested_and_reported(spark, tmp_path):
    lake = open_lake(spark, str(tmp_path), f"damaged_{uuid.uuid4().hex[:8]}")
    a, wide = "raw/vpn/a.csv", "raw/firewall/wide.csv"
    cut = ROW.format("dee").rsplit(",", 2)[0]
    _write(tmp_path, a, HEADER, ROW.format("ann"), ROW.format("bob") + ",x", "", cut, ROW.format('"a, ""b""\nc"'),
           ROW.format("e").encode().replace(b"timeout", b'"\xfft\xe2\x82, \xc3\xa9"'), ROW.format("�"), ROW.format('5" disk'))
    _write(tmp_path, wide, ",".join([*(f"extra{i}" for i in range(300)), *FIREWALL_FIELDS]), ",".join(["0"] * 300 + [f"v{i}" for i in range(15)]))
    ingest_folder(spark, str(tmp_path), lake)
    rows = {(r.object_key, r.row_num): r.fields for r in processed_fields(spark, lake).collect()}
    assert [rows[a, n][3] for n in range(1, 8)] == ["ann", "bob", "dee", 'a, "b"\nc', "e", "�", '5" disk']
    assert rows[a, 3][-2:] == [None, None] and rows[a, 5][-1] == "�t�, é"
    assert rows[wide, 1][3:] == [f"v{i}" for i in range(3, 15)] and len(rows) == 8
    report = lambda: sorted(tuple(r) for r in L.read_damaged(spark, lake).select("object_key", "row_num", "header_fields", "row_fields", "bad_utf8").collect())
    assert report() == [(a, 2, 11, 12, False), (a, 3, 11, 9, False), (a, 5, 11, 11, True)]
    _write(tmp_path, a, HEADER, ROW.format("repaired"))
    ingest_folder(spark, str(tmp_path), lake, only_changed=True)
    assert report() == []
