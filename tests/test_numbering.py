"""Skew-safe running totals and two-stage top-k against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seclake.operators.numbering import running_totals
from seclake.operators.topk import top_k_per_group


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # One hot file spanning many blocks, a few small ones, gaps in line numbers.
    for key, n in (("hot", 700), ("a", 3), ("b", 1), ("c", 40)):
        lines = sorted(rnd.sample(range(2, 5000), n))
        rows += [(key, ln, rnd.randint(0, 3)) for ln in lines]
    df = spark.createDataFrame(rows, "k string, line_no bigint, w int")
    got = running_totals(df, ["k"], "line_no", {"pos": F.lit(1), "cum": F.col("w")}, block_size=50)
    got = {(r["k"], r["line_no"]): (r["pos"], r["cum"]) for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        pos = cum = 0
        for _, ln, w in sorted(r for r in rows if r[0] == key):
            pos += 1
            cum += w
            expected[(key, ln)] = (pos, cum)
    assert got == expected


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"d{rnd.randint(0, 3)}", f"ip{rnd.randint(0, 60)}", rnd.randint(1, 5)) for _ in range(400)]
    rows.append(("d0", None, 99))
    df = spark.createDataFrame(rows, "day string, ip string, n int").groupBy("day", "ip").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["day"], "n", ["ip"], 5, salt_buckets=4).collect()
    got = sorted((r["day"], r["rank"], r["ip"], r["n"]) for r in got)
    totals = {}
    for d, ip, n in rows:
        totals[(d, ip)] = totals.get((d, ip), 0) + n
    expected = []
    for d in {k[0] for k in totals}:
        ranked = sorted(((n, ip) for (dd, ip), n in totals.items() if dd == d),
                        key=lambda t: (-t[0], t[1] is None, t[1] or ""))
        expected += [(d, i + 1, ip, n) for i, (n, ip) in enumerate(ranked[:5])]
    assert got == sorted(expected)
