"""Tables that jobs store for later questions: all events, and VPN users by day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seclake.operators.curated import events_of_address
from seclake.operators.vpn_usage import active_users_between
from seclake.plans import batch_sql, curated, vpn_usage
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_and_searches_match_sql(spark, folder):
    con = duck(data_dir(folder))
    for _ in range(2):  # The second run replaces the first one's rows.
        assert_same(curated.curated_events(spark, data_dir(folder)), con, batch_sql.CURATED_EVENTS_SQL)
    assert_same(curated.address_search(spark, data_dir(folder)), con, batch_sql.ADDRESS_SEARCH_SQL)


def test_a_search_skips_most_events(spark, scratch):
    events = spark.range(400_000).selectExpr(
        "'firewall' AS source", "'k' AS object_key", "id AS line_no", "concat('2026-03-0', id % 2 + 1) AS day", "'t' AS timestamp", "'d' AS device", "'u' AS user",
        "concat('10.', id % 200, '.', id % 251, '.1') AS src_ip", "concat('11.1.', id % 8, '.', id % 9) AS dst_ip", "1 AS dst_port", "'TCP' AS protocol",
        "'DENY' AS decision", "id AS bytes", "false AS _has_issues").repartition(4)
    rare = events.limit(1).selectExpr("* EXCEPT (dst_ip)", "'9.9.9.9' AS dst_ip")
    curated.write_events(events.unionByName(rare), "search_test_events", f"{scratch}/events")

    def read(address):
        found = events_of_address(spark.table("search_test_events"), address)
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    found, opened = read("10.7.7.1")
    assert found == events.where("src_ip = '10.7.7.1'").count() > 0 and opened < 200_000
    found, opened = read("9.9.9.9")
    assert found == 1 and opened < 200_000
    assert read("8.8.8.8") == (0, 0)


def test_a_large_day_is_sorted_by_several_tasks(spark, scratch):
    """All events are of one day and one address; a task sorts about as much as adaptive execution aims for."""
    events = spark.range(400_000).repartition(40).selectExpr(
        "'firewall' AS source", "'k' AS object_key", "id AS line_no", "'2026-03-01' AS day", "'t' AS timestamp", "uuid() AS device", "'u' AS user",
        "'10.0.0.1' AS src_ip", "'11.0.0.1' AS dst_ip", "1 AS dst_port", "'TCP' AS protocol", "'DENY' AS decision", "id AS bytes", "false AS _has_issues")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        curated.write_events(events, "large_day_events", f"{scratch}/large_day")
    finally:
        spark.conf.set(key, before)
    stored = spark.table("large_day_events").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in stored) == 400_000 and max(r["count"] for r in stored) < 40_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_users_of_every_range_match_sql(spark, folder):
    con = duck(data_dir(folder))
    assert_same(vpn_usage.users_by_range(spark, data_dir(folder)), con, batch_sql.ACTIVE_USERS_BY_RANGE_SQL)
    first, last, users = con.execute(batch_sql.ACTIVE_USERS_BY_RANGE_SQL + " ORDER BY 1, 2 DESC LIMIT 1 OFFSET 5").fetchone()
    summary = vpn_usage.write_summary(spark, data_dir(folder))
    assert active_users_between(summary, first, last).first()[0] == users
    assert active_users_between(summary, "2030-01-01", "2030-12-31").first()[0] == 0
