"""Physical-plan checks: the plans stay in the JVM, shuffle only where an
aggregation or numbering needs it, and push work into the Parquet scan."""

from __future__ import annotations

import pytest

from seclake.operators.normalize import normalize_table
from seclake.plans import batch
from seclake.schemas import FIREWALL
from seclake.sources.tables import load_tables
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [
    "top_blocked_ips", "traffic_by_hour", "top_talkers", "vpn_failed_auth", "vpn_sessions",
    "vpc_rejected_ports", "severity_by_hour", "denied_by_country", "daily_summary", "key_findings",
    "quality_issues", "file_manifest", "file_row_numbers", "late_rows", "numeric_cast_failures",
    "daily_top_blocked_ips", "header_conformance", "normalize_timestamps", "failed_auth_all_users",
]


@pytest.mark.parametrize("job", ALL_BATCH)
def test_no_python_in_plan(spark, job):
    text = plan_text(getattr(batch, job)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), job


def test_normalisation_is_one_stage(spark):
    raw = load_tables(spark, data_dir("sf0.001")).raw_for(FIREWALL)
    text = plan_text(normalize_table(raw, FIREWALL, "2026-04-09T00:00:00"))
    assert "Exchange" not in text and text.startswith("*(1) Project")


def test_report_scan_is_pruned_and_filtered(spark):
    df = batch.top_blocked_ips(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    scan = [line for line in text.splitlines() if "firewall_raw" in line][0]
    assert "PushedFilters: [" in scan and "StringEndsWith(object_key,.csv)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema.startswith("struct<object_key:string,version_id:string,action:string,src_ip:string>")
    # The partial aggregate runs before the shuffle.
    assert text.index("partial_count") > text.index("Exchange hashpartitioning(src_ip")
    # Only rows of current versions stay.
    assert "LeftSemi" in text
    assert text.count("Exchange hashpartitioning(object_key") == text.count("hashpartitioning(object_key")


@pytest.mark.parametrize("job, table, most", [
    ("key_findings", "firewall_raw", 1), ("key_findings", "vpn_raw", 1), ("vpn_kpis", "vpn_raw", 2), ("measures", "vpn_raw", 2),
])
def test_tables_are_not_scanned_again(spark, job, table, most):
    text = plan_text(getattr(batch, job)(spark, data_dir("sf0.001")))
    assert sum("FileScan" in line and table in line for line in text.splitlines()) <= most
