"""Every batch job against its DuckDB statement, on sf0.01 and on the odd
tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from seclake.plans import batch, batch_sql
from tests.compare import assert_same, data_dir, duck

# job name -> (SQL constant, whether row order is part of the result)
CASES = {
    "select_input_objects": ("SELECT_INPUT_OBJECTS_SQL", False),
    "route_objects": ("ROUTE_OBJECTS_SQL", False),
    "current_versions": ("CURRENT_VERSIONS_SQL", False),
    "skipped_objects": ("SKIPPED_OBJECTS_SQL", False),
    "resume_ingest_list": ("RESUME_INGEST_SQL", False),
    "header_conformance": ("HEADER_CONFORMANCE_SQL", False),
    "normalize_timestamps": ("NORMALIZE_TIMESTAMPS_SQL", False),
    "normalize_actions": ("NORMALIZE_ACTIONS_SQL", False),
    "conform_fields": ("CONFORM_FIELDS_SQL", False),
    "flag_issues": ("FLAG_ISSUES_SQL", False),
    "file_row_numbers": ("FILE_ROW_NUMBERS_SQL", False),
    "quality_issues": ("QUALITY_ISSUES_SQL", False),
    "issue_sample": ("ISSUE_SAMPLE_SQL", False),
    "file_manifest": ("FILE_MANIFEST_SQL", False),
    "issue_rate_by_day": ("ISSUE_RATE_BY_DAY_SQL", False),
    "late_rows": ("LATE_ROWS_SQL", False),
    "unparsed_timestamps": ("UNPARSED_TIMESTAMPS_SQL", False),
    "action_vocabulary": ("ACTION_VOCABULARY_SQL", False),
    "numeric_cast_failures": ("NUMERIC_CAST_FAILURES_SQL", False),
    "top_blocked_ips": ("TOP_BLOCKED_IPS_SQL", True),
    "traffic_by_hour": ("TRAFFIC_BY_HOUR_SQL", True),
    "top_talkers": ("TOP_TALKERS_SQL", True),
    "vpn_failed_auth": ("VPN_FAILED_AUTH_SQL", True),
    "vpn_sessions": ("VPN_SESSIONS_SQL", True),
    "vpc_rejected_ports": ("VPC_REJECTED_PORTS_SQL", True),
    "severity_by_hour": ("SEVERITY_BY_HOUR_SQL", True),
    "denied_by_country": ("DENIED_BY_COUNTRY_SQL", True),
    "daily_summary": ("DAILY_SUMMARY_SQL", True),
    "hourly_block_rate": ("HOURLY_BLOCK_RATE_SQL", True),
    "daily_top_blocked_ips": ("DAILY_TOP_BLOCKED_IPS_SQL", True),
    "denied_ports_all_sources": ("DENIED_PORTS_ALL_SOURCES_SQL", False),
    "block_rate": ("BLOCK_RATE_SQL", False),
    "executive_kpis": ("EXECUTIVE_KPIS_SQL", False),
    "active_vpn_users": ("ACTIVE_VPN_USERS_SQL", False),
    "vpn_data_gb": ("VPN_DATA_GB_SQL", False),
    "vpn_session_hours": ("VPN_SESSION_HOURS_SQL", False),
    "failed_auth_avg": ("FAILED_AUTH_AVG_SQL", False),
    "failed_auth_deviation": ("FAILED_AUTH_DEVIATION_SQL", False),
    "failed_auth_color": ("FAILED_AUTH_COLOR_SQL", False),
    "failed_auth_all_users": ("FAILED_AUTH_ALL_USERS_SQL", False),
    "gateway_imbalance": ("GATEWAY_IMBALANCE_SQL", False),
    "gateway_imbalance_overall": ("GATEWAY_IMBALANCE_OVERALL_SQL", False),
    "severity_heatmap": ("SEVERITY_HEATMAP_SQL", True),
    "vpn_kpis": ("VPN_KPIS_SQL", False),
    "key_findings": ("KEY_FINDINGS_SQL", False),
    "key_findings_by_day": ("KEY_FINDINGS_BY_DAY_SQL", False),
    "address_activity": ("ADDRESS_ACTIVITY_SQL", False),
    "port_scans": ("PORT_SCANS_SQL", False),
    "logins_after_failures": ("LOGINS_AFTER_FAILURES_SQL", False),
    "denied_networks": ("DENIED_NETWORKS_SQL", False),
    "vpn_concurrency": ("VPN_CONCURRENCY_SQL", False),
    "required_field_issues": ("REQUIRED_FIELD_ISSUES_SQL", False),
    "failed_auth_by_source_ip": ("FAILED_AUTH_BY_SOURCE_IP_SQL", True),
    "gateway_imbalance_by_day": ("GATEWAY_IMBALANCE_BY_DAY_SQL", True),
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {f: duck(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, cons, job, folder):
    const, ordered = CASES[job]
    df = getattr(batch, job)(spark, data_dir(folder))
    assert_same(df, cons[folder], getattr(batch_sql, const), ordered=ordered)


RUN = "2026-04-09T00:00:00"
NORMALIZE_JOBS = {"firewall": "normalize_firewall", "vpn": "normalize_vpn", "vpc-flow": "normalize_vpc_flow"}
TYPED_JOBS = {"firewall": "typed_firewall", "vpn": "typed_vpn", "vpc-flow": "typed_vpc_flow"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("source", sorted(NORMALIZE_JOBS))
def test_normalized_tables_match_sql(spark, cons, source, folder):
    df = getattr(batch, NORMALIZE_JOBS[source])(spark, data_dir(folder), RUN)
    assert_same(df, cons[folder], batch_sql.normalized_source_sql(source, RUN))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("source", sorted(TYPED_JOBS))
def test_typed_tables_match_sql(spark, cons, source, folder):
    df = getattr(batch, TYPED_JOBS[source])(spark, data_dir(folder), RUN)
    assert_same(df, cons[folder], batch_sql.typed_source_sql(source, RUN))
