"""Batch jobs over a folder of landed tables, one function per result.

Every job takes a SparkSession and the folder holding the landed tables
(`object_events`, `ingest_state`, `firewall_raw`, `vpn_raw`, `vpc_flow_raw`,
one Parquet file each) and returns a lazy DataFrame. Reports read the typed
rows of each key's current version; profiles of the raw input read every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.operators import dashboards as D
from seclake.operators import measures as M
from seclake.operators import networks
from seclake.operators import normalize as N
from seclake.operators import profiling as P
from seclake.operators import quality as Q
from seclake.operators import reports as R
from seclake.operators import threats as T
from seclake.operators.vpn_usage import open_sessions
from seclake.plans.views import processed_rows, typed_rows
from seclake.schemas import SOURCE_NAMES
from seclake.sources import objects as O
from seclake.sources.tables import load_tables

# ---------------------------------------------------------------- listing


def select_input_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects the log jobs consider, one row per object version."""
    return O.input_objects(load_tables(spark, data_dir).object_events)


def route_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected key with the log source its path routes to, or null."""
    return O.route_objects(load_tables(spark, data_dir).object_events)


def skipped_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of selected keys that no log source claims."""
    return O.skipped_objects(load_tables(spark, data_dir).object_events)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version of each selected key that counts: its latest upload."""
    return O.current_version_table(load_tables(spark, data_dir).object_events)


def resume_ingest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current routed versions an earlier, stopped run did not finish."""
    t = load_tables(spark, data_dir)
    cand = O.routed_current_versions(t.object_events)
    done = t.ingest_state.select("object_key", "version_id")
    return cand.join(done, ["object_key", "version_id"], "left_anti").select(
        "object_key", "version_id", "source", "event_time"
    )


def header_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of each current routed file checked against its source's columns."""
    return Q.header_conformance(load_tables(spark, data_dir).object_events)


# ---------------------------------------------------------- normalisation


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's time text with its ISO 8601 rewrite."""
    return N.normalize_timestamps_long(load_tables(spark, data_dir).raw)


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's decision word with its unified spelling."""
    return N.normalize_actions_long(load_tables(spark, data_dir).raw)


def conform_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and declared field: rows and rows missing that field."""
    return N.field_missing_profile(load_tables(spark, data_dir).raw)


def flag_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows and rows flagged for a missing declared field."""
    return N.flag_counts(load_tables(spark, data_dir).raw)


def normalize_firewall(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """All firewall rows of every version, normalised."""
    return N.normalized_source(load_tables(spark, data_dir).raw, "firewall", run_time)


def normalize_vpn(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """All VPN rows of every version, normalised."""
    return N.normalized_source(load_tables(spark, data_dir).raw, "vpn", run_time)


def normalize_vpc_flow(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """All flow rows of every version, normalised."""
    return N.normalized_source(load_tables(spark, data_dir).raw, "vpc-flow", run_time)


def processed_firewall(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Processed firewall rows of current versions, as ingest writes them."""
    return processed_rows(load_tables(spark, data_dir), "firewall", run_time)


def typed_firewall(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Processed firewall rows with the table's column types."""
    return typed_rows(load_tables(spark, data_dir), "firewall", run_time)


def typed_vpn(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Processed VPN rows with the table's column types."""
    return typed_rows(load_tables(spark, data_dir), "vpn", run_time)


def typed_vpc_flow(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Processed flow rows with the table's column types."""
    return typed_rows(load_tables(spark, data_dir), "vpc-flow", run_time)


# ---------------------------------------------------------------- quality


def file_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every raw row within its file version."""
    return Q.file_row_numbers(load_tables(spark, data_dir).raw)


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issue log: every missing field of every current row."""
    return Q.quality_issues(load_tables(spark, data_dir))


def issue_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n issues of each file."""
    return Q.issue_sample(load_tables(spark, data_dir), n)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per current routed file version."""
    return Q.file_manifest(load_tables(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated before or after their file's date, per source and file date."""
    return P.late_rows(load_tables(spark, data_dir))


def issue_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows, flagged rows and missing fields per source and file date."""
    return P.issue_rate_by_day(Q.file_manifest(load_tables(spark, data_dir)))


def unparsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable time texts per source, with rows and files."""
    return P.unparsed_timestamps(load_tables(spark, data_dir))


def action_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw decision spellings per source with their unified form and counts."""
    return P.action_vocabulary(load_tables(spark, data_dir))


def numeric_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and numeric column, values that fail strict typing."""
    return P.numeric_cast_failures(load_tables(spark, data_dir))


# ---------------------------------------------------------------- reports


def _firewall(spark, data_dir):
    return typed_rows(load_tables(spark, data_dir), "firewall")


def _vpn(spark, data_dir):
    return typed_rows(load_tables(spark, data_dir), "vpn")


def _flow(spark, data_dir):
    return typed_rows(load_tables(spark, data_dir), "vpc-flow")


def top_blocked_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top source addresses by denied firewall connections."""
    return R.top_blocked_ips(_firewall(spark, data_dir), k)


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall events per hour and action."""
    return R.traffic_by_hour(_firewall(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top source addresses by bytes in both directions."""
    return R.top_talkers(_firewall(spark, data_dir), k)


def vpn_failed_auth(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top VPN users by failed logins."""
    return R.vpn_failed_auth(_vpn(spark, data_dir), k)


def vpn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPN session seconds and bytes per user and gateway."""
    return R.vpn_sessions(_vpn(spark, data_dir))


def vpc_rejected_ports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top destination ports by rejected cloud flows."""
    return R.vpc_rejected_ports(_flow(spark, data_dir), k)


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall events per hour and severity."""
    return R.severity_by_hour(_firewall(spark, data_dir))


def denied_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top source countries by denied firewall connections."""
    return R.denied_by_country(_firewall(spark, data_dir), k)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day firewall summary."""
    return R.daily_summary(_firewall(spark, data_dir))


def hourly_block_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour firewall events, denials and block rate."""
    return R.hourly_block_rate(_firewall(spark, data_dir))


def daily_top_blocked_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the top source addresses by denied connections."""
    return R.daily_top_blocked_ips(_firewall(spark, data_dir), k)


def denied_ports_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied traffic per destination port across firewall and flow logs."""
    t = load_tables(spark, data_dir)
    return R.denied_ports_all_sources(typed_rows(t, "firewall"), typed_rows(t, "vpc-flow"))


def failed_auth_by_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPN failed logins per source address, with distinct users tried."""
    return R.failed_auth_by_source_ip(_vpn(spark, data_dir))


def gateway_imbalance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day bytes through the two main VPN gateways and their imbalance."""
    return R.gateway_imbalance_by_day(_vpn(spark, data_dir))


# --------------------------------------------------------------- measures


def block_rate(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Block rate over a date range (all days when none is given)."""
    return M.block_rate(R.daily_summary_unsorted(_firewall(spark, data_dir)), start, end)


def _sessions(spark, data_dir):
    return R.vpn_sessions(_vpn(spark, data_dir))


def active_vpn_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a successful VPN event."""
    return M.active_vpn_users(_sessions(spark, data_dir))


def vpn_data_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful-event VPN bytes in decimal gigabytes."""
    return M.vpn_data_gb(_sessions(spark, data_dir))


def vpn_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful-event VPN session hours."""
    return M.vpn_session_hours(_sessions(spark, data_dir))


def failed_auth_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean failed logins over the failed-login report."""
    return M.failed_auth_avg(R.vpn_failed_auth(_vpn(spark, data_dir)))


def failed_auth_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report user's deviation from the mean failed logins."""
    return M.failed_auth_deviation(R.vpn_failed_auth(_vpn(spark, data_dir)))


def failed_auth_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar colour of each report user."""
    return M.failed_auth_color(R.vpn_failed_auth(_vpn(spark, data_dir)))


def failed_auth_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins, mean, deviation and colour for every user with a failure."""
    return M.failed_auth_all_users(R.vpn_failed_auth(_vpn(spark, data_dir), k=None))


def gateway_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user imbalance of bytes between the two main gateways."""
    return M.gateway_imbalance(_sessions(spark, data_dir))


def gateway_imbalance_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imbalance of all bytes between the two main gateways."""
    return M.gateway_imbalance_overall(_sessions(spark, data_dir))


# ------------------------------------------------------------- dashboards


def executive_kpis(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Executive page headline numbers for a date range."""
    return D.executive_kpis(R.daily_summary_unsorted(_firewall(spark, data_dir)), start, end)


def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-by-hour heatmap rows."""
    return D.severity_heatmap(R.severity_by_hour(_firewall(spark, data_dir)))


def vpn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPN page headline numbers."""
    vpn = _vpn(spark, data_dir)
    return D.vpn_kpis(R.vpn_sessions(vpn), R.vpn_failed_auth(vpn))


def key_findings(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Key findings: totals, block rate and each report's leader, over the rows
    whose day lies in [start, end] (all rows when no range is given)."""
    t = load_tables(spark, data_dir)
    firewall, vpn, flow = (M.select_days(typed_rows(t, s), start, end, "substring(timestamp, 1, 10)") for s in SOURCE_NAMES)
    return D.key_findings(firewall, R.vpn_failed_auth(vpn), flow)


def key_findings_by_day(spark: SparkSession, data_dir: str, start: str = "2026-03-08", end: str = "2026-03-14") -> DataFrame:
    """Key findings of one week, or of the days that a viewer picks."""
    return key_findings(spark, data_dir, start, end)


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's scalar measures as (measure, value) rows."""
    t = load_tables(spark, data_dir)
    fw, vpn = typed_rows(t, "firewall"), typed_rows(t, "vpn")
    return M.measure_table(R.daily_summary_unsorted(fw), R.vpn_sessions(vpn), R.vpn_failed_auth(vpn))



# ---------------------------------------------------------------- threats


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source address across the three logs, and which of them refuse it."""
    t = load_tables(spark, data_dir)
    return T.address_activity(*(typed_rows(t, s) for s in SOURCE_NAMES))


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each address's denied traffic probed per day."""
    t = load_tables(spark, data_dir)
    return T.port_scans(typed_rows(t, "firewall"), typed_rows(t, "vpc-flow"))


def logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful VPN logins that follow a burst of failed ones."""
    return T.logins_after_failures(_vpn(spark, data_dir))


def denied_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks from /32 to /8 that hold a hundredth of the denied traffic."""
    t = load_tables(spark, data_dir)
    return networks.denied_networks(typed_rows(t, "firewall"), typed_rows(t, "vpc-flow"))


def vpn_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most VPN sessions open at once per gateway and day."""
    return open_sessions(_vpn(spark, data_dir))


#: A successful VPN event has no reason for failure.
OPTIONAL_FIELDS = {"vpn": ("failure_reason",)}


def required_field_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that lack a field which they really need."""
    return Q.required_field_issues(load_tables(spark, data_dir), OPTIONAL_FIELDS)
