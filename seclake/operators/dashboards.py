"""Dashboard pages: the datasets behind the executive, threat and VPN pages.

Each page dataset is built from reports and measures, so one refresh plans
report, measure and page together with no intermediate files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.functions.ratios import safe_ratio
from seclake.functions.sqltext import ident
from seclake.functions.vocabulary import DENY
from seclake.operators import measures as M
from seclake.operators.reports import event_bytes

# Severity levels in heatmap column order.
SEVERITY_LEVELS = ("low", "medium", "high", "critical")


def executive_kpis(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Total events, blocked events and block rate over a date range."""
    return M.block_rate(daily, start, end).select("total_events", "blocked", "block_rate")


def severity_heatmap(severity_by_hour: DataFrame) -> DataFrame:
    """One row per hour with counts for each lower-case severity level.

    Other spellings and null severities fill no column but keep their hour.
    Conditional sums (a pivot with fixed levels) need no distinct-value scan.
    """
    sev = F.col("severity")
    return (
        severity_by_hour.groupBy("hour")
        .agg(*[
            F.coalesce(F.sum(F.when(sev == F.lit(level), F.col("total"))), F.lit(0)).cast("bigint").alias(level)
            for level in SEVERITY_LEVELS
        ])
        .orderBy(F.asc_nulls_last("hour"))
    )


def vpn_kpis(sessions: DataFrame, failed: DataFrame) -> DataFrame:
    """Active users, failed logins of the report's users, data GB, session hours."""
    failed_total = failed.agg(F.coalesce(F.sum("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"))
    return M.session_totals(sessions).crossJoin(failed_total).select(
        "active_users", "failed_attempts", "data_gb", "session_hours"
    )


def _leader(key: str, metric: str, only: str = "true") -> Column:
    """The rank-one row as (subject, value): largest `metric` (nulls below
    every number), ties broken by `key` ascending with null last; null when no
    row satisfies `only`. An aggregate with a partial step, so it never sorts a
    whole group.
    """
    k, m = ident(key), ident(metric)
    return F.expr(
        f"min_by(named_struct('subject', CAST({k} AS STRING), 'value', CAST({m} AS DOUBLE)), "
        f"named_struct('m_null', {m} IS NULL, 'm', -{m}, 'k_null', {k} IS NULL, 'k', {k})) FILTER (WHERE {only})"
    )


def _total(value: Column, rows: Column) -> Column:
    """(null, value), or null when `rows` is not above zero."""
    return F.when(rows > 0, F.struct(F.lit(None).cast("string").alias("subject"), value.cast("double").alias("value")))


def _findings(df: DataFrame, **metrics: Column) -> DataFrame:
    """One aggregate over `df`, unpacked to (metric, subject, value) rows;
    metrics that are null have none."""
    found = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("found")) for name in metrics])
    rows = df.agg(*[column.alias(name) for name, column in metrics.items()]).select(
        F.inline(F.filter(found, lambda row: row["found"].isNotNull())))
    return rows.select("metric", "found.subject", "found.value")


def _failed_findings(failed: DataFrame) -> DataFrame:
    return _findings(
        failed,
        top_failed_user=_leader("user", "failed_attempts"),
        total_failed_auth=_total(F.sum("failed_attempts"), F.count(F.lit(1))),
    )


def key_findings(firewall: DataFrame, vpn_failed: DataFrame, flow: DataFrame) -> DataFrame:
    """Headline findings: totals, block rate and each report's leader.

    Each input is scanned once. For the firewall, a GROUPING SETS aggregate
    over (src_ip), (country_src) and () counts denials, bytes and events per
    group, and one more aggregate takes every finding from its grouping set.
    `vpn_failed` is the failed-login report (its top users); `flow` holds
    typed flow rows. A metric whose report would be empty has no row.
    """
    deny = F.col("action") == DENY
    sets = firewall.groupingSets([["src_ip"], ["country_src"], []], "src_ip", "country_src").agg(
        F.grouping_id().alias("g"),
        F.count_if(deny).alias("denied"),
        F.sum(event_bytes()).alias("bytes"),
        F.count(F.lit(1)).alias("events"),
    )
    overall = lambda column: F.sum(F.when(F.col("g") == 3, F.col(column)))
    rejected = flow.where(F.col("action") == DENY).groupBy("dst_port").agg(F.count(F.lit(1)).alias("n"))
    return (
        _findings(
            sets,
            total_events=_total(overall("events"), overall("events")),
            block_rate=_total(safe_ratio(overall("denied"), overall("events")), overall("events")),
            top_blocked_ip=_leader("src_ip", "denied", "g = 1 AND denied > 0"),
            top_denied_country=_leader("country_src", "denied", "g = 2 AND denied > 0"),
            top_talker=_leader("src_ip", "bytes", "g = 1"),
        )
        .unionByName(_findings(rejected, top_rejected_port=_leader("dst_port", "n")))
        .unionByName(_failed_findings(vpn_failed))
    )


def key_findings_from_reports(
    daily: DataFrame,
    top_blocked: DataFrame,
    denied_country: DataFrame,
    rejected_ports: DataFrame,
    failed: DataFrame,
    talkers: DataFrame,
) -> DataFrame:
    """Key findings from already computed reports (for example the exported
    files): totals from the daily summary and each report's leader."""
    days = F.count(F.lit(1))
    rows = [
        _findings(
            daily,
            total_events=_total(F.sum("total_events"), days),
            block_rate=_total(safe_ratio(F.sum("blocked"), F.sum("total_events")), days),
        ),
        _findings(top_blocked, top_blocked_ip=_leader("src_ip", "blocked_count")),
        _findings(denied_country, top_denied_country=_leader("country_src", "denied_count")),
        _findings(rejected_ports, top_rejected_port=_leader("dst_port", "rejected_count")),
        _failed_findings(failed),
        _findings(talkers, top_talker=_leader("src_ip", "total_bytes")),
    ]
    return reduce(DataFrame.unionByName, rows)
