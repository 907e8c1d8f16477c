"""Security reports over typed log rows.

Each report is one aggregation over one processed table: a filter on the
unified decision word, a group-by with partial (map-side) aggregation, and an
ordering. Hot keys such as one source address holding a tenth of all
firewall rows are absorbed by the partial aggregate, so every shuffle carries
at most one row per key and task. Grouping keys are text exactly as logged
(case and white space significant) and null keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.functions.ratios import safe_ratio
from seclake.functions.timestamps import log_day
from seclake.functions.vocabulary import ALLOW, DENY, DROP, FAIL, RESET, SUCCESS
from seclake.operators.topk import sort_nulls_last, top_k, top_k_per_group

# Time buckets are text prefixes of the normalised timestamp, so unparsed
# values form buckets of their own instead of vanishing.
HOUR_CHARS = 13
DAY_CHARS = 10


def hour_of(ts: str = "timestamp") -> Column:
    return F.substring(F.col(ts), 1, HOUR_CHARS)


def day_of(ts: str = "timestamp") -> Column:
    return F.substring(F.col(ts), 1, DAY_CHARS)


def event_bytes() -> Column:
    """Bytes of a firewall event in both directions; null if either is null.

    `try_add` makes a pair that overflows BIGINT null (it adds nothing)
    instead of failing the whole job under ANSI mode.
    """
    return F.try_add(F.col("bytes_sent"), F.col("bytes_received"))


def top_blocked_ips(firewall: DataFrame, k: int = 10) -> DataFrame:
    """Source addresses with the most denied connections (DROP counts as DENY)."""
    counts = (
        firewall.where(F.col("action") == DENY)
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("blocked_count"))
    )
    return top_k(counts, "blocked_count", ["src_ip"], k)


def traffic_by_hour(firewall: DataFrame) -> DataFrame:
    """Events per hour and unified action, for the allowed-versus-blocked trend."""
    counts = (
        firewall.groupBy(hour_of().alias("hour"), "action")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return sort_nulls_last(counts, "hour", "action")


def top_talkers(firewall: DataFrame, k: int = 10) -> DataFrame:
    """Source addresses with the most bytes sent plus received, any action.

    A row with either byte count null adds nothing; a group with no complete
    row has a null total and ranks below every number.
    """
    totals = firewall.groupBy("src_ip").agg(F.sum(event_bytes()).alias("total_bytes"))
    return top_k(totals, "total_bytes", ["src_ip"], k)


def vpn_failed_auth(vpn: DataFrame, k: int | None = 10) -> DataFrame:
    """Users with the most failed logins (status FAIL after unification)."""
    counts = (
        vpn.where(F.col("status") == FAIL)
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("failed_attempts"))
    )
    return top_k(counts, "failed_attempts", ["user"], k)


def vpn_sessions(vpn: DataFrame) -> DataFrame:
    """Session seconds and bytes per user and gateway over successful events."""
    sums = (
        vpn.where(F.col("status") == SUCCESS)
        .groupBy("user", "vpn_gateway")
        .agg(
            F.sum("session_duration_sec").alias("total_session_sec"),
            F.sum("bytes_transferred").alias("total_bytes"),
        )
    )
    return sums.orderBy(F.desc_nulls_last("total_session_sec"), F.asc_nulls_last("user"),
                        F.asc_nulls_last("vpn_gateway"))


def vpc_rejected_ports(flow: DataFrame, k: int = 10) -> DataFrame:
    """Destination ports with the most rejected cloud flows (REJECT is DENY)."""
    counts = (
        flow.where(F.col("action") == DENY)
        .groupBy("dst_port")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )
    return top_k(counts, "rejected_count", ["dst_port"], k)


def severity_by_hour(firewall: DataFrame) -> DataFrame:
    """Events per hour and severity as logged, the heatmap's input."""
    counts = (
        firewall.groupBy(hour_of().alias("hour"), "severity")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return sort_nulls_last(counts, "hour", "severity")


def denied_by_country(firewall: DataFrame, k: int = 10) -> DataFrame:
    """Source countries with the most denied connections."""
    counts = (
        firewall.where(F.col("action") == DENY)
        .groupBy("country_src")
        .agg(F.count(F.lit(1)).alias("denied_count"))
    )
    return top_k(counts, "denied_count", ["country_src"], k)


def daily_summary_unsorted(firewall: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-day counts by action and byte totals, in one pass, unordered.

    `by` adds grouping columns ahead of the day, e.g. the file version for
    partial summaries that are later summed per day.
    """
    action = F.col("action")
    return firewall.groupBy(*(by or []), day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(action == ALLOW).alias("allowed"),
        F.count_if(action == DENY).alias("blocked"),
        # DROP is unified to DENY upstream, so this stays 0 on processed rows;
        # it is still counted so raw input shows its drops.
        F.count_if(action == DROP).alias("dropped"),
        F.count_if(action == RESET).alias("reset_count"),
        F.sum(event_bytes()).alias("total_bytes"),
    )


def daily_summary(firewall: DataFrame) -> DataFrame:
    """Per-day firewall summary: events, allowed, blocked, dropped, resets, bytes."""
    return sort_nulls_last(daily_summary_unsorted(firewall), "day")


def hourly_block_rate(firewall: DataFrame) -> DataFrame:
    """Per hour: events, denied events and their ratio."""
    counts = firewall.groupBy(hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("action") == DENY).alias("blocked"),
    )
    return sort_nulls_last(
        counts.withColumn("block_rate", safe_ratio(F.col("blocked"), F.col("total"))),
        "hour",
    )


def daily_top_blocked_ips(firewall: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the k source addresses with the most denied connections.

    Counting per (day, address) runs map-side first; ranking is two-staged
    (see `top_k_per_group`), so a busy day does not load one task.
    """
    counts = (
        firewall.where(F.col("action") == DENY)
        .groupBy(day_of().alias("day"), "src_ip")
        .agg(F.count(F.lit(1)).alias("blocked_count"))
    )
    ranked = top_k_per_group(counts, ["day"], "blocked_count", ["src_ip"], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "src_ip", "blocked_count").orderBy(
        F.asc_nulls_last("day"), "rank"
    )


def denied_ports_all_sources(firewall: DataFrame, flow: DataFrame) -> DataFrame:
    """Denied traffic per destination port across firewall and flow logs.

    Both inputs are stacked with an origin flag and counted in one
    aggregation, which avoids a full outer join of two aggregates.
    """
    stacked = (
        firewall.where(F.col("action") == DENY).select("dst_port", F.lit(1).alias("fw"), F.lit(0).alias("fl"))
        .unionByName(flow.where(F.col("action") == DENY).select("dst_port", F.lit(0).alias("fw"), F.lit(1).alias("fl")))
    )
    counts = stacked.groupBy("dst_port").agg(
        F.sum("fw").cast("bigint").alias("firewall_denied"),
        F.sum("fl").cast("bigint").alias("flow_denied"),
    )
    return counts.withColumn("total", F.col("firewall_denied") + F.col("flow_denied")).orderBy(
        F.desc("total"), F.asc_nulls_last("dst_port")
    )


def failed_auth_by_source_ip(vpn: DataFrame) -> DataFrame:
    """Failed VPN logins per source address: failures, distinct users tried
    and the first and last day with a readable time. Many users from one address suggests
    password spraying; many failures of one user suggests a typo or a
    locked account. Ordered by failures descending, then address.
    """
    day = log_day("timestamp")
    return (
        vpn.where(F.col("status") == FAIL)
        .groupBy("src_ip")
        .agg(
            F.count(F.lit(1)).alias("failed_attempts"),
            F.count_distinct("user").alias("users"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .orderBy(F.desc("failed_attempts"), F.asc_nulls_last("src_ip"))
    )


def gateway_imbalance_by_day(vpn: DataFrame) -> DataFrame:
    """Per day: successful-event bytes through each main gateway and their
    imbalance |a - b| / mean(a, b), to spot failover days."""
    gw = F.col("vpn_gateway")
    sums = vpn.where(F.col("status") == SUCCESS).groupBy(day_of().alias("day")).agg(
        F.coalesce(F.sum(F.when(gw == "vpn-gw-01", F.col("bytes_transferred"))), F.lit(0)).cast("bigint").alias("gw01_bytes"),
        F.coalesce(F.sum(F.when(gw == "vpn-gw-02", F.col("bytes_transferred"))), F.lit(0)).cast("bigint").alias("gw02_bytes"),
    )
    a, b = F.col("gw01_bytes"), F.col("gw02_bytes")
    return sort_nulls_last(sums.withColumn("imbalance", safe_ratio(F.abs(a - b), (a + b) / F.lit(2.0))), "day")


# The nine reports the dashboard loads, with their export names.
REPORT_EXPORT_NAMES = {
    "top_blocked_ips": "q1_top_blocked_ips.csv",
    "traffic_by_hour": "q2_traffic_by_hour.csv",
    "top_talkers": "q3_top_talkers.csv",
    "vpn_failed_auth": "q4_vpn_failed_auth.csv",
    "vpn_sessions": "q5_vpn_sessions.csv",
    "vpc_rejected_ports": "q6_vpc_rejected_ports.csv",
    "severity_by_hour": "q7_severity_by_hour.csv",
    "denied_by_country": "q8_denied_by_country.csv",
    "daily_summary": "q9_daily_summary.csv",
}


def nine_reports(firewall: DataFrame, vpn: DataFrame, flow: DataFrame) -> dict[str, DataFrame]:
    """The nine dashboard reports keyed by name."""
    return {
        "top_blocked_ips": top_blocked_ips(firewall),
        "traffic_by_hour": traffic_by_hour(firewall),
        "top_talkers": top_talkers(firewall),
        "vpn_failed_auth": vpn_failed_auth(vpn),
        "vpn_sessions": vpn_sessions(vpn),
        "vpc_rejected_ports": vpc_rejected_ports(flow),
        "severity_by_hour": severity_by_hour(firewall),
        "denied_by_country": denied_by_country(firewall),
        "daily_summary": daily_summary(firewall),
    }
