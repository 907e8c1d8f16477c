"""Reports that look for attackers: addresses refused in several logs, probes of
many ports or hosts, and logins that follow a burst of failures.

Inputs are typed log rows. Text is compared exactly as logged, repeated lines
count each time, and no report has a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.functions.timestamps import canonical_timestamp, log_day
from seclake.functions.vocabulary import DENY, FAIL, SUCCESS

BURST_SECONDS = 3600
MIN_FAILURES = 3


def address_activity(firewall: DataFrame, vpn: DataFrame, flow: DataFrame) -> DataFrame:
    """Events and refusals of every source address in each log, how many logs
    refused it, and its first and last readable time.

    The logs are stacked and counted in one aggregation, so an address that
    holds much of the traffic shrinks to one row a task before the shuffle.
    """
    denied = F.col("action") == DENY
    failed = F.col("status") == FAIL

    def part(df: DataFrame, source: str, refused, user) -> DataFrame:
        return df.where("src_ip <> '-'").select(
            "src_ip", F.lit(source).alias("log"), F.coalesce(refused, F.lit(False)).alias("refused"),
            user.alias("user"), canonical_timestamp("timestamp").alias("time"))

    nobody = F.lit(None).cast("string")
    rows = (part(firewall, "firewall", denied, nobody)
            .unionByName(part(vpn, "vpn", failed, F.when(failed, F.col("user"))))
            .unionByName(part(flow, "flow", denied, nobody)))
    of = lambda log: F.col("log") == log
    counts = rows.groupBy("src_ip").agg(
        F.count_if(of("firewall")).alias("firewall_events"),
        F.count_if(of("firewall") & F.col("refused")).alias("firewall_denied"),
        F.count_if(of("vpn")).alias("vpn_events"),
        F.count_if(of("vpn") & F.col("refused")).alias("failed_logins"),
        F.count_distinct("user").alias("users_failed"),
        F.count_if(of("flow")).alias("flow_events"),
        F.count_if(of("flow") & F.col("refused")).alias("flow_denied"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    refusing = sum(((F.col(c) > 0).cast("int") for c in ("firewall_denied", "failed_logins", "flow_denied")), F.lit(0))
    return counts.select(*counts.columns[:8], refusing.alias("denying_sources"), "first_seen", "last_seen")


def port_scans(firewall: DataFrame, flow: DataFrame) -> DataFrame:
    """Per day and source address: denied rows, the most ports denied at one
    host and the most hosts denied at one port.

    Rows are first reduced to distinct targets; grouping sets then count them
    per host and per port in one shuffle. Rows without a host or port count
    only as denied, unreadable times form a day of their own (null).
    """
    columns = [log_day("timestamp").alias("day"), "src_ip", "dst_ip", "dst_port"]
    part = lambda df: df.where((F.col("action") == DENY) & F.col("src_ip").isNotNull()).select(*columns)
    targets = part(firewall).unionByName(part(flow)).groupBy("day", "src_ip", "dst_ip", "dst_port").agg(F.count(F.lit(1)).alias("n"))
    whole = F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull()
    targets = targets.select("day", "src_ip", "dst_ip", "dst_port", "n", whole.cast("int").alias("whole"))
    sides = targets.groupingSets(
        [["day", "src_ip", "dst_ip"], ["day", "src_ip", "dst_port"]], "day", "src_ip", "dst_ip", "dst_port"
    ).agg(F.grouping("dst_port").alias("per_host"), F.sum("whole").alias("width"), F.sum("n").alias("n"))
    per_host = F.col("per_host") == 1
    return sides.groupBy("day", "src_ip").agg(
        F.sum(F.when(per_host, F.col("n"))).alias("denied"),
        F.max(F.when(per_host, F.col("width"))).alias("ports_on_one_host"),
        F.max(F.when(~per_host, F.col("width"))).alias("hosts_on_one_port"),
    )


def logins_after_failures(vpn: DataFrame, seconds: int = BURST_SECONDS, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Successful logins with at least `min_failures` failures of the same user
    in the `seconds` before, the sign of a guessed password.

    Failures and logins are first reduced to one row per user, second and
    address, then meet in time slots of the window's length; a failure counts
    in its own slot and the next. So no task holds all rows of a busy user.
    """
    time = F.unix_seconds(F.to_timestamp(F.concat(canonical_timestamp("timestamp"), F.lit("Z"))))
    rows = vpn.withColumn("at", time).where(F.col("at").isNotNull() & F.col("user").isNotNull())
    logins = rows.where((F.col("event_type") == "AUTH_SUCCESS") & (F.col("status") == SUCCESS)).select(
        "object_key", "line_no", "user", "timestamp", "src_ip", "at")
    slot = F.floor(F.col("at") / seconds)
    failures = rows.where(F.col("status") == FAIL).groupBy("user", "at", F.col("src_ip").alias("from")).agg(F.count(F.lit(1)).alias("n"))
    failures = failures.select("user", F.col("at").alias("failed_at"), "from", "n", F.explode(F.array(slot, slot + 1)).alias("slot"))
    moments = logins.select("user", "at", "src_ip", slot.alias("slot")).distinct()
    before = F.col("at") - F.col("failed_at")
    bursts = (
        moments.join(failures, ["user", "slot"]).where((before > 0) & (before <= seconds))
        .groupBy("user", "at", "src_ip")
        .agg(F.sum("n").alias("failures"), F.count_distinct("from").alias("addresses"),
             F.coalesce(F.bool_or(F.col("from") == F.col("src_ip")), F.lit(False)).alias("same_address"))
        .where(F.col("failures") >= min_failures)
        .withColumnRenamed("src_ip", "address")
    )
    return logins.join(bursts, ["user", "at"]).where(F.col("src_ip").eqNullSafe(F.col("address"))).select(
        "object_key", "line_no", "user", "timestamp", "src_ip", "failures", "addresses", "same_address")
