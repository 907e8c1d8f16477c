"""VPN usage over time: distinct users of any date range, and sessions open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclake.functions.timestamps import canonical_timestamp, log_day
from seclake.functions.vocabulary import SUCCESS

DAY = 86_400
#: Shorter or longer sessions are taken for logging errors.
SESSION_SECONDS = (60, 28_800)


def returning_users(vpn: DataFrame) -> DataFrame:
    """Daily summary of successful VPN users: (day, previous_day, users) counts the
    users of a day by the last day before on which they were active (null: none).

    An active user of a date range is counted exactly once: on their first day
    in it, whose previous day lies before the range. So distinct users of any
    range are a sum over this summary, however many users there are.
    """
    active = vpn.where((F.col("status") == SUCCESS) & F.col("user").isNotNull()).select("user", log_day("timestamp").alias("day"))
    days = active.where(F.col("day").isNotNull()).distinct()
    before = F.lag("day").over(Window.partitionBy("user").orderBy("day"))
    return days.select("day", before.alias("previous_day")).groupBy("day", "previous_day").agg(F.count(F.lit(1)).alias("users"))


def active_users_between(summary: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct users from `first_day` to `last_day`, both included, from the daily summary."""
    new = F.col("previous_day").isNull() | (F.col("previous_day") < first_day)
    return summary.where(F.col("day").between(first_day, last_day) & new).agg(F.coalesce(F.sum("users"), F.lit(0)).alias("active_users"))


def active_users_by_range(summary: DataFrame) -> DataFrame:
    """Distinct users of every range between two days of the summary.

    For each last day, a running total over previous days gives the users who
    were not active since a first day; for each first day, a running total over
    last days adds them up. The work is in proportion to the number of ranges.
    """
    days = summary.agg(F.collect_set("day").alias("days")).select(F.explode("days").alias("day"), "days")
    ranges = days.select("day", F.explode(F.filter("days", lambda d: d <= F.col("day"))).alias("at"))
    steps = summary.select("day", "previous_day", "users", F.lit(1).alias("kind"), F.col("previous_day").alias("at")).unionByName(
        ranges.select("day", "at", F.lit(0).alias("kind")), allowMissingColumns=True)
    so_far = Window.partitionBy("day").orderBy(F.asc_nulls_first("at"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    new = steps.select("day", F.col("at").alias("first_day"), "kind", F.coalesce(F.sum("users").over(so_far), F.lit(0)).alias("new")).where("kind = 0")
    up_to = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("first_day", F.col("day").alias("last_day"), F.sum("new").over(up_to).alias("active_users"))


def open_sessions(vpn: DataFrame, seconds: tuple[int, int] = SESSION_SECONDS) -> DataFrame:
    """Per gateway and day: sessions, the most open in one second, and the first such second.

    A session lasts from its end minus its duration to its end, which is no
    longer part of it. Openings and closings are counted by second before they are
    put in order, so a gateway has at most one row a second and day.
    """
    end = F.unix_seconds(F.to_timestamp(F.concat(canonical_timestamp("timestamp"), F.lit("Z"))))
    sessions = vpn.where((F.col("event_type") == "SESSION_END") & (F.col("status") == SUCCESS) & F.col("session_duration_sec").between(*seconds)).select(
        "vpn_gateway", end.alias("end"), (end - F.col("session_duration_sec")).alias("start")).where(F.col("end").isNotNull())
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY)))
    pieces = sessions.select("vpn_gateway", "start", "end", day.alias("day"))
    opens, closes = F.greatest("start", F.col("day") * DAY), F.least("end", (F.col("day") + 1) * DAY)
    changes = pieces.select("vpn_gateway", "day", F.inline(F.array(
        F.struct(opens.alias("at"), F.lit(1).alias("change")), F.struct(closes.alias("at"), F.lit(-1).alias("change")))))
    by_second = changes.groupBy("vpn_gateway", "day", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
    so_far = Window.partitionBy("vpn_gateway", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = by_second.select("vpn_gateway", "day", "at", "opened", F.sum("change").over(so_far).alias("open"))
    busiest = level.groupBy("vpn_gateway", "day").agg(F.sum("opened").alias("sessions"), F.max(F.struct("open", (-F.col("at")).alias("sooner"))).alias("top"))
    text = F.expr("CAST(timestampadd(SECOND, -top.sooner, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS STRING)")
    return busiest.select("vpn_gateway", F.expr("CAST(date_add(DATE'1970-01-01', CAST(day AS INT)) AS STRING)").alias("day"),
                          "sessions", F.col("top.open").alias("peak"), F.translate(text, " ", "T").alias("peak_at"))
