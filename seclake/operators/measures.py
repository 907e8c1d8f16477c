"""Dashboard measures: scalars and per-user values computed from reports.

Measures read reports, not logs, and ratios are fractions (0.462, not 46.2).
A measure's filter context is explicit: a date range for the block rate, all
rows otherwise. Every measure returns a DataFrame of one row (or one row per
user), so it composes lazily with the report that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.functions.ratios import safe_ratio

# Bar colours of the failed-login chart: at or above the average, below it.
ABOVE_AVERAGE_COLOR = "#FF4D4F"
BELOW_AVERAGE_COLOR = "#7DD3FC"

# The two gateways whose traffic balance the VPN page tracks.
PRIMARY_GATEWAY = "vpn-gw-01"
SECONDARY_GATEWAY = "vpn-gw-02"


def select_days(rows: DataFrame, start: str | None = None, end: str | None = None, day: str = "day") -> DataFrame:
    """Rows whose day text (the expression `day`) lies in [start, end], both included.

    Without a range every row counts, unparsed and null days included.
    """
    if start is not None:
        rows = rows.where(F.expr(day) >= F.lit(start))
    if end is not None:
        rows = rows.where(F.expr(day) <= F.lit(end))
    return rows


def block_rate(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Blocked over all firewall events in the range; 0.0 when there are none."""
    sums = select_days(daily, start, end).agg(
        F.coalesce(F.sum("blocked"), F.lit(0)).cast("bigint").alias("blocked"),
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias("total_events"),
    )
    return sums.select(
        safe_ratio(F.col("blocked"), F.col("total_events")).alias("block_rate"),
        "blocked",
        "total_events",
    )


def _active_users() -> Column:
    return F.count_distinct("user").alias("active_users")


def _data_gb() -> Column:
    return (F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("double") / F.lit(1e9)).alias("data_gb")


def _session_hours() -> Column:
    return (F.coalesce(F.sum("total_session_sec"), F.lit(0)).cast("double") / F.lit(3600.0)).alias("session_hours")


def session_totals(sessions: DataFrame) -> DataFrame:
    """Every scalar that the session report gives, in one aggregate: active
    users, data GB, session hours and the gateway sums with their imbalance."""
    return _imbalance(sessions.agg(_active_users(), _data_gb(), _session_hours(), *_gateway_bytes()))


def active_vpn_users(sessions: DataFrame) -> DataFrame:
    """Distinct non-null users with a successful VPN event."""
    return sessions.agg(_active_users())


def vpn_data_gb(sessions: DataFrame) -> DataFrame:
    """Successful-event VPN bytes in decimal gigabytes (1e9 bytes)."""
    return sessions.agg(_data_gb())


def vpn_session_hours(sessions: DataFrame) -> DataFrame:
    """Successful-event VPN session time in hours."""
    return sessions.agg(_session_hours())


def failed_auth_avg(failed: DataFrame) -> DataFrame:
    """Mean failed logins over the failed-login report's rows; 0.0 if empty.

    The report holds only its top users, so this is the mean over them,
    whatever user filter a viewer applies.
    """
    return failed.agg(F.coalesce(F.avg("failed_attempts"), F.lit(0.0)).alias("failed_auth_avg"))


def _with_mean_deviation(failed: DataFrame, mean_col: str) -> DataFrame:
    """Attach the all-rows mean and each row's fractional deviation from it.

    The mean is a single-row aggregate joined back to every row; that side
    has one row by construction, so broadcasting it is size-bounded.
    """
    mean = failed.agg(F.coalesce(F.avg("failed_attempts"), F.lit(0.0)).alias(mean_col))
    return (
        failed.crossJoin(F.broadcast(mean))
        .withColumn(
            "deviation",
            safe_ratio(F.col("failed_attempts") - F.col(mean_col), F.col(mean_col)),
        )
    )


def failed_auth_deviation(failed: DataFrame) -> DataFrame:
    """Each report user's failed logins as a fraction above (or below) the mean."""
    return _with_mean_deviation(failed, "_mean").select("user", "failed_attempts", "deviation")


def deviation_color(deviation: Column) -> Column:
    return F.when(deviation >= 0, F.lit(ABOVE_AVERAGE_COLOR)).otherwise(F.lit(BELOW_AVERAGE_COLOR))


def failed_auth_color(failed: DataFrame) -> DataFrame:
    """Bar colour per report user: red at or above the mean, else blue."""
    return failed_auth_deviation(failed).select("user", deviation_color(F.col("deviation")).alias("color"))


def failed_auth_all_users(failed_all: DataFrame) -> DataFrame:
    """Failed logins, mean, deviation and colour for every user with a failure.

    `failed_all` is the failed-login report without its top-k limit.
    """
    return _with_mean_deviation(failed_all, "mean").select(
        "user", "failed_attempts", "mean", "deviation",
        deviation_color(F.col("deviation")).alias("color"),
    )


def _gateway_bytes() -> list[Column]:
    gw = F.col("vpn_gateway")
    return [
        F.coalesce(F.sum(F.when(gw == gateway, F.col("total_bytes"))), F.lit(0)).cast("bigint").alias(name)
        for name, gateway in (("gw01_bytes", PRIMARY_GATEWAY), ("gw02_bytes", SECONDARY_GATEWAY))
    ]


def _imbalance(df: DataFrame) -> DataFrame:
    a, b = F.col("gw01_bytes"), F.col("gw02_bytes")
    return df.withColumn("imbalance", safe_ratio(F.abs(a - b), (a + b) / F.lit(2.0)))


def gateway_imbalance(sessions: DataFrame) -> DataFrame:
    """Per user: bytes through each main gateway and |a - b| / mean(a, b).

    Other gateways and other spellings are ignored; a user seen on one of
    the two only gets 2.0, and 0.0 when both are 0.
    """
    return _imbalance(sessions.groupBy("user").agg(*_gateway_bytes())).select("user", "gw01_bytes", "gw02_bytes", "imbalance")


def gateway_imbalance_overall(sessions: DataFrame) -> DataFrame:
    """The same imbalance over every user at once (not an average of users)."""
    return _imbalance(sessions.agg(*_gateway_bytes())).select("gw01_bytes", "gw02_bytes", "imbalance")


def measure_table(daily: DataFrame, sessions: DataFrame, failed: DataFrame) -> DataFrame:
    """The scalar measures as (measure, value) rows, all DOUBLE."""
    row = (
        block_rate(daily).select(F.col("block_rate").alias("block_rate"))
        .crossJoin(session_totals(sessions))
        .crossJoin(failed_auth_avg(failed))
    )
    names = {
        "block_rate": "block_rate",
        "active_vpn_users": "active_users",
        "vpn_data_gb": "data_gb",
        "vpn_session_hours": "session_hours",
        "failed_auth_avg": "failed_auth_avg",
        "gateway_imbalance_overall": "imbalance",
    }
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value"))
        for m, c in names.items()
    ])))
