"""Distinct VPN users of any date range, from a stored daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seclake.operators.vpn_usage import active_users_by_range, returning_users
from seclake.plans.views import typed_rows
from seclake.session import workspace
from seclake.sources.tables import load_tables


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary of VPN users and open it: a row for two days at most, whatever the number of users."""
    path = workspace(spark, data_dir, "active_users", "summary")
    returning_users(typed_rows(load_tables(spark, data_dir), "vpn")).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def users_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active VPN users for every range of days that the dashboard can select."""
    return active_users_by_range(write_summary(spark, data_dir))
