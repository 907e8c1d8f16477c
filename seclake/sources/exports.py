"""Report exports: one quoted CSV file per report, and typed reads of them.

A dashboard loads the nine reports as named CSV files with a header and
every value in double quotes. Each report is one file and so written by a single task, which keeps its
order. All but the VPN sessions (a row per user and gateway) have a bounded
number of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Column types of each exported report: counts and sums BIGINT, ports INT,
# rates DOUBLE, other columns text.
REPORT_SCHEMAS = {
    "top_blocked_ips": "src_ip STRING, blocked_count BIGINT",
    "traffic_by_hour": "hour STRING, action STRING, total BIGINT",
    "top_talkers": "src_ip STRING, total_bytes BIGINT",
    "vpn_failed_auth": "user STRING, failed_attempts BIGINT",
    "vpn_sessions": "user STRING, vpn_gateway STRING, total_session_sec BIGINT, total_bytes BIGINT",
    "vpc_rejected_ports": "dst_port INT, rejected_count BIGINT",
    "severity_by_hour": "hour STRING, severity STRING, total BIGINT",
    "denied_by_country": "country_src STRING, denied_count BIGINT",
    "daily_summary": (
        "day STRING, total_events BIGINT, allowed BIGINT, blocked BIGINT, dropped BIGINT, "
        "reset_count BIGINT, total_bytes BIGINT"
    ),
}

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header, all values quoted.

    A single task writes it to a folder of its own; the finished file then
    takes the place of an earlier export in one step.
    """
    folder = f"{path}.{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**CSV_OPTIONS).option("quoteAll", "true").csv(folder)
    sc = df.sparkSession.sparkContext
    fs = sc._jvm.org.apache.hadoop.fs
    target, made = fs.Path(path), fs.Path(folder)
    conf = sc._jsc.hadoopConfiguration()
    store = made.getFileSystem(conf)
    (part,) = [f.getPath() for f in store.listStatus(made) if f.getPath().getName().startswith("part-")]
    how = sc._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    how[0] = getattr(fs, "Options$Rename").OVERWRITE
    fs.FileContext.getFileContext(store.getUri(), conf).rename(part, store.makeQualified(target), how)
    store.delete(made, True)


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported report back with its declared types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
