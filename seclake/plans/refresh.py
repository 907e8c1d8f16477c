"""Refresh the whole dashboard from the landed files.

1. Ingest the current versions the lake does not hold yet (new files and
   re-uploads); files already ingested are left alone.
2. Rebuild the nine reports from the processed tables (normalised once, at
   write time, so reports never re-normalise raw text).
3. Export the reports as quoted CSV files and read them back typed.
4. Compute the measures and the three page datasets from the exports.

The page datasets and the measure table are written beside the exports, and
the function returns the measure table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.operators import dashboards as D
from seclake.operators import reports as R
from seclake.operators.normalize import apply_types
from seclake.plans.exports import load_exports, measures_from_reports
from seclake.plans.ingest import ingest_versions, open_lake, record_skipped
from seclake.schemas import source_schema
from seclake.session import workspace
from seclake.sources import lake as L
from seclake.sources.exports import write_quoted_csv
from seclake.sources.objects import newer_than_held, routed_current_versions
from seclake.sources.tables import load_tables


def lake_typed(spark: SparkSession, lake: L.Lake, source: str) -> DataFrame:
    """Typed rows of one processed table of the lake."""
    return apply_types(L.read_processed(spark, lake, source), source_schema(source))


def refresh_dashboard(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest new files, rebuild and export the reports, recompute measures
    and pages; return the measures as (measure, value)."""
    tables = load_tables(spark, data_dir)
    lake = open_lake(spark, data_dir, "dashboard_refresh")
    todo = newer_than_held(routed_current_versions(tables.object_events), L.read_manifest(spark, lake))
    ingest_versions(spark, tables, todo, lake, run_time)
    record_skipped(spark, tables.object_events, lake)

    fw, vpn, flow = (lake_typed(spark, lake, s) for s in ("firewall", "vpn", "vpc-flow"))
    folder = workspace(spark, data_dir, "dashboard_refresh", "exports")
    for name, df in R.nine_reports(fw, vpn, flow).items():
        write_quoted_csv(df, f"{folder}/{R.REPORT_EXPORT_NAMES[name]}")
    reports = load_exports(spark, folder)

    pages = {
        "executive_kpis": D.executive_kpis(reports["daily_summary"]),
        "severity_heatmap": D.severity_heatmap(reports["severity_by_hour"]),
        "vpn_kpis": D.vpn_kpis(reports["vpn_sessions"], reports["vpn_failed_auth"]),
        "key_findings": D.key_findings_from_reports(
            reports["daily_summary"], reports["top_blocked_ips"], reports["denied_by_country"],
            reports["vpc_rejected_ports"], reports["vpn_failed_auth"], reports["top_talkers"],
        ),
    }
    pages_dir = workspace(spark, data_dir, "dashboard_refresh", "pages")
    for name, df in pages.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{pages_dir}/{name}")
    measures = measures_from_reports(reports)
    measures.coalesce(1).write.mode("overwrite").parquet(f"{pages_dir}/measures")
    return spark.read.parquet(f"{pages_dir}/measures").orderBy(F.col("measure"))
