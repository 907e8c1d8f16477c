"""Export the reports for the dashboard and compute measures from the files.

The dashboard refreshes from exported files, so the measures it shows must
equal the measures computed from the reports themselves; reading the
exports back with declared types is the check that nothing is lost on the
way (nulls stay null, counts stay BIGINT).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.operators import measures as M
from seclake.operators import reports as R
from seclake.plans.views import typed_rows
from seclake.session import workspace
from seclake.sources.exports import REPORT_SCHEMAS, read_quoted_csv, write_quoted_csv
from seclake.sources.tables import LogTables, load_tables


def export_reports(tables: LogTables, folder: str) -> dict[str, str]:
    """Write the nine reports under `folder`; return report name -> path."""
    fw, vpn, flow = typed_rows(tables, "firewall"), typed_rows(tables, "vpn"), typed_rows(tables, "vpc-flow")
    paths = {}
    for name, df in R.nine_reports(fw, vpn, flow).items():
        path = f"{folder}/{R.REPORT_EXPORT_NAMES[name]}"
        write_quoted_csv(df, path)
        paths[name] = path
    return paths


def load_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exported reports under `folder`, read with their declared types."""
    return {
        name: read_quoted_csv(spark, f"{folder}/{file_name}", REPORT_SCHEMAS[name])
        for name, file_name in R.REPORT_EXPORT_NAMES.items()
    }


def export_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exported file: its name and its data rows."""
    loaded = load_exports(spark, folder)
    return reduce(DataFrame.unionByName, [
        loaded[name].agg(F.lit(R.REPORT_EXPORT_NAMES[name]).alias("file_name"), F.count(F.lit(1)).alias("rows"))
        for name in R.REPORT_EXPORT_NAMES
    ])


def measures_from_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The scalar measures, computed from (exported or in-memory) reports."""
    return M.measure_table(reports["daily_summary"], reports["vpn_sessions"], reports["vpn_failed_auth"])


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine reports as quoted CSV files; list them with row counts."""
    folder = workspace(spark, data_dir, "report_export")
    export_reports(load_tables(spark, data_dir), folder)
    return export_listing(spark, folder)


def measures_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports, read the files back typed and compute the measures."""
    folder = workspace(spark, data_dir, "measures_from_exports")
    export_reports(load_tables(spark, data_dir), folder)
    return measures_from_reports(load_exports(spark, folder))
