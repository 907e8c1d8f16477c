"""Logical views shared by the jobs: processed and typed rows of each source.

A processed row is a raw row of a key's current version, normalised. These
views are lazy plans over the landed tables, so a report built on them plans
scan, version filter, normalisation and aggregation as one job with the
filters and column pruning pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seclake.operators.normalize import apply_types, normalize_table, processed_columns
from seclake.operators.quality import current_source_rows
from seclake.schemas import source_schema
from seclake.sources.tables import LogTables


def processed_rows(tables: LogTables, source: str, run_time=None) -> DataFrame:
    """Normalised rows of the current versions of keys routed to `source`.

    Columns: object_key, line_no, the declared fields as text, `_source`,
    `_processed_at` and `_has_issues`.
    """
    schema = source_schema(source)
    rows = current_source_rows(tables, schema)
    return normalize_table(rows, schema, run_time).select(*processed_columns(schema))


def typed_rows(tables: LogTables, source: str, run_time=None) -> DataFrame:
    """`processed_rows` with the table's numeric types applied."""
    return apply_types(processed_rows(tables, source, run_time), source_schema(source))


def typed_sources(tables: LogTables, run_time=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed firewall, VPN and flow rows."""
    return (
        typed_rows(tables, "firewall", run_time),
        typed_rows(tables, "vpn", run_time),
        typed_rows(tables, "vpc-flow", run_time),
    )
