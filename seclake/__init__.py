"""seclake: security-log analytics on Spark.

Firewall, VPN and cloud-flow logs land as CSV files in a bucket. This package
selects and routes the landed objects, conforms and normalises their rows,
reports data quality, writes processed tables, and computes the security
reports, dashboard measures and dashboard pages from them, in batch or as
notifications arrive. Every job is a DataFrame plan; Catalyst and the
shuffle do the heavy lifting.
"""

from seclake.schemas import SOURCES, SourceSchema, source_schema

__all__ = ["SOURCES", "SourceSchema", "source_schema"]
