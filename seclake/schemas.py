"""Log source registry: declared fields, decision column and column types.

A log source is a closed set: firewall, VPN and cloud (VPC) flow logs. Each
declares its fields in file order; every field arrives as text, and the
processed table types a few of them. One registry drives conforming,
normalising, typing, quality checks and the table DDL, so the three sources
never drift apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Declared fields of each source, in schema order.
FIREWALL_FIELDS = (
    "timestamp", "device_id", "action", "src_ip", "dst_ip",
    "src_port", "dst_port", "protocol", "bytes_sent", "bytes_received",
    "duration_sec", "severity", "policy_name", "country_src", "country_dst",
)
VPN_FIELDS = (
    "timestamp", "device_id", "event_type", "user", "src_ip",
    "vpn_gateway", "auth_method", "session_duration_sec",
    "bytes_transferred", "status", "failure_reason",
)
VPC_FLOW_FIELDS = (
    "timestamp", "account_id", "interface_id", "src_ip", "dst_ip",
    "src_port", "dst_port", "protocol", "packets", "bytes",
    "action", "log_status",
)

# Metadata columns appended to every processed row.
METADATA_FIELDS = ("_source", "_processed_at", "_has_issues")

_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class SourceSchema:
    """One log source: its name, raw table, processed table and columns."""

    name: str
    raw_table: str
    processed_table: str
    fields: tuple[str, ...]
    decision_column: str
    numeric: dict[str, str] = field(default_factory=dict)
    #: Declared fields that a row may lack without being flagged.
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f not in self.optional)

    def field_type(self, name: str) -> T.DataType:
        """Spark type of a processed column; text unless declared numeric."""
        if name == "_has_issues":
            return T.BooleanType()
        kind = self.numeric.get(name)
        return _TYPES[kind] if kind else T.StringType()

    def raw_struct(self) -> T.StructType:
        """All-string schema of the declared fields, as read from a raw file."""
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])

    def typed_struct(self) -> T.StructType:
        """Schema of a processed row with the table's types applied."""
        cols = ("object_key", "line_no") + self.fields + METADATA_FIELDS
        return T.StructType([
            T.StructField(c, T.LongType() if c == "line_no" else self.field_type(c))
            for c in cols
        ])

    def ddl_columns(self, typed: bool = True) -> str:
        """Column list for CREATE TABLE, declared fields then metadata."""
        parts = []
        for c in self.fields + METADATA_FIELDS:
            dtype = self.field_type(c) if typed or c == "_has_issues" else T.StringType()
            parts.append(f"`{c}` {dtype.simpleString().upper()}")
        return ", ".join(parts)


FIREWALL = SourceSchema(
    name="firewall",
    raw_table="firewall_raw",
    processed_table="firewall_logs",
    fields=FIREWALL_FIELDS,
    decision_column="action",
    numeric={
        "src_port": "int", "dst_port": "int", "bytes_sent": "bigint",
        "bytes_received": "bigint", "duration_sec": "double",
    },
)
VPN = SourceSchema(
    name="vpn",
    raw_table="vpn_raw",
    processed_table="vpn_logs",
    fields=VPN_FIELDS,
    decision_column="status",
    numeric={"session_duration_sec": "bigint", "bytes_transferred": "bigint"},
)
VPC_FLOW = SourceSchema(
    name="vpc-flow",
    raw_table="vpc_flow_raw",
    processed_table="vpc_flow_logs",
    fields=VPC_FLOW_FIELDS,
    decision_column="action",
    numeric={"src_port": "int", "dst_port": "int", "packets": "bigint", "bytes": "bigint"},
)

# Routing tries the sources in this order; the first match wins.
SOURCES: tuple[SourceSchema, ...] = (FIREWALL, VPN, VPC_FLOW)
SOURCE_NAMES = tuple(s.name for s in SOURCES)


def source_schema(name: str) -> SourceSchema:
    """Look a source up by name (`firewall`, `vpn` or `vpc-flow`)."""
    for s in SOURCES:
        if s.name == name:
            return s
    raise KeyError(f"unknown log source: {name!r}")


def with_optional(optional_fields: Mapping[str, Sequence[str]] | None = None) -> tuple[SourceSchema, ...]:
    """The sources, with the named fields of each declared optional."""
    wanted = dict(optional_fields or {})
    for name, fields in wanted.items():
        if unknown := set(fields) - set(source_schema(name).fields):
            raise ValueError(f"{name} has no fields {sorted(unknown)}")
    return tuple(replace(s, optional=tuple(wanted.get(s.name, ()))) for s in SOURCES)
