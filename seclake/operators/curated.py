"""One event table over all logs: common columns, whatever the source calls them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.functions.timestamps import log_day

#: What each common column is in each log; a log without an entry has none.
EVENT_FIELDS = {
    "device": {"firewall": "device_id", "vpn": "device_id", "vpc-flow": "interface_id"},
    "user": {"vpn": "user"},
    "src_ip": {"firewall": "src_ip", "vpn": "src_ip", "vpc-flow": "src_ip"},
    "dst_ip": {"firewall": "dst_ip", "vpc-flow": "dst_ip"},
    "dst_port": {"firewall": "dst_port", "vpc-flow": "dst_port"},
    "protocol": {"firewall": "protocol", "vpc-flow": "protocol"},
    "decision": {"firewall": "action", "vpn": "status", "vpc-flow": "action"},
    "bytes": {"firewall": "try_add(bytes_sent, bytes_received)", "vpn": "bytes_transferred", "vpc-flow": "bytes"},
}
#: Flow logs give protocols by number.
PROTOCOL_NAMES = {"6": "TCP", "17": "UDP", "1": "ICMP"}
EVENTS_SCHEMA = (
    "source STRING, object_key STRING, line_no BIGINT, timestamp STRING, device STRING, user STRING, src_ip STRING, dst_ip STRING, "
    "dst_port INT, protocol STRING, decision STRING, bytes BIGINT, _has_issues BOOLEAN, day STRING"
)
EVENT_COLUMNS = ("source", "object_key", "line_no", "day", "timestamp", *EVENT_FIELDS, "_has_issues")


def protocol_name(protocol: Column) -> Column:
    """Upper-case protocol, with known numbers as names."""
    upper = F.upper(protocol)
    names = F.create_map(*[F.lit(x) for pair in PROTOCOL_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, upper), upper)


def events_of(typed: DataFrame, source: str) -> DataFrame:
    """Typed rows of one log in the common columns, one event a row."""
    kinds = {"dst_port": "int", "bytes": "bigint"}
    columns = {name: F.expr(fields[source]) if source in fields else F.lit(None).cast(kinds.get(name, "string")) for name, fields in EVENT_FIELDS.items()}
    columns["protocol"] = protocol_name(columns["protocol"])
    return typed.select(
        F.lit(source).alias("source"), "object_key", "line_no", log_day("timestamp").alias("day"), "timestamp",
        *[c.alias(name) for name, c in columns.items()], "_has_issues")


def all_events(typed: dict[str, DataFrame]) -> DataFrame:
    """Events of all logs together (source name to typed rows); no row is dropped."""
    return reduce(DataFrame.unionByName, [events_of(rows, source) for source, rows in typed.items()])


def events_of_address(events: DataFrame, address: str) -> DataFrame:
    """Events from or to an address (exact text), with their direction: `from`, `to` or `both`."""
    sent, received = F.col("src_ip") == address, F.coalesce(F.col("dst_ip") == address, F.lit(False))
    direction = F.when(sent & received, "both").when(sent, "from").otherwise("to")
    return events.where((F.col("src_ip") == address) | (F.col("dst_ip") == address)).select(
        "source", "object_key", "line_no", direction.alias("direction"), *EVENT_COLUMNS[3:])
