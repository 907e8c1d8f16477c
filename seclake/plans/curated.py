"""The curated zone: one table of all events, laid out for searches.

The table is partitioned by day, so a date range reads only its days. Within a
day, the events of every file are sorted by source address, and every file
carries Bloom filters of both addresses. A search for an address then skips
the row groups whose address range or filter rules it out, without reading
their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seclake.operators.curated import EVENT_COLUMNS, EVENTS_SCHEMA, all_events, events_of_address
from seclake.plans.views import typed_rows
from seclake.schemas import SOURCE_NAMES
from seclake.session import database_name, workspace
from seclake.sources.tables import load_tables

#: Rows a file holds at most.
ROWS_PER_FILE = 4_000_000
#: Distinct addresses a row group's filters are sized for.
FILTERED_ADDRESSES = 200_000


def write_events(events: DataFrame, table: str, location: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write `events` as the whole content of `table`, whatever it held before.

    Events are dealt by day, and adaptive execution splits a large day over several
    tasks. So a task sorts about as much whatever the number of events, and a frequent address fills no task on its own.
    """
    spark = events.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EVENTS_SCHEMA}) USING parquet PARTITIONED BY (day) LOCATION '{location}'")
    laid_out = events.select(*spark.table(table).columns).hint("rebalance", "day").sortWithinPartitions("day", "src_ip")
    writer = laid_out.write.format("parquet").option("maxRecordsPerFile", rows_per_file)
    for column in ("src_ip", "dst_ip"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", str(FILTERED_ADDRESSES))
    writer.partitionBy("day").mode("overwrite").option("path", location).saveAsTable(table)


def build_events(spark: SparkSession, data_dir: str, run_time=None) -> str:
    """(Re)build the event table of an input folder from its current log files; returns the table's name."""
    tables, database = load_tables(spark, data_dir), database_name(data_dir, "curated")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{workspace(spark, data_dir, 'curated', 'catalog')}'")
    events = all_events({source: typed_rows(tables, source, run_time) for source in SOURCE_NAMES})
    write_events(events, f"`{database}`.`events`", workspace(spark, data_dir, "curated", "events"))
    return f"`{database}`.`events`"


def curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table and read it back."""
    return spark.table(build_events(spark, data_dir)).select(*EVENT_COLUMNS)


def address_search(spark: SparkSession, data_dir: str, address: str = "198.18.3.9") -> DataFrame:
    """Every event from or to one address, found in the event table."""
    return events_of_address(spark.table(build_events(spark, data_dir)), address)
