"""Load the landed log tables.

Each raw log table holds one row per data line of a landed CSV file: the
object key and version it came from, the physical line it starts on, and the
header-bound field text. `object_events` is the bucket's object-created feed
and `ingest_state` the versions an earlier run finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seclake.schemas import SOURCES, SourceSchema, source_schema

TABLE_NAMES = ("object_events", "ingest_state") + tuple(s.raw_table for s in SOURCES)


def _raw_schema(schema: SourceSchema) -> str:
    fields = ", ".join(f"`{f}` STRING" for f in schema.fields)
    return f"object_key STRING, version_id STRING, line_no BIGINT, {fields}"


# Declared schemas of the landed tables. Reading with a declared schema skips
# footer inference on the driver; a raw table lacking a declared field reads
# it as null, which is exactly an absent field.
LANDED_SCHEMAS = {
    "object_events": (
        "sequencer STRING, event_name STRING, event_time TIMESTAMP, bucket STRING, object_key STRING, "
        "version_id STRING, size_bytes BIGINT, header STRING"
    ),
    "ingest_state": "object_key STRING, version_id STRING, ingested_at TIMESTAMP",
    **{s.raw_table: _raw_schema(s) for s in SOURCES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as `<data_dir>/<name>.parquet`."""
    reader = spark.read
    if name in LANDED_SCHEMAS:
        reader = reader.schema(LANDED_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class LogTables:
    """The landed tables one job reads, opened on first use.

    Opening a Parquet table reads its footer on the driver, so a job that
    needs one raw table never pays for the others.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._dir = data_dir
        self._open: dict[str, DataFrame] = {}

    def reopened(self) -> "LogTables":
        """The same tables with the files that they hold now."""
        return LogTables(self._spark, self._dir)

    def _table(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._dir, name)
        return self._open[name]

    @property
    def object_events(self) -> DataFrame:
        return self._table("object_events")

    @property
    def ingest_state(self) -> DataFrame:
        return self._table("ingest_state")

    @property
    def raw(self) -> "_RawTables":
        return _RawTables(self)

    def raw_for(self, source: SourceSchema | str) -> DataFrame:
        schema = source if isinstance(source, SourceSchema) else source_schema(source)
        return self._table(schema.raw_table)


class _RawTables:
    """Mapping view of the raw tables by source name."""

    def __init__(self, tables: LogTables):
        self._tables = tables

    def __getitem__(self, source: str) -> DataFrame:
        return self._tables.raw_for(source)


def load_tables(spark: SparkSession, data_dir: str) -> LogTables:
    """The feed, the state and the three raw log tables under `data_dir`."""
    return LogTables(spark, data_dir)
