"""Ingest jobs: select, route, normalise and write landed log files.

One ingest of a set of file versions does, per source:

1. normalise the versions' rows and replace each file's partition in the
   processed table (a file whose new version is empty is cleared);
2. write the file's issue log the same way;
3. append the files' manifest rows, then their ingest-state rows.

Data is written before the manifest and state that describe it, so a run
that dies half-way is repaired by running it again: partitions are replaced,
and the append-only logs collapse repeated rows on read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.operators.normalize import format_run_time, normalize_table
from seclake.operators.quality import issues_for_source, manifest_of_rows, marked_rows
from seclake.schemas import SOURCES, with_optional
from seclake.session import database_name, workspace
from seclake.sources import lake as L
from seclake.sources.objects import current_versions, listed_rows, newer_than_held, routed_current_versions, select_input_objects, settled
from seclake.sources.raw_csv import LandedFiles
from seclake.sources.tables import LogTables, load_tables


def open_lake(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> L.Lake:
    """The lake a named job keeps for one input folder, registered."""
    lake = L.Lake(workspace(spark, data_dir, name), database_name(data_dir, name), fmt)
    L.register_lake(spark, lake)
    return lake


def ingest_versions(
    spark: SparkSession,
    tables: LogTables | LandedFiles,
    versions: DataFrame,
    lake: L.Lake,
    run_time: dt.datetime | str | None = None,
    sources: tuple[str, ...] | None = None,
    optional_fields: Mapping[str, Sequence[str]] | None = None,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Ingest the given file versions into `lake` and return their manifest.

    `versions` holds routed file versions: object_key, version_id, source,
    event_time, size_bytes and the ordering pair `_latest`. Rows that lack a
    declared field are flagged, except for those in `optional_fields` (source
    to field names). `deliveries` (object_key, version_id, event_time) tells the
    manifest of versions that were delivered, also those not ingested now.
    """
    processed_at = format_run_time(run_time)
    chosen = {s.name: s for s in with_optional(optional_fields) if sources is None or s.name in sources}
    listing = settled(versions.select("source", "object_key", "version_id", "size_bytes", "event_time", "_latest"))
    per_source = {name: listing.where(F.col("source") == name).drop("source") for name in chosen}
    rows = {name: listed_rows(tables.raw_for(chosen[name]), v) for name, v in per_source.items()}
    # What the manifest and the issues need of each row is kept, so that both take one reading of the rows.
    marked = {name: marked_rows(r, chosen[name]).persist(StorageLevel.MEMORY_AND_DISK) for name, r in rows.items()}
    # The manifest (one row per file) is used several times below; keep it.
    manifest = reduce(DataFrame.unionByName, [
        manifest_of_rows(v.drop("_latest"), marked[name], chosen[name]).join(
            v.select("object_key", "version_id", "_latest"), ["object_key", "version_id"]
        )
        for name, v in per_source.items()
    ]).coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Per source: files, rows and issues in this run, plus the files that
        # have no rows or no issues now but still have some in the lake, left
        # by an earlier version or by a run that stopped before its manifest.
        totals = {r["source"]: r for r in manifest.groupBy("source").agg(
            F.sum("record_count").alias("rows"), F.count_if(F.col("record_count") == 0).alias("empty"),
            F.sum("issues_count").alias("issues"), F.count_if(F.col("issues_count") == 0).alias("clean")).collect()}
        issue_free = L.held_files(
            spark.table(lake.table("issues")), manifest.where("issues_count = 0").select("object_key")
        ) if any(t["clean"] for t in totals.values()) else []

        issues = []
        for name in per_source:
            if name not in totals:
                continue
            schema = chosen[name]
            emptied = L.held_files(
                spark.table(lake.processed_table(name)),
                manifest.where((F.col("source") == name) & (F.col("record_count") == 0)).select("object_key"),
            ) if totals[name]["empty"] else []
            if totals[name]["rows"] or emptied:
                L.write_processed(lake, schema, normalize_table(rows[name], schema, processed_at), emptied)
            if totals[name]["issues"]:
                issues.append(issues_for_source(marked[name], schema))
        # One issue log for all sources: a single write.
        if issues or issue_free:
            all_issues = reduce(DataFrame.unionByName, issues) if issues else spark.createDataFrame(
                [], "source STRING, object_key STRING, row_num BIGINT, field STRING, seq BIGINT, message STRING")
            L.write_issues(lake, all_issues, issue_free)

        described = manifest.select(*L.MANIFEST_COLUMNS, "_latest")
        if deliveries is not None:
            described = described.unionByName(deliveries, allowMissingColumns=True)
        if totals or deliveries is not None:
            L.append_log(described, lake, "manifest")
        if totals:
            L.append_log(
                manifest.select(
                    "object_key", "version_id",
                    F.to_timestamp(F.lit(processed_at)).alias("ingested_at"),
                ),
                lake, "state",
            )
            L.refresh_lake(spark, lake)
    finally:
        for kept in (manifest, *marked.values()):
            kept.unpersist()
    return manifest


def record_skipped(spark: SparkSession, events: DataFrame, lake: L.Lake) -> None:
    """Append the current versions of selected keys no source claims."""
    skipped = current_versions(events).where(F.col("source").isNull())
    L.append_log(
        skipped.select("object_key", "version_id", F.col("event_time").alias("first_seen"), "_latest"),
        lake, "skipped",
    )


def ingest_summary(manifest: DataFrame) -> DataFrame:
    """Per source: files, data rows, flagged rows and missing fields."""
    return manifest.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("record_count").cast("bigint").alias("records"),
        F.sum("flagged_rows").cast("bigint").alias("flagged_rows"),
        F.sum("issues_count").cast("bigint").alias("issues"),
    )


def run_batch_ingest(
    spark: SparkSession, tables: LogTables, lake: L.Lake, run_time=None, sources: tuple[str, ...] | None = None
) -> DataFrame:
    """Ingest every current routed version (of `sources`, default all)."""
    versions = routed_current_versions(tables.object_events)
    manifest = ingest_versions(spark, tables, versions, lake, run_time, sources)
    if sources is None:
        record_skipped(spark, tables.object_events, lake)
    return manifest


def changed_files(files: DataFrame, held: DataFrame) -> DataFrame:
    """Files (`LandedFiles.versions`) whose version `held` (key, version) lacks: new or overwritten ones."""
    return files.join(held.select("object_key", "version_id"), ["object_key", "version_id"], "left_anti")


def ingest_folder(spark: SparkSession, folder: str, lake: L.Lake, run_time=None, only_changed: bool = False) -> DataFrame:
    """Ingest the CSV log files below a folder (`raw/<source>/.../<file>.csv`)
    and return the lake's manifest. Running it again replaces each file's rows.

    With `only_changed`, files that the lake already holds as they are now are
    not opened. Damaged rows are ingested like all others and reported in the
    lake's log of damaged rows.
    """
    listing = LandedFiles(spark, folder, "").versions()
    if only_changed:
        listing = changed_files(listing, L.read_manifest(spark, lake).select("object_key", "version_id")
                                .union(L.read_skipped(spark, lake).select("object_key", "version_id")))
    # Files may land or change meanwhile; one look at the folder decides what this run ingests.
    listing = listing.persist()
    since = listing.agg(F.min(F.unix_micros("event_time"))).first()[0]
    files = LandedFiles(spark, folder, lake.location("parsed", uuid.uuid4().hex), since)
    try:
        if since is not None:
            damaged = files.damaged().join(listing, ["object_key", "version_id"], "left_semi")
            if not damaged.isEmpty():
                L.append_log(damaged, lake, "damaged")
            ingest_versions(spark, files, listing.where(F.col("source").isNotNull()), lake, run_time)
            skipped = listing.where(F.col("source").isNull())
            if not skipped.isEmpty():
                L.append_log(skipped.select("object_key", "version_id", F.col("event_time").alias("first_seen"), "_latest"), lake, "skipped")
    finally:
        files.discard()
        listing.unpersist()
    return L.read_manifest(spark, lake)


def processed_fields(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """Rows of all processed tables: source, object_key, row_num, fields (in schema order), _has_issues."""
    return reduce(DataFrame.unionByName, [
        L.read_processed(spark, lake, s.name).select(
            F.lit(s.name).alias("source"), "object_key", F.col("line_no").alias("row_num"),
            F.array(*s.fields).alias("fields"), "_has_issues")
        for s in SOURCES
    ])


# ------------------------------------------------------------ (spark, dir) jobs


def _ingest_one(spark: SparkSession, data_dir: str, source: str, run_time=None) -> DataFrame:
    lake = open_lake(spark, data_dir, f"ingest_{source.replace('-', '_')}")
    run_batch_ingest(spark, load_tables(spark, data_dir), lake, run_time, (source,))
    return L.read_processed(spark, lake, source)


def ingest_firewall(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest the firewall files and return the processed firewall table."""
    return _ingest_one(spark, data_dir, "firewall", run_time)


def ingest_vpn(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest the VPN files and return the processed VPN table."""
    return _ingest_one(spark, data_dir, "vpn", run_time)


def ingest_vpc_flow(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest the flow files and return the processed flow table."""
    return _ingest_one(spark, data_dir, "vpc-flow", run_time)


def ingest_batch(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Ingest all landed log files; return per-source files, rows and issues.

    Writes the three processed tables, the issue log (and its first-ten
    view), the manifest, the ingest state and the skipped-object list.
    """
    lake = open_lake(spark, data_dir, "ingest_batch")
    run_batch_ingest(spark, load_tables(spark, data_dir), lake, run_time)
    return ingest_summary(L.read_manifest(spark, lake))


def resume_ingest(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Finish a stopped run: ingest current routed versions missing from
    `ingest_state`, record them, and return the list that was ingested.

    Versions that the earlier run or this lake finished are left untouched.
    """
    tables = load_tables(spark, data_dir)
    candidates = routed_current_versions(tables.object_events)
    todo = candidates.join(tables.ingest_state.select("object_key", "version_id"),
                           ["object_key", "version_id"], "left_anti")
    lake = open_lake(spark, data_dir, "resume_ingest")
    ingest_versions(spark, tables, newer_than_held(todo, L.read_manifest(spark, lake)), lake, run_time)
    return todo.select("object_key", "version_id", "source", "event_time")


def replaced_versions(events: DataFrame) -> DataFrame:
    """Per re-uploaded routed key: its kept version, the one that it replaced, and its number of versions."""
    per_version = select_input_objects(events)
    cur = routed_current_versions(events).where(F.col("versions") > 1)
    ranked = per_version.join(cur.select("object_key", "source", F.col("version_id").alias("kept")), "object_key")
    replaced = (
        ranked.where(F.col("version_id") != F.col("kept"))
        .groupBy("object_key")
        .agg(F.max_by("version_id", "_latest").alias("replaced_version_id"))
    )
    return cur.select("object_key", "source", F.col("version_id").alias("kept_version_id"), "versions").join(replaced, "object_key")


def replacement_report(events: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """`replaced_versions` with the rows of both versions."""
    counts = reduce(DataFrame.unionByName, [
        raw[s.name].groupBy("object_key", "version_id").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("source", F.lit(s.name))
        for s in SOURCES
    ])
    old = counts.select("object_key", "source", F.col("version_id").alias("replaced_version_id"),
                        F.col("n").alias("old_records"))
    new = counts.select("object_key", "source", F.col("version_id").alias("kept_version_id"),
                        F.col("n").alias("new_records"))
    report = (
        replaced_versions(events)
        .join(old, ["object_key", "source", "replaced_version_id"], "left")
        .join(new, ["object_key", "source", "kept_version_id"], "left")
    )
    return report.select(
        "object_key", "source", "kept_version_id", "replaced_version_id", "versions",
        F.coalesce("old_records", F.lit(0)).cast("bigint").alias("old_records"),
        F.coalesce("new_records", F.lit(0)).cast("bigint").alias("new_records"),
    )


def reingest_replace(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Apply re-uploads: each re-uploaded key's processed rows become those of
    its current version only, even when that version has none.

    The lake first receives the uploads in arrival order (the earlier
    version of a re-uploaded key, then the current one), as successive runs
    would, and never a version older than the one it holds; the report lists every replacement with its old and new row counts.
    """
    tables = load_tables(spark, data_dir)
    lake = open_lake(spark, data_dir, "reingest_replace")
    report = replacement_report(tables.object_events, tables.raw)
    per_version, replaced = select_input_objects(tables.object_events), replaced_versions(tables.object_events)
    earlier = (
        per_version.join(replaced.select("object_key", "source", F.col("replaced_version_id").alias("version_id")),
                         ["object_key", "version_id"])
        .withColumn("event_time", F.col("first_seen"))
    )
    ingest_versions(spark, tables, newer_than_held(earlier, L.read_manifest(spark, lake)), lake, run_time)
    current = routed_current_versions(tables.object_events).join(replaced.select("object_key"), "object_key", "left_semi")
    ingest_versions(spark, tables, newer_than_held(current, L.read_manifest(spark, lake)), lake, run_time)
    return report
