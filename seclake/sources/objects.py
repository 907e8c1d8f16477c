"""The object listing: which landed objects are log files, where they route,
and which version of each key counts.

All of it derives from the object-created feed, which holds one row per
delivery: a version can be delivered twice, and a key can be uploaded again
with new content. The feed grows with the number of files, not rows.

A raw table is narrowed to current versions by a left-semi join, so rows whose
version the feed does not name, or no longer names last, are left out. The
listing is small beside the rows; adaptive execution picks how to join.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.functions.paths import is_log_object, route_source
from seclake.session import checkpoint_root

def select_input_objects(events: DataFrame) -> DataFrame:
    """One row per (object_key, version_id) under `raw/` ending in `.csv`.

    Repeated deliveries collapse; first_seen is the earliest delivery, and
    size and header are as delivered. A helper column `_latest` holds the
    version's latest (event_time, sequencer) for choosing current versions.
    """
    return (
        events.where(is_log_object("object_key"))
        .groupBy("object_key", "version_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("size_bytes").alias("size_bytes"),
            F.max("header").alias("header"),
            F.max(F.struct("event_time", "sequencer")).alias("_latest"),
        )
    )


def input_objects(events: DataFrame) -> DataFrame:
    """`select_input_objects` without the helper ordering column."""
    return select_input_objects(events).select(
        "object_key", "version_id", "first_seen", "size_bytes", "header"
    )


def route_objects(events: DataFrame) -> DataFrame:
    """One row per selected key with its source, or null when none matches."""
    return (
        events.where(is_log_object("object_key"))
        .select("object_key").distinct()
        .withColumn("source", route_source("object_key"))
    )


_CURRENT: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def current_versions(events: DataFrame) -> DataFrame:
    """The version that counts for each selected key.

    It is the version delivered last (greatest event_time, then greatest
    sequencer as text); event_time is that version's earliest delivery and
    versions the number of distinct versions of the key. Also carries
    size_bytes, header, source and the ordering pair `_latest`.

    The plan is built once per feed DataFrame, so jobs that need it for
    every source share one plan (and Spark reuses its exchanges).
    """
    cached = _CURRENT.get(events)
    if cached is not None:
        return cached
    per_version = select_input_objects(events)
    result = (
        per_version.groupBy("object_key")
        .agg(
            F.max_by(
                F.struct("version_id", "first_seen", "size_bytes", "header", "_latest"),
                F.col("_latest"),
            ).alias("v"),
            F.count("*").alias("versions"),
        )
        .select(
            "object_key",
            F.col("v.version_id").alias("version_id"),
            F.col("v.first_seen").alias("event_time"),
            "versions",
            F.col("v.size_bytes").alias("size_bytes"),
            F.col("v.header").alias("header"),
            F.col("v._latest").alias("_latest"),
            route_source("object_key").alias("source"),
        )
    )
    _CURRENT[events] = result
    return result


def current_version_table(events: DataFrame) -> DataFrame:
    """`current_versions` as a listing: key, version, first delivery, versions."""
    return current_versions(events).select("object_key", "version_id", "event_time", "versions")


def routed_current_versions(events: DataFrame, source: str | None = None) -> DataFrame:
    """Current versions whose key routes to a source (or to `source` only)."""
    cur = current_versions(events).where(F.col("source").isNotNull())
    if source is not None:
        cur = cur.where(F.col("source") == F.lit(source))
    return cur


def skipped_objects(events: DataFrame) -> DataFrame:
    """Current versions of selected keys that route to no source; never read."""
    return (
        current_versions(events)
        .where(F.col("source").isNull())
        .select("object_key", "version_id", F.col("event_time").alias("first_seen"))
    )


def newer_than_held(versions: DataFrame, held: DataFrame) -> DataFrame:
    """Versions newer than the one that `held` (a lake's manifest) has for
    their key, and those of new keys.

    The same version delivered again is not newer, so it changes nothing.
    """
    h = held.select("object_key", F.col("version_id").alias("_held_version"), F.col("_latest").alias("_held"))
    return (
        versions.join(h, "object_key", "left")
        .where(F.col("_held").isNull() | ((F.col("_latest") > F.col("_held")) & (F.col("version_id") != F.col("_held_version"))))
        .drop("_held", "_held_version")
    )


def current_source_rows_of(raw: DataFrame, events: DataFrame, source: str) -> DataFrame:
    """Rows of `raw` in the current version of a selected key routed to `source`.

    Selection and routing are also evaluated on each row's key, before the join.
    """
    routed = raw.where(is_log_object("object_key") & (route_source("object_key") == F.lit(source)))
    return current_rows(routed, routed_current_versions(events, source))


#: A listing of up to so many files is sent to every task instead of shuffling the rows to it.
SENT_FILES = 500_000


def settled(versions: DataFrame) -> DataFrame:
    """`versions` as they are now, saved to the checkpoint directory.

    A listing that was compared with a lake's manifest would change as soon as the manifest is written.
    """
    spark = versions.sparkSession
    checkpoint_root(spark)
    return versions.coalesce(spark.sparkContext.defaultParallelism).checkpoint()


def listed_rows(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """`current_rows` for a `settled` listing, without shuffling `raw` unless the listing is very long.

    Spark takes the result of joins, such as `newer_than_held`, for far larger than it is, so the files are counted here.
    """
    files = listing.select("object_key", "version_id")
    return current_rows(raw, F.broadcast(files) if listing.count() <= SENT_FILES else files)


def current_rows(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of `raw` that belong to one of `versions` (object_key, version_id)."""
    return raw.join(versions.select("object_key", "version_id"), ["object_key", "version_id"], "left_semi")
