"""Data-quality tables: row numbers, the issue log, per-file manifests and
header checks.

Ingest never drops a row for a quality problem; it records the problem here
instead. Per-file numbering uses `running_totals`, so a very large file is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.functions.sqltext import ident, text
from seclake.operators.normalize import missing_marks
from seclake.operators.numbering import running_totals
from seclake.schemas import SOURCES, SourceSchema, with_optional
from seclake.sources.objects import current_rows, current_source_rows_of, routed_current_versions
from seclake.sources.tables import LogTables

# Issue text as the ingest logs it.
ISSUE_MESSAGE = "row %d: missing field '%s'"


def file_row_numbers(raw: dict[str, DataFrame]) -> DataFrame:
    """Number the data rows of every file version from 1 in line order.

    Gaps in line numbers (blank lines, values spanning lines) leave no gap.
    """
    stacked = reduce(DataFrame.unionByName, [
        raw[s.name].select(F.lit(s.name).alias("source"), "object_key", "version_id", "line_no")
        for s in SOURCES
    ])
    return running_totals(stacked, ["source", "object_key", "version_id"], "line_no", {"row_num": F.lit(1)})


def _missing_fields(df: DataFrame, schema: SourceSchema):
    """Array of (pos, field) for the row's missing required fields, in schema order."""
    present = set(df.columns)
    items = ", ".join(
        (f"IF({ident(f)} IS NULL OR {ident(f)} = '', named_struct('pos', {i}, 'field', {text(f)}), NULL)"
         if f in present else f"named_struct('pos', {i}, 'field', {text(f)})")
        for i, f in enumerate(schema.required)
    )
    return F.expr(f"filter(CAST(array({items}) AS ARRAY<STRUCT<pos: INT, field: STRING>>), x -> x IS NOT NULL)")


def _marked_fields(schema: SourceSchema):
    """Array of the names that `_marks` stands for, in schema order."""
    names = ", ".join(f"IF(_marks & {1 << i}L != 0, {text(f)}, NULL)" for i, f in enumerate(schema.required))
    return F.expr(f"array_compact(CAST(array({names}) AS ARRAY<STRING>))")


def current_source_rows(tables: LogTables, schema: SourceSchema) -> DataFrame:
    """Raw rows of current versions of keys routed to this source."""
    return current_source_rows_of(tables.raw_for(schema), tables.object_events, schema.name)


def marked_rows(rows: DataFrame, schema: SourceSchema) -> DataFrame:
    """All that manifests and issue logs need of one source's rows: their keys and `missing_marks`.

    It is a small part of the rows, so a job that needs both can keep it instead of reading the rows again.
    """
    return rows.select("object_key", "version_id", "line_no", missing_marks(rows, schema).alias("_marks"))


def issues_for_source(marked: DataFrame, schema: SourceSchema, first: int | None = None) -> DataFrame:
    """The issue log of one source's `marked_rows` (one file version per object_key).

    Each row gets its position in the file and the running count of missing
    fields up to and including it; the missing fields are then exploded, so
    an issue's sequence number is the count before its row plus its rank in
    the row. With `first`, rows whose earlier issues already reach `first`
    are dropped before exploding, so a sample never builds the whole log.
    """
    numbered = running_totals(
        marked.select("object_key", "line_no", "_marks"), ["object_key"], "line_no",
        {"row_num": F.lit(1), "_cum": F.bit_count("_marks")},
    )
    flagged = numbered.where(F.col("_marks") != 0).withColumn("_n", F.bit_count("_marks"))
    if first is not None:
        flagged = flagged.where(F.col("_cum") - F.col("_n") < first)
    issues = (
        flagged
        .select(
            F.lit(schema.name).alias("source"), "object_key", "row_num",
            (F.col("_cum") - F.col("_n")).alias("_before"),
            F.posexplode(_marked_fields(schema)).alias("_idx", "field"),
        )
        .select(
            "source", "object_key", "row_num",
            "field",
            (F.col("_before") + F.col("_idx") + F.lit(1)).alias("seq"),
            F.format_string(ISSUE_MESSAGE, F.col("row_num"), F.col("field")).alias("message"),
        )
    )
    return issues if first is None else issues.where(F.col("seq") <= first)


def quality_issues(tables: LogTables, first: int | None = None) -> DataFrame:
    """Every missing field of every current log row, numbered per file (or
    only the `first` issues of each file)."""
    return reduce(DataFrame.unionByName, [
        issues_for_source(marked_rows(current_source_rows(tables, s), s), s, first) for s in SOURCES
    ])


def required_field_issues(tables: LogTables, optional_fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Current log rows that lack a required field, with the names of those
    fields in schema order. `optional_fields` maps a source to the fields that
    its rows may lack."""
    parts = []
    for s in with_optional(optional_fields):
        missing = _missing_fields(rows := current_source_rows(tables, s), s)
        parts.append(rows.select(F.lit(s.name).alias("source"), "object_key", "line_no", missing["field"].alias("missing")))
    return reduce(DataFrame.unionByName, parts).where(F.size("missing") > 0)


def issue_sample(tables: LogTables, n: int = 10) -> DataFrame:
    """The first `n` issues of each file, in row then schema order."""
    return quality_issues(tables, first=n)


def file_counts(marked: DataFrame) -> DataFrame:
    """Per (object_key, version_id) of `marked_rows`: rows, missing fields and flagged rows.

    Aggregated before any join, so a hot file collapses map-side.
    """
    return marked.groupBy("object_key", "version_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.bit_count("_marks")).cast("bigint").alias("issues_count"),
        F.count_if(F.col("_marks") != 0).alias("flagged_rows"),
    )


def manifest_for_source(listing: DataFrame, raw: DataFrame, schema: SourceSchema) -> DataFrame:
    """Manifest rows of `listing` (file versions of one source).

    Rows are first narrowed to the listed versions (a left-semi join), then
    aggregated per file.
    """
    return manifest_of_rows(listing, marked_rows(current_rows(raw, listing), schema), schema)


def manifest_of_rows(listing: DataFrame, marked: DataFrame, schema: SourceSchema) -> DataFrame:
    """Manifest rows of `listing`, given the `marked_rows` of exactly those file versions.

    A header-only file has no rows and gets zero counts through the left join.
    """
    counts = file_counts(marked)
    return listing.join(counts, ["object_key", "version_id"], "left").select(
        "object_key", "version_id",
        F.lit(schema.name).alias("source"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("issues_count", F.lit(0)).cast("bigint").alias("issues_count"),
        F.coalesce("flagged_rows", F.lit(0)).cast("bigint").alias("flagged_rows"),
        "size_bytes",
        "event_time",
    )


def file_manifest(tables: LogTables) -> DataFrame:
    """One summary row per current version of a routed key."""
    return reduce(DataFrame.unionByName, [
        manifest_for_source(
            routed_current_versions(tables.object_events, s.name), tables.raw_for(s), s
        )
        for s in SOURCES
    ])


def header_conformance(events: DataFrame) -> DataFrame:
    """Compare each current routed file's header with its source's columns."""
    cur = routed_current_versions(events).where(F.col("header").isNotNull())
    declared = F.coalesce(*[
        F.when(F.col("source") == s.name, F.array(*[F.lit(f) for f in s.fields])) for s in SOURCES
    ])
    bom = "\ufeff"  # byte-order mark
    has_bom = F.col("header").startswith(bom)
    text = F.when(has_bom, F.expr("substring(header, 2)")).otherwise(F.col("header"))
    names = F.split(text, ",", -1)
    d = cur.select("object_key", "source", has_bom.alias("has_bom"), names.alias("_names"), declared.alias("_decl"))
    missing = F.filter("_decl", lambda x: ~F.array_contains("_names", x))
    extra = F.filter("_names", lambda x: ~F.array_contains("_decl", x))
    present_header_order = F.filter("_names", lambda x: F.array_contains("_decl", x))
    present_schema_order = F.filter("_decl", lambda x: F.array_contains("_names", x))
    out = d.select(
        "object_key", "source", "has_bom",
        missing.alias("missing"), extra.alias("extra"),
        (present_header_order != present_schema_order).alias("reordered"),
    )
    return out.withColumn(
        "conforms",
        (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered") & ~F.col("has_bom"),
    )
