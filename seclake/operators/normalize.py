"""Conform, normalise and type log rows.

Normalising a table is one projection: no shuffle, no Python, every row kept.
A declared field is missing when it is null (absent from the file's header or
cut off by a short line) or exactly empty; white space counts as present and
is never trimmed. Missing fields become null and flag the row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.functions.numbers import strict_number
from seclake.functions.sqltext import ident
from seclake.functions.timestamps import canonical_timestamp_sql, normalize_timestamp
from seclake.functions.vocabulary import normalize_action
from seclake.schemas import METADATA_FIELDS, SOURCES, SourceSchema, source_schema

KEY_COLUMNS = ("object_key", "version_id", "line_no")


def format_run_time(run_time: dt.datetime | str | None = None) -> str:
    """A run time as `YYYY-MM-DDTHH:MM:SS` UTC; now when none is given.

    One value is fixed per run, so every row of a run carries the same
    `_processed_at` and a rerun with the same value is reproducible.
    """
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    if isinstance(run_time, str):
        return run_time
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_time.replace(microsecond=0).isoformat(timespec="seconds")


def declared_field(present, name: str) -> Column:
    """A declared field with missing (null or empty) text as null.

    `present` is the input DataFrame or its column names; a column the input
    lacks altogether is a typed null.
    """
    columns = present.columns if isinstance(present, DataFrame) else present
    return F.expr(_declared_sql(columns, name))


def _declared_sql(columns, name: str) -> str:
    return f"NULLIF({ident(name)}, '')" if name in columns else "CAST(NULL AS STRING)"


def _missing_sql(columns, name: str) -> str:
    return f"({ident(name)} IS NULL OR {ident(name)} = '')" if name in columns else "true"


def is_missing(present, name: str) -> Column:
    """True when a declared field is null, empty or absent."""
    columns = present.columns if isinstance(present, DataFrame) else present
    return F.expr(_missing_sql(columns, name))


def missing_marks(df: DataFrame, schema: SourceSchema) -> Column:
    """The row's missing required fields as a number: bit i stands for the i-th required field."""
    cols = set(df.columns)
    return F.expr(" | ".join(["0L", *(f"IF({_missing_sql(cols, f)}, {1 << i}L, 0L)" for i, f in enumerate(schema.required))]))


def has_issues(df: DataFrame, schema: SourceSchema) -> Column:
    """True when any required field of the row is missing."""
    cols = set(df.columns)
    return F.expr(" OR ".join(["false", *(_missing_sql(cols, f) for f in schema.required)]))


def conform(df: DataFrame, schema: SourceSchema, keep: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Key columns, then the declared fields in schema order, missing as null.

    Columns the schema does not declare are dropped.
    """
    present = set(df.columns)
    keys = [c for c in keep if c in present]
    return df.select(*keys, *[declared_field(present, f).alias(f) for f in schema.fields])


def normalize_table(
    df: DataFrame,
    schema: SourceSchema,
    run_time: dt.datetime | str | None = None,
    keep: tuple[str, ...] = KEY_COLUMNS,
) -> DataFrame:
    """Normalise a whole raw table of one source; no shuffle.

    Declared fields are conformed, `timestamp` is rewritten as ISO text when
    accepted, the decision column (action or status) is unified, and
    `_source`, `_processed_at` and `_has_issues` are appended. No row is
    dropped, trimmed or de-duplicated.

    Conforming is its own projection, so the rewrites below see plain
    columns and Catalyst evaluates each shared sub-expression (the time
    split, the form checks) once per row.
    """
    processed_at = format_run_time(run_time)
    present = set(df.columns)
    keys = [c for c in keep if c in present]
    conformed = df.select(
        *keys,
        *[declared_field(present, f).alias(f) for f in schema.fields],
        has_issues(df, schema).alias("_has_issues"),
    )
    cols = []
    for f in schema.fields:
        c = F.col(f)
        if f == "timestamp":
            c = F.expr(f"coalesce({canonical_timestamp_sql(ident(f))}, {ident(f)})")
        elif f == schema.decision_column:
            c = normalize_action(f)
        cols.append(c.alias(f))
    return conformed.select(
        *keys,
        *cols,
        F.lit(schema.name).alias("_source"),
        F.lit(processed_at).alias("_processed_at"),
        "_has_issues",
    )


def apply_types(df: DataFrame, schema: SourceSchema) -> DataFrame:
    """Type the numeric columns of processed rows; bad numbers become null.

    Text columns and the issue flag are left as they are.
    """
    cols = []
    for c in df.columns:
        kind = schema.numeric.get(c)
        cols.append(strict_number(c, kind).alias(c) if kind else F.col(c))
    return df.select(*cols)


def processed_columns(schema: SourceSchema) -> list[str]:
    """Columns of a processed table: key, declared fields, metadata."""
    return ["object_key", "line_no", *schema.fields, *METADATA_FIELDS]


def all_sources_long(raw: dict[str, DataFrame], column_for) -> DataFrame:
    """Stack one column of each source's raw table as (source, key..., raw).

    `column_for(schema)` names the column to take from that source.
    """
    parts = [
        raw[s.name].select(
            F.lit(s.name).alias("source"),
            "object_key", "version_id", "line_no",
            F.col(column_for(s)).alias("raw"),
        )
        for s in SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def normalize_timestamps_long(raw: dict[str, DataFrame]) -> DataFrame:
    """Every row of the three raw tables with its time text and its ISO form."""
    return all_sources_long(raw, lambda s: "timestamp").withColumn(
        "normalized", normalize_timestamp("raw")
    )


def normalize_actions_long(raw: dict[str, DataFrame]) -> DataFrame:
    """Every row of the three raw tables with its decision word, unified."""
    return all_sources_long(raw, lambda s: s.decision_column).withColumn(
        "normalized", normalize_action("raw")
    )


def field_missing_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per source and declared field: table rows and rows missing that field.

    One aggregation pass per source with one conditional count per field,
    then unpivoted; the partial aggregate runs map-side.
    """
    parts = []
    for s in SOURCES:
        df = raw[s.name]
        present = set(df.columns)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(is_missing(present, f)).alias(f"m{i}") for i, f in enumerate(s.fields)],
        )
        stacked = F.inline(F.array(*[
            F.struct(F.lit(f).alias("field"), F.lit(i).alias("pos"), F.col(f"m{i}").alias("missing"))
            for i, f in enumerate(s.fields)
        ]))
        parts.append(agg.select(F.lit(s.name).alias("source"), "rows", stacked))
    return (
        reduce(DataFrame.unionByName, parts)
        .select("source", "field", "rows", "missing")
    )


def flag_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows, and rows flagged for a missing declared field."""
    parts = [
        raw[s.name].agg(
            F.lit(s.name).alias("source"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(has_issues(raw[s.name], s)).alias("flagged"),
        )
        for s in SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def normalized_source(raw: dict[str, DataFrame], source: str, run_time=None) -> DataFrame:
    """`normalize_table` over all rows and versions of one source's raw table."""
    schema = source_schema(source)
    return normalize_table(raw[source], schema, run_time)
