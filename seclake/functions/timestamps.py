"""Log time normalisation as JVM-side column expressions.

Three written forms are accepted and rewritten as ISO 8601 text,
`YYYY-MM-DDTHH:MM:SS`, zero padded:

* `Y-M-D h:m:s` with the date and time separated by `T`, `t` or a run of
  white space;
* `D/M/Y h:m:s` separated by white space.

The year has four ASCII digits (not 0000), every other field one or two; the
date must exist and hour, minute and second lie in 0-23 and 0-59. Anything
else (`n/a`, zones, fractions, month-first dates, a trailing space, a bare
date) is kept exactly as written. The check runs on `timestamp_ntz`, which
carries no zone, so the session time zone never moves a value: a time that
falls in a daylight-saving gap is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seclake.functions.sqltext import ident, present, raw_text

# Year-first form: date, `T`/`t` or white space, time. `\z` anchors at the
# very end, so a trailing line break does not match.
YEAR_FIRST = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:\s+|[Tt])[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# The year-first form with every field padded and one separator, as most logs write it.
PADDED = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Day-first form: day/month/year, white space, time.
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# The date-time separator of the year-first form, and the day-first date.
SEPARATOR = r"(?:\s+|[Tt])"
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+"


def canonical_timestamp_sql(x: str) -> str:
    """SQL for the ISO text of an accepted log time `x`, else null.

    The regular expressions decide the form; a day-first value is reordered
    to year-first and the separator becomes one space. Spark's cast to
    `timestamp_ntz` then checks the calendar (it rejects impossible dates,
    hour 24 and second 60, and pads one-digit fields), and its text form,
    with `T` for the space, is the ISO rewrite. No time zone is involved.
    A padded value is its own ISO text but for the separator, so it is only
    checked, not written anew.
    """
    unified = (
        f"CASE WHEN {x} RLIKE {raw_text(YEAR_FIRST)} THEN regexp_replace({x}, {raw_text(SEPARATOR)}, ' ') "
        f"WHEN {x} RLIKE {raw_text(DAY_FIRST)} THEN regexp_replace({x}, {raw_text(DAY_FIRST_DATE)}, '$3-$2-$1 ') END"
    )
    return (
        f"CASE WHEN {x} RLIKE {raw_text(PADDED)} THEN IF(TRY_CAST({x} AS TIMESTAMP_NTZ) IS NULL, NULL, overlay({x} PLACING 'T' FROM 11)) "
        f"ELSE translate(CAST(TRY_CAST({unified} AS TIMESTAMP_NTZ) AS STRING), ' ', 'T') END"
    )


def canonical_timestamp(col: str) -> Column:
    """The ISO text of the accepted log time in column `col`, else null."""
    return F.expr(canonical_timestamp_sql(ident(col)))


def normalize_timestamp(col: str) -> Column:
    """Rewrite an accepted log time as ISO text; keep any other text unchanged.

    Null and empty text give null. Applying it twice gives the same value.
    """
    x = present(ident(col))
    return F.expr(f"coalesce({canonical_timestamp_sql(x)}, {x})")


def log_day(col: str) -> Column:
    """`YYYY-MM-DD` of an accepted (raw or normalised) time, else null."""
    return F.expr(f"substring({canonical_timestamp_sql(ident(col))}, 1, 10)")
