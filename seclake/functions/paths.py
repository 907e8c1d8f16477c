"""Object-key rules: which landed objects are logs, which source they feed,
and which date their name carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seclake.functions.sqltext import ident, raw_text, text
from seclake.schemas import SOURCE_NAMES

# Landed log files live under this prefix and carry this suffix.
RAW_PREFIX = "raw/"
CSV_SUFFIX = ".csv"


def is_log_object(col: str = "object_key") -> Column:
    """True for keys under `raw/` ending in `.csv`, case-sensitive, as stored."""
    k = ident(col)
    return F.expr(f"startswith({k}, {text(RAW_PREFIX)}) AND endswith({k}, {text(CSV_SUFFIX)})")


def route_source_sql(k: str) -> str:
    whens = " ".join(
        f"WHEN contains({k}, {text('/' + name + '/')}) OR startswith({k}, {text(RAW_PREFIX + name)}) "
        f"THEN {text(name)}"
        for name in SOURCE_NAMES
    )
    return f"CASE {whens} END"


def route_source(col: str = "object_key") -> Column:
    """Source of a key: the first of firewall, vpn, vpc-flow whose name the key
    holds as a folder (`/<source>/`) or as its leading name (`raw/<source>`);
    null when none matches. Case-sensitive on the key as stored.
    """
    return F.expr(route_source_sql(ident(col)))


def file_date(col: str = "object_key") -> Column:
    """Date in a key's name: the first `YYYY-MM-DD`, else the first `YYYY/MM/DD`
    written with dashes, else null.
    """
    k = ident(col)
    dashed = f"regexp_extract({k}, {raw_text('([0-9]{4}-[0-9]{2}-[0-9]{2})')}, 1)"
    slashed = f"regexp_extract({k}, {raw_text('([0-9]{4}/[0-9]{2}/[0-9]{2})')}, 1)"
    return F.expr(f"coalesce(NULLIF({dashed}, ''), NULLIF(translate({slashed}, '/', '-'), ''))")
