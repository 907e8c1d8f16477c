"""The batch results restated as DuckDB SQL over the landed tables.

Each constant is one SELECT over views named like the landed tables
(`object_events`, `ingest_state`, `firewall_raw`, `vpn_raw`, `vpc_flow_raw`)
and computes the same rows as the job of the same name in `batch.py`. They
serve as an independent statement of each result for tests; the jobs never
run them. Jobs whose rows carry the run time (`_processed_at`) have no entry.
"""

from __future__ import annotations

from seclake.functions.vocabulary import ACTION_VOCABULARY
from seclake.schemas import SOURCES, SourceSchema, source_schema


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _route(col: str = "object_key") -> str:
    whens = " ".join(
        f"WHEN contains({col}, {_q('/' + s.name + '/')}) OR starts_with({col}, {_q('raw/' + s.name)}) THEN {_q(s.name)}"
        for s in SOURCES
    )
    return f"CASE {whens} END"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = '')"


def _nz(col: str) -> str:
    return f"CASE WHEN {col} = '' THEN NULL ELSE {col} END"


def _canonical_ts(col: str) -> str:
    """SQL for the ISO text of an accepted time, else null."""
    ymd = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(\s+|[Tt])[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
    dmy = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
    p = f"string_split_regex({col}, '[^0-9]+')"
    is_ymd = f"(regexp_full_match({col}, '{ymd}') AND NOT starts_with({col}, '0000'))"
    is_dmy = f"(regexp_full_match({col}, '{dmy}') AND NOT regexp_full_match({col}, '.*/0000\\s.*'))"
    y = f"CASE WHEN {is_ymd} THEN {p}[1] ELSE {p}[3] END"
    d = f"CASE WHEN {is_ymd} THEN {p}[3] ELSE {p}[1] END"
    date = f"{y} || '-' || lpad({p}[2], 2, '0') || '-' || lpad({d}, 2, '0')"
    time = f"lpad({p}[4], 2, '0') || ':' || lpad({p}[5], 2, '0') || ':' || lpad({p}[6], 2, '0')"
    valid = f"try_strptime({date} || ' ' || {time}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    return f"(CASE WHEN ({is_ymd} OR {is_dmy}) AND {valid} THEN {date} || 'T' || {time} END)"


def _norm_ts(col: str) -> str:
    return f"coalesce({_canonical_ts(_nz(col))}, {_nz(col)})"


def _norm_action(col: str) -> str:
    u = f"upper({_nz(col)})"
    whens = " ".join(f"WHEN {u} = {_q(k)} THEN {_q(v)}" for k, v in ACTION_VOCABULARY.items())
    return f"(CASE {whens} ELSE {u} END)"


def _int_text(col: str, kind: str) -> str:
    t = "INTEGER" if kind == "int" else "BIGINT"
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN try_cast({col} AS {t}) END)"


def _double_text(col: str) -> str:
    pat = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    v = f"try_cast({col} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({col}, '{pat}') AND isfinite({v}) THEN {v} END)"


def _typed(name: str, schema: SourceSchema) -> str:
    kind = schema.numeric.get(name)
    col = f'"{name}"'
    if kind == "double":
        return _double_text(col)
    if kind:
        return _int_text(col, kind)
    return col


SELECTED = (
    "SELECT * FROM object_events "
    "WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')"
)

VERSIONS_CTE = f"""
sel AS ({SELECTED}),
ver AS (
  SELECT object_key, version_id, min(event_time) AS first_seen, max(size_bytes) AS size_bytes,
         max(header) AS header
  FROM sel GROUP BY object_key, version_id
),
pick AS (
  SELECT object_key, version_id,
         row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, sequencer DESC) AS rn,
         count(DISTINCT version_id) OVER (PARTITION BY object_key) AS versions
  FROM sel
),
cur AS (
  SELECT p.object_key, p.version_id, v.first_seen AS event_time, p.versions, v.size_bytes, v.header,
         {_route('p.object_key')} AS source
  FROM pick p JOIN ver v USING (object_key, version_id) WHERE p.rn = 1
)"""


def _processed_cte(schema: SourceSchema, name: str) -> str:
    """CTE `name` with the typed processed rows of one source (no run time)."""
    cols = []
    for f in schema.fields:
        qf = f'r."{f}"'
        if f == "timestamp":
            expr = _norm_ts(qf)
        elif f == schema.decision_column:
            expr = _norm_action(qf)
        else:
            expr = _nz(qf)
        cols.append(f"{expr} AS \"{f}\"")
    flag = " OR ".join(_missing(f'r."{f}"') for f in schema.fields)
    nmiss = " + ".join(f"CAST({_missing(f'r.\"{f}\"')} AS INTEGER)" for f in schema.fields)
    typed = ", ".join(f"{_typed(f, schema)} AS \"{f}\"" for f in schema.fields)
    return f"""
{name}_text AS (
  SELECT r.object_key, r.version_id, r.line_no, {", ".join(cols)},
         ({flag}) AS _has_issues, ({nmiss}) AS _n
  FROM {schema.raw_table} r
  JOIN cur c ON c.object_key = r.object_key AND c.version_id = r.version_id AND c.source = {_q(schema.name)}
),
{name} AS (
  SELECT object_key, line_no, {typed}, _has_issues, _n FROM {name}_text
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


FW = _processed_cte(source_schema("firewall"), "fw")
VPN = _processed_cte(source_schema("vpn"), "vpn")
FLOW = _processed_cte(source_schema("vpc-flow"), "flow")

# ------------------------------------------------------------------ listing

SELECT_INPUT_OBJECTS_SQL = _with(VERSIONS_CTE) + "SELECT object_key, version_id, first_seen, size_bytes, header FROM ver"

ROUTE_OBJECTS_SQL = f"SELECT DISTINCT object_key, {_route()} AS source FROM ({SELECTED})"

CURRENT_VERSIONS_SQL = _with(VERSIONS_CTE) + "SELECT object_key, version_id, event_time, versions FROM cur"

SKIPPED_OBJECTS_SQL = _with(VERSIONS_CTE) + (
    "SELECT object_key, version_id, event_time AS first_seen FROM cur WHERE source IS NULL"
)

RESUME_INGEST_SQL = _with(VERSIONS_CTE) + """
SELECT c.object_key, c.version_id, c.source, c.event_time FROM cur c
WHERE c.source IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ingest_state s WHERE s.object_key = c.object_key AND s.version_id = c.version_id)"""

# ------------------------------------------------------------ normalisation


def _long(column_for, expr_for) -> str:
    parts = []
    for s in SOURCES:
        col = f'"{column_for(s)}"'
        parts.append(
            f"SELECT {_q(s.name)} AS source, object_key, version_id, line_no, {col} AS raw, "
            f"{expr_for(col)} AS normalized FROM {s.raw_table}"
        )
    return "\nUNION ALL\n".join(parts)


NORMALIZE_TIMESTAMPS_SQL = _long(lambda s: "timestamp", _norm_ts)
NORMALIZE_ACTIONS_SQL = _long(lambda s: s.decision_column, _norm_action)

CONFORM_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_q(s.name)} AS source, {_q(f)} AS field, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_missing(chr(34) + f + chr(34))}) AS missing FROM {s.raw_table}"
    for s in SOURCES for f in s.fields
)

FLAG_ISSUES_SQL = "\nUNION ALL\n".join(
    f"SELECT {_q(s.name)} AS source, count(*) AS rows, "
    f"count(*) FILTER (WHERE {' OR '.join(_missing(chr(34) + f + chr(34)) for f in s.fields)}) AS flagged "
    f"FROM {s.raw_table}"
    for s in SOURCES
)

# ---------------------------------------------------------------- reports

TOP_BLOCKED_IPS_SQL = _with(VERSIONS_CTE, FW) + """
SELECT src_ip, count(*) AS blocked_count FROM fw WHERE action = 'DENY'
GROUP BY src_ip ORDER BY blocked_count DESC, src_ip ASC NULLS LAST LIMIT 10"""

TRAFFIC_BY_HOUR_SQL = _with(VERSIONS_CTE, FW) + """
SELECT substr("timestamp", 1, 13) AS hour, action, count(*) AS total FROM fw
GROUP BY ALL ORDER BY hour ASC NULLS LAST, action ASC NULLS LAST"""

TOP_TALKERS_SQL = _with(VERSIONS_CTE, FW) + """
SELECT src_ip, CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS total_bytes FROM fw
GROUP BY src_ip ORDER BY total_bytes DESC NULLS LAST, src_ip ASC NULLS LAST LIMIT 10"""

VPN_FAILED_AUTH_SQL = _with(VERSIONS_CTE, VPN) + """
SELECT "user", count(*) AS failed_attempts FROM vpn WHERE status = 'FAIL'
GROUP BY "user" ORDER BY failed_attempts DESC, "user" ASC NULLS LAST LIMIT 10"""

VPN_SESSIONS_SQL = _with(VERSIONS_CTE, VPN) + """
SELECT "user", vpn_gateway, CAST(sum(session_duration_sec) AS BIGINT) AS total_session_sec,
       CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
FROM vpn WHERE status = 'SUCCESS' GROUP BY ALL
ORDER BY total_session_sec DESC NULLS LAST, "user" ASC NULLS LAST, vpn_gateway ASC NULLS LAST"""

VPC_REJECTED_PORTS_SQL = _with(VERSIONS_CTE, FLOW) + """
SELECT dst_port, count(*) AS rejected_count FROM flow WHERE action = 'DENY'
GROUP BY dst_port ORDER BY rejected_count DESC, dst_port ASC NULLS LAST LIMIT 10"""

SEVERITY_BY_HOUR_SQL = _with(VERSIONS_CTE, FW) + """
SELECT substr("timestamp", 1, 13) AS hour, severity, count(*) AS total FROM fw
GROUP BY ALL ORDER BY hour ASC NULLS LAST, severity ASC NULLS LAST"""

DENIED_BY_COUNTRY_SQL = _with(VERSIONS_CTE, FW) + """
SELECT country_src, count(*) AS denied_count FROM fw WHERE action = 'DENY'
GROUP BY country_src ORDER BY denied_count DESC, country_src ASC NULLS LAST LIMIT 10"""

_DAILY = """
daily AS (
  SELECT substr("timestamp", 1, 10) AS day, count(*) AS total_events,
         count(*) FILTER (WHERE action = 'ALLOW') AS allowed,
         count(*) FILTER (WHERE action = 'DENY') AS blocked,
         count(*) FILTER (WHERE action = 'DROP') AS dropped,
         count(*) FILTER (WHERE action = 'RESET') AS reset_count,
         CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS total_bytes
  FROM fw GROUP BY ALL
)"""

DAILY_SUMMARY_SQL = _with(VERSIONS_CTE, FW, _DAILY) + "SELECT * FROM daily ORDER BY day ASC NULLS LAST"

HOURLY_BLOCK_RATE_SQL = _with(VERSIONS_CTE, FW) + """
SELECT substr("timestamp", 1, 13) AS hour, count(*) AS total,
       count(*) FILTER (WHERE action = 'DENY') AS blocked,
       CAST(count(*) FILTER (WHERE action = 'DENY') AS DOUBLE) / count(*) AS block_rate
FROM fw GROUP BY ALL ORDER BY hour ASC NULLS LAST"""

DAILY_TOP_BLOCKED_IPS_SQL = _with(VERSIONS_CTE, FW) + """
SELECT day, CAST(rank AS INTEGER) AS rank, src_ip, blocked_count FROM (
  SELECT day, src_ip, blocked_count,
         row_number() OVER (PARTITION BY day ORDER BY blocked_count DESC, src_ip ASC NULLS LAST) AS rank
  FROM (SELECT substr("timestamp", 1, 10) AS day, src_ip, count(*) AS blocked_count
        FROM fw WHERE action = 'DENY' GROUP BY ALL)
) WHERE rank <= 10 ORDER BY day ASC NULLS LAST, rank"""

DENIED_PORTS_ALL_SOURCES_SQL = _with(VERSIONS_CTE, FW, FLOW) + """
SELECT dst_port, count(*) FILTER (WHERE o = 'fw') AS firewall_denied,
       count(*) FILTER (WHERE o = 'fl') AS flow_denied, count(*) AS total
FROM (SELECT dst_port, 'fw' AS o FROM fw WHERE action = 'DENY'
      UNION ALL SELECT dst_port, 'fl' AS o FROM flow WHERE action = 'DENY')
GROUP BY dst_port ORDER BY total DESC, dst_port ASC NULLS LAST"""

# --------------------------------------------------------------- measures

_SESSIONS = """
sessions AS (
  SELECT "user", vpn_gateway, CAST(sum(session_duration_sec) AS BIGINT) AS total_session_sec,
         CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
  FROM vpn WHERE status = 'SUCCESS' GROUP BY ALL
)"""

_FAILED = """
failed AS (
  SELECT "user", count(*) AS failed_attempts FROM vpn WHERE status = 'FAIL'
  GROUP BY "user" ORDER BY failed_attempts DESC, "user" ASC NULLS LAST LIMIT 10
)"""

_FAILED_ALL = """
failed_all AS (SELECT "user", count(*) AS failed_attempts FROM vpn WHERE status = 'FAIL' GROUP BY "user")"""

BLOCK_RATE_SQL = _with(VERSIONS_CTE, FW, _DAILY) + """
SELECT coalesce(CAST(sum(blocked) AS DOUBLE) / nullif(sum(total_events), 0), 0.0) AS block_rate,
       CAST(coalesce(sum(blocked), 0) AS BIGINT) AS blocked,
       CAST(coalesce(sum(total_events), 0) AS BIGINT) AS total_events FROM daily"""

EXECUTIVE_KPIS_SQL = _with(VERSIONS_CTE, FW, _DAILY) + """
SELECT CAST(coalesce(sum(total_events), 0) AS BIGINT) AS total_events,
       CAST(coalesce(sum(blocked), 0) AS BIGINT) AS blocked,
       coalesce(CAST(sum(blocked) AS DOUBLE) / nullif(sum(total_events), 0), 0.0) AS block_rate FROM daily"""

ACTIVE_VPN_USERS_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS) + (
    'SELECT count(DISTINCT "user") AS active_users FROM sessions'
)

VPN_DATA_GB_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS) + (
    "SELECT coalesce(CAST(sum(total_bytes) AS DOUBLE), 0.0) / 1e9 AS data_gb FROM sessions"
)

VPN_SESSION_HOURS_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS) + (
    "SELECT coalesce(CAST(sum(total_session_sec) AS DOUBLE), 0.0) / 3600.0 AS session_hours FROM sessions"
)

FAILED_AUTH_AVG_SQL = _with(VERSIONS_CTE, VPN, _FAILED) + (
    "SELECT coalesce(avg(failed_attempts), 0.0) AS failed_auth_avg FROM failed"
)

FAILED_AUTH_DEVIATION_SQL = _with(VERSIONS_CTE, VPN, _FAILED) + """
SELECT "user", failed_attempts,
       coalesce((failed_attempts - m) / nullif(m, 0), 0.0) AS deviation
FROM failed, (SELECT avg(failed_attempts) AS m FROM failed)"""

FAILED_AUTH_COLOR_SQL = _with(VERSIONS_CTE, VPN, _FAILED) + """
SELECT "user", CASE WHEN coalesce((failed_attempts - m) / nullif(m, 0), 0.0) >= 0
                    THEN '#FF4D4F' ELSE '#7DD3FC' END AS color
FROM failed, (SELECT avg(failed_attempts) AS m FROM failed)"""

FAILED_AUTH_ALL_USERS_SQL = _with(VERSIONS_CTE, VPN, _FAILED_ALL) + """
SELECT "user", failed_attempts, m AS mean,
       coalesce((failed_attempts - m) / nullif(m, 0), 0.0) AS deviation,
       CASE WHEN coalesce((failed_attempts - m) / nullif(m, 0), 0.0) >= 0 THEN '#FF4D4F' ELSE '#7DD3FC' END AS color
FROM failed_all, (SELECT avg(failed_attempts) AS m FROM failed_all)"""

_GW = """
  CAST(coalesce(sum(total_bytes) FILTER (WHERE vpn_gateway = 'vpn-gw-01'), 0) AS BIGINT) AS gw01_bytes,
  CAST(coalesce(sum(total_bytes) FILTER (WHERE vpn_gateway = 'vpn-gw-02'), 0) AS BIGINT) AS gw02_bytes"""

_IMB = "coalesce(abs(gw01_bytes - gw02_bytes) / nullif((gw01_bytes + gw02_bytes) / 2.0, 0), 0.0) AS imbalance"

GATEWAY_IMBALANCE_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS) + f"""
SELECT "user", gw01_bytes, gw02_bytes, {_IMB}
FROM (SELECT "user", {_GW} FROM sessions GROUP BY "user")"""

GATEWAY_IMBALANCE_OVERALL_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS) + f"""
SELECT gw01_bytes, gw02_bytes, {_IMB} FROM (SELECT {_GW} FROM sessions)"""

SEVERITY_HEATMAP_SQL = _with(VERSIONS_CTE, FW) + """
SELECT hour,
  CAST(coalesce(sum(total) FILTER (WHERE severity = 'low'), 0) AS BIGINT) AS low,
  CAST(coalesce(sum(total) FILTER (WHERE severity = 'medium'), 0) AS BIGINT) AS medium,
  CAST(coalesce(sum(total) FILTER (WHERE severity = 'high'), 0) AS BIGINT) AS high,
  CAST(coalesce(sum(total) FILTER (WHERE severity = 'critical'), 0) AS BIGINT) AS critical
FROM (SELECT substr("timestamp", 1, 13) AS hour, severity, count(*) AS total FROM fw GROUP BY ALL)
GROUP BY hour ORDER BY hour ASC NULLS LAST"""

VPN_KPIS_SQL = _with(VERSIONS_CTE, VPN, _SESSIONS, _FAILED) + """
SELECT (SELECT count(DISTINCT "user") FROM sessions) AS active_users,
       (SELECT CAST(coalesce(sum(failed_attempts), 0) AS BIGINT) FROM failed) AS failed_attempts,
       (SELECT coalesce(CAST(sum(total_bytes) AS DOUBLE), 0.0) / 1e9 FROM sessions) AS data_gb,
       (SELECT coalesce(CAST(sum(total_session_sec) AS DOUBLE), 0.0) / 3600.0 FROM sessions) AS session_hours"""

# ---------------------------------------------------------------- quality

_ROWNUM = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY line_no) AS row_num FROM {t}_text
)"""


def _issues_sql() -> str:
    parts = []
    ctes = [VERSIONS_CTE]
    for s, name in zip(SOURCES, ("fw", "vpn", "flow")):
        ctes.append(_processed_cte(s, name))
        ctes.append(f"""
{name}_issues AS (
  SELECT {_q(s.name)} AS source, r.object_key, n.row_num, f.field, f.pos
  FROM {s.raw_table} r
  JOIN cur c ON c.object_key = r.object_key AND c.version_id = r.version_id AND c.source = {_q(s.name)}
  JOIN (SELECT object_key, line_no, row_number() OVER (PARTITION BY object_key ORDER BY line_no) AS row_num
        FROM {name}_text) n ON n.object_key = r.object_key AND n.line_no = r.line_no
  CROSS JOIN (VALUES {", ".join(f"({i}, {_q(f)})" for i, f in enumerate(s.fields))}) f(pos, field)
  WHERE CASE f.field {" ".join(f"WHEN {_q(f)} THEN {_missing('r.' + chr(34) + f + chr(34))}" for f in s.fields)} END
)""")
        parts.append(f"SELECT * FROM {name}_issues")
    ctes.append("all_issues AS (" + " UNION ALL ".join(parts) + ")")
    return _with(*ctes) + """
SELECT source, object_key, row_num, field,
       row_number() OVER (PARTITION BY object_key ORDER BY row_num, pos) AS seq,
       'row ' || row_num || ': missing field ''' || field || '''' AS message
FROM all_issues"""


QUALITY_ISSUES_SQL = _issues_sql()
ISSUE_SAMPLE_SQL = f"SELECT * FROM ({QUALITY_ISSUES_SQL}) WHERE seq <= 10"

FILE_ROW_NUMBERS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_q(s.name)} AS source, object_key, version_id, line_no, "
    f"row_number() OVER (PARTITION BY object_key, version_id ORDER BY line_no) AS row_num FROM {s.raw_table}"
    for s in SOURCES
)


def _manifest_sql() -> str:
    parts = []
    for s in SOURCES:
        nmiss = " + ".join(f"CAST({_missing('r.' + chr(34) + f + chr(34))} AS INTEGER)" for f in s.fields)
        parts.append(f"""
SELECT c.object_key, c.version_id, {_q(s.name)} AS source,
       count(r.line_no) AS record_count,
       CAST(coalesce(sum({nmiss}) FILTER (WHERE r.line_no IS NOT NULL), 0) AS BIGINT) AS issues_count,
       count(r.line_no) FILTER (WHERE r.line_no IS NOT NULL AND {nmiss} > 0) AS flagged_rows,
       c.size_bytes, c.event_time
FROM cur c LEFT JOIN {s.raw_table} r ON r.object_key = c.object_key AND r.version_id = c.version_id
WHERE c.source = {_q(s.name)}
GROUP BY c.object_key, c.version_id, c.size_bytes, c.event_time""")
    return _with(VERSIONS_CTE) + "\nUNION ALL\n".join(parts)


FILE_MANIFEST_SQL = _manifest_sql()

_FILE_DATE = (
    "coalesce(nullif(regexp_extract(object_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), "
    "nullif(replace(regexp_extract(object_key, '([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '/', '-'), ''))"
)

ISSUE_RATE_BY_DAY_SQL = f"""
SELECT source, {_FILE_DATE} AS file_date, count(*) AS files, CAST(sum(record_count) AS BIGINT) AS rows,
       CAST(sum(flagged_rows) AS BIGINT) AS flagged, CAST(sum(issues_count) AS BIGINT) AS issues,
       coalesce(CAST(sum(flagged_rows) AS DOUBLE) / nullif(sum(record_count), 0), 0.0) AS flagged_share
FROM ({FILE_MANIFEST_SQL}) GROUP BY ALL"""


def _current_raw(s: SourceSchema) -> str:
    return (
        f"(SELECT r.* FROM {s.raw_table} r JOIN cur c ON c.object_key = r.object_key "
        f"AND c.version_id = r.version_id AND c.source = {_q(s.name)})"
    )


UNPARSED_TIMESTAMPS_SQL = _with(VERSIONS_CTE) + "\nUNION ALL\n".join(
    f"SELECT {_q(s.name)} AS source, \"timestamp\" AS value, count(*) AS rows, count(DISTINCT object_key) AS files "
    f"FROM {_current_raw(s)} WHERE NOT {_missing(chr(34) + 'timestamp' + chr(34))} "
    f"AND {_canonical_ts(chr(34) + 'timestamp' + chr(34))} IS NULL GROUP BY ALL"
    for s in SOURCES
)

ACTION_VOCABULARY_SQL = _with(VERSIONS_CTE) + "\nUNION ALL\n".join(
    f"SELECT {_q(s.name)} AS source, {_nz(chr(34) + s.decision_column + chr(34))} AS raw, "
    f"{_norm_action(chr(34) + s.decision_column + chr(34))} AS normalized, count(*) AS rows "
    f"FROM {_current_raw(s)} GROUP BY ALL"
    for s in SOURCES
)

LATE_ROWS_SQL = _with(VERSIONS_CTE) + "\nUNION ALL\n".join(
    f"""SELECT {_q(s.name)} AS source, file_date, count(*) AS rows, count(d) AS dated,
       count(*) FILTER (WHERE d < try_cast(file_date AS DATE)) AS late,
       count(*) FILTER (WHERE d > try_cast(file_date AS DATE)) AS early
FROM (SELECT {_FILE_DATE} AS file_date,
             try_cast(substr({_canonical_ts(_nz(chr(34) + 'timestamp' + chr(34)))}, 1, 10) AS DATE) AS d
      FROM {_current_raw(s)}) GROUP BY file_date"""
    for s in SOURCES
)


def _numeric_failures_sql() -> str:
    parts = []
    for s in SOURCES:
        for c, kind in s.numeric.items():
            col = f'"{c}"'
            typed = _double_text(col) if kind == "double" else _int_text(col, kind)
            parts.append(
                f"SELECT {_q(s.name)} AS source, {_q(c)} AS column_name, "
                f"count(*) FILTER (WHERE NOT {_missing(col)}) AS present, "
                f"count(*) FILTER (WHERE NOT {_missing(col)} AND {typed} IS NULL) AS failed, "
                f"count(DISTINCT CASE WHEN NOT {_missing(col)} AND {typed} IS NULL THEN {col} END) AS distinct_failed "
                f"FROM {_current_raw(s)}"
            )
    return _with(VERSIONS_CTE) + "\nUNION ALL\n".join(parts)


NUMERIC_CAST_FAILURES_SQL = _numeric_failures_sql()


def _header_sql() -> str:
    decl = "CASE source " + " ".join(
        f"WHEN {_q(s.name)} THEN [{', '.join(_q(f) for f in s.fields)}]" for s in SOURCES
    ) + " END"
    return _with(VERSIONS_CTE) + f"""
SELECT object_key, source, has_bom,
       list_filter(decl, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(decl, x)) AS extra,
       list_filter(names, lambda x: list_contains(decl, x)) <> list_filter(decl, lambda x: list_contains(names, x)) AS reordered,
       len(list_filter(decl, lambda x: NOT list_contains(names, x))) = 0
         AND len(list_filter(names, lambda x: NOT list_contains(decl, x))) = 0
         AND list_filter(names, lambda x: list_contains(decl, x)) = list_filter(decl, lambda x: list_contains(names, x))
         AND NOT has_bom AS conforms
FROM (
  SELECT object_key, source, starts_with(header, chr(65279)) AS has_bom,
         string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ',') AS names,
         {decl} AS decl
  FROM cur WHERE source IS NOT NULL AND header IS NOT NULL
)"""


HEADER_CONFORMANCE_SQL = _header_sql()

KEY_FINDINGS_SQL = _with(VERSIONS_CTE, FW, VPN, FLOW, _DAILY, _FAILED) + """
SELECT 'total_events' AS metric, CAST(NULL AS VARCHAR) AS subject, CAST(sum(total_events) AS DOUBLE) AS value
FROM daily HAVING count(*) > 0
UNION ALL
SELECT 'block_rate', NULL, coalesce(CAST(sum(blocked) AS DOUBLE) / nullif(sum(total_events), 0), 0.0)
FROM daily HAVING count(*) > 0
UNION ALL
SELECT * FROM (SELECT 'top_blocked_ip', src_ip, CAST(count(*) AS DOUBLE) AS n FROM fw WHERE action = 'DENY'
               GROUP BY src_ip ORDER BY n DESC, src_ip ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_denied_country', country_src, CAST(count(*) AS DOUBLE) AS n FROM fw WHERE action = 'DENY'
               GROUP BY country_src ORDER BY n DESC, country_src ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_rejected_port', CAST(dst_port AS VARCHAR), CAST(count(*) AS DOUBLE) AS n FROM flow
               WHERE action = 'DENY' GROUP BY dst_port ORDER BY n DESC, dst_port ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_failed_user', "user", CAST(failed_attempts AS DOUBLE) FROM failed
               ORDER BY failed_attempts DESC, "user" ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'total_failed_auth', NULL, CAST(sum(failed_attempts) AS DOUBLE) FROM failed HAVING count(*) > 0
UNION ALL
SELECT * FROM (SELECT 'top_talker', src_ip, CAST(sum(bytes_sent + bytes_received) AS DOUBLE) AS b FROM fw
               GROUP BY src_ip ORDER BY b DESC NULLS LAST, src_ip ASC NULLS LAST LIMIT 1)"""

_ACCEPTED = _canonical_ts('"timestamp"')

KEY_FINDINGS_BY_DAY_SQL = KEY_FINDINGS_SQL
for _name in ("fw", "vpn", "flow"):  # the processed rows of the range only
    KEY_FINDINGS_BY_DAY_SQL = KEY_FINDINGS_BY_DAY_SQL.replace(
        f" FROM {_name}_text", f" FROM {_name}_text WHERE substr(\"timestamp\", 1, 10) BETWEEN '2026-03-08' AND '2026-03-14'")

ADDRESS_ACTIVITY_SQL = _with(VERSIONS_CTE, FW, VPN, FLOW) + f"""
SELECT src_ip, count(*) FILTER (WHERE s = 'f') AS firewall_events, count(*) FILTER (WHERE s = 'f' AND d) AS firewall_denied,
       count(*) FILTER (WHERE s = 'v') AS vpn_events, count(*) FILTER (WHERE s = 'v' AND d) AS failed_logins,
       count(DISTINCT u) FILTER (WHERE d) AS users_failed,
       count(*) FILTER (WHERE s = 'c') AS flow_events, count(*) FILTER (WHERE s = 'c' AND d) AS flow_denied,
       CAST(coalesce(bool_or(d) FILTER (WHERE s = 'f'), false) AS INT) + CAST(coalesce(bool_or(d) FILTER (WHERE s = 'v'), false) AS INT)
       + CAST(coalesce(bool_or(d) FILTER (WHERE s = 'c'), false) AS INT) AS denying_sources, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT src_ip, 'f' AS s, action = 'DENY' AS d, NULL AS u, {_ACCEPTED} AS t FROM fw
      UNION ALL SELECT src_ip, 'v', status = 'FAIL', "user", {_ACCEPTED} FROM vpn
      UNION ALL SELECT src_ip, 'c', action = 'DENY', NULL, {_ACCEPTED} FROM flow)
WHERE src_ip IS NOT NULL AND src_ip <> '-' GROUP BY src_ip"""

PORT_SCANS_SQL = _with(VERSIONS_CTE, FW, FLOW) + f"""
, d AS (SELECT substr({_ACCEPTED}, 1, 10) AS day, src_ip, dst_ip, dst_port FROM fw WHERE action = 'DENY' AND src_ip IS NOT NULL
        UNION ALL SELECT substr({_ACCEPTED}, 1, 10), src_ip, dst_ip, dst_port FROM flow WHERE action = 'DENY' AND src_ip IS NOT NULL),
t AS (SELECT DISTINCT * FROM d WHERE dst_ip IS NOT NULL AND dst_port IS NOT NULL),
h AS (SELECT day, src_ip, max(n) AS n FROM (SELECT day, src_ip, count(*) AS n FROM t GROUP BY day, src_ip, dst_ip) GROUP BY ALL),
p AS (SELECT day, src_ip, max(n) AS n FROM (SELECT day, src_ip, count(*) AS n FROM t GROUP BY day, src_ip, dst_port) GROUP BY ALL)
SELECT a.day, a.src_ip, a.denied, coalesce(h.n, 0) AS ports_on_one_host, coalesce(p.n, 0) AS hosts_on_one_port
FROM (SELECT day, src_ip, count(*) AS denied FROM d GROUP BY ALL) a
LEFT JOIN h ON a.src_ip = h.src_ip AND a.day IS NOT DISTINCT FROM h.day
LEFT JOIN p ON a.src_ip = p.src_ip AND a.day IS NOT DISTINCT FROM p.day"""

LOGINS_AFTER_FAILURES_SQL = _with(VERSIONS_CTE, VPN) + f"""
, v AS (SELECT row_number() OVER () AS i, *, CAST({_ACCEPTED} AS TIMESTAMP) AS at FROM vpn WHERE "user" IS NOT NULL)
SELECT any_value(l.object_key) AS object_key, any_value(l.line_no) AS line_no, any_value(l."user") AS "user",
       any_value(l."timestamp") AS "timestamp", any_value(l.src_ip) AS src_ip, count(*) AS failures,
       count(DISTINCT f.src_ip) AS addresses, coalesce(bool_or(f.src_ip = l.src_ip), false) AS same_address
FROM v l JOIN v f ON l."user" = f."user" AND f.at >= l.at - INTERVAL 1 HOUR AND f.at < l.at
WHERE l.event_type = 'AUTH_SUCCESS' AND l.status = 'SUCCESS' AND f.status = 'FAIL' GROUP BY l.i HAVING count(*) >= 3"""


def _events(source: str, table: str, device: str, user: str, dst_ip: str, dst_port: str, protocol: str, decision: str, size: str) -> str:
    return f"""SELECT '{source}' AS source, object_key, line_no, substr({_ACCEPTED}, 1, 10) AS day, "timestamp", {device} AS device, {user} AS "user", src_ip,
       {dst_ip} AS dst_ip, {dst_port} AS dst_port,
       CASE upper({protocol}) WHEN '6' THEN 'TCP' WHEN '17' THEN 'UDP' WHEN '1' THEN 'ICMP' ELSE upper({protocol}) END AS protocol,
       {decision} AS decision, try_cast({size} AS BIGINT) AS bytes, _has_issues FROM {table}"""


CURATED_EVENTS_SQL = _with(VERSIONS_CTE, FW, VPN, FLOW) + " UNION ALL ".join((
    _events("firewall", "fw", "device_id", "NULL", "dst_ip", "dst_port", "protocol", "action", "(CAST(bytes_sent AS HUGEINT) + bytes_received)"),
    _events("vpn", "vpn", "device_id", '"user"', "NULL", "CAST(NULL AS INTEGER)", "CAST(NULL AS VARCHAR)", "status", "bytes_transferred"),
    _events("vpc-flow", "flow", "interface_id", "NULL", "dst_ip", "dst_port", "protocol", "action", "bytes"),
))

ADDRESS_SEARCH_SQL = f"""
SELECT source, object_key, line_no, CASE WHEN src_ip = '198.18.3.9' AND dst_ip = src_ip THEN 'both' WHEN src_ip = '198.18.3.9' THEN 'from' ELSE 'to' END AS direction,
       * EXCLUDE (source, object_key, line_no)
FROM ({CURATED_EVENTS_SQL}) WHERE '198.18.3.9' IN (src_ip, dst_ip)"""

DENIED_NETWORKS_SQL = _with(VERSIONS_CTE, FW, FLOW) + r"""
, d AS (SELECT src_ip AS ip FROM (SELECT action, src_ip FROM fw UNION ALL SELECT action, src_ip FROM flow)
        WHERE action = 'DENY' AND regexp_full_match(src_ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}') AND NOT suffix(src_ip, '.'))
, t AS (SELECT count(*) AS total FROM d)
, p AS (SELECT ip, ip || '/32' AS n32, regexp_extract(ip, '^(\d+\.\d+\.\d+)\.', 1) || '.0/24' AS n24,
               regexp_extract(ip, '^(\d+\.\d+)\.', 1) || '.0.0/16' AS n16, regexp_extract(ip, '^(\d+)\.', 1) || '.0.0.0/8' AS n8 FROM d)
, r32 AS (SELECT n32 AS n, count(*) AS own FROM p GROUP BY 1 HAVING count(*) * 100 >= (SELECT total FROM t))
, r24 AS (SELECT n24 AS n, count(*) AS own FROM p WHERE n32 NOT IN (SELECT n FROM r32) GROUP BY 1 HAVING count(*) * 100 >= (SELECT total FROM t))
, r16 AS (SELECT n16 AS n, count(*) AS own FROM p WHERE n32 NOT IN (SELECT n FROM r32) AND n24 NOT IN (SELECT n FROM r24)
          GROUP BY 1 HAVING count(*) * 100 >= (SELECT total FROM t))
, r8 AS (SELECT n8 AS n, count(*) AS own FROM p WHERE n32 NOT IN (SELECT n FROM r32) AND n24 NOT IN (SELECT n FROM r24) AND n16 NOT IN (SELECT n FROM r16)
         GROUP BY 1 HAVING count(*) * 100 >= (SELECT total FROM t))
SELECT n AS network, CAST(string_split(n, '/')[2] AS INTEGER) AS prefix, (SELECT count(*) FROM p WHERE n IN (n32, n24, n16, n8)) AS denied, own AS own_denied
FROM (FROM r32 UNION ALL FROM r24 UNION ALL FROM r16 UNION ALL FROM r8)"""

ACTIVE_USERS_BY_RANGE_SQL = _with(VERSIONS_CTE, VPN) + f"""
, a AS (SELECT DISTINCT "user", substr({_ACCEPTED}, 1, 10) AS day FROM vpn WHERE status = 'SUCCESS' AND "user" IS NOT NULL AND {_ACCEPTED} IS NOT NULL)
, d AS (SELECT DISTINCT day FROM a)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT "user") AS active_users
FROM d f JOIN d l ON f.day <= l.day JOIN a ON a.day BETWEEN f.day AND l.day GROUP BY 1, 2"""

VPN_CONCURRENCY_SQL = _with(VERSIONS_CTE, VPN) + f"""
, s AS (SELECT vpn_gateway AS gateway, CAST({_ACCEPTED} AS TIMESTAMP) AS closed, closed - to_seconds(session_duration_sec) AS opened FROM vpn
        WHERE event_type = 'SESSION_END' AND status = 'SUCCESS' AND session_duration_sec BETWEEN 60 AND 28800 AND {_ACCEPTED} IS NOT NULL)
, p AS (SELECT gateway, unnest(generate_series(date_trunc('day', opened), closed - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day, opened, closed FROM s)
, q AS (SELECT gateway, day, greatest(opened, day) AS opened, least(closed, day + INTERVAL 1 DAY) AS closed FROM p)
, c AS (SELECT a.gateway, a.day, a.opened AS moment, count(*) AS n FROM (SELECT DISTINCT gateway, day, opened FROM q) a
        JOIN q b ON a.gateway IS NOT DISTINCT FROM b.gateway AND a.day = b.day AND b.opened <= a.opened AND b.closed > a.opened GROUP BY 1, 2, 3)
, m AS (SELECT *, row_number() OVER (PARTITION BY gateway, day ORDER BY n DESC, moment) AS i FROM c)
SELECT m.gateway AS vpn_gateway, strftime(m.day, '%Y-%m-%d') AS day, (SELECT count(*) FROM q WHERE q.gateway IS NOT DISTINCT FROM m.gateway AND q.day = m.day) AS sessions,
       n AS peak, strftime(moment, '%Y-%m-%dT%H:%M:%S') AS peak_at FROM m WHERE i = 1"""

REQUIRED_FIELD_ISSUES_SQL = _with(VERSIONS_CTE) + "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT {_q(s.name)} AS source, object_key, line_no, list_filter(["
    + ", ".join(f"CASE WHEN {_missing(chr(34) + f + chr(34))} THEN {_q(f)} END" for f in s.fields if f != "failure_reason")
    + f"], lambda x: x IS NOT NULL) AS missing FROM {s.raw_table} JOIN cur USING (object_key, version_id) WHERE source = {_q(s.name)}) WHERE len(missing) > 0"
    for s in SOURCES
)

FAILED_AUTH_BY_SOURCE_IP_SQL = _with(VERSIONS_CTE, VPN) + """
SELECT src_ip, count(*) AS failed_attempts, count(DISTINCT "user") AS users,
       min(substr(""" + _canonical_ts('"timestamp"') + """, 1, 10)) AS first_day,
       max(substr(""" + _canonical_ts('"timestamp"') + """, 1, 10)) AS last_day
FROM vpn WHERE status = 'FAIL' GROUP BY src_ip ORDER BY failed_attempts DESC, src_ip ASC NULLS LAST"""

GATEWAY_IMBALANCE_BY_DAY_SQL = _with(VERSIONS_CTE, VPN) + """
SELECT day, gw01_bytes, gw02_bytes,
       coalesce(abs(gw01_bytes - gw02_bytes) / nullif((gw01_bytes + gw02_bytes) / 2.0, 0), 0.0) AS imbalance
FROM (SELECT substr("timestamp", 1, 10) AS day,
             CAST(coalesce(sum(bytes_transferred) FILTER (WHERE vpn_gateway = 'vpn-gw-01'), 0) AS BIGINT) AS gw01_bytes,
             CAST(coalesce(sum(bytes_transferred) FILTER (WHERE vpn_gateway = 'vpn-gw-02'), 0) AS BIGINT) AS gw02_bytes
      FROM vpn WHERE status = 'SUCCESS' GROUP BY 1)
ORDER BY day ASC NULLS LAST"""


def normalized_source_sql(source: str, run_time: str) -> str:
    """All rows and versions of one source's raw table, normalised, with
    `_processed_at` fixed to `run_time` (`YYYY-MM-DDTHH:MM:SS`)."""
    schema = source_schema(source)
    cols = []
    for f in schema.fields:
        qf = f'"{f}"'
        if f == "timestamp":
            expr = _norm_ts(qf)
        elif f == schema.decision_column:
            expr = _norm_action(qf)
        else:
            expr = _nz(qf)
        cols.append(f"{expr} AS {qf}")
    flag = " OR ".join(_missing(f'"{f}"') for f in schema.fields)
    return (
        f"SELECT object_key, version_id, line_no, {', '.join(cols)}, {_q(schema.name)} AS _source, "
        f"{_q(run_time)} AS _processed_at, ({flag}) AS _has_issues FROM {schema.raw_table}"
    )


def typed_source_sql(source: str, run_time: str) -> str:
    """Processed rows of current versions of one source, typed, with
    `_processed_at` fixed to `run_time`."""
    schema = source_schema(source)
    name = {"firewall": "fw", "vpn": "vpn", "vpc-flow": "flow"}[source]
    cols = ", ".join(f'"{f}"' for f in schema.fields)
    return _with(VERSIONS_CTE, _processed_cte(schema, name)) + (
        f"SELECT object_key, line_no, {cols}, {_q(schema.name)} AS _source, {_q(run_time)} AS _processed_at, "
        f"_has_issues FROM {name}"
    )

# ------------------------------------------------------- writes and streams

INGEST_BATCH_SQL = f"""
SELECT source, count(*) AS files, CAST(sum(record_count) AS BIGINT) AS records,
       CAST(sum(flagged_rows) AS BIGINT) AS flagged_rows, CAST(sum(issues_count) AS BIGINT) AS issues
FROM ({FILE_MANIFEST_SQL}) GROUP BY source"""

INGEST_STREAM_SQL = f"SELECT object_key, version_id, source, record_count, issues_count FROM ({FILE_MANIFEST_SQL})"

STREAM_FILE_MANIFEST_SQL = FILE_MANIFEST_SQL

STREAM_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL

MEASURES_SQL = _with(VERSIONS_CTE, FW, VPN, _DAILY, _SESSIONS, _FAILED) + f"""
SELECT 'block_rate' AS measure,
       coalesce(CAST(sum(blocked) AS DOUBLE) / nullif(sum(total_events), 0), 0.0) AS value FROM daily
UNION ALL SELECT 'active_vpn_users', CAST(count(DISTINCT "user") AS DOUBLE) FROM sessions
UNION ALL SELECT 'vpn_data_gb', coalesce(CAST(sum(total_bytes) AS DOUBLE), 0.0) / 1e9 FROM sessions
UNION ALL SELECT 'vpn_session_hours', coalesce(CAST(sum(total_session_sec) AS DOUBLE), 0.0) / 3600.0 FROM sessions
UNION ALL SELECT 'failed_auth_avg', coalesce(avg(failed_attempts), 0.0) FROM failed
UNION ALL SELECT 'gateway_imbalance_overall', {_IMB.replace(' AS imbalance', '')}
          FROM (SELECT {_GW} FROM sessions)"""


def _report_count(name: str, sql: str) -> str:
    return f"SELECT {_q(name)} AS file_name, count(*) AS rows FROM ({sql})"


REPORT_EXPORT_SQL = "\nUNION ALL\n".join(_report_count(f, s) for f, s in (
    ("q1_top_blocked_ips.csv", TOP_BLOCKED_IPS_SQL),
    ("q2_traffic_by_hour.csv", TRAFFIC_BY_HOUR_SQL),
    ("q3_top_talkers.csv", TOP_TALKERS_SQL),
    ("q4_vpn_failed_auth.csv", VPN_FAILED_AUTH_SQL),
    ("q5_vpn_sessions.csv", VPN_SESSIONS_SQL),
    ("q6_vpc_rejected_ports.csv", VPC_REJECTED_PORTS_SQL),
    ("q7_severity_by_hour.csv", SEVERITY_BY_HOUR_SQL),
    ("q8_denied_by_country.csv", DENIED_BY_COUNTRY_SQL),
    ("q9_daily_summary.csv", DAILY_SUMMARY_SQL),
))

PARTITIONED_PARQUET_SQL = _with(VERSIONS_CTE, FW, VPN, FLOW) + "\nUNION ALL\n".join(
    f"SELECT {_q(s)} AS source, object_key, line_no, substr({_canonical_ts(chr(34) + 'timestamp' + chr(34))}, 1, 10) AS day "
    f"FROM {n}"
    for s, n in (("firewall", "fw"), ("vpn", "vpn"), ("vpc-flow", "flow"))
)


def _reingest_sql() -> str:
    counts = "\nUNION ALL\n".join(
        f"SELECT {_q(s.name)} AS source, object_key, version_id, count(*) AS n FROM {s.raw_table} GROUP BY ALL"
        for s in SOURCES
    )
    return _with(VERSIONS_CTE) + f"""
, counts AS ({counts}),
replaced AS (
  SELECT object_key, version_id FROM (
    SELECT s.object_key, s.version_id,
           row_number() OVER (PARTITION BY s.object_key ORDER BY s.event_time DESC, s.sequencer DESC) AS k
    FROM sel s JOIN cur c ON c.object_key = s.object_key AND s.version_id <> c.version_id
  ) WHERE k = 1
)
SELECT c.object_key, c.source, c.version_id AS kept_version_id, p.version_id AS replaced_version_id, c.versions,
       coalesce(o.n, 0) AS old_records, coalesce(nw.n, 0) AS new_records
FROM cur c JOIN replaced p ON p.object_key = c.object_key
LEFT JOIN counts o ON o.source = c.source AND o.object_key = c.object_key AND o.version_id = p.version_id
LEFT JOIN counts nw ON nw.source = c.source AND nw.object_key = c.object_key AND nw.version_id = c.version_id
WHERE c.source IS NOT NULL AND c.versions > 1"""


REINGEST_REPLACE_SQL = _reingest_sql()
