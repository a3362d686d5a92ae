"""Reference SQL (DuckDB dialect) stating what each named query returns.

The statements run over views named after the stored tables
(``traffic_log``, ``login_events``, ``page_visits``, ``log_lines``,
``prefix_buckets``).  They are written independently of the Spark plans, as
plain window and join SQL over whole tables, and serve as the tests'
reference results.
"""

from __future__ import annotations

TAB = "chr(9)"


def _lines(folder: str, sep_regex: str, sep_char: str) -> str:
    """Lines under ``folder`` with their fields ``f`` (trailing empties dropped)."""
    stripped = f"regexp_replace(line, '{sep_regex}+$', '')"
    return (
        f"SELECT path, line_no, line, CASE WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {sep_char}) END AS f "
        f"FROM log_lines WHERE starts_with(path, '{folder}')"
    )


def _is_long(x: str) -> str:
    return f"(coalesce(regexp_matches({x}, '^[+-]?[0-9]+$'), false) AND try_cast({x} AS BIGINT) IS NOT NULL)"


def _is_int(x: str) -> str:
    return f"(coalesce(regexp_matches({x}, '^[+-]?[0-9]+$'), false) AND try_cast({x} AS INTEGER) IS NOT NULL)"


def _long(x: str) -> str:
    return f"CASE WHEN {_is_long(x)} THEN CAST({x} AS BIGINT) END"


_TIME_RE = "^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"


def _time(x: str, lenient: bool = False) -> str:
    """Timestamp of log time text ``x`` or null (strict or lenient calendar)."""
    parts = [f"try_cast(regexp_extract({x}, '{_TIME_RE}', {i}) AS BIGINT)" for i in range(1, 6)]
    y, mo, d, h, mi = parts
    if lenient:
        value = (f"try(make_timestamp({y}, 1, 1, 0, 0, 0) + to_months({mo} - 1) + to_days({d} - 1)"
                 f" + to_hours({h}) + to_minutes({mi}))")
    else:
        valid = (f"{mo} BETWEEN 1 AND 12 AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {d} >= 1 "
                 f"AND {d} <= day(last_day(make_date({y}, {mo}, 1)))")
        value = f"CASE WHEN {valid} THEN make_timestamp({y}, {mo}, {d}, {h}, {mi}, 0) END"
    return f"CASE WHEN regexp_matches({x}, '{_TIME_RE}') THEN {value} END"


# ------------------------------------------------------------------ shared relations

RECORDS = "SELECT * FROM traffic_log WHERE phone IS NOT NULL AND up_flow IS NOT NULL AND down_flow IS NOT NULL"

TOTALS = (
    f"SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, "
    f"(sum(up_flow) + sum(down_flow))::BIGINT AS total_flow FROM ({RECORDS}) GROUP BY phone"
)

EVENTS = "SELECT * FROM login_events WHERE event_time IS NOT NULL AND flag IS NOT NULL"

SEQ_SESSIONS = (
    "SELECT username, pip AS ip, pt AS online_time, event_time AS offline_time FROM ("
    "SELECT *, lag(flag) OVER w AS pf, lag(ip) OVER w AS pip, lag(event_time) OVER w AS pt "
    f"FROM ({EVENTS}) WINDOW w AS (PARTITION BY username ORDER BY source_file, line_no)) "
    "WHERE flag <> 1 AND pf = 1"
)

RANKED_EVENTS = (
    "SELECT username, ip, event_time, flag = 1 AS is_login, "
    "row_number() OVER (PARTITION BY username, ip, flag = 1 ORDER BY event_time) AS rn "
    f"FROM ({EVENTS})"
)

RANK_SESSIONS = (
    "SELECT a.username, a.ip, a.event_time AS online_time, b.event_time AS offline_time "
    f"FROM ({RANKED_EVENTS}) a JOIN ({RANKED_EVENTS}) b "
    "ON a.username = b.username AND a.ip = b.ip AND a.rn = b.rn AND a.is_login AND NOT b.is_login"
)

VISITS = "SELECT * FROM page_visits WHERE access_time IS NOT NULL AND url IS NOT NULL"


def _join(sessions: str) -> str:
    return (
        "SELECT v.ip, v.access_time, v.url, s.username, s.online_time, s.offline_time "
        f"FROM ({VISITS}) v JOIN ({sessions}) s ON v.ip = s.ip "
        "AND v.access_time > s.online_time AND v.access_time < s.offline_time"
    )


SEQ_JOIN = _join(SEQ_SESSIONS)
RANK_JOIN = _join(RANK_SESSIONS)

SEQ_COUNTS = (
    "SELECT url, count(*)::BIGINT AS session_count FROM ("
    f"SELECT DISTINCT url, username, ip, online_time, offline_time FROM ({SEQ_JOIN})) GROUP BY url"
)
RANK_COUNTS = (
    "SELECT url, count(*)::BIGINT AS session_count FROM ("
    f"SELECT DISTINCT url, username, online_time, offline_time FROM ({RANK_JOIN})) GROUP BY url"
)

BUCKETED = (
    "SELECT t.*, coalesce(p.bucket, 5)::INTEGER AS bucket FROM (" + TOTALS + ") t "
    "LEFT JOIN prefix_buckets p ON length(t.phone) >= 3 AND p.prefix = substr(t.phone, 1, 3)"
)

FLOW_LINES = _lines("/logs/flow/input/", "\\t", TAB)
FLOW_REASON = (
    "CASE WHEN len(f) < 5 THEN 'too_few_fields' WHEN f[2] = '' THEN 'empty_phone' "
    f"WHEN NOT ({_is_long('f[-3]')} AND {_is_long('f[-2]')}) THEN 'bad_number' END"
)
LOGIN_LINES = _lines("/logs/login/", ",", "','")
LOGIN_REASON = (
    f"CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN ({_time('f[3]')}) IS NULL THEN 'bad_time' "
    f"WHEN NOT {_is_int('f[4]')} THEN 'bad_flag' END"
)


def _ranked_totals(source: str, extra_order: str = "") -> str:
    return (
        "SELECT row_number() OVER (ORDER BY total_flow DESC, phone" + extra_order + ")::BIGINT AS position, "
        f"phone, up_flow, down_flow, total_flow FROM ({source})"
    )


TOTALS_REPORT = (
    f"SELECT path, line_no, f[1] AS phone, {_long('f[2]')} AS up_flow, {_long('f[3]')} AS down_flow, "
    f"({_long('f[2]')} + {_long('f[3]')}) AS total_flow FROM ({_lines('/logs/flow/output/', chr(92) + 't', TAB)}) "
    f"WHERE len(f) >= 3 AND {_is_long('f[2]')} AND {_is_long('f[3]')}"
)


# ------------------------------------------------------------------ statements

FLOW_SUM = TOTALS

WITH_TOTAL_FLOW = "SELECT record_id, phone, up_flow, down_flow, up_flow + down_flow AS total_flow FROM traffic_log"

FLOW_RANKING = _ranked_totals(TOTALS)

FLOW_RANKING_LAST = _ranked_totals(
    f"SELECT * FROM ({TOTALS}) QUALIFY row_number() OVER (PARTITION BY total_flow ORDER BY phone DESC) = 1"
)

SORT_BY_TOTAL = _ranked_totals(TOTALS_REPORT, ", path, line_no")

SORT_BY_TOTAL_FIRST = _ranked_totals(
    f"SELECT phone, up_flow, down_flow, total_flow FROM ({TOTALS_REPORT}) "
    "QUALIFY row_number() OVER (PARTITION BY total_flow ORDER BY phone, up_flow) = 1"
)

FLOW_BY_PROVINCE = BUCKETED

PROVINCE_FLOW_TOTALS = (
    "SELECT b.bucket, l.region_label, count(*)::BIGINT AS phones, sum(up_flow)::BIGINT AS up_flow, "
    "sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow "
    f"FROM ({BUCKETED}) b LEFT JOIN (SELECT bucket, max(region_label) AS region_label FROM prefix_buckets "
    "GROUP BY bucket) l ON b.bucket = l.bucket GROUP BY b.bucket, l.region_label"
)

ASSIGN_PREFIX_BUCKET = (
    "SELECT t.phone, coalesce(p.bucket, 5)::INTEGER AS bucket FROM "
    "(SELECT DISTINCT phone FROM traffic_log WHERE phone IS NOT NULL) t "
    "LEFT JOIN prefix_buckets p ON length(t.phone) >= 3 AND p.prefix = substr(t.phone, 1, 3)"
)

TOP_K_PER_KEY = (
    "SELECT phone, position::INTEGER AS position, down_flow FROM (SELECT phone, down_flow, "
    "row_number() OVER (PARTITION BY phone ORDER BY down_flow DESC) AS position FROM traffic_log "
    "WHERE phone IS NOT NULL AND down_flow IS NOT NULL) WHERE position <= 3"
)

TOP_FLOW_RECORDS_PER_PHONE = (
    "SELECT phone, position::INTEGER AS position, record_id, total_flow FROM (SELECT phone, record_id, "
    "total_flow, row_number() OVER (PARTITION BY phone ORDER BY total_flow DESC, record_id) AS position "
    f"FROM (SELECT DISTINCT phone, record_id, up_flow + down_flow AS total_flow FROM ({RECORDS}))) "
    "WHERE position <= 3"
)

SESSIONS_BY_SEQUENCE = SEQ_SESSIONS

SESSIONS_BY_RANK = RANK_SESSIONS

UNMATCHED_LOGIN_EVENTS = (
    "SELECT event_id, username, ip, event_time, flag, CASE WHEN flag <> 1 AND (pf IS NULL OR pf <> 1) "
    "THEN 'orphan_logout' WHEN flag = 1 AND (nf IS NULL OR nf = 1) THEN 'unclosed_login' END AS kind FROM ("
    "SELECT *, lag(flag) OVER w AS pf, lead(flag) OVER w AS nf "
    f"FROM ({EVENTS}) WINDOW w AS (PARTITION BY username ORDER BY source_file, line_no)) "
    "WHERE (flag <> 1 AND (pf IS NULL OR pf <> 1)) OR (flag = 1 AND (nf IS NULL OR nf = 1))"
)

SURPLUS_LOGINS_BY_RANK = (
    f"SELECT a.username, a.ip, a.event_time AS login_time FROM ({RANKED_EVENTS}) a WHERE a.is_login "
    f"AND NOT EXISTS (SELECT 1 FROM ({RANKED_EVENTS}) b WHERE NOT b.is_login AND b.username = a.username "
    "AND b.ip = a.ip AND b.rn = a.rn)"
)

INVERTED_SESSIONS = (
    "SELECT username, ip, online_time, offline_time, CASE WHEN offline_time = online_time THEN 'empty' "
    f"ELSE 'inverted' END AS kind FROM ({RANK_SESSIONS}) WHERE offline_time <= online_time"
)

PAIRING_DISAGREEMENT = (
    f"(SELECT *, 'sequence_only' AS method FROM (({SEQ_SESSIONS}) EXCEPT ({RANK_SESSIONS}))) UNION ALL "
    f"(SELECT *, 'rank_only' AS method FROM (({RANK_SESSIONS}) EXCEPT ({SEQ_SESSIONS})))"
)

INTERVAL_JOIN_BROADCAST = SEQ_JOIN

INTERVAL_JOIN_SHUFFLE = RANK_JOIN

UNATTRIBUTED_VISITS = (
    f"SELECT v.visit_id, v.ip, v.access_time, v.url FROM ({VISITS}) v WHERE NOT EXISTS (SELECT 1 FROM "
    f"({SEQ_SESSIONS}) s WHERE s.ip = v.ip AND v.access_time > s.online_time AND v.access_time < s.offline_time)"
)

DISTINCT_URL_SESSIONS = f"SELECT DISTINCT url, username, ip, online_time, offline_time FROM ({SEQ_JOIN})"

URL_SESSION_COUNT = SEQ_COUNTS

URL_USER_SESSION_COUNT = RANK_COUNTS

TOP_URLS_BY_SEQUENCE = f"SELECT * FROM ({SEQ_COUNTS}) ORDER BY session_count DESC, url LIMIT 10"

TOP_URLS_BY_RANK = f"SELECT * FROM ({RANK_COUNTS}) ORDER BY session_count DESC, url LIMIT 2"

URL_COUNT_COMPARISON = (
    "SELECT coalesce(a.url, b.url) AS url, coalesce(a.session_count, 0)::BIGINT AS by_sequence, "
    f"coalesce(b.session_count, 0)::BIGINT AS by_rank FROM ({SEQ_COUNTS}) a FULL OUTER JOIN ({RANK_COUNTS}) b "
    "ON a.url = b.url"
)

SCAN_DELIMITED = f"SELECT path, line_no, f AS fields FROM ({FLOW_LINES})"

READ_FLOW_LOG = (
    f"SELECT path, line_no, f[2] AS phone, {_long('f[-3]')} AS up_flow, {_long('f[-2]')} AS down_flow "
    f"FROM ({FLOW_LINES}) WHERE ({FLOW_REASON}) IS NULL"
)

READ_SCORES = (
    f"SELECT path, line_no, f[1] AS score_key, {_long('f[2]')} AS score FROM "
    f"({_lines('/logs/topk/input/', chr(92) + 't', TAB)}) WHERE len(f) >= 2 AND {_is_long('f[2]')}"
)

READ_LOGIN_LOG = (
    f"SELECT path, line_no, f[1] AS username, f[2] AS ip, {_time('f[3]')} AS event_time, "
    f"CAST(f[4] AS INTEGER) AS flag FROM ({LOGIN_LINES}) WHERE ({LOGIN_REASON}) IS NULL"
)

READ_VISIT_LOG = (
    f"SELECT path, line_no, f[1] AS ip, {_time('f[2]')} AS access_time, f[3] AS url FROM "
    f"({_lines('/logs/visit/', ',', chr(39) + ',' + chr(39))}) WHERE len(f) >= 3 AND ({_time('f[2]')}) IS NOT NULL"
)

_JOINER = _lines("/logs/joiner/input/", ",", "','")
_IS_VISIT_FILE = "starts_with(regexp_extract(path, '([^/]*)$', 1), 'visit')"

READ_MIXED_LOGS_VISITS = (
    f"SELECT path, line_no, f[1] AS ip, {_time('f[2]')} AS access_time, f[3] AS url FROM ({_JOINER}) "
    f"WHERE {_IS_VISIT_FILE} AND len(f) >= 3 AND ({_time('f[2]')}) IS NOT NULL"
)

READ_MIXED_LOGS_SESSIONS = (
    f"SELECT path, line_no, f[1] AS username, f[2] AS ip, {_time('f[3]')} AS online_time, "
    f"{_time('f[4]')} AS offline_time FROM ({_JOINER}) WHERE NOT {_IS_VISIT_FILE} AND len(f) >= 4 "
    f"AND ({_time('f[3]')}) IS NOT NULL AND ({_time('f[4]')}) IS NOT NULL"
)

READ_FLOW_TOTALS_REPORT = TOTALS_REPORT

READ_SESSION_VISITS_REPORT = (
    f"SELECT path, line_no, f[2] AS ip, {_time('f[3]')} AS access_time, f[4] AS url, f[5] AS username, "
    f"{_time('f[6]')} AS online_time, {_time('f[7]')} AS offline_time FROM "
    f"({_lines('/logs/counter/input/', chr(92) + '|', chr(39) + '|' + chr(39))}) WHERE len(f) >= 7 "
    f"AND f[1] = 'JOIN' AND ({_time('f[3]')}) IS NOT NULL AND ({_time('f[6]')}) IS NOT NULL "
    f"AND ({_time('f[7]')}) IS NOT NULL"
)

_URL_SESSIONS_SPLIT = (
    "SELECT path, line_no, substr(line, 1, strpos(line, chr(9)) - 1) AS url, "
    "CASE WHEN regexp_replace(substr(line, strpos(line, chr(9)) + 1), ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(substr(line, strpos(line, chr(9)) + 1), ',+$', ''), ',') END AS f "
    "FROM log_lines WHERE starts_with(path, '/logs/top10/input/') AND strpos(line, chr(9)) > 0"
)

READ_URL_SESSIONS_REPORT = (
    f"SELECT path, line_no, url, f[1] AS username, f[2] AS ip, {_time('f[3]')} AS online_time, "
    f"{_time('f[4]')} AS offline_time FROM ({_URL_SESSIONS_SPLIT}) WHERE len(f) >= 4 "
    f"AND ({_time('f[3]')}) IS NOT NULL AND ({_time('f[4]')}) IS NOT NULL"
)

READ_URL_COUNTS_REPORT = (
    f"SELECT path, line_no, f[1] AS url, {_long('f[2]')} AS session_count FROM "
    f"({_lines('/logs/topn/input/', chr(92) + 't', TAB)}) WHERE len(f) >= 2 AND {_is_long('f[2]')}"
)

NORMALIZE_LOG_TIMES = (
    f"SELECT path, line_no, f[3] AS time_text, {_time('f[3]')} AS event_time "
    f"FROM ({LOGIN_LINES}) WHERE len(f) >= 3"
)

NORMALIZE_LOG_TIMES_LENIENT = (
    f"SELECT path, line_no, f[3] AS time_text, {_time('f[3]', lenient=True)} AS event_time "
    f"FROM ({LOGIN_LINES}) WHERE len(f) >= 3"
)

MALFORMED_TRAFFIC_LINES = (
    f"SELECT path, line_no, line, reason FROM (SELECT *, {FLOW_REASON} AS reason FROM ({FLOW_LINES})) "
    "WHERE reason IS NOT NULL"
)

MALFORMED_LOGIN_LINES = (
    f"SELECT path, line_no, line, reason FROM (SELECT *, {LOGIN_REASON} AS reason FROM ({LOGIN_LINES})) "
    "WHERE reason IS NOT NULL"
)

RECORD_COUNTERS = (
    "SELECT 'traffic' AS counter_group, counter, n::BIGINT AS n FROM (SELECT 'normal' AS counter, "
    f"count(*) FILTER (WHERE ({FLOW_REASON}) IS NULL) AS n FROM ({FLOW_LINES}) UNION ALL SELECT 'malformed', "
    f"count(*) FILTER (WHERE ({FLOW_REASON}) IS NOT NULL) FROM ({FLOW_LINES}))"
)

RECORD_COUNTERS_LOGIN = (
    "SELECT 'login' AS counter_group, counter, n::BIGINT AS n FROM (SELECT 'normal' AS counter, "
    f"count(*) FILTER (WHERE ({LOGIN_REASON}) IS NULL) AS n FROM ({LOGIN_LINES}) UNION ALL SELECT 'malformed', "
    f"count(*) FILTER (WHERE ({LOGIN_REASON}) IS NOT NULL) FROM ({LOGIN_LINES}))"
)

SESSION_VISIT_COUNTS = (
    "SELECT s.username, s.ip, s.online_time, s.offline_time, count(v.url)::BIGINT AS visits, "
    f"count(DISTINCT v.url)::BIGINT AS urls FROM (SELECT DISTINCT * FROM ({SEQ_SESSIONS})) s LEFT JOIN ({VISITS}) v "
    "ON s.ip = v.ip AND v.access_time > s.online_time AND v.access_time < s.offline_time GROUP BY ALL"
)

TOKEN_COUNT = (
    "SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] "
    "WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS token FROM log_lines "
    "WHERE starts_with(path, '/logs/login/') OR starts_with(path, '/logs/visit/')) GROUP BY token"
)


# ------------------------------------------------------------------ jobs over raw lines

def _totals_of(records: str) -> str:
    return (
        "SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, "
        f"(sum(up_flow) + sum(down_flow))::BIGINT AS total_flow FROM ({records}) GROUP BY phone"
    )


LINE_TOTALS = _totals_of(READ_FLOW_LOG)

FLOW_SUM_JOB = LINE_TOTALS

FLOW_SORTED_JOB = _ranked_totals(
    f"SELECT phone, up_flow, down_flow, total_flow FROM ({TOTALS_REPORT}) "
    "QUALIFY row_number() OVER (PARTITION BY total_flow ORDER BY phone, up_flow) = 1"
)

FLOW_RANKING_JOB = _ranked_totals(
    f"SELECT * FROM ({LINE_TOTALS}) QUALIFY row_number() OVER (PARTITION BY total_flow ORDER BY phone DESC) = 1"
)

FLOW_BY_PROVINCE_JOB = (
    "SELECT t.*, coalesce(p.bucket, 5)::INTEGER AS bucket FROM (" + LINE_TOTALS + ") t "
    "LEFT JOIN prefix_buckets p ON length(t.phone) >= 3 AND p.prefix = substr(t.phone, 1, 3)"
)

TOPK_JOB = (
    "SELECT score_key, position::INTEGER AS position, score FROM (SELECT score_key, score, row_number() OVER "
    f"(PARTITION BY score_key ORDER BY score DESC) AS position FROM ({READ_SCORES})) WHERE position <= 3"
)

LINE_SEQ_SESSIONS = (
    "SELECT username, pip AS ip, pt AS online_time, event_time AS offline_time FROM ("
    "SELECT *, lag(flag) OVER w AS pf, lag(ip) OVER w AS pip, lag(event_time) OVER w AS pt "
    f"FROM ({READ_LOGIN_LOG}) WINDOW w AS (PARTITION BY username ORDER BY path, line_no)) "
    "WHERE flag <> 1 AND pf = 1"
)

LINE_RANKED = (
    "SELECT username, ip, event_time, flag = 1 AS is_login, "
    "row_number() OVER (PARTITION BY username, ip, flag = 1 ORDER BY event_time) AS rn "
    f"FROM ({READ_LOGIN_LOG})"
)

LINE_RANK_SESSIONS = (
    "SELECT a.username, a.ip, a.event_time AS online_time, b.event_time AS offline_time "
    f"FROM ({LINE_RANKED}) a JOIN ({LINE_RANKED}) b "
    "ON a.username = b.username AND a.ip = b.ip AND a.rn = b.rn AND a.is_login AND NOT b.is_login"
)


def _line_join(sessions: str, visits: str = READ_VISIT_LOG) -> str:
    return (
        "SELECT v.ip, v.access_time, v.url, s.username, s.online_time, s.offline_time "
        f"FROM ({visits}) v JOIN ({sessions}) s ON v.ip = s.ip "
        "AND v.access_time > s.online_time AND v.access_time < s.offline_time"
    )


URL_JOIN_REPORT_JOB = (
    f"SELECT url, username, ip, online_time, offline_time FROM ({_line_join(LINE_SEQ_SESSIONS)})"
)

URL_TOP10_JOB = (
    "SELECT url, count(*)::BIGINT AS session_count FROM (SELECT DISTINCT url, username, ip, online_time, "
    f"offline_time FROM ({READ_URL_SESSIONS_REPORT})) GROUP BY url ORDER BY session_count DESC, url LIMIT 10"
)

TOP_URLS_BY_SEQUENCE_JOB = (
    "SELECT url, count(*)::BIGINT AS session_count FROM (SELECT DISTINCT url, username, ip, online_time, "
    f"offline_time FROM ({URL_JOIN_REPORT_JOB})) GROUP BY url ORDER BY session_count DESC, url LIMIT 10"
)

LOGIN_LOG_FORMATTER_JOB = LINE_RANK_SESSIONS

VISIT_SESSION_JOINER_JOB = _line_join(
    "SELECT username, ip, online_time, offline_time FROM (" + READ_MIXED_LOGS_SESSIONS + ")",
    READ_MIXED_LOGS_VISITS,
)

URL_ACCESS_COUNTER_JOB = (
    "SELECT url, count(*)::BIGINT AS session_count FROM (SELECT DISTINCT url, username, online_time, "
    f"offline_time FROM ({READ_SESSION_VISITS_REPORT})) GROUP BY url"
)

URL_TOP_N_JOB = f"SELECT url, session_count FROM ({READ_URL_COUNTS_REPORT}) ORDER BY session_count DESC, url LIMIT 2"

TOP_URLS_BY_RANK_JOB = (
    "SELECT url, count(*)::BIGINT AS session_count FROM (SELECT DISTINCT url, username, online_time, "
    f"offline_time FROM ({_line_join(LINE_RANK_SESSIONS)})) GROUP BY url ORDER BY session_count DESC, url LIMIT 2"
)


# ------------------------------------------------------------------ written reports

def _minute(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M')"


WRITE_FLOW_TOTALS_REPORT = (
    "SELECT concat_ws(chr(9), phone, up_flow::VARCHAR, down_flow::VARCHAR, total_flow::VARCHAR) AS line "
    f"FROM ({TOTALS})"
)

WRITE_SESSIONS_REPORT = (
    f"SELECT concat_ws(',', username, ip, {_minute('online_time')}, {_minute('offline_time')}) AS line "
    f"FROM ({RANK_SESSIONS})"
)

WRITE_SESSION_VISITS_REPORT = (
    f"SELECT 'JOIN|' || concat_ws('|', ip, {_minute('access_time')}, url, username, {_minute('online_time')}, "
    f"{_minute('offline_time')}) || '|' AS line FROM ({RANK_JOIN})"
)

WRITE_URL_SESSIONS_REPORT = (
    f"SELECT url || chr(9) || concat_ws(',', username, ip, {_minute('online_time')}, "
    f"{_minute('offline_time')}) AS line FROM ({DISTINCT_URL_SESSIONS})"
)

WRITE_URL_COUNTS_REPORT = f"SELECT url || chr(9) || session_count::VARCHAR AS line FROM ({SEQ_COUNTS})"

WRITE_BY_BUCKET = (
    "SELECT bucket, concat_ws(chr(9), phone, up_flow::VARCHAR, down_flow::VARCHAR, total_flow::VARCHAR) AS line "
    f"FROM ({BUCKETED})"
)

RECOMPRESS_LOGS = "SELECT path, line_no, line FROM log_lines"

COMPACT_LOGS = "SELECT line FROM log_lines WHERE starts_with(path, '/logs/visit/')"


# ------------------------------------------------------------------ incremental jobs

FLOW_SUM_STREAM = TOTALS

FLOW_TOTALS_MERGE = (
    "SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, "
    "(sum(up_flow) + sum(down_flow))::BIGINT AS total_flow, max(CAST(ingest_ts AS DATE)) AS last_batch "
    f"FROM ({RECORDS}) GROUP BY phone"
)

SESSIONS_BY_SEQUENCE_STREAM = SEQ_SESSIONS

URL_SESSION_COUNT_STREAM = SEQ_COUNTS

HOURLY_TRAFFIC_STREAM = (
    "SELECT date_trunc('hour', ts)::TIMESTAMP AS hour, count(*)::BIGINT AS records, count(DISTINCT phone)::BIGINT AS phones, "
    "sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(up_flow + down_flow)::BIGINT AS total_flow "
    "FROM (SELECT DISTINCT ON (record_id) * FROM traffic_log WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL) GROUP BY 1"
)


# ------------------------------------------------------------------ use of the network

LASTING_SESSIONS = f"SELECT DISTINCT * FROM ({SEQ_SESSIONS}) WHERE offline_time > online_time"

PEAK_SESSIONS_PER_IP = (
    f"WITH s AS ({LASTING_SESSIONS}), busy AS (SELECT a.ip, a.t, count(*)::BIGINT AS n "
    "FROM (SELECT DISTINCT ip, online_time AS t FROM s) a JOIN s b ON a.ip = b.ip AND b.online_time <= a.t AND a.t < b.offline_time "
    "GROUP BY a.ip, a.t) SELECT ip, (SELECT count(*) FROM s WHERE s.ip = busy.ip)::BIGINT AS sessions, n AS peak_sessions, t AS peak_time "
    "FROM busy QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, t) = 1"
)

DAILY_ONLINE_TIME = (
    "WITH days AS (SELECT username, unnest(generate_series(date_trunc('day', online_time)::TIMESTAMP, offline_time, INTERVAL 1 DAY)) AS day, "
    f"online_time, offline_time FROM ({LASTING_SESSIONS})), "
    "parts AS (SELECT username, day, epoch_us(greatest(online_time, day)) AS a, epoch_us(least(offline_time, day + INTERVAL 1 DAY)) AS b FROM days), "
    "seen AS (SELECT *, max(b) OVER (PARTITION BY username, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e "
    "FROM parts WHERE b > a) SELECT username, day::DATE AS day, (sum(greatest(0, b - greatest(a, coalesce(e, a)))) // 1000000)::BIGINT AS online_seconds "
    "FROM seen GROUP BY username, day"
)

VISITS_IN_SESSIONS = (
    "SELECT v.*, s.username, s.online_time, s.offline_time FROM (SELECT DISTINCT ON (visit_id) * FROM page_visits WHERE access_time IS NOT NULL) v "
    f"JOIN (SELECT DISTINCT * FROM ({SEQ_SESSIONS})) s ON v.ip = s.ip AND v.access_time > s.online_time AND v.access_time < s.offline_time"
)

PAGE_TRANSITIONS = (
    "SELECT from_url, to_url, count(*)::BIGINT AS transitions, count(DISTINCT (username, ip, online_time, offline_time))::BIGINT AS sessions "
    "FROM (SELECT *, url AS to_url, lag(url) OVER (PARTITION BY username, ip, online_time, offline_time ORDER BY access_time, visit_id) AS from_url "
    f"FROM ({VISITS_IN_SESSIONS}) WHERE url IS NOT NULL) WHERE from_url IS NOT NULL GROUP BY from_url, to_url"
)

USER_TRAFFIC_REPORT = (
    f"WITH seen AS (SELECT DISTINCT visit_id, username, coalesce(bytes, 0) AS bytes FROM ({VISITS_IN_SESSIONS})), "
    "counted AS (SELECT *, count(*) OVER (PARTITION BY visit_id) AS users FROM seen) "
    "SELECT username, count(*)::BIGINT AS visits, sum(bytes)::BIGINT AS bytes, "
    "sum(CASE WHEN users > 1 THEN bytes ELSE 0 END)::BIGINT AS shared_bytes FROM counted GROUP BY username"
)


# ------------------------------------------------------------------ stored traffic lines

_NUMBERS = ["f[1]", "f[-5]", "f[-4]", "f[-3]", "f[-2]", "f[-1]"]

TRAFFIC_LOG_TABLE_JOB = (
    "SELECT path, line_no, ts::DATE AS day, ts, f[2] AS phone, nullif(f[3], '') AS mac, nullif(f[4], '') AS client_ip, "
    "CASE WHEN len(f) > 9 THEN nullif(f[5], '') END AS host, CASE WHEN len(f) > 10 THEN nullif(f[6], '') END AS category, "
    "f[-5]::BIGINT AS up_packets, f[-4]::BIGINT AS down_packets, f[-3]::BIGINT AS up_flow, f[-2]::BIGINT AS down_flow, f[-1]::BIGINT AS status "
    f"FROM (SELECT *, make_timestamp(f[1]::BIGINT * 1000) AS ts FROM ({FLOW_LINES}) WHERE len(f) BETWEEN 9 AND 11 AND f[2] <> '' AND "
    + " AND ".join(_is_long(x) for x in _NUMBERS) + " AND f[1]::BIGINT BETWEEN -62135596800000 AND 253402300799999)"
)

_REPORT_LINES = _lines("/logs/flow/output/", "\\t", TAB)

TOTALS_REPORT_AUDIT_JOB = (
    f"WITH raw AS (SELECT f[2] AS phone, sum({_long('f[-3]')})::BIGINT AS up_flow, sum({_long('f[-2]')})::BIGINT AS down_flow "
    f"FROM ({FLOW_LINES}) WHERE ({FLOW_REASON}) IS NULL GROUP BY 1), "
    f"report AS (SELECT f[1] AS phone, sum({_long('f[2]')})::BIGINT AS reported_up, sum({_long('f[3]')})::BIGINT AS reported_down, "
    f"sum({_long('f[4]')})::BIGINT AS reported_total FROM ({_REPORT_LINES}) "
    f"WHERE len(f) >= 4 AND f[1] <> '' AND {_is_long('f[2]')} AND {_is_long('f[3]')} AND {_is_long('f[4]')} GROUP BY 1) "
    "SELECT phone, up_flow, down_flow, up_flow + down_flow AS total_flow, reported_up, reported_down, reported_total FROM raw FULL JOIN report USING (phone) "
    "WHERE (up_flow, down_flow, up_flow + down_flow) IS DISTINCT FROM (reported_up, reported_down, reported_total)"
)


# ------------------------------------------------------------------ reports for operators

LATE_TRAFFIC_CORRECTIONS = (
    "WITH r AS (SELECT ts::DATE AS day, phone, up_flow, down_flow, ingest_ts::DATE > ts::DATE AS late "
    f"FROM ({RECORDS})) SELECT day, phone, coalesce(sum(up_flow + down_flow) FILTER (NOT late), 0)::BIGINT AS issued_flow, "
    "count(*) FILTER (late) AS late_records, sum(up_flow) FILTER (late)::BIGINT AS late_up_flow, sum(down_flow) FILTER (late)::BIGINT AS late_down_flow, "
    "sum(up_flow + down_flow)::BIGINT AS corrected_flow FROM r GROUP BY day, phone HAVING count(*) FILTER (late) > 0"
)

REGION_TOP_SITES = (
    "WITH r AS (SELECT coalesce(p.bucket, 5)::INTEGER AS bucket, translate(split_part(host, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site, "
    f"phone, up_flow, down_flow FROM ({RECORDS}) t LEFT JOIN prefix_buckets p ON length(phone) >= 3 AND prefix = substr(phone, 1, 3)), "
    "s AS (SELECT bucket, site, count(DISTINCT phone) AS phones, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow "
    "FROM r WHERE site <> '' GROUP BY bucket, site) "
    "SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY up_flow + down_flow DESC, site) AS position, site, phones, up_flow, down_flow, "
    "up_flow + down_flow AS total_flow FROM s QUALIFY position <= 10"
)

RISING_URLS = (
    f"WITH v AS (SELECT DISTINCT date_trunc('week', access_time)::DATE AS week, access_time::DATE AS day, url, username, ip, online_time, offline_time FROM ({SEQ_JOIN})), "
    "whole AS (SELECT week FROM v GROUP BY week HAVING count(DISTINCT day) = 7), "
    "n AS (SELECT week, url, count(DISTINCT (username, ip, online_time, offline_time)) AS sessions FROM v GROUP BY week, url), "
    "g AS (SELECT a.week, a.url, a.sessions, coalesce(b.sessions, 0) AS previous_sessions, a.sessions - coalesce(b.sessions, 0) AS gain "
    "FROM n a LEFT JOIN n b ON a.url = b.url AND b.week = a.week - 7 WHERE a.week IN (FROM whole) AND a.week - 7 IN (FROM whole)) "
    "SELECT week, row_number() OVER (PARTITION BY week ORDER BY gain DESC, url) AS position, url, sessions, previous_sessions, gain "
    "FROM g WHERE gain > 0 QUALIFY position <= 10"
)

# Between two moments at which some session starts or ends, the number of IPs does not change.
SHARED_ACCOUNTS = (
    "WITH s AS (SELECT username, ip, pt AS a, event_time AS b FROM (SELECT *, lag(flag) OVER w AS pf, lag(event_time) OVER w AS pt "
    f"FROM ({EVENTS}) WINDOW w AS (PARTITION BY username, ip ORDER BY source_file, line_no)) WHERE flag <> 1 AND pf = 1 AND event_time > pt), "
    "m AS (SELECT username, t, lead(t) OVER (PARTITION BY username ORDER BY t) AS u FROM (SELECT username, a AS t FROM s UNION SELECT username, b FROM s)), "
    "o AS (SELECT m.username, t, u, count(DISTINCT ip) AS ips FROM m JOIN s ON m.username = s.username AND a <= t AND t < b GROUP BY m.username, t, u) "
    "SELECT username, (sum(epoch_us(u) - epoch_us(t)) // 1000000)::BIGINT AS shared_seconds, max(ips) AS peak_ips, min(t) AS first_time "
    "FROM o WHERE ips > 1 GROUP BY username"
)
