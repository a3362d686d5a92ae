"""Typed readers for every log layout.

Each reader takes a ``(path, line_no, line)`` table and returns one row per
well-formed line, keeping ``path`` and ``line_no`` so results can be traced
back and file order is preserved.  ``on_error`` chooses what happens to a
malformed line: ``'drop'`` skips it, ``'fail'`` stops the job at the first one
(the check sits in the row filter so column pruning cannot remove it).

Layouts (``\\t`` is a tab):

==================  ===========================================================
traffic input       ``ts\\tphone\\t...\\tup\\tdown\\tstatus``; measures are third
                    and second from the end, width varies
totals report       ``phone\\tup\\tdown\\ttotal``
scores              ``key\\tvalue[\\textra...]``
login log           ``user,ip,time,flag``; flag 1 logs in, other integers out
visit log           ``ip,time,url``
sessions report     ``user,ip,online,offline``
joined report       ``JOIN|ip|access|url|user|online|offline|``
url sessions        ``url\\tuser,ip,online,offline``
url counts          ``url\\tcount``
==================  ===========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweave.functions.fields import split_fields
from logweave.functions.numbers import parse_int, parse_long
from logweave.functions.times import parse_log_time
from logweave.sources.lines import base_name

ON_ERROR = ("drop", "fail")


def _field(i: int) -> Column:
    """1-based field ``i`` of ``__f`` (negative counts from the end), null when absent."""
    return F.try_element_at(F.col("__f"), F.lit(i))


def _once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with ``cols`` appended, each evaluated exactly once per row.

    Spark may rewrite a later filter in terms of the expressions behind a
    projection's columns and evaluate them again (a line split or a time
    parse would then run once per reference).  Columns produced by a
    one-row generator are never rewritten that way.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def _split(lines: DataFrame, sep: str) -> DataFrame:
    return _once(lines.select("path", "line_no", "line"), split_fields(F.col("line"), sep).alias("__f"))


def _keep(
    df: DataFrame, on_error: str, what: str, counters: Observation | None = None
) -> DataFrame:
    """Keep rows whose ``reason`` is null; fail or drop the others.

    With ``counters``, the numbers of ``normal`` and ``malformed`` lines are
    collected while the job runs, without a separate pass.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    reason = F.col("reason")
    if counters is not None:
        df = df.observe(
            counters,
            F.count_if(reason.isNull()).alias("normal"),
            F.count_if(reason.isNotNull()).alias("malformed"),
        )
    ok = reason.isNull()
    if on_error == "fail":
        # The row and the failure come from one generator: a later step that needs a column
        # to be present cannot drop the bad line before it is seen.
        message = F.concat(
            F.lit(f"malformed {what} line "), F.col("path"), F.lit(":"),
            F.col("line_no").cast("string"), F.lit(" ("), reason, F.lit(")"),
        )
        rows = F.when(ok, F.array(F.struct(*df.columns))).otherwise(F.raise_error(message))
        return df.select(F.inline(rows))
    return df.where(ok)


def _with_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    return parsed.withColumn("reason", reason)


def scan_delimited(lines: DataFrame, sep: str) -> DataFrame:
    """``(path, line_no, fields)``: each line cut at every literal ``sep``."""
    return lines.select("path", "line_no", split_fields(F.col("line"), sep).alias("fields"))


# ---------------------------------------------------------------- traffic

def flow_fields(lines: DataFrame) -> DataFrame:
    """Traffic lines with ``phone``, ``up_flow``, ``down_flow`` and ``reason``.

    ``reason`` is null for a well-formed line, else the first problem found:
    ``too_few_fields``, ``empty_phone`` or ``bad_number``.
    """
    parsed = _once(
        _split(lines, "\t"),
        _field(2).alias("phone"),
        parse_long(_field(-3)).alias("up_flow"),
        parse_long(_field(-2)).alias("down_flow"),
    )
    return _with_reason(parsed, (
        F.when(F.size("__f") < 5, F.lit("too_few_fields"))
        .when(F.col("phone") == "", F.lit("empty_phone"))
        .when(F.col("up_flow").isNull() | F.col("down_flow").isNull(), F.lit("bad_number"))
    ))


def parse_flow_lines(
    lines: DataFrame, on_error: str = "drop", counters: Observation | None = None
) -> DataFrame:
    """Traffic records ``(path, line_no, phone, up_flow, down_flow)``."""
    return _keep(flow_fields(lines), on_error, "traffic", counters).select(
        "path", "line_no", "phone", "up_flow", "down_flow"
    )


# Milliseconds since 1970 at the start of year 1 and of year 10000.
FIRST_MS, END_MS = -62_135_596_800_000, 253_402_300_800_000
DAY_MS = 86_400_000


def traffic_log_fields(lines: DataFrame) -> DataFrame:
    """Traffic lines with all fields typed, their UTC time ``ts``, its ``day`` and ``reason``.

    ``reason`` is null for a well-formed line, else ``too_few_fields``, ``too_many_fields``,
    ``empty_phone``, ``bad_number`` or ``bad_time``.  A host and a category may stand
    between the IP and the five measures.  Empty texts are null.
    """
    def text(i: int, least: int = 0) -> Column:
        return F.when(F.size("__f") >= least, F.nullif(_field(i), F.lit("")))

    measures = ["up_packets", "down_packets", "up_flow", "down_flow", "status"]
    parsed = _once(
        _split(lines, "\t"), parse_long(_field(1)).alias("__ms"), _field(2).alias("phone"), text(3).alias("mac"), text(4).alias("client_ip"),
        text(5, 10).alias("host"), text(6, 11).alias("category"), *[parse_long(_field(i - 5)).alias(m) for i, m in enumerate(measures)])
    missing = F.col("__ms").isNull()
    for m in measures:
        missing = missing | F.col(m).isNull()
    checked = _with_reason(parsed, (
        F.when(F.size("__f") < 9, F.lit("too_few_fields")).when(F.size("__f") > 11, F.lit("too_many_fields"))
        .when(F.col("phone") == "", F.lit("empty_phone")).when(missing, F.lit("bad_number"))
        .when((F.col("__ms") < FIRST_MS) | (F.col("__ms") >= END_MS), F.lit("bad_time"))))
    days, second = F.floor(F.col("__ms") / F.lit(DAY_MS).cast("decimal(18,0)")).cast("int"), F.pmod("__ms", F.lit(DAY_MS)).cast("decimal(18,6)") / 1000
    since = F.make_dt_interval(days, F.lit(0), F.lit(0), second.cast("decimal(18,6)"))
    ts = F.when(F.col("reason").isNull(), F.lit("1970-01-01").cast("timestamp_ntz") + since)
    return checked.withColumn("ts", ts).withColumn("day", F.to_date("ts"))


def parse_totals_report(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Earlier totals ``(path, line_no, phone, up_flow, down_flow, total_flow)``.

    The stored total is ignored and recomputed from its parts.
    """
    parsed = _once(
        _split(lines, "\t"),
        _field(1).alias("phone"), parse_long(_field(2)).alias("up_flow"), parse_long(_field(3)).alias("down_flow"),
    )
    parsed = _with_reason(parsed, F.when(F.size("__f") < 3, F.lit("too_few_fields")).when(
        F.col("up_flow").isNull() | F.col("down_flow").isNull(), F.lit("bad_number")
    ))
    return _keep(parsed, on_error, "totals").select(
        "path", "line_no", "phone", "up_flow", "down_flow", (F.col("up_flow") + F.col("down_flow")).alias("total_flow")
    )


def stored_totals_fields(lines: DataFrame) -> DataFrame:
    """Lines of an earlier totals report with ``phone``, ``up_flow``, ``down_flow``, the total as stored, and ``reason``."""
    figures = ["up_flow", "down_flow", "total_flow"]
    parsed = _once(_split(lines, "\t"), _field(1).alias("phone"), *[parse_long(_field(i + 2)).alias(c) for i, c in enumerate(figures)])
    return _with_reason(parsed, (
        F.when(F.size("__f") < 4, F.lit("too_few_fields")).when(F.col("phone") == "", F.lit("empty_phone"))
        .when(F.col("up_flow").isNull() | F.col("down_flow").isNull() | F.col("total_flow").isNull(), F.lit("bad_number"))))


def parse_score_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Scores ``(path, line_no, score_key, score)``; extra fields are ignored."""
    parsed = _once(_split(lines, "\t"), _field(1).alias("score_key"), parse_long(_field(2)).alias("score"))
    parsed = _with_reason(parsed, F.when(F.size("__f") < 2, F.lit("too_few_fields")).when(
        F.col("score").isNull(), F.lit("bad_number")
    ))
    return _keep(parsed, on_error, "score").select("path", "line_no", "score_key", "score")


# ---------------------------------------------------------------- logins and visits

def login_fields(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Login lines with ``username, ip, event_time, flag`` and ``reason``.

    ``reason`` is null for a well-formed line, else ``too_few_fields``,
    ``bad_time`` or ``bad_flag``.
    """
    parsed = _once(
        _split(lines, ","),
        _field(1).alias("username"),
        _field(2).alias("ip"),
        parse_log_time(_field(3), lenient).alias("event_time"),
        parse_int(_field(4)).alias("flag"),
    )
    return _with_reason(parsed, (
        F.when(F.size("__f") < 4, F.lit("too_few_fields"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("flag").isNull(), F.lit("bad_flag"))
    ))


def parse_login_lines(lines: DataFrame, on_error: str = "drop", lenient: bool = False,
                      counters: Observation | None = None) -> DataFrame:
    """Login events ``(path, line_no, username, ip, event_time, flag)``.

    ``(path, line_no)`` is the file order used by sequence pairing.
    """
    return _keep(login_fields(lines, lenient), on_error, "login", counters).select(
        "path", "line_no", "username", "ip", "event_time", "flag"
    )


def log_time_fields(lines: DataFrame, field: int = 3, sep: str = ",", lenient: bool = False) -> DataFrame:
    """``(path, line_no, time_text, event_time)`` for lines with at least ``field`` fields.

    ``time_text`` is the field as written; ``event_time`` its parsed value,
    null when unreadable.
    """
    texts = _once(_split(lines, sep), _field(field).alias("time_text"))
    return texts.where(F.size("__f") >= field).select(
        "path", "line_no", "time_text", parse_log_time(F.col("time_text"), lenient).alias("event_time")
    )


def parse_visit_lines(lines: DataFrame, on_error: str = "drop", lenient: bool = False) -> DataFrame:
    """Visits ``(path, line_no, ip, access_time, url)``."""
    parsed = _once(
        _split(lines, ","),
        _field(1).alias("ip"), parse_log_time(_field(2), lenient).alias("access_time"), _field(3).alias("url"),
    )
    parsed = _with_reason(parsed, F.when(F.size("__f") < 3, F.lit("too_few_fields")).when(
        F.col("access_time").isNull(), F.lit("bad_time")
    ))
    return _keep(parsed, on_error, "visit").select("path", "line_no", "ip", "access_time", "url")


def parse_session_lines(lines: DataFrame, on_error: str = "drop", lenient: bool = False) -> DataFrame:
    """Paired sessions ``(path, line_no, username, ip, online_time, offline_time)``."""
    parsed = _once(
        _split(lines, ","),
        _field(1).alias("username"), _field(2).alias("ip"),
        parse_log_time(_field(3), lenient).alias("online_time"),
        parse_log_time(_field(4), lenient).alias("offline_time"),
    )
    parsed = _with_reason(parsed, F.when(F.size("__f") < 4, F.lit("too_few_fields")).when(
        F.col("online_time").isNull() | F.col("offline_time").isNull(), F.lit("bad_time")
    ))
    return _keep(parsed, on_error, "session").select(
        "path", "line_no", "username", "ip", "online_time", "offline_time"
    )


def split_mixed_folder(lines: DataFrame, visit_prefix: str = "visit") -> tuple[DataFrame, DataFrame]:
    """Split a mixed folder into (visit lines, session lines) by file base name.

    Files whose base name starts with ``visit_prefix`` (case-sensitive) hold
    visits; every other file holds already paired sessions.  The test runs on
    the path before any line is parsed.
    """
    is_visit = base_name("path").startswith(visit_prefix)
    return lines.where(is_visit), lines.where(~is_visit)


def parse_mixed_logs(
    lines: DataFrame, visit_prefix: str = "visit", on_error: str = "drop"
) -> tuple[DataFrame, DataFrame]:
    """(visits, sessions) parsed from one mixed folder."""
    visit_lines, session_lines = split_mixed_folder(lines, visit_prefix)
    return parse_visit_lines(visit_lines, on_error), parse_session_lines(session_lines, on_error)


# ---------------------------------------------------------------- earlier reports

def parse_joined_report(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``JOIN|ip|access|url|user|online|offline|`` lines as joined visit rows."""
    parsed = _once(
        _split(lines, "|"),
        _field(1).alias("__tag"), _field(2).alias("ip"), parse_log_time(_field(3)).alias("access_time"),
        _field(4).alias("url"), _field(5).alias("username"),
        parse_log_time(_field(6)).alias("online_time"), parse_log_time(_field(7)).alias("offline_time"),
    )
    parsed = _with_reason(parsed, (
        F.when(F.size("__f") < 7, F.lit("too_few_fields"))
        .when(F.col("__tag") != "JOIN", F.lit("not_a_join_row"))
        .when(F.col("access_time").isNull() | F.col("online_time").isNull() | F.col("offline_time").isNull(),
              F.lit("bad_time"))
    ))
    return _keep(parsed, on_error, "joined report").select(
        "path", "line_no", "ip", "access_time", "url", "username", "online_time", "offline_time"
    )


def parse_url_sessions_report(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``url\\tuser,ip,online,offline`` lines as URL-session pairs."""
    tab = F.locate("\t", F.col("line"))
    cut = _once(
        lines.select("path", "line_no", "line"),
        F.when(tab > 0, F.substring_index("line", "\t", 1)).alias("url"),
        F.when(tab > 0, split_fields(F.expr("substr(line, locate('\t', line) + 1)"), ",")).alias("__f"),
    )
    parsed = _once(
        cut, _field(1).alias("username"), _field(2).alias("ip"),
        parse_log_time(_field(3)).alias("online_time"), parse_log_time(_field(4)).alias("offline_time"),
    )
    parsed = _with_reason(parsed, (
        F.when(F.col("url").isNull(), F.lit("no_tab"))
        .when(F.size("__f") < 4, F.lit("too_few_fields"))
        .when(F.col("online_time").isNull() | F.col("offline_time").isNull(), F.lit("bad_time"))
    ))
    return _keep(parsed, on_error, "url sessions").select(
        "path", "line_no", "url", "username", "ip", "online_time", "offline_time"
    )


def parse_url_counts_report(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``url\\tcount`` lines."""
    parsed = _once(_split(lines, "\t"), _field(1).alias("url"), parse_long(_field(2)).alias("session_count"))
    parsed = _with_reason(parsed, F.when(F.size("__f") < 2, F.lit("too_few_fields")).when(
        F.col("session_count").isNull(), F.lit("bad_number")
    ))
    return _keep(parsed, on_error, "url counts").select("path", "line_no", "url", "session_count")
