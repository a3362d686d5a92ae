"""Named queries over a warehouse folder of stored log tables.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
the tables (see :mod:`logweave.sources.tables`), and returns a DataFrame.
Queries over raw lines read the ``log_lines`` table, filtered to one log
folder such as ``/logs/flow/input/``.

Registered stored-table queries pass ``unmatched='drop'``: real login logs
contain orphan logouts and unclosed logins, which the strict default would
reject.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import materialize, scratch_path
from logweave.operators import joins, popularity, quality, sessions, traffic, usage
from logweave.plans import jobs
from logweave.sinks import maintenance, pseudonyms
from logweave.sinks.reports import write_by_bucket as write_bucketed
from logweave.sinks.reports import URL_ORDER, write_quarantine, write_report
from logweave.sources import parsers, tables
from logweave.streaming import flow_totals as stream_totals
from logweave.streaming import hourly_traffic
from logweave.streaming import popularity as stream_popularity
from logweave.streaming import sessions as stream_sessions
from logweave.streaming.common import table_stream

# Folders of the stored line table, one per log layout.
FLOW_INPUT = "/logs/flow/input/"
FLOW_OUTPUT = "/logs/flow/output/"
TOPK_INPUT = "/logs/topk/input/"
LOGIN_LOGS = "/logs/login/"
VISIT_LOGS = "/logs/visit/"
JOINER_INPUT = "/logs/joiner/input/"
COUNTER_INPUT = "/logs/counter/input/"
TOP10_INPUT = "/logs/top10/input/"
TOPN_INPUT = "/logs/topn/input/"
# Reports with a line per match are written compressed: on a busy IP every visit repeats its text for each open session.
MATCHES_CODEC = "gzip"


# ------------------------------------------------------------------ shared inputs

def _records(spark: SparkSession, base: str) -> DataFrame:
    return traffic.flow_records(tables.traffic_log(spark, base))


def sequence_sessions(spark: SparkSession, base: str, unmatched: str = "drop") -> DataFrame:
    """Login events paired per user in file order; orphan logouts dropped by default."""
    return sessions.sessions_by_sequence(tables.login_events(spark, base), unmatched=unmatched)


def rank_sessions(spark: SparkSession, base: str, unmatched: str = "drop") -> DataFrame:
    """Login events paired per user and IP by rank; surplus logins dropped by default."""
    return sessions.sessions_by_rank(tables.login_events(spark, base), unmatched=unmatched)


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return tables.page_visits(spark, base).select("ip", "access_time", "url")


def sequence_join(spark: SparkSession, base: str, strategy: str = "auto") -> DataFrame:
    """Page visits attributed to the sequence sessions that strictly contain them."""
    return joins.interval_join(_visits(spark, base), sequence_sessions(spark, base), strategy=strategy)


def rank_join(spark: SparkSession, base: str, strategy: str = "auto") -> DataFrame:
    """Page visits attributed to the rank sessions that strictly contain them."""
    return joins.interval_join(_visits(spark, base), rank_sessions(spark, base), strategy=strategy)


# ------------------------------------------------------------------ traffic

def flow_sum(spark: SparkSession, base: str) -> DataFrame:
    """Upload, download and total bytes per phone."""
    return traffic.flow_sum(_records(spark, base))


def with_total_flow(spark: SparkSession, base: str) -> DataFrame:
    """Every traffic record with its total bytes."""
    log = tables.traffic_log(spark, base).select("record_id", "phone", "up_flow", "down_flow")
    return traffic.with_total_flow(log)


def flow_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Phones ranked by total traffic, ties kept and ordered by phone."""
    return traffic.flow_ranking(_records(spark, base), ties="all")


def flow_ranking_last(spark: SparkSession, base: str) -> DataFrame:
    """Phones ranked by total, one per distinct total: the greatest phone."""
    return traffic.flow_ranking(_records(spark, base), ties="last")


def sort_by_total(spark: SparkSession, base: str) -> DataFrame:
    """Every line of an earlier totals report ranked by recomputed total."""
    report = parsers.parse_totals_report(tables.log_lines(spark, base, FLOW_OUTPUT))
    return traffic.sort_by_total(
        report.select("phone", "up_flow", "down_flow", "total_flow", "path", "line_no"),
        ties="all",
        extra_order=[F.col("path").asc(), F.col("line_no").asc()],
    ).select("position", "phone", "up_flow", "down_flow", "total_flow")


def sort_by_total_first(spark: SparkSession, base: str) -> DataFrame:
    """An earlier totals report ranked by total, one row per total: the smallest phone."""
    report = parsers.parse_totals_report(tables.log_lines(spark, base, FLOW_OUTPUT))
    ranked = traffic.sort_by_total(report.select("phone", "up_flow", "down_flow", "total_flow"), ties="first")
    return ranked.select("position", "phone", "up_flow", "down_flow", "total_flow")


def flow_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals tagged with the phone's prefix bucket, written one folder per bucket."""
    out = scratch_path(spark, "province")
    write_bucketed(_province_totals(spark, base), out)
    return jobs.read_bucketed_totals(spark, out)


def _province_totals(spark: SparkSession, base: str) -> DataFrame:
    return traffic.flow_by_province(_records(spark, base), tables.prefix_buckets(spark, base))


def province_flow_totals(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and distinct phones per prefix bucket."""
    return traffic.province_flow_totals(_records(spark, base), tables.prefix_buckets(spark, base))


def assign_prefix_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct phone with its report bucket."""
    phones = tables.traffic_log(spark, base).where(F.col("phone").isNotNull()).select("phone").distinct()
    return traffic.assign_prefix_bucket(phones, tables.prefix_buckets(spark, base))


def top_flow_records_per_phone(spark: SparkSession, base: str) -> DataFrame:
    """Per phone, the three distinct records with the largest total."""
    return traffic.top_records_per_phone(tables.traffic_log(spark, base), 3)


def late_traffic_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Traffic that arrived after its day was closed, per day and phone, with the total issued then."""
    return traffic.late_corrections(_records(spark, base))


def region_top_sites(spark: SparkSession, base: str) -> DataFrame:
    """The ten sites with the most traffic in each prefix bucket."""
    return traffic.region_top_sites(_records(spark, base), tables.prefix_buckets(spark, base))


# ------------------------------------------------------------------ sessions

def sessions_by_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Sessions paired per user in file order."""
    return sequence_sessions(spark, base)


def sessions_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Sessions paired per user and IP by rank."""
    return rank_sessions(spark, base)


def unmatched_login_events(spark: SparkSession, base: str) -> DataFrame:
    """Orphan logouts and unclosed logins of sequence pairing."""
    found = sessions.unmatched_by_sequence(tables.login_events(spark, base))
    return found.select("event_id", "username", "ip", "event_time", "flag", "kind")


def surplus_logins_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Logins that rank pairing cannot close."""
    return sessions.surplus_logins_by_rank(tables.login_events(spark, base))


def inverted_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Rank sessions whose logout is not after their login."""
    return sessions.inverted_sessions(rank_sessions(spark, base))


def pairing_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Sessions that only one pairing method produces."""
    return sessions.pairing_disagreement(sequence_sessions(spark, base), rank_sessions(spark, base))


# ------------------------------------------------------------------ use of the network

def peak_sessions_per_ip(spark: SparkSession, base: str) -> DataFrame:
    """Per IP, the most sequence sessions open at once and when that was first reached."""
    return usage.peak_sessions_per_ip(sequence_sessions(spark, base))


def daily_online_time(spark: SparkSession, base: str) -> DataFrame:
    """Seconds that each user was online on each day, overlapping sessions counted once."""
    return usage.daily_online_time(sequence_sessions(spark, base))


def shared_accounts(spark: SparkSession, base: str) -> DataFrame:
    """User names that were online from several IPs at once, for how long and since when."""
    events = tables.login_events(spark, base)
    return usage.shared_accounts(sessions.sessions_by_sequence(events, unmatched="drop", of=("username", "ip")))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often one page follows another within a sequence session."""
    return usage.page_transitions(tables.page_visits(spark, base), sequence_sessions(spark, base))


def user_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Bytes that each user fetched while logged in, and the part that may be another user's."""
    return usage.user_traffic_report(tables.load(spark, base, "page_visits"), sequence_sessions(spark, base))


# ------------------------------------------------------------------ joins and popularity

def interval_join_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Visits attributed to sequence sessions, sessions sent to every task when small."""
    return sequence_join(spark, base, "broadcast")


def interval_join_shuffle(spark: SparkSession, base: str) -> DataFrame:
    """Visits attributed to rank sessions by a sort-merge join."""
    return rank_join(spark, base, "shuffle")


def unattributed_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visit rows inside no sequence session."""
    visits = tables.page_visits(spark, base).select("visit_id", "ip", "access_time", "url")
    return joins.interval_join(visits, sequence_sessions(spark, base), how="left_anti")


def distinct_url_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URL and sequence-session pairs."""
    return popularity.url_sessions(_visits(spark, base), sequence_sessions(spark, base))


def url_session_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sequence sessions per URL."""
    return popularity.url_session_count(distinct_url_sessions(spark, base))


def url_user_session_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct user sessions (IP left out) per URL, rank pairing."""
    return popularity.visited_user_session_count(_visits(spark, base), rank_sessions(spark, base))


def url_session_count_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sequence sessions per URL."""
    return popularity.url_session_count_approx(distinct_url_sessions(spark, base))


def url_count_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Sequence and rank popularity counts side by side."""
    return popularity.url_count_comparison(_visits(spark, base), sequence_sessions(spark, base), rank_sessions(spark, base))


def rising_urls(spark: SparkSession, base: str) -> DataFrame:
    """The ten URLs that gained the most sequence sessions in each week over the one before."""
    return popularity.rising_urls(_visits(spark, base), sequence_sessions(spark, base))


# ------------------------------------------------------------------ raw line readers

def scan_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Traffic input lines split into tab-separated fields."""
    return parsers.scan_delimited(tables.log_lines(spark, base, FLOW_INPUT), "\t")


def read_flow_log(spark: SparkSession, base: str) -> DataFrame:
    """Traffic input lines parsed into phone, upload and download; malformed lines dropped."""
    return parsers.parse_flow_lines(tables.log_lines(spark, base, FLOW_INPUT))


def read_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score lines parsed into key and value; further fields ignored."""
    return parsers.parse_score_lines(tables.log_lines(spark, base, TOPK_INPUT))


def read_login_log(spark: SparkSession, base: str) -> DataFrame:
    """Login log lines parsed into typed events with their file position."""
    return parsers.parse_login_lines(tables.log_lines(spark, base, LOGIN_LOGS))


def read_visit_log(spark: SparkSession, base: str) -> DataFrame:
    """Visit log lines parsed into typed visits."""
    return parsers.parse_visit_lines(tables.log_lines(spark, base, VISIT_LOGS))


def read_mixed_logs_visits(spark: SparkSession, base: str) -> DataFrame:
    """The visit files of the mixed folder, chosen by base name, as typed visits."""
    return parsers.parse_mixed_logs(tables.log_lines(spark, base, JOINER_INPUT))[0]


def read_mixed_logs_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every other file of the mixed folder as already paired sessions."""
    return parsers.parse_mixed_logs(tables.log_lines(spark, base, JOINER_INPUT))[1]


def read_flow_totals_report(spark: SparkSession, base: str) -> DataFrame:
    """An earlier totals report, the total recomputed from its parts."""
    return parsers.parse_totals_report(tables.log_lines(spark, base, FLOW_OUTPUT))


def read_session_visits_report(spark: SparkSession, base: str) -> DataFrame:
    """An earlier joined report in the pipe layout."""
    return parsers.parse_joined_report(tables.log_lines(spark, base, COUNTER_INPUT))


def read_url_sessions_report(spark: SparkSession, base: str) -> DataFrame:
    """An earlier URL and session report, one session per line."""
    return parsers.parse_url_sessions_report(tables.log_lines(spark, base, TOP10_INPUT))


def read_url_counts_report(spark: SparkSession, base: str) -> DataFrame:
    """An earlier per-URL session count report."""
    return parsers.parse_url_counts_report(tables.log_lines(spark, base, TOPN_INPUT))


def _login_times(spark: SparkSession, base: str, lenient: bool) -> DataFrame:
    return parsers.log_time_fields(tables.log_lines(spark, base, LOGIN_LOGS), 3, ",", lenient)


def normalize_log_times(spark: SparkSession, base: str) -> DataFrame:
    """Login time text converted strictly; impossible dates become null."""
    return _login_times(spark, base, lenient=False)


def normalize_log_times_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Login time text converted with calendar roll-over."""
    return _login_times(spark, base, lenient=True)


# ------------------------------------------------------------------ data quality

def _quarantined(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    write_quarantine(rejected, out)
    # A clean log leaves no files to take a schema from.
    return spark.read.schema("path string, line_no bigint, line string, reason string").parquet(out)


def malformed_traffic_lines(spark: SparkSession, base: str) -> DataFrame:
    """Traffic lines that cannot be parsed, with the first reason, stored in a quarantine folder."""
    return _quarantined(spark, quality.malformed_flow_lines(tables.log_lines(spark, base, FLOW_INPUT)),
                        "traffic-quarantine")


def malformed_login_lines(spark: SparkSession, base: str) -> DataFrame:
    """Login lines that cannot be parsed, with the first reason, stored in a quarantine folder."""
    return _quarantined(spark, quality.malformed_login_lines(tables.log_lines(spark, base, LOGIN_LOGS)),
                        "login-quarantine")


def record_counters(spark: SparkSession, base: str) -> DataFrame:
    """Normal and malformed traffic line counters, collected while the parse job writes its records."""
    result = jobs.parse_flow_job(tables.log_lines(spark, base, FLOW_INPUT), scratch_path(spark, "records"))
    rows = [("traffic", name, result.counters[name]) for name in ("normal", "malformed")]
    return spark.createDataFrame(rows, "counter_group string, counter string, n bigint")


def record_counters_login(spark: SparkSession, base: str) -> DataFrame:
    """Normal and malformed login line counters, collected while the parse job writes its events."""
    result = jobs.count_login_lines_job(tables.log_lines(spark, base, LOGIN_LOGS), scratch_path(spark, "events"))
    rows = [("login", name, result.counters[name]) for name in ("normal", "malformed")]
    return spark.createDataFrame(rows, "counter_group string, counter string, n bigint")


def session_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Visits and distinct URLs of every sequence session, also of those without any."""
    by_sequence = sessions.sessions_by_sequence(tables.login_events(spark, base), unmatched="drop").distinct()
    return popularity.visits_per_session(tables.page_visits(spark, base), materialize(by_sequence))


def token_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every comma-separated token in the login and visit logs."""
    lines = tables.log_lines(spark, base).where(
        F.col("path").startswith(LOGIN_LOGS) | F.col("path").startswith(VISIT_LOGS)
    )
    return quality.token_count(lines)


# ------------------------------------------------------------------ end-to-end jobs over stored lines
#
# Each job writes its reports to a fresh folder under the session's shared
# checkpoint folder and returns what it wrote.  Raw login logs hold orphan
# logouts and unclosed logins, so the jobs run with ``unmatched='drop'``.

def flow_sum_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw traffic lines totalled per phone and written as a totals report."""
    out = scratch_path(spark, "flow-sum")
    return jobs.flow_sum_job(tables.log_lines(spark, base, FLOW_INPUT), out).result


def traffic_log_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw traffic lines as a typed table partitioned by day."""
    return jobs.traffic_log_table_job(tables.log_lines(spark, base, FLOW_INPUT), scratch_path(spark, "traffic-table")).result


def totals_report_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Phones whose figures in an earlier totals report disagree with the raw traffic lines."""
    lines, report = tables.log_lines(spark, base, FLOW_INPUT), tables.log_lines(spark, base, FLOW_OUTPUT)
    return jobs.totals_report_audit_job(lines, report, scratch_path(spark, "audit"), scratch_path(spark, "audit-skipped")).result


def flow_sorted_job(spark: SparkSession, base: str) -> DataFrame:
    """An earlier totals report ranked, one phone per distinct total."""
    out = scratch_path(spark, "flow-sorted")
    return jobs.flow_sorted_job(tables.log_lines(spark, base, FLOW_OUTPUT), out).result


def flow_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw traffic totalled and ranked in one job, greatest phone per total."""
    out = scratch_path(spark, "flow-ranking")
    return jobs.flow_ranking_job(tables.log_lines(spark, base, FLOW_INPUT), out).result


def flow_by_province_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw traffic totals written into one folder per prefix bucket."""
    out = scratch_path(spark, "flow-by-province")
    lines = tables.log_lines(spark, base, FLOW_INPUT)
    return jobs.flow_by_province_job(lines, tables.prefix_buckets(spark, base), out).result


def topk_job(spark: SparkSession, base: str) -> DataFrame:
    """The three largest scores of every key of the score logs."""
    out = scratch_path(spark, "topk")
    return jobs.topk_job(tables.log_lines(spark, base, TOPK_INPUT), out).result


def url_join_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Visit lines attributed to sequence sessions, written per match in URL order."""
    out = scratch_path(spark, "url-join")
    logins, visits = tables.log_lines(spark, base, LOGIN_LOGS), tables.log_lines(spark, base, VISIT_LOGS)
    return jobs.url_join_report_job(logins, visits, out, unmatched="drop", compression=MATCHES_CODEC).result


def url_top10_job(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 URLs by distinct sessions of an earlier URL-session report."""
    out = scratch_path(spark, "url-top10")
    return jobs.url_top10_job(tables.log_lines(spark, base, TOP10_INPUT), out).result


def top_urls_by_sequence_job(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 URLs from raw login and visit lines, sessions paired by sequence."""
    join_out, top_out = scratch_path(spark, "seq-join"), scratch_path(spark, "seq-top")
    logins, visits = tables.log_lines(spark, base, LOGIN_LOGS), tables.log_lines(spark, base, VISIT_LOGS)
    return jobs.top_urls_by_sequence_job(logins, visits, join_out, top_out, unmatched="drop", compression=MATCHES_CODEC).result


def login_log_formatter_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw login lines paired by rank and written as a sessions report."""
    out = scratch_path(spark, "sessions")
    return jobs.login_log_formatter_job(tables.log_lines(spark, base, LOGIN_LOGS), out, unmatched="drop").result


def visit_session_joiner_job(spark: SparkSession, base: str) -> DataFrame:
    """Visits of a mixed folder attributed to the folder's paired sessions."""
    out = scratch_path(spark, "joiner")
    return jobs.visit_session_joiner_folder_job(tables.log_lines(spark, base, JOINER_INPUT), out).result


def url_access_counter_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct user sessions per URL of an earlier joined report."""
    out = scratch_path(spark, "counter")
    return jobs.url_access_counter_job(tables.log_lines(spark, base, COUNTER_INPUT), out).result


def url_top_n_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The two highest rows of an earlier URL count report."""
    out = scratch_path(spark, "top-n")
    return jobs.url_top_n_job(tables.log_lines(spark, base, TOPN_INPUT), out, n).result


def top_urls_by_rank_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Top 2 URLs from raw lines through the four rank stages."""
    root = scratch_path(spark, "rank-stages")
    logins, visits = tables.log_lines(spark, base, LOGIN_LOGS), tables.log_lines(spark, base, VISIT_LOGS)
    return jobs.top_urls_by_rank_job(logins, visits, root, n, unmatched="drop", compression=MATCHES_CODEC).result


# ------------------------------------------------------------------ report writers

def _written(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("line"))


def write_flow_totals_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals written as tab-separated lines; returns the written lines."""
    out = scratch_path(spark, "totals-report")
    write_report(traffic.flow_sum(_records(spark, base)), out, "flow_totals")
    return _written(spark, out)


def write_sessions_report(spark: SparkSession, base: str) -> DataFrame:
    """Rank sessions written as ``user,ip,online,offline`` lines."""
    out = scratch_path(spark, "sessions-report")
    write_report(rank_sessions(spark, base), out, "sessions")
    return _written(spark, out)


def write_session_visits_report(spark: SparkSession, base: str) -> DataFrame:
    """Visits joined to rank sessions written in the ``JOIN|...|`` layout."""
    out = scratch_path(spark, "session-visits-report")
    write_report(rank_join(spark, base), out, "session_visits", compression=MATCHES_CODEC)
    return _written(spark, out)


def write_url_sessions_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URL-session pairs written in URL order."""
    out = scratch_path(spark, "url-sessions-report")
    write_report(distinct_url_sessions(spark, base), out, "url_sessions", order_by=URL_ORDER, compression=MATCHES_CODEC)
    return _written(spark, out)


def write_url_counts_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sequence sessions per URL written as ``url\\tcount`` lines."""
    out = scratch_path(spark, "url-counts-report")
    write_report(url_session_count(spark, base), out, "url_counts")
    return _written(spark, out)


def write_by_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals written into ``bucket=N`` folders; returns (bucket, line)."""
    out = scratch_path(spark, "by-bucket")
    write_bucketed(_province_totals(spark, base), out)
    return jobs.bucketed_lines(spark, out)


# ------------------------------------------------------------------ file maintenance

def recompress_logs(spark: SparkSession, base: str, codec: str = "gzip") -> DataFrame:
    """Every stored log file written compressed, then read back line for line."""
    out = scratch_path(spark, "recompressed")
    maintenance.recompress_logs(tables.log_lines(spark, base), out, codec)
    return maintenance.read_recompressed(spark, out)


def compact_logs(spark: SparkSession, base: str, num_files: int = 2) -> DataFrame:
    """The visit logs merged into at most two files; returns their lines."""
    out = scratch_path(spark, "compacted")
    maintenance.compact_logs(tables.log_lines(spark, base, VISIT_LOGS), out, num_files)
    return _written(spark, out)


def pseudonymize_logs_job(spark: SparkSession, base: str) -> DataFrame:
    """The traffic log with pseudonyms, written with the login and visit tables.

    The key is read from the environment variable ``PSEUDONYM_KEY``; without it, a key is made for this run alone.
    """
    out, key = scratch_path(spark, "pseudonyms"), os.environ.get("PSEUDONYM_KEY", "").encode() or os.urandom(32)
    pseudonyms.write_pseudonymized(spark, base, out, key)
    return tables.traffic_log(spark, out)


# ------------------------------------------------------------------ incremental jobs

def flow_sum_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals kept by a stream over the traffic log, read after it caught up."""
    checkpoint, out = scratch_path(spark, "flow-stream-state"), scratch_path(spark, "flow-stream")
    stream_totals.run_flow_sum_stream(table_stream(spark, base, "traffic_log"), checkpoint, out)
    return stream_totals.read_stream_totals(spark, out)


def hourly_traffic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and active phones per hour, kept by a stream that counts re-sent records once."""
    out = scratch_path(spark, "hourly-traffic")
    hourly_traffic.run_hourly_traffic_stream(table_stream(spark, base, "traffic_log"), scratch_path(spark, "hourly-traffic-state"), out)
    return hourly_traffic.read_hourly_traffic(spark, out)


def flow_totals_merge(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals table built by merging one ingest day at a time."""
    root = scratch_path(spark, "flow-merge")
    stream_totals.merge_daily_totals(tables.traffic_log(spark, base), root)
    return stream_totals.read_merged_totals(spark, root)


def sessions_by_sequence_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sequence sessions built by a stream over the login events."""
    checkpoint, out = scratch_path(spark, "session-stream-state"), scratch_path(spark, "session-stream")
    stream_sessions.run_sessions_stream(table_stream(spark, base, "login_events"), checkpoint, out, unmatched="drop")
    return stream_sessions.read_stream_sessions(spark, out)


def url_session_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sessions per URL kept by streams over login events and page visits."""
    root = scratch_path(spark, "url-stream")
    stream_popularity.run_session_side(
        table_stream(spark, base, "login_events"), scratch_path(spark, "url-stream-sessions-state"), root
    )
    stream_popularity.run_visit_side(
        table_stream(spark, base, "page_visits"), scratch_path(spark, "url-stream-visits-state"), root
    )
    return stream_popularity.read_url_counts(spark, root)
