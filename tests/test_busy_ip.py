"""Results over one busy IP: every visit lies in many sessions, and the matches must not be moved one by one."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.operators import popularity, usage
from logweave.plans import jobs, queries
from logweave.sources import tables
from tests.conftest import rows_shuffled

START = dt.datetime(2026, 3, 2)
SESSIONS, VISITS, URLS = 200, 300, 30
# Far fewer than the 60,000 matches, or the 6,000 pairs of a URL and a session.
FEW = 5 * (SESSIONS + VISITS)


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up logs: 200 users share an IP for 10 hours, in which 300 visits go to 30 URLs in turn."""
    sessions = spark.createDataFrame(
        [(f"u{i}", "GW", START + dt.timedelta(seconds=i), START + dt.timedelta(hours=10, seconds=i)) for i in range(SESSIONS)],
        "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    visits = spark.createDataFrame(
        [(j, "GW", START + dt.timedelta(minutes=5 + j), f"url{j % URLS}", 10) for j in range(VISITS)],
        "visit_id long, ip string, access_time timestamp_ntz, url string, bytes long")
    return visits, sessions


@pytest.fixture(scope="module")
def busy_tables(spark, busy):
    """The same logs as stored tables."""
    visits, sessions = busy
    base = tempfile.mkdtemp(prefix="logweave-test-")
    visits.withColumns({"status": F.lit(200), "user_agent": F.lit("test")}).write.parquet(f"{base}/page_visits.parquet")
    line = F.substring("username", 2, 9).cast("bigint") * 2
    event = F.inline(F.array(*[F.struct((line + out + 1).alias("line_no"), F.col(time).alias("event_time"), F.lit(1 - out).alias("flag"))
                               for out, time in enumerate(("online_time", "offline_time"))]))
    sessions.select("username", "ip", event).select(
        F.col("line_no").alias("event_id"), F.lit("day1").alias("source_file"), "line_no", "username", "ip", "event_time", "flag"
    ).write.parquet(f"{base}/login_events.parquet")
    return base


def test_lines_of_matches_are_stored_compressed(spark, data_dir):
    lines = queries.write_session_visits_report(spark, f"{data_dir}/sf0.001")
    assert lines.count() and all(name.endswith(".gz") for name in lines.inputFiles())


def test_page_transitions_move_no_matches(busy):
    rows, moved = rows_shuffled(usage.page_transitions(*busy))
    assert {r["from_url"]: (r["to_url"], r["transitions"], r["sessions"]) for r in rows} == {
        f"url{i}": (f"url{(i + 1) % URLS}", SESSIONS * (VISITS // URLS - (i == URLS - 1)), SESSIONS) for i in range(URLS)}
    assert moved < FEW


def test_user_traffic_moves_no_matches(busy):
    rows, moved = rows_shuffled(usage.user_traffic_report(*busy))
    assert {tuple(r)[1:] for r in rows} == {(VISITS, 10 * VISITS, 10 * VISITS)} and len(rows) == SESSIONS
    assert moved < FEW


def test_user_traffic_keeps_visits_at_a_logout_inside_a_later_session(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    # Made up: ann's first two sessions overlap, her third begins as the second ends.
    sessions = spark.createDataFrame([("ann", "A", at(0), at(10)), ("ann", "A", at(5), at(20)), ("ann", "A", at(20), at(30)), ("bob", "A", at(10), at(12))],
                                     "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    visits = spark.createDataFrame([(m, "A", at(m), 1 << m) for m in (0, 7, 10, 11, 20, 25, 30)], "visit_id long, ip string, access_time timestamp_ntz, bytes long")
    found = sorted(map(tuple, usage.user_traffic_report(visits, sessions).collect()))
    assert found == [("ann", 4, (1 << 7) + (1 << 10) + (1 << 11) + (1 << 25), 1 << 11), ("bob", 1, 1 << 11, 1 << 11)]


def test_written_url_sessions_are_sorted_and_compressed(spark, busy_tables):
    lines = queries.write_url_sessions_report(spark, busy_tables)
    urls = [r["line"].split("\t")[0] for r in lines.collect()]
    assert sorted(urls) == sorted(f"url{i}" for i in range(URLS) for _ in range(SESSIONS))
    assert all(name.endswith(".gz") for name in lines.inputFiles())


def test_url_count_comparison_moves_no_matches(busy):
    visits, sessions = busy
    rows, moved = rows_shuffled(popularity.url_count_comparison(visits, sessions, sessions))
    assert {tuple(r)[1:] for r in rows} == {(SESSIONS, SESSIONS)} and len(rows) == URLS
    assert moved < FEW


def test_user_session_counts_move_no_matches(busy):
    visits, sessions = busy
    twice = sessions.unionByName(sessions.where("username = 'u7'").replace("GW", "B", "ip"))
    seen = visits.unionByName(visits.where("visit_id = 7").replace("GW", "B", "ip"))
    rows, moved = rows_shuffled(popularity.visited_user_session_count(seen, twice))
    assert {r["session_count"] for r in rows} == {SESSIONS} and len(rows) == URLS
    assert moved < FEW


def test_joined_stage_of_the_rank_job_can_be_compressed(spark, data_dir, scratch):
    logins, visits = (tables.log_lines(spark, f"{data_dir}/sf0.001", folder) for folder in (queries.LOGIN_LOGS, queries.VISIT_LOGS))
    job = jobs.top_urls_by_rank_job(logins, visits, scratch, unmatched="drop", compression="gzip")
    assert job.result.count() and all(name.endswith(".gz") for name in spark.read.text(job.outputs["joined"]).inputFiles())


def test_estimates_take_each_session_of_a_url_once(spark, busy_tables, monkeypatch):
    given, estimate = [], popularity.url_session_count_approx
    monkeypatch.setattr(popularity, "url_session_count_approx", lambda found: given.append(found) or estimate(found))
    rows = queries.url_session_count_approx(spark, busy_tables).collect()
    assert len(rows) == URLS and all(abs(r["approx_session_count"] - SESSIONS) <= SESSIONS / 20 for r in rows)
    assert given[0].count() == URLS * SESSIONS


def test_streamed_url_counts_move_no_pairs(spark, busy_tables):
    rows, moved = rows_shuffled(queries.url_session_count_stream(spark, busy_tables))
    assert {r["session_count"] for r in rows} == {SESSIONS} and len(rows) == URLS
    assert moved < FEW


def test_rising_urls_count_a_session_once_a_week(spark):
    # Made up: one session lasts two weeks, and 100 others each last a day of the second week.
    day = dt.timedelta(days=1)
    sessions = spark.createDataFrame([("ann", "A", START - day, START + 15 * day)] + [
        (f"u{i}", "A", START + (7 + i % 7) * day, START + (8 + i % 7) * day) for i in range(98)],
        "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    visits = spark.createDataFrame([("A", START + dt.timedelta(hours=h), "x") for h in range(1, 14 * 24, 2)], "ip string, access_time timestamp_ntz, url string")
    rows, moved = rows_shuffled(popularity.rising_urls(visits, sessions))
    assert [tuple(r)[1:] for r in rows] == [(1, "x", 99, 1, 98)]
    assert moved < 98


def test_visits_per_session_move_no_matches(busy):
    rows, moved = rows_shuffled(popularity.visits_per_session(*busy))
    assert {tuple(r)[4:] for r in rows} == {(VISITS, URLS)} and len(rows) == SESSIONS
    assert moved < FEW


def test_side_report_of_the_sequence_job_can_be_compressed(spark, data_dir, scratch):
    logins, visits = (tables.log_lines(spark, f"{data_dir}/sf0.001", folder) for folder in (queries.LOGIN_LOGS, queries.VISIT_LOGS))
    job = jobs.top_urls_by_sequence_job(logins, visits, f"{scratch}/joined", f"{scratch}/top", unmatched="drop", compression="gzip")
    assert job.result.count() and all(name.endswith(".gz") for name in spark.read.text(job.outputs["joined"]).inputFiles())


def test_distinct_url_sessions_move_no_matches(busy):
    rows, moved = rows_shuffled(popularity.url_sessions(*busy))
    assert len(rows) == len(set(rows)) == URLS * SESSIONS
    assert moved < FEW


def test_url_session_count_moves_no_matches(spark, busy_tables):
    rows, moved = rows_shuffled(queries.url_session_count(spark, busy_tables))
    assert {r["session_count"] for r in rows} == {SESSIONS} and len(rows) == URLS
    assert moved < FEW


def test_written_url_counts_move_no_matches(spark, busy_tables, monkeypatch):
    given, write = [], queries.write_report
    monkeypatch.setattr(queries, "write_report", lambda df, *args, **options: given.append(df) or write(df, *args, **options))
    lines = queries.write_url_counts_report(spark, busy_tables).collect()
    assert sorted(r["line"] for r in lines) == sorted(f"url{i}\t{SESSIONS}" for i in range(URLS))
    assert rows_shuffled(given[0])[1] < FEW


def test_joined_lines_by_url_are_stored_compressed(spark, data_dir):
    names = queries.url_join_report_job(spark, f"{data_dir}/sf0.001").inputFiles()
    assert names and all(name.endswith(".gz") for name in names)
