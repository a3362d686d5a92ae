"""Use of the network: load of IPs, time online, page transitions, bytes per user, hourly traffic and the traffic table."""

import datetime as dt
import os

import pytest

from logweave import files
from logweave.functions.ordinals import running
from logweave.functions.times import time_bin
from logweave.operators import usage
from logweave.plans import jobs
from logweave.sinks import traffic_table
from logweave.streaming import hourly_traffic
from logweave.streaming.common import folder_stream
from tests.conftest import lines_df

SESSIONS = "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz"
VISITS = "visit_id bigint, ip string, access_time timestamp_ntz, url string, bytes bigint"
TRAFFIC = "record_id bigint, ts timestamp_ntz, phone string, up_flow bigint, down_flow bigint"


def at(day, time="00:00", seconds=0.0):
    hour, minute = map(int, time.split(":"))
    return dt.datetime(2026, 3, day, hour, minute) + dt.timedelta(seconds=seconds)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_running_totals_cross_chunks(spark):
    values = [(g, t, (t * 7) % 5 - 2) for g in "ab" for t in range(50)]
    df = spark.createDataFrame(values, "g string, t int, v int")
    for kind, total in (("sum", sum), ("max", max)):
        found = running(df, ["g"], ["t"], df["t"] / 8 - (df["t"] / 8) % 1, "v", kind, "before")
        for g, t, _, before in found.collect():
            earlier = [v for h, u, v in values if h == g and u < t]
            assert before == (total(earlier) if earlier else None)


def test_peak_counts_sessions_open_at_once(spark):
    sessions = spark.createDataFrame([
        ("ann", "gate", at(1, "09:00"), at(1, "11:00")), ("bob", "gate", at(1, "10:00"), at(2, "10:00")),
        ("bob", "gate", at(1, "10:00"), at(2, "10:00")),  # identical: counts once
        ("cat", "gate", at(1, "11:00"), at(1, "12:00")),  # begins as ann's ends
        ("dan", "gate", at(2, "09:00"), at(2, "09:30")),
        ("eve", "gate", at(2, "08:00"), at(2, "08:00")), ("eve", "home", at(2, "08:00"), at(2, "07:00"))], SESSIONS)
    assert rows_of(usage.peak_sessions_per_ip(sessions)) == [("gate", 4, 2, at(1, "10:00"))]


def test_online_time_counts_overlaps_once_and_ends_days_at_midnight(spark):
    sessions = spark.createDataFrame([
        ("ann", "a", at(1, "09:00"), at(1, "12:00")), ("ann", "b", at(1, "10:00"), at(1, "11:00")),  # inside the first
        ("ann", "a", at(1, "11:30"), at(1, "12:30")), ("ann", "a", at(1, "23:00"), at(4, "01:00")),
        ("bob", "a", at(1), at(2)), ("bob", "a", at(3), at(3, seconds=0.6)), ("bob", "b", at(3, seconds=0.8), at(3, seconds=1.3)),
        ("cat", "a", at(2), at(1))], SESSIONS)
    assert rows_of(usage.daily_online_time(sessions)) == [
        ("ann", dt.date(2026, 3, 1), 3 * 3600 + 1800 + 3600), ("ann", dt.date(2026, 3, 2), 86400), ("ann", dt.date(2026, 3, 3), 86400),
        ("ann", dt.date(2026, 3, 4), 3600), ("bob", dt.date(2026, 3, 1), 86400), ("bob", dt.date(2026, 3, 3), 1)]


@pytest.fixture
def shared_ip(spark):
    """Two users on one IP for an hour, and ann in a second session."""
    sessions = spark.createDataFrame([
        ("ann", "gate", at(1, "09:00"), at(1, "12:00")), ("bob", "gate", at(1, "11:00"), at(1, "13:00")),
        ("ann", "gate", at(1, "09:00"), at(1, "12:00")), ("ann", "gate", at(1, "08:00"), at(1, "09:30"))], SESSIONS)
    visits = spark.createDataFrame([
        (1, "gate", at(1, "09:10"), "/a", 10), (1, "gate", at(1, "09:10"), "/a", 10), (3, "gate", at(1, "10:00"), "/b", 100),
        (2, "gate", at(1, "10:00"), "/b", 1000), (4, "gate", at(1, "11:30"), "/a", None), (5, "gate", at(1, "11:40"), "/c", 5),
        (6, "gate", at(1, "12:00"), "/c", 7), (7, "home", at(1, "10:00"), "/a", 1), (8, "gate", None, "/a", 1)], VISITS)
    return visits, sessions


def test_transitions_follow_time_and_id_within_a_session(shared_ip):
    assert rows_of(usage.page_transitions(*shared_ip)) == [("/a", "/b", 1, 1), ("/a", "/c", 2, 2), ("/b", "/a", 1, 1), ("/b", "/b", 1, 1), ("/c", "/c", 1, 1)]


def test_traffic_of_shared_visits_is_told_apart(shared_ip):
    # Ann is in two sessions at 09:10; visits 4 and 5 are also inside bob's session.
    assert rows_of(usage.user_traffic_report(*shared_ip)) == [("ann", 5, 1115, 5), ("bob", 3, 12, 5)]


def _records(*rows):
    return [(i, at(*when), phone, up, 1) for i, when, phone, up in rows]


def test_hourly_stream_counts_resent_records_once_after_restarts_and_merges(spark, scratch):
    source, state, out = (os.path.join(scratch, name) for name in ("in", "state", "out"))
    batches = [
        _records((1, (1, "09:10"), "p", 5), (1, (1, "09:10"), "p", 5), (2, (1, "09:50"), "q", 7), (3, (1, "10:00"), None, 9)),
        _records((1, (1, "09:10"), "p", 5), (4, (3, "09:00"), "p", 1), (9, (3, "09:00"), "p", None)),
        _records((5, (1, "09:00"), "q", 100), (6, (1, "09:59"), "r", 1000), (2, (1, "09:50"), "q", 7))]
    stream = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TRAFFIC).coalesce(1).write.mode("append").parquet(source)
        stream = folder_stream(spark, source, spark.createDataFrame([], TRAFFIC).schema, 1)
        hourly_traffic.run_hourly_traffic_stream(stream, state, out)
        if i == 1:
            before = rows_of(hourly_traffic.read_hourly_traffic(spark, out))
            assert hourly_traffic.compact_hours(spark, out) is not None
            assert rows_of(hourly_traffic.read_hourly_traffic(spark, out)) == before == [
                (at(1, "09:00"), 2, 2, 12, 2, 14), (at(1, "10:00"), 1, 0, 9, 1, 10), (at(3, "09:00"), 1, 1, 1, 1, 2)]
    hourly_traffic.run_hourly_traffic_stream(stream, state, out)  # nothing new
    assert rows_of(hourly_traffic.read_hourly_traffic(spark, out))[0] == (at(1, "09:00"), 4, 3, 1112, 4, 1116)


# Made-up traffic lines: one of each width, one for each reason to reject a line, and an extreme time.
GOOD = ["1772323200123\t139\tm\ti\t1\t2\t3\t4\t200", "1772323200000\t139\tm\ti\thost\t1\t2\t3\t4\t200", "-62135596800000\t139\t\ti\t\tnews\t1\t2\t3\t4\t-1\t\t"]
BAD = ["", "1\t139\tm\ti\t1\t2\t3\t4", "1\t139\tm\ti\th\tc\tx\t1\t2\t3\t4\t200", "1\t\tm\ti\t1\t2\t3\t4\t200", "1\t139\tm\ti\t1\t2.0\t3\t4\t200",
       "253402300800000\t139\tm\ti\t1\t2\t3\t4\t200"]


def test_traffic_table_takes_every_line_once(spark, scratch):
    lines, root = lines_df(spark, GOOD + BAD), os.path.join(scratch, "table")
    first = jobs.traffic_log_table_job(lines, root)
    assert first.counters == {"normal": 3, "malformed": 6}
    got = {r["line_no"]: r for r in first.result.collect()}
    assert (got[1]["ts"], got[1]["day"], got[1]["host"]) == (dt.datetime(2026, 3, 1, 0, 0, 0, 123000), dt.date(2026, 3, 1), None)
    assert (got[2]["host"], got[2]["category"], got[2]["up_packets"]) == ("host", None, 1)
    assert (got[3]["ts"], got[3]["mac"], got[3]["host"], got[3]["category"], got[3]["status"]) == (dt.datetime(1, 1, 1), None, None, "news", -1)
    reasons = [r["reason"] for r in traffic_table.read_quarantine(spark, root).orderBy("line_no").collect()]
    assert reasons == ["too_few_fields", "too_few_fields", "too_many_fields", "empty_phone", "bad_number", "bad_time"]
    assert "day=2026-03-01" in files.children(spark, f"{root}/rows/run=0")

    assert jobs.traffic_log_table_job(lines, root).counters == {"normal": 0, "malformed": 0}
    assert files.children(spark, f"{root}/rows") == ["run=0"]
    grown = lines_df(spark, GOOD + BAD + GOOD[:1]).unionByName(lines_df(spark, GOOD[:2], "/logs/test/other.log"))
    os.makedirs(f"{root}/rows/run=1/day=2026-03-09")  # left by a run that was stopped
    assert jobs.traffic_log_table_job(grown, root).counters == {"normal": 3, "malformed": 0}
    assert traffic_table.read_table(spark, root).count() == 6


def test_totals_of_malformed_lines_are_counted(spark, scratch):
    found = jobs.flow_sum_job(lines_df(spark, ["", BAD[3], "1\t139"]), os.path.join(scratch, "out"))
    assert found.counters == {"normal": 0, "malformed": 3} and found.result.count() == 0
