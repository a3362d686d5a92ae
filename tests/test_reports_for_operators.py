"""Late corrections, top sites, rising URLs, shared accounts, the audit of a totals report and pseudonyms."""

import datetime as dt
import os
from collections import Counter

import pytest

from logweave.operators import popularity, sessions, traffic, usage
from logweave.plans import jobs
from logweave.sinks import pseudonyms
from tests.conftest import lines_df

SESSIONS = "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz"


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute) + dt.timedelta(days=day - 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_late_records_correct_the_total_of_their_day(spark):
    log = spark.createDataFrame([
        ("p", at(1, 9), at(1, 23, 59), 5, 1), ("p", at(1, 9), at(2), 10, 2), ("p", at(1, 9), at(2), 10, 2),  # repeated rows count
        ("q", at(1, 9), at(4), 0, 0), ("r", at(1, 9), at(1, 10), 7, 7), ("p", at(2, 1), at(2, 2), 100, 0)],
        "phone string, ts timestamp_ntz, ingest_ts timestamp_ntz, up_flow bigint, down_flow bigint")
    assert rows_of(traffic.late_corrections(log)) == [(dt.date(2026, 3, 1), "p", 6, 2, 20, 4, 30), (dt.date(2026, 3, 1), "q", 0, 1, 0, 0, 0)]


def test_sites_of_a_region_ignore_case_and_paths(spark):
    log = spark.createDataFrame([
        ("1391", "News.example/a", 5, 1), ("1392", "news.EXAMPLE", 5, 1), ("1391", "b.example", 6, 6), ("1391", "a.example", 6, 6),
        ("1391", "/path", 99, 99), ("7", "b.example", 1, 0), ("1391", None, 99, 99)], "phone string, host string, up_flow bigint, down_flow bigint")
    buckets = spark.createDataFrame([("139", 0, "x")], "prefix string, bucket int, region_label string")
    assert rows_of(traffic.region_top_sites(log, buckets, 2)) == [
        (0, 1, "a.example", 1, 6, 6, 12), (0, 2, "b.example", 1, 6, 6, 12), (5, 1, "b.example", 1, 1, 0, 1)]


def test_urls_rise_only_between_whole_weeks(spark):
    # March 2 is a Monday.  The third week lacks its Sunday.
    every = [(f"u{d}", "A", at(d, 8), at(d, 20)) for d in range(2, 22)]
    visits = [("A", at(d, 9), "/daily") for d in range(2, 22)] + [("A", at(d, 10), "/new") for d in (8, 9, 9, 10)] + [("A", at(16, 10), "/late")]
    found = popularity.rising_urls(spark.createDataFrame(visits, "ip string, access_time timestamp_ntz, url string"), spark.createDataFrame(every, SESSIONS))
    assert rows_of(found) == [(dt.date(2026, 3, 9), 1, "/new", 2, 1, 1)]


def test_accounts_are_shared_while_open_on_two_ips(spark):
    rows = [("ann", "a", at(1, 9), 1), ("ann", "b", at(1, 10), 1), ("ann", "c", at(1, 10, 30), 1), ("ann", "a", at(1, 11), 0), ("ann", "c", at(1, 11), 0),
            ("ann", "b", at(1, 12), 0), ("bob", "a", at(1, 9), 1), ("bob", "a", at(1, 10), 0), ("bob", "b", at(1, 10), 1), ("bob", "b", at(1, 11), 0)]
    events = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)],
                                   "username string, ip string, event_time timestamp_ntz, flag int, source_file string, line_no bigint")
    paired = sessions.sessions_by_sequence(events, unmatched="drop", of=("username", "ip"))
    assert rows_of(usage.shared_accounts(paired)) == [("ann", 3600, 3, at(1, 10))]


def test_audit_lists_phones_that_disagree(spark, scratch):
    raw = lines_df(spark, [f"1\t{phone}\tm\t{up}\t{down}\t200" for phone, up, down in [("same", 1, 2), ("same", 1, 2), ("off", 5, 5), ("gone", 1, 0)]])
    report = lines_df(spark, ["same\t2\t4\t6", "off\t5\t5\t11", "extra\t1\t1\t2", "short\t1\t1", "bad\t1\tx\t2"])
    out, skipped = os.path.join(scratch, "out"), os.path.join(scratch, "skipped")
    found = {r["phone"]: tuple(r)[1:] for r in jobs.totals_report_audit_job(raw, report, out, skipped).result.collect()}
    assert found == {"off": (5, 5, 10, 5, 5, 11), "gone": (1, 0, 1, None, None, None), "extra": (None, None, None, 1, 1, 2)}
    assert [(r["line_no"], r["reason"]) for r in spark.read.parquet(skipped).orderBy("line_no").collect()] == [(4, "too_few_fields"), (5, "bad_number")]


def test_pseudonyms_link_rows_and_hide_values(spark, data_dir, scratch):
    base, key = os.path.join(data_dir, "sf0.001"), b"a key made up for the test"
    for name, used in (("one", key), ("two", key), ("other", key[::-1])):
        pseudonyms.write_pseudonymized(spark, base, os.path.join(scratch, name), used)

    def column(folder, table, name):
        return [r[0] for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(name).collect()]

    one, two, other = (os.path.join(scratch, name) for name in ("one", "two", "other"))
    for table, name in (("traffic_log", "phone"), ("traffic_log", "mac"), ("login_events", "username"), ("page_visits", "ip")):
        before, after = column(base, table, name), column(one, table, name)
        assert sorted(Counter(before).values()) == sorted(Counter(after).values()) and before.count(None) == after.count(None)
        assert sorted(map(str, after)) == sorted(map(str, column(two, table, name))) and not set(after) & set(before) - {None}
        assert not set(after) & set(column(other, table, name)) - {None}
    shared = set(column(base, "login_events", "ip")) & set(column(base, "page_visits", "ip"))
    assert len(set(column(one, "login_events", "ip")) & set(column(one, "page_visits", "ip"))) == len(shared) > 0
    assert not any("?" in (url or "") for url in column(one, "page_visits", "url"))
    same = ["record_id", "ts", "category", "up_flow", "status", "ingest_ts"]
    before, after = (spark.read.parquet(os.path.join(f, "traffic_log.parquet")).select(*same) for f in (base, one))
    assert before.exceptAll(after).count() == 0 == after.exceptAll(before).count()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(before, b"short")
