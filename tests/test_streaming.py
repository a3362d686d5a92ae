import datetime as dt
import os
import time

import pandas as pd

from logweave.operators.popularity import distinct_url_sessions, url_session_count
from logweave.operators.joins import interval_join
from logweave.operators.sessions import sessions_by_sequence
from logweave.operators.traffic import flow_records, flow_sum
from logweave.streaming import flow_totals, popularity
from logweave.streaming import sessions as stream_sessions
from logweave.streaming.common import folder_stream

EVENT_SCHEMA = "username string, ip string, event_time timestamp_ntz, flag int, source_file string, line_no long"


def _drop_file(folder, name, frame):
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, name), index=False, coerce_timestamps="us")
    time.sleep(0.05)


def _login_days(n_days=4):
    """Made-up login events, one frame per day file; sessions cross file boundaries."""
    days = []
    line = {}
    for d in range(n_days):
        rows = []
        for u in range(5):
            user = f"u{u}"
            base = dt.datetime(2026, 3, 1 + d, 8 + u)
            kinds = [1, 0] if (u + d) % 3 else [1]
            if d and (u + d - 1) % 3 == 0:
                kinds = [0] + kinds
            for k, flag in enumerate(kinds):
                line[d] = line.get(d, 0) + 1
                rows.append((user, f"10.0.0.{u}", base + dt.timedelta(minutes=20 * k), flag, f"day{d}", line[d]))
        frame = pd.DataFrame(rows, columns=["username", "ip", "event_time", "flag", "source_file", "line_no"])
        days.append(frame.astype({"flag": "int32"}))
    return days


def _event_schema(spark):
    return spark.createDataFrame([], EVENT_SCHEMA).schema


def test_session_stream_keeps_open_logins_across_batches_and_restarts(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    days = _login_days()
    for i, frame in enumerate(days[:2]):
        _drop_file(src, f"day{i}.parquet", frame)
    schema = _event_schema(spark)
    stream_sessions.run_sessions_stream(folder_stream(spark, src, schema, 1), ckpt, out, unmatched="drop")
    for i, frame in enumerate(days[2:], start=2):
        _drop_file(src, f"day{i}.parquet", frame)
    stream_sessions.run_sessions_stream(folder_stream(spark, src, schema, 1), ckpt, out, unmatched="drop")
    got = sorted(map(tuple, stream_sessions.read_stream_sessions(spark, out).collect()))
    whole = spark.createDataFrame(pd.concat(days), EVENT_SCHEMA)
    want = sorted(map(tuple, sessions_by_sequence(whole, unmatched="drop").collect()))
    assert got == want and len(got) > 0


def test_flow_stream_totals_survive_a_restart(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    frames = [pd.DataFrame({"phone": [f"13{(i * 7 + j) % 5}" if j % 9 else None for j in range(40)],
                            "up_flow": [j for j in range(40)], "down_flow": [2 * j + i for j in range(40)]})
              for i in range(4)]
    schema = spark.createDataFrame([], "phone string, up_flow long, down_flow long").schema
    for i, frame in enumerate(frames[:2]):
        _drop_file(src, f"t{i}.parquet", frame)
    flow_totals.run_flow_sum_stream(folder_stream(spark, src, schema, 1), ckpt, out)
    for i, frame in enumerate(frames[2:], start=2):
        _drop_file(src, f"t{i}.parquet", frame)
    flow_totals.run_flow_sum_stream(folder_stream(spark, src, schema, 1), ckpt, out)
    got = sorted(map(tuple, flow_totals.read_stream_totals(spark, out).collect()))
    whole = spark.createDataFrame(pd.concat(frames), "phone string, up_flow long, down_flow long")
    assert got == sorted(map(tuple, flow_sum(flow_records(whole)).collect()))


def test_daily_merge_resumes_and_is_idempotent(spark, scratch):
    rows = [(f"p{j % 6}", j, 3 * j, dt.datetime(2026, 3, 1 + j % 5, j % 24, 0)) for j in range(200)]
    log = spark.createDataFrame(rows, "phone string, up_flow long, down_flow long, ingest_ts timestamp_ntz")
    root = os.path.join(scratch, "merged")
    assert flow_totals.merge_daily_totals(log, root, stop_after=2) == dt.date(2026, 3, 2)
    assert flow_totals.merge_daily_totals(log, root) == dt.date(2026, 3, 5)
    before = sorted(map(tuple, flow_totals.read_merged_totals(spark, root).collect()))
    flow_totals.merge_daily_totals(log, root)
    after = sorted(map(tuple, flow_totals.read_merged_totals(spark, root).collect()))
    assert before == after
    one_pass = {r["phone"]: (r["up_flow"], r["down_flow"], r["total_flow"]) for r in flow_sum(log).collect()}
    assert {r[0]: r[1:4] for r in after} == one_pass
    last = {}
    for phone, _, _, ts in rows:
        last[phone] = max(last.get(phone, ts.date()), ts.date())
    assert {r[0]: r[4] for r in after} == last


def test_stream_popularity_counts_pairs_whichever_side_arrives_first(spark, scratch):
    days = _login_days()
    events = pd.concat(days)
    visit_rows = [(f"10.0.0.{u}", dt.datetime(2026, 3, 1 + d, 8 + u, 10), f"url{(u + d) % 3}")
                  for d in range(4) for u in range(5)] * 2
    visits = pd.DataFrame(visit_rows, columns=["ip", "access_time", "url"])
    whole_events = spark.createDataFrame(events, EVENT_SCHEMA)
    whole_visits = spark.createDataFrame(visits, "ip string, access_time timestamp_ntz, url string")
    want = sorted(map(tuple, url_session_count(distinct_url_sessions(
        interval_join(whole_visits, sessions_by_sequence(whole_events, unmatched="drop")))).collect()))
    assert want
    visit_schema = spark.createDataFrame([], "ip string, access_time timestamp_ntz, url string").schema
    for order in ("visits_first", "sessions_first"):
        base = os.path.join(scratch, order)
        for i, frame in enumerate(days):
            _drop_file(os.path.join(base, "events"), f"d{i}.parquet", frame)
        for i in range(4):
            _drop_file(os.path.join(base, "visits_in"), f"v{i}.parquet", visits.iloc[i::4])
        root = os.path.join(base, "state")
        session_side = (
            popularity.run_session_side,
            folder_stream(spark, os.path.join(base, "events"), _event_schema(spark), 1),
            os.path.join(base, "ck1"),
        )
        visit_side = (
            popularity.run_visit_side,
            folder_stream(spark, os.path.join(base, "visits_in"), visit_schema, 1),
            os.path.join(base, "ck2"),
        )
        steps = (visit_side, session_side) if order == "visits_first" else (session_side, visit_side)
        for run, stream, checkpoint in steps:
            run(stream, checkpoint, root)
        got = sorted(map(tuple, popularity.read_url_counts(spark, root).collect()))
        assert got == want, order


def test_each_staged_version_equals_a_pass_up_to_its_day(spark, scratch):
    rows = [(f"p{j % 7}", j, 2 * j, dt.datetime(2026, 3, 1 + (j * 5) % 6, j % 24, 5)) for j in range(120)]
    log = spark.createDataFrame(rows, "phone string, up_flow long, down_flow long, ingest_ts timestamp_ntz")
    root = os.path.join(scratch, "versions")
    for _ in range(6):
        flow_totals.merge_daily_totals(log, root, stop_after=1)
    for day in range(1, 7):
        cutoff = dt.date(2026, 3, day)
        version = spark.read.parquet(os.path.join(root, f"batch={cutoff.isoformat()}"))
        got = {r["phone"]: (r["up_flow"], r["down_flow"], r["last_batch"]) for r in version.collect()}
        want = {}
        for phone, up, down, ts in rows:
            if ts.date() <= cutoff:
                u, d, last = want.get(phone, (0, 0, ts.date()))
                want[phone] = (u + up, d + down, max(last, ts.date()))
        assert got == want, cutoff


def test_session_stream_rejects_input_out_of_file_order(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    days = _login_days()
    _drop_file(src, "b-later.parquet", days[1])
    stream_sessions.run_sessions_stream(folder_stream(spark, src, _event_schema(spark), 1), ckpt, out,
                                        unmatched="drop")
    _drop_file(src, "a-earlier.parquet", days[0])
    with pytest.raises(PySparkException):
        stream_sessions.run_sessions_stream(folder_stream(spark, src, _event_schema(spark), 1), ckpt, out,
                                            unmatched="drop")


def test_stream_popularity_survives_a_restart_between_files(spark, scratch):
    days = _login_days()
    visits = pd.DataFrame([(f"10.0.0.{u}", dt.datetime(2026, 3, 1 + d, 8 + u, 10), f"url{(u + d) % 3}")
                           for d in range(4) for u in range(5)], columns=["ip", "access_time", "url"])
    whole_events = spark.createDataFrame(pd.concat(days), EVENT_SCHEMA)
    whole_visits = spark.createDataFrame(visits, "ip string, access_time timestamp_ntz, url string")
    want = sorted(map(tuple, url_session_count(distinct_url_sessions(
        interval_join(whole_visits, sessions_by_sequence(whole_events, unmatched="drop")))).collect()))
    events_dir, visits_dir, root = (os.path.join(scratch, x) for x in ("events", "visits", "state"))
    visit_schema = spark.createDataFrame([], "ip string, access_time timestamp_ntz, url string").schema

    def sessions_side():
        popularity.run_session_side(folder_stream(spark, events_dir, _event_schema(spark), 1),
                                    os.path.join(scratch, "ck1"), root)

    for i, frame in enumerate(days[:2]):
        _drop_file(events_dir, f"d{i}.parquet", frame)
    sessions_side()
    _drop_file(visits_dir, "v.parquet", visits)
    popularity.run_visit_side(folder_stream(spark, visits_dir, visit_schema, 1), os.path.join(scratch, "ck2"), root)
    before = sorted(map(tuple, popularity.read_url_counts(spark, root).collect()))
    assert popularity.compact_url_pairs(spark, root) is not None
    assert sorted(map(tuple, popularity.read_url_counts(spark, root).collect())) == before
    for i, frame in enumerate(days[2:], start=2):
        _drop_file(events_dir, f"d{i}.parquet", frame)
    sessions_side()
    sessions_side()
    assert sorted(map(tuple, popularity.read_url_counts(spark, root).collect())) == want


def test_session_stream_fails_on_an_orphan_logout_when_strict(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    src = os.path.join(scratch, "src")
    orphan = pd.DataFrame([("u", "A", dt.datetime(2026, 3, 1, 9), 0, "day0", 1)],
                          columns=["username", "ip", "event_time", "flag", "source_file", "line_no"])
    _drop_file(src, "d0.parquet", orphan.astype({"flag": "int32"}))
    with pytest.raises(PySparkException):
        stream_sessions.run_sessions_stream(folder_stream(spark, src, _event_schema(spark), 1),
                                            os.path.join(scratch, "ck"), os.path.join(scratch, "out"),
                                            unmatched="fail")


def test_compacted_totals_equal_the_uncompacted_read(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    schema = spark.createDataFrame([], "phone string, up_flow long, down_flow long").schema
    frames = [pd.DataFrame({"phone": [f"p{(i + j) % 4}" for j in range(10)], "up_flow": list(range(10)),
                            "down_flow": [i] * 10}) for i in range(4)]
    for i, frame in enumerate(frames[:2]):
        _drop_file(src, f"t{i}.parquet", frame)
    flow_totals.run_flow_sum_stream(folder_stream(spark, src, schema, 1), ckpt, out)
    before = sorted(map(tuple, flow_totals.read_stream_totals(spark, out).collect()))
    assert flow_totals.compact_stream_totals(spark, out) == 1
    assert sorted(map(tuple, flow_totals.read_stream_totals(spark, out).collect())) == before
    for i, frame in enumerate(frames[2:], start=2):
        _drop_file(src, f"t{i}.parquet", frame)
    flow_totals.run_flow_sum_stream(folder_stream(spark, src, schema, 1), ckpt, out)
    whole = spark.createDataFrame(pd.concat(frames), "phone string, up_flow long, down_flow long")
    want = sorted(map(tuple, flow_sum(flow_records(whole)).collect()))
    assert sorted(map(tuple, flow_totals.read_stream_totals(spark, out).collect())) == want


def test_rows_that_arrive_after_a_day_was_merged_count_once(spark, scratch):
    def log(*rows):
        return spark.createDataFrame([("p", up, 0, dt.datetime(2026, 3, day, hour)) for up, day, hour in rows],
                                     "phone string, up_flow long, down_flow long, ingest_ts timestamp_ntz")

    root = os.path.join(scratch, "merged")
    at_noon = [(100, 1, 9), (1, 2, 10)]
    flow_totals.merge_daily_totals(log(*at_noon), root)
    for _ in range(2):
        flow_totals.merge_daily_totals(log(*at_noon, (10, 2, 18)), root)
        assert [r["up_flow"] for r in flow_totals.read_merged_totals(spark, root).collect()] == [111]
    flow_totals.merge_daily_totals(log((10, 2, 18), (1, 2, 10), (1000, 3, 1)), root)  # closed days may be gone
    assert [r["up_flow"] for r in flow_totals.read_merged_totals(spark, root).collect()] == [1111]


def test_a_log_that_holds_only_new_days_adds_to_the_totals(spark, scratch):
    def log(*days):
        return spark.createDataFrame([("p", 5 * day, 0, dt.datetime(2026, 3, day, 9)) for day in days],
                                     "phone string, up_flow long, down_flow long, ingest_ts timestamp_ntz")

    root = os.path.join(scratch, "merged")
    for days, total in (((1,), 5), ((2,), 15), ((2, 3), 30), ((3,), 30), ((5,), 55)):
        flow_totals.merge_daily_totals(log(*days), root)
        assert [r["up_flow"] for r in flow_totals.read_merged_totals(spark, root).collect()] == [total]


def test_an_unfinished_compaction_is_ignored_and_repaired(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    frame = pd.DataFrame({"phone": ["p", "q"], "up_flow": [1, 2], "down_flow": [3, 4]})
    _drop_file(src, "a.parquet", frame)
    schema = spark.createDataFrame([], "phone string, up_flow long, down_flow long").schema
    flow_totals.run_flow_sum_stream(folder_stream(spark, src, schema, 1), os.path.join(scratch, "ckpt"), out)
    os.makedirs(os.path.join(out, "base", "upto=0", "_temporary"))
    assert flow_totals.read_stream_totals(spark, out).count() == 2
    assert flow_totals.compact_stream_totals(spark, out) == 0
    assert os.path.exists(os.path.join(out, "base", "upto=0", "_SUCCESS"))
    assert flow_totals.read_stream_totals(spark, out).count() == 2
