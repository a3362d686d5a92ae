import datetime as dt

import pytest

from logweave.operators import joins, popularity
from logweave.operators.sessions import sessions_by_rank, sessions_by_sequence
from logweave.sources import parsers
from tests.conftest import lines_df, plan_text

# Made up for these tests.  Nora and Ravi share an address; nora's second session runs past midnight.
CASE_LOGINS = """nora,10.20.0.7,2026-05-04 08:15,1
ravi,10.20.0.7,2026-05-04 09:00,1
ravi,10.20.0.7,2026-05-04 09:30,0
nora,10.20.0.7,2026-05-04 09:45,0
kim,10.20.0.8,2026-05-04 13:00,1
kim,10.20.0.8,2026-05-04 13:05,0
nora,10.20.0.9,2026-05-04 22:50,1
nora,10.20.0.9,2026-05-05 00:20,0""".splitlines()

# Sessions that hold each visit, in turn: nora; nora and ravi twice; nora, as ravi's ends that minute;
# kim; none, as kim's ends that minute; nora's second twice; none on that address.
CASE_VISITS = """10.20.0.7,2026-05-04 08:20,/map
10.20.0.7,2026-05-04 09:10,/map
10.20.0.7,2026-05-04 09:10,/help
10.20.0.7,2026-05-04 09:30,/help
10.20.0.8,2026-05-04 13:03,/map
10.20.0.8,2026-05-04 13:05,/news
10.20.0.9,2026-05-05 00:10,/news
10.20.0.9,2026-05-05 00:10,/map
10.20.0.5,2026-05-04 10:00,/news""".splitlines()


@pytest.fixture()
def case(spark):
    logins = parsers.parse_login_lines(lines_df(spark, CASE_LOGINS, "/logs/login/login.log"))
    visits = parsers.parse_visit_lines(lines_df(spark, CASE_VISITS, "/logs/visit/visit.log")).select(
        "ip", "access_time", "url")
    return logins, visits


def _t(hhmm):
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2026, 3, 1, h, m)


@pytest.fixture()
def overlapping(spark):
    s = spark.createDataFrame(
        [("ann", "A", _t("10:00"), _t("11:00")), ("ann", "B", _t("10:00"), _t("11:00")),
         ("bob", "A", _t("10:20"), _t("10:40"))],
        "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    v = spark.createDataFrame(
        [(1, "A", _t("10:00"), "x"), (2, "A", _t("11:00"), "x"), (3, "C", _t("10:30"), "x"),
         (4, "A", _t("10:30"), "y"), (4, "A", _t("10:30"), "y"), (5, "A", _t("10:10"), "z"),
         (6, "B", _t("10:10"), "z")],
        "visit_id long, ip string, access_time timestamp_ntz, url string")
    return s, v


def test_long_sessions_and_busy_ip_match_exactly(spark):
    # Sessions spanning many hours on one shared IP, checked against a brute-force loop.
    base = dt.datetime(2026, 3, 1)
    sess = [(f"u{i}", "G", base + dt.timedelta(minutes=53 * i), base + dt.timedelta(minutes=53 * i + 400 - 7 * i))
            for i in range(40)]
    vis = [("G", base + dt.timedelta(minutes=11 * j), f"url{j % 5}") for j in range(300)]
    s = spark.createDataFrame(sess, "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    v = spark.createDataFrame(vis, "ip string, access_time timestamp_ntz, url string")
    want = sorted((a, u, un) for (ip, a, u) in vis for (un, sip, on, off) in sess if on < a < off)
    for strategy in ("auto", "broadcast", "shuffle"):
        got = sorted((r["access_time"], r["url"], r["username"])
                     for r in joins.interval_join(v, s, strategy=strategy).collect())
        assert got == want


def test_join_plans_use_the_chosen_strategy(overlapping):
    s, v = overlapping
    assert "BroadcastHashJoin" in plan_text(joins.interval_join(v, s, strategy="broadcast"))
    shuffle_plan = plan_text(joins.interval_join(v, s, strategy="shuffle"))
    assert "SortMergeJoin" in shuffle_plan
    for strategy in ("auto", "broadcast", "shuffle"):
        text = plan_text(joins.interval_join(v, s, strategy=strategy))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_broadcast_falls_back_to_shuffle_above_the_size_limit(overlapping):
    s, v = overlapping
    joined = joins.interval_join(v, s, strategy="broadcast", broadcast_limit_bytes=1)
    assert "SortMergeJoin" in plan_text(joined)
    assert joined.count() == 6


def test_approximate_counts_are_close(spark):
    rows = [(f"url{i % 3}", f"u{i}", "A", _t("10:00"), _t("11:00")) for i in range(3000)]
    df = spark.createDataFrame(rows, "url string, username string, ip string, online_time timestamp_ntz, "
                                     "offline_time timestamp_ntz")
    for r in popularity.url_session_count_approx(df).collect():
        assert abs(r["approx_session_count"] - 1000) <= 50
    small = df.where("username in ('u0', 'u3', 'u6', 'u9', 'u12', 'u15', 'u18', 'u21', 'u24')")
    assert [r["approx_session_count"] for r in popularity.url_session_count_approx(small).collect()] == [9.0]


def test_top_urls_composes_both_pairings(case):
    from logweave.operators.popularity import top_urls

    logins, visits = case
    by_sequence = top_urls(logins, visits, 10, "sequence", order=("path", "line_no"))
    by_rank = top_urls(logins, visits, 2, "rank")
    assert [tuple(r) for r in by_sequence.collect()] == [("/map", 4), ("/help", 2), ("/news", 1)]
    assert [tuple(r) for r in by_rank.collect()] == [("/map", 4), ("/help", 2)]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
def test_an_open_ended_session_has_few_copies(spark, strategy):
    from logweave.operators.joins import bin_intervals

    start, never = dt.datetime(2026, 3, 1, 5, 30), dt.datetime(9999, 12, 31, 23, 59)
    s = spark.createDataFrame([("ann", "A", start, never), ("bob", "A", start, start + dt.timedelta(hours=2))],
                              "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    times = [start + dt.timedelta(hours=7 * k) for k in range(40)]
    v = spark.createDataFrame([("A", t, "x") for t in times], "ip string, access_time timestamp_ntz, url string")
    assert joins.interval_join(v, s, strategy=strategy).count() == 39
    assert joins.interval_join(v, s, strategy=strategy, how="left_anti").count() == 1
    assert bin_intervals(s, "online_time", "offline_time").count() <= 2 * 34


def test_wrong_dates_on_both_sides_cost_little(spark):
    from logweave.operators.joins import bin_intervals

    start, never = dt.datetime(2026, 3, 1, 5, 30), dt.datetime(9999, 12, 31, 23, 59)
    lengths = [dt.timedelta(hours=h) for h in (1, 24, 25, 600, 14_000, 400_000, 9_000_000)]
    s = spark.createDataFrame([(f"u{i}", "A", start, start + d) for i, d in enumerate(lengths)] + [("ann", "A", start, never), ("bob", "B", start, never)],
                              "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    v = spark.createDataFrame([(ip, t, "x") for ip in "ABC" for t in (start + dt.timedelta(minutes=30), dt.datetime(9999, 12, 30), never)],
                              "ip string, access_time timestamp_ntz, url string")
    assert bin_intervals(s, "online_time", "offline_time").count() <= 34 * 9
    for strategy in ("auto", "shuffle"):
        found = joins.interval_join(v, s, strategy=strategy).groupBy("ip").count().collect()
        assert sorted(map(tuple, found)) == [("A", 8 + 1), ("B", 2)]
        free = joins.interval_join(v, s, strategy=strategy, how="left_anti").groupBy("ip").count().collect()
        assert sorted(map(tuple, free)) == [("A", 1), ("B", 1), ("C", 3)]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
@pytest.mark.parametrize("pairing", ["sequence", "rank"])
def test_unmatched_events_fail_inside_joins(spark, strategy, pairing):
    # By sequence the first logout has no login; by rank the second login has no logout.
    rows = ["ann,A,2026-03-01 09:00,0", "ann,A,2026-03-01 10:00,1", "ann,A,2026-03-01 11:00,1"]
    events = parsers.parse_login_lines(lines_df(spark, rows))
    pair = sessions_by_rank(events) if pairing == "rank" else sessions_by_sequence(events, order=("path", "line_no"))
    v = spark.createDataFrame([("A", _t("10:30"), "x")], "ip string, access_time timestamp_ntz, url string")
    with pytest.raises(Exception, match="login"):
        joins.interval_join(v, pair, strategy=strategy).collect()


def test_visits_per_session_keeps_sessions_without_visits(case):
    logins, visits = case
    counts = popularity.visits_per_session(visits, sessions_by_sequence(logins, order=("path", "line_no")))
    assert sorted((r["username"], r["visits"], r["urls"]) for r in counts.collect()) == [
        ("kim", 1, 1), ("nora", 2, 2), ("nora", 4, 2), ("ravi", 2, 2)]
