import datetime as dt

import pytest
from pyspark.errors import PySparkException

from logweave.operators import sessions
from logweave.operators.sessions import sessions_by_rank, sessions_by_sequence

SCHEMA = "username string, ip string, event_time timestamp_ntz, flag int, source_file string, line_no long"


def t(hhmm):
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2017, 11, 20, h, m)


def events(spark, rows, logout_flag=0):
    data = [("u", ip, t(when), 1 if kind == "in" else logout_flag, "day.log", i + 1)
            for i, (kind, ip, when) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def pairs(df):
    return sorted((r["ip"], r["online_time"].strftime("%H:%M"), r["offline_time"].strftime("%H:%M"))
                  for r in df.collect())


# Made-up pairing cases, one user each, events in file order:
# (events, by sequence, sequence raises, by rank, rank raises)
PAIRING_CASES = {
    "repeated login": ([("in", "A", "10:00"), ("in", "A", "10:10"), ("out", "A", "10:20")],
                       [("A", "10:10", "10:20")], False, [("A", "10:00", "10:20")], True),
    "logout elsewhere": ([("in", "A", "10:00"), ("out", "B", "10:30")],
                         [("A", "10:00", "10:30")], False, [], True),
    "orphan logout": ([("out", "A", "10:00")], [], True, [], False),
    "never closed": ([("in", "A", "10:00")], [], False, [], True),
    "leading logout": ([("out", "A", "09:00"), ("in", "A", "10:00"), ("out", "A", "11:00")],
                       [("A", "10:00", "11:00")], True, [("A", "10:00", "09:00")], False),
    "two devices": ([("in", "A", "10:00"), ("in", "B", "10:05"), ("out", "A", "10:20"), ("out", "B", "10:30")],
                    [("B", "10:05", "10:20")], True, [("A", "10:00", "10:20"), ("B", "10:05", "10:30")], False),
    "unsorted file": ([("out", "A", "11:00"), ("in", "A", "10:00")], [], True, [("A", "10:00", "11:00")], False),
}


@pytest.mark.parametrize("case", sorted(PAIRING_CASES))
@pytest.mark.parametrize("logout_flag", [0, 7])
def test_pairing_cases(spark, case, logout_flag):
    rows, by_seq, seq_raises, by_rank, rank_raises = PAIRING_CASES[case]
    ev = events(spark, rows, logout_flag)
    assert pairs(sessions_by_sequence(ev, unmatched="drop")) == sorted(by_seq)
    assert pairs(sessions_by_rank(ev, unmatched="drop")) == sorted(by_rank)
    for build, raises in ((sessions_by_sequence, seq_raises), (sessions_by_rank, rank_raises)):
        strict = build(ev, unmatched="fail")
        if raises:
            with pytest.raises(PySparkException):
                strict.collect()
            with pytest.raises(PySparkException):
                strict.count()
        else:
            strict.collect()


def test_sequence_follows_file_order_across_files_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "LINES_PER_CHUNK", 2)
    data = [
        ("u", "A", t("10:00"), 1, "day1", 1), ("x", "Z", t("10:00"), 1, "day1", 2),
        ("x", "Z", t("10:01"), 0, "day1", 3), ("x", "Z", t("10:02"), 1, "day1", 4),
        ("u", "A", t("10:30"), 0, "day2", 1), ("u", "B", t("11:00"), 1, "day2", 7),
        ("u", "B", t("11:30"), 0, "day3", 5),
    ]
    ev = spark.createDataFrame(data, SCHEMA)
    got = sorted(tuple(r) for r in sessions_by_sequence(ev, unmatched="drop").collect())
    assert got == [("u", "A", t("10:00"), t("10:30")), ("u", "B", t("11:00"), t("11:30")),
                   ("x", "Z", t("10:00"), t("10:01"))]
    unmatched = sessions.unmatched_by_sequence(ev).collect()
    assert [(r["username"], r["line_no"], r["kind"]) for r in unmatched] == [("x", 4, "unclosed_login")]


def test_rank_pairing_spreads_one_group_over_hours(spark):
    base = dt.datetime(2026, 3, 1)
    data = []
    for i in range(60):
        data.append(("hot", "G", base + dt.timedelta(minutes=37 * i), 1, "f", 2 * i + 1))
        data.append(("hot", "G", base + dt.timedelta(minutes=37 * i + 5), 0, "f", 2 * i + 2))
    ev = spark.createDataFrame(data, SCHEMA)
    got = sorted((r["online_time"], r["offline_time"]) for r in sessions_by_rank(ev).collect())
    assert got == [(base + dt.timedelta(minutes=37 * i), base + dt.timedelta(minutes=37 * i + 5))
                   for i in range(60)]


def test_null_times_and_flags_are_ignored(spark):
    data = [("u", "A", None, 1, "f", 1), ("u", "A", t("10:00"), 1, "f", 2), ("u", "A", t("10:05"), None, "f", 3),
            ("u", "A", t("10:10"), 0, "f", 4)]
    ev = spark.createDataFrame(data, SCHEMA)
    assert pairs(sessions_by_sequence(ev)) == [("A", "10:00", "10:10")]
    assert pairs(sessions_by_rank(ev)) == [("A", "10:00", "10:10")]


def test_surplus_inverted_and_disagreement(spark):
    # File order: out 09:00, in 10:00, in 10:30, out 11:00, in 12:00.
    ev = events(spark, [("out", "A", "09:00"), ("in", "A", "10:00"), ("in", "A", "10:30"),
                        ("out", "A", "11:00"), ("in", "A", "12:00")])
    # Rank: logins 10:00, 10:30, 12:00 against logouts 09:00, 11:00.
    surplus = sessions.surplus_logins_by_rank(ev).collect()
    assert [(r["ip"], r["login_time"]) for r in surplus] == [("A", t("12:00"))]
    by_rank = sessions_by_rank(ev, unmatched="drop")
    assert pairs(by_rank) == [("A", "10:00", "09:00"), ("A", "10:30", "11:00")]
    inverted = sessions.inverted_sessions(by_rank).collect()
    assert [(r["online_time"], r["offline_time"], r["kind"]) for r in inverted] == [
        (t("10:00"), t("09:00"), "inverted")]
    # Sequence: 10:30 replaces 10:00 and is closed at 11:00.
    by_sequence = sessions_by_sequence(ev, unmatched="drop")
    assert pairs(by_sequence) == [("A", "10:30", "11:00")]
    diff = sessions.pairing_disagreement(by_sequence, by_rank).collect()
    assert [(r["online_time"], r["offline_time"], r["method"]) for r in diff] == [
        (t("10:00"), t("09:00"), "rank_only")]
    kinds = sorted((r["event_time"], r["kind"]) for r in sessions.unmatched_by_sequence(ev).collect())
    assert kinds == [(t("09:00"), "orphan_logout"), (t("10:00"), "unclosed_login"), (t("12:00"), "unclosed_login")]


def test_names_differing_in_case_or_blanks_are_distinct_users(spark):
    data = [("ann", "A", t("10:00"), 1, "f", 1), ("Ann", "A", t("10:05"), 0, "f", 2),
            ("ann ", "A", t("10:06"), 0, "f", 3), ("ann", "A", t("10:10"), 0, "f", 4)]
    ev = spark.createDataFrame(data, SCHEMA)
    got = sorted((r["username"], r["offline_time"]) for r in sessions_by_sequence(ev, unmatched="drop").collect())
    assert got == [("ann", t("10:10"))]
    orphans = sorted(r["username"] for r in sessions.unmatched_by_sequence(ev).collect())
    assert orphans == ["Ann", "ann "]


def test_same_minute_session_is_empty_and_matches_no_visit(spark):
    from logweave.operators import joins

    ev = events(spark, [("in", "A", "10:00"), ("out", "A", "10:00")])
    by_rank = sessions_by_rank(ev)
    assert [r["kind"] for r in sessions.inverted_sessions(by_rank).collect()] == ["empty"]
    visits = spark.createDataFrame([("A", t("10:00"), "u")], "ip string, access_time timestamp_ntz, url string")
    assert joins.interval_join(visits, by_rank).count() == 0
