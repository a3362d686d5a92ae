import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import PySparkException

from logweave.operators import quality
from logweave.plans import jobs
from logweave.sinks import maintenance
from logweave.sinks.reports import write_report
from logweave.sources import parsers
from logweave.sources.lines import read_text_lines
from tests.conftest import lines_df
from tests.test_joins_popularity import CASE_LOGINS, CASE_VISITS
from tests.test_traffic import RAGGED_TRAFFIC_LINES


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_text_lines_keep_exact_numbers_across_splits(spark, scratch):
    lines = [f"line {i}" + "x" * (i % 17) for i in range(5000)]
    _write_files(scratch, {"a/big.log": lines, "b/small.log": ["", "only", ""]})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r["line_no"], r["line"]) for r in got if r["path"].endswith("big.log"))
    assert big == [(i + 1, line) for i, line in enumerate(lines)]
    small = sorted((r["line_no"], r["line"]) for r in got if r["path"].endswith("small.log"))
    assert small == [(1, ""), (2, "only"), (3, "")]


def test_malformed_lines_fail_or_are_dropped(spark):
    # Made-up malformed traffic lines: blank, short, bad numbers, 65-bit value, empty phone.
    bad = ["", "1\t2\t3", "1\t139\tm\tabc\t1\t200", "1\t139\tm\t1.5\t1\t200", "1\t139\tm\t 12\t1\t200",
           "1\t139\tm\t99999999999999999999\t1\t200", "1\t\tm\t1\t1\t200"]
    df = lines_df(spark, RAGGED_TRAFFIC_LINES + bad)
    assert parsers.parse_flow_lines(df, "drop").count() == 7
    for line in bad:
        with pytest.raises(PySparkException):
            parsers.parse_flow_lines(lines_df(spark, RAGGED_TRAFFIC_LINES + [line]), "fail").count()
    reasons = {r["line"]: r["reason"] for r in quality.malformed_flow_lines(df).collect()}
    assert reasons[""] == "too_few_fields" and reasons["1\t\tm\t1\t1\t200"] == "empty_phone"
    assert reasons["1\t139\tm\t 12\t1\t200"] == "bad_number"
    counters = {r["counter"]: r["n"] for r in quality.record_counters(df).collect()}
    assert counters == {"normal": 7, "malformed": 7}


def test_login_lines_and_their_problems(spark):
    # Made-up login lines with bad flags and times.
    rows = ["a,1.1.1.1,2026-3-5 9:04,1", "b,1.1.1.1,2026-03-05 09:04:59,7", "c,1.1.1.1,2026-02-30 10:00,1",
            "d,1.1.1.1,2026-03-05 10:00,x", "e,1.1.1.1,2026-03-05 10:00,1.0", "f,1.1.1.1,2026-03-05 10:00, 1",
            "g,1.1.1.1,2026-03-05", "", "h,1.1.1.1,,1"]
    df = lines_df(spark, rows, "/logs/login/day.log")
    good = parsers.parse_login_lines(df).collect()
    assert [(r["username"], r["event_time"], r["flag"]) for r in good] == [
        ("a", dt.datetime(2026, 3, 5, 9, 4), 1), ("b", dt.datetime(2026, 3, 5, 9, 4), 7)]
    reasons = {r["line_no"]: r["reason"] for r in quality.malformed_login_lines(df).collect()}
    assert reasons == {3: "bad_time", 4: "bad_flag", 5: "bad_flag", 6: "bad_flag", 7: "too_few_fields",
                       8: "too_few_fields", 9: "bad_time"}


def test_mixed_folder_splits_by_base_name_only(spark):
    sessions_lines = ["kim,10.20.0.8,2026-05-04 13:00,2026-05-04 13:05"] * 6
    rows = [("/x/visits/visit.log", v) for v in CASE_VISITS] + [("/x/visits/part-r-00000", s) for s in sessions_lines]
    visits, paired = parsers.parse_mixed_logs(lines_df(spark, rows))
    assert visits.count() == 9 and paired.count() == 6


LAYOUT_ROWS = {
    "flow_totals": ("phone string, up_flow long, down_flow long, total_flow long",
                    [("13900000001", 15, 25, 40), ("+86 139", -1, 0, -1)]),
    "sessions": ("username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz",
                 [("ann ", "1.1.1.1", dt.datetime(2026, 3, 1, 9, 5), dt.datetime(2026, 3, 1, 10, 0))]),
    "session_visits": ("ip string, access_time timestamp_ntz, url string, username string, "
                       "online_time timestamp_ntz, offline_time timestamp_ntz",
                       [("1.1.1.1", dt.datetime(2026, 3, 1, 9, 30), "http://a/b?c=d", "ann",
                         dt.datetime(2026, 3, 1, 9, 5), dt.datetime(2026, 3, 1, 10, 0))]),
    "url_sessions": ("url string, username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz",
                     [("u1", "ann", "1.1.1.1", dt.datetime(2026, 3, 1, 9, 5), dt.datetime(2026, 3, 1, 10, 0))]),
    "url_counts": ("url string, session_count long", [("u1", 6), ("u2", 5)]),
}
READERS = {
    "flow_totals": parsers.parse_totals_report,
    "sessions": parsers.parse_session_lines,
    "session_visits": parsers.parse_joined_report,
    "url_sessions": parsers.parse_url_sessions_report,
    "url_counts": parsers.parse_url_counts_report,
}


@pytest.mark.parametrize("layout", sorted(LAYOUT_ROWS))
def test_every_layout_round_trips(spark, scratch, layout):
    schema, rows = LAYOUT_ROWS[layout]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(scratch, layout)
    write_report(df, out, layout)
    back = READERS[layout](jobs.report_lines(spark, out)).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    if layout == "session_visits":
        line = spark.read.text(out).first()["value"]
        assert line.startswith("JOIN|") and line.endswith("|")


def test_existing_output_is_refused_unless_overwrite(spark, scratch):
    df = spark.createDataFrame([("u1", 6)], "url string, session_count long")
    out = os.path.join(scratch, "counts")
    write_report(df, out, "url_counts")
    with pytest.raises(Exception):
        write_report(df, out, "url_counts")
    write_report(spark.createDataFrame([("u2", 1)], df.schema), out, "url_counts", mode="overwrite")
    assert [r["value"] for r in spark.read.text(out).collect()] == ["u2\t1"]


@pytest.mark.parametrize("row", [("u\t1", 1), (None, 1), ("u\n1", 1)])
def test_fields_that_would_corrupt_a_line_are_rejected(spark, scratch, row):
    df = spark.createDataFrame([row], "url string, session_count long")
    with pytest.raises(PySparkException):
        write_report(df, os.path.join(scratch, "bad"), "url_counts")


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "deflate"])
def test_recompressed_logs_read_back_line_for_line(spark, scratch, codec):
    rows = [("/logs/visit/visit.log", v) for v in CASE_VISITS] \
        + [("/logs/login/login.log", x) for x in CASE_LOGINS] \
        + [("/logs/visit/empty-lines.log", x) for x in ["", "a,,", ""]]
    lines = lines_df(spark, rows)
    out = os.path.join(scratch, "packed")
    maintenance.recompress_logs(lines, out, codec)
    suffix = maintenance.CODECS[codec]
    written = {os.path.relpath(os.path.join(d, f), out) for d, _, names in os.walk(out) for f in names if not f.startswith((".", "_"))}
    assert written == {f"logs/{name}{suffix}" for name in ("visit/visit.log", "login/login.log", "visit/empty-lines.log")}
    back = maintenance.read_recompressed(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def test_compressed_input_is_read_by_suffix(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with gzip.open(os.path.join(scratch, "in", "visit.log.gz"), "wt") as fh:
        fh.write("\n".join(CASE_VISITS) + "\n")
    got = read_text_lines(spark, os.path.join(scratch, "in")).collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i + 1, v) for i, v in enumerate(CASE_VISITS)]


def test_compaction_keeps_every_line(spark, scratch):
    rows = [(f"/logs/visit/v{i}.log", v) for i, v in enumerate(CASE_VISITS)] + [("/logs/visit/e.log", "")]
    out = os.path.join(scratch, "compact")
    maintenance.compact_logs(lines_df(spark, rows), out, num_files=2)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(parts) <= 2
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == sorted(CASE_VISITS + [""])


def test_token_count(spark):
    got = {r["token"]: r["n"] for r in quality.token_count(lines_df(spark, ["a,b,a", "b,,c,"])).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}
    blank = {r["token"]: r["n"] for r in quality.token_count(lines_df(spark, ["", "x"])).collect()}
    assert blank == {"": 1, "x": 1}


def test_flow_sum_job_counts_lines_while_writing(spark, scratch):
    lines = lines_df(spark, RAGGED_TRAFFIC_LINES + ["", "1\tbad"], "/logs/flow/input/f.log")
    result = jobs.flow_sum_job(lines, os.path.join(scratch, "totals"))
    assert result.counters == {"normal": 7, "malformed": 2}
    assert {r["phone"]: r["total_flow"] for r in result.result.collect()}["13900000001"] == 40


def test_rank_stages_run_end_to_end_from_text(spark, scratch):
    _write_files(os.path.join(scratch, "logs"), {"login/login.log": CASE_LOGINS, "visit/visit.log": CASE_VISITS})
    logins = read_text_lines(spark, os.path.join(scratch, "logs", "login"))
    visits = read_text_lines(spark, os.path.join(scratch, "logs", "visit"))
    result = jobs.top_urls_by_rank_job(logins, visits, os.path.join(scratch, "out"))
    assert [tuple(r) for r in result.result.collect()] == [("/map", 4), ("/help", 2)]
    assert sorted(spark.read.text(result.outputs["top"]).collect()) == sorted(
        spark.createDataFrame([("/map,4",), ("/help,2",)], "value string").collect())
    seq = jobs.top_urls_by_sequence_job(logins, visits, os.path.join(scratch, "j"), os.path.join(scratch, "t"))
    assert [tuple(r) for r in seq.result.collect()] == [("/map", 4), ("/help", 2), ("/news", 1)]
    joined_lines = [r["value"] for r in spark.read.text(os.path.join(scratch, "j")).collect()]
    assert len(joined_lines) == 9
    one_pass = jobs.top_urls_by_sequence_job(
        read_text_lines(spark, os.path.join(scratch, "logs", "login"), numbered=False),
        read_text_lines(spark, os.path.join(scratch, "logs", "visit"), numbered=False),
        os.path.join(scratch, "j2"), os.path.join(scratch, "t2"))
    assert [tuple(r) for r in one_pass.result.collect()] == [("/map", 4), ("/help", 2), ("/news", 1)]
    assert [x.split("\t")[0] for x in joined_lines] == sorted(x.split("\t")[0] for x in joined_lines)


def test_read_report_parses_written_layouts(spark, scratch):
    from logweave.sources.reports import read_report

    schema, rows = LAYOUT_ROWS["sessions"]
    out = os.path.join(scratch, "sessions")
    write_report(spark.createDataFrame(rows, schema), out, "sessions")
    back = read_report(spark, out, "sessions").select("username", "ip", "online_time", "offline_time")
    assert [tuple(r) for r in back.collect()] == rows
    with pytest.raises(ValueError):
        read_report(spark, out, "no_such_layout")


def test_normalize_log_times_converts_named_columns(spark):
    from logweave.functions.times import normalize_log_times

    df = spark.createDataFrame([("2026-3-5 9:04", "2026-02-30 10:00", "keep")], "a string, b string, c string")
    strict = normalize_log_times(df, ["a", "b"]).first()
    lenient = normalize_log_times(df, ["a", "b"], lenient=True).first()
    assert strict["a"] == dt.datetime(2026, 3, 5, 9, 4) and strict["b"] is None and strict["c"] == "keep"
    assert lenient["b"] == dt.datetime(2026, 3, 2, 10, 0)


def test_path_readers_parse_text_folders(spark, scratch):
    from logweave.sources import reports

    _write_files(scratch, {"mixed/visit.log": CASE_VISITS,
                           "mixed/part-r-00000": ["kim,10.20.0.8,2026-05-04 13:00,2026-05-04 13:05"],
                           "login/login.log": CASE_LOGINS})
    visits, paired = reports.read_mixed_logs(spark, os.path.join(scratch, "mixed"))
    assert visits.count() == 9 and paired.count() == 1
    logins = reports.read_login_log(spark, os.path.join(scratch, "login"))
    assert [r["line_no"] for r in logins.orderBy("line_no").collect()] == list(range(1, 9))


def test_named_counters_and_folder_maintenance(spark, scratch):
    from pyspark.sql import functions as F

    from logweave.operators.quality import count_conditions
    from logweave.sources.reports import read_delimited

    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    got = {r["counter"]: r["n"] for r in count_conditions(df, {"big": F.col("v") > 1, "missing": F.col("v").isNull()},
                                                          "values").collect()}
    assert got == {"big": 1, "missing": 1}
    _write_files(os.path.join(scratch, "src"), {f"v{i}.log": [v] for i, v in enumerate(CASE_VISITS)})
    maintenance.compact_folder(spark, os.path.join(scratch, "src"), os.path.join(scratch, "two"), 2)
    assert sorted(r["value"] for r in spark.read.text(os.path.join(scratch, "two")).collect()) == sorted(CASE_VISITS)
    maintenance.recompress_folder(spark, os.path.join(scratch, "src"), os.path.join(scratch, "gz"), "gzip")
    assert maintenance.read_recompressed(spark, os.path.join(scratch, "gz")).count() == len(CASE_VISITS)
    fields = read_delimited(spark, os.path.join(scratch, "src"), ",").collect()
    assert all(len(r["fields"]) == 3 for r in fields)


def test_parse_job_counts_and_quarantines_bad_lines(spark, scratch):
    # Made-up traffic lines: the well-formed ragged set plus a blank line and a bad number.
    lines = lines_df(spark, RAGGED_TRAFFIC_LINES + ["", "1\t139\tm\tx\t1\t200"], "/logs/flow/input/f.log")
    quarantine = os.path.join(scratch, "quarantine")
    result = jobs.parse_flow_job(lines, os.path.join(scratch, "records"), quarantine)
    assert result.counters == {"normal": 7, "malformed": 2}
    assert result.result.count() == 7
    assert sorted(d for d in os.listdir(quarantine) if d.startswith("reason=")) == [
        "reason=bad_number", "reason=too_few_fields"]
    stored = spark.read.parquet(quarantine).collect()
    assert sorted((r["line"], r["reason"]) for r in stored) == [
        ("", "too_few_fields"), ("1\t139\tm\tx\t1\t200", "bad_number")]


def test_url_ordered_report_is_ordered_across_part_files(spark, scratch):
    import datetime as dt2

    base = dt2.datetime(2026, 3, 1)
    rows = [(f"http://u{i % 37:02d}.example/{i % 5}", f"user{i}", f"10.0.0.{i % 9}",
             base + dt2.timedelta(minutes=i), base + dt2.timedelta(minutes=i + 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "url string, username string, ip string, online_time timestamp_ntz, "
                                     "offline_time timestamp_ntz")
    out = os.path.join(scratch, "by_url")
    settings = {"spark.sql.shuffle.partitions": "6", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        from logweave.sinks.reports import URL_ORDER

        for k, v in settings.items():
            spark.conf.set(k, v)
        write_report(df, out, "url_sessions", order_by=URL_ORDER)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    urls = [line.split("\t")[0] for p in parts for line in open(os.path.join(out, p)).read().splitlines()]
    assert len(urls) == 3000 and urls == sorted(urls)


def test_one_pass_order_key_pairs_like_exact_line_numbers(spark, scratch):
    from logweave.operators.sessions import sessions_by_sequence, unmatched_by_sequence

    # Made-up login log, long enough to be read in many splits.
    lines = []
    for i in range(4000):
        user = f"user{i % 7}"
        minute = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i)
        lines.append(f"{user},10.0.0.{i % 5},{minute:%Y-%m-%d %H:%M},{1 if (i // 7) % 3 else 0}")
    _write_files(scratch, {"login/a.log": lines, "login/b.log": lines[:900]})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        exact = parsers.parse_login_lines(read_text_lines(spark, os.path.join(scratch, "login")))
        keyed = parsers.parse_login_lines(read_text_lines(spark, os.path.join(scratch, "login"), numbered=False))
        order = ("path", "line_no")
        want = sorted(map(tuple, sessions_by_sequence(exact, order=order, unmatched="drop").collect()))
        got = sorted(map(tuple, sessions_by_sequence(keyed, order=order, unmatched="drop").collect()))
        kinds_want = sorted((r["username"], r["event_time"], r["kind"])
                            for r in unmatched_by_sequence(exact, order).collect())
        kinds_got = sorted((r["username"], r["event_time"], r["kind"])
                           for r in unmatched_by_sequence(keyed, order).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == want and len(want) > 100
    assert kinds_got == kinds_want


def test_recompressed_files_keep_the_order_of_their_lines(spark, scratch):
    names = ["b/x.log", "a/x.log", "a b+c/50%=x.txt", "c.gz"]
    rows = [(f"/{name}", k, f"{(k * 7919) % 4000}") for name in names for k in range(1, 4001)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string").repartition(7)
    maintenance.recompress_logs(lines, os.path.join(scratch, "packed"))
    assert sorted(map(tuple, maintenance.read_recompressed(spark, os.path.join(scratch, "packed")).collect())) == sorted(rows)


def test_results_without_rows_can_be_read_back(spark, scratch):
    from logweave.operators import quality
    from logweave.plans.jobs import flow_by_province_job
    from logweave.plans.queries import _quarantined

    nothing = lines_df(spark, ["x"]).where("false")
    buckets = spark.createDataFrame([("139", 0, "a")], "prefix string, bucket int, region_label string")
    assert flow_by_province_job(nothing, buckets, os.path.join(scratch, "buckets")).result.collect() == []
    assert _quarantined(spark, quality.malformed_flow_lines(nothing), "clean").collect() == []


def test_a_bad_score_fails_the_ranking_job(spark, scratch):
    from logweave.plans.jobs import topk_job

    with pytest.raises(Exception, match="malformed"):
        topk_job(lines_df(spark, ["a\t1", "b\tmany"]), os.path.join(scratch, "top"), on_error="fail")
