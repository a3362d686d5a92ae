import datetime as dt

from pyspark.sql import functions as F

from logweave.functions.fields import split_fields, split_tokens
from logweave.functions.numbers import parse_int, parse_long
from logweave.functions.times import format_minute, parse_log_time, time_bin


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_keeps_inner_and_drops_trailing_empty_fields(spark):
    cases = {
        "a\tb": ["a", "b"],
        "a\t\tb": ["a", "", "b"],
        "a\tb\t\t": ["a", "b"],
        "": [],
        "\t\t": [],
        "\ta": ["", "a"],
    }
    for line, want in cases.items():
        assert _one(spark, lambda c: split_fields(c, "\t"), line) == want, line


def test_split_separator_is_literal_not_a_pattern(spark):
    assert _one(spark, lambda c: split_fields(c, "|"), "JOIN|a||b|") == ["JOIN", "a", "", "b"]
    assert _one(spark, lambda c: split_fields(c, "."), "a.b.") == ["a", "b"]


def test_tokens_blank_line_is_one_empty_token(spark):
    assert _one(spark, lambda c: split_tokens(c, ","), "") == [""]
    assert _one(spark, lambda c: split_tokens(c, ","), ",,,") == []
    assert _one(spark, lambda c: split_tokens(c, ","), "b,,c,") == ["b", "", "c"]


def test_integers_are_strict(spark):
    good = {"12": 12, "+12": 12, "-7": -7, "0009": 9, "9223372036854775807": 2**63 - 1}
    for text, want in good.items():
        assert _one(spark, parse_long, text) == want
    for text in ["abc", "1.5", " 12", "12 ", "", "+", "9223372036854775808", "1e3", "١٢"]:
        assert _one(spark, parse_long, text) is None, text
    assert _one(spark, parse_int, "2147483647") == 2147483647
    assert _one(spark, parse_int, "2147483648") is None
    assert _one(spark, parse_int, "1.0") is None
    assert _one(spark, parse_int, " 1") is None


def test_log_times_strict_and_lenient(spark):
    cases = [
        ("2017-11-20 10:00:59", dt.datetime(2017, 11, 20, 10, 0), dt.datetime(2017, 11, 20, 10, 0)),
        ("2017-1-2 3:04", dt.datetime(2017, 1, 2, 3, 4), dt.datetime(2017, 1, 2, 3, 4)),
        ("2017-02-30 10:00", None, dt.datetime(2017, 3, 2, 10, 0)),
        ("2017-13-01 10:00", None, dt.datetime(2018, 1, 1, 10, 0)),
        ("2017-03-01 24:00", None, dt.datetime(2017, 3, 2, 0, 0)),
        ("2017-03-01 10:60", None, dt.datetime(2017, 3, 1, 11, 0)),
        ("junk", None, None),
        ("", None, None),
        ("2017-03-01  10:00", None, None),
        ("10:00", None, None),
    ]
    for text, strict, lenient in cases:
        assert _one(spark, lambda c: parse_log_time(c), text) == strict, text
        assert _one(spark, lambda c: parse_log_time(c, lenient=True), text) == lenient, text


def test_minute_format_and_bins_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 8, 2, 30)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
        row = df.select(format_minute(F.col("t")).alias("s"), time_bin(F.col("t")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["s"] == "2026-03-08 02:30"
    assert row["b"] == (dt.date(2026, 3, 8) - dt.date(1970, 1, 1)).days * 24 + 2
