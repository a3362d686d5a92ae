"""A single hot key must not be processed by a single task."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.functions.ordinals import neighbours
from logweave.operators import joins

BASE = dt.datetime(2026, 3, 1)


def _partitions_used(df, key_col, key):
    """Distinct tasks holding ``key`` rows, as planned (adaptive coalescing of tiny shuffles off)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tagged = df.select(F.col(key_col), F.spark_partition_id().alias("p"))
        return tagged.where(F.col(key_col) == key).select("p").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_hot_user_events_are_spread_over_partitions(spark):
    # Made-up log: one user owns almost every event, across four files.
    rows = [("hot", f"day{f}", n, n % 2) for f in range(4) for n in range(1, 5001)] + [("cold", "day0", 1, 1)]
    df = spark.createDataFrame(rows, "username string, file string, line long, flag int")
    chunk = F.struct(F.col("file"), F.floor(F.col("line") / 500))
    linked = neighbours(df, ["username"], ["file", "line"], chunk, F.col("flag"))
    assert _partitions_used(linked, "username", "hot") > 1
    assert linked.where("username = 'hot' and prev is null").count() == 1


def test_busy_ip_visits_are_spread_over_partitions(spark):
    # Made-up traffic on one shared gateway over two days.
    sessions = spark.createDataFrame(
        [(f"u{i}", "GW", BASE + dt.timedelta(hours=i), BASE + dt.timedelta(hours=i + 3)) for i in range(48)],
        "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz")
    visits = spark.createDataFrame(
        [("GW", BASE + dt.timedelta(minutes=7 * j), f"url{j % 9}") for j in range(400)],
        "ip string, access_time timestamp_ntz, url string")
    joined = joins.interval_join(visits, sessions, strategy="shuffle")
    assert _partitions_used(joined, "ip", "GW") > 1
