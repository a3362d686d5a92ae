"""What users do while they are logged in: load of shared IPs, time online, paths through a site, bytes per user.

Sessions are ``(username, ip, online_time, offline_time)``, visits page requests with a
``visit_id``.  One busy IP, user or session may hold a large share of all rows, so running
totals and neighbours are taken within hours and stitched together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import materialize
from logweave.functions.ordinals import neighbours, running
from logweave.functions.times import seconds_between, time_bin
from logweave.operators.joins import interval_join
from logweave.operators.popularity import is_first
from logweave.operators.sessions import SESSION_COLUMNS


def lasting(sessions: DataFrame) -> DataFrame:
    """Sessions whose logout is after their login."""
    return sessions.where(F.col("offline_time") > F.col("online_time"))


def open_at(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``(key, t, opened, open)`` at every moment when spans of a key start or end: how many start, and how many are open then.

    A span that ends as another begins does not overlap it.  Starts add one and ends
    take one away; the running total is the number of open spans.
    """
    def change(time: str, by: int) -> Column:
        return F.struct(F.col(time).alias("t"), F.lit(by).alias("change"))

    changes = spans.select(key, F.inline(F.array(change(start, 1), change(end, -1))))
    moments = materialize(changes.groupBy(key, "t").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened")))
    totals = running(moments, [key], ["t"], time_bin(F.col("t")), "change", "sum", "before")
    return totals.select(key, "t", "opened", (F.coalesce("before", F.lit(0)) + F.col("change")).alias("open"))


def peak_sessions_per_ip(sessions: DataFrame) -> DataFrame:
    """``(ip, sessions, peak_sessions, peak_time)``: the most sessions open at once, and when that was first reached.

    Identical sessions count once.
    """
    moments = open_at(lasting(sessions).select(*SESSION_COLUMNS).distinct(), "ip", "online_time", "offline_time")
    peak = F.min(F.struct((-F.col("open")).alias("fewer"), "t")).alias("peak")
    return moments.groupBy("ip").agg(F.sum("opened").alias("sessions"), peak).select(
        "ip", "sessions", (-F.col("peak.fewer")).alias("peak_sessions"), F.col("peak.t").alias("peak_time"))


def without_overlaps(sessions: DataFrame, *of: str, open_ends: bool = False) -> DataFrame:
    """``(*of, start, end)``: the time covered by the sessions of each ``of``, in parts that never overlap.

    In order of their logins, each session adds the part after the latest logout so far.
    With ``open_ends`` neither end belongs to a session or part; a part that continues an
    earlier one then starts a microsecond before it, as that logout lies inside the new session.
    """
    spans = materialize(lasting(sessions).select(*of, "online_time", "offline_time").distinct())
    order = ["online_time", "offline_time"]
    covered = running(spans, list(of), order, time_bin(F.col("online_time")), "offline_time", "max", "covered")
    adds = covered.where(F.col("offline_time") > F.greatest("online_time", "covered"))
    after = F.col("covered") - F.expr("INTERVAL '0.000001' SECOND") if open_ends else F.col("covered")
    start = F.when(F.col("covered") > F.col("online_time"), after).otherwise(F.col("online_time"))
    return adds.select(*of, start.alias("start"), F.col("offline_time").alias("end"))


def daily_online_time(sessions: DataFrame) -> DataFrame:
    """``(username, day, online_seconds)``: the time of each day covered by at least one session of the user."""
    days = F.sequence(F.to_date("start"), F.to_date("end"))
    cut = without_overlaps(sessions, "username").select("*", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    seconds = seconds_between(F.greatest("start", midnight), F.least("end", F.date_add("day", 1).cast("timestamp_ntz")))
    total = cut.groupBy("username", "day").agg(F.sum(seconds).alias("seconds")).where(F.col("seconds") > 0)
    return total.select("username", "day", F.floor("seconds").cast("bigint").alias("online_seconds"))


def shared_accounts(sessions: DataFrame) -> DataFrame:
    """``(username, shared_seconds, peak_ips, first_time)`` of users that were online from several IPs at once.

    ``sessions`` are paired per user and IP, so that a user can have several.
    """
    moments = materialize(open_at(without_overlaps(sessions, "username", "ip"), "username", "start", "end"))
    linked = neighbours(moments, ["username"], ["t"], time_bin(F.col("t")), F.struct("t"), next_name="next")
    shared = linked.where("open > 1").groupBy("username").agg(
        F.sum(seconds_between(F.col("t"), F.col("next.t"))).alias("seconds"), F.max("open").alias("peak_ips"), F.min("t").alias("first_time"))
    return shared.select("username", F.floor("seconds").cast("bigint").alias("shared_seconds"), "peak_ips", "first_time")


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits with a time; re-sent copies, which repeat the ``visit_id``, count once."""
    return visits.where(F.col("access_time").isNotNull()).dropDuplicates(["visit_id"])


def page_transitions(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(from_url, to_url, transitions, sessions)``: how often one page follows another within a session.

    The visits of a session are ordered by time, then ``visit_id``.  A visit inside several
    sessions takes part in each.
    """
    pages = distinct_visits(visits).where(F.col("url").isNotNull()).select("visit_id", "ip", "access_time", "url")
    # A session holds all visits of its IP between its ends, so its steps are those of the IP.
    linked = neighbours(pages, ["ip"], ["access_time", "visit_id"], time_bin(F.col("access_time")), F.struct("access_time", "url"))
    steps = linked.where(F.col("prev").isNotNull()).groupBy(
        "ip", F.col("prev.url").alias("from_url"), F.col("url").alias("to_url"), F.col("prev.access_time").alias("from_time"), "access_time"
    ).agg(F.count("*").alias("steps"))
    same = Window.partitionBy("ip", "from_url", "to_url").orderBy("access_time", "from_time")
    points = steps.withColumn("earlier", F.lag("from_time").over(same))
    matched = interval_join(points, sessions.select(*SESSION_COLUMNS).distinct()).where(F.col("online_time") < F.col("from_time"))
    return matched.groupBy("from_url", "to_url").agg(F.sum("steps").alias("transitions"), F.count_if(is_first()).alias("sessions"))


def user_traffic_report(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(username, visits, bytes, shared_bytes)``: what each user fetched, and the part that may be another user's.

    A visit counts in full for every user with a session around it.  It is shared if there are several.
    """
    requests = distinct_visits(visits).groupBy("ip", F.col("access_time").alias("t")).agg(
        F.count("*").alias("visits"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    spans = materialize(without_overlaps(sessions, "username", "ip", open_ends=True))
    none = F.lit(0).cast("bigint")
    change = F.inline(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("change")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("change"))))
    # At the same moment ends come first, then visits, then starts: a session holds neither of its ends.
    moments = materialize(requests.withColumn("change", F.lit(0)).unionByName(
        spans.select("ip", change).withColumns({"visits": none, "bytes": none})))
    users = running(moments, ["ip"], ["t", "change"], time_bin(F.col("t")), "change", "sum", "users")
    points = users.where("change = 0 and users > 0").select("ip", "t", "visits", "bytes", F.when(F.col("users") > 1, F.col("bytes")).otherwise(0).alias("shared_bytes"))
    matched = interval_join(points, spans, at="t", start="start", end="end")
    return matched.groupBy("username").agg(*[F.sum(c).alias(c) for c in ("visits", "bytes", "shared_bytes")])
