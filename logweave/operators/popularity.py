"""URL popularity: how many login sessions visited each URL.

The unit is the session, never the user or the hit.  Two identities exist:
a sequence session is ``(username, ip, online, offline)``; a user session
leaves the IP out, so the same user and times on two IPs count once.

A busy shared IP has many visits and many open sessions at once, so its matches
grow much faster than the logs.  They are never stored or moved here: every visit
knows the one before it to the same URL, and a session counts a URL only at its
first visit inside the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import materialize
from logweave.operators.joins import interval_join
from logweave.operators.ranking import top_rows

URL_SESSION_COLUMNS = ["url", "username", "ip", "online_time", "offline_time"]
SESSION_KEYS = URL_SESSION_COLUMNS[1:]


def visits_in_turn(visits: DataFrame) -> DataFrame:
    """``(ip, url, access_time, visits, earlier)``: visits at the same time as one row, and when the URL was visited before from the IP.

    Log times are whole minutes, so an IP and URL have few rows however busy they are.
    """
    moments = visits.where(F.col("access_time").isNotNull()).groupBy("ip", "url", "access_time").agg(F.count("*").alias("visits"))
    return moments.withColumn("earlier", F.lag("access_time").over(Window.partitionBy("ip", "url").orderBy("access_time")))


def is_first() -> Column:
    """True for the first of the matches of a session and URL: the visit before it, if any, was not inside."""
    return F.col("earlier").isNull() | (F.col("online_time") >= F.col("earlier"))


def url_sessions(visits: DataFrame, sessions: DataFrame, strategy: str = "auto") -> DataFrame:
    """Distinct ``(url, username, ip, online_time, offline_time)`` with a visit inside the session; further session columns follow."""
    more = [c for c in sessions.columns if c not in SESSION_KEYS]
    points = visits_in_turn(visits).drop("visits")
    found = interval_join(points, sessions.select(*SESSION_KEYS, *more).distinct(), strategy=strategy)
    return found.where(is_first()).select(*URL_SESSION_COLUMNS, *more)


def distinct_url_sessions(joined: DataFrame) -> DataFrame:
    """Distinct ``(url, username, ip, online_time, offline_time)`` of joined visits."""
    return joined.select(*URL_SESSION_COLUMNS).distinct()


def url_session_count(url_sessions: DataFrame) -> DataFrame:
    """``(url, session_count)`` from distinct URL-session rows."""
    return url_sessions.groupBy("url").agg(F.count(F.lit(1)).alias("session_count"))


def url_user_session_count(joined: DataFrame) -> DataFrame:
    """``(url, session_count)`` counting distinct ``(username, online, offline)``.

    Deduplicated on the full key first, so a popular URL is spread over many
    tasks before the per-URL count, which is combined map-side.
    """
    per_user = joined.select("url", "username", "online_time", "offline_time").distinct()
    return per_user.groupBy("url").agg(F.count(F.lit(1)).alias("session_count"))


def _on_several_ips(sessions: DataFrame) -> DataFrame:
    """Distinct sessions with ``several``: whether the same user and times exist on more than one IP."""
    same = Window.partitionBy("username", "online_time", "offline_time")
    return sessions.select(*SESSION_KEYS).distinct().withColumn("several", F.count("*").over(same) > 1)


def _count_by_url(found: DataFrame, *kind: str) -> DataFrame:
    """``(url, *kind, session_count)`` of distinct URL-session rows; those with ``several`` count once for all their IPs."""
    user = F.when(F.col("several"), F.struct("username", "online_time", "offline_time")).alias("user")
    parts = found.groupBy("url", *kind, user).count()
    return parts.groupBy("url", *kind).agg(F.sum(F.when(F.col("user").isNull(), F.col("count")).otherwise(1)).alias("session_count"))


def visited_user_session_count(visits: DataFrame, sessions: DataFrame, strategy: str = "auto") -> DataFrame:
    """``(url, session_count)`` counting distinct ``(username, online, offline)`` with a visit inside."""
    return _count_by_url(url_sessions(visits, _on_several_ips(sessions), strategy))


def url_session_count_approx(joined: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(url, approx_session_count)`` from mergeable HyperLogLog sketches.

    Sessions are keyed by a 64-bit hash of ``(username, ip, online, offline)``.
    Only one sketch per URL and task is shuffled.  While a sketch holds few
    sessions it keeps their exact coupons, so small counts are exact; with
    ``lg_config_k=14`` larger counts have a relative standard error of about
    0.8%, far inside a 5% bound.
    """
    key = F.xxhash64("username", "ip", "online_time", "offline_time")
    sketches = joined.groupBy("url").agg(F.hll_sketch_agg(key, lg_config_k).alias("__sketch"))
    return sketches.select("url", F.hll_sketch_estimate("__sketch").cast("double").alias("approx_session_count"))


def url_count_comparison(visits: DataFrame, by_sequence: DataFrame, by_rank: DataFrame) -> DataFrame:
    """``(url, by_sequence, by_rank)``: distinct sequence sessions, and rank sessions without their IP; 0 where a method has none.

    Both kinds of sessions go through one join with the visits.
    """
    tagged = by_sequence.select(*SESSION_KEYS, F.lit(False).alias("several"), F.lit(True).alias("sequence")).unionByName(
        _on_several_ips(by_rank).withColumn("sequence", F.lit(False)))
    counts = _count_by_url(url_sessions(visits, tagged), "sequence")
    count = F.col("session_count")
    return counts.groupBy("url").agg(F.sum(F.when(F.col("sequence"), count).otherwise(0)).alias("by_sequence"),
                                     F.sum(F.when(~F.col("sequence"), count).otherwise(0)).alias("by_rank"))


PAIRINGS = ("sequence", "rank")


def top_urls(
    login_events: DataFrame,
    visits: DataFrame,
    n: int,
    pairing: str = "sequence",
    unmatched: str = "fail",
    order: tuple[str, str] = ("source_file", "line_no"),
) -> DataFrame:
    """The ``n`` URLs visited in the most distinct sessions, as one lazy plan.

    ``pairing='sequence'`` pairs per user in file order (columns ``order``)
    and counts sessions with their IP; ``'rank'`` pairs per user and IP by
    rank and leaves the IP out of the session identity.
    """
    from logweave.operators import ranking, sessions

    if pairing not in PAIRINGS:
        raise ValueError(f"pairing must be one of {PAIRINGS}, got {pairing!r}")
    points = visits.where(F.col("access_time").isNotNull() & F.col("url").isNotNull()).select(
        "ip", "access_time", "url"
    )
    if pairing == "sequence":
        paired = sessions.sessions_by_sequence(login_events, order=order, unmatched=unmatched)
        counts = url_session_count(url_sessions(points, paired, strategy="broadcast"))
    else:
        paired = sessions.sessions_by_rank(login_events, unmatched=unmatched)
        counts = visited_user_session_count(points, paired, strategy="shuffle")
    return ranking.top_n(counts, n)


def visits_per_session(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every distinct session with its number of attributed ``visits`` and of their distinct ``urls``.

    Matches are summed where they are found, so a busy session is spread over many tasks.
    """
    sessions = sessions.select(*SESSION_KEYS).distinct()
    url = (is_first() & F.col("url").isNotNull()).cast("bigint")
    found = interval_join(visits_in_turn(visits), sessions).select(*SESSION_KEYS, "visits", url.alias("urls"))
    rows = found.unionByName(sessions.select("*", F.lit(0).cast("bigint").alias("visits"), F.lit(0).cast("bigint").alias("urls")))
    return rows.groupBy(*SESSION_KEYS).agg(F.sum("visits").alias("visits"), F.sum("urls").alias("urls"))


def rising_urls(visits: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """``(week, position, url, sessions, previous_sessions, gain)``: the URLs that gained the most sessions over the week before.

    Weeks begin on Monday.  One is reported only if it and the week before have attributed
    visits on every day, so a gap in the logs does not look like a gain.
    """
    day, before = F.to_date("access_time"), F.to_date("earlier")
    new_week = is_first() | (F.date_sub(before, F.weekday(before)) < F.date_sub(day, F.weekday(day)))
    joined = interval_join(visits_in_turn(visits), sessions.select(*SESSION_KEYS).distinct())
    # The first match of a session and URL on each day shows that the day has one; the first of the week is counted.
    daily = joined.where(is_first() | (before < day)).groupBy("url", day.alias("day")).agg(F.count_if(new_week).alias("n"))
    seen = materialize(daily.withColumn("week", F.date_sub("day", F.weekday("day"))))
    whole = seen.select("week", "day").distinct().groupBy("week").count().where("count = 7").select("week")
    weeks = whole.join(whole.select(F.date_add("week", 7).alias("week")), "week")
    counts = seen.groupBy("week", "url").agg(F.sum("n").alias("n"))
    # Every count stands for its own week and as the previous one of the next.
    both = F.expr("inline(array(named_struct('week', week, 'sessions', n, 'previous_sessions', 0L), "
                  "named_struct('week', date_add(week, 7), 'sessions', 0L, 'previous_sessions', n)))")
    gains = counts.select("url", both).groupBy("week", "url").agg(*[F.sum(c).alias(c) for c in ("sessions", "previous_sessions")])
    gains = gains.withColumn("gain", F.col("sessions") - F.col("previous_sessions")).where("gain > 0").join(weeks, "week", "left_semi")
    top = top_rows(gains, "week", [F.col("gain").desc(), "url"], k)
    return top.select("week", "position", "url", "sessions", "previous_sessions", "gain")
