"""Pairing login and logout events into sessions.

Events are ``(username, ip, event_time, flag, <file order columns>)``; flag 1
is a login and any other value a logout.  Two pairing methods exist and they
disagree on messy logs:

* **by sequence** – per user, in file order, a logout closes the login that
  immediately precedes it.  A second login replaces the first, the session
  takes the login's IP, and a logout with no open login is an orphan.
* **by rank** – per (user, IP), the i-th earliest login pairs with the i-th
  earliest logout, regardless of file order.  Surplus logouts are ignored,
  surplus logins are unmatched, and a logout earlier than its login still
  pairs (an inverted session).

``unmatched`` decides what an unmatched event does: ``'fail'`` stops the job,
``'drop'`` skips it.  Both methods split every user into chunks (file pieces
or hours) so a single very active account is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.ordinals import neighbours, ranked
from logweave.functions.times import time_bin

UNMATCHED = ("fail", "drop")
SESSION_COLUMNS = ["username", "ip", "online_time", "offline_time"]
# Lines per chunk of a log file when walking a user's events in file order.
LINES_PER_CHUNK = 1 << 20


def _check_mode(unmatched: str) -> None:
    if unmatched not in UNMATCHED:
        raise ValueError(f"unmatched must be one of {UNMATCHED}, got {unmatched!r}")


def valid_events(events: DataFrame) -> DataFrame:
    """Events that can be paired: time and flag present."""
    return events.where(F.col("event_time").isNotNull() & F.col("flag").isNotNull())


def is_login(flag: Column | str = "flag") -> Column:
    col = F.col(flag) if isinstance(flag, str) else flag
    return col == 1


def _linked(events: DataFrame, order: Sequence[str], with_next: bool, of: Sequence[str] = ("username",)) -> DataFrame:
    file_col, line_col = order
    if isinstance(events.schema[line_col].dataType, StructType):
        # An order key struct(block, index) from a one-pass text read: one chunk per file split.
        chunk = F.struct(F.col(file_col), F.col(line_col).getField("block"))
    else:
        chunk = F.struct(F.col(file_col), F.floor(F.col(line_col) / LINES_PER_CHUNK))
    payload = F.struct(F.col("flag").alias("flag"), F.col("ip").alias("ip"), F.col("event_time").alias("t"))
    return neighbours(
        valid_events(events), list(of), list(order), chunk, payload,
        prev_name="prev", next_name="next" if with_next else None,
    )


def _or_fail(wrong: Column, message: Column, paired: Column, session: Column) -> Column:
    """The sessions of a row as an array, or a failure.

    Later filters work on what comes out of the array, so none can remove the row before it fails.
    """
    return F.when(wrong, F.raise_error(message)).when(paired, F.array(session))


def _orphan_logout() -> Column:
    return ~is_login() & (F.col("prev").isNull() | ~is_login("prev.flag"))


def sessions_by_sequence(
    events: DataFrame,
    order: Sequence[str] = ("source_file", "line_no"),
    unmatched: str = "fail",
    of: Sequence[str] = ("username",),
) -> DataFrame:
    """``(username, ip, online_time, offline_time)`` paired in file order.

    ``order`` names the file and line columns that give file order.  With
    ``of=("username", "ip")`` only events on the same IP are paired, so a user
    can have several sessions at once.
    """
    _check_mode(unmatched)
    linked = _linked(events, order, with_next=False, of=of)
    closes = ~is_login() & is_login("prev.flag")
    session = F.struct("username", F.col("prev.ip").alias("ip"), F.col("prev.t").alias("online_time"),
                       F.col("event_time").alias("offline_time"))
    if unmatched == "fail":
        message = F.concat(F.lit("logout without an open login: user "), F.col("username"),
                           F.lit(" at "), F.col(order[0]).cast("string"), F.lit(":"),
                           F.col(order[1]).cast("string"))
        return linked.select(F.inline(_or_fail(_orphan_logout(), message, closes, session)))
    return linked.where(closes).select(F.inline(F.array(session)))


def unmatched_by_sequence(events: DataFrame, order: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Events sequence pairing leaves unused, with ``kind``.

    ``orphan_logout``: a logout whose previous event of the user is not a
    login; ``unclosed_login``: a login whose next event is not a logout
    (including a login replaced by a later one).
    """
    linked = _linked(events, order, with_next=True)
    kind = (
        F.when(_orphan_logout(), F.lit("orphan_logout"))
        .when(is_login() & (F.col("next").isNull() | is_login("next.flag")), F.lit("unclosed_login"))
    )
    return linked.withColumn("kind", kind).where(F.col("kind").isNotNull()).drop("prev", "next")


def _ranked_events(events: DataFrame) -> DataFrame:
    ev = valid_events(events).select(
        "username", "ip", "event_time", is_login().alias("__login")
    )
    return ranked(ev, ["username", "ip", "__login"], "event_time", time_bin(F.col("event_time")), "__rank")


def _rank_slots(events: DataFrame) -> DataFrame:
    """Per (username, ip, rank): the rank-th login time and the rank-th logout time.

    Either is null when that kind has fewer events.  One ranking of all
    events and one aggregation, combined in every task, replace a join of
    separately ranked logins and logouts.
    """
    r = _ranked_events(events)
    return r.groupBy("username", "ip", "__rank").agg(
        F.max(F.when(F.col("__login"), F.col("event_time"))).alias("online_time"),
        F.max(F.when(~F.col("__login"), F.col("event_time"))).alias("offline_time"),
    )


def sessions_by_rank(events: DataFrame, unmatched: str = "fail") -> DataFrame:
    """``(username, ip, online_time, offline_time)`` paired by rank per user and IP.

    Grouping on ``(username, ip, rank)`` spreads even one account's events
    over many tasks.
    """
    _check_mode(unmatched)
    slots = _rank_slots(events)
    paired = F.col("online_time").isNotNull() & F.col("offline_time").isNotNull()
    if unmatched == "fail":
        message = F.concat(F.lit("login never closed by rank: user "), F.col("username"),
                           F.lit(" on "), F.col("ip"), F.lit(" at "), F.col("online_time").cast("string"))
        surplus = F.col("online_time").isNotNull() & F.col("offline_time").isNull()
        return slots.select(F.inline(_or_fail(surplus, message, paired, F.struct(*SESSION_COLUMNS))))
    return slots.where(paired).select(*SESSION_COLUMNS)


def surplus_logins_by_rank(events: DataFrame) -> DataFrame:
    """Logins that rank pairing cannot close: the latest ``L - O`` of each user and IP."""
    slots = _rank_slots(events)
    return slots.where(F.col("online_time").isNotNull() & F.col("offline_time").isNull()).select(
        "username", "ip", F.col("online_time").alias("login_time")
    )


def inverted_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions whose logout is not after their login: ``empty`` or ``inverted``."""
    kind = F.when(F.col("offline_time") == F.col("online_time"), F.lit("empty")).when(
        F.col("offline_time") < F.col("online_time"), F.lit("inverted")
    )
    return sessions.withColumn("kind", kind).where(F.col("kind").isNotNull())


def pairing_disagreement(by_sequence: DataFrame, by_rank: DataFrame) -> DataFrame:
    """Sessions produced by only one method, compared as sets, with ``method``."""
    tagged = by_sequence.select(*SESSION_COLUMNS, F.lit(1).alias("__m")).unionByName(
        by_rank.select(*SESSION_COLUMNS, F.lit(2).alias("__m"))
    )
    per_session = tagged.groupBy(*SESSION_COLUMNS).agg(F.min("__m").alias("lo"), F.max("__m").alias("hi"))
    return per_session.where(F.col("lo") == F.col("hi")).select(
        *SESSION_COLUMNS,
        F.when(F.col("lo") == 1, F.lit("sequence_only")).otherwise(F.lit("rank_only")).alias("method"),
    )
