"""URL popularity fed by two streams: login events and page visits.

Sessions come from the streaming sequence pairing (stored by logout date);
visits arrive on their own.  Each side stores its new rows first and then joins them with
everything stored so far on the other side, so whichever of a matching
visit and session is stored later finds the other one.  A pair seen from
both sides is counted once, because counts are taken over distinct
``(url, session)`` pairs.

Stored visits are partitioned by access date and sessions by logout date,
and every batch joins only against the dates its own rows can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.operators.popularity import url_session_count, url_sessions
from logweave.streaming.common import has_data, run_to_end, write_batch
from logweave.streaming.sessions import run_sessions_stream

SESSION_COLUMNS = ["username", "ip", "online_time", "offline_time"]
VISIT_COLUMNS = ["ip", "access_time", "url"]
# Stored rows with the date they are filed under; a batch without rows leaves no files to take a schema from.
STORED_VISITS = "ip string, access_time timestamp_ntz, url string, access_date date"
STORED_SESSIONS = "username string, ip string, online_time timestamp_ntz, offline_time timestamp_ntz, offline_date date"


def _day(value) -> F.Column:
    """Date literal of a timestamp value, free of any time zone conversion."""
    return F.lit(value.date().isoformat()).cast("date")


def _pairs_from_sessions(new_sessions: DataFrame, visits_root: str, pairs_root: str, batch_id: int) -> None:
    spark = new_sessions.sparkSession
    if not has_data(spark, visits_root):
        return
    bounds = new_sessions.agg(F.min("online_time").alias("lo"), F.max("offline_time").alias("hi")).first()
    if bounds["lo"] is None:
        return
    visits = spark.read.schema(STORED_VISITS).parquet(visits_root).where(
        (F.col("access_date") >= _day(bounds["lo"])) & (F.col("access_date") <= _day(bounds["hi"]))
    ).select(*VISIT_COLUMNS)
    pairs = url_sessions(visits, new_sessions.select(*SESSION_COLUMNS))
    write_batch(pairs, f"{pairs_root}/from=sessions", batch_id)


def _pairs_from_visits(new_visits: DataFrame, sessions_root: str, pairs_root: str, batch_id: int) -> None:
    spark = new_visits.sparkSession
    if not has_data(spark, sessions_root):
        return
    bounds = new_visits.agg(F.min("access_time").alias("lo")).first()
    if bounds["lo"] is None:
        return
    stored = spark.read.schema(STORED_SESSIONS).parquet(sessions_root).where(
        F.col("offline_date") >= _day(bounds["lo"])
    ).select(*SESSION_COLUMNS)
    pairs = url_sessions(new_visits.select(*VISIT_COLUMNS), stored)
    write_batch(pairs, f"{pairs_root}/from=visits", batch_id)


def run_session_side(events: DataFrame, checkpoint: str, root: str, order=("source_file", "line_no"),
                     unmatched: str = "drop", available_now: bool = True):
    """Pair the login stream; store sessions and the pairs they form with stored visits."""
    visits_root, pairs_root = f"{root}/visits", f"{root}/pairs"

    def pair_with_visits(stored: DataFrame, batch_id: int) -> None:
        _pairs_from_sessions(stored, visits_root, pairs_root, batch_id)

    return run_sessions_stream(events, checkpoint, f"{root}/paired", order, unmatched, available_now,
                               on_sessions=pair_with_visits)


def run_visit_side(visits: DataFrame, checkpoint: str, root: str, available_now: bool = True):
    """Store visits; record the pairs they form with stored sessions."""
    sessions_root, visits_root, pairs_root = f"{root}/paired/sessions", f"{root}/visits", f"{root}/pairs"
    usable = visits.where(F.col("access_time").isNotNull() & F.col("url").isNotNull()).select(*VISIT_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("access_date", F.to_date("access_time"))
        folder = write_batch(dated, visits_root, batch_id, ["access_date"])
        stored = batch.sparkSession.read.schema(STORED_VISITS).parquet(folder)
        _pairs_from_visits(stored, sessions_root, pairs_root, batch_id)

    return run_to_end(usable, checkpoint, handle, available_now=available_now)


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return [int(n[len("batch="):]) for n in files.children(spark, folder) if n.startswith("batch=")]


def _latest_pairs_base(spark: SparkSession, root: str) -> tuple[int, int] | None:
    """(sessions batch, visits batch) covered by the newest compacted base."""
    bases = []
    for name in files.finished(spark, f"{root}/pairs_base", "upto="):
        s_id, v_id = name[len("upto="):].split("_")
        bases.append((int(s_id), int(v_id)))
    return max(bases) if bases else None


def _current_pairs(spark: SparkSession, root: str) -> DataFrame | None:
    """Distinct (url, session) pairs: the newest base plus the pair batches after it."""
    columns = ["url", *SESSION_COLUMNS]
    parts = []
    base = _latest_pairs_base(spark, root)
    if base is not None:
        parts.append(spark.read.parquet(f"{root}/pairs_base/upto={base[0]}_{base[1]}").select(*columns))
    if has_data(spark, f"{root}/pairs"):
        recorded = spark.read.parquet(f"{root}/pairs")
        if base is not None:
            recorded = recorded.where(
                ((F.col("from") == "sessions") & (F.col("batch") > base[0]))
                | ((F.col("from") == "visits") & (F.col("batch") > base[1]))
            )
        parts.append(recorded.select(*columns))
        if base is None and sum(len(_batch_ids(spark, f"{root}/pairs/from={side}")) for side in ("sessions", "visits")) == 1:
            return parts[0]  # the pairs of one batch are distinct
    if not parts:
        return None
    pairs = parts[0]
    for more in parts[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def compact_url_pairs(spark: SparkSession, root: str) -> tuple[int, int] | None:
    """Store the distinct pairs recorded so far as a base that later reads start from.

    The base covers every pair batch written so far on each side; nothing is
    deleted.  Returns the (sessions, visits) batch numbers it covers.
    """
    covered = (
        max(_batch_ids(spark, f"{root}/pairs/from=sessions"), default=-1),
        max(_batch_ids(spark, f"{root}/pairs/from=visits"), default=-1),
    )
    if covered == (-1, -1) or _latest_pairs_base(spark, root) == covered:
        return _latest_pairs_base(spark, root)
    _current_pairs(spark, root).write.mode("overwrite").parquet(
        f"{root}/pairs_base/upto={covered[0]}_{covered[1]}"
    )
    return covered


def read_url_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(url, session_count)`` over every pair recorded so far."""
    pairs = _current_pairs(spark, root)
    if pairs is None:
        return spark.createDataFrame([], "url string, session_count bigint")
    return url_session_count(pairs)
