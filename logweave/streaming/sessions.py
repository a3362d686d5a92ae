"""Sequence pairing of a login event stream.

Per user, all that must survive a micro-batch is the user's latest event: an
open login (its IP and time) or a logout, and its file position.  That is
kept in a versioned state table with one row per user.  Each micro-batch is
paired with the same chunked window operator as the batch job: the state
rows of the batch's users are added as their first events, so a login open
at the end of one batch is closed by a logout in a later one.  A hot user is
split into chunks like in the batch job; nothing gathers one user's events in
a single task.

Batches must arrive in file order (for example one log file per batch); a
batch holding an event at or before a user's recorded position fails the
stream instead of pairing it wrongly.  Both the sessions and the new state
of batch ``N`` are written to ``batch=N`` folders and replaced if the batch is
replayed, so a restart neither loses nor repeats sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave import files
from logweave.functions.ordinals import neighbours
from logweave.operators.sessions import LINES_PER_CHUNK
from logweave.streaming.common import batch_folder, run_to_end, write_batch

SESSION_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("online_time", T.TimestampNTZType()),
    T.StructField("offline_time", T.TimestampNTZType()),
])
# One row per user: the open login (nulls after a logout) and the latest file position.
STATE_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("open_ip", T.StringType()),
    T.StructField("open_time", T.TimestampNTZType()),
    T.StructField("last_file", T.StringType()),
    T.StructField("last_line", T.LongType()),
])


def _latest_state(spark: SparkSession, state_root: str, before: int) -> DataFrame | None:
    """The last complete state version written by a batch earlier than ``before``."""
    ids = [
        int(name[len("batch="):]) for name in files.children(spark, state_root)
        if name.startswith("batch=") and int(name[len("batch="):]) < before
        and files.exists(spark, f"{batch_folder(state_root, int(name[len('batch='):]))}/_SUCCESS")
    ]
    if not ids:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(batch_folder(state_root, max(ids)))


def pair_batch(
    events: DataFrame,
    state: DataFrame | None,
    order: tuple[str, str] = ("source_file", "line_no"),
    unmatched: str = "fail",
) -> tuple[DataFrame, DataFrame]:
    """(sessions closed by ``events``, state after them) given the state before them."""
    if unmatched not in ("fail", "drop"):
        raise ValueError("unmatched must be 'fail' or 'drop'")
    file_col, line_col = order
    spark = events.sparkSession
    batch = events.where(F.col("event_time").isNotNull() & F.col("flag").isNotNull()).select(
        "username", "ip", "event_time", "flag",
        F.col(file_col).alias("__file"), F.col(line_col).cast("bigint").alias("__line"),
        F.lit(False).alias("__carried"),
    )
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    users = batch.select("username").distinct()
    carried = state.join(users, "username", "left_semi").select(
        "username",
        F.col("open_ip").alias("ip"),
        F.col("open_time").alias("event_time"),
        F.when(F.col("open_ip").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("flag"),
        F.col("last_file").alias("__file"),
        F.col("last_line").alias("__line"),
        F.lit(True).alias("__carried"),
    )
    payload = F.struct(
        F.col("flag").alias("flag"), F.col("ip").alias("ip"), F.col("event_time").alias("t"),
        F.col("__carried").alias("carried"),
    )
    chunk = F.struct(F.col("__file"), F.floor(F.col("__line") / LINES_PER_CHUNK))
    linked = neighbours(batch.unionByName(carried), ["username"], ["__file", "__line"], chunk, payload)
    late = F.col("__carried") & F.col("prev").isNotNull()
    orphan = ~F.col("__carried") & (F.col("flag") != 1) & (F.col("prev").isNull() | (F.col("prev.flag") != 1))
    closes = ~F.col("__carried") & (F.col("flag") != 1) & (F.col("prev.flag") == 1)
    keep = F.when(late, F.raise_error(F.concat(
        F.lit("events of user "), F.col("username"), F.lit(" arrived out of file order"))))
    if unmatched == "fail":
        keep = keep.when(orphan, F.raise_error(F.concat(F.lit("logout without an open login: user "),
                                                        F.col("username"))))
    keep = keep.otherwise(F.coalesce(closes, F.lit(False)))
    sessions = linked.where(keep).select(
        "username", F.col("prev.ip").alias("ip"), F.col("prev.t").alias("online_time"),
        F.col("event_time").alias("offline_time"),
    )
    position = F.struct("__file", "__line")
    latest = batch.groupBy("username").agg(F.max_by(F.struct("flag", "ip", "event_time", "__file", "__line"),
                                                    position).alias("e"))
    is_open = F.col("e.flag") == 1
    touched = latest.select(
        "username",
        F.when(is_open, F.col("e.ip")).alias("open_ip"),
        F.when(is_open, F.col("e.event_time")).alias("open_time"),
        F.col("e.__file").alias("last_file"),
        F.col("e.__line").alias("last_line"),
    )
    new_state = state.join(users, "username", "left_anti").unionByName(touched)
    return sessions, new_state


def run_sessions_stream(
    events: DataFrame,
    checkpoint: str,
    out: str,
    order: tuple[str, str] = ("source_file", "line_no"),
    unmatched: str = "fail",
    available_now: bool = True,
    on_sessions=None,
):
    """Pair a login event stream; sessions of batch N go to ``out/sessions/batch=N``.

    ``on_sessions(stored_sessions, batch_id)``, if given, is called with each
    batch's sessions after they are stored.
    """
    root = out.rstrip("/")
    sessions_root, state_root = f"{root}/sessions", f"{root}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _latest_state(spark, state_root, batch_id)
        sessions, new_state = pair_batch(batch, state, order, unmatched)
        folder = write_batch(sessions.withColumn("offline_date", F.to_date("offline_time")),
                             sessions_root, batch_id, ["offline_date"])
        write_batch(new_state, state_root, batch_id)
        if on_sessions is not None:
            # A batch that closes no session leaves no files to take a schema from.
            on_sessions(spark.read.schema(SESSION_SCHEMA).parquet(folder), batch_id)

    return run_to_end(events, checkpoint, handle, available_now=available_now)


def read_stream_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions emitted so far."""
    root = f"{out.rstrip('/')}/sessions"
    if not files.children(spark, root):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).parquet(root).select(*SESSION_SCHEMA.fieldNames())
