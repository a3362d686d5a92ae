"""Attributing point events to the intervals that strictly contain them.

A visit at time ``t`` on IP ``a`` belongs to every session on ``a`` with
``online < t < offline``; both ends are exclusive.  Joining on the IP alone
would compare every visit of a busy shared gateway with every session on it,
so intervals are cut into time bins and the join key is ``(ip, width, bin)``.

The bin width follows the length of each interval: an hour, 32 hours, 32 times
that, and so on.  No interval has more than 34 copies, even if a wrong date makes
it last for centuries.  Every point has a key for hours.  It has one for a wider
bin only if some interval on its IP is that long.  Each interval has one width, so
a match is found once.

The cut intervals are stored once, and their size and widths are measured on the way:

* ``'auto'`` and ``'broadcast'`` – send the intervals to every task if they take at
  most ``broadcast_limit_bytes``; otherwise join by shuffle;
* ``'shuffle'`` – a sort-merge join: neither side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweave.config import scratch_path
from logweave.functions.times import time_bin

STRATEGIES = ("auto", "broadcast", "shuffle")
# Largest measured interval side that is broadcast.
DEFAULT_BROADCAST_LIMIT = 64 << 20
# Each width of bins is 2**STEP_BITS times the one before it; the widest holds every date.
STEP_BITS = 5
WIDTHS = 6
# If there are at most this many rows of long intervals, their IPs are sent to every task.
MAX_LONG_ROWS = 1_000_000


def bin_intervals(intervals: DataFrame, start: str, end: str, bin_hours: int = 1) -> DataFrame:
    """One row per interval and time bin it overlaps: ``__width``, 0 for bins of ``bin_hours``, and ``__bin``.

    Intervals with ``end <= start`` contain no point and are removed.
    """
    length = "(__last - __first)"
    width = " + ".join(f"int({length} > {1 << STEP_BITS * w})" for w in range(1, WIDTHS))
    bins = f"explode(sequence(shiftright(__first, __width * {STEP_BITS}), shiftright(__last, __width * {STEP_BITS})))"
    sized = intervals.where(F.col(end) > F.col(start)).select(
        "*", time_bin(F.col(start), bin_hours).alias("__first"), time_bin(F.col(end), bin_hours).alias("__last"))
    return sized.select("*", F.expr(width).alias("__width")).select("*", F.expr(bins).alias("__bin")).drop("__first", "__last")


def _row_bytes(df: DataFrame) -> Column:
    """In-memory size estimate of a row: 8 bytes per field plus its string bytes."""
    texts = [f"coalesce(octet_length(`{f.name}`), 0)" for f in df.schema.fields if f.dataType.typeName() == "string"]
    return F.expr(" + ".join([f"{8 * (len(df.columns) + 1)}L", *texts]))


def materialize_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """``df`` written once to the shared scratch folder, its size in ``bytes`` and further aggregates, collected on the way."""
    found, path = Observation("measured"), scratch_path(df.sparkSession, "intervals")
    df.observe(found, F.sum(_row_bytes(df)).alias("bytes"), *[m.alias(n) for n, m in measures.items()]).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), {name: int(value or 0) for name, value in found.get.items()}


def _point_keys(points: DataFrame, at: str, on: str, binned: DataFrame, widths: dict[int, int], bin_hours: int) -> DataFrame:
    """Points with a ``(__pwidth, __pbin)`` for hours and for each longer width that an interval on their ``on`` value has.

    ``widths`` are the longer widths in use with their numbers of rows.
    """
    timed = points.select("*", time_bin(F.col(at), bin_hours).alias("__pbin"))
    if not widths:
        return timed.select("*", F.lit(0).alias("__pwidth"))
    every = f"array({', '.join(map(str, (0, *widths)))})"
    if sum(widths.values()) <= MAX_LONG_ROWS:
        long = binned.where("__width > 0").groupBy(F.col("__on").alias("__long")).agg(F.expr("collect_set(__width) AS __widths"))  # at most WIDTHS values
        timed = timed.join(F.broadcast(long), F.col(on) == F.col("__long"), "left")
        every = "concat(array(0), coalesce(__widths, array()))"
    keyed = timed.select(*points.columns, "__pbin", F.expr(f"explode({every}) AS __pwidth"))
    return keyed.withColumn("__pbin", F.expr(f"shiftright(__pbin, __pwidth * {STEP_BITS})"))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: str = "ip",
    at: str = "access_time",
    start: str = "online_time",
    end: str = "offline_time",
    strategy: str = "auto",
    bin_hours: int = 1,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
    how: str = "inner",
) -> DataFrame:
    """Each point joined to every interval on the same ``on`` value strictly containing ``at``.

    ``how='inner'`` returns point columns followed by the interval columns
    (without its ``on`` column); ``how='left_anti'`` returns the points that
    fall in no interval.  Repeated points stay separate rows.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    keep = [c for c in intervals.columns if c != on]
    # Interval columns get names of their own, so points may have columns with the same names.
    cut = bin_intervals(intervals, start, end, bin_hours).select(
        F.col(on).alias("__on"), "__width", "__bin", *[F.col(c).alias(f"__of_{c}") for c in keep])
    binned, measured = materialize_measured(cut, **{f"width{w}": F.expr(f"count_if(__width = {w})") for w in range(1, WIDTHS)})
    widths = {w: measured[f"width{w}"] for w in range(1, WIDTHS) if measured[f"width{w}"]}
    small = strategy != "shuffle" and measured["bytes"] <= broadcast_limit_bytes
    timed = points.where(F.col(at).isNotNull())
    inside = (F.col(on) == F.col("__on")) & (F.col(at) > F.col(f"__of_{start}")) & (F.col(at) < F.col(f"__of_{end}"))

    def hinted(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if small else side.hint("merge")

    if how == "left_anti":
        for w in (0, *widths):  # a point must be free of intervals of every width
            same_bin = F.shiftright(time_bin(F.col(at), bin_hours), STEP_BITS * w) == F.col("__bin")
            timed = timed.join(hinted(binned.where(F.col("__width") == w)), inside & same_bin, how)
        return timed
    same_bin = (F.col("__pwidth") == F.col("__width")) & (F.col("__pbin") == F.col("__bin"))
    joined = _point_keys(timed, at, on, binned, widths, bin_hours).join(hinted(binned), inside & same_bin)
    return joined.select(*points.columns, *[F.col(f"__of_{c}").alias(c) for c in keep])


def interval_join_broadcast(visits: DataFrame, sessions: DataFrame, **options) -> DataFrame:
    """Visits attributed to sessions, sessions sent to every task when measured small."""
    return interval_join(visits, sessions, strategy="broadcast", **options)


def interval_join_shuffle(visits: DataFrame, sessions: DataFrame, **options) -> DataFrame:
    """Visits attributed to sessions by a sort-merge join of two large inputs."""
    return interval_join(visits, sessions, strategy="shuffle", **options)
