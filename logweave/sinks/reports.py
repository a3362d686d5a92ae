"""Text reports without header, quoting or escaping.

A report line is its fields joined by one separator.  Because nothing is
quoted, a null field or a field containing the separator or a line break
would corrupt the layout; such rows fail the write instead.

Layouts:

=================  ==================================================  =====
layout             line                                                sep
=================  ==================================================  =====
``flow_totals``    ``phone up down total``                             tab
``ranked_totals``  ``phone up down total`` in position order           tab
``scores``         ``key score``                                       tab
``sessions``       ``user,ip,online,offline``                          comma
``session_visits`` ``JOIN|ip|access|url|user|online|offline|``         pipe
``url_sessions``   ``url`` tab ``user,ip,online,offline``              mixed
``url_counts``     ``url count``                                       tab
``url_top``        ``url,count``                                       comma
=================  ==================================================  =====

Times are written ``yyyy-MM-dd HH:mm``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from logweave.functions.times import format_minute

# Names of part files sort by number up to part-99999.
MAX_PARTS = 100_000
MODES = ("errorifexists", "overwrite")
# URL order with the session as tie-break: lines stay in URL order, and the
# rows of one very popular URL can still be spread over several writer tasks.
URL_ORDER = ["url", "username", "ip", "online_time", "offline_time"]


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return format_minute(F.col(name))
    return F.col(name).cast("string")


def _checked(df: DataFrame, fields: Sequence[str], seps: str) -> Column:
    """A filter that is true for a row, or fails the job naming the bad field."""
    check = F.lit(True)
    for name in reversed(list(fields)):
        value = F.col(name)
        wrong = value.isNull()
        if df.schema[name].dataType.typeName() == "string":  # numbers and times hold none of the separators
            for character in seps + "\r\n":
                wrong = wrong | value.contains(character)
        message = F.lit(f"cannot write field {name}: null or containing a separator")
        check = F.when(wrong, F.raise_error(message)).otherwise(check)
    return check


def render(df: DataFrame, layout: str) -> DataFrame:
    """``df`` as a one-column ``line`` DataFrame in ``layout``, after validation."""
    if layout in ("flow_totals", "ranked_totals"):
        fields, sep = ["phone", "up_flow", "down_flow", "total_flow"], "\t"
    elif layout == "scores":
        fields, sep = ["score_key", "score"], "\t"
    elif layout == "sessions":
        fields, sep = ["username", "ip", "online_time", "offline_time"], ","
    elif layout == "url_counts":
        fields, sep = ["url", "session_count"], "\t"
    elif layout == "url_top":
        fields, sep = ["url", "session_count"], ","
    elif layout == "session_visits":
        fields = ["ip", "access_time", "url", "username", "online_time", "offline_time"]
        checked = df.where(_checked(df, fields, "|"))
        line = F.concat(F.lit("JOIN|"), F.concat_ws("|", *[_text(df, f) for f in fields]), F.lit("|"))
        return checked.select(line.alias("line"))
    elif layout == "url_sessions":
        session = ["username", "ip", "online_time", "offline_time"]
        checked = df.where(_checked(df, ["url"], "\t") & _checked(df, session, ",\t"))
        line = F.concat(F.col("url"), F.lit("\t"), F.concat_ws(",", *[_text(df, f) for f in session]))
        return checked.select(line.alias("line"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    checked = df.where(_checked(df, fields, sep))
    return checked.select(F.concat_ws(sep, *[_text(df, f) for f in fields]).alias("line"))


def write_report(
    df: DataFrame,
    path: str,
    layout: str,
    mode: str = "errorifexists",
    order_by: Sequence[Column | str] | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` as ``layout`` text lines under ``path``.

    ``mode='errorifexists'`` refuses an existing folder, ``'overwrite'``
    replaces it.  With ``order_by``, part files hold consecutive ranges in
    that order (read them in name order, which holds up to ``MAX_PARTS`` files).
    The sort samples its input first; shuffles below it run only once.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if order_by:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.orderBy(*order_by) if parts <= MAX_PARTS else (
            df.repartitionByRange(MAX_PARTS, *order_by).sortWithinPartitions(*order_by))
    writer = render(df, layout).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_by_bucket(
    df: DataFrame,
    path: str,
    layout: str = "flow_totals",
    bucket: str = "bucket",
    sort_by: str = "phone",
    mode: str = "errorifexists",
) -> None:
    """One folder ``bucket=N`` per non-empty bucket, lines sorted by ``sort_by``.

    Rows are range-partitioned by ``(bucket, sort_by)``: every part file holds
    one consecutive run of one bucket, so reading a folder's files in name
    order gives its lines in order, and a large bucket is written by many tasks.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    ordered = df.repartitionByRange(bucket, sort_by).sortWithinPartitions(bucket, sort_by)
    lines = ordered.select(bucket, render_line_column(ordered, layout).alias("line"))
    lines.write.mode(mode).partitionBy(bucket).text(path)


def render_line_column(df: DataFrame, layout: str) -> Column:
    """The validated line of ``layout`` as a column expression over ``df``."""
    if layout not in ("flow_totals", "ranked_totals"):
        raise ValueError(f"bucketed writes support traffic totals only, not {layout!r}")
    fields = ["phone", "up_flow", "down_flow", "total_flow"]
    line = F.concat_ws("\t", *[_text(df, f) for f in fields])
    return F.when(_checked(df, fields, "\t"), line)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected lines ``(path, line_no, line, reason)`` in their own folder.

    Parquet keeps each line byte for byte (tabs and separators included), and
    one ``reason=...`` sub-folder per reason lets each kind be inspected or
    replayed on its own.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    rejected.select("path", "line_no", "line", "reason").write.mode(mode).partitionBy("reason").parquet(path)
