"""End-to-end batch jobs: read raw log lines, compute, write text reports.

Each job takes its input as a ``(path, line_no, line)`` DataFrame (from
:func:`logweave.sources.lines.read_text_lines` for text folders, or a stored
line table) and output folders as arguments.  Reading text with
``numbered=False`` halves the reading and is enough for every job: sequence
pairing needs only file order, and the other jobs ignore line positions
(a quarantine then records the order key instead of the line number).  Jobs that refuse an existing
output folder default to ``mode='errorifexists'``; the stages of the rank
popularity job replace their output by default, so a stage can be re-run.

A job returns the DataFrame of what it wrote: where the report holds every
column, that is the report read back (lazily, only if used), otherwise the
computed rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.config import materialize
from logweave.operators import joins, popularity, ranking, sessions, traffic
from logweave.sinks import traffic_table
from logweave.sinks.reports import URL_ORDER, write_by_bucket, write_quarantine, write_report
from logweave.sources import parsers


@dataclass
class JobResult:
    """What a job produced: its result rows, output folders and counters."""

    result: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a written report as ``(path, line_no, line)``; line_no is not tracked."""
    return spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


# ------------------------------------------------------------------ traffic jobs

def flow_sum_job(lines: DataFrame, out: str, mode: str = "errorifexists", on_error: str = "drop") -> JobResult:
    """Total raw traffic lines per phone; write ``phone up down total`` lines.

    Normal and malformed lines are counted while the job runs.
    """
    counters = Observation("traffic")
    records = parsers.parse_flow_lines(lines, on_error, counters)
    write_report(traffic.flow_sum(records), out, "flow_totals", mode)
    try:
        stats = counters.get
    except Py4JJavaError:  # without a well-formed line there is nothing to total, and Spark drops the counting step
        stats = {"normal": 0, "malformed": lines.count()}
    totals = parsers.parse_totals_report(report_lines(lines.sparkSession, out)).drop("path", "line_no")
    return JobResult(totals, {"totals": out}, {k: int(v) for k, v in stats.items()})


def parse_flow_job(
    lines: DataFrame, out: str, quarantine: str | None = None, mode: str = "errorifexists"
) -> JobResult:
    """Parse raw traffic lines into records (Parquet), counting normal and malformed lines.

    The counters are collected while the records are written.  With
    ``quarantine``, the malformed lines and their reasons are stored there.
    """
    counters = Observation("traffic")
    fields = parsers.flow_fields(lines)
    observed = fields.observe(
        counters,
        F.count_if(F.col("reason").isNull()).alias("normal"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )
    records = observed.where(F.col("reason").isNull()).select("path", "line_no", "phone", "up_flow", "down_flow")
    records.write.mode(mode).parquet(out)
    stats = {k: int(v) for k, v in counters.get.items()}
    outputs = {"records": out}
    if quarantine:
        write_quarantine(fields.where(F.col("reason").isNotNull()), quarantine, mode)
        outputs["quarantine"] = quarantine
    return JobResult(lines.sparkSession.read.parquet(out), outputs, stats)


def traffic_log_table_job(lines: DataFrame, out: str) -> JobResult:
    """Add raw traffic lines to a typed table partitioned by day; lines stored before are left out.

    Lines that cannot be parsed go to a quarantine.  Returns the whole table and this run's counts.
    """
    counters = traffic_table.add_lines(lines, out)
    return JobResult(traffic_table.read_table(lines.sparkSession, out), {"table": out}, counters)


AUDIT = ["up_flow", "down_flow", "total_flow", "reported_up", "reported_down", "reported_total"]


def totals_report_audit_job(lines: DataFrame, report_lines: DataFrame, out: str, skipped: str, mode: str = "errorifexists") -> JobResult:
    """Compare an earlier totals report with the raw traffic lines; write the phones whose figures disagree.

    A line holds the phone, its figures from the raw lines and those of the report, tab-separated;
    figures of a side that lacks the phone are empty.  Report lines that cannot be read go to ``skipped``.
    """
    report = parsers.stored_totals_fields(report_lines)
    write_quarantine(report.where(F.col("reason").isNotNull()), skipped, mode)
    raw = traffic.with_total_flow(parsers.parse_flow_lines(lines)).select("phone", *AUDIT[:3], *[F.lit(None).cast("bigint").alias(c) for c in AUDIT[3:]])
    stored = report.where(F.col("reason").isNull()).select(
        "phone", *[F.lit(None).cast("bigint").alias(c) for c in AUDIT[:3]], *[F.col(a).alias(b) for a, b in zip(AUDIT[:3], AUDIT[3:])])
    sums = raw.unionByName(stored).groupBy("phone").agg(*[F.sum(c).alias(c) for c in AUDIT])
    agree = F.lit(True)
    for a, b in zip(AUDIT[:3], AUDIT[3:]):
        agree = agree & F.col(a).eqNullSafe(F.col(b))
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("phone", *AUDIT)]
    sums.where(~agree).select(F.concat_ws("\t", *texts)).write.mode(mode).text(out)
    fields = F.split("value", "\t", -1)
    figures = [F.nullif(fields[i + 1], F.lit("")).cast("bigint").alias(c) for i, c in enumerate(AUDIT)]
    return JobResult(lines.sparkSession.read.text(out).select(fields[0].alias("phone"), *figures), {"differences": out, "skipped": skipped})


def flow_sorted_job(lines: DataFrame, out: str, mode: str = "errorifexists") -> JobResult:
    """Rank an earlier totals report by recomputed total, one row per distinct total.

    Of rows sharing a total, the smallest phone (then smallest upload) is kept
    with its own figures.
    """
    report = parsers.parse_totals_report(lines).select("phone", "up_flow", "down_flow", "total_flow")
    ranked = traffic.sort_by_total(report, ties="first")
    # Partitions of a ranking are already in position order: part files follow it.
    write_report(ranked, out, "ranked_totals", mode)
    return JobResult(ranked, {"ranked": out})


def flow_ranking_job(lines: DataFrame, out: str, mode: str = "errorifexists", on_error: str = "drop") -> JobResult:
    """Total raw traffic and rank it in one job, keeping the greatest phone per total."""
    ranked = traffic.flow_ranking(parsers.parse_flow_lines(lines, on_error), ties="last")
    write_report(ranked, out, "ranked_totals", mode)
    return JobResult(ranked, {"ranked": out})


def flow_by_province_job(
    lines: DataFrame, prefix_buckets: DataFrame, out: str, mode: str = "errorifexists", on_error: str = "drop"
) -> JobResult:
    """Total raw traffic per phone and write it into ``bucket=N`` folders by prefix."""
    tagged = traffic.flow_by_province(parsers.parse_flow_lines(lines, on_error), prefix_buckets)
    write_by_bucket(tagged, out, mode=mode)
    return JobResult(read_bucketed_totals(lines.sparkSession, out), {"buckets": out})


def bucketed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(bucket, line)`` of a report written into ``bucket=N`` folders, of which an empty one has none."""
    if not any(name.startswith("bucket=") for name in files.children(spark, folder)):
        return spark.createDataFrame([], "bucket int, line string")
    return spark.read.text(folder).select(F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("line"))


def read_bucketed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(phone, up_flow, down_flow, total_flow, bucket)`` of a bucketed totals report.

    The lines were validated when written (no field holds a tab), so each
    splits into exactly its four fields; the bucket comes from the folder name.
    """
    fields = F.split(F.col("line"), "\t")
    return bucketed_lines(spark, folder).select(
        fields[0].alias("phone"), fields[1].cast("bigint").alias("up_flow"),
        fields[2].cast("bigint").alias("down_flow"), fields[3].cast("bigint").alias("total_flow"), "bucket",
    )


def topk_job(lines: DataFrame, out: str, k: int = 3, mode: str = "errorifexists", on_error: str = "drop") -> JobResult:
    """The ``k`` largest scores of every key; write ``key score`` lines."""
    top = ranking.top_k_per_key(parsers.parse_score_lines(lines, on_error), "score_key", "score", k)
    top = materialize(top)
    write_report(top, out, "scores", mode, order_by=["score_key", "position"])
    return JobResult(top, {"topk": out})


def count_login_lines_job(lines: DataFrame, out: str, mode: str = "errorifexists") -> JobResult:
    """Parse raw login lines into events (Parquet), counting normal and malformed lines as they are written."""
    counters = Observation("login")
    parsers.parse_login_lines(lines, counters=counters).write.mode(mode).parquet(out)
    return JobResult(lines.sparkSession.read.parquet(out), {"events": out}, {k: int(v) for k, v in counters.get.items()})


# ------------------------------------------------------------------ popularity by sequence

def _sequence_join(login_lines: DataFrame, visit_lines: DataFrame, unmatched: str) -> DataFrame:
    events = parsers.parse_login_lines(login_lines)
    by_sequence = sessions.sessions_by_sequence(events, order=("path", "line_no"), unmatched=unmatched)
    visits = parsers.parse_visit_lines(visit_lines).select("ip", "access_time", "url")
    joined = joins.interval_join(visits, by_sequence, strategy="broadcast")
    return joined.select("url", "username", "ip", "online_time", "offline_time")


def url_join_report_job(
    login_lines: DataFrame, visit_lines: DataFrame, out: str, mode: str = "errorifexists", unmatched: str = "fail",
    compression: str | None = None,
) -> JobResult:
    """Pair logins by sequence, attribute visits, write ``url\\tuser,ip,online,offline`` per match, by URL."""
    write_report(_sequence_join(login_lines, visit_lines, unmatched), out, "url_sessions", mode, URL_ORDER, compression)
    written = parsers.parse_url_sessions_report(report_lines(login_lines.sparkSession, out))
    return JobResult(written.drop("path", "line_no"), {"joined": out})


def url_top10_job(lines: DataFrame, out: str, n: int = 10, mode: str = "errorifexists") -> JobResult:
    """The ``n`` URLs with the most distinct sessions in an earlier URL-session report."""
    pairs = parsers.parse_url_sessions_report(lines)
    counts = popularity.url_session_count(popularity.distinct_url_sessions(pairs))
    top = materialize(ranking.top_n(counts, n))
    write_report(top, out, "url_counts", mode, order_by=[F.col("session_count").desc(), "url"])
    return JobResult(top, {"top": out})


def top_urls_by_sequence_job(
    login_lines: DataFrame,
    visit_lines: DataFrame,
    join_out: str,
    top_out: str,
    n: int = 10,
    mode: str = "errorifexists",
    unmatched: str = "fail",
    compression: str | None = None,
) -> JobResult:
    """Sequence sessions, attributed visits, distinct sessions per URL, top ``n``.

    The URL-session report is written as a side output, sorted by URL.
    """
    joined = url_join_report_job(login_lines, visit_lines, join_out, mode, unmatched, compression).result
    counts = popularity.url_session_count(popularity.distinct_url_sessions(joined))
    top = materialize(ranking.top_n(counts, n))
    write_report(top, top_out, "url_counts", mode, order_by=[F.col("session_count").desc(), "url"])
    return JobResult(top, {"joined": join_out, "top": top_out})


# ------------------------------------------------------------------ popularity by rank, in stages

def login_log_formatter_job(
    login_lines: DataFrame, out: str, mode: str = "overwrite", unmatched: str = "fail"
) -> JobResult:
    """Pair raw login lines by rank per user and IP; write ``user,ip,online,offline`` lines."""
    write_report(sessions.sessions_by_rank(parsers.parse_login_lines(login_lines), unmatched), out, "sessions", mode)
    written = parsers.parse_session_lines(report_lines(login_lines.sparkSession, out))
    return JobResult(written.drop("path", "line_no"), {"sessions": out})


def visit_session_joiner_job(
    visit_lines: DataFrame, session_lines: DataFrame, out: str, mode: str = "overwrite", compression: str | None = None
) -> JobResult:
    """Attribute visits to every paired session containing them; write ``JOIN|...|`` lines.

    Both inputs may be large: the join shuffles both sides.
    """
    visits = parsers.parse_visit_lines(visit_lines).select("ip", "access_time", "url")
    paired = parsers.parse_session_lines(session_lines).select("username", "ip", "online_time", "offline_time")
    write_report(joins.interval_join(visits, paired, strategy="shuffle"), out, "session_visits", mode, compression=compression)
    written = parsers.parse_joined_report(report_lines(visit_lines.sparkSession, out))
    return JobResult(written.drop("path", "line_no"), {"joined": out})


def visit_session_joiner_folder_job(mixed_lines: DataFrame, out: str, mode: str = "overwrite") -> JobResult:
    """:func:`visit_session_joiner_job` over one mixed folder split by file base name."""
    visit_lines, session_lines = parsers.split_mixed_folder(mixed_lines)
    return visit_session_joiner_job(visit_lines, session_lines, out, mode)


def url_access_counter_job(lines: DataFrame, out: str, mode: str = "overwrite") -> JobResult:
    """Distinct user sessions (IP ignored) per URL of an earlier joined report."""
    joined = parsers.parse_joined_report(lines)
    write_report(popularity.url_user_session_count(joined), out, "url_counts", mode)
    written = parsers.parse_url_counts_report(report_lines(lines.sparkSession, out))
    return JobResult(written.drop("path", "line_no"), {"counts": out})


def url_top_n_job(lines: DataFrame, out: str, n: int = 2, mode: str = "overwrite") -> JobResult:
    """The ``n`` highest rows of an earlier URL count report; write ``url,count`` lines."""
    top = materialize(ranking.top_n(parsers.parse_url_counts_report(lines), n).select("url", "session_count"))
    write_report(top, out, "url_top", mode, order_by=[F.col("session_count").desc(), "url"])
    return JobResult(top, {"top": out})


def top_urls_by_rank_job(
    login_lines: DataFrame, visit_lines: DataFrame, out_root: str, n: int = 2, unmatched: str = "fail",
    compression: str | None = None,
) -> JobResult:
    """Run the four rank stages in order, each reading the previous stage's report.

    Stage folders under ``out_root``: ``sessions``, ``joined``, ``counts`` and
    ``top``.  Any stage can be re-run alone from its input folder.  ``compression``
    is that of the joined lines, by far the largest report.
    """
    spark = login_lines.sparkSession
    root = out_root.rstrip("/")
    outs = {name: f"{root}/{name}" for name in ("sessions", "joined", "counts", "top")}
    login_log_formatter_job(login_lines, outs["sessions"], unmatched=unmatched)
    visit_session_joiner_job(visit_lines, report_lines(spark, outs["sessions"]), outs["joined"], compression=compression)
    url_access_counter_job(report_lines(spark, outs["joined"]), outs["counts"])
    top = url_top_n_job(report_lines(spark, outs["counts"]), outs["top"], n).result
    return JobResult(top, outs)
