"""Reading back the text reports that the report writers produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.sources import parsers
from logweave.sources.lines import read_text_lines

# Layout name -> parser of its lines.
READERS = {
    "flow_totals": parsers.parse_totals_report,
    "ranked_totals": parsers.parse_totals_report,
    "sessions": parsers.parse_session_lines,
    "session_visits": parsers.parse_joined_report,
    "url_sessions": parsers.parse_url_sessions_report,
    "url_counts": parsers.parse_url_counts_report,
    "scores": parsers.parse_score_lines,
    "traffic": parsers.parse_flow_lines,
    "login": parsers.parse_login_lines,
    "visit": parsers.parse_visit_lines,
}


def read_report(spark: SparkSession, path: str, layout: str, on_error: str = "drop") -> DataFrame:
    """Typed rows of every text file under ``path`` written in ``layout``.

    ``flow_totals`` recomputes the total from its parts instead of trusting
    the stored one.  Rows keep ``(path, line_no)``.
    """
    if layout not in READERS:
        raise ValueError(f"unknown layout {layout!r}; known: {sorted(READERS)}")
    return READERS[layout](read_text_lines(spark, path), on_error=on_error)


def read_flow_log(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Traffic records ``(path, line_no, phone, up_flow, down_flow)`` of a text folder."""
    return parsers.parse_flow_lines(read_text_lines(spark, path), on_error)


def read_scores(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Key and score pairs of a text folder."""
    return parsers.parse_score_lines(read_text_lines(spark, path), on_error)


def read_login_log(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Login events of a text folder; ``(path, line_no)`` is their file order."""
    return parsers.parse_login_lines(read_text_lines(spark, path), on_error)


def read_visit_log(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Page visits of a text folder."""
    return parsers.parse_visit_lines(read_text_lines(spark, path), on_error)


def read_mixed_logs(
    spark: SparkSession, path: str, visit_prefix: str = "visit", on_error: str = "drop"
) -> tuple[DataFrame, DataFrame]:
    """(visits, sessions) of one folder whose visit files are named ``visit_prefix...``."""
    return parsers.parse_mixed_logs(read_text_lines(spark, path), visit_prefix, on_error)


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``(path, line_no, fields)`` of every line of a text folder cut at a literal ``sep``."""
    return parsers.scan_delimited(read_text_lines(spark, path), sep)
