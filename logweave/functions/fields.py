"""Splitting log lines on a literal separator character.

Log lines carry no quoting or escaping.  A line is cut at every separator;
empty fields inside the line are kept, empty fields at its end are dropped (a
trailing tab must not shift fields that are located from the end of the line).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(sep: str) -> str:
    """Java regex matching ``sep`` literally."""
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    if sep == "\\":
        return "\\\\"
    return "\\Q" + sep + "\\E"


def strip_trailing(line: Column, sep: str) -> Column:
    """The line without its run of trailing separators."""
    return F.regexp_replace(line, "(?:" + literal_pattern(sep) + ")+\\z", "")


def split_fields(line: Column, sep: str) -> Column:
    """array<string> of fields; a blank line or one of only separators gives []."""
    stripped = strip_trailing(line, sep)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, literal_pattern(sep), -1)
    )


def split_tokens(line: Column, sep: str) -> Column:
    """Like :func:`split_fields`, except that a blank line is one empty token."""
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(split_fields(line, sep))
