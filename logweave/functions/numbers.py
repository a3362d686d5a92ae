"""Strict integer parsing for text fields.

A number is an optional sign followed by ASCII digits, nothing else: no
blanks, decimals or exponents.  Values outside the target width are
malformed rather than wrapped.  Spark's cast alone would accept ``' 12 '``,
so the text is checked with a pattern before the checked cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then one or more ASCII digits, up to the very end of the text.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def _strict(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_long(text: Column) -> Column:
    """bigint value of ``text``, or null when it is not a 64-bit integer."""
    return _strict(text, "bigint")


def parse_int(text: Column) -> Column:
    """int value of ``text``, or null when it is not a 32-bit integer."""
    return _strict(text, "int")


def is_long_text(text: Column) -> Column:
    """True when ``text`` is a well-formed 64-bit integer (false for null)."""
    return F.coalesce(parse_long(text).isNotNull(), F.lit(False))


def is_int_text(text: Column) -> Column:
    """True when ``text`` is a well-formed 32-bit integer (false for null)."""
    return F.coalesce(parse_int(text).isNotNull(), F.lit(False))
