"""Data-quality jobs: quarantining malformed lines, job counters, token counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.fields import split_tokens
from logweave.sources.parsers import flow_fields, login_fields


def malformed_flow_lines(lines: DataFrame) -> DataFrame:
    """Traffic lines that cannot be parsed, with the first reason that applies."""
    return flow_fields(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def malformed_login_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Login lines that cannot be parsed: too_few_fields, bad_time or bad_flag."""
    return login_fields(lines, lenient).where(F.col("reason").isNotNull()).select(
        "path", "line_no", "line", "reason"
    )


def record_counters(lines: DataFrame, group: str = "traffic") -> DataFrame:
    """``(counter_group, counter, n)``: normal and malformed traffic lines.

    One pass with two conditional counts, unpivoted into counter rows.
    """
    bad = F.col("reason").isNotNull()
    return count_conditions(flow_fields(lines), {"normal": ~bad, "malformed": bad}, group)


def count_conditions(df: DataFrame, conditions: dict[str, Column], group: str) -> DataFrame:
    """``(counter_group, counter, n)``: rows of ``df`` meeting each named condition.

    All counters are taken in one pass over ``df``.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()])
    return counts.unpivot([], list(conditions), "counter", "n").select(
        F.lit(group).alias("counter_group"), "counter", F.col("n").cast("bigint").alias("n")
    )


def token_count(lines: DataFrame, sep: str = ",", column: str = "line") -> DataFrame:
    """``(token, n)`` for every ``sep``-separated token of ``column`` in every row.

    Inner empty tokens count, trailing ones do not, and a blank line is one
    empty token.  The count is combined map-side before the shuffle.
    """
    tokens = lines.select(F.explode(split_tokens(F.col(column), sep)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
