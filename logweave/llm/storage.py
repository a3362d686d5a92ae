"""Intermediate results in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.config import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the shared scratch folder and read back, which also cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text(column: Column) -> Column:
    """An id of any type as a text that is never null, so that joins and later steps can share one shuffle by it."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))
