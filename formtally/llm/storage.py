"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.session import fresh_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a table read back: a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when a count shows that the narrow, stored table ``df`` has at most
    ``rows`` rows; a larger one is left to a merge join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
