"""Read the roster CSV file as numbered text lines.

The file is read as plain text so that the roster parsers, not a CSV reader,
decide how header, quoting and blank lines are handled.  ``line_no`` keeps the
file order: Spark splits one file into partitions by byte offset and
``monotonically_increasing_id`` grows with the partition index and the row
position, so later lines always get larger numbers (the numbers are not
contiguous)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Columns: line_no (file order), line (without its line end)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
