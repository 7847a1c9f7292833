"""CSV records with line breaks against Python's csv module.  All lines are made up for the tests."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from formtally.operators.numbering import numbered, renumbered


def lines_of(spark, text, parts=3, gap=1):
    rows = [(i * gap, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no long, line string").repartition(parts)


def test_numbers_follow_the_order(spark):
    rows = spark.range(1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    got = {r["v"]: r["n"] for r in numbered(rows, [F.desc("v")], "n").collect()}
    assert got == {v: 999 - v for v in range(1000)}
    assert numbered(rows.limit(0), [F.asc("v")]).count() == 0


def test_renumbered_closes_gaps(spark):
    ids = [i for i in range(30_000) if i % 7 or i > 20_000] + [(1 << 33) + i for i in range(0, 9000, 2)]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    assert [r["id"] for r in renumbered(rows, "id", "n").orderBy("n").collect()] == ids
    assert {r["n"] for r in renumbered(rows, "id", "n").collect()} == set(range(len(ids)))
