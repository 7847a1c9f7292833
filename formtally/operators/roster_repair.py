"""Repair of a hand-kept roster, so that the strict load accepts it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.functions.inn import digits_integer, is_blank, trim_spaces
from formtally.operators.records import csv_records
from formtally.operators.roster import INN_HEADER, MAX_REF_LENGTH, REF_HEADER, normalised_name, roster_by_name, roster_violations
from formtally.session import hadoop_path, move_file
from formtally.sources.roster_file import read_roster_lines
from formtally.sources.sinks import write_minimal_csv

#: Columns of a roster file under their printed names; the first one has none.
FILE_HEADER = {"idx": "", "ref": REF_HEADER, "parent": "Родитель", "name": "Наименование", "okpo": "КодПоОКПО", "inn": INN_HEADER}
LARGEST_INN = 999_999_999_999


def _typed(inn: str) -> Column:
    """The value of a taxpayer number that somebody typed: digits that make 1 to 12 places; else null."""
    value = digits_integer(trim_spaces(inn))
    return F.when(value.between(1, LARGEST_INN), value)


def repaired(roster: DataFrame, companies: DataFrame) -> DataFrame:
    """Every roster row with its outcome and the taxpayer number it may be loaded with.

    A missing number is taken from the companies of the same name, if they have a single one and no
    roster row has it.  outcome is the first that applies: ``bad_ref`` (reference empty or too long),
    ``bad_inn`` (neither a number nor missing), ``no_inn`` (none to take), ``repeated`` (a later row has
    the number), ``filled_in``, ``kept`` and ``rewritten`` (with leading zeros to 10 or 12 digits).
    Of rows that share a line number and a taxpayer number, one counts as the later one.
    Columns: those of the roster, with ``inn`` null unless the row can be loaded, and outcome."""
    name = normalised_name("name")
    known = companies.select(name.alias("key"), _typed("inn").alias("value")).where(F.col("value").isNotNull() & ~is_blank("key")) \
        .groupBy("key").agg(F.min("value").alias("taken"), F.max("value").alias("greatest")).where("taken = greatest").select("key", "taken")
    free = known.join(roster.select(_typed("inn").alias("taken")).where("taken is not null"), "taken", "left_anti")
    missing = is_blank("inn") | F.coalesce(trim_spaces("inn").rlike(r"^0+\z"), F.lit(False))
    # Only rows without a number look for their name, so frequent names of other rows are no burden.
    rows = roster.withColumns({"typed": _typed("inn"), "missing": missing, "key": F.when(missing, name)}).join(free, "key", "left") \
        .withColumn("value", F.coalesce("typed", "taken"))
    bad = F.when(F.col("ref").isNull() | (F.length("ref") == 0) | (F.length("ref") > MAX_REF_LENGTH), "bad_ref") \
        .when(F.col("typed").isNull() & ~F.col("missing"), "bad_inn").when(F.col("value").isNull(), "no_inn")
    copy = F.row_number().over(Window.partitionBy("line_no").orderBy(*[c for c in roster.columns if c != "line_no"]))
    rows = rows.withColumns({"bad": bad, "place": F.struct("line_no", copy.alias("copy"))})
    latest = rows.where("bad is null").groupBy("value").agg(F.max("place").alias("latest"))
    text = F.lpad(F.col("value").cast("string"), F.when(F.col("value") < 10**10, 10).otherwise(12), F.lit("0"))
    outcome = F.when(F.col("bad").isNotNull(), F.col("bad")).when(F.col("place") < F.col("latest"), "repeated") \
        .when(F.col("missing"), "filled_in").when(trim_spaces("inn") == text, "kept").otherwise("rewritten")
    judged = rows.join(latest, "value", "left").withColumn("outcome", outcome)
    loadable = F.when(F.col("outcome").isin("filled_in", "kept", "rewritten"), text)
    return judged.select(*[loadable.alias(c) if c == "inn" else c for c in roster.columns], "outcome")


def publish_roster(rows: DataFrame, target: str) -> None:
    """Write roster rows as the roster file ``target``, in the order of their line numbers.

    The file is written beside its place, read back and moved there only if the strict load accepts
    what it holds; otherwise an existing target stays as it was and the job fails."""
    spark = rows.sparkSession
    staged = f"{target}.{uuid.uuid4().hex[:12]}"
    place, files = hadoop_path(spark, staged)
    write_minimal_csv(rows.orderBy("line_no").select(*FILE_HEADER), staged, header=list(FILE_HEADER.values()))
    try:
        broken = roster_violations(roster_by_name(csv_records(read_roster_lines(spark, staged)))).count()
        if broken:
            raise ValueError(f"the roster breaks its load rules {broken} times")
        move_file(spark, place, hadoop_path(spark, target)[0], True)
    finally:
        files.delete(place, False)
