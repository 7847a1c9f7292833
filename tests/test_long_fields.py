"""Roster lines with long, quoted and badly quoted fields, and taxpayer numbers with hidden characters."""

from pyspark.sql import functions as F

from formtally.functions import inn
from formtally.operators.roster import split_csv_line


def fields(spark, *lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    return [r["f"] for r in df.select("n", split_csv_line(F.col("line")).alias("f")).orderBy("n").collect()]


def test_long_quoted_fields(spark):
    long, quotes = "x,y " * 25_000, 'a"' * 10_000
    doubled = quotes.replace('"', '""')
    assert fields(spark, f'1,"{long}",2', f'1,"{doubled}",2') == [["1", long, "2"], ["1", quotes, "2"]]


def test_quotes_in_every_place(spark):
    got = fields(spark, '"a""b","",c', '""""', '"""a"""', 'OOO "A, B",5', ",,", "", '"a,b","c"')
    assert got == [['a"b', "", "c"], ['"'], ['"a"'], ['OOO "A', ' B"', "5"], ["", "", ""], [""], ["a,b", "c"]]


def test_inn_with_final_line_feed_is_no_integer(spark):
    df = spark.createDataFrame([("7707083893\n",), ("7707083893",)], "inn string")
    row = df.select(inn.strict_integer("inn"), inn.inn_format_ok("inn"), inn.is_all_digits("inn")).collect()
    assert [tuple(r) for r in row] == [(None, False, False), (7707083893, True, True)]
