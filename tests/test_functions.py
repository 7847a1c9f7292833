"""Column expressions: INN readings, period labels, value text and CSV fields."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formtally.functions import inn, periods


def values(spark, data, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_integer(spark):
    data = ["0274000002", "12ab", "abc", None, "  -15x", "+7", "", "\t42", "99999999999999999999999"]
    got = values(spark, data, inn.lenient_integer)
    assert got == [274000002, 12, 0, None, -15, 7, 0, 42, 9223372036854775807]


def test_strict_integer(spark):
    data = ["0274000002", " 12", "12 ", "1e3", "-5", "+5", "", None, "99999999999999999999"]
    assert values(spark, data, inn.strict_integer) == [274000002, None, None, None, -5, 5, None, None, None]


def test_blank(spark):
    data = ["", " ", "\t\n", "x", " 1 ", None]
    assert values(spark, data, inn.is_blank) == [True, True, True, False, False, True]


def test_checksum(spark):
    # Made-up numbers: 1234567894 and 123456789047 carry valid check digits, the others do not.
    data = ["1234567894", "1234567895", "123456789047", "123456789040", "12345678", None, " 1234567894"]
    ok = values(spark, data, lambda c: inn.inn_format_ok(c) & inn.inn_checksum_ok(c))
    assert ok == [True, False, True, False, False, False, False]


def test_report_label_uses_month_not_quarter(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 12, 15), dt.date(2024, 1, 1)]
    assert values(spark, days, periods.report_label, "x date") == ["Q1", "Q1", None, "Q4", None]
    assert values(spark, days, periods.calendar_label, "x date") == ["Q1", "Q1", "Q2", "Q4", "Q1"]


def test_spine(spark):
    row = spark.range(1).select(periods.spine_column(dt.date(2023, 3, 1), dt.date(2024, 12, 1)).alias("s")).first()
    assert [(q["year"], q["label"]) for q in row["s"]] == [
        (2023, "Q1"), (2023, "Q2"), (2023, "Q3"), (2023, "Q4"),
        (2024, "Q1"), (2024, "Q2"), (2024, "Q3"), (2024, "Q4"),
    ]
    empty = spark.range(1).select(periods.spine_column(dt.date(2024, 6, 1), dt.date(2024, 3, 1)).alias("s")).first()
    assert empty["s"] == []


def test_default_windows():
    from formtally.plans.windows import dense_window, keyed_window

    w = dense_window("", None, as_of=dt.date(2026, 1, 15))
    assert (w.filter_start, w.filter_end) == (dt.date(2019, 3, 1), dt.date(2026, 3, 1))
    k = keyed_window("2021-06-01", "", as_of=dt.date(2026, 1, 15))
    assert (k.filter_start, k.filter_end, k.grid_end) == (dt.date(2021, 6, 1), None, dt.date(2026, 1, 15))
    assert keyed_window(None, None, as_of="2026-01-15").grid_start == dt.date(2022, 1, 1)
    with pytest.raises(ValueError):
        dense_window("2024-03-01", None)
