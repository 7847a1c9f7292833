"""Period arithmetic: report labels, calendar quarters and the quarter spine.

Form ``period`` is a date.  Quarterly forms are normally dated on the first day
of a quarter's last month, so the report label comes from the month alone:
months 3, 6, 9 and 12 become Q1..Q4 on any day, and every other month gets no
label (NULL).  This is deliberately *not* the calendar quarter, which is used
only for window bounds and the quarter grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_LABELS = ("Q1", "Q2", "Q3", "Q4")

DENSE_DEFAULT_START = dt.date(2019, 3, 1)
"""Start of the dense report window when no start is given."""

KEYED_DEFAULT_GRID_START = dt.date(2022, 1, 1)
"""First grid date of the keyed report when no start is given."""


def report_year(period: Column | str) -> Column:
    """Calendar year of a period date, as a 64-bit integer."""
    return F.year(period).cast("long")


def report_label(period: Column | str) -> Column:
    """Quarter label of a quarter-end month (3, 6, 9, 12); NULL for any other month."""
    month = F.month(period)
    return (
        F.when(month == 3, F.lit("Q1"))
        .when(month == 6, F.lit("Q2"))
        .when(month == 9, F.lit("Q3"))
        .when(month == 12, F.lit("Q4"))
    )


def calendar_label(day: Column | str) -> Column:
    """Ordinary calendar quarter of any date: ``Q`` plus 1..4."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def quarter_number(label: Column | str) -> Column:
    """1..4 from a ``Qn`` label."""
    return F.substring(F.col(label) if isinstance(label, str) else label, 2, 1).cast("int")


def quarter_ordinal(year: Column | str, label: Column | str) -> Column:
    """A running quarter number (year * 4 + quarter - 1) for ordering and lags."""
    year = F.col(year) if isinstance(year, str) else year
    return year * 4 + quarter_number(label) - 1


def quarter_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def quarter_last_month(day: dt.date) -> dt.date:
    """First day of the last month of the calendar quarter holding ``day``."""
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 3, 1)


def parse_bound(value: str | dt.date | None) -> dt.date | None:
    """Window bound from a parameter; unset and empty mean no bound."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if not text:
        return None
    return dt.date.fromisoformat(text)


def spine_column(start: dt.date, end: dt.date) -> Column:
    """Array of ``struct(year, label)``: every calendar quarter from start's to end's, both
    included, in time order; empty when end's quarter precedes start's."""
    first, last = quarter_start(start), quarter_start(end)
    element = "struct<year:bigint,label:string>"
    if last < first:
        return F.array().cast(f"array<{element}>")
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 3 MONTHS"))
    return F.transform(
        days,
        lambda d: F.struct(F.year(d).cast("long").alias("year"), calendar_label(d).alias("label")),
    )


def in_window(period: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= period < end`` on the raw period date; a missing bound is no bound."""
    period = F.col(period) if isinstance(period, str) else period
    cond = F.lit(True)
    if start is not None:
        cond = cond & (period >= F.lit(start))
    if end is not None:
        cond = cond & (period < F.lit(end))
    return cond
