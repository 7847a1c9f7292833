"""Form rollups: sum catalog metrics per company and period, then melt them.

Aggregation runs on the form table *before* the company join.  Partial
(map-side) aggregation collapses every company's rows per task, so a company
holding a large share of all rows costs one row per task and period instead of
a skewed shuffle partition, and the join to the register then runs at the
small (company, period) grain.  Sums stay ``decimal`` until the final cast to
double, so results do not depend on the order of addition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.catalog import ANNUAL_FORMS, FORM_RANK, FORMS, Catalog, Metric
from formtally.functions.periods import in_window, report_label, report_year


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cents_sql(field: str) -> str:
    return f"CAST({_quote(field)} * 100 AS BIGINT)"


def _double_sql(cents_sql: str) -> str:
    return f"CAST(CAST({cents_sql} AS DECIMAL(38,0)) / CAST(100 AS DECIMAL(3,0)) AS DOUBLE)"


def field_cents(field: str) -> Column:
    """A ``decimal(18,2)`` field as exact integer cents (bigint)."""
    return F.expr(_cents_sql(field))


def sum_cents(field: str) -> Column:
    """Exact sum of a two-decimal field as integer cents.

    A ``long`` sum runs in generated code about twice as fast as a wide decimal
    sum and is just as exact; with ANSI mode an overflow fails the job instead of
    wrapping."""
    return F.expr(f"sum({_cents_sql(field)})")


def cents_to_double(cents: Column) -> Column:
    """Integer cents as the double nearest to the exact decimal amount."""
    return (cents.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")).cast("double")


def _metric_expr(metric: Metric) -> Column:
    """A metric from ``sumN`` cent columns, as a double (one SQL expression)."""
    if len(metric.fields) == 1:
        cents = _quote(f"sum{metric.fields[0]}")
    else:
        cents = " + ".join(f"coalesce({_quote(f'sum{n}')}, CAST(0 AS BIGINT))" for n in metric.fields)
    return F.expr(_double_sql(f"({cents})"))


def metric_columns(catalog: Catalog, form: str) -> list[Column]:
    """The form's metrics (as doubles) from ``sumN`` field-sum columns."""
    return [_metric_expr(m).alias(m.name) for m in catalog.for_form(form)]


def field_sums(rows: DataFrame, form: str, catalog: Catalog) -> DataFrame:
    """Sum every field the catalog reads per company and period date (quarterly forms) or
    per company and year (annual form).  Columns: companyId, period, year, sumN..."""
    fields = sorted({n for m in catalog.for_form(form) for n in m.fields})
    sums = [sum_cents(f"field{n}").alias(f"sum{n}") for n in fields]
    if form in ANNUAL_FORMS:
        return rows.groupBy("companyId", report_year("period").alias("year")).agg(*sums) \
            .select("companyId", F.lit(None).cast("date").alias("period"), "year", *[f"sum{n}" for n in fields])
    return rows.groupBy("companyId", "period").agg(*sums) \
        .select("companyId", "period", report_year("period").alias("year"), *[f"sum{n}" for n in fields])


def check_catalog_columns(form_df: DataFrame, form: str, catalog: Catalog) -> None:
    """Fail when a field the catalog sums is not a column of the form table."""
    missing = sorted({f"field{n}" for m in catalog.for_form(form) for n in m.fields} - set(form_df.columns))
    if missing:
        raise ValueError(f"form {form} lacks catalog fields: {', '.join(missing)}")


def sum_form(
    form_df: DataFrame,
    form: str,
    catalog: Catalog,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Sum each metric of ``catalog`` over one form's rows.

    Quarterly forms are grouped per company and period date, the annual form per
    company and calendar year (label Q4).  A group whose inputs are all NULL sums
    to NULL, except for multi-field metrics, which add null-safe sums.  Rows are
    first limited to ``start <= period < end`` (missing bounds: no bound).

    Columns: companyId, period (NULL for the annual form), year, label, one
    double column per metric."""
    check_catalog_columns(form_df, form, catalog)
    metrics = catalog.for_form(form)
    fields = sorted({n for m in metrics for n in m.fields})
    rows = form_df
    if start is not None or end is not None:
        rows = rows.where(in_window("period", start, end))
    sums = [sum_cents(f"field{n}").alias(f"sum{n}") for n in fields]
    if form in ANNUAL_FORMS:
        grouped = rows.groupBy("companyId", report_year("period").alias("year")).agg(*sums)
        keys = [
            F.col("companyId"),
            F.lit(None).cast("date").alias("period"),
            F.col("year"),
            F.lit("Q4").alias("label"),
        ]
    else:
        grouped = rows.groupBy("companyId", "period").agg(*sums)
        keys = [
            F.col("companyId"),
            F.col("period"),
            report_year("period").alias("year"),
            report_label("period").alias("label"),
        ]
    return grouped.select(*keys, *[_metric_expr(m).alias(m.name) for m in metrics])


def attach_company(sums: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join to the company register: form groups of unknown companies drop out."""
    register = companies.select(F.col("id").alias("companyId"), "name", "inn")
    return sums.join(register, "companyId", "inner")


def company_sums(
    form_df: DataFrame,
    companies: DataFrame,
    form: str,
    catalog: Catalog,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """``sum_form`` joined to the register: companyId, name, inn, period, year, label, metrics."""
    sums = attach_company(sum_form(form_df, form, catalog, start, end), companies)
    return sums.select(
        "companyId", "name", "inn", "period", "year", "label", *catalog.names(form)
    ).withColumn("form", F.lit(form)).withColumn("form_rank", F.lit(FORM_RANK[form]))


def metric_array(catalog: Catalog, form: str) -> Column:
    """The form's metrics of one wide row as ``array<double>`` in catalog order.

    The names stay out of it: they would take several times the room of the values in every shuffle."""
    return F.expr(f"array({', '.join(f'CAST({_quote(name)} AS DOUBLE)' for name in catalog.names(form))})")


def _by_form(form_col: Column, value: Callable[[str], Column]) -> Column:
    expr = F
    for form in FORMS:
        expr = expr.when(form_col == form, value(form))
    return expr


def zero_metrics(catalog: Catalog, form_col: Column) -> Column:
    """All metrics of the form named in ``form_col`` with value 0 (an empty grid cell)."""
    return _by_form(form_col, lambda form: F.array_repeat(F.lit(0.0), len(catalog.names(form))))


def metric_at(catalog: Catalog, form_col: Column, at: Column) -> Column:
    """The name of the metric at a place (from 0) of the form's packed metrics."""
    return _by_form(form_col, lambda form: F.get(F.array(*[F.lit(name) for name in catalog.names(form)]), at))


def unpacked(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """One row for each value of the packed ``metrics``: the other columns, metric and value."""
    others = [c for c in cells.columns if c != "metrics"]
    placed = cells.select(*others, F.posexplode("metrics").alias("at", "value"))
    return placed.select(*others, metric_at(catalog, F.col("form"), F.col("at")).alias("metric"), "value")


def melt(wide: DataFrame, ids: list[str], metric_names: list[str]) -> DataFrame:
    """One ``(metric, value)`` row per metric column, NULL values kept."""
    return wide.unpivot(ids, metric_names, "metric", "value")
