"""The three company reports, each one lazy DataFrame plan.

* **dense** (catalog A): roster companies x quarters x 31 metrics over a window,
  zero-filled; a cell repeated in the data gives repeated rows.
* **keyed** (catalog B): exactly one row per roster reference, quarter and
  metric, with first/last-wins rules for repeated keys.
* **sparse** (catalog A): every reported company period, no date filter, NULL
  sums kept, limited to a strictly loaded roster.

Plan shape.  Forms are summed per company and period first (partial
aggregation absorbs hot companies), joined to the register at that grain, and
kept *wide*: one row per company period with the form's metrics packed in an
array.  Roster matching, first/last-wins choices and the grid join all run at
this company-quarter grain; the rows are melted into metrics only at the end,
so the shuffles carry 23-33x fewer rows than a long-table plan.  The grid is
generated per active company with ``explode`` over the window's quarters and
the three forms, so no join is needed to build it.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.catalog import CATALOG_A, CATALOG_B, FORMS, REPORT_COLUMNS, Catalog
from formtally.functions.inn import guarded, lenient_integer, strict_integer
from formtally.functions.periods import in_window, report_label, spine_column
from formtally.operators import roster as R
from formtally.operators.rollup import company_sums, melt, metric_array, unpacked, zero_metrics
from formtally.plans.windows import Window, dense_window, keyed_window
from formtally.sources.tables import Tables


def wide_rows(tables: Tables, catalog: Catalog, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Per-form company sums of all three forms in one frame.

    Columns: form, form_rank, companyId, name, inn (text), period, year, label,
    metrics (array<double> in catalog order)."""
    parts = []
    for form in FORMS:
        sums = company_sums(tables.form(form), tables.companies, form, catalog, start, end)
        parts.append(sums.select(
            "form", "form_rank", "companyId", "name", "inn", "period", "year", "label",
            metric_array(catalog, form).alias("metrics"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def strict_company_inn(tables: Tables, start: dt.date | None, end: dt.date | None) -> "F.Column":
    """Company INN as an integer; the job fails when any company with a form row in
    ``start <= period < end`` has a NULL or non-integer INN.

    The check reads only the forms' companyId and period columns and the few
    companies with a malformed INN, before any narrowing to the roster."""
    filers = None
    for form in FORMS:
        ids = tables.form(form).where(in_window("period", start, end)).select("companyId").distinct()
        filers = ids if filers is None else filers.unionByName(ids)
    malformed = tables.companies.where(strict_integer("inn").isNull())
    bad = malformed.join(filers, malformed["id"] == filers["companyId"], "left_semi") \
        .agg(F.count(F.lit(1))).scalar()
    return guarded(strict_integer("inn"), bad, "company INN is not an integer")


def _grid(blocks: DataFrame, window: Window) -> DataFrame:
    """Each block (a company or reference) x every grid quarter x every form."""
    quarters = blocks.withColumn("q", F.explode(spine_column(window.grid_start, window.grid_end)))
    return quarters.select(
        *[c for c in blocks.columns],
        F.col("q.year").alias("year"),
        F.col("q.label").alias("label"),
        F.explode(F.array(*[F.lit(f) for f in FORMS])).alias("form"),
    )


def _explode_cells(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Melt the packed metrics of each grid row; an empty cell gives zeros."""
    filled = df.withColumn("metrics", F.coalesce(F.col("metrics"), zero_metrics(catalog, F.col("form"))))
    return unpacked(filled, catalog).select(
        "ref", "name", "inn", "year", "label", "metric", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def _dense_wide(tables: Tables, window: Window, catalog: Catalog) -> DataFrame:
    return wide_rows(tables, catalog, window.filter_start, window.filter_end).withColumn(
        "inn", strict_company_inn(tables, window.filter_start, window.filter_end)
    )


def _active(wide: DataFrame, roster: DataFrame) -> DataFrame:
    register = R.dense_roster(roster)
    return (
        wide.select("name", "inn").distinct()
        .join(register, "inn")
        .select("ref", "name", "inn")
        .distinct()
    )


def dense_active(tables: Tables, roster: DataFrame, window: Window, catalog: Catalog = CATALOG_A) -> DataFrame:
    """Roster companies that get a block in the dense report: distinct (ref, name, INN)
    of companies with any form row in the window whose INN is a roster INN."""
    return _active(_dense_wide(tables, window, catalog), roster)


def melted(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Report rows from packed cells (ref, name, inn, year, label, form, metrics)."""
    return _explode_cells(cells, catalog).select(*REPORT_COLUMNS)


def report_dense(tables: Tables, roster: DataFrame, start=None, end=None, as_of=None,
                 catalog: Catalog = CATALOG_A) -> DataFrame:
    """Dense report: roster companies' metrics per quarter over a window, zero-filled.

    ``roster`` needs ``ref, inn`` text columns.  Form rows with
    ``start <= period < end`` are summed; the job fails if any summed company's INN
    is not a plain integer (checked before narrowing to the roster).  Active
    companies are distinct (ref, name, INN) whose INN equals a roster INN.  Each
    cell of active x quarters x metrics yields one row per matching sum (name NULL-
    safe, INN, year, label), else one zero row.  Columns: ref, name, inn, year,
    label, metric, value."""
    return melted(dense_cells(tables, roster, start, end, as_of, catalog), catalog)


def dense_cells(tables: Tables, roster: DataFrame, start=None, end=None, as_of=None,
                catalog: Catalog = CATALOG_A) -> DataFrame:
    """The dense report before its metrics are melted: one row per company, quarter, form and matching sum,
    with the metrics packed in an array, NULL for an empty cell."""
    window = dense_window(start, end, as_of)
    wide = _dense_wide(tables, window, catalog)
    active = _active(wide, roster)
    grid = _grid(active, window)
    sums = wide.select(
        F.col("name").alias("s_name"), F.col("inn").alias("s_inn"), F.col("year").alias("s_year"),
        F.col("label").alias("s_label"), F.col("form").alias("s_form"), "metrics",
    )
    return grid.join(
        sums,
        grid["name"].eqNullSafe(sums["s_name"])
        & (grid["inn"] == sums["s_inn"])
        & (grid["year"] == sums["s_year"])
        & (grid["label"] == sums["s_label"])
        & (grid["form"] == sums["s_form"]),
        "left",
    ).select("ref", "name", "inn", "year", "label", "form", "metrics")


def keyed_wide(tables: Tables, window: Window, catalog: Catalog = CATALOG_B) -> DataFrame:
    """Company sums in the window with the keyed report's checks attached: the job fails
    on a non-integer company INN or on a quarterly row outside a quarter-end month."""
    wide = wide_rows(tables, catalog, window.filter_start, window.filter_end)
    off_month = None
    for form in ("RA", "OZ"):
        rows = tables.form(form).where(
            in_window("period", window.filter_start, window.filter_end) & report_label("period").isNull()
        ).select("companyId").distinct()
        off_month = rows if off_month is None else off_month.unionByName(rows)
    registered = off_month.join(
        tables.companies, off_month["companyId"] == tables.companies["id"], "left_semi"
    )
    off_count = registered.agg(F.count(F.lit(1))).scalar()
    return wide.withColumn(
        "inn", strict_company_inn(tables, window.filter_start, window.filter_end)
    ).withColumn(
        "label", guarded(F.col("label"), off_count, "quarterly form row outside a quarter-end month")
    )


def choose_keyed(wide: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match wide sums (integer ``inn``) to the keyed roster (``inn, ref``) and pick each
    reference's company.

    Returns (rows, chosen): ``rows`` are wide sums (with ref) under the INN chosen
    for their ref; ``chosen`` holds one (ref, name, inn) per reference reached, from
    its row with the least (form rank, companyId)."""
    candidates = wide.join(register, "inn")
    chosen = (
        candidates.groupBy("ref")
        .agg(F.min(F.struct("form_rank", "companyId", "name", "inn")).alias("c"))
        .select("ref", F.col("c.name").alias("name"), F.col("c.inn").alias("inn"))
    )
    rows = candidates.join(chosen.select("ref", "inn"), ["ref", "inn"], "left_semi")
    return rows, chosen


def keyed_candidates(tables: Tables, roster: DataFrame, window: Window,
                     catalog: Catalog = CATALOG_B, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """``choose_keyed`` over the window's company sums and the keyed roster.

    ``strict=False`` skips the report's input checks: companies without an integer
    INN simply match no roster entry."""
    register = R.keyed_roster(roster).select("inn", "ref")
    if strict:
        wide = keyed_wide(tables, window, catalog)
    else:
        wide = wide_rows(tables, catalog, window.filter_start, window.filter_end) \
            .withColumn("inn", strict_integer("inn"))
    return choose_keyed(wide, register)


def _keyed_cells(rows: DataFrame, chosen: DataFrame, window: Window) -> DataFrame:
    return _on_grid(chosen, last_value_cells(rows, ["ref", "year", "label"]), window)


def _on_grid(chosen: DataFrame, cells: DataFrame, window: Window) -> DataFrame:
    return _grid(chosen, window).join(cells, ["ref", "year", "label", "form"], "left")


def keyed_from_cells(cells: DataFrame, window: Window, catalog: Catalog = CATALOG_B) -> DataFrame:
    """The keyed report from kept cells (ref, name, inn, year, label, form, metrics), at least one for each reference."""
    chosen = cells.select("ref", "name", "inn").distinct()
    return _explode_cells(_on_grid(chosen, cells.drop("name", "inn"), window), catalog).select(*REPORT_COLUMNS)


def keyed_cells(rows: DataFrame, chosen: DataFrame, window: Window, catalog: Catalog = CATALOG_B) -> DataFrame:
    """The keyed report before its metrics are melted: one row per reference, quarter and form, with the
    metrics packed in an array and 0 for missing values."""
    metrics = F.coalesce(F.col("metrics"), zero_metrics(catalog, F.col("form")))
    filled = F.transform(metrics, lambda value: F.coalesce(value, F.lit(0.0)))
    return _keyed_cells(rows, chosen, window).withColumn("metrics", filled)


def last_value_cells(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key`` and form, the packed metrics of the row with the greatest (companyId,
    period date): the last contributing group wins, even when its sums are NULL."""
    picked = rows.groupBy(*key, "form").agg(F.max(F.struct("companyId", "period", "metrics")).alias("p"))
    return picked.select(*key, "form", F.col("p.metrics").alias("metrics"))


def report_keyed(tables: Tables, roster: DataFrame, start=None, end=None, as_of=None,
                 catalog: Catalog = CATALOG_B) -> DataFrame:
    """Keyed report: exactly one row per roster reference, quarter and metric.

    Roster: blank INNs dropped, INNs must be integers, refs canonical when all are
    integers, the latest entry per INN wins.  A reference shows the name and INN of
    its row with the least (form rank, companyId) and drops its rows under other
    INNs; a cell takes the value of its row with the greatest (companyId, period
    date).  Missing or NULL values are 0.  The job fails on a non-integer company
    INN or a quarterly row outside a quarter-end month.  Columns: ref, name, inn,
    year, label, metric, value."""
    return melted(packed_keyed(tables, roster, start, end, as_of, catalog), catalog)


def packed_keyed(tables: Tables, roster: DataFrame, start=None, end=None, as_of=None,
                 catalog: Catalog = CATALOG_B) -> DataFrame:
    """The keyed report before its metrics are melted: one row per reference, quarter and form, with the
    metrics packed in an array, NULL for an empty cell."""
    window = keyed_window(start, end, as_of)
    return _keyed_cells(*keyed_candidates(tables, roster, window, catalog), window) \
        .select("ref", "name", "inn", "year", "label", "form", "metrics")


def sparse_cells(tables: Tables, roster: DataFrame, catalog: Catalog = CATALOG_A,
                 load: Callable[[DataFrame], DataFrame] = R.strictly_loaded) -> DataFrame:
    """The sparse report before its metrics are melted, with ``companyId`` kept for the file order.

    ``load`` turns the roster (``ref, inn`` text) into (ref, inn bigint) and fails the job
    before any output when its rules are broken.  No date filter; sums per company and period date (RA, OZ) or year
    (RCP, Q4), NULL kept, NULL label for off months.  Company INN is read
    leniently (integer prefix, else 0) and matched to the roster INN."""
    register = load(roster)
    wide = wide_rows(tables, catalog, None, None).withColumn("inn", lenient_integer("inn"))
    return wide.join(register, "inn").select("companyId", "ref", "name", "inn", "year", "label", "form", "metrics")


def sparse_rows(tables: Tables, roster: DataFrame, catalog: Catalog = CATALOG_A,
                load: Callable[[DataFrame], DataFrame] = R.strictly_loaded) -> DataFrame:
    """Sparse report rows with ``companyId`` kept for the file order."""
    return unpacked(sparse_cells(tables, roster, catalog, load), catalog).drop("form")


def report_sparse(tables: Tables, roster: DataFrame, catalog: Catalog = CATALOG_A) -> DataFrame:
    """Sparse report: every reported company period of roster companies, NULLs kept.
    Columns: ref, name, inn, year, label, metric, value."""
    return sparse_rows(tables, roster, catalog).select(*REPORT_COLUMNS)


def metric_long(tables: Tables, catalog: Catalog = CATALOG_A, start=None, end=None) -> DataFrame:
    """All form sums melted into one long table, NULL sums kept; bag union of the forms.
    Columns: form, companyId, name, inn, period, year, label, metric, value."""
    parts = []
    for form in (f for f in FORMS if catalog.for_form(f)):
        wide = company_sums(tables.form(form), tables.companies, form, catalog, start, end)
        ids = ["form", "companyId", "name", "inn", "period", "year", "label"]
        parts.append(melt(wide.select(*ids, *catalog.names(form)), ids, catalog.names(form)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
