"""The keyed report kept as a table and brought up to date from newly arrived rows.

Each run takes the form rows whose ``created_at`` lies after the last committed high-water mark and at or
before the run's cutoff.  It adds their field sums to the stored sums of their companies, finds the
references that those companies belong to, computes the report cells of these references anew from the
sums, and replaces them in the report table.  Only buckets that hold touched companies or references are
read and written, and one commit makes sums, cells and the new mark visible together.

Cells are kept without the grid around them: reading the report fills the grid up to any run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.catalog import ANNUAL_FORMS, CATALOG_B, FORM_RANK, FORMS, Catalog
from formtally.functions.inn import strict_integer
from formtally.functions.periods import in_window, report_label
from formtally.operators import roster as R
from formtally.operators.rollup import attach_company, field_sums, metric_array, metric_columns
from formtally.plans import reports
from formtally.plans.windows import keyed_window
from formtally.session import fresh_dir
from formtally.sources.buckets import BucketStore, merge_sums
from formtally.sources.tables import Tables

MARK_FORMAT = "%Y%m%dT%H%M%S.%f"
SUM_KEYS = ["companyId", "period", "year"]
CELLS = "report-cells"
CELL_SCHEMA = "ref string, name string, inn bigint, year bigint, label string, form string, metrics array<double>"


def _new_sums(tables: Tables, form: str, after: str | None, upto: dt.datetime, start: dt.date | None, catalog: Catalog) -> DataFrame:
    """Field sums of the rows that arrived between two marks."""
    rows = tables.form(form).where(in_window("period", start, None) & (F.col("created_at") <= F.lit(upto)))
    if after is not None:
        rows = rows.where(F.col("created_at") > F.lit(dt.datetime.strptime(after, MARK_FORMAT)))
    # The annual form has no label to check, and its sums no period.
    sums = field_sums(rows, form, catalog)
    path = fresh_dir(rows.sparkSession, f"new-sums-{form}")
    sums.write.parquet(path)
    return rows.sparkSession.read.schema(sums.schema).parquet(path)


def _touched(tables: Tables, sums: dict[str, DataFrame]) -> DataFrame:
    """Registered companies with new rows (companyId).  Fails if one of them has a non-integer INN or a
    quarterly row outside a quarter-end month."""
    parts = [rows.select("companyId", (F.lit(form not in ANNUAL_FORMS) & report_label("period").isNull()).alias("off_month"))
             for form, rows in sums.items()]
    known = attach_company(parts[0].unionByName(parts[1]).unionByName(parts[2]), tables.companies)
    bad = known.where(strict_integer("inn").isNull() | F.col("off_month")).limit(1).count()
    if bad:
        raise ValueError("new rows break the keyed report's input rules")
    return known.select("companyId").distinct()


def run_increment(spark: SparkSession, tables: Tables, roster: DataFrame, path: str, upto: dt.datetime,
                  start=None, catalog: Catalog = CATALOG_B) -> str:
    """Bring the report table at ``path`` up to the rows that arrived by ``upto``.  Returns the committed mark.

    A cutoff that is not after the mark changes nothing.  ``start`` is the report's first period date and
    must be the same in every run."""
    store, mark = BucketStore(spark, path), upto.strftime(MARK_FORMAT)
    record = store.record()
    if record.mark is not None and record.mark >= mark:
        return record.mark
    first = keyed_window(start, None, upto.date()).filter_start
    sums = {form: _new_sums(tables, form, record.mark, upto, first, catalog) for form in FORMS}
    touched = _touched(tables, sums)
    for form in FORMS:
        record = merge_sums(store, record, f"sums-{form}", sums[form], SUM_KEYS)

    register = R.keyed_roster(roster).select("inn", "ref")
    platform = tables.companies.select(F.col("id").alias("companyId"), strict_integer("inn").alias("inn"))
    refs = touched.join(platform, "companyId").join(register, "inn").select("ref").distinct()
    affected = platform.join(register.join(refs, "ref", "left_semi"), "inn").select("companyId")
    buckets = store.buckets_of(affected, "companyId")
    parts = []
    for form in FORMS:
        kept = store.read(record, f"sums-{form}", sums[form].schema, buckets).join(affected, "companyId", "left_semi")
        label = F.lit("Q4") if form in ANNUAL_FORMS else report_label("period")
        metrics = kept.select(*SUM_KEYS, label.alias("label"), *metric_columns(catalog, form))
        parts.append(attach_company(metrics, tables.companies).select(
            F.lit(form).alias("form"), F.lit(FORM_RANK[form]).alias("form_rank"), "companyId", "name",
            strict_integer("inn").alias("inn"), "period", "year", "label", metric_array(catalog, form).alias("metrics")))
    rows, chosen = reports.choose_keyed(parts[0].unionByName(parts[1]).unionByName(parts[2]), register)
    cells = reports.last_value_cells(rows, ["ref", "year", "label"]).join(chosen, "ref")

    schema = spark.createDataFrame([], CELL_SCHEMA).schema
    changed = store.buckets_of(refs, "ref")
    if changed:
        others = store.read(record, CELLS, schema, changed).join(refs, "ref", "left_anti")
        record = store.write(record, CELLS, others.unionByName(cells.select(schema.names)), "ref", changed)
    store.commit(record, mark)
    return mark


def read_report(spark: SparkSession, path: str, start=None, end=None, as_of=None, catalog: Catalog = CATALOG_B) -> DataFrame:
    """The committed report, its grid filled for the given window."""
    store = BucketStore(spark, path)
    cells = store.read(store.record(), CELLS, spark.createDataFrame([], CELL_SCHEMA).schema)
    return reports.keyed_from_cells(cells, keyed_window(start, end, as_of), catalog)


def arrival_cutoffs(tables: Tables, step_months: int = 12) -> list[dt.datetime]:
    """Cutoffs every ``step_months`` months covering all arrivals (first and last
    arrival read with one small aggregate)."""
    spans = None
    for form in FORMS:
        part = tables.form(form).select("created_at")
        spans = part if spans is None else spans.unionByName(part)
    first, last = spans.agg(F.min("created_at"), F.max("created_at")).first()
    cuts, year, month = [], first.year, first.month
    while True:
        month += step_months
        year, month = year + (month - 1) // 12, (month - 1) % 12 + 1
        cut = dt.datetime(year, month, 1)
        cuts.append(cut)
        if cut > last.replace(tzinfo=None):
            return cuts
