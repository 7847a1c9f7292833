"""Runnable jobs: each takes a session and the folder of source tables and returns a
DataFrame (lazy unless the job's purpose is to write something first).

The scheduled parameters of the platform's reports live here: the sample window
of the quarterly export, the run date of the default-window runs and the start
of the open-window keyed export.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.catalog import CATALOG_A, CATALOG_B, DIFFERING_METRICS, FORMS, Catalog
from formtally.functions.inn import digits_integer, lenient_integer
from formtally.functions.periods import calendar_label, in_window, report_label, report_year, spine_column
from formtally.functions.text import float_literal, plain_decimal
from formtally.operators import control_chart, estimates, hierarchy, models, quality, sketches, trends
from formtally.operators import roster as R
from formtally.operators.completion import quarter_completion
from formtally.operators.nearest_names import unmatched_entries
from formtally.operators.numbering import renumbered
from formtally.operators.records import csv_records
from formtally.operators.rollup import cents_to_double, check_catalog_columns, company_sums, sum_cents, unpacked
from formtally.operators.roster_repair import publish_roster, repaired
from formtally.plans import incremental, reports
from formtally.plans.reconciliation import reconcile_values
from formtally.plans.restatements import restatements
from formtally.plans.windows import dense_window, keyed_window
from formtally.session import fresh_dir, work_dir
from formtally.sources import sinks, snapshot
from formtally.sources.tables import Tables, load_tables

SAMPLE_START = "2024-03-01"
SAMPLE_END = "2024-06-01"
RUN_DATE = dt.date(2026, 1, 15)
OPEN_WINDOW_START = "2021-06-01"
SPINE_START = "2023-03-01"
SPINE_END = "2024-12-01"


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return load_tables(spark, source_dir)


# ---- catalogs, labels, spine -------------------------------------------------------------

def metric_catalog(spark: SparkSession, source_dir: str, catalog: Catalog) -> DataFrame:
    """The catalog's metrics in report order with form and summed field(s); fails when a
    listed field is not a column of its form table."""
    t = _tables(spark, source_dir)
    for form in FORMS:
        check_catalog_columns(t.form(form), form, catalog)
    rows = [(i + 1, m.name, m.form, m.field_text) for i, m in enumerate(catalog.metrics)]
    return spark.createDataFrame(rows, "position int, metric string, form string, field string")


def metric_catalog_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_catalog(spark, source_dir, CATALOG_A)


def metric_catalog_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_catalog(spark, source_dir, CATALOG_B)


def quarter_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quarter_labels(_tables(spark, source_dir))


def quarter_spine(spark: SparkSession, source_dir: str, start: str = SPINE_START, end: str = SPINE_END) -> DataFrame:
    """Calendar quarters from start's to end's (both included) with the number of RA and OZ
    rows dated in each.  Columns: ordinal, year, label, form_rows."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    spine = spark.range(1).select(F.posexplode(spine_column(s, e)).alias("i", "q")).select(
        (F.col("i") + 1).cast("int").alias("ordinal"), F.col("q.year").alias("year"), F.col("q.label").alias("label")
    )
    t = _tables(spark, source_dir)
    lo = dt.date(s.year, 3 * ((s.month - 1) // 3) + 1, 1)
    rows = None
    for form in ("RA", "OZ"):
        part = t.form(form).where(F.col("period") >= F.lit(lo)).select("period")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy(F.year("period").cast("long").alias("year"), calendar_label("period").alias("label")) \
        .agg(F.count(F.lit(1)).alias("form_rows"))
    return spine.join(counts, ["year", "label"], "left").select(
        "ordinal", "year", "label", F.coalesce(F.col("form_rows"), F.lit(0)).alias("form_rows")
    )


# ---- rollups ---------------------------------------------------------------------------------

def _sums(spark, source_dir, form, catalog, annual=False) -> DataFrame:
    t = _tables(spark, source_dir)
    wide = company_sums(t.form(form), t.companies, form, catalog)
    head = ["companyId", "name", "inn"] + (["year", "label"] if annual else ["period", "year", "label"])
    return wide.select(*head, *catalog.names(form))


def quarterly_ra_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sums(spark, source_dir, "RA", CATALOG_A)


def quarterly_ra_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sums(spark, source_dir, "RA", CATALOG_B)


def quarterly_oz_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sums(spark, source_dir, "OZ", CATALOG_A)


def annual_rcp_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sums(spark, source_dir, "RCP", CATALOG_A, annual=True)


def annual_rcp_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sums(spark, source_dir, "RCP", CATALOG_B, annual=True)


def metric_long_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.metric_long(_tables(spark, source_dir), CATALOG_A)


def roster_matched_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog-A long rows with roster refs attached by lenient integer INN.
    Columns: ref, companyId, name, inn, form, period, year, label, metric, value."""
    t = _tables(spark, source_dir)
    wide = reports.wide_rows(t, CATALOG_A, None, None).withColumn("inn", lenient_integer("inn"))
    listed = R.integer_roster(t.roster).select("ref", "inn")
    return unpacked(wide.join(listed, "inn"), CATALOG_A).select(
        "ref", "companyId", "name", "inn", "form", "period", "year", "label", "metric", "value")


def last_value_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog-B cells per integer INN, quarter and metric: the value of the contributing
    group with the greatest (companyId, period date).  Columns: inn, year, label, metric, value."""
    t = _tables(spark, source_dir)
    wide = reports.wide_rows(t, CATALOG_B, None, None).withColumn("inn", digits_integer("inn")) \
        .where(F.col("inn").isNotNull() & F.col("label").isNotNull())
    cells = reports.last_value_cells(wide, ["inn", "year", "label"])
    return unpacked(cells, CATALOG_B).select("inn", "year", "label", "metric", "value")


def catalog_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return trends.catalog_difference(
        reports.metric_long(t, CATALOG_A.only(DIFFERING_METRICS)), reports.metric_long(t, CATALOG_B.only(DIFFERING_METRICS)),
        DIFFERING_METRICS,
    )


# ---- reports ------------------------------------------------------------------------------

def _target(spark: SparkSession, name: str) -> str:
    """Where a report goes that was given no target: the same file each time."""
    return f"{work_dir(spark)}/exports/{name}.csv"


def _computed(report: DataFrame) -> DataFrame:
    """The rows of ``report`` computed once, for whoever reads them several times."""
    path = fresh_dir(report.sparkSession, "report-rows")
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def _exported(report: DataFrame, export: Callable[[DataFrame, str], None], target: str) -> DataFrame:
    """Compute ``report``, write it as the CSV file ``target`` and return its rows."""
    rows = _computed(report)
    export(rows, target)
    return rows


def _dense(spark: SparkSession, source_dir: str, start: str | None, end: str | None) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.report_dense(t, R.roster_by_name(t.roster_lines), start, end, as_of=RUN_DATE)


def _packed_keyed(spark: SparkSession, source_dir: str, start: str | None, end: str | None) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.packed_keyed(t, R.roster_by_name(t.roster_lines), start, end, as_of=RUN_DATE)


def _melted_keyed(cells: DataFrame) -> DataFrame:
    return reports.melted(cells, CATALOG_B)


def _keyed(spark: SparkSession, source_dir: str, start: str | None, end: str | None) -> DataFrame:
    return _melted_keyed(_packed_keyed(spark, source_dir, start, end))


def _export_keyed(cells: DataFrame, target: str) -> None:
    sinks.export_keyed_report(cells, target, unpack=_melted_keyed)


def report_dense(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The dense report of the sample window, written as one CSV file from the raw roster file."""
    return _exported(_dense(spark, source_dir, SAMPLE_START, SAMPLE_END), sinks.export_dense_report, target or _target(spark, "report-dense"))


def report_dense_default_window(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The dense report of the default window before the run date, written as one CSV file."""
    return _exported(_dense(spark, source_dir, None, None), sinks.export_dense_report, target or _target(spark, "report-dense-default"))


def report_keyed(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The keyed report of the sample window, written as one CSV file from the raw roster file."""
    cells = _packed_keyed(spark, source_dir, SAMPLE_START, SAMPLE_END)
    return _melted_keyed(_exported(cells, _export_keyed, target or _target(spark, "report-keyed")))


def report_keyed_open_window(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The keyed report from the open window's start to the run date, written as one CSV file."""
    cells = _packed_keyed(spark, source_dir, OPEN_WINDOW_START, None)
    return _melted_keyed(_exported(cells, _export_keyed, target or _target(spark, "report-keyed-open")))


def report_export_run(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The whole scheduled export: copy the platform's tables to a snapshot, compute the open-window
    keyed report from it and the raw roster file, write it as one CSV file and read that file back.

    Quoted roster fields may hold line breaks.  Columns: record_no (0 is the header), record."""
    target = target or _target(spark, "scheduled-report")
    copied = fresh_dir(spark, "snapshot")
    snapshot.write_snapshots(snapshot.platform_tables(spark, source_dir), copied)
    roster = R.roster_by_name(csv_records(_tables(spark, source_dir).roster_lines))
    cells = reports.packed_keyed(load_tables(spark, copied), roster, OPEN_WINDOW_START, None, as_of=RUN_DATE)
    _exported(cells, _export_keyed, target)
    written = csv_records(sinks.read_lines(target, spark).withColumn("line_no", F.monotonically_increasing_id()))
    return renumbered(written, "line_no", "record_no").select("record_no", F.col("line").alias("record"))


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures of last year's open-window keyed report that later submissions have changed."""
    t = _tables(spark, source_dir)
    return restatements(t, t.roster, OPEN_WINDOW_START, RUN_DATE.replace(year=RUN_DATE.year - 1), RUN_DATE)


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What becomes of every submitted value in the dense default-window report."""
    t = _tables(spark, source_dir)
    return reconcile_values(t, t.roster, as_of=RUN_DATE)


def _sparse(cells: DataFrame, target: str | None) -> DataFrame:
    def melted(packed: DataFrame) -> DataFrame:
        return unpacked(packed, CATALOG_A)

    target = target or _target(cells.sparkSession, f"report-sparse-{uuid.uuid4().hex[:12]}")
    rows = _exported(cells, lambda packed, path: sinks.export_sparse_report(packed, path, unpack=melted), target)
    return melted(rows).select(*reports.REPORT_COLUMNS)


def report_sparse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The sparse report, written as one fully quoted CSV file, which must not exist.

    The roster to load is the latest entry of each INN; one that breaks a load rule fails the job."""
    t = _tables(spark, source_dir)
    entries = roster_last_entry(spark, source_dir).withColumn("inn", F.col("inn").cast("string"))
    return _sparse(reports.sparse_cells(t, entries), target)


def report_sparse_lenient_roster(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The sparse report from the raw roster file, whose entries without an INN are skipped."""
    t = _tables(spark, source_dir)
    return _sparse(reports.sparse_cells(t, R.roster_by_position(t.roster_lines), load=R.leniently_loaded), target)


def active_companies_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.dense_active(t, t.roster, dense_window(SAMPLE_START, SAMPLE_END))


def active_companies_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    _, chosen = reports.keyed_candidates(t, t.roster, keyed_window(SAMPLE_START, SAMPLE_END), strict=False)
    return chosen


def silent_roster_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    s, e = dt.date.fromisoformat(SAMPLE_START), dt.date.fromisoformat(SAMPLE_END)
    filers = None
    for form in FORMS:
        ids = t.form(form).where(in_window("period", s, e)).select("companyId")
        filers = ids if filers is None else filers.unionByName(ids)
    return R.silent_roster_companies(t.roster, t.companies, filers)


def profile_diff_dense_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.reconcile(_dense(spark, source_dir, SAMPLE_START, SAMPLE_END), _keyed(spark, source_dir, SAMPLE_START, SAMPLE_END))


def metric_totals_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.metric_totals(_dense(spark, source_dir, None, None))


def quarter_over_quarter_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.quarter_over_quarter(_keyed(spark, source_dir, OPEN_WINDOW_START, None))


def rolling_four_quarter_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rolling_four_quarters(_keyed(spark, source_dir, OPEN_WINDOW_START, None))


def year_to_date_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.year_to_date(_keyed(spark, source_dir, OPEN_WINDOW_START, None))


def company_metric_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.metric_rank(_computed(_keyed(spark, source_dir, OPEN_WINDOW_START, None)))


# ---- exports --------------------------------------------------------------------------------

def csv_export_minimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the company register in the minimal dialect and return the written lines."""
    t = _tables(spark, source_dir)
    path = fresh_dir(spark, "companies-csv")
    sinks.write_minimal_csv(t.companies.select("id", "name", "inn"), path)
    return sinks.read_lines(path, spark)


def csv_export_quoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the company register in the fully quoted dialect and return the written lines."""
    t = _tables(spark, source_dir)
    path = fresh_dir(spark, "companies-quoted")
    sinks.write_quoted_csv(t.companies.select("id", "name", "inn"), path)
    return sinks.read_lines(path, spark)


def value_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims_count sums as the keyed (plain decimal) and dense (float literal) files print
    them.  Columns: companyId, period, value, keyed_text, dense_text."""
    sums = quarterly_ra_a(spark, source_dir).where(F.col("Claims_count").isNotNull())
    return sums.select(
        "companyId", "period", F.col("Claims_count").alias("value"),
        plain_decimal("Claims_count").alias("keyed_text"), float_literal("Claims_count").alias("dense_text"),
    )


def report_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the default-window dense report partitioned by year and label, run it twice
    (a rerun replaces only its own partitions) and read the table back."""
    path = fresh_dir(spark, "dense-by-quarter")
    t = _tables(spark, source_dir)
    cells = _computed(reports.dense_cells(t, R.roster_by_name(t.roster_lines), as_of=RUN_DATE))
    for _ in range(2):
        sinks.write_partitioned(cells, path, ["year", "label"], lambda spread: reports.melted(spread, CATALOG_A))
    back = spark.read.parquet(path)
    return back.select(
        "ref", "name", "inn", F.col("year").cast("long").alias("year"), "label", "metric", "value"
    )


def report_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the open-window keyed report as a table by arrival increments of two years (the
    last one run twice, which changes nothing) and read the committed table."""
    t = _tables(spark, source_dir)
    store = fresh_dir(spark, "keyed-table")
    cutoffs = incremental.arrival_cutoffs(t, step_months=24)
    for cut in cutoffs + cutoffs[-1:]:
        incremental.run_increment(spark, t, t.roster, store, cut, OPEN_WINDOW_START)
    return incremental.read_report(spark, store, OPEN_WINDOW_START, None, RUN_DATE)


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the company register and the form tables with declared types, clustered
    by company id, and report the rows each snapshot holds."""
    return snapshot.snapshot_tables(spark, snapshot.platform_tables(spark, source_dir), fresh_dir(spark, "snapshot"))


# ---- roster ----------------------------------------------------------------------------------

def roster_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.roster_by_name(_tables(spark, source_dir).roster_lines)


def roster_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.roster_by_position(_tables(spark, source_dir).roster_lines)


def roster_drop_blank_inn(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.drop_blank_inn(_tables(spark, source_dir).roster).select("line_no", "ref", "inn")


def roster_canonical_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.canonical_refs(_tables(spark, source_dir).roster.select("line_no", "ref"))


def roster_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.roster_violations(_tables(spark, source_dir).roster)


def roster_last_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    roster = R.drop_blank_inn(_tables(spark, source_dir).roster)
    return R.last_entry_per_inn(roster.select("line_no", "ref", R.roster_inn(roster).alias("inn")))


def roster_hash_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.hash_conflicts(_tables(spark, source_dir).roster)


def roster_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return R.roster_coverage(t.roster, t.companies)


def roster_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return R.roster_name_mismatch(t.roster, t.companies)


def roster_unmatched_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return unmatched_entries(t.roster, t.companies)


def roster_repair(spark: SparkSession, source_dir: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Repair the raw roster: rows that the strict load accepts become the roster file ``target``, the
    others a quarantine table with their outcome.  Columns: line_no, ref, inn, outcome."""
    t = _tables(spark, source_dir)
    rows = _computed(repaired(t.roster, t.companies))
    rows.where("inn is null").write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "roster-quarantine"))
    publish_roster(rows.where("inn is not null"), target or f"{work_dir(spark)}/exports/roster.csv")
    return rows.select("line_no", "ref", "inn", "outcome")


def roster_top_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.top_parents(_tables(spark, source_dir).roster)


def company_group_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return hierarchy.company_groups(t.companies, t.roster)


def parent_rollup_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return hierarchy.parent_rollup_claims(t.roster, t.companies, quality.company_quarter_cents(t))


# ---- quality checks ---------------------------------------------------------------------------

def _q(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_tables(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


inn_lenient = _q(quality.inn_lenient)
inn_strict_violations = _q(quality.inn_strict_violations)
inn_collisions = _q(quality.inn_collisions)
inn_checksum_invalid = _q(quality.inn_checksum_invalid)
orphan_forms = _q(quality.orphan_forms)
companies_without_forms = _q(quality.companies_without_forms)
duplicate_submissions = _q(quality.duplicate_submissions)
late_submissions = _q(quality.late_submissions)
submission_latency = _q(quality.submission_latency)
field_null_rates = _q(quality.field_null_rates)
reporting_completeness = _q(quality.reporting_completeness)
missing_quarters = _q(quality.missing_quarters)
duplicate_cells = _q(quality.duplicate_cells)
claims_by_quarter = _q(quality.claims_by_quarter)
top_companies_by_claims = _q(quality.top_companies_by_claims)
outlier_cells = _q(quality.outlier_cells)


def write_off_month_quarantine(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Write the off-month quarterly rows to a quarantine table at ``path`` (partitioned by
    form) and return the table as written."""
    rows = quality.off_month_forms(_tables(spark, source_dir))
    sinks.write_partitioned(rows, path, ["form"])
    columns = ["form", "id", "companyId", "period", "copies"]
    return spark.read.schema(rows.select(*columns).schema).parquet(path).select(*columns)


def off_month_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine quarterly rows dated outside a quarter-end month: one row per form and
    submission id with its copies, written to a quarantine table and read back."""
    return write_off_month_quarantine(spark, source_dir, fresh_dir(spark, "off-month-quarantine"))


# ---- sketches and models ------------------------------------------------------------------------

def distinct_filers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.distinct_filers(_tables(spark, source_dir).form("RA"))


def claims_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    totals = t.form("RA").groupBy("companyId", "period").agg(sum_cents("field13").alias("s"))
    per_quarter = totals.select(
        "companyId", report_year("period").alias("year"), report_label("period").alias("label"), "s"
    ).where(F.col("label").isNotNull()).groupBy("companyId", "year", "label") \
        .agg(cents_to_double(F.sum("s")).alias("claims"))
    return sketches.claim_quantiles(per_quarter)


def heavy_hitter_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_tables(spark, source_dir).form("RA"))


def claims_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.claims_forecast(quality.company_quarter_claims(_tables(spark, source_dir)))


def submission_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.submission_anomaly_scores(_tables(spark, source_dir).forms)


def missing_field_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.missing_field_estimates(_tables(spark, source_dir).forms)


def quarter_completion_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quarter_completion(t.forms, t.companies, CATALOG_A, RUN_DATE)


def claims_control_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return control_chart.claims_control_chart(t.form("RA"), t.companies)


def late_filing_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return models.late_filing_risk(t.forms, t.companies)
