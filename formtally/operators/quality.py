"""Data-quality checks over the form tables and the company register.

Every check aggregates before it joins: form rows are first reduced per
company and period (or per submission id), so a company holding a large share
of the rows is collapsed by map-side partial aggregation before any shuffle,
and joins to the register run at the reduced grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally.catalog import ANNUAL_FORMS, FORM_FIELDS, FORMS
from formtally.functions.inn import (
    digits_integer,
    inn_checksum_ok,
    inn_format_ok,
    lenient_integer,
    strict_integer,
)
from formtally.functions.periods import quarter_ordinal, report_label, report_year
from formtally.operators.rollup import cents_to_double, sum_cents
from formtally.operators.stats import exact_median, nearest_rank, order_statistics
from formtally.sources.tables import Tables

DAY_MICROS = 86_400 * 1_000_000
LATE_DAYS = 90


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def period_micros(period: str = "period") -> F.Column:
    """Start of the period day at 00:00 UTC, in microseconds since the epoch."""
    return F.unix_date(F.col(period)).cast("long") * DAY_MICROS


def late_days(created: str = "created_at", period: str = "period") -> F.Column:
    """Whole days from period + 90 days to arrival; negative when on time."""
    lateness = F.unix_micros(F.col(created)) - (period_micros(period) + LATE_DAYS * DAY_MICROS)
    return F.floor(lateness / F.lit(DAY_MICROS)).cast("int")


def filed_labels(form: str, df: DataFrame) -> DataFrame:
    """Add report ``year`` and ``label``: quarter-end months for quarterly forms, Q4 of the
    year for the annual form."""
    label = F.lit("Q4") if form in ANNUAL_FORMS else report_label("period")
    return df.withColumn("year", report_year("period")).withColumn("label", label)


def duplicate_submissions(tables: Tables) -> DataFrame:
    """Submission ids delivered more than once per form.  Columns: form, id, copies."""
    parts = [
        tables.form(form).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(form).alias("form"), "id", "copies")
        for form in FORMS
    ]
    return _union(parts)


def late_submissions(tables: Tables) -> DataFrame:
    """Submissions that arrived 90 days or more after their period (00:00 UTC), once per id.
    Columns: form, id, companyId, period, created_at, days_late."""
    parts = []
    for form in FORMS:
        late = tables.form(form).select("id", "companyId", "period", "created_at") \
            .withColumn("days_late", late_days()).where(F.col("days_late") >= 0)
        parts.append(late.dropDuplicates(["id"]).select(F.lit(form).alias("form"), *late.columns))
    return _union(parts)


def distinct_submissions(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per submission id; copies of an id are identical, so any copy serves."""
    return df.select("id", *[c for c in columns if c != "id"]).dropDuplicates(["id"])


def submission_latency(tables: Tables) -> DataFrame:
    """Arrival delay per form and report quarter over distinct submissions: count, exact
    nearest-rank p50 and p90, and the largest delay, in fractional days.
    Columns: form, year, label, submissions, p50, p90, max_delay."""
    parts = []
    for form in FORMS:
        subs = distinct_submissions(tables.form(form), ["period", "created_at"])
        delays = filed_labels(form, subs).where(F.col("label").isNotNull()).select(
            F.lit(form).alias("form"), "year", "label",
            ((F.unix_micros("created_at") - period_micros()) / F.lit(DAY_MICROS)).alias("delay"),
        )
        parts.append(delays)
    delays = _union(parts)
    keys = ["form", "year", "label"]
    ranks = {
        "p50": (0.5, lambda n: nearest_rank(n, 0.5)),
        "p90": (0.9, lambda n: nearest_rank(n, 0.9)),
    }
    stats = order_statistics(delays, keys, "delay", ranks)
    top = delays.groupBy(*keys).agg(F.max("delay").alias("max_delay"))
    return stats.join(top, keys).select(*keys, F.col("n").alias("submissions"), "p50", "p90", "max_delay")


def field_null_rates(tables: Tables) -> DataFrame:
    """Share of distinct submissions leaving each form field empty.
    Columns: form, field, rows, null_rows, null_share."""
    parts = []
    for form in FORMS:
        fields = [f"field{n}" for n in FORM_FIELDS[form]]
        flags = F.array(*[F.col(f).isNull().cast("int") for f in fields])
        subs = tables.form(form).select("id", flags.alias("flags")).dropDuplicates(["id"])
        totals = subs.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(F.col("flags")[i]).alias(f) for i, f in enumerate(fields)],
        )
        melted = totals.unpivot(["rows"], fields, "field", "null_rows")
        parts.append(melted.select(
            F.lit(form).alias("form"), "field", "rows",
            F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows"),
            (F.col("null_rows") / F.col("rows")).alias("null_share"),
        ))
    return _union(parts)


def orphan_forms(tables: Tables) -> DataFrame:
    """Form rows naming a company id missing from the register, per form and id.

    Unknown ids are found on distinct company ids (reduced map-side); rows are
    counted per (companyId, id), which spreads a hot company over many tasks.
    Columns: form, companyId, rows, distinct_ids."""
    register = tables.companies.select(F.col("id").alias("companyId"))
    parts = []
    for form in FORMS:
        rows = tables.form(form)
        unknown = rows.select("companyId").distinct().join(register, "companyId", "left_anti")
        orphans = rows.select("companyId", "id").join(unknown, "companyId", "left_semi") \
            .groupBy("companyId", "id").agg(F.count(F.lit(1)).alias("c"))
        parts.append(orphans.groupBy("companyId").agg(
            F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_ids")
        ).select(F.lit(form).alias("form"), "companyId", "rows", "distinct_ids"))
    return _union(parts)


def filer_ids(tables: Tables) -> DataFrame:
    """Distinct company ids named by any form row.  Column: companyId."""
    return _union([tables.form(f).select("companyId") for f in FORMS]).distinct()


def companies_without_forms(tables: Tables) -> DataFrame:
    """Registered companies that never filed any form.  Columns: id, name, inn."""
    filers = filer_ids(tables)
    return tables.companies.join(filers, tables.companies["id"] == filers["companyId"], "left_anti") \
        .select("id", "name", "inn")


def off_month_forms(tables: Tables) -> DataFrame:
    """Quarterly form rows dated outside a quarter-end month, one per form and id with its
    number of copies.  Columns: form, id, companyId, period, copies."""
    parts = []
    for form in ("RA", "OZ"):
        rows = tables.form(form).where(report_label("period").isNull())
        parts.append(rows.groupBy("id").agg(
            F.first("companyId").alias("companyId"), F.first("period").alias("period"),
            F.count(F.lit(1)).alias("copies"),
        ).select(F.lit(form).alias("form"), "id", "companyId", "period", "copies"))
    return _union(parts)


def labelled_periods(tables: Tables, form: str = "RA") -> DataFrame:
    """Distinct (companyId, period) of a quarterly form with a quarter label.
    Columns: companyId, period, year, label."""
    periods = tables.form(form).select("companyId", "period").distinct()
    return periods.select(
        "companyId", "period", report_year("period").alias("year"), report_label("period").alias("label")
    ).where(F.col("label").isNotNull())


def duplicate_cells(tables: Tables) -> DataFrame:
    """Company quarters filed under two or more RA period dates.
    Columns: companyId, year, label, dates, first_date, last_date."""
    periods = labelled_periods(tables)
    return periods.groupBy("companyId", "year", "label").agg(
        F.count(F.lit(1)).alias("dates"), F.min("period").alias("first_date"), F.max("period").alias("last_date")
    ).where(F.col("dates") > 1)


def _label_of(ordinal: F.Column) -> F.Column:
    return F.concat(F.lit("Q"), (F.pmod(ordinal, F.lit(4)) + 1).cast("string"))


def _year_of(ordinal: F.Column) -> F.Column:
    return F.floor(ordinal / 4).cast("long")


def filed_quarters(tables: Tables) -> DataFrame:
    """Distinct labelled RA quarters per company.  Columns: companyId, year, label, q."""
    quarters = labelled_periods(tables).select("companyId", "year", "label").distinct()
    return quarters.withColumn("q", quarter_ordinal("year", "label"))


def reporting_completeness(tables: Tables, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Per filing company, how many quarters of ``first_year`` Q1..``last_year`` Q4 hold an RA
    form.  Columns: companyId, quarters, share, first_year, first_label, last_year, last_label."""
    span = 4 * (last_year - first_year + 1)
    quarters = filed_quarters(tables).where(F.col("year").between(first_year, last_year))
    per = quarters.groupBy("companyId").agg(
        F.count(F.lit(1)).alias("quarters"), F.min("q").alias("qmin"), F.max("q").alias("qmax")
    )
    return per.select(
        "companyId", "quarters", (F.col("quarters") / F.lit(span)).alias("share"),
        _year_of(F.col("qmin")).alias("first_year"), _label_of(F.col("qmin")).alias("first_label"),
        _year_of(F.col("qmax")).alias("last_year"), _label_of(F.col("qmax")).alias("last_label"),
    )


def missing_quarters(tables: Tables) -> DataFrame:
    """Quarters strictly inside a company's labelled RA span with no labelled RA form.
    Columns: companyId, year, label."""
    quarters = filed_quarters(tables)
    spans = quarters.groupBy("companyId").agg(F.min("q").alias("qmin"), F.max("q").alias("qmax")) \
        .where(F.col("qmax") - F.col("qmin") > 1)
    inside = spans.select(
        "companyId", F.explode(F.sequence(F.col("qmin") + 1, F.col("qmax") - 1)).alias("q")
    )
    gaps = inside.join(quarters.select("companyId", "q"), ["companyId", "q"], "left_anti")
    return gaps.select("companyId", _year_of(F.col("q")).alias("year"), _label_of(F.col("q")).alias("label"))


def inn_lenient(tables: Tables) -> DataFrame:
    """Every company's INN read leniently.  Columns: id, inn, inn_value."""
    return tables.companies.select("id", "inn", lenient_integer("inn").alias("inn_value"))


def inn_strict_violations(tables: Tables) -> DataFrame:
    """Companies whose INN is not a strict integer, with whether they filed any form.
    Columns: id, inn, has_forms."""
    bad = tables.companies.where(strict_integer("inn").isNull()).select("id", "inn")
    filers = filer_ids(tables)
    marked = bad.join(filers, bad["id"] == filers["companyId"], "left")
    return marked.select("id", "inn", F.col("companyId").isNotNull().alias("has_forms"))


def inn_collisions(tables: Tables) -> DataFrame:
    """All-digit INNs shared by several companies.  Columns: inn, companies, ids."""
    keyed = tables.companies.select("id", digits_integer("inn").alias("inn")).where(F.col("inn").isNotNull())
    return keyed.groupBy("inn").agg(
        F.count(F.lit(1)).alias("companies"), F.sort_array(F.collect_list("id")).alias("ids")
    ).where(F.col("companies") > 1)


def inn_checksum_invalid(tables: Tables) -> DataFrame:
    """Company INNs that are malformed or fail the check digits.  Columns: id, inn, reason."""
    companies = tables.companies
    reason = F.when(~inn_format_ok("inn"), F.lit("format")) \
        .when(~inn_checksum_ok("inn"), F.lit("checksum"))
    return companies.select("id", "inn", reason.alias("reason")).where(F.col("reason").isNotNull())


def company_quarter_cents(tables: Tables) -> DataFrame:
    """RA field13 summed in cents per registered company and labelled quarter (NULL when all NULL).
    Columns: companyId, year, label, cents."""
    per_period = tables.form("RA").groupBy("companyId", "period").agg(sum_cents("field13").alias("s"))
    labelled = per_period.select(
        "companyId", report_year("period").alias("year"), report_label("period").alias("label"), "s"
    ).where(F.col("label").isNotNull())
    registered = labelled.join(
        tables.companies.select(F.col("id").alias("companyId")), "companyId", "left_semi"
    )
    return registered.groupBy("companyId", "year", "label").agg(F.sum("s").alias("cents"))


def company_quarter_claims(tables: Tables) -> DataFrame:
    """RA field13 summed per registered company and labelled quarter (NULL when all NULL).
    Columns: companyId, year, label, claims."""
    return company_quarter_cents(tables).select("companyId", "year", "label", cents_to_double(F.col("cents")).alias("claims"))


def claims_by_quarter(tables: Tables) -> DataFrame:
    """Platform claims (RA field13) and filing companies per report quarter.
    Columns: year, label, claims, companies."""
    return company_quarter_cents(tables).groupBy("year", "label").agg(
        cents_to_double(F.sum("cents")).alias("claims"), F.count(F.lit(1)).alias("companies")
    )


def top_companies_by_claims(tables: Tables, top: int = 10) -> DataFrame:
    """The ``top`` companies by yearly claims, ties by smaller id.
    Columns: year, rank, companyId, name, claims."""
    yearly = company_quarter_cents(tables).groupBy("companyId", "year").agg(F.sum("cents").alias("cents")) \
        .where(F.col("cents").isNotNull())
    order = Window.partitionBy("year").orderBy(F.col("cents").desc(), F.col("companyId"))
    ranked = yearly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = tables.companies.select(F.col("id").alias("companyId"), "name")
    return ranked.join(names, "companyId").select("year", "rank", "companyId", "name", cents_to_double(F.col("cents")).alias("claims"))


def outlier_cells(tables: Tables, threshold: float = 5.0) -> DataFrame:
    """Company quarters whose claims lie more than ``threshold`` median absolute deviations
    from the quarter's median.  Columns: companyId, year, label, value, median, mad."""
    values = company_quarter_claims(tables).where(F.col("claims").isNotNull()) \
        .withColumnRenamed("claims", "value")
    keys = ["year", "label"]
    medians = exact_median(values, keys, "value").drop("n")
    deviations = values.join(medians, keys).withColumn("dev", F.abs(F.col("value") - F.col("median")))
    mads = exact_median(deviations, keys, "dev", "mad").drop("n")
    flagged = deviations.join(mads, keys).where(
        (F.col("mad") > 0) & (F.col("dev") > F.lit(threshold) * F.col("mad"))
    )
    return flagged.select("companyId", "year", "label", "value", "median", "mad")


def quarter_labels(tables: Tables) -> DataFrame:
    """Each distinct quarterly period date with its report year and label.
    Columns: period, year, label."""
    periods = _union([tables.form(f).select("period") for f in ("RA", "OZ")]).distinct()
    return periods.select("period", report_year("period").alias("year"), report_label("period").alias("label"))

