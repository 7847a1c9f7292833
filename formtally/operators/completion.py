"""Estimates of quarter totals that late submissions will still raise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.catalog import ANNUAL_FORMS, FORMS, Catalog
from formtally.functions.periods import report_label, report_year
from formtally.operators.rollup import cents_to_double, sum_cents

#: Whole years before the run date whose quarters are estimated, and years before these to learn from.
RECENT_YEARS, LEARNED_YEARS = 2, 5


def _arrived(form_df: DataFrame, form: str, companies: DataFrame, catalog: Catalog, as_of: dt.date, ages: list[int]) -> DataFrame:
    """Metric sums of registered companies by quarter and by how many of ``ages`` had passed on arrival.
    Columns: year, label, passed, metric, cents."""
    annual = form in ANNUAL_FORMS
    label = F.lit("Q4") if annual else report_label("period")
    start = F.make_date(F.year("period"), F.lit(12), F.lit(1)) if annual else F.trunc("period", "month")
    delay = F.datediff(F.to_date("created_at"), start)
    passed = sum(((delay >= age).cast("int") for age in ages), F.lit(0))
    fields = sorted({n for m in catalog.for_form(form) for n in m.fields})
    keys = ["year", "label", "passed"]
    rows = form_df.where((F.col("created_at") < F.lit(as_of).cast("timestamp"))
                         & (F.col("period") >= F.lit(dt.date(as_of.year - RECENT_YEARS - LEARNED_YEARS, 1, 1))))
    sums = rows.groupBy("companyId", report_year("period").alias("year"), label.alias("label"), passed.alias("passed")) \
        .agg(*[F.coalesce(sum_cents(f"field{n}"), F.lit(0)).alias(f"sum{n}") for n in fields]).where("label is not null")
    registered = sums.join(companies.select(F.col("id").alias("companyId")), "companyId", "left_semi")
    totals = registered.groupBy(*keys).agg(*[F.sum(f"sum{n}").alias(f"sum{n}") for n in fields])
    metrics = F.array(*[F.struct(F.lit(m.name).alias("metric"), sum((F.col(f"sum{n}") for n in m.fields), F.lit(0)).alias("cents"))
                        for m in catalog.for_form(form)])
    return totals.select(*keys, F.inline(metrics))


def quarter_completion(forms: dict[str, DataFrame], companies: DataFrame, catalog: Catalog, as_of: dt.date) -> DataFrame:
    """What the platform totals of the last two whole years will come to once late forms are in.

    A quarter's age runs from the first day of its last month.  Its completeness is the median, over the
    quarters of the five years before, of the share of a quarter's total that had arrived at that age; null
    if none of them has a total above 0.  Forms that arrive from ``as_of`` on are not known yet.
    One row for each metric and quarter.  Columns: year, label, metric, known, completeness, estimate."""
    quarters = [(year, f"Q{q}", (as_of - dt.date(year, 3 * q, 1)).days)
                for year in range(as_of.year - RECENT_YEARS, as_of.year) for q in range(1, 5)]
    ages = sorted(age for *_, age in quarters)
    parts = [_arrived(forms[form], form, companies, catalog, as_of, ages) for form in FORMS]
    arrived = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def share(place: int) -> Column:
        return F.sum(F.when(F.col("passed") <= place, F.col("cents")).otherwise(0)).cast("double") / F.sum("cents")

    totals = arrived.groupBy("metric", "year", "label").agg(
        F.sum("cents").alias("cents"), F.when(F.sum("cents") > 0, F.array(*[share(i) for i in range(len(ages))])).alias("shares"))
    usual = totals.where((F.col("year") < as_of.year - RECENT_YEARS) & F.col("shares").isNotNull()) \
        .groupBy("metric").agg(F.array(*[F.median(F.col("shares")[i]) for i in range(len(ages))]).alias("usual"))
    grid = companies.sparkSession.createDataFrame(
        [(year, label, ages.index(age), name) for year, label, age in quarters for name in catalog.names()],
        "year long, label string, place int, metric string")
    known = cents_to_double(F.coalesce("cents", F.lit(0)))
    return grid.join(totals.drop("shares"), ["metric", "year", "label"], "left").join(usual, "metric", "left") \
        .select("year", "label", "metric", known.alias("known"), F.get("usual", "place").alias("completeness")) \
        .withColumn("estimate", F.when(F.col("completeness") > 0, F.col("known") / F.col("completeness")))
