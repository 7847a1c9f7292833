"""An account of every submitted value on its way into the dense report.

Form rows are counted and summed per company and period date before anything is joined.  Each of these
groups has one outcome, the first that applies, and counts once for every reference that prints it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.catalog import ANNUAL_FORMS, CATALOG_A, FORMS, Catalog
from formtally.functions.inn import strict_integer
from formtally.functions.periods import in_window, report_label, report_year, spine_column
from formtally.operators import roster as R
from formtally.operators.rollup import cents_to_double, sum_cents
from formtally.plans.windows import dense_window
from formtally.sources.tables import Tables


def reconcile_values(tables: Tables, roster: DataFrame, start=None, end=None, as_of=None, catalog: Catalog = CATALOG_A) -> DataFrame:
    """How much of each metric's field is printed by the dense report, and how much drops out for which reason.

    Outcomes, in this order: ``unregistered`` (no such company), ``outside_window``, ``not_on_roster`` (the
    company's INN is no roster INN), ``no_quarter`` (no label, or not in the grid) and ``reported``.  ``printed`` is
    0 for all but the last; there every value counts once for each roster reference of its company.
    Columns: metric, outcome, rows, total, printed."""
    window = dense_window(start, end, as_of)
    register = tables.companies.select(F.col("id").alias("companyId"), strict_integer("inn").alias("inn"), F.lit(True).alias("registered"))
    refs = R.integer_roster(roster).groupBy("inn").agg(F.count_distinct("ref").alias("refs"))
    grid = F.transform(spine_column(window.grid_start, window.grid_end), lambda q: F.concat(q["year"].cast("string"), q["label"]))
    parts = []
    for form in FORMS:
        metrics = catalog.for_form(form)
        fields = sorted({n for m in metrics for n in m.fields})
        groups = tables.form(form).groupBy("companyId", "period").agg(
            F.count(F.lit(1)).alias("rows"), *[F.coalesce(sum_cents(f"field{n}"), F.lit(0)).alias(f"sum{n}") for n in fields])
        label = F.lit("Q4") if form in ANNUAL_FORMS else report_label("period")
        quarter = F.concat(report_year("period").cast("string"), label)
        outcome = F.when(F.col("registered").isNull(), "unregistered") \
            .when(~F.coalesce(in_window("period", window.filter_start, window.filter_end), F.lit(False)), "outside_window") \
            .when(F.col("refs").isNull(), "not_on_roster") \
            .when(~F.coalesce(F.array_contains(grid, quarter), F.lit(False)), "no_quarter").otherwise("reported")
        placed = groups.join(register, "companyId", "left").join(refs, "inn", "left").withColumn("outcome", outcome)
        times = F.when(F.col("outcome") == "reported", F.col("refs")).otherwise(0)
        totals = placed.groupBy("outcome").agg(
            F.sum("rows").alias("rows"), *[F.sum(f"sum{n}").alias(f"total{n}") for n in fields],
            *[F.sum(F.col(f"sum{n}") * times).alias(f"printed{n}") for n in fields])
        cells = [F.struct(F.lit(m.name).alias("metric"), sum(F.col(f"total{n}") for n in m.fields).alias("total"),
                          sum(F.col(f"printed{n}") for n in m.fields).alias("printed")) for m in metrics]
        parts.append(totals.select("outcome", "rows", F.explode(F.array(*cells)).alias("m")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "m.metric", "outcome", "rows", cents_to_double(F.col("m.total")).alias("total"), cents_to_double(F.col("m.printed")).alias("printed"))
