"""Control chart of a company's claims: which quarters differ from its average by more than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.functions.periods import report_label, report_year
from formtally.operators.rollup import cents_to_double, sum_cents

#: Width of the limits in standard deviations, and rows on one side of the centre that count as a shift.
LIMIT_WIDTH, RUN_LENGTH = 3, 8


def claims_control_chart(claims_forms: DataFrame, companies: DataFrame) -> DataFrame:
    """Claims per manufactured item of every registered company and quarter, against the company's own average.

    Quarters without items are left out, then companies without claims.  The limits allow for the
    number of items.  signal: ``above`` or ``below`` the limits; else ``run`` if this and the seven
    quarters before lie on one side of the centre; else null.
    Columns: companyId, year, label, claims, items, double rate, centre, lower and upper, signal."""
    by_date = claims_forms.groupBy("companyId", "period").agg(sum_cents("field13").alias("c"), sum_cents("field8").alias("i"))
    labelled = by_date.select("companyId", report_year("period").alias("year"), report_label("period").alias("label"), "c", "i")
    registered = labelled.where("label is not null").join(companies.select(F.col("id").alias("companyId")), "companyId", "left_semi")
    quarters = registered.groupBy("companyId", "year", "label") \
        .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("c"), F.coalesce(F.sum("i"), F.lit(0)).alias("i")).where("i > 0")
    company = Window.partitionBy("companyId")
    order = company.orderBy("year", "label")

    def exact(cents: str) -> Column:
        return F.col(cents).cast("decimal(19,0)")

    # The difference of the ratios has the sign of this exact difference of products.
    side = F.signum(exact("c") * exact("all_i") - exact("all_c") * exact("i"))
    chart = quarters.withColumns({"all_c": F.sum("c").over(company), "all_i": F.sum("i").over(company)}).where("all_c > 0").select(
        "companyId", "year", "label", cents_to_double(F.col("c")).alias("claims"), cents_to_double(F.col("i")).alias("items"),
        (F.col("c").cast("double") / F.col("i")).alias("rate"), (F.col("all_c").cast("double") / F.col("all_i")).alias("centre"),
        F.sum(side).over(order.rowsBetween(1 - RUN_LENGTH, 0)).alias("run"))
    spread = LIMIT_WIDTH * F.sqrt(F.col("centre") / F.col("items"))
    signal = F.when(F.col("rate") > F.col("upper"), "above").when(F.col("rate") < F.col("lower"), "below") \
        .when(F.abs("run") == RUN_LENGTH, "run")
    return chart.withColumns({"lower": F.greatest(F.col("centre") - spread, F.lit(0.0)), "upper": F.col("centre") + spread}) \
        .withColumn("signal", signal).drop("run")
