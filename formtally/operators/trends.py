"""Analytics over finished reports: quarter-to-quarter changes, rolling and
year-to-date totals, ranks, platform totals and report reconciliation.

All of them are window functions or aggregates over report rows.  Windows are
partitioned by (ref, metric) - one short series per partition key - so no
partition grows with the number of references; the rank is partitioned by
(quarter, metric) and sorts its references within the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally.operators.stats import running_counts

from formtally.functions.periods import quarter_ordinal


def _series(report: DataFrame) -> DataFrame:
    return report.withColumn("q", quarter_ordinal("year", "label"))


def quarter_over_quarter(report: DataFrame) -> DataFrame:
    """Each report row with the value of the previous calendar quarter of the grid.
    Columns: ref, year, label, metric, value, previous, change."""
    rows = _series(report)
    order = Window.partitionBy("ref", "metric").orderBy("q")
    prev_q = F.lag("q").over(order)
    prev_v = F.lag("value").over(order)
    rows = rows.withColumn("prev_q", prev_q).withColumn("prev_v", prev_v)
    previous = F.when(F.col("prev_q") == F.col("q") - 1, F.col("prev_v"))
    return rows.select(
        "ref", "year", "label", "metric", "value", previous.alias("previous"),
        (F.col("value") - previous).alias("change"),
    )


def rolling_four_quarters(report: DataFrame) -> DataFrame:
    """Trailing sum over this and the three preceding grid quarters.
    Columns: ref, year, label, metric, rolling, quarters."""
    rows = _series(report)
    frame = Window.partitionBy("ref", "metric").orderBy("q").rangeBetween(-3, 0)
    return rows.select(
        "ref", "year", "label", "metric",
        F.sum("value").over(frame).alias("rolling"),
        F.count(F.lit(1)).over(frame).cast("int").alias("quarters"),
    )


def year_to_date(report: DataFrame) -> DataFrame:
    """Running total from Q1 of the row's year up to its quarter, within the grid.
    Columns: ref, year, label, metric, ytd."""
    rows = _series(report)
    frame = Window.partitionBy("ref", "metric", "year").orderBy("q") \
        .rangeBetween(Window.unboundedPreceding, 0)
    return rows.select("ref", "year", "label", "metric", F.sum("value").over(frame).alias("ytd"))


def metric_rank(report: DataFrame) -> DataFrame:
    """Rank of each reference within its quarter and metric (ties share a rank).
    Columns: ref, year, label, metric, value, rank, refs."""
    group = ["year", "label", "metric"]
    counts = running_counts(report.withColumn("less", -F.col("value")), group, "less") \
        .select(*group, (-F.col("v")).alias("value"), (F.col("below") + 1).cast("int").alias("rank"))
    sizes = report.groupBy(*group).agg(F.count(F.lit(1)).alias("refs"))
    # Sizes go to the distinct values first, so the report's rows move for one join only.
    return report.join(counts.join(sizes, group), [*group, "value"]) \
        .select("ref", "year", "label", "metric", "value", "rank", "refs")


def metric_totals(report: DataFrame) -> DataFrame:
    """Platform total and distinct references per quarter and metric.
    Columns: year, label, metric, total, refs."""
    return report.groupBy("year", "label", "metric").agg(
        F.sum("value").alias("total"), F.count_distinct("ref").alias("refs")
    )


def reconcile(dense: DataFrame, keyed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Cells where the dense total and the keyed value disagree, or exist on one side only.
    Columns: ref, year, label, metric, dense_total, keyed_value."""
    key = ["ref", "year", "label", "metric"]
    d = dense.groupBy(*key).agg(F.sum("value").alias("dense_total"))
    k = keyed.select(*key, F.col("value").alias("keyed_value"))
    both = d.join(k, key, "full_outer")
    scale = F.greatest(F.abs("dense_total"), F.abs("keyed_value"))
    differs = F.abs(F.col("dense_total") - F.col("keyed_value")) > F.lit(tolerance) * scale
    return both.where(
        F.col("dense_total").isNull() | F.col("keyed_value").isNull() | differs
    ).select(*key, "dense_total", "keyed_value")


def catalog_difference(long_a: DataFrame, long_b: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Per company, quarter and metric, the catalog-A and catalog-B totals where they differ
    (NULL differs from any number).  Columns: companyId, year, label, metric, a_total, b_total."""
    key = ["companyId", "year", "label", "metric"]
    a = long_a.where(F.col("metric").isin(*metrics)).groupBy(*key).agg(F.sum("value").alias("a_total"))
    b = long_b.where(F.col("metric").isin(*metrics)).groupBy(*key).agg(F.sum("value").alias("b_total")) \
        .select(*[F.col(c).alias(f"b_{c}") for c in key], "b_total")
    both = a.join(b, [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in key], "full_outer").select(
        *[F.coalesce(F.col(c), F.col(f"b_{c}")).alias(c) for c in key], "a_total", "b_total"
    )
    return both.where(~F.col("a_total").eqNullSafe(F.col("b_total")))
