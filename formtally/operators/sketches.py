"""Approximate aggregates with stated error bounds, all mergeable sketches that run as
partial aggregates (map-side) before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.functions.periods import report_label, report_year

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def distinct_filers(form_ra: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct filing companies per report quarter (relative
    standard deviation ``rsd``).  Columns: year, label, filers_estimate."""
    rows = form_ra.select("companyId", report_year("period").alias("year"), report_label("period").alias("label"))
    return rows.where(F.col("label").isNotNull()).groupBy("year", "label").agg(
        F.approx_count_distinct("companyId", rsd).alias("filers_estimate")
    )


def claim_quantiles(quarter_claims: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate q50, q90, q99 of per-company quarterly claim totals; rank error at most
    ``1 / accuracy`` of the group size.  Columns: year, label, q50, q90, q99."""
    totals = quarter_claims.where(F.col("claims").isNotNull())
    qs = F.percentile_approx("claims", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("year", "label").agg(qs.alias("q")).select(
        "year", "label", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def heavy_hitters(form_ra: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies filing at least ``share`` of all RA rows.

    A per-company count is itself a mergeable summary: map-side partial
    aggregation turns a hot company into one counter per task, so the exact
    count costs no more shuffle than a frequent-items sketch and has no error.
    Columns: companyId, rows_estimate."""
    counts = form_ra.groupBy("companyId").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = form_ra.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)
