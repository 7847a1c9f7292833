"""Estimates of form fields that were left empty.

Values are taken on a logarithmic scale that also holds zero and negative ones, less their field's mean and
in units of its spread.  A missing one is predicted from the level of the same submission's other fields, of the
company's other submissions and of this field there.  Everything learned is a sum: sums merge across tasks
however the rows are spread, and the driver solves one small system of equations for each field.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.catalog import FORM_FIELDS, FORMS
from formtally.session import kept

#: A level from few values is drawn towards the mean, as if so many average values belonged to it.
ROW_PRIOR, COMPANY_PRIOR = 3, 20
LEVELS = ("one", "row_level", "company_level", "field_level")


def _levels(rows: DataFrame, fields: list[int]) -> DataFrame:
    """One row for each submission and field: its scaled value ``z`` (null if empty) and the levels around it,
    none of which includes the value itself."""
    total = sum((F.coalesce(f"z{n}", F.lit(0.0)) for n in fields), F.lit(0.0))
    count = sum((F.col(f"z{n}").isNotNull().cast("int") for n in fields), F.lit(0))
    rows = rows.withColumns({"total": total, "count": count})
    companies = kept(rows.groupBy("companyId").agg(
        F.sum("total").alias("all_total"), F.sum("count").alias("all_count"),
        F.array(*[F.coalesce(F.sum(f"z{n}"), F.lit(0.0)) for n in fields]).alias("sums"),
        F.array(*[F.count(f"z{n}") for n in fields]).alias("counts")), "company-levels")
    cells = rows.join(companies, "companyId").select(
        "id", "total", "count", "all_total", "all_count", "sums", "counts", F.posexplode(F.array(*[f"z{n}" for n in fields])).alias("at", "z"))
    own, filled = F.coalesce("z", F.lit(0.0)), F.col("z").isNotNull().cast("int")
    return cells.select(
        "id", "at", "z", F.lit(1.0).alias("one"),
        ((F.col("total") - own) / (F.col("count") - filled + ROW_PRIOR)).alias("row_level"),
        ((F.col("all_total") - F.col("total")) / (F.col("all_count") - F.col("count") + COMPANY_PRIOR)).alias("company_level"),
        ((F.get("sums", "at") - own) / (F.get("counts", "at") - filled + COMPANY_PRIOR)).alias("field_level"))


def _fit(cells: DataFrame, fields: int) -> list[list[float]]:
    """Weights of the levels for each field, by least squares."""
    pairs = [(a, b) for i, a in enumerate(LEVELS) for b in (*LEVELS[i:], "z")]
    sums = {r["at"]: r for r in cells.where("z is not null").groupBy("at")
            .agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a} {b}") for a, b in pairs]).collect()}
    weights = []
    for at in range(fields):
        if at not in sums:
            weights.append([0.0] * len(LEVELS))
            continue
        product = {**{(a, b): sums[at][f"{a} {b}"] for a, b in pairs}, **{(b, a): sums[at][f"{a} {b}"] for a, b in pairs}}
        system = np.array([[product[a, b] for b in LEVELS] for a in LEVELS]) + 1e-3 * np.eye(len(LEVELS))
        weights.append(np.linalg.solve(system, [product[a, "z"] for a in LEVELS]).tolist())
    return weights


def estimate_form(rows: DataFrame, form: str) -> DataFrame:
    """Estimates for the empty fields of one form's submissions.  Copies of a submission count once.
    A field that nobody filled in is estimated as 0.  Columns: form, id, field, estimate."""
    fields = list(FORM_FIELDS[form])
    once = kept(rows.dropDuplicates(["id"]).select("id", "companyId", *[F.asinh(F.col(f"field{n}").cast("double")).alias(f"v{n}") for n in fields]), "submissions")
    spread = once.agg(*[F.avg(f"v{n}").alias(f"mean{n}") for n in fields], *[F.stddev_pop(f"v{n}").alias(f"spread{n}") for n in fields]).first()
    means = [spread[f"mean{n}"] or 0.0 for n in fields]
    spreads = [spread[f"spread{n}"] or 1.0 for n in fields]
    scaled = once.select("id", "companyId", *[((F.col(f"v{n}") - m) / s).alias(f"z{n}") for n, m, s in zip(fields, means, spreads)])
    # There are many more fields than submissions: the levels are worked out twice rather than stored.
    cells = _levels(scaled, fields)

    def of_field(values: list) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), "at")

    weights = _fit(cells, len(fields))
    z = sum((of_field([w[i] for w in weights]) * F.col(level) for i, level in enumerate(LEVELS)), F.lit(0.0))
    return cells.where("z is null").select(
        F.lit(form).alias("form"), "id", of_field([f"field{n}" for n in fields]).alias("field"),
        F.sinh(z * of_field(spreads) + of_field(means)).alias("estimate"))


def missing_field_estimates(forms: dict[str, DataFrame]) -> DataFrame:
    """Estimates for the empty fields of all forms, each form learned by itself."""
    parts = [estimate_form(forms[form], form) for form in FORMS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
