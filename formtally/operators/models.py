"""Predictive scores built from the form history with Spark aggregates and windows.

* ``claims_forecast``: next-quarter Claims_count per company, a damped blend of a
  per-company least-squares trend (``regr_slope``/``regr_intercept``), the same
  quarter a year before and the recent mean.
* ``submission_anomaly_scores``: z-scores of each submission's fields on a signed
  log scale against the company's and the platform's history.
* ``late_filing_risk``: probability that a company's next form arrives more
  than 90 days late; a Beta-Binomial (empirical Bayes) rate that shrinks each
  company's recent lateness toward the platform rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.catalog import FORM_FIELDS, FORMS
from formtally.functions.periods import quarter_ordinal
from formtally.operators.quality import DAY_MICROS, LATE_DAYS, filed_labels
from formtally.session import kept



def _year(q: F.Column) -> F.Column:
    return F.floor(q / 4).cast("long")


def _label(q: F.Column) -> F.Column:
    return F.concat(F.lit("Q"), (F.pmod(q, F.lit(4)) + 1).cast("string"))


def claims_forecast(quarter_claims: DataFrame, min_history: int = 1) -> DataFrame:
    """Forecast each company's Claims_count for the quarter after its last filed one.

    ``quarter_claims``: companyId, year, label, claims (quarters without claims are
    counted as 0 between the first and last filed quarter).  Columns: companyId,
    year, label, forecast, trend, seasonal, recent_mean, history_quarters."""
    hist = quarter_claims.select(
        "companyId", quarter_ordinal("year", "label").alias("q"), F.coalesce("claims", F.lit(0.0)).alias("y")
    )
    stats = hist.groupBy("companyId").agg(
        F.max("q").alias("last_q"), F.count(F.lit(1)).alias("history_quarters"),
        F.regr_slope("y", "q").alias("slope"), F.regr_intercept("y", "q").alias("intercept"),
    ).where(F.col("history_quarters") >= min_history)
    recent = hist.join(stats.select("companyId", "last_q"), "companyId") \
        .where(F.col("q") > F.col("last_q") - 4) \
        .groupBy("companyId").agg(
            F.avg("y").alias("recent_mean"),
            F.max(F.when(F.col("q") == F.col("last_q") - 3, F.col("y"))).alias("seasonal"),
        )
    model = stats.join(recent, "companyId")
    next_q = F.col("last_q") + 1
    trend = F.col("intercept") + F.col("slope") * next_q
    blended = F.when(F.col("slope").isNull(), F.col("recent_mean")).otherwise(
        0.4 * trend + 0.3 * F.coalesce(F.col("seasonal"), F.col("recent_mean")) + 0.3 * F.col("recent_mean")
    )
    return model.select(
        "companyId", _year(next_q).alias("year"), _label(next_q).alias("label"),
        F.greatest(blended, F.lit(0.0)).alias("forecast"),
        trend.alias("trend"), "seasonal", "recent_mean", "history_quarters",
    )


def _log_scale(col: F.Column) -> F.Column:
    """Signed log1p: keeps order and sign, tames amounts spanning many magnitudes."""
    return F.signum(col) * F.log1p(F.abs(col))


def submission_anomaly_scores(forms: dict[str, DataFrame], min_history: int = 5) -> DataFrame:
    """Score every distinct submission by its most unusual field.

    Each field is put on a signed log scale; its z-score is taken against the
    company's mean and standard deviation (companies with at least
    ``min_history`` values of that field) and against the platform's.  The
    submission score is the largest z over its fields and both baselines (0 when
    every field is NULL).  All statistics are sums and counts, which aggregate
    map-side, so a company holding a large share of the rows costs no skew.
    Columns: form, id, companyId, period, score, company_score, platform_score,
    top_field."""
    parts = []
    for form in FORMS:
        fields = [f"field{n}" for n in FORM_FIELDS[form]]
        subs = forms[form].dropDuplicates(["id"])
        # Both baselines and the scores read the distinct submissions, which are found only once.
        logged = kept(subs.select("id", "companyId", "period", *[_log_scale(F.col(f).cast("double")).alias(f) for f in fields]), "submissions")
        stats = []
        for f in fields:
            stats += [F.avg(f).alias(f"mu_{f}"), F.stddev_pop(f).alias(f"sd_{f}"), F.count(f).alias(f"n_{f}")]
        company = logged.groupBy("companyId").agg(*stats)
        platform = logged.agg(F.struct(*stats).alias("p")).scalar()
        scored = logged.join(company, "companyId")

        def z(value, mean, spread, enough=F.lit(True)):
            return F.when(enough & (spread > 0), F.abs(value - mean) / spread)

        zs = scored.select(
            "id", "companyId", "period",
            *[z(F.col(f), F.col(f"mu_{f}"), F.col(f"sd_{f}"), F.col(f"n_{f}") >= min_history).alias(f"cz_{f}")
              for f in fields],
            *[z(F.col(f), platform[f"mu_{f}"], platform[f"sd_{f}"]).alias(f"pz_{f}") for f in fields],
        )
        zero = F.lit(0.0)
        per_field = zs.select(
            "id", "companyId", "period",
            F.greatest(*[F.coalesce(F.col(f"cz_{f}"), zero) for f in fields]).alias("company_score"),
            F.greatest(*[F.coalesce(F.col(f"pz_{f}"), zero) for f in fields]).alias("platform_score"),
            F.greatest(*[
                F.struct(F.greatest(F.coalesce(F.col(f"cz_{f}"), zero), F.coalesce(F.col(f"pz_{f}"), zero)).alias("z"),
                         F.lit(f).alias("f"))
                for f in fields
            ]).alias("best"),
        )
        parts.append(per_field.select(
            F.lit(form).alias("form"), "id", "companyId", "period",
            F.greatest("company_score", "platform_score").alias("score"),
            "company_score", "platform_score",
            F.when(F.col("best.z") > 0, F.col("best.f")).alias("top_field"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_filing_risk(forms: dict[str, DataFrame], companies: DataFrame,
                     prior_strength: float = 10.0, half_life_quarters: float = 8.0) -> DataFrame:
    """Chance that each registered company's next form (the quarter after its latest
    labelled period) arrives more than 90 days late.

    Each distinct past submission is weighted by recency (half-life in quarters)
    and the weighted late share is shrunk toward the platform's late share with a
    Beta prior of ``prior_strength`` pseudo-submissions.  Columns: companyId,
    year, label, probability, submissions, late_submissions, platform_rate."""
    parts = []
    for form in FORMS:
        subs = forms[form].select("id", "companyId", "period", "created_at").dropDuplicates(["id"])
        labelled = filed_labels(form, subs).where(F.col("label").isNotNull())
        late = F.unix_micros("created_at") >= (
            (F.unix_date("period").cast("long") + LATE_DAYS) * DAY_MICROS
        )
        parts.append(labelled.select(
            "companyId", quarter_ordinal("year", "label").alias("q"), late.cast("double").alias("late")
        ))
    hist = parts[0]
    for part in parts[1:]:
        hist = hist.unionByName(part)
    per_quarter = hist.groupBy("companyId", "q").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("k")
    ).join(companies.select(F.col("id").alias("companyId")), "companyId", "left_semi")
    last = per_quarter.groupBy("companyId").agg(F.max("q").alias("last_q"))
    weighted = per_quarter.join(last, "companyId").withColumn(
        "w", F.pow(F.lit(0.5), (F.col("last_q") - F.col("q")) / F.lit(half_life_quarters))
    )
    per = weighted.groupBy("companyId").agg(
        F.max("last_q").alias("last_q"), F.sum(F.col("w") * F.col("n")).alias("w"),
        F.sum(F.col("w") * F.col("k")).alias("wl"),
        F.sum("n").alias("submissions"), F.sum("k").cast("long").alias("late_submissions"),
    )
    rate = per_quarter.agg(F.sum("k") / F.sum("n")).scalar()
    next_q = F.col("last_q") + 1
    return per.select(
        "companyId", _year(next_q).alias("year"), _label(next_q).alias("label"),
        ((F.col("wl") + F.lit(prior_strength) * rate) / (F.col("w") + F.lit(prior_strength))).alias("probability"),
        "submissions", "late_submissions", rate.alias("platform_rate"),
    )
