"""Report analytics, sketches and predictive scores against brute-force versions."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formtally import session
from formtally.operators import estimates, models, quality, sketches, trends
from formtally.sources.tables import load_tables


@pytest.fixture(scope="module")
def report(spark):
    rows = []
    series = {("r1", "m"): [1.0, 2.0, 4.0, 8.0, 16.0, 32.0], ("r2", "m"): [3.0, 3.0, 0.0, 5.0, 5.0, 1.0]}
    quarters = [(2023, "Q3"), (2023, "Q4"), (2024, "Q1"), (2024, "Q2"), (2024, "Q3"), (2024, "Q4")]
    for (ref, metric), vals in series.items():
        for (year, label), v in zip(quarters, vals):
            rows.append((ref, "n", 1, year, label, metric, v))
    return spark.createDataFrame(rows, "ref string, name string, inn bigint, year bigint, label string, metric string, value double")


def by_key(df, cols):
    return {(r["ref"], r["year"], r["label"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_quarter_over_quarter(report):
    got = by_key(trends.quarter_over_quarter(report), ["previous", "change"])
    assert got[("r1", 2023, "Q3")] == (None, None)
    assert got[("r1", 2024, "Q1")] == (2.0, 2.0)
    assert got[("r2", 2024, "Q4")] == (5.0, -4.0)


def test_rolling_and_ytd(report):
    rolling = by_key(trends.rolling_four_quarters(report), ["rolling", "quarters"])
    assert rolling[("r1", 2023, "Q4")] == (3.0, 2)
    assert rolling[("r1", 2024, "Q3")] == (2.0 + 4 + 8 + 16, 4)
    ytd = by_key(trends.year_to_date(report), ["ytd"])
    assert ytd[("r1", 2024, "Q2")] == (12.0,)
    assert ytd[("r1", 2023, "Q4")] == (3.0,)


def test_rank_ties_share(report, spark):
    extra = spark.createDataFrame([("r3", "n", 1, 2024, "Q1", "m", 4.0)], report.schema)
    got = by_key(trends.metric_rank(report.unionByName(extra)), ["rank", "refs"])
    assert got[("r1", 2024, "Q1")] == (1, 3) and got[("r3", 2024, "Q1")] == (1, 3)
    assert got[("r2", 2024, "Q1")] == (3, 3)


def test_reconcile(spark, report):
    dense = report.unionByName(report.where("ref = 'r1' AND label = 'Q1' AND year = 2024"))
    keyed = report.where("NOT (ref = 'r2' AND label = 'Q4' AND year = 2024)")
    got = {(r["ref"], r["year"], r["label"]): (r["dense_total"], r["keyed_value"])
           for r in trends.reconcile(dense, keyed).collect()}
    assert got == {("r1", 2024, "Q1"): (8.0, 4.0), ("r2", 2024, "Q4"): (1.0, None)}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def test_sketches_within_bounds(tables):
    exact = {(r["year"], r["label"]): r["companies"]
             for r in quality.claims_by_quarter(tables).collect()}
    ra = tables.form("RA")
    filers = {(r["year"], r["label"]): r["filers_estimate"] for r in sketches.distinct_filers(ra).collect()}
    raw = ra.select("companyId", F.year("period").alias("y"), F.month("period").alias("m")) \
        .where("m IN (3, 6, 9, 12)").groupBy("y", "m").agg(F.count_distinct("companyId").alias("n")).collect()
    truth = {(r["y"], f"Q{r['m'] // 3}"): r["n"] for r in raw}
    for key, n in truth.items():
        assert abs(filers[key] - n) <= 0.05 * n
    assert set(exact) <= set(truth)

    claims = quality.company_quarter_claims(tables).where("claims IS NOT NULL")
    groups = defaultdict(list)
    for r in claims.collect():
        groups[(r["year"], r["label"])].append(r["claims"])
    for r in sketches.claim_quantiles(claims).collect():
        vals = sorted(groups[(r["year"], r["label"])])
        n = len(vals)
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)

    counts = defaultdict(int)
    for r in ra.select("companyId").collect():
        counts[r["companyId"]] += 1
    total = sum(counts.values())
    hitters = {r["companyId"]: r["rows_estimate"] for r in sketches.heavy_hitters(ra).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * total} <= set(hitters)
    assert all(counts[c] >= 0.009 * total and abs(k - counts[c]) <= 0.001 * total for c, k in hitters.items())


def test_outlier_medians_are_exact(tables):
    values = quality.company_quarter_claims(tables).where("claims IS NOT NULL")
    groups = defaultdict(list)
    for r in values.collect():
        groups[(r["year"], r["label"])].append(r["claims"])

    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return (xs[(n - 1) // 2] + xs[n // 2]) / 2

    for r in quality.outlier_cells(tables).collect():
        vals = groups[(r["year"], r["label"])]
        med = median(vals)
        assert r["median"] == pytest.approx(med)
        assert r["mad"] == pytest.approx(median([abs(v - med) for v in vals]))
        assert abs(r["value"] - med) > 5 * r["mad"]


def test_forecast_beats_mean_on_held_out_quarter(tables):
    history = quality.company_quarter_claims(tables).where("claims IS NOT NULL")
    last = history.groupBy("companyId").agg(F.max(F.col("year") * 4 + F.substring("label", 2, 1).cast("int")).alias("lq"))
    held = history.join(last, "companyId").where(F.col("year") * 4 + F.substring("label", 2, 1).cast("int") == F.col("lq"))
    train = history.join(held.select("companyId", "year", "label"), ["companyId", "year", "label"], "left_anti")
    forecast = models.claims_forecast(train).join(
        held.select("companyId", "year", "label", F.col("claims").alias("actual")), ["companyId", "year", "label"]
    )
    rows = forecast.collect()
    assert len(rows) > 10
    err = sum(abs(r["forecast"] - r["actual"]) for r in rows) / len(rows)
    scale = sum(abs(r["actual"]) for r in rows) / len(rows)
    assert err < scale


def test_late_risk_is_a_probability_better_than_platform_rate(tables):
    risk = models.late_filing_risk(tables.forms, tables.companies).collect()
    assert risk and all(0.0 <= r["probability"] <= 1.0 for r in risk)
    rate = risk[0]["platform_rate"]
    brier_model = sum((r["probability"] - r["late_submissions"] / r["submissions"]) ** 2 for r in risk)
    brier_flat = sum((rate - r["late_submissions"] / r["submissions"]) ** 2 for r in risk)
    assert brier_model <= brier_flat


def test_anomaly_score_flags_planted_outlier(spark, tables):
    ra = tables.form("RA")
    # One made-up submission with a field far outside its company's history.
    planted = ra.where("field13 IS NOT NULL").limit(1).withColumn("id", F.lit(-1).cast("long")) \
        .withColumn("field13", F.lit(9_000_000_000_000_000).cast("decimal(18,2)"))
    forms = dict(tables.forms, RA=ra.unionByName(planted))
    scores = models.submission_anomaly_scores({"RA": forms["RA"], "OZ": forms["OZ"], "RCP": forms["RCP"]})
    top = scores.orderBy(F.col("score").desc()).first()
    assert top["id"] == -1 and top["top_field"] == "field13"


def test_ranks_and_sizes_reach_the_report_in_one_join(report):
    plan = trends.metric_rank(report)._jdf.queryExecution().optimizedPlan().toString()
    assert "value" in next(line for line in plan.splitlines() if "Join" in line)


def test_anomaly_scores_find_distinct_submissions_once(tables):
    plan = models.submission_anomaly_scores(tables.forms)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(" not in plan


def test_missing_fields_are_not_stored_one_by_one(tables, monkeypatch):
    stored = []

    def kept(rows, name):
        stored.append(session.kept(rows, name))
        return stored[-1]

    monkeypatch.setattr(estimates, "kept", kept)
    submissions = tables.form("OZ")
    assert estimates.estimate_form(submissions, "OZ").count() > 0
    assert stored and all(rows.count() <= submissions.count() for rows in stored)
