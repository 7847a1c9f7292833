"""Nearest names, restated figures, the account of values and field estimates, each against a plainer computation."""

import datetime as dt
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from formtally.catalog import CATALOG_A, FORMS
from formtally.operators.estimates import estimate_form
from formtally.operators import nearest_names as nearest_names_module
from formtally.operators.nearest_names import nearest_names, unmatched_entries
from formtally.plans import jobs, reports
from formtally.sources.tables import Tables, load_tables
from frames import assert_same, spark_rows


def pieces(name):
    return {name[i:i + 3] for i in range(max(len(name) - 2, 1))}


def nearest(name, known):
    """The entry with the greatest similarity, the smallest id among equals; None if no piece is shared."""
    own = pieces(name)
    best = min((-len(own & pieces(other)) / len(own | pieces(other)), i) for i, other in known)
    return (best[1], -best[0]) if best[0] < 0 else None


def test_nearest_names_equal_brute_force(spark):
    # Made-up names of few letters, so that pieces are common and similarities tie.
    pick = random.Random(4)
    names = ["".join(pick.choice("абв \"x") for _ in range(pick.randrange(1, 14))) for _ in range(260)]
    known = list(enumerate(names[:200], 1000))
    wanted = [*names[150:], "ab", "qqq", "x"]
    got = {r["name"]: (r["id"], r["similarity"]) for r in nearest_names(
        spark.createDataFrame([(n,) for n in wanted], "name string"), spark.createDataFrame(known, "id long, name string")).collect()}
    assert got == {n: found for n in wanted if (found := nearest(n, known))}


def test_names_meet_across_parts(spark, monkeypatch):
    # Made-up names that all share their first pieces.
    monkeypatch.setattr(nearest_names_module, "WANTED_PART", 40)
    monkeypatch.setattr(nearest_names_module, "KNOWN_PART", 70)
    known = [(1000 - i, f'ооо "участник {i * 37 % 500}"') for i in range(300)]
    wanted = [f'ооо "участник {i}-{i % 7}"' for i in range(150)]
    found = nearest_names(spark.createDataFrame([(n,) for n in wanted], "name string"), spark.createDataFrame(known, "id long, name string"))
    assert {r["name"]: (r["id"], r["similarity"]) for r in found.collect()} == {n: nearest(n, known) for n in wanted}
    # Pairs of names would be 45,000 rows; none of the joined rows are pairs.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_unmatched_entries_on_tables(spark, odd):
    t = load_tables(spark, odd)
    got = {r["line_no"]: r for r in unmatched_entries(t.roster, t.companies).collect()}

    def folded(name):
        text = unicodedata.normalize("NFKC", name or "").casefold()
        return " ".join(text.split()).replace("«", '"').replace("»", '"')

    companies = t.companies.collect()
    inns = {int(c["inn"]) for c in companies if c["inn"] and c["inn"].isascii() and c["inn"].isdigit()}
    known = [(c["id"], folded(c["name"])) for c in companies if folded(c["name"])]
    names = {c["id"]: c["name"] for c in companies}
    rows = [r for r in t.roster.collect() if not (r["inn"].strip().isdigit() and int(r["inn"]) in inns)]
    assert set(got) == {r["line_no"] for r in rows} and rows
    for r in rows:
        found = nearest(folded(r["name"]), known) if folded(r["name"]) else None
        expected = (found[0], names[found[0]], found[1]) if found else (None, None, None)
        assert tuple(got[r["line_no"]]) == (r["line_no"], r["ref"], r["name"], r["inn"], *expected)


def test_restatements_equal_two_runs(spark, sf001):
    t = load_tables(spark, sf001)

    def run(day):
        known = Tables(t.companies, {f: rows.where(F.col("created_at") < F.lit(day).cast("timestamp")) for f, rows in t.forms.items()})
        report = reports.report_keyed(known, t.roster, "2021-06-01", None, dt.date(2024, 12, 31))
        return {(r["ref"], r["year"], r["label"], r["metric"]): r["value"] for r in report.collect()}

    published, current = run(dt.date(2025, 1, 15)), run(dt.date(2026, 1, 15))
    expected = sorted(((*cell, published.get(cell), value) for cell, value in current.items() if published.get(cell) != value), key=str)
    got = jobs.report_restatements(spark, sf001)
    assert_same(spark_rows(got, got.columns), spark_rows(spark.createDataFrame(expected, got.schema), got.columns))
    assert len(expected) > 100


def test_account_of_values_adds_up(spark, sf001):
    t = load_tables(spark, sf001)
    account = jobs.report_reconciliation(spark, sf001).toPandas()
    assert set(account["outcome"]) <= {"unregistered", "outside_window", "not_on_roster", "no_quarter", "reported"}
    rows = {form: t.form(form).count() for form in FORMS}
    by_metric = account.groupby("metric")[["rows", "printed", "total"]].sum()
    assert by_metric["rows"].to_dict() == {m.name: rows[m.form] for m in CATALOG_A.metrics}
    printed = reports.report_dense(t, t.roster, as_of=jobs.RUN_DATE).groupBy("metric").agg(F.sum("value").alias("v")).collect()
    assert by_metric["printed"].to_dict() == pytest.approx({r["metric"]: r["v"] for r in printed}, rel=1e-12)
    for metric in CATALOG_A.metrics[:3]:
        total = t.form(metric.form).agg(F.sum(f"field{metric.fields[0]}")).first()[0]
        assert by_metric["total"][metric.name] == pytest.approx(float(total), rel=1e-12)


def test_estimates_beat_the_median(spark, sf001):
    # Blank a tenth of the filled values and compare their estimates with the truth.
    rows = load_tables(spark, sf001).form("RA").dropDuplicates(["id"])
    fields = [c for c in rows.columns if c.startswith("field")]
    hidden = {c: F.pmod(F.xxhash64("id", F.lit(c)), F.lit(10)) == 0 for c in fields}
    blanked = rows.withColumns({c: F.when(~hidden[c], F.col(c)) for c in fields})
    estimates = estimate_form(blanked, "RA").toPandas()
    assert estimates["estimate"].notna().all() and not estimates.duplicated(["id", "field"]).any()
    assert len(estimates) == blanked.select(sum(F.count_if(F.col(c).isNull()) for c in fields)).first()[0]
    truth = rows.toPandas().set_index("id")[fields].astype(float)
    known = blanked.toPandas().set_index("id")[fields].astype(float)
    quotients = []
    for field, part in estimates.groupby("field"):
        real = truth.loc[part["id"], field].to_numpy()
        seen = ~np.isnan(real)
        error = np.abs(part["estimate"].to_numpy() - real)[seen].mean()
        quotients.append(error / np.abs(known[field].median() - real[seen]).mean())
    assert len(quotients) == len(fields) and np.mean(quotients) < 1


def test_estimates_without_any_value(spark):
    rows = spark.createDataFrame([(1, 5, None, None), (1, 5, None, None), (2, 5, None, 3.0)], "id long, companyId long, field7 double, field13 double")
    got = sorted((r["id"], r["field"], round(r["estimate"], 6)) for r in estimate_form(rows, "OZ").collect())
    assert got == [(1, "field13", 3.0), (1, "field7", 0.0), (2, "field7", 0.0)]
