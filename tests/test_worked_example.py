"""The three reports on a small hand-worked example.

Companies: Alpha (1) and Beta (2, INN with a leading zero) are on the roster,
Gamma (3) files but is not listed, Delta (4) is listed but files nothing.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from formtally.catalog import FORM_FIELDS
from formtally.plans import reports
from formtally.sources.tables import COMPANY_SCHEMA, Tables, conform, form_schema

D = dt.date


def _form(spark, form, rows):
    schema = form_schema(form)
    names = [f.name for f in schema.fields]
    out = []
    for i, (cid, period, fields) in enumerate(rows):
        rec = {n: None for n in names}
        rec.update(id=1000 * cid + i, companyId=cid, period=period,
                   created_at=dt.datetime(period.year, period.month, period.day) + dt.timedelta(days=40))
        for n, v in fields.items():
            assert n in FORM_FIELDS[form]
            rec[f"field{n}"] = Decimal(str(v))
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, schema)


def example_tables(spark, companies=None, ra_extra=(), roster_rows=None):
    companies = companies or [
        (1, "Alpha", "7700000001"),
        (2, "Beta", "0274000002"),
        (3, "Gamma", "7700000003"),
        (4, "Delta", "7700000004"),
    ]
    ra = [
        (1, D(2024, 3, 1), {13: 2, 5: 10, 161: 1}),
        (1, D(2024, 3, 1), {13: 3, 161: 2}),
        (1, D(2024, 6, 1), {13: 7}),
        (2, D(2024, 3, 1), {162: 4}),
        (3, D(2024, 3, 1), {13: 9}),
        *ra_extra,
    ]
    oz = [(1, D(2024, 3, 1), {13: 100.5, 7: 20})]
    rcp = [(1, D(2024, 3, 1), {10: 1}), (1, D(2024, 12, 1), {10: 2})]
    roster_rows = roster_rows or [(1, "h1", "7700000001"), (2, "h2", "274000002"), (3, "h4", "7700000004")]
    roster = spark.createDataFrame(roster_rows, "line_no bigint, ref string, inn string")
    return Tables(
        companies=conform(spark.createDataFrame(companies, COMPANY_SCHEMA), COMPANY_SCHEMA),
        forms={"RA": _form(spark, "RA", ra), "OZ": _form(spark, "OZ", oz), "RCP": _form(spark, "RCP", rcp)},
        roster=roster,
    )


def cell(df, ref, label, metric, year=2024):
    rows = df.where(
        (F.col("ref") == ref) & (F.col("year") == year) & (F.col("label") == label) & (F.col("metric") == metric)
    ).collect()
    return [r["value"] for r in rows]


@pytest.fixture(scope="module")
def tables(spark):
    return example_tables(spark)


def test_dense_report(spark, tables):
    dense = reports.report_dense(tables, tables.roster, "2024-03-01", "2024-06-01").cache()
    assert dense.count() == 2 * 2 * 31
    assert cell(dense, "h1", "Q1", "Claims_count") == [5.0]
    assert cell(dense, "h1", "Q2", "Claims_count") == [0.0]
    assert cell(dense, "h1", "Q1", "Track_Defects") == [10.0]
    assert cell(dense, "h2", "Q1", "Track_Defects") == [0.0]
    assert cell(dense, "h1", "Q1", "Cost_Calculator") == [100.5]
    assert cell(dense, "h1", "Q1", "Post_Sale_Repair_Costs") == [20.0]
    assert cell(dense, "h1", "Q4", "Contracts_Realize") == []
    assert {r["ref"] for r in dense.select("ref").distinct().collect()} == {"h1", "h2"}
    assert dense.where(F.col("ref") == "h2").select("inn").distinct().first()["inn"] == 274000002


def test_keyed_report(spark, tables):
    keyed = reports.report_keyed(tables, tables.roster, "2024-03-01", "2024-06-01").cache()
    assert keyed.count() == 2 * 2 * 33
    assert keyed.groupBy("ref", "year", "label", "metric").count().where("count > 1").count() == 0
    assert cell(keyed, "h1", "Q1", "Claims_count") == [5.0]
    assert cell(keyed, "h1", "Q2", "Claims_count") == [0.0]
    assert cell(keyed, "h1", "Q1", "Track_Defects") == [3.0]
    assert cell(keyed, "h2", "Q1", "Track_Defects") == [4.0]
    assert cell(keyed, "h1", "Q1", "Cost_Calculator") == [100.5]
    assert cell(keyed, "h1", "Q1", "Post_Sale_Repair_Costs") == [0.0]


def test_sparse_report(spark, tables):
    sparse = reports.report_sparse(tables, tables.roster).cache()
    assert sparse.count() == 3 * 23 + 2 + 6
    assert cell(sparse, "h1", "Q1", "Claims_count") == [5.0]
    assert cell(sparse, "h1", "Q2", "Claims_count") == [7.0]
    assert cell(sparse, "h1", "Q1", "Track_Defects") == [10.0]
    assert cell(sparse, "h2", "Q1", "Track_Defects") == [None]
    assert cell(sparse, "h1", "Q4", "Contracts_Realize") == [3.0]


def test_repeated_cell_differs_by_profile(spark):
    # An extra RA row for Alpha dated later in the same quarter-end month.
    t = example_tables(spark, ra_extra=[(1, D(2024, 3, 15), {13: 1})])
    dense = reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01")
    keyed = reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01")
    sparse = reports.report_sparse(t, t.roster)
    assert sorted(cell(dense, "h1", "Q1", "Claims_count")) == [1.0, 5.0]
    assert cell(keyed, "h1", "Q1", "Claims_count") == [1.0]
    assert sorted(cell(sparse, "h1", "Q1", "Claims_count")) == [1.0, 5.0]


def test_last_row_wins_even_when_null(spark):
    # The later-dated row in the quarter carries no field13 at all.
    t = example_tables(spark, ra_extra=[(1, D(2024, 3, 20), {14: 1})])
    keyed = reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01")
    assert cell(keyed, "h1", "Q1", "Claims_count") == [0.0]
    assert cell(keyed, "h1", "Q1", "Accepted_Claims") == [1.0]


def test_off_month_row_keeps_company_active_in_dense(spark):
    # Gamma's row moved to April: no label, but a roster entry for Gamma still gets a block.
    roster = [(1, "h1", "7700000001"), (2, "h2", "274000002"), (3, "h3", "7700000003")]
    t = example_tables(spark, ra_extra=[(3, D(2024, 4, 1), {13: 4})], roster_rows=roster)
    dense = reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01")
    assert cell(dense, "h3", "Q1", "Claims_count") == [9.0]
    assert cell(dense, "h3", "Q2", "Claims_count") == [0.0]
    with pytest.raises(Exception, match="quarter-end month"):
        reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01").count()


def test_bad_inn_of_a_filer_fails_dense_and_keyed(spark):
    # Gamma files forms but its INN has a letter; Gamma is not even on the roster.
    companies = [(1, "Alpha", "7700000001"), (2, "Beta", "0274000002"), (3, "Gamma", "77O0000003")]
    t = example_tables(spark, companies=companies)
    with pytest.raises(Exception, match="INN is not an integer"):
        reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01").count()
    with pytest.raises(Exception, match="INN is not an integer"):
        reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01").count()
    sparse = reports.report_sparse(t, t.roster)
    assert sparse.count() == 3 * 23 + 2 + 6


def test_bad_inn_outside_window_is_ignored(spark):
    # Delta (no forms) has a malformed INN: the reports do not read it.
    companies = [(1, "Alpha", "7700000001"), (2, "Beta", "0274000002"), (3, "Gamma", "7700000003"), (4, "Delta", None)]
    t = example_tables(spark, companies=companies)
    assert reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01").count() == 124


def test_sparse_fails_on_roster_violations(spark):
    roster = [(1, "h1", "7700000001"), (2, "h2", "274000002"), (3, "h4", "")]
    t = example_tables(spark, roster_rows=roster)
    with pytest.raises(Exception, match="load rules"):
        reports.report_sparse(t, t.roster).count()
    roster = [(1, "h1", "7700000001"), (2, "h1b", "7700000001")]
    t = example_tables(spark, roster_rows=roster)
    with pytest.raises(Exception, match="load rules"):
        reports.report_sparse(t, t.roster).count()


def test_keyed_roster_rules(spark):
    # Same INN listed twice (the later line wins) and a whitespace-only INN dropped.
    roster = [(1, "h1", "7700000001"), (2, "h2", "274000002"), (3, "h9", "7700000001"), (4, "hx", " \t")]
    t = example_tables(spark, roster_rows=roster)
    keyed = reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01")
    assert {r["ref"] for r in keyed.select("ref").distinct().collect()} == {"h9", "h2"}
    dense = reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01")
    with pytest.raises(Exception, match="roster INN"):
        dense.count()


def test_keyed_one_hash_two_inns_first_company_wins(spark):
    # Beta's roster ref changed to h1: Alpha (smaller company id, same form rank) fixes it.
    roster = [(1, "h1", "7700000001"), (2, "h1", "274000002")]
    t = example_tables(spark, roster_rows=roster)
    keyed = reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01")
    assert keyed.select("ref", "name", "inn").distinct().collect() == [("h1", "Alpha", 7700000001)]
    assert cell(keyed, "h1", "Q1", "Track_Defects") == [3.0]


def test_integer_refs_become_canonical_in_keyed(spark):
    roster = [(1, "007", "7700000001"), (2, "8", "274000002")]
    t = example_tables(spark, roster_rows=roster)
    keyed = reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01")
    assert {r["ref"] for r in keyed.select("ref").distinct().collect()} == {"7", "8"}


def test_window_across_year_end_and_reversed(spark, tables):
    # Only the December annual row falls in the window: its year sum is cut short.
    dense = reports.report_dense(tables, tables.roster, "2024-12-01", "2025-03-01")
    assert dense.count() == 2 * 31
    assert cell(dense, "h1", "Q4", "Contracts_Realize") == [2.0]
    keyed = reports.report_keyed(tables, tables.roster, "2024-06-01", "2024-03-01")
    assert keyed.count() == 0


def test_sparse_fails_on_the_platform_roster(spark, sf001):
    # The platform roster has entries with an empty INN, which the strict load rejects.
    from formtally.sources.tables import load_tables

    t = load_tables(spark, sf001)
    with pytest.raises(Exception, match="load rules"):
        reports.report_sparse(t, t.roster).count()
