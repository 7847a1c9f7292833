"""Yearly claims are compared as exact sums."""

import datetime as dt
from decimal import Decimal

from formtally.operators.quality import top_companies_by_claims
from formtally.sources.tables import Tables, form_schema


def test_equal_sums_rank_by_company(spark):
    schema = form_schema("RA")

    def row(number, company, month, claims):
        filled = {"id": number, "companyId": company, "period": dt.date(2024, month, 1),
                  "created_at": dt.datetime(2024, month, 20), "field13": Decimal(claims)}
        return tuple(filled.get(name) for name in schema.names)

    forms = spark.createDataFrame([row(1, 1, 3, "0.60"), row(2, 2, 3, "0.10"), row(3, 2, 6, "0.20"), row(4, 2, 9, "0.30")], schema)
    companies = spark.createDataFrame([(1, "A", "1"), (2, "B", "2")], "id long, name string, inn string")
    got = top_companies_by_claims(Tables(companies, {"RA": forms})).orderBy("rank").collect()
    assert [(r["companyId"], r["claims"]) for r in got] == [(1, 0.6), (2, 0.6)]
