"""Roster parsing and roster rules."""

import pytest

from formtally.operators import roster as R
from formtally.sources.tables import load_tables

HEADER = "\ufeff,Ссылка,Родитель,Наименование,КодПоОКПО,ИНН"


def lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_no bigint, line string")


def test_parsing_round_trips_the_parsed_roster(spark, sf001):
    t = load_tables(spark, sf001)
    expected = sorted(tuple(r) for r in t.roster.select("line_no", "ref", "inn").collect())
    assert sorted(tuple(r) for r in R.roster_by_name(t.roster_lines).collect()) == expected
    assert sorted(tuple(r) for r in R.roster_by_position(t.roster_lines).collect()) == expected


def test_by_name_quotes_bom_and_blank_lines(spark):
    # Made-up roster lines with quoted commas, doubled quotes and edge spaces.
    df = lines(spark, [
        HEADER,
        '0,h1,,"ООО ""Альфа"", филиал",123," 7700000001"',
        "   ",
        "1,h2,h1,Beta,,0274000002",
        "",
    ])
    got = [tuple(r) for r in R.roster_by_name(df).orderBy("line_no").collect()]
    assert got == [(1, "h1", " 7700000001"), (3, "h2", "0274000002")]


def test_by_name_finds_reordered_columns(spark):
    df = lines(spark, ["ИНН,x,Ссылка", "7700000001,skip,h1"])
    assert [tuple(r) for r in R.roster_by_name(df).collect()] == [(1, "h1", "7700000001")]


def test_by_name_fails_on_missing_header_or_ragged_line(spark):
    with pytest.raises(Exception, match="lacks"):
        R.roster_by_name(lines(spark, [",Ссылка,Родитель", "0,h1,"])).collect()
    with pytest.raises(Exception, match="ragged"):
        R.roster_by_name(lines(spark, [HEADER, "0,h1,,x,,1,extra"])).collect()


def test_by_position_ignores_header(spark):
    df = lines(spark, ["whatever header", "0,h1,,n,,77", "1,h2,,n,,88"])
    assert [tuple(r) for r in R.roster_by_position(df).orderBy("line_no").collect()] == [
        (1, "h1", "77"), (2, "h2", "88")
    ]


def roster(spark, rows):
    return spark.createDataFrame(rows, "line_no bigint, ref string, inn string")


def test_canonical_refs(spark):
    ints = roster(spark, [(1, "007", "1"), (2, "+8", ""), (3, "-0", "2")])
    assert [r["ref"] for r in R.canonical_refs(ints).orderBy("line_no").collect()] == ["7", "8", "0"]
    mixed = roster(spark, [(1, "007", "1"), (2, "x", "2")])
    assert [r["ref"] for r in R.canonical_refs(mixed).orderBy("line_no").collect()] == ["007", "x"]


def test_violations(spark):
    long_ref = "r" * 256
    df = roster(spark, [(1, "a", "0274"), (2, "b", "274"), (3, "", " 5 "), (4, long_ref, "x"), (5, "c", "")])
    got = sorted((r["line_no"], r["reason"]) for r in R.roster_violations(df).collect())
    assert got == [
        (1, "inn_repeated"), (2, "inn_repeated"), (3, "ref_invalid"),
        (4, "inn_invalid"), (4, "ref_invalid"), (5, "inn_invalid"),
    ]


def test_last_entry_and_conflicts(spark):
    df = roster(spark, [(1, "a", "0274"), (2, "b", "274"), (3, "a", "999"), (4, "c", " "), (5, "d", "5")])
    kept = R.drop_blank_inn(df)
    last = R.last_entry_per_inn(kept.select("line_no", "ref", R.roster_inn(kept).alias("inn")))
    assert sorted(tuple(r) for r in last.collect()) == [(5, "d", 5), (274, "b", 2), (999, "a", 3)]
    conflicts = sorted(tuple(r) for r in R.hash_conflicts(df).collect())
    assert conflicts == [("inn", "274", 2, 2), ("ref", "a", 2, 2)]


def test_name_mismatch_normalisation(spark):
    # Made-up names differing only in case, spacing and quote style, plus a real difference.
    companies = spark.createDataFrame(
        [(1, 'ООО «Альфа»', "0000000001"), (2, "Beta  Ltd", "0000000002"), (3, "Gamma", "0000000003"),
         (4, None, "0000000004")],
        "id bigint, name string, inn string",
    )
    listed = spark.createDataFrame(
        [(1, 'ооо "альфа"', "1"), (2, " beta ltd", "2"), (3, "Gamma Group", "3"), (4, "Delta", "4")],
        "line_no bigint, name string, inn string",
    )
    got = sorted((r["line_no"], r["company_id"]) for r in R.roster_name_mismatch(listed, companies).collect())
    assert got == [(3, 3), (4, 4)]


def test_coverage_counts_add_up(spark, sf001):
    t = load_tables(spark, sf001)
    row = R.roster_coverage(t.roster, t.companies).first()
    assert row["roster_rows"] == t.roster.count()
    assert row["roster_rows"] == row["blank_inn_rows"] + row["matched_rows"] + row["unmatched_rows"]
    assert 0 < row["matched_companies"] <= t.companies.count()


def test_name_mismatch_matches_python(spark, sf001):
    import re
    import unicodedata

    t = load_tables(spark, sf001)

    def norm(s):
        s = unicodedata.normalize("NFKC", s).casefold().strip()
        return re.sub(r"\s+", " ", s).replace("«", '"').replace("»", '"')

    companies = [(r["id"], r["name"], r["inn"]) for r in t.companies.collect()]
    expected = set()
    for r in t.roster.collect():
        if not (r["inn"].isascii() and r["inn"].isdigit()):
            continue
        for cid, cname, cinn in companies:
            if cinn is None or not (cinn.isascii() and cinn.isdigit()) or int(cinn) != int(r["inn"]):
                continue
            if not r["name"] or not cname or norm(r["name"]) != norm(cname):
                expected.add((r["line_no"], cid))
    got = {(x["line_no"], x["company_id"]) for x in R.roster_name_mismatch(t.roster, t.companies).collect()}
    assert got == expected
