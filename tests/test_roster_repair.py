"""The repaired roster against a plain row-by-row version, and its file against the strict load."""

import unicodedata

import pytest
from formtally.operators.roster import roster_by_name, roster_violations
from formtally.operators.roster_repair import publish_roster, repaired
from formtally.sources.tables import load_tables

ROSTER = "line_no long, idx string, ref string, parent string, name string, okpo string, inn string"


def plain_name(name):
    folded = " ".join(unicodedata.normalize("NFKC", name or "").casefold().split())
    return folded.replace("«", '"').replace("»", '"')


def typed(inn):
    inn = (inn or "").strip()
    return int(inn) if inn.isascii() and inn.isdigit() and 1 <= int(inn) <= 999999999999 else None


def by_hand(roster, companies):
    numbers = {}
    for c in companies:
        if typed(c["inn"]) and plain_name(c["name"]):
            numbers.setdefault(plain_name(c["name"]), set()).add(typed(c["inn"]))
    present, later, out = {typed(r["inn"]) for r in roster}, set(), {}
    for r in sorted(roster, key=lambda r: -r["line_no"]):
        inn, value = (r["inn"] or "").strip(), typed(r["inn"])
        missing = not inn.strip("0")
        if missing:
            taken = numbers.get(plain_name(r["name"]), set())
            value = min(taken) if len(taken) == 1 and not taken & present else None
        text = str(value).zfill(10 if value and value < 10**10 else 12)
        if not 0 < len(r["ref"] or "") <= 255:
            outcome = "bad_ref"
        elif value is None:
            outcome = "no_inn" if missing else "bad_inn"
        elif value in later:
            outcome = "repeated"
        else:
            later.add(value)
            outcome = "filled_in" if missing else "kept" if inn == text else "rewritten"
        out[r["line_no"]] = (text if outcome in ("filled_in", "kept", "rewritten") else None, outcome)
    return out


def test_outcomes_equal_those_found_row_by_row(spark, sf001):
    t = load_tables(spark, sf001)
    expected = by_hand(t.roster.collect(), t.companies.collect())
    assert {r["line_no"]: (r["inn"], r["outcome"]) for r in repaired(t.roster, t.companies).collect()} == expected


def test_every_outcome(spark):
    companies = spark.createDataFrame([(1, "ООО «Луч»", "77"), (2, "two", "5"), (3, "TWO", "6"), (4, "used", "12345678901"), (5, None, "9")],
                                      "id long, name string, inn string")
    rows = [("r", 'ооо  "луч"', " 000 "), ("r", "two", None), ("r", "used", ""), ("r", None, ""), ("", "x", "1"), ("r" * 256, "x", "1"), ("r", "x", "-1"),
            ("r", "x", "1234567890123"), ("r", "x", "0012345678901"), ("r", "x", "012345678901"), ("r", "x", " 0000000042 "), ("r", "x", "43")]
    roster = spark.createDataFrame([(i, str(i), ref, None, name, "", inn) for i, (ref, name, inn) in enumerate(rows)], ROSTER)
    got = [(r["outcome"], r["inn"]) for r in repaired(roster, companies).orderBy("line_no").collect()]
    assert got == [("filled_in", "0000000077"), ("no_inn", None), ("no_inn", None), ("no_inn", None), ("bad_ref", None), ("bad_ref", None), ("bad_inn", None),
                   ("bad_inn", None), ("repeated", None), ("kept", "012345678901"), ("kept", "0000000042"), ("rewritten", "0000000043")]


def test_repeated_rows_and_empty_tables(spark, odd):
    t = load_tables(spark, odd)
    rows = repaired(t.roster, t.companies)
    assert rows.count() == t.roster.count()
    assert roster_violations(rows.where("inn is not null")).count() == 0
    assert repaired(t.roster.limit(0), t.companies.limit(0)).count() == 0


def test_a_roster_that_breaks_a_rule_is_not_published(spark, tmp_path):
    target = tmp_path / "roster.csv"
    target.write_text("as before")
    broken = spark.createDataFrame([(1, "0", "a", None, "x", "", "5"), (2, "1", "b", None, "line\nbreak", "", "5")], ROSTER)
    with pytest.raises(ValueError, match="2 times"):
        publish_roster(broken, str(target))
    assert target.read_text() == "as before" and [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["roster.csv"]
