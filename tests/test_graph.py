"""Parent chains and company groups against plain Python walks of the same data."""

from collections import defaultdict

from formtally.functions.inn import is_blank
from formtally.operators import hierarchy
from formtally.sources.tables import load_tables


def brute_top_parents(rows):
    latest = {}
    for line_no, ref, parent in sorted(rows):
        latest[ref] = parent
    refs = set(latest)
    out = {}
    for ref in refs:
        seen, cur, depth = {ref}, ref, 0
        while latest[cur] and latest[cur] in refs:
            cur = latest[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[ref] = (cur, depth)
    return out


def test_top_parent_with_cycle_and_unlisted_parent(spark):
    # Made-up chain a <- b <- c, a cycle x <-> y with z leading into it, and an unlisted parent.
    rows = [(1, "a", ""), (2, "b", "a"), (3, "c", "b"), (4, "x", "y"), (5, "y", "x"), (6, "z", "x"),
            (7, "u", "nobody"), (8, "c", "a")]
    df = spark.createDataFrame(rows, "line_no bigint, ref string, parent string")
    got = {r["ref"]: (r["top_ref"], r["depth"]) for r in hierarchy.top_parents(df).collect()}
    assert got == brute_top_parents(rows)
    assert got["c"] == ("a", 1) and got["z"] == (None, None) and got["u"] == ("u", 0)


def test_top_parent_on_roster(spark, sf001):
    roster = load_tables(spark, sf001).roster
    rows = [(r["line_no"], r["ref"], r["parent"]) for r in roster.collect()]
    got = {r["ref"]: (r["top_ref"], r["depth"]) for r in hierarchy.top_parents(roster).collect()}
    assert got == brute_top_parents(rows)


def test_company_groups_match_union_find(spark, sf001):
    t = load_tables(spark, sf001)
    companies = [(r["id"], r["inn"]) for r in t.companies.collect()]
    roster = [(r["ref"], r["inn"]) for r in t.roster.where(~is_blank("inn")).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    nodes = []
    for cid, inn in companies:
        if inn is not None and inn.isascii() and inn.isdigit():
            nodes.append(cid)
            union(("c", cid), ("i", int(inn)))
    for ref, inn in roster:
        text = inn.strip()
        if text.lstrip("+-").isdigit() and text.isascii():
            union(("r", ref), ("i", int(text)))
    members, refs = defaultdict(list), defaultdict(set)
    for cid in nodes:
        members[find(("c", cid))].append(cid)
    for ref, _ in roster:
        if ("r", ref) in parent:
            refs[find(("r", ref))].add(ref)
    expected = {}
    for root, ids in members.items():
        for cid in ids:
            expected[cid] = (min(ids), len(ids), len(refs[root]))
    got = {r["id"]: (r["group_id"], r["group_companies"], r["group_refs"])
           for r in hierarchy.company_groups(t.companies, t.roster).collect()}
    assert got == expected
