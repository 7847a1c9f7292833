"""Graph work on the roster: parent chains and company groups.

Both are iterative DataFrame jobs.  Each round is one join at roster or
company grain; the loop stops when a round changes nothing (one small count
per round).  Lineage is cut after every round in the session's shared
checkpoint folder, so a lost executor recomputes one round at most.

* Parent chains use pointer jumping: every round a reference jumps to its
  current ancestor's ancestor, so a chain of length L resolves in log2(L)
  rounds.  References still unresolved after enough rounds to cover the
  longest possible chain lie on or lead into a cycle.
* Company groups are connected components of the graph linking taxpayer
  numbers and roster references.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.operators.components import connected_components
from formtally.operators.roster import company_inns, integer_roster
from formtally.operators.rollup import cents_to_double
from formtally.session import work_dir


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_links(roster: DataFrame) -> DataFrame:
    """Each distinct ref with the parent of its latest row, kept only when that parent is
    itself a roster ref.  Columns: ref, parent (NULL: none)."""
    latest = roster.groupBy("ref").agg(F.max(F.struct("line_no", "parent")).alias("e")) \
        .select("ref", F.col("e.parent").alias("parent"))
    refs = roster.select(F.col("ref").alias("parent")).distinct()
    listed = latest.join(refs, "parent", "left_semi")
    return latest.join(listed.select("ref", F.col("parent").alias("p")), "ref", "left") \
        .select("ref", F.col("p").alias("parent"))


def top_parents(roster: DataFrame) -> DataFrame:
    """Resolve every roster ref to its top parent by following parent links.

    Columns: ref, top_ref, depth (links followed); both NULL for refs on or
    leading into a cycle."""
    links = parent_links(roster)
    state = links.select(
        "ref",
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("ref")).alias("top"),
    )
    size = links.count()
    rounds = max(1, math.ceil(math.log2(size + 1)) + 1)
    for _ in range(rounds + 1):
        other = state.select(
            F.col("ref").alias("o_ref"), F.col("anc").alias("o_anc"),
            F.col("dist").alias("o_dist"), F.col("top").alias("o_top"),
        )
        joined = state.join(other, state["anc"] == other["o_ref"], "left")
        open_ = F.col("top").isNull() & F.col("o_ref").isNotNull()
        state = joined.select(
            "ref",
            F.when(open_ & F.col("o_top").isNull(), F.col("o_anc"))
            .when(open_, F.lit(None)).otherwise(F.col("anc")).alias("anc"),
            F.when(open_, F.col("dist") + F.col("o_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(open_, F.col("o_top")).otherwise(F.col("top")).alias("top"),
        )
        state = _cut(state)
        if state.where(F.col("top").isNull() & (F.col("dist") <= size)).limit(1).count() == 0:
            break
    resolved = F.col("top").isNotNull()
    return state.select(
        "ref",
        F.when(resolved, F.col("top")).alias("top_ref"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
    )


def _inn_node(col: str) -> F.Column:
    return F.concat(F.lit("i:"), F.lpad(F.col(col).cast("string"), 20, "0"))


def _ref_node(col: str) -> F.Column:
    return F.concat(F.lit("r:"), F.col(col))


def company_groups(companies: DataFrame, roster: DataFrame) -> DataFrame:
    """Group companies linked by shared taxpayer numbers and shared roster references.

    Nodes are companies with an all-digit INN and roster rows with an integer INN;
    companies with equal INN, a company and a roster row with equal INN, and two
    roster rows with the same ref are linked.  Columns: id, group_id (least company
    id of the group), group_companies, group_refs (distinct refs in the group)."""
    platform = company_inns(companies)
    listed = integer_roster(roster).select("ref", "inn").distinct()
    edges = listed.select(_inn_node("inn").alias("a"), _ref_node("ref").alias("b"))
    labels = connected_components(edges).withColumnRenamed("component", "label")
    comp = platform.select("id", _inn_node("inn").alias("node")) \
        .join(labels, "node", "left") \
        .select("id", F.coalesce(F.col("label"), F.col("node")).alias("component"))
    sizes = comp.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_companies")
    )
    refs = labels.where(F.col("node").startswith("r:")).groupBy(F.col("label").alias("component")) \
        .agg(F.count(F.lit(1)).alias("group_refs"))
    return comp.join(sizes, "component").join(refs, "component", "left").select(
        "id", "group_id", "group_companies", F.coalesce(F.col("group_refs"), F.lit(0)).alias("group_refs")
    )


def parent_rollup_claims(roster: DataFrame, companies: DataFrame, quarter_cents: DataFrame) -> DataFrame:
    """Roll company quarter claims up to each roster top parent.

    ``quarter_cents``: companyId, year, label, cents.  Companies match a ref by
    integer INN; a ref counts toward its top parent (itself when it has none); each
    company is counted once per top parent.  Columns: top_ref, year, label, claims."""
    tops = top_parents(roster).where(F.col("top_ref").isNotNull()).select("ref", "top_ref")
    ref_inns = integer_roster(roster).select("ref", "inn").distinct()
    platform = company_inns(companies).select(F.col("id").alias("companyId"), "inn")
    members = tops.join(ref_inns, "ref").join(platform, "inn").select("top_ref", "companyId").distinct()
    return members.join(quarter_cents, "companyId").groupBy("top_ref", "year", "label") \
        .agg(cents_to_double(F.sum("cents")).alias("claims"))
