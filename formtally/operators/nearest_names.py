"""Nearest names by shared three-character pieces, exact and with nothing kept for each pair of names.

Two names are as similar as the part of their pieces that both hold.  Both sides are dealt into parts, and every
part of the one meets every part of the other.  There an index of the pieces counts what a name shares with all
names of the other part, and only the nearest one goes on.  So what moves between tasks are names, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.functions.inn import is_blank
from formtally.operators.roster import company_inns, integer_roster, normalised_name
from formtally.session import kept

#: So many names are looked up together, and so many are looked up in.
WANTED_PART = 1 << 14
KNOWN_PART = 1 << 15


def _pieces(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-character pieces of each name, as its place in ``names`` and a number for the piece.

    A shorter name is its own only piece, filled up with zeros."""
    points = np.frombuffer("".join(f"{name}\0\0" for name in names).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    lengths = np.array([len(name) for name in names])
    starts = np.cumsum(lengths + 2) - lengths - 2
    for filler in (0, 1):
        points[starts + lengths + filler] = 0
    counts = np.maximum(lengths - 2, 1)
    rows = np.repeat(np.arange(len(names)), counts)
    at = np.arange(len(rows)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    codes = points[at] | points[at + 1] << 21 | points[at + 2] << 42
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1]))
    return rows[new], codes[new]


def _nearest(wanted: pa.Table, known: pa.Table) -> pa.Table:
    """For each wanted name that shares a piece with a known one, the nearest of these."""
    found = []
    if len(wanted) and len(known):
        known = known.sort_by("id")  # the first of equally similar ones has the smallest id
        rows, codes = _pieces(known["name"].to_pylist())
        sizes, order = np.bincount(rows), np.argsort(codes)
        holders = rows[order]
        pieces, starts = np.unique(codes[order], return_index=True)
        ends = np.append(starts[1:], len(holders))
        names = wanted["name"].to_pylist()
        rows, codes = _pieces(names)
        at = np.minimum(np.searchsorted(pieces, codes), len(pieces) - 1)
        held, cuts = pieces[at] == codes, np.searchsorted(rows, np.arange(len(names) + 1))
        for name, first, last in zip(names, cuts, cuts[1:]):
            lists = [holders[starts[piece]:ends[piece]] for piece in at[first:last][held[first:last]]]
            if lists:
                both = np.bincount(np.concatenate(lists), minlength=len(sizes))
                similarity = both / (last - first + sizes - both)
                best = int(similarity.argmax())
                found.append((name, best, similarity[best]))
    names, places, similarities = zip(*found) if found else ((), (), ())
    return pa.table({"name": pa.array(names, pa.string()), "id": known["id"].take(pa.array(places, pa.int64())),
                     "similarity": pa.array(similarities, pa.float64())})


def nearest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``name`` of ``wanted``, the entry of ``known`` (name, id) with the most similar name.

    Equal similarities go to the smallest id.  Names that share no piece with any known one are left out.
    Columns: name, id, similarity (shared pieces / pieces of either)."""
    entries = kept(known.where("name is not null").groupBy("name").agg(F.min("id").alias("id")), "known-names")
    names = kept(wanted.where("name is not null").select("name").distinct(), "wanted-names")
    known_parts, wanted_parts = entries.count() // KNOWN_PART + 1, names.count() // WANTED_PART + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("name"), F.lit(parts))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(names, "wanted_part", wanted_parts, "known_part", known_parts)
    right = dealt(entries, "known_part", known_parts, "wanted_part", wanted_parts)
    keys = ["wanted_part", "known_part"]
    kind = entries.schema["id"].dataType.simpleString()
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_nearest, f"name string, id {kind}, similarity double")
    return best.groupBy("name").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "id")).alias("b")) \
        .select("name", F.col("b.id").alias("id"), (-F.col("b.distance")).alias("similarity"))


def unmatched_entries(roster: DataFrame, companies: DataFrame) -> DataFrame:
    """Roster rows whose INN is no company's, each with the company of the nearest name.

    INNs are compared as integers; a row without an integer INN matches none.  Case, spacing and quote style of
    names don't count.  Columns: line_no, ref, name, inn, nearest_id, nearest_name, similarity."""
    matched = integer_roster(roster).join(company_inns(companies).select("inn"), "inn", "left_semi").select("line_no")
    open_rows = kept(roster.join(matched, "line_no", "left_anti")
                      .select("line_no", "ref", F.col("name").alias("typed"), "inn", normalised_name("name").alias("name")), "unmatched-rows")
    known = kept(companies.select("id", normalised_name("name").alias("name")).where(~is_blank("name")), "company-names")
    nearest = nearest_names(open_rows.where(~is_blank("name")), known)
    named = nearest.join(companies.select("id", F.col("name").alias("nearest_name")), "id")
    return open_rows.join(named, "name", "left").select(
        "line_no", "ref", F.col("typed").alias("name"), "inn", F.col("id").alias("nearest_id"), "nearest_name", "similarity")
