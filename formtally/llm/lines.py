"""Removal of passages of whole lines that repeat across a corpus.

Every pair of neighbouring lines, blank ones between them included, is looked up by a hash that rolls over
the lines' own hashes, and so is every line that is a passage by itself.  What is found twice is compared
byte by byte, and all but its first occurrence is marked.  Pairs overlap, so a repeated passage is marked
from its first line to its last, wherever it stands.  It goes if it has enough words: closing braces, short
answers and headings stay.  The first of equal passages always stays somewhere.  All work is done by
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.llm.storage import BROADCAST_ROWS, broadcast_if_small, stored

#: A repeated passage of fewer words stays.
LEAST_WORDS = 20

_FILLED = "filter(sequence(0, size(lines) - 1), i -> trim(LEADING ' \\t\\r' FROM lines[i]) != '')"
_SPANS = f"""
    concat(filter(transform(filled, (i, k) -> struct(i as first, coalesce(get(filled, k + 1), i) as last)), s -> s.last > s.first),
           transform(filter(filled, i -> length(lines[i]) >= {2 * LEAST_WORDS - 1} and regexp_count(lines[i], '\\\\S+') >= {LEAST_WORDS}),
                     i -> struct(i as first, i as last)))
"""
_HASH = "xxhash64(hashes[s.first], hashes[s.last], s.last - s.first)"
_PASSAGE = "array_join(slice(lines, s.first + 1, s.last - s.first + 1), '\\n')"
#: The first and last lines of marked runs, and those of them that have enough words.
_RUNS = """
    transform(arrays_zip(array_sort(array_except(gone, transform(gone, i -> i + 1))), array_sort(array_except(gone, transform(gone, i -> i - 1)))),
              r -> struct(r['0'] as first, r['1'] as last))
"""
_PASSAGES = f"filter(runs, r -> regexp_count(array_join(slice(lines, r.first + 1, r.last - r.first + 1), ' '), '\\\\S+') >= {LEAST_WORDS})"


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is computed once for each row, however often it is read.

    As a plain column, it would be computed anew for each element of a later array function."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with their columns named c0, c1 and so on, and with ``row`` (a key of id
    and text) and ``lines``, which joined by line feeds are the text (null: none)."""
    key = F.xxhash64(*[f"c{docs.columns.index(c)}" for c in (id_col, text_col)])
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]).withColumn("row", key)
    return _once(rows, "lines", F.split(F.col(f"c{docs.columns.index(text_col)}"), "\n", -1))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of lines and long lines that stand earlier in the corpus: row, first and last line.

    "Earlier" is by id, then by place in the text.  Rows that are equal in id and text are one document."""
    filled = _once(text_lines(docs.select(id_col, text_col), id_col, text_col), "filled", F.expr(_FILLED))
    hashed = _once(filled, "hashes", F.transform("lines", lambda line: F.xxhash64(line)))
    spans = _once(hashed, "spans", F.expr(_SPANS))
    places = spans.select("row", F.explode(F.expr(f"transform(spans, s -> struct(s.first as first, {_HASH} as hash))")).alias("s")) \
        .select("s.hash", F.xxhash64("row", "s.first").alias("place")).groupBy("hash") \
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
    twice = stored(places.where("low != high").select("hash"), "repeated-hashes")
    passages = F.expr(f"transform(spans, s -> struct(s.first as first, s.last as last, {_HASH} as hash, {_PASSAGE} as passage))")
    alike = spans.select(F.col("c0").alias("id"), "row", F.explode(passages).alias("s")).select("id", "row", "s.*") \
        .join(broadcast_if_small(twice), "hash", "left_semi")
    alike = stored(alike.select("id", "row", "first", "last", "passage"), "repeated-spans")
    # Grouping and joining by the text itself compares all bytes.  The first places are stored, so that
    # the join can split a passage with very many copies.
    earliest = stored(alike.groupBy("passage").agg(F.min(F.struct("id", "row", "first")).alias("earliest")), "first-places")
    return alike.join(earliest, "passage").where("row != earliest.row or first != earliest.first").select("row", "first", "last")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and rows, repeated passages of ``LEAST_WORDS`` words or more taken out of
    the text, and removed_chunks, the number of passages that went.

    Null texts stay null, and texts without repeated passages stay as they are, byte for byte.  A
    text of which nothing is left becomes empty."""
    gone = stored(repeated_spans(docs, id_col, text_col).groupBy("row").agg(F.collect_set(F.expr("sequence(first, last)")).alias("spans"))
                  .select("row", F.array_distinct(F.flatten("spans")).alias("gone")), "marked-lines")
    joined = text_lines(docs, id_col, text_col).join(broadcast_if_small(gone, BROADCAST_ROWS // 4), "row", "left")
    chosen = _once(_once(joined, "runs", F.expr(_RUNS)), "removed", F.expr(_PASSAGES))
    left = "array_except(sequence(0, size(lines) - 1), flatten(transform(removed, r -> sequence(r.first, r.last))))"
    kept = F.expr(f"array_join(transform({left}, i -> lines[i]), '\n')")
    count = F.coalesce(F.size("removed"), F.lit(0))
    columns = [F.when(F.col("gone").isNull() | (count == 0), F.col(f"c{i}")).otherwise(kept).alias(c) if c == text_col else F.col(f"c{i}").alias(c)
               for i, c in enumerate(docs.columns)]
    return chosen.select(*columns, F.when(F.col("gone").isNull(), 0).otherwise(count).alias("removed_chunks"))
