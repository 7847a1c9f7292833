"""Draws documents that resemble a target collection.

Words are counted in hashed buckets, over all documents and over the target.  A bucket's gain is the
log of how much more often the target has it; a document's weight is the mean gain of its words.
With Gumbel noise added, the highest weights are a draw without replacement in proportion to the
exponential of the weights.  The lowest score drawn is bracketed by an approximate quantile, exact
counts outside of the bracket prove it right or widen it, and only the bracket is sorted.

A word is a run of letters a-z, digits and characters beyond ASCII; letters A-Z count as a-z.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.llm.storage import stored
from formtally.llm.words import slices, text_bytes
from formtally.operators.numbering import NUMBER, numbered

BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
UNIT = 1000
#: Share of the documents on each side of the sketched cutoff that the first bracket takes in.
SLACK = 0.002
#: Words of more bytes are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_CRC = np.array([zlib.crc32(bytes([b])) for b in range(256)], dtype=np.uint32)
#: Steps of the checksum for each low byte, without the inversions at start and end.
_STEP = _CRC[np.arange(256) ^ 0xFF] ^ np.uint32(0xFF000000)


def word_checksums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every word of every text, and the offsets of the texts' first words."""
    raw, offsets = text_bytes(texts)
    raw = _LOWER[raw]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[raw]
    new_text = np.zeros(len(raw) + 1, dtype=bool)
    new_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1).astype(np.int8), kind="stable")
    by_length = -lengths[order]
    long = int(np.searchsorted(by_length, -LONG_WORD))
    at, sums = starts[order], np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(LONG_WORD if len(order) > long else 0):
        stop = int(np.searchsorted(by_length[long:], -k)) + long
        if stop == long:
            break
        state = sums[long:stop]
        sums[long:stop] = _STEP[(state ^ raw[at[long:stop] + k]) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
    sums ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        sums[i] = zlib.crc32(raw[at[i]:at[i] - by_length[i]])
    found = np.empty_like(sums)
    found[order] = sums
    return found, np.searchsorted(starts, offsets)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall in each bucket; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                counts += np.bincount(word_checksums(texts)[0] % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "words"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, words in docs.select(text_col).mapInArrow(count, "bucket long, words long").groupBy("bucket").agg(F.sum("words")).collect():
        counts[bucket] = words
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from its counts in the corpus and in the target, each with one word more."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(UNIT * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, n_features (words of the whole text) and weight (their mean gain; 0 without words) of every row."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                checksums, offsets = word_checksums(texts)
                sums = np.concatenate([[0], np.cumsum(gains[checksums % BUCKETS])])
                counts = np.diff(offsets)
                total = sums[offsets[1:]] - sums[offsets[:-1]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(counts),
                                                  pa.array(total // np.maximum(counts, 1))], ["id", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(weights, f"id {kind}, n_features long, weight long").withColumnRenamed("id", id_col)


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise that depends on the id and the seed alone (a null id counts as empty text)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-float(UNIT) * F.log(-F.log(uniform)))


def lowest_drawn(scored: DataFrame, draws: int, rows: int, slack: float = SLACK) -> int:
    """The ``draws``-th highest of ``rows`` scores."""
    while True:
        at = 1 - draws / rows
        low, high = scored.agg(F.percentile_approx("score", [max(0.0, at - slack), min(1.0, at + slack)], 10_000)).first()[0]
        above, within = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < draws <= above + within:
            bracket = numbered(scored.where(F.col("score").between(low, high)).select("score", "tie"), [F.desc("score"), F.asc("tie")])
            return bracket.where(F.col(NUMBER) == draws - above - 1).first()["score"]
        slack *= 8


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``least_words`` words.

    Columns: the id, n_features (words), weight, score (weight with noise) and rank, all of them in
    thousandths or whole numbers: 1, 2, 3 and so on by falling score, ties by id, and null for documents
    not drawn.  Every row of ``docs`` gives one row; repeated rows are drawn one by one.  Null texts
    have no words, and an empty target makes all words count by their rarity."""
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scored = stored(weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + _noise(id_col, seed)), "scored-documents")
    able = F.col("n_features") >= least_words
    rows = scored.where(able).count()
    draws = rows * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not draws:
        return scored.select("*", unranked)
    drawn = able & (F.col("score") >= lowest_drawn(scored.where(able).withColumn("tie", F.xxhash64(id_col)), draws, rows))
    ranked = numbered(scored.where(drawn), [F.desc("score"), F.asc(id_col)])
    return ranked.select(*scored.columns, F.when(F.col(NUMBER) < draws, F.col(NUMBER) + 1).alias("rank")) \
        .unionByName(scored.where(~drawn).select("*", unranked))
