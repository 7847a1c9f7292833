"""Toxicity scores from class-conditional Kneser-Ney models.

Each class has a model of its word pairs that backs off to words, and from words to word stems, by the
number of different words that a stem begins in the class.  What a stem says of its words is shared by
both classes, so a rare form of a toxic expression is judged by its stem, and pairs tell expressions
whose words are harmless alone.  A text's score follows from its
log-likelihood under both models, normalised by length: over the whole text, and over its most
toxic short window, so that one insult in a long text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.storage import broadcast_if_small, stored
from formtally.llm.words import letter_words, mix, slices, word_hashes

#: Characters of labelled text drawn for each class.
SAMPLE_CHARS = 12_000_000
#: Labelled texts longer than this are not drawn.
LONGEST_SAMPLE = 200_000
STEM_LETTERS = 4
DISCOUNT = 0.75
WINDOWS = (1, 4, 16)
#: Pairs seen less often in the sample tell nothing.
LEAST_PAIRS = 5
SLICE_BYTES = 1 << 22


def _word_keys(words: pa.Array) -> np.ndarray:
    """A hash of each distinct word; 0 for the empty word."""
    hashes, offsets = word_hashes(words)
    keys = np.zeros(len(words), dtype=np.uint64)
    keys[np.diff(offsets) > 0] = hashes[offsets[:-1][np.diff(offsets) > 0]]
    return keys


def _pair_keys(keys: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it; 0 for the first word of a text."""
    each = keys[tokens]
    pairs = np.zeros(len(each), dtype=np.uint64)
    pairs[1:] = mix(each[:-1] * np.uint64(3) + each[1:])
    pairs[offsets[:-1]] = 0
    return pairs


class ToxicityModel:
    """Log-likelihood ratios of pairs, words and stems, and the weights that turn ratios into a score."""

    def __init__(self, counts: pd.DataFrame, pairs: pd.DataFrame | None = None):
        """``counts``: word, toxic and plain (how often each class has it); ``pairs``: the same with ``pair``
        (its hash), ``first`` and ``second`` (its words)."""
        counts = counts[counts["word"] != ""].sort_values("word", ignore_index=True)
        self.words = pa.array(counts["word"], pa.string())
        seen = counts[["toxic", "plain"]].to_numpy(dtype=float)
        stems, stem_of = np.unique(counts["word"].str[:STEM_LETTERS].to_numpy(dtype=str), return_inverse=True)
        self.stems = pa.array(stems, pa.string())
        types = np.stack([np.bincount(stem_of, weights=c > 0, minlength=len(stems)) for c in seen.T], axis=1)
        both = np.bincount(stem_of, minlength=len(stems))
        all_types = len(counts) + 1.0
        total, kinds = np.maximum(seen.sum(axis=0), 1), np.maximum(types.sum(axis=0), 1)
        known = (types > 0).sum(axis=0)
        lower = (np.maximum(types - DISCOUNT, 0) + DISCOUNT * known * (both / all_types)[:, None]) / kinds
        backoff = DISCOUNT * kinds / total
        self.stem_ratio = np.log(backoff[0] * lower[:, 0]) - np.log(backoff[1] * lower[:, 1])
        share = (1 / (both + 1.0))[stem_of, None]
        word = np.maximum(seen - DISCOUNT, 0) / total + backoff * lower[stem_of] * share
        self.word_ratio = np.log(word[:, 0]) - np.log(word[:, 1])
        self.weights = np.array([-2.0, *[0.0] * len(WINDOWS), 1.0, 0.0])
        self.pairs, self.pair_ratio = np.zeros(1, dtype=np.uint64), np.zeros(1)
        if pairs is not None and len(pairs):
            at = {w: i for i, w in enumerate(counts["word"])}
            pairs = pairs[pairs["first"].isin(at) & pairs["second"].isin(at)]
            first, second = pairs["first"].map(at).to_numpy(dtype=int), pairs["second"].map(at).to_numpy(dtype=int)
            together = pairs[["toxic", "plain"]].to_numpy(dtype=float)
            # The second word given the first: what is discounted from seen pairs is dealt out by the words' own shares.
            given = (np.maximum(together - DISCOUNT, 0) + DISCOUNT * word[second]) / (seen[first] + DISCOUNT)
            keys = pairs["pair"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            self.pairs, self.pair_ratio = keys[order], (np.log(given[:, 0]) - np.log(given[:, 1]))[order]

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """For each text: the greatest mean ratio of a window of each length, the mean of all words, and the
        greatest ratio of a frequent pair."""
        words, tokens, offsets = letter_words(texts)
        at = pc.index_in(words.cast(pa.string()), self.words)
        stem = pc.index_in(pc.utf8_slice_codeunits(words, 0, STEM_LETTERS).cast(pa.string()), self.stems)
        ratio = np.zeros(len(words) + 1)
        ratio[:-1] = np.where(at.is_valid(), np.append(self.word_ratio, 0)[at.fill_null(-1)],
                              np.append(self.stem_ratio, 0)[stem.fill_null(-1)])
        each = ratio[tokens]
        sums = np.concatenate([[0.0], np.cumsum(each)])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        out = np.empty((len(texts), len(WINDOWS) + 2))
        for k, size in enumerate(WINDOWS):
            stop = np.minimum(np.arange(len(each)) + size, ends)
            out[:, k] = np.maximum.reduceat((sums[stop] - sums[:-1]) / size, offsets[:-1])
        out[:, -2] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.diff(offsets)
        keys = _pair_keys(_word_keys(words), tokens, offsets)
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        out[:, -1] = np.maximum.reduceat(np.where(self.pairs[place] == keys, self.pair_ratio[place], 0), offsets[:-1])
        return out

    def fit_weights(self, ratios: np.ndarray, toxic: np.ndarray, rates: tuple[float, float] = (1.0, 1.0)) -> None:
        """Logistic regression of the label on the ratios, by Newton's method with a small penalty, and a
        larger one on the pairs, which mislead where few texts are labelled.

        ``rates``: the parts of the plain and of the toxic texts that were drawn.  The intercept is set
        right by them, so scores follow the share of toxic texts among all, not among the drawn ones."""
        if len(set(toxic.tolist())) < 2:
            return
        x = np.column_stack([np.ones(len(ratios)), ratios])
        w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (ratios.shape[1] - 1), 10.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (toxic - p) - penalty @ w)
        w[0] -= np.log(rates[1] / rates[0])
        self.weights = w

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.ratios(texts) @ self.weights[1:], -30, 30)))


def draw_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str) -> tuple[DataFrame, tuple[float, float]]:
    """About ``SAMPLE_CHARS`` characters of whole labelled texts of each class: toxic, text and fit (a quarter
    of them), and which parts of the plain and of the toxic texts were drawn.

    Ids, hashes and lengths decide what is drawn; only texts that are drawn are then fetched and kept."""
    facts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.length(text_col).alias("size")) \
        .where(F.col("size").between(1, LONGEST_SAMPLE))
    marked = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    known = stored(facts.join(marked, "id"), "labelled-texts")
    totals = dict(known.groupBy("toxic").agg(F.sum("size")).collect())
    rates = tuple(min(1.0, SAMPLE_CHARS / totals.get(label, 1)) for label in (0, 1))
    draw = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    drawn = stored(known.where(draw <= F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0])).select("id", "hash", "toxic").distinct(), "drawn-texts")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    sample = texts.join(broadcast_if_small(drawn), ["id", "hash"]) \
        .select("toxic", "text", (F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(4)) == 0).alias("fit"))
    return stored(sample, "toxicity-sample"), rates


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Fit a model on a sample of about ``SAMPLE_CHARS`` characters of whole texts for each class.

    ``labels`` gives documents their label by id.  Three quarters of the sample give the counts of words and
    pairs, the rest the weights of the ratios.  Rows without id, text or label are ignored; texts over
    ``LONGEST_SAMPLE`` characters are not drawn, and repeated rows count each time."""
    drawn, (plain_rate, toxic_rate) = draw_sample(docs, labels, id_col, text_col, toxic_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                for _, texts in slices(batch.column(1).filter(pc.equal(batch.column(0), toxic)), SLICE_BYTES):
                    words, tokens, offsets = letter_words(texts)
                    words = words.cast(pa.string())
                    keys = _pair_keys(_word_keys(words), tokens, offsets)
                    pairs, last, together = np.unique(keys, return_index=True, return_counts=True)
                    real = pairs != 0
                    pairs, last, together = pairs[real], last[real], together[real]
                    found = np.concatenate([np.bincount(tokens, minlength=len(words)), together])
                    none = np.zeros_like(found)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([np.zeros(len(words), dtype=np.int64), pairs.view(np.int64)])),
                        pa.concat_arrays([words, words.take(pa.array(tokens[last - 1]))]),
                        pa.concat_arrays([pa.nulls(len(words), pa.string()), words.take(pa.array(tokens[last]))]),
                        pa.array(found if toxic else none), pa.array(none if toxic else found)], ["pair", "first", "second", "toxic", "plain"])

    counts = drawn.where(~F.col("fit")).select("toxic", "text").mapInArrow(count, "pair long, first string, second string, toxic long, plain long") \
        .groupBy("pair", "first", "second").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")).where(F.col("toxic") + F.col("plain") >= F.when(F.col("second").isNull(), 2).otherwise(LEAST_PAIRS)).toPandas()
    single = counts["second"].isna()
    model = ToxicityModel(counts[single].rename(columns={"first": "word"})[["word", "toxic", "plain"]], counts[~single])

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(list(model.ratios(texts)))], ["toxic", "ratios"])

    fit = drawn.where("fit").select("toxic", "text").mapInArrow(ratios, "toxic int, ratios array<double>").toPandas()
    if len(fit):
        model.fit_weights(np.stack(fit["ratios"]), fit["toxic"].to_numpy(), (plain_rate, toxic_rate))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id and score (0 to 1, higher for toxic text).

    Null, empty and letterless texts get the score of a text whose words tell nothing."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(model.score(texts))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
