"""Scores texts by masked pseudo-likelihood.

A small network predicts every word from the two words before and the two after it.  Its
log-probabilities, summed over a text, tell how usual the text is for the corpus.  The vocabulary
comes from counts over all texts: frequent words are classes of their own, all others share classes
by hash, and within a shared class each word is as likely as its count says.  The number of classes
grows with the vocabulary, and the counts of all words stay a table that is joined to the words of
the texts.  Every task trains the network on all of its texts, and the trained weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.storage import broadcast_if_small, stored
from formtally.llm.words import slices, word_hashes

#: Classes are predicted in two steps: a group, then a member of it.  There are at least so many groups.
LEAST_GROUPS = 32
#: One class in so many is shared by words.
SHARED_PART = 4
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 22
AROUND = (-2, -1, 1, 2)
HIDDEN = 16
BATCH = 8192
RATE = 0.1


def group_count(words: int) -> int:
    """Groups, and members of each, for so many different words: classes grow as the square root of the vocabulary."""
    return max(LEAST_GROUPS, math.ceil(1.5 * words ** 0.25))


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in order of value, their classes, and the log share of each class in the corpus.

    ``uses`` is the log of how often the words that share a class occur, and 0 for the class of one word."""

    words: np.ndarray
    classes: np.ndarray
    share: np.ndarray
    uses: np.ndarray

    @property
    def own(self) -> int:
        """Classes of one word; the shared ones follow them."""
        return len(self.share) - len(self.share) // SHARED_PART

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        shared = self.own + shared_class(hashes, len(self.share) // SHARED_PART)
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.classes[at], shared)


def shared_class(hashes: np.ndarray, classes: int) -> np.ndarray:
    return ((hashes & np.uint64(0x7FFFFFFF)) % np.uint64(classes)).astype(np.int64)


def contexts(classes: np.ndarray, offsets: np.ndarray, outside: int) -> np.ndarray:
    """Classes around each word; places beyond its text hold ``outside``."""
    ends, starts = np.repeat(offsets[1:], np.diff(offsets)), np.repeat(offsets[:-1], np.diff(offsets))
    at = np.arange(len(classes))
    return np.stack([np.where((at + k >= starts) & (at + k < ends), classes[np.clip(at + k, 0, len(classes) - 1)], outside)
                     for k in AROUND])


class Network:
    """Weights of the network, all views into one flat array."""

    def __init__(self, weights: np.ndarray, groups: int):
        self.weights, self.groups = weights, groups
        shapes = self.shapes(groups)
        cuts = np.cumsum([0, *map(math.prod, shapes)])
        self.parts = [weights[a:b].reshape(shape) for a, b, shape in zip(cuts, cuts[1:], shapes)]

    @staticmethod
    def shapes(groups: int) -> list[tuple[int, ...]]:
        return [(len(AROUND), groups * groups + 1, HIDDEN), (groups, HIDDEN), (groups,), (groups, groups, HIDDEN), (groups, groups)]

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> Network:
        """Small random weights that predict each class by its share in the corpus."""
        groups = math.isqrt(len(vocabulary.share))
        size = sum(map(math.prod, cls.shapes(groups)))
        network = cls(np.random.default_rng(3).normal(0, 0.1, size).astype(np.float32), groups)
        share = vocabulary.share.reshape(groups, groups)
        network.parts[2][:] = np.log(np.exp(share).sum(axis=1))
        network.parts[4][:] = share - network.parts[2][:, None]
        return network

    def run(self, around: np.ndarray, classes: np.ndarray, gradient: Network | None = None) -> np.ndarray:
        """Log-probability of each class given those around it; adds the slopes of their mean to ``gradient``."""
        inputs, first, first_bias, second, second_bias = self.parts
        group, member = np.divmod(classes, self.groups)
        rows = np.arange(len(classes))
        hidden = np.take(inputs[0], around[0], axis=0)
        for table, column in zip(inputs[1:], around[1:]):
            hidden += np.take(table, column, axis=0)
        np.tanh(hidden, out=hidden)

        odds = hidden @ first.T
        odds += first_bias
        softmax(odds)
        result = np.log(odds[rows, group] + 1e-30)
        if gradient:
            error = np.negative(odds, out=odds)
            error[rows, group] += 1
            gradient.parts[1][:] = error.T @ hidden
            gradient.parts[2][:] = error.sum(axis=0)
            back = error @ first

        # In this order the words of a group are neighbours.
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.groups + 1)).tolist()
        own = [(g, slice(start, end)) for g, (start, end) in enumerate(zip(cuts, cuts[1:])) if start < end]
        member, near = member[order], hidden[order]
        for g, words in own:
            np.matmul(near[words], second[g].T, out=odds[words])
            odds[words] += second_bias[g]
        softmax(odds)
        result[order] += np.log(odds[rows, member] + 1e-30)
        if gradient:
            error = np.negative(odds, out=odds)
            error[rows, member] += 1
            slopes = np.empty_like(near)
            for g, words in own:
                gradient.parts[3][g] = error[words].T @ near[words]
                gradient.parts[4][g] = error[words].sum(axis=0)
                np.matmul(error[words], second[g], out=slopes[words])
            back[order] += slopes
            back *= 1 - hidden * hidden
            units = np.ascontiguousarray(back.T, dtype=np.float64)
            for table, column in zip(gradient.parts[0], around):
                for unit in range(HIDDEN):
                    table[:, unit] = np.bincount(column, weights=units[unit], minlength=len(table))
            gradient.weights /= len(classes)
        return result


def softmax(scores: np.ndarray) -> None:
    """Turn each row of scores into the odds of its columns, in place."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_hashes(texts).hashes for _, texts in slices(batch.column(0))]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``texts`` (one column): word (its hash) and n."""
    return stored(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Deal the counted words to classes."""
    classes = group_count(counts.count()) ** 2
    shared = classes // SHARED_PART
    own = classes - shared
    top = counts.orderBy(F.desc("n"), "word").limit(own).collect()
    words = np.array([row["word"] for row in top], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    seen = np.zeros(classes)
    seen[:len(top)] = [row["n"] for row in top]
    place = F.col("word").bitwiseAND(F.lit(0x7FFFFFFF)) % shared
    for row in counts.groupBy(place.alias("c")).agg(F.sum("n").alias("n")).collect():
        seen[own + row["c"]] = row["n"]
    np.subtract.at(seen, own + shared_class(words, shared), seen[:len(top)])
    uses = np.where(np.arange(classes) < own, 0, np.log(np.maximum(seen, 1)))
    return Vocabulary(words[order], order, np.log((seen + 0.5) / (seen + 0.5).sum()), uses)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on all ``texts`` (one column): once through in each task, then the mean weighted by words."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.start(vocabulary), 0
        slopes, past = Network(np.zeros_like(network.weights), network.groups), np.full_like(network.weights, 1e-6)
        step = np.empty_like(past)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                hashes, offsets = word_hashes(part)
                classes = vocabulary.classify(hashes)
                around = contexts(classes, offsets, len(vocabulary.share))
                for at in range(0, len(classes), BATCH):
                    slopes.weights[:] = 0
                    network.run(around[:, at:at + BATCH], classes[at:at + BATCH], slopes)
                    np.multiply(slopes.weights, slopes.weights, out=step)
                    past += step
                    slopes.weights *= RATE
                    slopes.weights /= np.sqrt(past, out=step)
                    network.weights += slopes.weights
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([network.weights])], ["seen", "weights"])

    trained = texts.mapInArrow(fit, "seen long, weights array<float>").select("seen", F.posexplode("weights").alias("at", "weight"))
    mean = trained.groupBy("at").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toPandas()
    network = Network.start(vocabulary)
    network.weights[mean["at"]] = mean["weight"]
    return network


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a network trained on all of them.

    Columns: the id, n_words, log_likelihood (natural, summed over the words) and per_word, their
    ratio.  A null, empty or blank text has 0 words, a sum of 0 and a null ratio."""
    texts = docs.select(text_col)
    counts = count_words(texts)
    vocabulary = learn_vocabulary(counts)
    network = train(texts, vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text its words, their log-likelihood but for the counts of words that share classes, and the number
        of those; then the hashes of those."""
        hashes, offsets = word_hashes(texts)
        classes = vocabulary.classify(hashes)
        around = contexts(classes, offsets, len(vocabulary.share))
        each = [network.run(around[:, at:at + BATCH], classes[at:at + BATCH]) for at in range(0, len(classes), BATCH)]
        sharing = classes >= vocabulary.own
        return np.diff(offsets), sums(np.concatenate([[], *each]) - vocabulary.uses[classes], offsets), sums(sharing, offsets), hashes[sharing]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in slices(batch.column(1), TOGETHER):
                n_words, likelihood, n_sharing, hashes = map(np.concatenate, zip(*[predict(few) for _, few in slices(texts)]))
                words, places = np.unique(hashes, return_inverse=True)
                lists = [batch.column(0).slice(start, len(texts)), n_words, likelihood, n_sharing, places.astype(np.int32), words.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), *[pa.ListArray.from_arrays([0, len(x)], x) for x in map(pa.array, lists)]],
                    ["part", "ids", "n_words", "likelihood", "n_sharing", "places", "words"])
                part += 1

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, n_words, *lists = [column.slice(row, 1).flatten() for column in batch.columns]
                likelihood, n_sharing, places, at, n = [x.to_numpy() for x in lists]
                logs = np.zeros(len(at))
                logs[at] = np.log(n)
                counted = sums(logs[places], np.concatenate([[0], np.cumsum(n_sharing)]))
                yield pa.RecordBatch.from_arrays([ids, n_words, pa.array(likelihood + counted)], ["id", "n_words", "log_likelihood"])

    parts = stored(docs.select(id_col, text_col).mapInArrow(
        score, f"part long, ids array<{kind}>, n_words array<long>, likelihood array<double>, n_sharing array<long>, places array<int>, words array<long>"), "text-parts")
    found = parts.select("part", F.posexplode("words").alias("at", "word")).join(broadcast_if_small(counts), "word") \
        .groupBy("part").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))
    return parts.drop("words").join(found, "part", "left").drop("part") \
        .mapInArrow(add_counts, f"id {kind}, n_words long, log_likelihood double") \
        .select(F.col("id").alias(id_col), "n_words", "log_likelihood",
                F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))
