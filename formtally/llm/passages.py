"""Search for short known passages inside long documents.

Passages are partitioned by size.  Each size class has its own overlapping text windows, a
little longer than its passages, so that a window around a copy resembles it however long the
document is.  A window whose min-hash equals that of a passage proposes the document; exact
containment of the passage's word shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from formtally.llm.words import Words, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
#: Chance that a copy at exactly the least containment is missed by all hash functions.
MISS = 1e-4
#: Shingles in a block; windows are whole blocks.
BLOCK = 4
#: Passages of at most so many shingles are looked up by each of their shingles.
TINY = 2 * BLOCK
#: Bytes of passages that one pass over the documents looks for.
PASS_BYTES = 16_000_000


class SizeClass(NamedTuple):
    """Passages of similar size: window length and step in blocks, and the min-hashes of each."""

    window: int
    step: int
    minima: np.ndarray  # a row for each hash function
    passages: np.ndarray


def _hash_factors(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_functions(window: int, size: int, containment: float = CONTAINMENT, miss: float = MISS) -> int:
    """How many single-hash bands find a passage of ``size`` shingles in a window of ``window``
    shingles that holds the share ``containment`` of it, but for a chance of ``miss``."""
    resemblance = containment * size / (window + (1 - containment) * size)
    return math.ceil(math.log(miss) / math.log1p(-resemblance))


def size_classes(sets: list[np.ndarray]) -> list[SizeClass]:
    """Sort passages into classes whose sizes differ by a factor of at most the root of 2."""
    by_class: dict[int, list[int]] = {}
    for i, shingles in enumerate(sets):
        if len(shingles) > TINY:
            by_class.setdefault(math.ceil(2 * math.log2(len(shingles))), []).append(i)
    classes = []
    for power, members in sorted(by_class.items()):
        longest = 2 ** (power / 2)
        step = max(1, round(longest / BLOCK / 2))
        window = math.ceil(longest / BLOCK) + step
        count = hash_functions(window * BLOCK, min(len(sets[i]) for i in members))
        minima = np.array([[(sets[i] * factor).min() for i in members] for factor in _hash_factors(count)])
        classes.append(SizeClass(window, step, minima, np.array(members)))
    return classes


class _Lookup:
    """Positions of the few values of an array that occur among the given ones."""

    def __init__(self, values: np.ndarray, owners: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        self.mask = np.uint64((1 << max(12, int(len(values) * 64).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, dtype=bool)
        self.table[values & self.mask] = True

    def find(self, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.table[among & self.mask])
        low = np.searchsorted(self.values, among[at], side="left")
        count = np.searchsorted(self.values, among[at], side="right") - low
        index = np.repeat(low + count - np.cumsum(count), count) + np.arange(count.sum())
        return np.repeat(at, count), self.owners[index]


class PassageIndex:
    """Finds passages, given as distinct shingle hashes, in the shingle hashes of texts."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.classes = size_classes(sets)
        tiny = [i for i, s in enumerate(sets) if 0 < len(s) <= TINY]
        self.tiny = _Lookup(np.concatenate([sets[i] for i in tiny]), np.repeat(tiny, [len(sets[i]) for i in tiny])) if tiny else None
        self.lookups = [[_Lookup(row, c.passages) for row in c.minima] for c in self.classes]
        self.factors = _hash_factors(max((len(c.minima) for c in self.classes), default=0))

    def candidates(self, texts: Words) -> np.ndarray:
        """Distinct pairs of a text and a passage that a window proposes."""
        hashes, offsets = texts
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        found = []
        if self.tiny and len(hashes):
            at, passages = self.tiny.find(hashes)
            found.append(np.stack([owner[at], passages], axis=1))
        blocks = -(-len(hashes) // BLOCK)
        longest = max((c.window for c in self.classes), default=0)
        padded = np.full((blocks + longest) * BLOCK, np.uint64(2**64 - 1))
        for k, factor in enumerate(self.factors if len(hashes) else ()):
            np.multiply(hashes, factor, out=padded[:len(hashes)])
            minima = reduce(np.minimum, (padded[i::BLOCK] for i in range(BLOCK)))
            for group, lookups in zip(self.classes, self.lookups):
                if k >= len(lookups):
                    continue
                starts = minima[:blocks + group.window]
                windows = reduce(np.minimum, (starts[i:i + blocks:group.step] for i in range(group.window)))
                at, passages = lookups[k].find(windows)
                if len(at):  # a window may reach over several texts
                    first = owner[at * group.step * BLOCK]
                    last = owner[np.minimum((at * group.step + group.window) * BLOCK, len(hashes)) - 1]
                    for text in range(int((last - first).max()) + 1):
                        inside = first + text <= last
                        found.append(np.stack([first[inside] + text, passages[inside]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)

    def outdone(self, passage: int, rival: int, shingles: np.ndarray) -> bool:
        """Whether two passages have half of the smaller one in common, and a text of these shingles
        holds more of what only the rival has than of what only the passage has."""
        own, other = self.sets[passage], self.sets[rival]
        if 2 * len(np.intersect1d(own, other)) < min(len(own), len(other)):
            return False
        # A passage that the other one includes has nothing of its own to show: half counts as held.
        held = [np.isin(part, shingles).mean() if len(part) else 0.5 for part in (np.setdiff1d(own, other), np.setdiff1d(other, own))]
        return held[0] < held[1]

    def told_apart(self, texts: Words, found: list[tuple]) -> list[tuple]:
        """The matches that no similar passage found in the same text outdoes."""
        by_text: dict[int, list[int]] = {}
        for text, passage, *_ in found:
            by_text.setdefault(text, []).append(passage)
        return [match for match in found if not any(
            self.outdone(match[1], rival, texts.hashes[texts.offsets[match[0]]:texts.offsets[match[0] + 1]])
            for rival in by_text[match[0]] if rival != match[1])]

    def matches(self, texts: Words) -> list[tuple[int, int, float, int, int]]:
        """Text, passage, exact containment, and the first and last word of the shingles found."""
        found = []
        for text, passage in self.candidates(texts).tolist():
            at = np.flatnonzero(np.isin(texts.hashes[texts.offsets[text]:texts.offsets[text + 1]], self.sets[passage]))
            if len(at) >= CONTAINMENT * len(self.sets[passage]):
                held = len(np.unique(texts.hashes[texts.offsets[text] + at])) / len(self.sets[passage])
                if held >= CONTAINMENT:
                    found.append((text, passage, held, int(at[0]), int(at[-1]) + SHINGLE_WORDS - 1))
        return found


def _plain(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"[^\pL\pN]+", " ")


def shingle_sets(texts: list[str], ignore_punctuation: bool = False) -> list[np.ndarray]:
    """Distinct shingle hashes of each text."""
    column = pa.array(texts, pa.string())
    hashes, offsets = shingle_hashes(word_hashes(_plain(column) if ignore_punctuation else column), SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def find_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  passage_id: str = "item_id", passage_text: str = "text", ignore_punctuation: bool = False,
                  tell_apart: bool = False) -> DataFrame:
    """Find every document that holds 75 % or more of a passage's distinct five-word shingles.

    Columns: the document id, the passage id, containment, first_word and last_word (word
    positions, from 0, of the shingles found); one row for each document and passage.  Null,
    empty and blank texts and passages match nothing.  Passages beyond ``PASS_BYTES`` are
    searched for in further passes, each with a bounded part of them.  With ``tell_apart``, only the
    best of similar passages of one pass is given where a text holds what sets it apart."""
    known = passages.select(F.col(passage_id).alias("p"), F.col(passage_text).alias("t")).where("t is not null")
    rounds = max(1, math.ceil((known.agg(F.sum(F.octet_length("t"))).first()[0] or 0) / PASS_BYTES))
    kinds = {f.name: f.dataType.simpleString() for f in [*docs.schema, *known.schema]}
    texts = docs.select(id_col, text_col)
    found = []
    for part in range(rounds):
        rows = known.where(F.pmod(F.xxhash64("t"), F.lit(rounds)) == part).collect()
        index = PassageIndex(shingle_sets([r["t"] for r in rows], ignore_punctuation))
        names = pa.array([r["p"] for r in rows], to_arrow_type(known.schema["p"].dataType))

        def search(batches: Iterator[pa.RecordBatch], index=index, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, column in slices(batch.column(1)):
                    hashes = word_hashes(_plain(column) if ignore_punctuation else column)
                    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
                    hits = index.matches(shingles)
                    if tell_apart:
                        hits = index.told_apart(shingles, hits)
                    if hits:
                        text, passage, held, first, last = map(list, zip(*hits))
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).slice(start).take(pa.array(text)), names.take(pa.array(passage)),
                            pa.array(held), pa.array(first), pa.array(last),
                        ], ["d", "p", "containment", "first_word", "last_word"])

        found.append(texts.mapInArrow(
            search, f"d {kinds[id_col]}, p {kinds['p']}, containment double, first_word long, last_word long"))
    passage_name = passage_id if passage_id != id_col else f"passage_{passage_id}"
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"d": id_col, "p": passage_name})
