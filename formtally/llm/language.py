"""Language identification by cross-parsing.

A suffix automaton of sample text for each language finds, from any position of a word, the
longest piece that the sample holds.  Cutting a text into such pieces takes few phrases in its
own language and more in any other; the language with the fewest phrases per letter wins.
Words are parsed with the blanks around them, and equal words of a slice are parsed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from formtally.llm.words import letter_words, slices

UNKNOWN = "und"
#: Characters of sample text for each language, and how many of them one text gives at most.
SAMPLE_CHARS = 30_000
PIECE_CHARS = 3_000
#: Texts are drawn from 2**RANGE_BITS ranges of hashes.
RANGE_BITS = 12
SYMBOLS = 64
SLICE_BYTES = 1 << 21
#: How fast the weight of a language falls with its phrases beyond the fewest.
SHARPNESS = 20.0


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``codes`` (1 to SYMBOLS - 1); 0 is the start and "none"."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        current = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at != -1 and code not in moves[at]:
            moves[at][code] = current
            at = links[at]
        if at != -1:
            target = moves[at][code]
            if lengths[target] != lengths[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at != -1 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
                links[target] = copy
                target = copy
            links[current] = target
        last = current
    table = np.zeros((len(moves), SYMBOLS), dtype=np.int32)
    sizes = [len(row) for row in moves]
    table[np.repeat(np.arange(len(moves)), sizes), [c for row in moves for c in row]] = [to for row in moves for to in row.values()]
    return table


class LanguageModel:
    """One automaton for each language, over the letters of its own sample.

    In scripts of more letters than there are symbols, letters share them; a letter that the sample lacks has none."""

    def __init__(self, samples: dict[str, str]):
        self.samples = samples
        self.languages = sorted(samples)
        self.codes, self.tables = [], []
        for name in self.languages:
            sample = _points(f" {samples[name]} ")
            points, counts = np.unique(sample, return_counts=True)
            codes = np.zeros(0x110000, dtype=np.uint8)
            codes[points[np.argsort(-counts, kind="stable")]] = 1 + np.arange(len(points)) % (SYMBOLS - 1)
            self.codes.append(codes)
            self.tables.append(suffix_automaton(codes[sample].tolist()))

    def __reduce__(self) -> tuple:
        """Only the samples travel to the tasks; each worker process builds the automata once."""
        return _built, (tuple(sorted(self.samples.items())),)

    def phrases(self, words: pa.Array) -> np.ndarray:
        """Phrases that each word takes in each language."""
        points = _points(" " + " ".join(words.to_pylist()) + " ")
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths - 1) - lengths + 1)[order]
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        out = np.ones((len(self.tables), len(words)))
        for codes, table, count in zip(self.codes, self.tables, out):
            text = codes[points]
            state = np.zeros(len(words), dtype=np.int32)
            taken = np.ones(len(words))
            for step, active in enumerate(longer):
                code = text[starts[:active] + step]
                after = table[state[:active], code]
                ended = np.flatnonzero(after == 0)
                taken[ended] += 1
                after[ended] = table[0, code[ended]]
                state[:active] = after
            count[order] = taken
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        words, tokens, offsets = letter_words(texts)
        letters = np.add.reduceat(pc.utf8_length(words).to_numpy()[tokens], offsets[:-1])
        total = np.stack([np.add.reduceat(row[tokens], offsets[:-1]) for row in self.phrases(words)])
        best = total.argmin(axis=0)
        weights = np.exp(-SHARPNESS * (total / total.min(axis=0) - 1))
        score = np.where(letters > 0, 1 / weights.sum(axis=0), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], score


@lru_cache(maxsize=1)
def _built(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(dict(samples))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on different texts, drawn in the order of their hashes until each language has
    ``SAMPLE_CHARS`` characters or no more text.  Of each, the first ``PIECE_CHARS`` from its first letter
    on are taken.  Rows without letters or label are ignored."""
    piece = F.regexp_extract(text_col, rf"(?s)\p{{L}}.{{0,{PIECE_CHARS - 1}}}", 0)
    rows = labelled.select(F.col(lang_col).alias("lang"), piece.alias("text")).where("lang is not null and text != ''") \
        .withColumn("draw", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    sizes = rows.groupBy("lang", "draw").agg(F.max(F.length("text")).alias("size"))
    # Sizes are first summed by the leading bits of the hashes, so that only the hashes of the first
    # few of these ranges are put in order, however many texts a language has.
    span = F.shiftright("draw", 64 - RANGE_BITS)
    filled = sizes.groupBy("lang", span.alias("span")).agg(F.sum("size").alias("size")) \
        .withColumn("before", F.sum("size").over(Window.partitionBy("lang").orderBy("span")) - F.col("size"))
    last = filled.where(F.col("before") < SAMPLE_CHARS).groupBy("lang").agg(F.max("span").alias("last"))
    first = sizes.join(F.broadcast(last), "lang").where(span <= F.col("last"))
    chosen = first.withColumn("before", F.sum("size").over(order) - F.col("size")).where(F.col("before") < SAMPLE_CHARS)
    drawn = rows.join(F.broadcast(chosen.select("lang", "draw")), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    samples: dict[str, str] = {}
    for lang, text in sorted(drawn.select("lang", "text").collect()):
        vocabulary = letter_words(pa.array([text]))
        samples[lang] = samples.get(lang, "") + " " + " ".join(vocabulary.words.take(pa.array(vocabulary.tokens)).to_pylist())
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       keep_text: bool = False) -> DataFrame:
    """Predict the language of every whole text: the id, lang_pred and score (0 to 1), and the text if it is to be kept.

    A null text, or one without letters, is ``und`` with score 0, as is every text when the
    model knows no language.  Equal texts get equal results."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE_BYTES):
                found, score = model.predict(texts) if model.languages else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                columns = [batch.column(0).slice(start, len(texts)), pa.array(found), pa.array(score), texts]
                yield pa.RecordBatch.from_arrays(columns[:len(shape)], shape.names)

    shape = StructType([StructField("id", docs.schema[id_col].dataType)]).add("lang_pred", "string").add("score", "double")
    if keep_text:
        shape.add("kept", "string")
    return docs.select(id_col, text_col).mapInArrow(predict, shape).withColumnsRenamed({"id": id_col, "kept": text_col})
