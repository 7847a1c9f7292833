"""Encoding and decoding with a merge-type piece vocabulary.

The encoder keeps, for every prefix of a word, the last token of that prefix's encoding.  It is
unique: of the tokens that an automaton finds to end there, exactly one stays apart from the token
before it when the two are merged alone.  The ids follow from the table backwards.  Words (a run of
blanks with the characters after it, up to a punctuation mark) are encoded alone, as no piece
reaches over their ends; recent words are remembered, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from formtally.llm.words import slices

BLANK = "▁"
#: Words and token pairs remembered by each task before the older half is dropped.
REMEMBERED = 200_000
SLICE_BYTES = 1 << 21
#: Rows decoded at once, so that a task holds few texts beside their ids.
DECODED_ROWS = 256
#: Above every token number, so that a pair of tokens is one number.
PAIR = 1 << 22
#: Marks that may end a word: no piece has one of them after a letter.
MARKS = ".,;:!?%$&*#\n"
_WORDS = re.compile(rf"{BLANK}*[a-zA-ZÀ-ÿ]+(?=[{MARKS}])|\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")


class Recent(dict):
    """Remembers results of ``make``: the latest ``size`` and, of those before, at most as many."""

    def __init__(self, make: Callable, size: int = REMEMBERED):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceModel:
    """Pieces, scores and byte tokens of a merge-type SentencePiece model file."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        size = processor.get_piece_size()
        self.digest = hashlib.sha256(processor.serialized_model_proto()).digest()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        self.scores = {self.pieces[i]: processor.get_score(i) for i in plain}
        self.ids = {self.pieces[i]: i for i in plain}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in piece.lstrip(BLANK) or re.search(rf"[a-zA-ZÀ-ÿ][{MARKS}]|.\n|\n.", piece, re.DOTALL) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach over the end of a word, so words can't be encoded alone")
        if any(character not in self.ids for piece in self.ids for character in piece):
            raise ValueError("the vocabulary has pieces with a character that is no piece")
        texts = {self.ids[p]: p.replace(BLANK, " ").encode() for p in self.ids} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.texts = [texts.get(i, " ⁇ ".encode() if processor.is_unknown(i) else b"") for i in range(size)]


    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModel) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)


class Encoder:
    """Encodes words by the table of last tokens.  A character that is no piece counts as a token
    of its own, numbered after the vocabulary."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece, number in model.ids.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece), number))
        self.automaton.make_automaton()
        self.apart = Recent(self._stay_apart, 4 * REMEMBERED)
        self.words = Recent(self._encode)

    def forget(self) -> None:
        """Free what is remembered.  It refers back to the encoder, so both would outlive the last use."""
        del self.words, self.apart

    def merged(self, text: str) -> list[str]:
        """Join the adjacent pair whose union has the highest score, leftmost first, until none is a piece."""
        score, none = self.model.scores.get, -math.inf
        parts = list(text)
        unions = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while unions and (best := max(unions)) > none:
            at = unions.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del unions[at]
            if at:
                unions[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(unions):
                unions[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def _text(self, number: int) -> str:
        size = len(self.model.pieces)
        return self.model.pieces[number] if number < size else chr(number - size)

    def _stay_apart(self, pair: int) -> bool:
        before, number = divmod(pair, PAIR)
        parts = [self._text(before - 1)] * (before > 0) + [self._text(number)]
        return self.merged("".join(parts)) == parts

    def tokens(self, word: str) -> list[int]:
        """The tokens of a word, by the last token of each of its prefixes."""
        number_of, apart, size = self.model.ids.get, self.apart, len(self.model.pieces)
        # One character is the last token where no longer piece that ends there is.
        last = [number_of(character, size + ord(character)) for character in word]
        lengths = [1] * len(word)
        for end, (length, number) in self.automaton.iter(word):
            if lengths[end] == 1:
                before = end - length
                if apart[(last[before] + 1) * PAIR + number if before >= 0 else number]:
                    last[end], lengths[end] = number, length
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(last[end])
            end -= lengths[end]
        return found[::-1]

    def _encode(self, word: str) -> bytes:
        ids = self.tokens(word)
        size = len(self.model.pieces)
        if max(ids) >= size:
            ids = [i for number in ids for i in ([number] if number < size else [self.model.bytes[b] for b in chr(number - size).encode()])]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, _WORDS.findall(BLANK + text.replace(" ", BLANK))))


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text of ids, without the blank that encoding puts in front."""
    text = b"".join(map(model.texts.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if ids and model.pieces[ids[0]].startswith(BLANK) else text


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: the id and ids (array<int>), without begin or end tokens.

    A null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE_BYTES):
                found = [encoder.encode(text) for text in texts.fill_null("").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32))),
                ], ["id", "ids"])
        encoder.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the decoded text of ``ids_col`` to every row; null ids decode to an empty text."""

    at = encoded.columns.index(ids_col)

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                texts = [decode(model, row.values.to_numpy().tolist() if row.is_valid else []) for row in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_col])

    return encoded.mapInArrow(add_text, StructType([*encoded.schema, StructField(text_col, StringType())]))
