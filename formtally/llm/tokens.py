"""Token ids of whole texts by a tokenizer file with word ends, cut into pieces of a sequence's length.

Such a tokenizer drops white space and never joins letters with marks, so each distinct word of a
slice of texts is encoded once and its ids are copied to every place where it stands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from formtally.llm.words import slices

SLICE_BYTES = 1 << 23
WORD_END = "</w>"
#: Starts the name of a special token, which may stand anywhere in a text.
SPECIAL = "<|"
_MARK = r"[!-&(-/:-@\[-`{-~]"  # ASCII marks without the apostrophe, which belongs to what follows it
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-џ]"  # letters that stay one letter in lower case and composed form
_PLAIN = "^[a-zß-öø-ÿа-џ]+$"  # words of letters that are in lower case and composed form


class WordTokenizer:
    """Encodes many texts at once, exactly as the tokenizer file encodes them one by one."""

    def __init__(self, content: str):
        """``content``: the text of the tokenizer file."""
        self.tokenizer = Tokenizer.from_str(content)
        self.lean = Tokenizer(self.tokenizer.model)
        self.lean.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(ids) for ids in found], dtype=np.int64)
        return np.array([i for ids in found for i in ids], dtype=np.uint32), counts

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after another, and how many each word has."""
        letters = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        plain = " ".join(words.filter(pa.array(letters)).to_pylist())
        ids = np.array(self.lean.encode_batch_fast([plain], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        other_ids, other_counts = self._each(words.filter(pa.array(~letters)).to_pylist())
        counts, starts = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        counts[letters], counts[~letters] = np.diff(ends, prepend=0), other_counts
        starts[letters], starts[~letters] = ends - counts[letters], len(ids) + np.cumsum(other_counts) - other_counts
        return _gather(np.concatenate([ids, other_ids]), starts, counts), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has.  Null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if pc.any(pc.match_substring(texts, SPECIAL)).as_py():
            return self._each(texts.to_pylist())
        spaced = pc.replace_substring_regex(texts, rf"({_LETTER})({_MARK})", r"\1 \2")
        spaced = pc.replace_substring_regex(spaced, rf"({_MARK})({_LETTER})", r"\1 \2")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(spaced))
        coded = lists.flatten().dictionary_encode()
        ids, counts = self._words(coded.dictionary)
        words = coded.indices.to_numpy()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sums = np.concatenate([[0], np.cumsum(counts[words])])
        return _gather(ids, (np.cumsum(counts) - counts)[words], counts[words]), np.diff(sums[bounds])


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``values``, given by start and length, one after another."""
    shifts = starts - (np.cumsum(counts) - counts)
    return values[np.arange(counts.sum()) + np.repeat(shifts, counts)]


def token_pieces(docs: DataFrame, tokenizer: str, longest: int, end: int, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Encode every whole text, add the id ``end``, and cut what is longer than ``longest`` into pieces.

    ``tokenizer`` is the content of a tokenizer file.  Columns: the id, piece (from 0), start (ids of the
    text before it), length, ids_crc32 (of the piece's ids as little-endian 32-bit integers) and, on
    request, ids.  A null or empty text is one piece of the end id alone; every row is encoded by itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                found, counts = encoder.encode(texts)
                rows = np.arange(len(counts))
                ids = np.full(len(found) + len(counts), end, dtype="<u4")
                ids[np.arange(len(found)) + np.repeat(rows, counts)] = found
                sizes = counts + 1
                pieces = -(-sizes // longest)
                row = np.repeat(rows, pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * longest
                length = np.minimum(sizes[row] - start, longest)
                at = np.concatenate([[0], np.cumsum(length)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                columns = [batch.column(0).slice(first, len(texts)).take(pa.array(row)), pa.array(piece, pa.int32()),
                           pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select(id_col, text_col).mapInArrow(cut, schema).withColumnRenamed("id", id_col)
