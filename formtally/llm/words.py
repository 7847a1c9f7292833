"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; letters A-Z count as a-z.  Texts are hashed a
slice at a time, so memory follows the slice (or one longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHORT = np.uint64(0xD6E8FEB86659FD93)

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Words(NamedTuple):
    """Word hashes of some texts; text i owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, factor in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``size`` bytes, each with the index of its first text."""
    if len(texts) == 0:
        return
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> Words:
    """Hash every word of every text of one slice."""
    raw, offsets = text_bytes(texts)
    if len(raw) == 0:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    up, down = _power_tables(len(raw) + 1)
    inside = ~_IS_SPACE[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a shorter non-empty text is one shingle."""
    hashes, offsets = words
    counts = np.diff(offsets)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = len(hashes)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    rolled = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + padded[k:k + total]
    for length in range(1, size):
        at = offsets[:-1][counts == length]
        short = np.full(len(at), length, dtype=np.uint64) * _SHORT
        for k in range(length):
            short = short * _BASE + hashes[at + k]
        rolled[at] = short
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(kept, out=out[1:])
    index = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], kept)
    return Words(mix(rolled[index]), out)


class Vocabulary(NamedTuple):
    """Lower-case letter runs of some texts: text i owns ``tokens[offsets[i]:offsets[i + 1]]``,
    which are positions in ``words``.  A text without letters owns one empty word."""

    words: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray


def letter_words(texts: pa.Array) -> Vocabulary:
    """Split texts into runs of letters, each distinct run listed once."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"[^\pL]+", " ")
    lists = pc.split_pattern(pc.ascii_trim(plain, " "), " ")
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return Vocabulary(encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0])
