"""Similarity join of documents by the Jaccard overlap of their word shingles.

Documents whose sets share min-hash keys meet in tiles.  Inside a tile, documents are
ordered by set size and compared only with sizes that could reach the threshold; hashed
bitmaps bound each overlap from above, and pairs that pass are intersected exactly.

The join returns components, not pairs, so a large group of copies costs no pair for each
two members: equal sets are one node, and each round of keys only takes up tiles whose
members are not yet connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.storage import broadcast_if_small, stored
from formtally.llm.words import mix, shingle_hashes, slices, word_hashes
from formtally.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
KEY_HASHES = 3
#: Keys of each round.  Two sets that just reach the threshold miss all 32 with a chance of 2e-8.
ROUNDS = ((0, 2), (2, 10), (10, 32))
TILE_SHINGLES = 1_000_000
ROWS_AT_ONCE = 256


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, fingerprint of the set, and min-hash keys of each document."""
    bands = ROUNDS[-1][1]
    factors = np.random.default_rng(7).integers(1, 2**63, (bands, KEY_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            hashes, offsets = shingle_hashes(word_hashes(texts), SHINGLE_WORDS)
            full = np.flatnonzero(np.diff(offsets))
            sizes, prints = np.zeros(len(texts), dtype=np.int64), [b""] * len(texts)
            for i in full:
                distinct = np.unique(hashes[offsets[i]:offsets[i + 1]])
                sizes[i], prints[i] = len(distinct), hashlib.blake2b(distinct, digest_size=16).digest()
            keys = np.zeros((len(full), bands), dtype=np.uint64)
            for band in range(bands if len(full) else 0):
                key = np.full(len(full), band, dtype=np.uint64)
                for factor in factors[band]:
                    key = mix(key ^ np.minimum.reduceat(hashes * factor, offsets[full]))
                keys[:, band] = key
            lists = np.concatenate([[0], np.cumsum(np.diff(offsets) > 0) * bands]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, len(texts)), pa.array(sizes), pa.array(prints, pa.binary()),
                pa.ListArray.from_arrays(lists, pa.array(keys.ravel().view(np.int64))),
            ], ["id", "n_shingles", "fingerprint", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted distinct shingle hashes of each document, as bytes."""
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            hashes, offsets = shingle_hashes(word_hashes(texts), SHINGLE_WORDS)
            found = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array(found, pa.binary())], ["id", "shingles"])


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    maps = np.zeros((len(sets), bits), dtype=np.float32)
    for row, shingles in zip(maps, sets):
        row[shingles & np.uint64(bits - 1)] = 1
    return maps


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= THRESHOLD_PERCENT * (len(a) + len(b) - common)


def tile_links(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between different groups that join all groups with similar members.

    ``sets`` are sorted distinct hashes, ``groups`` the group that each belongs to."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, groups = [sets[i] for i in order], sizes[order], groups[order].copy()
    links = []

    def join(i: int, j: int) -> None:
        links.append((int(groups[i]), int(groups[j])))
        groups[groups == groups[j]] = groups[i]

    if len(sets) <= 8:
        for i in range(len(sets)):
            for j in range(i + 1, len(sets)):
                if groups[i] != groups[j] and 100 * sizes[i] >= THRESHOLD_PERCENT * sizes[j] and _linked(sets[i], sets[j]):
                    join(i, j)
        return links
    for start in range(0, len(sets), ROWS_AT_ONCE):
        stop = min(start + ROWS_AT_ONCE, len(sets))
        last = int(np.searchsorted(sizes, sizes[stop - 1] * 100 // THRESHOLD_PERCENT, side="right"))
        if (groups[start:last] == groups[start]).all():
            continue
        bits = 1 << int(4 * sizes[stop - 1]).bit_length()
        rows = _bitmaps(sets[start:stop], bits)
        row_ones = rows.sum(axis=1)
        for left in range(start, last, ROWS_AT_ONCE):
            right = min(left + ROWS_AT_ONCE, last)
            columns = _bitmaps(sets[left:right], bits)
            shared = rows @ columns.T
            # A set bit that the other map lacks stands for at least one shingle that the other set lacks.
            bound = np.minimum(sizes[start:stop, None] - row_ones[:, None] + shared,
                               sizes[None, left:right] - columns.sum(axis=1)[None, :] + shared)
            possible = (100 + THRESHOLD_PERCENT) * bound >= THRESHOLD_PERCENT * (sizes[start:stop, None] + sizes[None, left:right])
            for i in range(start, stop):
                open_ = possible[i - start]
                while True:
                    found = np.flatnonzero(open_ & (groups[left:right] != groups[i]))
                    found = found[found + left > i]
                    if not len(found):
                        break
                    j = int(found[np.argmax(bound[i - start, found])])
                    if _linked(sets[i], sets[left + j]):
                        join(i, left + j)
                    open_[j] = False
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each tile; the rows of a tile follow each other."""
    tile, groups, sets = None, [], []

    def ended() -> pa.RecordBatch:
        found = np.array(tile_links(sets, np.array(groups)), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    for batch in batches:
        for key, group, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if key != tile:
                if len(sets) > 1:
                    yield ended()
                tile, groups, sets = key, [], []
            groups.append(group)
            sets.append(np.frombuffer(shingles.as_buffer(), dtype=np.uint64))
    if len(sets) > 1:
        yield ended()


def _round(keys: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Components after comparing the members of every key group that is not yet connected."""
    members = keys.join(labels, "id")
    open_ = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("total"),
    ).where("low < high").select("key", F.ceil(F.col("total") / TILE_SHINGLES).cast("int").alias("parts"))
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("other")
    tiles = members.join(open_, "key") \
        .select("id", "component", "key", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .select("id", "component", F.xxhash64("key", F.least("part", other), F.greatest("part", other)).alias("tile"))
    links = stored(
        tiles.join(sets, "id").select("tile", "component", "shingles").repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_links, "a long, b long"), "links")
    moved = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
    return stored(labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "labels")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by word-shingle sets with a Jaccard overlap of 0.75 or more.

    Columns: the id, n_shingles (size of the document's set) and component_id, the least id
    that links reach from the document, itself included.  A null, empty or blank text has an
    empty set and is linked with nothing.  Rows with one id are one document in the links and
    stay separate rows; a null id has a null component."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_signatures, "id long, n_shingles long, fingerprint binary, keys array<long>"), "signatures")
    nodes = found.where("n_shingles > 0 and id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    members = stored(found.where("n_shingles > 0 and id is not null").select("id", "fingerprint").distinct()
                     .join(nodes, "fingerprint").select("id", "node"), "members")
    keys = found.join(members.where("id = node").select("id"), "id", "left_semi") \
        .select("id", "n_shingles", F.posexplode("keys").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    keys = stored(keys.join(shared, "key"), "keys")
    labels = stored(keys.select("id").distinct().withColumn("component", F.col("id")), "labels")
    sets = stored(texts.join(broadcast_if_small(labels.select("id")), "id", "left_semi")
                  .mapInArrow(_sets, "id long, shingles binary"), "sets").dropDuplicates(["id"])
    for low, high in ROUNDS:
        labels = _round(keys.where(F.col("band").between(low, high - 1)).select("id", "n_shingles", "key"), labels, sets)
    return found.select("id", "n_shingles").join(members, "id", "left") \
        .join(labels.withColumnRenamed("id", "node"), "node", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))
