"""Nearest neighbours by largest inner product, searched along Hilbert curves.

Vectors are projected at random to a few dimensions and ordered along a shifted Hilbert curve,
several times over.  Near vectors are often near on some curve, so a query is compared with the
windows around its own place on every curve, and the windows' best are merged.  Each curve is cut
into ranges of bounded size; a window is the ranges around the query's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally.llm.storage import stored

CURVES = 16
DIMENSIONS = 6
BITS = 8
#: Share of all vectors in a query's window on each curve.  Vectors without any clusters need
#: this much for a recall above 0.9.
WINDOW = 0.1
RANGE_ROWS = 8192
LEAST_RANGES = 40
QUERIES_AT_ONCE = 512


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, coordinates of ``bits`` bits.

    The number of columns times ``bits`` is at most 63."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            high = axis & (1 << level) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level) != 0, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """The place of each unit vector on every curve."""
    random, size = np.random.default_rng(5), vectors.shape[1]
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(random.normal(size=(size, min(DIMENSIONS, size))))[0]
        shift = random.random(axes.shape[1]) / 2
        place = np.clip((vectors @ axes * math.sqrt(size) + 3) / 6, 0, 1)
        keys.append(hilbert_keys(((place + shift) / 1.5 * ((1 << BITS) - 1)).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _nearest(queries: np.ndarray, query_ids: np.ndarray, found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows of query id, vector id and score: the k best of ``found`` for each query, but itself."""
    scores = queries @ found.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    take = min(k, len(ids))
    least = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]
    row, column = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (scores > -np.inf))
    exact = (queries[row] * found[column]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[kept]], ids[column[kept]], exact[kept]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both with ``id_col`` and ``vector_col``).

    Columns: query_id, rank (from 1), vec_id, score (the inner product in double precision);
    nearest first, ties to the smaller id.  A query isn't its own neighbour.  Vectors that are
    null or zero, or hold a null, infinite or undefined number, take no part; ids that aren't whole numbers fail.
    Vectors are searched among those with as many components, and apart from others if their norms lie far
    from each other, so that a few long ones don't press all others to one place of the curves.  Of equal
    vectors only the ``k + 1`` smallest ids can be among the nearest, so only they are searched."""

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) \
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))

    found = usable(vectors).withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("id"))) \
        .where(F.col("copy") <= k + 1).select("id", "v")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    # A band reaches from half to twice its middle, so norms of about 1 share one.
    found = stored(found.select("*", F.size("v").alias("size"), norm.alias("norm"))
                   .withColumn("band", F.floor((F.log2("norm") + 1) / 2)), "vectors")
    asked = stored(usable(queries).withColumn("size", F.size("v")), "queries")
    near = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for size, band, count, length in found.groupBy("size", "band").agg(F.count("id"), F.max("norm")).collect():
        near = near.unionByName(_search(found.where((F.col("size") == size) & (F.col("band") == band)).select("id", "v"),
                                        asked.where(F.col("size") == size).select("id", "v"), count, length, k))
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(found: DataFrame, asked: DataFrame, count: int, length: float, k: int) -> DataFrame:
    """The best of ``found`` (``count`` vectors of one size, the longest of norm ``length``) in the windows of
    each query: query_id, vec_id and score, a pair once for each curve where it was met."""

    def place(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch.column(1))
                # One more coordinate gives all vectors one length, so that the nearest by angle has the largest product.
                scale = np.linalg.norm(matrix, axis=1) if query else np.full(len(matrix), length)
                unit = matrix / scale[:, None]
                rest = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(axis=1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(curve_keys(np.column_stack([unit, rest])))], ["id", "v", "keys"])

    shape = "id long, v array<double>, keys array<long>"
    placed = stored(found.mapInArrow(lambda b: place(b, False), shape), "placed")
    asked = asked.mapInArrow(lambda b: place(b, True), shape)
    # Few vectors have fewer ranges, so that a window holds more than ``k`` of them, or all.
    ranges = min(max(LEAST_RANGES, math.ceil(count / RANGE_ROWS)), count // (2 * k + 2))
    if ranges < 3:
        ranges = 1
    reach = min(math.ceil(ranges * WINDOW / 2), ranges // 2)
    cuts = placed.select(F.posexplode("keys").alias("curve", "key")).groupBy("curve").agg(
        F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 10 * ranges)).alias("cuts"))
    bounds = np.stack([np.array(row["cuts"])[:ranges - 1] for row in sorted(cuts.collect())])

    def spread(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        """A row for each range that holds the vector or, for a query, lies in its window."""
        for batch in batches:
            keys = _matrix(batch.column(2)).astype(np.int64) if len(batch) else np.zeros((0, CURVES), dtype=np.int64)
            for curve, cut in enumerate(bounds):
                own = np.searchsorted(cut, keys[:, curve], side="right")
                if query:  # a window at an end of the curve reaches further to the other side
                    own = np.clip(own, reach, ranges - 1 - reach)
                for step in range(-reach, reach + 1) if query else (0,):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(curve * ranges + own + step), pa.array(np.full(len(own), query)), batch.column(0), batch.column(1)],
                        ["cell", "query", "id", "v"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within each cell, vectors come first and stay; the queries after them pass by."""
        cell, kept, ids = None, [], []
        for batch in batches:
            cells, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(cells)]):
                if start == stop:
                    continue
                if cells[start] != cell:
                    cell, kept, ids = cells[start], [], []
                part = batch.slice(start, stop - start)
                matrix, numbers = _matrix(part.column(3)), part.column(2).to_numpy()
                if not asks[start]:
                    kept, ids = [*kept, matrix], [*ids, numbers]
                    continue
                if kept:
                    kept, ids = [np.concatenate(kept)], [np.concatenate(ids)]
                    for at in range(0, len(matrix), QUERIES_AT_ONCE):
                        some = slice(at, at + QUERIES_AT_ONCE)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c) for c in _nearest(matrix[some], numbers[some], kept[0], ids[0], k)], ["query_id", "vec_id", "score"])

    row = "cell long, query boolean, id long, v array<double>"
    cells = placed.mapInArrow(lambda b: spread(b, False), row).unionAll(asked.mapInArrow(lambda b: spread(b, True), row))
    return cells.repartition("cell").sortWithinPartitions("cell", "query").mapInArrow(search, "query_id long, vec_id long, score double")
